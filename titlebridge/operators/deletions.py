"""Spelling index based on the deletion neighbourhood of each term (Mor and Fraenkel, 1982).

Two strings are within two edits only if deleting at most two characters from each makes them equal. The table stores a
hash of each such *variant* of each term, so terms similar to a query word are found by an equi-join, without scanning
the vocabulary. A variant fixes all but two characters, so there are no hot keys regardless of vocabulary size.

The number of variants is quadratic in term length. The rare *long* terms are therefore stored once, without a variant,
and matched by :mod:`titlebridge.operators.fuzzy_join` when a query word is long.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.operators.fuzzy_join import MAX_EDITS, fuzzy_join
from titlebridge.operators.joins import materialize_with_stats
from titlebridge.session import repartition_for_parallelism

MAX_INDEXED_TERM_LENGTH = 24


def _explode_deletion_variants(
    df: DataFrame, lang_col: str, text_col: str, max_length: int
) -> DataFrame:
    """Emit one row per deletion ``variant`` of the text, or a null variant if the text exceeds ``max_length``."""
    remaining = F.col("rest")
    delete_pos = F.col("cut")
    variants = df.withColumns(
        {
            "rest": F.when(F.length(text_col) <= max_length, F.col(text_col)),
            "cut": F.length(text_col) + 1,
        }
    )
    for _ in range(MAX_EDITS):
        # Delete characters from right to left; position 0 means no deletion.
        positions = F.when(
            remaining.isNotNull(),
            F.sequence(F.lit(0), F.greatest(delete_pos - 1, F.lit(0))),
        )
        shortened = F.concat(
            F.left(remaining, delete_pos - 1), F.substr(remaining, delete_pos + 1)
        )
        variants = variants.withColumn("cut", F.explode_outer(positions)).withColumn(
            "rest", shortened
        )
    return variants.select(
        *df.columns,
        F.when(remaining.isNotNull(), F.xxhash64(lang_col, remaining)).alias("variant")
    )


def deletion_table(vocabulary: DataFrame, tasks: int | None = None) -> DataFrame:
    """Build the ``lang, term, length, variant`` table for a vocabulary; long terms get variant 0."""
    # Repartition by term first so that the exploded variants can be deduplicated without shuffling them all.
    terms = repartition_for_parallelism(
        vocabulary.select("lang", "term", F.length("term").alias("length")),
        "term",
        tasks=tasks,
    )
    return (
        _explode_deletion_variants(terms, "lang", "term", MAX_INDEXED_TERM_LENGTH)
        .fillna(0, ["variant"])
        .distinct()
    )


def find_similar_terms(texts: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return distinct pairs of a ``source_lang, text`` row and a same-language ``word`` within edit ``distance`` 2."""
    variants = _explode_deletion_variants(
        texts, "source_lang", "text", MAX_INDEXED_TERM_LENGTH + MAX_EDITS
    )
    may_match_long_term = F.length("text") + MAX_EDITS > MAX_INDEXED_TERM_LENGTH
    query_variants = materialize_with_stats(variants, F.count_if(may_match_long_term))
    indexed_variants = deletions.select("lang", "term", "variant").toDF(
        "source_lang", "word", "variant"
    )
    candidates = query_variants.join(
        query_variants.skip_to(indexed_variants, "variant"), ["variant", "source_lang"]
    ).drop("variant")
    matches = candidates.withColumn(
        "distance", F.levenshtein("text", "word", MAX_EDITS)
    ).filter(F.col("distance") >= 0)
    long_terms = indexed_variants.filter(F.col("variant") == 0).drop("variant")
    if any(query_variants.figures) and not long_terms.isEmpty():
        long_texts = (
            query_variants.rows.filter(may_match_long_term).drop("variant").distinct()
        )
        matches = matches.unionByName(
            fuzzy_join(long_texts, long_terms, ["source_lang"])
        )
    return matches.distinct()
