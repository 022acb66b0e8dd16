"""Spelling suggestions and autocomplete based on the title vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.keys import digest
from titlebridge.functions.text import TITLE_ANALYZER
from titlebridge.operators.deletions import find_similar_terms
from titlebridge.operators.fuzzy_join import fuzzy_join
from titlebridge.operators.indexing import Index
from titlebridge.operators.joins import materialize_with_stats, prepare_for_skew_join
from titlebridge.operators.ranking import best, top_k_per_group

QUERY_TEXT_KEY = ["source_lang", "query_text"]


def suggest_spellings(requests: DataFrame, index: Index) -> DataFrame:
    """Return ``source_lang, query_text, suggestion, corrected_terms`` for each distinct query that has terms.

    Each out-of-vocabulary term is replaced by the closest term in the wiki's titles within an edit distance of two.
    Ties are broken by highest frequency. The index's ``deletions`` table is used for lookups if it exists; otherwise
    this falls back to a fuzzy join against the whole vocabulary.
    """
    queries = (
        requests.select(*QUERY_TEXT_KEY)
        .distinct()
        .withColumn("text_key", digest(*QUERY_TEXT_KEY))
    )
    terms = F.posexplode(TITLE_ANALYZER.terms("query_text")).alias("place", "text")
    # Keep the full query text only on the first term's row, so data size stays linear in the query length.
    query_terms = queries.select("*", terms).withColumn(
        "query_text", F.when(F.col("place") == 0, F.col("query_text"))
    )

    term_key = ["source_lang", "text"]
    vocabulary = index.vocabulary.select("lang", "term", "cf")
    unknown_terms = (
        query_terms.select(*term_key)
        .distinct()
        .join(vocabulary.toDF(*term_key, "cf"), term_key, "left_anti")
    )
    words = vocabulary.toDF("source_lang", "word", "cf")
    if index.deletions is None:
        candidates = fuzzy_join(unknown_terms, words, ["source_lang"])
    else:
        candidates = materialize_with_stats(
            find_similar_terms(unknown_terms, index.dictionary("deletions"))
        ).join(words, ["word", "source_lang"])
    corrections = best(candidates, term_key, ["distance", F.desc("cf"), "word"])

    ordered_terms = F.sort_array(
        F.collect_list(F.struct("place", F.coalesce("word", "text").alias("term")))
    )
    return (
        query_terms.join(prepare_for_skew_join(corrections), term_key, "left")
        .groupBy("text_key", "source_lang")
        .agg(
            F.max("query_text").alias("query_text"),
            F.array_join(ordered_terms["term"], " ").alias("suggestion"),
            F.count("word").cast("int").alias("corrected_terms"),
        )
        .drop("text_key")
    )


def build_term_completions(
    vocabulary: DataFrame, k: int = 5, min_length: int = 2, max_length: int = 5
) -> DataFrame:
    """Return the top ``k`` terms by document frequency per prefix of ``min_length`` to ``max_length`` characters."""
    with_lengths = vocabulary.withColumn(
        "size", F.explode(F.sequence(F.lit(min_length), F.lit(max_length)))
    )
    prefixes = with_lengths.filter(F.length("term") >= F.col("size")).withColumn(
        "prefix", F.left("term", F.col("size"))
    )
    ranked = top_k_per_group(
        prefixes, ["lang", "prefix"], [F.desc("df"), "term"], k, "term_rank"
    )
    return ranked.select("lang", "prefix", "term_rank", "term", "df")
