"""Match an article to its counterpart in another wiki using titles only.

The model consists of a lexicon, for words with unrelated spellings, and a list of common letter substitutions between
languages. These map each title to a set of language-neutral stems, and the article whose stems match best is the
counterpart. Matching is an any-term search, so every article is a candidate without an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.functions.text import COMBINED_ANALYZER
from titlebridge.functions.titles import is_article
from titlebridge.languages import MAIN_LANGS, Langs
from titlebridge.models.words import (
    COGNATE_SIMILARITY_THRESHOLD,
    align_terms,
    with_letter_edits,
)
from titlebridge.operators import indexing, matching
from titlebridge.operators.lexicon import SOURCE_TERM_KEY
from titlebridge.operators.translations import join_source_pages
from titlebridge.scratch import run_concurrently, materialize
from titlebridge.sources.outputs import publish, write_folder
from titlebridge.sources.schemas import LINK_KEY

# A letter substitution must account for at least this share of all substitutions, so at most 50 are kept.
_MIN_SUBSTITUTION_SHARE = 0.02

# Match a word's last one or two letters, provided at least three letters remain.
_SUFFIX_PATTERNS = (r"(?<=\p{L}{3})\p{L}(?= |\z)", r"(?<=\p{L}{3})\p{L}{2}(?= |\z)")


def _collapse_repeated_letters(text: Column | str) -> Column:
    return F.regexp_replace(text, r"(\p{L})\1++", "$1")


def train(examples: DataFrame, folder: str) -> None:
    """Train on :func:`titlebridge.models.words.get_linked_articles` rows and save the model to a new folder."""
    lexicon = publish(
        align_terms(indexing.analyse_translations(examples)), f"{folder}/lexicon"
    )
    cognates = lexicon.filter(F.col("likeness") >= COGNATE_SIMILARITY_THRESHOLD)
    old, new = F.col("old"), F.col("new")
    collapsed = cognates.select(
        *(
            _collapse_repeated_letters(term).alias(term)
            for term in ("source_term", "target_term")
        )
    )
    edits = with_letter_edits(collapsed).select(F.inline("changes"))
    spellings = F.array(
        *(
            F.struct(F.length(side).alias("size"), side.alias("letters"))
            for side in (old, new)
        )
    )
    counts = materialize(
        edits.filter((old != "") & ~new.startswith(old))
        .groupBy(
            F.array_max(spellings)["letters"].alias("variant"),
            F.array_min(spellings)["letters"].alias("plain"),
        )
        .count()
    )
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    write_folder(counts.filter(share >= _MIN_SUBSTITUTION_SHARE), f"{folder}/exchanges")


class TitleMatcher:
    """Matches articles across wikis using a model saved by :func:`train`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._lexicon = spark.read.parquet(f"{folder}/lexicon")
        substitutions = spark.read.parquet(f"{folder}/exchanges").collect()
        self._exchanges = sorted(
            substitutions,
            key=lambda row: (len(row.variant), row["count"], row),
            reverse=True,
        )

    def _stems(self, words: Column) -> Column:
        """Return each word in language-neutral spelling, both in full and with each candidate suffix stripped."""
        text = F.array_join(words, " ")
        stems = F.concat_ws(
            " ",
            text,
            *(F.regexp_replace(text, pattern, "") for pattern in _SUFFIX_PATTERNS),
        )
        for substitution in self._exchanges:
            stems = F.replace(
                stems, F.lit(substitution.variant), F.lit(substitution.plain)
            )
        return F.array_distinct(
            F.array_remove(F.split(_collapse_repeated_letters(stems), " "), "")
        )

    def match(
        self, requests: DataFrame, pages: DataFrame, main_langs: Langs = MAIN_LANGS
    ) -> DataFrame:
        """Add ``predicted_page_id`` and ``score`` to ``source_lang, page_id, target_lang`` rows; null if unmatched."""
        main_articles = pages.filter(is_article() & F.col("lang").isin(*main_langs))
        articles = indexing.analyse_titles(main_articles, COMBINED_ANALYZER)
        source_titles = join_source_pages(requests.select(*LINK_KEY), articles, "terms")
        source_terms = source_titles.withColumn("source_term", F.explode("terms"))
        terms_by_link = source_terms.join(
            self._lexicon, SOURCE_TERM_KEY, "left"
        ).groupBy(*LINK_KEY)
        query_terms = F.concat(
            F.collect_set("source_term"), F.collect_set("target_term")
        )
        stemmed, searches = run_concurrently(
            pages.sparkSession,
            lambda: materialize(
                articles.withColumn("terms", self._stems(F.col("terms")))
            ),
            lambda: materialize(
                terms_by_link.agg(
                    matching.with_unit_boosts(self._stems(query_terms)).alias("wanted")
                )
            ),
        )
        index = indexing.index_titles(stemmed)
        searches = matching.with_search_key(
            searches.withColumn("lang", F.col("target_lang")), index
        )
        hits = matching.rank_any_term(searches, index, matching.COMBINED_BM25, k=1)
        predictions = hits.select(
            "search_key", F.col("page_id").alias("predicted_page_id"), "score"
        )
        matches = searches.join(predictions, "search_key")
        return requests.join(
            matches.select(*LINK_KEY, "predicted_page_id", "score"), LINK_KEY, "left"
        )
