"""Keyword search over DataFrames of requests (``query_id, query_text, source_lang, target_lang``).

Requests must be distinct; see :func:`deduplicate_requests`. Identical queries share one search, whose hits are joined
back to the requests last, so a popular query only increases the output size and not the volume of shuffled hits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.keys import digest
from titlebridge.functions.text import COMBINED_ANALYZER
from titlebridge.languages import MAIN_LANGS, LANG_PAIR_COLUMNS, Langs
from titlebridge.operators import matching
from titlebridge.operators.indexing import Index
from titlebridge.operators.joins import (
    MeasuredTable,
    materialize_with_stats,
    prepare_for_skew_join,
)
from titlebridge.operators.matching import COMBINED_BM25, TITLE_BM25, TOP_HITS
from titlebridge.scratch import materialize
from titlebridge.sources.schemas import LINK_KEY, PAGE_KEY

FORWARD = "forward"
REVERSE = "reverse"


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select ``query_id`` and the given columns, dropping duplicate deliveries of a request."""
    return requests.select("query_id", *columns).distinct()


def is_main_language(main_langs: Langs = MAIN_LANGS) -> Column:
    """Return a predicate that is true for requests whose source language is indexed."""
    return F.col("source_lang").isin(*main_langs)


def prepare_title_searches(requests: DataFrame, index: Index) -> DataFrame:
    """Convert requests to title index searches by adding ``lang``, the ``wanted`` terms and ``search_key``."""
    query_terms = matching.with_unit_boosts(index.analyzer.terms("query_text"))
    return matching.with_search_key(
        requests.withColumns({"lang": F.col("source_lang"), "wanted": query_terms}),
        index,
    )


def search_titles(requests: DataFrame, index: Index, k: int = TOP_HITS) -> DataFrame:
    """Join each request to the top ``k`` titles containing all its terms: ``hit_rank, page_id, title, score``."""
    searches = prepare_title_searches(requests, index)
    ranked = materialize_with_stats(
        matching.rank_all_terms(searches, index, TITLE_BM25, k)
    )
    hits = index.fetch(ranked, index.documents, PAGE_KEY).select(
        "search_key", "hit_rank", "page_id", "title", "score"
    )
    return searches.join(hits, "search_key").drop("search_key", "lang", "wanted")


def find_unmatched_requests(requests: DataFrame, index: Index) -> DataFrame:
    """Return the requests for which no title contains all query terms."""
    searches = prepare_title_searches(requests, index)
    matched_keys = (
        matching.match_all_terms(searches, index).select("search_key").distinct()
    )
    return searches.join(
        prepare_for_skew_join(matched_keys), "search_key", "left_anti"
    ).select(*requests.columns)


def count_title_matches(requests: DataFrame, index: Index) -> DataFrame:
    """Count each request's distinct terms, the titles containing all of them and the titles containing any."""
    searches = prepare_title_searches(requests, index)
    with_counts = searches.join(
        prepare_for_skew_join(matching.count_matches(searches, index)),
        "search_key",
        "left",
    )
    columns = [
        "query_id",
        F.size("wanted").alias("query_terms"),
        "all_terms_pages",
        "any_term_pages",
    ]
    return with_counts.select(*columns).fillna(0)


def _add_bidirectional_search_keys(requests: DataFrame) -> DataFrame:
    """Add the ``wanted`` terms, and each direction's search key in the ``forward`` and ``reverse`` columns."""
    tokenized = requests.withColumn(
        "wanted", matching.with_unit_boosts(COMBINED_ANALYZER.terms("query_text"))
    )
    search_keys = {
        direction: digest(F.lit(direction), *LANG_PAIR_COLUMNS, "wanted")
        for direction in (FORWARD, REVERSE)
    }
    return materialize(tokenized.withColumns(search_keys))


def _rank_bidirectional(
    keyed_requests: DataFrame, index: Index, main_langs: Langs, k: int
) -> MeasuredTable:
    """Rank hits for the searches from :func:`_add_bidirectional_search_keys`, skipping directions with no documents."""

    def build_search(
        direction: str, title_field: str, source_col: str, target_col: str
    ) -> Column:
        lang_cols = F.col(source_col).alias("source_lang"), F.col(target_col).alias(
            "target_lang"
        )
        return F.struct(
            F.col(direction).alias("search_key"),
            F.lit(title_field).alias("title_field"),
            *lang_cols
        )

    both_directions = F.array(
        build_search(FORWARD, "original_title", *LANG_PAIR_COLUMNS),
        build_search(REVERSE, "translated", *reversed(LANG_PAIR_COLUMNS)),
    )
    searches = (
        keyed_requests.dropna(subset=LANG_PAIR_COLUMNS)
        .select("wanted", F.inline(both_directions))
        .filter(is_main_language(main_langs))
    )
    return materialize_with_stats(
        matching.rank_any_term(searches, index, COMBINED_BM25, k)
    )


def _build_translation_hits(ranked: MeasuredTable, index: Index) -> DataFrame:
    direction = (
        F.when(F.col("title_field") == "original_title", FORWARD)
        .otherwise(REVERSE)
        .alias("direction")
    )
    documents = index.fetch(ranked, index.documents, LINK_KEY)
    return documents.select(
        "search_key",
        direction,
        "hit_rank",
        "page_id",
        "original_title",
        "translated",
        "score",
    )


def search_translations(
    requests: DataFrame, index: Index, main_langs: Langs = MAIN_LANGS, k: int = TOP_HITS
) -> DataFrame:
    """Return the top ``k`` translations containing any query term, per request and ``direction``.

    Forward searches the original titles of the request's language pair; reverse searches the translated titles
    of the opposite pair.
    """
    keyed_requests = _add_bidirectional_search_keys(requests)
    hits = _build_translation_hits(
        _rank_bidirectional(keyed_requests, index, main_langs, k), index
    )
    searches = keyed_requests.select(
        "query_id", F.explode(F.array(FORWARD, REVERSE)).alias("search_key")
    )
    return searches.join(hits, "search_key").drop("search_key")


def search_with_fallback(
    requests: DataFrame, index: Index, main_langs: Langs = MAIN_LANGS, k: int = TOP_HITS
) -> DataFrame:
    """Join each request to its forward hits (see :func:`search_translations`), falling back to reverse, then nulls."""
    keyed_requests = _add_bidirectional_search_keys(requests)
    ranked = _rank_bidirectional(keyed_requests, index, main_langs, k)
    matched_keys = ranked.rows.filter(F.col("hit_rank") == 1).select(
        F.col("search_key").alias(FORWARD), "search_key"
    )
    resolved_requests = keyed_requests.join(matched_keys, FORWARD, "left").withColumn(
        "search_key", F.coalesce("search_key", REVERSE)
    )
    hits = resolved_requests.select(*requests.columns, "search_key").join(
        _build_translation_hits(ranked, index), "search_key", "left"
    )
    return hits.drop("search_key")
