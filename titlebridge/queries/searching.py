"""Queries for ranked search, match counts and typed searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.functions.text import TITLE_ANALYZER
from titlebridge.languages import LANG_PAIR_COLUMNS
from titlebridge.operators import (
    compound_search,
    foreign_titles,
    indexing,
    proximity,
    search,
    typed_search,
)
from titlebridge.plans.alerts import REQUEST, TYPED, merge_changes_and_alert
from titlebridge.plans.link_titles import link_title_index
from titlebridge.queries import workspace
from titlebridge.scratch import new_scratch_path
from titlebridge.sources.inputs import InputTables
from titlebridge.sources.tables import CHAMPION_LISTS, LINKS, ROTATIONS, SEARCH_AIDS


def get_main_language_requests(inputs: InputTables, *extra_columns: str) -> DataFrame:
    """Return deduplicated main-language requests with their text, language codes and ``extra_columns``."""
    return search.deduplicate_requests(
        inputs.requests().filter(search.is_main_language()),
        "query_text",
        *LANG_PAIR_COLUMNS,
        *extra_columns
    )


def search_titles_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten titles by BM25 that contain every term of a request.

    This is the search behind ``translate_titles``, with scores included and before the link lookup.
    """
    inputs = InputTables(spark, sf_dir)
    hits = search.search_titles(
        get_main_language_requests(inputs), workspace.title_index(inputs)
    )
    return hits.select("query_id", "hit_rank", "page_id", "title", "score")


def search_translations_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, per direction, the top ten translations by BM25 that match any term of a request.

    This is the search behind ``translate_two_way``, with scores and both directions included.
    """
    inputs = InputTables(spark, sf_dir)
    requests = search.deduplicate_requests(
        inputs.requests(), "query_text", *LANG_PAIR_COLUMNS
    )
    return search.search_translations(requests, workspace.combined_index(inputs))


def search_match_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the titles that match all terms of a request and those that match at least one.

    Ranked search is limited to ten hits, so these counts show whether a request was too broad or too strict.
    """
    inputs = InputTables(spark, sf_dir)
    return search.count_title_matches(
        get_main_language_requests(inputs), workspace.title_index(inputs)
    )


def search_phrase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the phrase searches, matching pages that contain the phrase as consecutive terms.

    Each row includes the position of the first occurrence and the number of occurrences.
    """
    inputs = InputTables(spark, sf_dir)
    return typed_search.search_phrases(
        inputs.typed_searches(), workspace.create_stored_title_index(inputs)
    ).drop("score")


def search_proximity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find titles containing the terms of a phrase search or request in order, with gaps of up to two terms each.

    For example, ``Chemický vzorec`` also matches ``Chemický sumární vzorec``. ``gap`` measures the distance
    between the terms, so callers can rank exact phrases first.
    """
    inputs = InputTables(spark, sf_dir)
    phrases = inputs.typed_searches().filter(F.col("kind") == "phrase")
    requests = get_main_language_requests(inputs).filter(
        F.size(TITLE_ANALYZER.terms("query_text")) > 1
    )
    searches = phrases.select(
        F.lit(TYPED).alias("origin"), "search_id", "lang", "search_text"
    ).union(requests.select(F.lit(REQUEST), "query_id", "source_lang", "query_text"))
    return proximity.search_proximity(
        searches, workspace.create_stored_title_index(inputs)
    ).drop("lang", "search_text", "score")


def search_wildcard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the wildcard searches (``*`` and ``?``), useful when a word's ending or spelling is uncertain.

    Each row is a page with its matching terms. Terms are looked up in the stored permuterm index (term rotations),
    so a leading wildcard costs no more than a trailing one.
    """
    inputs = InputTables(spark, sf_dir)
    index = workspace.create_stored_title_index(inputs, ROTATIONS)
    return typed_search.search_wildcards(inputs.typed_searches(), index).drop("score")


def search_term_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the term range searches, matching all terms that sort between two bounds.

    Each row is a page with its first term in the range and the number of terms in the range.
    """
    inputs = InputTables(spark, sf_dir)
    return typed_search.search_term_ranges(
        inputs.typed_searches(), workspace.title_index(inputs)
    ).drop("score")


def search_id_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the page id range searches, which resolve known ids to titles. Both bounds are inclusive."""
    inputs = InputTables(spark, sf_dir)
    index = indexing.index_titles(indexing.build_title_documents(inputs.pages()))
    return typed_search.search_id_ranges(inputs.typed_searches(), index).drop("score")


def search_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the searches with per-term weights, returning the top ten titles that contain all terms."""
    inputs = InputTables(spark, sf_dir)
    return typed_search.search_weighted(
        inputs.typed_searches(), workspace.title_index(inputs)
    )


def search_typed_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten pages for each phrase, wildcard, range and weighted search.

    A broad pattern can match much of a wiki. BM25 ranks short titles with a rare matching term first; id range
    results are unscored and ordered by page id. Only the stored champion list (ten entries) is read for each
    matching term.
    """
    inputs = InputTables(spark, sf_dir)
    index = workspace.create_stored_title_index(inputs, ROTATIONS, CHAMPION_LISTS)
    return compound_search.search_ranked(inputs.typed_searches(), index).drop("lang")


def search_while_typing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten titles for each request, treating its last term as a prefix.

    This supports autocomplete: ``chemicky vz`` matches ``Chemický vzorec``.
    """
    inputs = InputTables(spark, sf_dir)
    index = workspace.create_stored_title_index(inputs, ROTATIONS)
    return compound_search.search_while_typing(
        get_main_language_requests(inputs), index
    )


def search_title_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each request in a non-main language, return the top ten link titles that contain all of its text.

    Chinese, Japanese and Thai have no spaces between words, so any substring matches in those languages: ``東京``
    matches ``東京都庁`` but not ``京東``. Words with vowel signs, as in Hindi, are not split.
    """
    inputs = InputTables(spark, sf_dir)
    index = link_title_index(
        workspace.create_scratch_store(spark, {LINKS: inputs.links()}), bigrams=True
    )
    requests = search.deduplicate_requests(
        inputs.requests().filter(~search.is_main_language()),
        "query_text",
        *LANG_PAIR_COLUMNS
    )
    hits = foreign_titles.search_link_titles(requests, index, all_terms=True)
    return hits.select("query_id", "hit_rank", "source_title", "score")


def saved_search_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the page change feed to a stored title index and report the searches whose results change.

    Every typed search and logged request is treated as a saved search. Its owner is alerted when its top ten pages,
    their order or its spelling suggestion change.
    """
    inputs = InputTables(spark, sf_dir)
    store = workspace.create_title_index_store(inputs, *SEARCH_AIDS.values())
    alerts_path = new_scratch_path(spark, "alerts")
    return merge_changes_and_alert(
        store,
        inputs.typed_searches(),
        inputs.requests(),
        inputs.page_changes(),
        alerts_path,
    )
