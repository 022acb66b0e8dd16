"""Fallback lookups for requests that fail to match only because the query and title differ in Unicode form.

Text from keyboards, PDF files and other programs can contain decomposed accents, ligatures, full-width letters and
invisible characters. It looks like the title but does not compare equal to it.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.scripts import PLAIN_ANALYZER, collation_key, plain_text
from titlebridge.functions.titles import display_title, title_key
from titlebridge.languages import MAIN_LANGS, LANG_PAIR_COLUMNS, Langs
from titlebridge.operators.indexing import Index
from titlebridge.operators.joins import materialize_with_stats, prepare_for_skew_join
from titlebridge.operators.matching import TITLE_BM25, TOP_HITS, rank_all_terms
from titlebridge.operators.search import (
    is_main_language,
    prepare_title_searches,
    find_unmatched_requests,
)
from titlebridge.operators.translations import select_as_source_pages
from titlebridge.scratch import materialize
from titlebridge.sources.schemas import LINK_KEY, PAGE_KEY

# Normalize first, so that full-width underscores in a title are also converted to spaces.
PLAIN_TITLE_ANALYZER = replace(
    PLAIN_ANALYZER, prepare=lambda title: display_title(plain_text(title))
)


def find_requests_without_hits(
    requests: DataFrame, index: Index, links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Return the distinct requests that have a supported language pair but no hit in the title index."""
    lang_pairs = prepare_for_skew_join(links.select(*LANG_PAIR_COLUMNS).distinct())
    return find_unmatched_requests(
        requests.filter(is_main_language(main_langs)).join(
            lang_pairs, LANG_PAIR_COLUMNS, "left_semi"
        ),
        index,
    )


def translate_normalized_titles(
    requests: DataFrame, normalized_index: Index, links: DataFrame, k: int = TOP_HITS
) -> DataFrame:
    """Search a normalized title index and add ``hit_rank, page_id, source_title, target_title, score`` to requests.

    ``source_title`` is the title as stored. A request with no hits produces one row with ``hit_rank`` 0.
    """
    searches = materialize(prepare_title_searches(requests, normalized_index))
    query_key = ["search_key", *LANG_PAIR_COLUMNS]
    ranked = rank_all_terms(searches, normalized_index, TITLE_BM25, k)
    hits = materialize_with_stats(
        searches.select(*query_key).distinct().join(ranked, "search_key")
    )
    hits_with_titles = normalized_index.fetch(
        hits, normalized_index.documents, PAGE_KEY
    )
    hits_with_links = hits_with_titles.join(
        hits.narrow(links, LINK_KEY), LINK_KEY, "left"
    )
    title_columns = F.col("title").alias("source_title"), "target_title"
    results = hits_with_links.select(
        *query_key, "hit_rank", "page_id", *title_columns, "score"
    )
    return (
        searches.join(results, query_key, "left")
        .fillna(0, ["hit_rank"])
        .drop("search_key", "lang", "wanted")
    )


def _title_collation_key(text_col: str) -> Column:
    return collation_key(F.trim(F.regexp_replace(text_col, r"[_\s\p{Z}]+", " "))).alias(
        "collated"
    )


def translate_collated_titles(
    requests: DataFrame,
    pages: DataFrame,
    links: DataFrame,
    main_langs: Langs = MAIN_LANGS,
) -> DataFrame:
    """Return ``query_id, page_id, source_title, target_title, exact`` for titles matching a request's entire text.

    The join is on collation keys, so it ignores case, accents, spacing and Unicode form in any script and needs no
    index. ``exact`` indicates whether a case-insensitive comparison would also have matched.
    """
    query_key = ["query_text", *LANG_PAIR_COLUMNS]
    queries = requests.filter(is_main_language(main_langs)).select(
        "query_id", F.struct(*query_key).alias("question")
    )
    distinct_queries = (
        queries.select("question")
        .distinct()
        .select("question", "question.*", _title_collation_key("question.query_text"))
    )
    titles = select_as_source_pages(
        pages,
        "title",
        display_title("title").alias("source_title"),
        _title_collation_key("title"),
    )
    matches = materialize_with_stats(
        distinct_queries.join(titles, ["collated", "source_lang"]).drop("collated")
    )
    results = matches.rows.join(matches.narrow(links, LINK_KEY), LINK_KEY, "left")
    is_exact = F.lower(title_key("query_text")) == F.lower("title")
    columns = (
        "query_id",
        "page_id",
        "source_title",
        "target_title",
        is_exact.alias("exact"),
    )
    return queries.distinct().join(results, "question").select(*columns)
