"""Conjunctive (AND) searches over several clauses, such as keywords, a wildcard and an id range.

A clause is a row in a table of typed searches, and rows that share ``search_id`` and ``lang`` form one search.
Duplicate clauses and searches are evaluated once. A search takes candidates from its most selective clause and checks
them against the others, so a broad clause is not rescanned for every search that contains it. A single-clause
search returns that clause's top matches, which are selected before the shuffle.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.keys import digest
from titlebridge.functions.text import TITLE_ANALYZER, normalize_term
from titlebridge.operators import typed_search
from titlebridge.operators.indexing import Index
from titlebridge.operators.joins import (
    MeasuredTable,
    materialize_with_stats,
    prepare_for_skew_join,
)
from titlebridge.operators.matching import SCORE_DECIMALS, TOP_HITS, match_all_terms
from titlebridge.operators.ranking import top_k_per_group
from titlebridge.scratch import run_concurrently, materialize, materialize_with_metrics
from titlebridge.sources.schemas import PAGE_KEY

# Standalone search kinds. The ``prefix`` kind, for a partially typed word, is only used as a clause.
TYPED_KINDS = ("phrase", "wildcard", "term_range", "id_range", "weighted")


def _match_weighted(clauses: DataFrame, index: Index) -> DataFrame:
    searches = typed_search.prepare_weighted_searches(clauses, index)
    return searches.select("search_id", "search_key").join(
        match_all_terms(searches, index), "search_key"
    )


_MATCHERS = {
    "phrase": typed_search.search_phrases,
    "wildcard": typed_search.search_wildcards,
    "prefix": typed_search.search_prefixes,
    "term_range": typed_search.search_term_ranges,
    "id_range": typed_search.search_id_ranges,
    "weighted": _match_weighted,
}

# Kinds that can prune pages outside the top k without scoring them.
_EARLY_TERMINATION_KINDS = ("wildcard", "term_range", "id_range")


def _match_kind(
    kind: str, clauses: DataFrame, index: Index, k: int | None
) -> DataFrame:
    matcher = (
        partial(_MATCHERS[kind], k=k)
        if kind in _EARLY_TERMINATION_KINDS
        else _MATCHERS[kind]
    )
    matches = matcher(
        clauses.withColumn("search_id", F.col("clause")).distinct(), index
    )
    return matches.select(F.col("search_id").alias("clause"), "page_id", "score")


def _match_clauses(
    clauses: DataFrame, index: Index, k: int | None = None
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the clauses with a deduplication key ``clause``, and their matches as ``clause, page_id, score``.

    There is one match DataFrame per kind. It holds all matches or, if ``k`` is set, at least the top ``k`` per clause.
    """
    keyed_clauses = clauses.withColumn(
        "clause", digest(*clauses.drop("search_id").columns)
    )
    keyed_clauses, *counts = materialize_with_metrics(
        keyed_clauses, *(F.count_if(F.col("kind") == kind) for kind in _MATCHERS)
    )
    kinds = [kind for kind, count in zip(_MATCHERS, counts) if count] or ["weighted"]
    matches_by_kind = run_concurrently(
        clauses.sparkSession,
        *(partial(_match_kind, kind, keyed_clauses, index, k) for kind in kinds)
    )
    return keyed_clauses, matches_by_kind


def _top_k_pages(matches: DataFrame, key: str, k: int) -> DataFrame:
    return prepare_for_skew_join(
        top_k_per_group(
            matches,
            [key],
            [F.round("score", SCORE_DECIMALS).desc(), "page_id"],
            k,
            "hit_rank",
        )
    )


def search_ranked(searches: DataFrame, index: Index, k: int = TOP_HITS) -> DataFrame:
    """Return the top ``k`` pages per single-clause search as ``search_id, lang, hit_rank, page_id, title, score``."""
    keyed_clauses, matches_by_kind = _match_clauses(
        searches.filter(F.col("kind").isin(*TYPED_KINDS)), index, k
    )
    # Materialize each kind separately; a single plan would hold all of their broadcasts in memory at once.
    ranked = reduce(
        DataFrame.unionByName,
        (
            materialize(_top_k_pages(matches, "clause", k))
            for matches in matches_by_kind
        ),
    )
    hits = materialize_with_stats(
        keyed_clauses.select("clause", "lang").distinct().join(ranked, "clause")
    )
    hits_with_titles = index.fetch(hits, index.documents, PAGE_KEY).select(
        "clause", "hit_rank", "page_id", "title", "score"
    )
    return (
        keyed_clauses.select("search_id", "lang", "clause")
        .join(hits_with_titles, "clause")
        .drop("clause")
    )


def _intersect_clause_matches(
    search_plans: MeasuredTable, matches: DataFrame
) -> DataFrame:
    """Return ``search_key, page_id, score`` for pages matching a search's first ``clause`` and all its ``others``."""
    first_matches = search_plans.rows.join(
        search_plans.screen(matches, ["clause"]), "clause"
    ).withColumnRenamed("score", "first_score")
    candidate_cols = ["search_key", "page_id", "first_score"]
    candidates = materialize_with_stats(
        first_matches.select(
            *candidate_cols,
            F.size("others").alias("size"),
            F.explode("others").alias("clause")
        )
    )
    grouped_matches = candidates.join(matches, ["page_id", "clause"]).groupBy(
        *candidate_cols, "size"
    )
    scored = grouped_matches.agg(
        (F.col("first_score") + F.sum("score")).alias("score"),
        F.count("*").alias("met"),
    )
    return scored.filter(F.col("met") == F.col("size")).select(
        "search_key", "page_id", "score"
    )


def search_compound(clauses: DataFrame, index: Index, k: int = TOP_HITS) -> DataFrame:
    """Return the top ``k`` pages matching all clauses of a search as ``search_id, lang, hit_rank, page_id, score``.

    A page's score is the sum of its clause scores. A clause of an unknown kind matches nothing.
    """
    keyed_clauses, matches_by_kind = _match_clauses(clauses, index)
    matches = materialize(reduce(DataFrame.unionByName, matches_by_kind))

    clauses_with_counts = keyed_clauses.join(
        prepare_for_skew_join(matches.groupBy("clause").count()), "clause", "left"
    )
    clauses_by_selectivity = F.sort_array(F.collect_set(F.struct("count", "clause")))[
        "clause"
    ].alias("clauses")
    clause_lists = clauses_with_counts.groupBy("search_id", "lang").agg(
        clauses_by_selectivity
    )
    searches = materialize(clause_lists.withColumn("search_key", digest("clauses")))

    first_clause = F.get("clauses", 0).alias("clause")
    other_clauses = F.slice("clauses", 2, F.size("clauses")).alias("others")
    search_plans = materialize_with_stats(
        searches.select("search_key", first_clause, other_clauses).distinct()
    )
    is_single_clause = F.size("others") == 0
    single_clause, multi_clause = (
        replace(search_plans, rows=search_plans.rows.filter(condition))
        for condition in (is_single_clause, ~is_single_clause)
    )
    single_clause_hits = single_clause.rows.join(
        _top_k_pages(single_clause.screen(matches, ["clause"]), "clause", k), "clause"
    )
    hits = _top_k_pages(
        _intersect_clause_matches(multi_clause, matches), "search_key", k
    )
    hits = hits.unionByName(single_clause_hits.select(*hits.columns))
    return searches.join(hits, "search_key").select(
        "search_id", "lang", "hit_rank", "page_id", "score"
    )


def search_while_typing(
    requests: DataFrame, index: Index, k: int = TOP_HITS
) -> DataFrame:
    """Return the top ``k`` pages that contain a request's leading terms and match its last word as a prefix.

    The last word is kept even if it is a single letter or a stop word, since it may be incomplete.
    """
    tokenized = requests.select(
        "query_id", "source_lang", TITLE_ANALYZER.tokens("query_text")
    )
    tokenized = materialize(tokenized.toDF("search_id", "lang", "words")).filter(
        F.size("words") > 0
    )
    prefix_clauses = tokenized.withColumns(
        {
            "kind": F.lit("prefix"),
            "search_text": normalize_term(F.element_at("words", -1)),
        }
    )
    leading_text = F.array_join(
        F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), " "
    )
    term_clauses = tokenized.filter(
        F.size(TITLE_ANALYZER.terms(leading_text)) > 0
    ).withColumns(
        {
            "kind": F.lit("weighted"),
            "boosts": F.array(
                F.struct(leading_text.alias("word"), F.lit(1.0).alias("boost"))
            ),
        }
    )
    hits = search_compound(
        prefix_clauses.unionByName(term_clauses, allowMissingColumns=True).drop(
            "words"
        ),
        index,
        k,
    )
    return hits.select(
        F.col("search_id").alias("query_id"), "hit_rank", "page_id", "score"
    )
