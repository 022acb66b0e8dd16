"""Test ranking on synthetic titles built from a small vocabulary of high-frequency terms."""

from math import log
from random import Random

import pytest

from tests.support import create_df, rows
from titlebridge.operators import indexing, matching

TERMS = [f"t{i}" for i in range(40)]
TITLES = [Random(seed).choices(TERMS, k=1 + seed % 4) for seed in range(1000)]
SEARCHES = [
    Random(-seed).sample(TERMS, 30 if seed == 0 else 1 + seed % 3)
    for seed in range(600)
]


def reference_top_titles(query_terms):
    postings = {
        term: [page_id for page_id, title in enumerate(TITLES) if term in title]
        for term in query_terms
    }
    avg_length = sum(map(len, TITLES)) / len(TITLES)
    scores = {}
    for term, page_ids in postings.items():
        idf = log(1 + (len(TITLES) - len(page_ids) + 0.5) / (len(page_ids) + 0.5))
        for page_id in page_ids:
            tf = TITLES[page_id].count(term)
            length = len(TITLES[page_id])
            scores[page_id] = scores.get(page_id, 0) + idf * tf * 2.2 / (
                tf + 1.2 * (0.25 + 0.75 * length / avg_length)
            )
    return sorted(scores, key=lambda page_id: (-round(scores[page_id], 6), page_id))[
        :10
    ]


@pytest.mark.parametrize("max_bytes", [10**8, 50_000])
def test_common_terms_are_ranked_exactly_without_exhaustive_scoring(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr("titlebridge.operators.joins.MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(indexing, "MAX_MATCHES_PER_KEY", 300)
    scored_dfs = []
    original_best_hits = matching._best_hits
    monkeypatch.setattr(
        matching,
        "_best_hits",
        lambda df, *args: scored_dfs.append(df) or original_best_hits(df, *args),
    )
    titles = [("cs", page_id, title) for page_id, title in enumerate(TITLES)]
    index = indexing.index_titles(
        create_df(spark, "lang STRING, page_id BIGINT, terms ARRAY<STRING>", titles)
    )
    queries = create_df(
        spark,
        "lang STRING, id INT, terms ARRAY<STRING>",
        [("cs", *row) for row in enumerate(SEARCHES)],
    )
    queries = matching.with_search_key(
        queries.withColumn("wanted", matching.with_unit_boosts(queries.terms)), index
    )
    hits = queries.join(
        matching.rank_any_term(queries, index, matching.COMBINED_BM25), "search_key"
    )
    expected = [
        (query_id, *hit)
        for query_id, query_terms in enumerate(SEARCHES)
        for hit in enumerate(reference_top_titles(query_terms), 1)
    ]
    assert sorted(rows(hits, "id", "hit_rank", "page_id")) == expected
    assert scored_dfs[0].count() < 10_000


def collect_top_hits(spark, titles, searches):
    documents = create_df(
        spark,
        "lang STRING, page_id BIGINT, terms ARRAY<STRING>",
        [("cs", *row) for row in titles],
    )
    index = indexing.index_titles(documents)
    queries = create_df(
        spark,
        "lang STRING, id INT, terms ARRAY<STRING>",
        [("cs", *row) for row in searches],
    )
    queries = matching.with_search_key(
        queries.withColumn("wanted", matching.with_unit_boosts(queries.terms)), index
    )
    hits = matching.rank_any_term(queries, index, matching.COMBINED_BM25, k=1)
    return rows(queries.join(hits, "search_key"), "id", "page_id")


@pytest.mark.parametrize("max_wording_terms", [128, 3])
def test_top_hit_is_exact_for_rare_common_and_repeated_terms(
    spark, monkeypatch, max_wording_terms
):
    monkeypatch.setattr(indexing, "MAX_WORDING_TERMS", max_wording_terms)
    expected = [
        (query_id, reference_top_titles(query_terms)[0])
        for query_id, query_terms in enumerate(SEARCHES)
    ]
    assert collect_top_hits(spark, enumerate(TITLES), enumerate(SEARCHES)) == expected


def test_common_terms_are_pruned_when_rare_term_match_scores_higher(spark, monkeypatch):
    probe_dfs = []
    original_probe = matching._probe_in_pairs
    monkeypatch.setattr(
        matching,
        "_probe_in_pairs",
        lambda df, index: probe_dfs.append(df) or original_probe(df, index),
    )
    titles = [
        (page_id, [f"rare{page_id}", f"a{page_id % 2}", f"b{page_id % 3}"])
        for page_id in range(300)
    ]
    assert collect_top_hits(spark, titles, titles) == [
        (page_id, page_id) for page_id in range(300)
    ]
    assert probe_dfs[0].count() == 0
