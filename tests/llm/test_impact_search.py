import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, rows
from titlebridge.llm.impact_search import Shard, build_index, search


def vectors(spark, records, id_column="vec_id"):
    return with_conflicting_columns(
        create_df(spark, f"{id_column} BIGINT, vector ARRAY<DOUBLE>", records)
    )


@pytest.mark.parametrize("largest", [1, 300, 10**8])
def test_shard_returns_exact_top_k_with_ties(largest):
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (600, 12))
    matrix[::3] = matrix[0]
    shard = Shard.build(np.arange(600), matrix.astype(float))
    for query in [*matrix[:40], -matrix[0], 0 * matrix[0]]:
        expected = np.argsort(-(matrix @ query), kind="stable")[:10]
        ids, scores = shard.best(query.astype(float), 10)
        assert (
            ids.tolist() == expected.tolist()
            and scores.tolist() == (matrix[expected] @ query).tolist()
        )


def test_prunes_most_vectors_before_rescoring():
    matrix = np.random.default_rng(0).normal(0, 128, (5000, 64)).round()
    shard = Shard.build(np.arange(5000), matrix)
    assert all(
        len(shard.possible_members(query, 10)) <= 5000 / 8 for query in matrix[:10]
    )


def test_search_matches_brute_force_on_edge_cases_across_shards_and_blocks(spark):
    valid_vectors = dict(
        enumerate(np.random.default_rng(1).integers(-3, 4, (200, 5)).tolist())
    )
    valid_vectors |= {-1: [], 201: [9], 202: [1] * 7, 203: [0, 5], 206: [2**40] * 5}
    edge_cases = [
        (None, [9] * 5),
        (204, None),
        (205, [1, None]),
        (207, [float("inf")]),
        (203, [1, 5]),
        (201, [9]),
    ]
    records = [*valid_vectors.items(), *edge_cases]
    index = build_index(vectors(spark, records), shard_postings=100)
    result_df = search(
        index,
        vectors(spark, records, "query_id"),
        k=3,
        skip_own_id=True,
        block_queries=64,
    )
    expected = []
    for query_id, query in sorted(valid_vectors.items()):
        costs = [
            (-sum(a * b for a, b in zip(query, valid_vectors[vec_id])), vec_id)
            for vec_id in valid_vectors
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(sorted(costs)[:3], 1)
        ]
    assert rows(result_df) == expected


@pytest.mark.parametrize(
    "stored, asked, expected", [(0, 1, []), (1, 0, []), (1, 1, [(7, 1, 7, 13)])]
)
def test_handles_fewer_than_k_vectors(spark, stored, asked, expected):
    records = [(7, [2, -3])]
    result_df = search(
        build_index(vectors(spark, records * stored)),
        vectors(spark, records * asked, "query_id"),
    )
    assert rows(result_df) == expected


def test_small_query_blocks_do_not_shuffle_index_or_queries(spark, capsys):
    records = list(
        enumerate(np.random.default_rng(2).integers(-50, 50, (300, 4)).tolist())
    )
    index = build_index(vectors(spark, records))
    queries_df = vectors(spark, records, "query_id")
    result_df = search(index, queries_df, block_queries=5)
    result_df.explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert len(shuffles) == 1 and "hashpartitioning(query_id" in shuffles[0]
    assert rows(result_df) == rows(search(index, queries_df))


def test_raises_on_int64_overflow_only_for_returned_scores(spark):
    index = build_index(
        vectors(spark, [(1, [2.0**100, -(2.0**100), 3]), (2, [-(2.0**100)])])
    )
    queries_df = vectors(spark, [(0, [1, 1, 5])], "query_id")
    assert rows(search(index, queries_df, k=1)) == [(0, 1, 1, 15)]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        rows(search(index, queries_df, k=2))
