import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, rows
from titlebridge.llm.hard_negatives import (
    Labelled,
    build_anchor_block_store,
    mine_hard_negatives,
    minimum_spanning_tree,
    walk,
)


def vectors(spark, records):
    return with_conflicting_columns(
        create_df(spark, "vec_id BIGINT, label INT, vector ARRAY<DOUBLE>", records)
    )


def labelled(matrix):
    return Labelled(
        np.arange(len(matrix)), np.zeros(len(matrix), int), matrix.astype(float).ravel()
    )


def brute_force_triples(records, anchors):
    for anchor_id, anchor_label, anchor in sorted(anchors):
        scored = [
            (sum(int(a) * int(b) for a, b in zip(anchor, row[2])), *row[:2])
            for row in records
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            (vec_id, score)
            for score, vec_id, label in scored
            if label == anchor_label and vec_id != anchor_id
        ]
        for positive_id, pos_score in sorted(positives[:5]):
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * pos_score <= 100 * row[0] <= 90 * pos_score
            ]
            for rank, (score, vec_id, _) in enumerate(negatives[:10], 1):
                yield anchor_id, positive_id, rank, vec_id, pos_score, score


def test_spanning_tree_is_minimal_and_visits_parents_first():
    tree = minimum_spanning_tree(np.array([[0.0], [10], [1], [12], [-3], [10]]))
    assert tree["distances"][1:].sum() == 15
    visit_order = tree["visits"].tolist()
    assert sorted(visit_order) == list(range(6))
    assert all(
        visit_order.index(tree["parents"][node]) < visit_order.index(node)
        for node in range(1, 6)
    )


def test_score_bounds_hold_and_prune_most_candidates_for_nearby_anchors():
    rng = np.random.default_rng(0)
    candidates = labelled(rng.integers(-100, 100, (2000, 8)))
    anchors = labelled(
        rng.integers(-100, 100, (4, 8)).repeat(50, axis=0)
        + rng.integers(-3, 4, (200, 8))
    )
    num_rescored = 0
    for node, bounds in walk(
        anchors, minimum_spanning_tree(anchors.matrix), candidates
    ):
        scores = candidates.matrix @ anchors.matrix[node]
        assert (bounds.lower <= scores).all() and (scores <= bounds.upper).all()
        ids, exact = bounds.rescore(np.ones(2000, bool), 12_000, 16_000)
        assert (
            set(np.flatnonzero((scores >= 12_000) & (scores <= 16_000))) <= set(ids)
            and (exact == scores[ids]).all()
        )
        num_rescored += len(ids)
    assert num_rescored < 200 * 2000 / 4


def build_anchor_blocks(spark, matrix, block_size):
    records = [
        (vec_id, 0, vector)
        for vec_id, vector in enumerate(matrix.astype(float).tolist())
    ]
    return list(
        build_anchor_block_store(
            create_df(spark, "id BIGINT, label BIGINT, vector ARRAY<DOUBLE>", records),
            block_size,
        )
    )


def get_rescored_fraction(blocks, candidates):
    candidate_mask = np.ones(len(candidates.ids), bool)
    rescored_counts = []
    for anchors in map(labelled, blocks):
        traversal = walk(anchors, minimum_spanning_tree(anchors.matrix), candidates)
        rescored_counts += [
            len(bounds.rescore(candidate_mask, 50_000, 70_000)[0])
            for _, bounds in traversal
        ]
    return np.mean(rescored_counts) / len(candidate_mask)


def test_colocating_nearby_anchors_reduces_rescoring_with_many_clusters(spark):
    rng = np.random.default_rng(0)
    candidates = labelled(rng.integers(-100, 100, (500, 64)))
    anchors = np.tile(rng.integers(-100, 100, (200, 64)), (20, 1)) + rng.integers(
        -2, 3, (4000, 64)
    )
    blocks = [block["ids"] for block in build_anchor_blocks(spark, anchors, 100)]
    assert sorted(np.concatenate(blocks)) == list(range(4000))
    colocated_fraction = get_rescored_fraction(
        [anchors[ids] for ids in blocks], candidates
    )
    random_fraction = get_rescored_fraction(
        np.split(rng.permutation(anchors), 40), candidates
    )
    assert colocated_fraction < random_fraction / 3


def test_identical_anchors_are_split_across_blocks(spark):
    sizes = [
        len(block["ids"])
        for block in build_anchor_blocks(spark, np.ones((1000, 4)), 100)
    ]
    assert sum(sizes) == 1000 and max(sizes) < 200


def test_preserves_all_anchors_with_extra_range_partitions(spark, monkeypatch):
    df_class = type(spark.range(0))
    original_repartition = df_class.repartitionByRange
    monkeypatch.setattr(
        df_class,
        "repartitionByRange",
        lambda df, count, *cols: original_repartition(df, 7 * count, *cols),
    )
    assert (
        sum(len(block["ids"]) for block in build_anchor_blocks(spark, np.eye(50), 100))
        == 50
    )


@pytest.mark.parametrize("largest", [2, 300, 10**9])
def test_triples_match_brute_force_on_edge_cases_across_shards_and_blocks(
    spark, largest
):
    rng = np.random.default_rng(largest)
    matrix = rng.integers(-largest, largest + 1, (300, 6)).astype(float)
    matrix[::4] = matrix[0]
    valid_rows = [(i - 30, i % 3, vector) for i, vector in enumerate(matrix.tolist())]
    valid_rows += [(400, 0, []), (410, 1, [2.0] * 9), (420, 7, [1.0])]
    valid_rows += [(430, 8, [1.0]), (431, 8, [-1.0]), (440, 2, [0.0, 1])]
    invalid_rows = [
        (None, 0, [1.0]),
        (450, None, [1.0]),
        (460, 0, None),
        (470, 0, [None]),
        (480, 0, [float("nan")]),
    ]
    df = vectors(
        spark,
        valid_rows
        + invalid_rows
        + [(490, 0, [float("inf")]), (440, 0, [1.0, 1]), valid_rows[0]],
    )
    result_df = mine_hard_negatives(
        df, df.filter("vec_id % 10 = 0"), shard_components=200, block_anchors=8
    )
    expected = list(
        brute_force_triples(valid_rows, [row for row in valid_rows if row[0] % 10 == 0])
    )
    assert rows(result_df) == expected and len(expected) > 1000


def test_empty_input_returns_no_triples(spark):
    assert rows(mine_hard_negatives(vectors(spark, []), vectors(spark, []))) == []
