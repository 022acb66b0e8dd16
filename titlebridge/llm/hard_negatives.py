"""Mine hard negatives for embedding model training, pruning with score bounds along a spanning tree of the anchors.

By the Cauchy-Schwarz inequality, a candidate's scores for two anchors differ by at most the distance between the
anchors times the candidate's norm. The anchors of a block are therefore connected by a minimum spanning tree, and a
traversal propagates each candidate's score interval from parent to child, widening it according to the edge length. A
candidate is rescored only if its interval overlaps the target score window, which collapses the interval to a point.
The result is exact, and the closer the anchors are, the fewer candidates are rescored. Nearby anchors are assigned to
the same block, so edges get shorter as the number of anchors grows.

Candidates stay in their shards, and each shard scans the anchor blocks twice: once to find the positives, and once to
find the negatives in the score windows derived from those positives.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.llm.arrays import lengths_to_offsets
from titlebridge.llm.tables import settle
from titlebridge.llm.vectors import (
    QUERIES_PER_BLOCK,
    COMPONENTS_PER_SHARD,
    Arrays,
    BlockStore,
    assert_no_overflow,
    exact_inner_products,
    to_matrix,
    to_score_array,
    select_valid_vectors,
    resize_vectors,
    write_queries,
    write_shards,
)
from titlebridge.operators.ranking import top_k_per_group

NUM_POSITIVES = 5
NUM_NEGATIVES = 10
# A negative scoring between these fractions of a positive's score is hard, but unlikely to be a mislabelled positive.
NEGATIVE_WINDOW = Fraction(30, 100), Fraction(90, 100)

# Intervals are widened by this fraction of the maximum possible score, which far exceeds float64 rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Labelled:
    """A batch of labelled vectors, sorted by id."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Labelled":
        return cls(
            table["id"].to_numpy(), table["label"].to_numpy(), to_matrix(table).ravel()
        )

    @property
    def matrix(self) -> np.ndarray:
        return self.components.reshape(len(self.ids), -1)

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.matrix, axis=1)


@dataclass(frozen=True)
class ScoreBounds:
    """Lower and upper bounds on the scores of the ``candidates`` for one ``anchor``."""

    candidates: Labelled
    anchor: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    def rescore(
        self, eligible: np.ndarray, min_score: float, max_score: float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the ``eligible`` candidates whose bounds overlap the score window."""
        indices = np.flatnonzero(
            eligible & (self.upper >= min_score) & (self.lower <= max_score)
        )
        scores = exact_inner_products(
            self.candidates.matrix[indices], self.candidates.norms[indices], self.anchor
        )
        self.lower[indices] = self.upper[indices] = scores
        return self.candidates.ids[indices], scores


def minimum_spanning_tree(matrix: np.ndarray) -> Arrays:
    """Build a minimum spanning tree and return each vector's parent, the distance to it, and a traversal order.

    Vector 0 is the root. The traversal is depth-first with the largest subtree last, so few parents have unvisited
    children at any time.
    """
    parents = np.zeros(len(matrix), np.int64)
    distances = np.full(len(matrix), np.inf)
    tree_nodes = [0]
    remaining = np.arange(1, len(matrix))
    while len(remaining):
        new_distances = np.linalg.norm(
            matrix[remaining] - matrix[tree_nodes[-1]], axis=1
        )
        is_closer = new_distances < distances[remaining]
        parents[remaining[is_closer]], distances[remaining[is_closer]] = (
            tree_nodes[-1],
            new_distances[is_closer],
        )
        tree_nodes.append(remaining[distances[remaining].argmin()])
        remaining = remaining[remaining != tree_nodes[-1]]
    subtree_sizes = np.ones(len(matrix))
    children = [[] for _ in matrix]
    for node in tree_nodes[:0:-1]:
        subtree_sizes[parents[node]] += subtree_sizes[node]
        children[parents[node]].append(node)
    visit_order, stack = [], [0]
    while stack:
        visit_order.append(stack.pop())
        stack += sorted(
            children[visit_order[-1]], key=lambda child: -subtree_sizes[child]
        )
    return {"parents": parents, "distances": distances, "visits": np.array(visit_order)}


def walk(
    anchors: Labelled, tree: Arrays, candidates: Labelled
) -> Iterator[tuple[int, ScoreBounds]]:
    """Yield each anchor's index and score bounds. Rescoring at an anchor tightens the bounds of its descendants."""
    matrix = resize_vectors(anchors.matrix, candidates.matrix.shape[1])
    unvisited_children = np.bincount(tree["parents"][1:], minlength=len(matrix))
    cached_bounds = {}
    for node in tree["visits"].tolist():
        upper = (1 + _ROUNDING_TOLERANCE) * anchors.norms[node] * candidates.norms
        lower, parent = -upper, tree["parents"][node]
        if node:
            unvisited_children[parent] -= 1
            parent_bounds = (
                cached_bounds[parent]
                if unvisited_children[parent]
                else cached_bounds.pop(parent)
            )
            slack = (
                tree["distances"][node]
                + _ROUNDING_TOLERANCE * anchors.norms[[node, parent]].sum()
            ) * candidates.norms
            lower = np.maximum(lower, parent_bounds.lower - slack)
            upper = np.minimum(upper, parent_bounds.upper + slack)
        bounds = ScoreBounds(candidates, matrix[node], lower, upper)
        yield node, bounds
        if unvisited_children[node]:
            cached_bounds[node] = bounds


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of the top ``k``. ``ids`` must be ascending, so that ties go to the smaller id."""
    candidate_idx = np.flatnonzero(scores >= _kth_highest(scores, k))
    top_idx = candidate_idx[np.argsort(-scores[candidate_idx], kind="stable")[:k]]
    return ids[top_idx], scores[top_idx]


def _kth_highest(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _build_anchor_arrays(block: pa.Table) -> Arrays:
    anchors = Labelled.of(block)
    arrays = vars(anchors) | minimum_spanning_tree(anchors.matrix)
    if "positives" in block.column_names:
        positives = block["positives"].combine_chunks()
        arrays["offsets"] = lengths_to_offsets(positives.value_lengths().to_numpy())
        arrays["positive_ids"], arrays["positive_scores"] = (
            field.to_numpy() for field in positives.flatten().flatten()
        )
    return arrays


def build_anchor_block_store(
    anchors_df: DataFrame, block_anchors: int = QUERIES_PER_BLOCK
) -> BlockStore:
    """Write ``id, label, vector`` rows in blocks of nearby anchors, each with its :func:`minimum_spanning_tree`."""
    return write_queries(
        anchors_df, _build_anchor_arrays, block_anchors, by_nearness=True
    )


# Takes a block, an anchor's index in it and its score bounds, and yields candidate lists as (key, ids, scores).
_CandidateSelector = Callable[
    [Arrays, int, ScoreBounds], Iterable[tuple[int, np.ndarray, np.ndarray]]
]


def _find_top_candidates(
    shards: BlockStore,
    queries_df: DataFrame,
    block_anchors: int,
    selector: _CandidateSelector,
    k: int,
) -> DataFrame:
    """Return the top ``k`` of each candidate list across all shards as ``anchor_id, key, rank, vec_id, score``."""

    def search_shard(shard: Arrays) -> Iterator[pa.RecordBatch]:
        candidates = Labelled(**shard)
        for block in blocks:
            anchors = Labelled(block["ids"], block["labels"], block["components"])
            traversal = walk(anchors, block, candidates)
            results = [
                (anchors.ids[node], *hits)
                for node, bounds in traversal
                for hits in selector(block, node, bounds)
            ]
            anchor_ids, keys, ids, scores = zip(*results)
            key_arrays = (
                np.repeat(column, list(map(len, ids))) for column in (anchor_ids, keys)
            )
            yield pa.record_batch(
                [
                    *key_arrays,
                    np.concatenate(ids),
                    to_score_array(np.concatenate(scores)),
                ],
                column_names,
            )

    blocks = build_anchor_block_store(queries_df, block_anchors)
    column_names = ["anchor_id", "key", "vec_id", "score"]
    hits_df = shards.flat_map(
        queries_df.sparkSession,
        search_shard,
        ", ".join(f"{name} BIGINT" for name in column_names),
    )
    ranked_df = top_k_per_group(
        hits_df, ["anchor_id", "key"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select(
        "anchor_id", "key", "rank", "vec_id", assert_no_overflow("score")
    )


def mine_hard_negatives(
    corpus_df: DataFrame,
    anchors_df: DataFrame,
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NUM_NEGATIVES,
    window: tuple[Fraction, Fraction] = NEGATIVE_WINDOW,
    shard_components: int = COMPONENTS_PER_SHARD,
    block_anchors: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return training triplets as ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both inputs have ``vec_id``, an integer ``label`` and an integer-valued ``vector``. Rows are scored by their inner
    product with the anchor and ranked by descending score, then ascending id. An anchor's positives are the top
    ``num_positives`` other rows with the same label. Each positive is paired with the top ``num_negatives`` rows that
    have a different label and a score within ``window``, given as inclusive fractions of the positive's score. A
    positive with a score below zero therefore has no negatives.

    Rows with a null or non-finite id, label, vector or component are dropped, and missing components are treated as 0.
    Rows are deduplicated by id, keeping the one with the smallest vector and label. Other columns are ignored, and an
    empty input produces no triplets. Components may have any magnitude, but an error is raised if a positive's score
    overflows 64 bits.
    """

    def select_positives(
        block: Arrays, node: int, bounds: ScoreBounds
    ) -> Iterator[tuple]:
        eligible = (bounds.candidates.labels == block["labels"][node]) & (
            bounds.candidates.ids != block["ids"][node]
        )
        yield 0, *_top_k(
            *bounds.rescore(
                eligible, _kth_highest(bounds.lower[eligible], num_positives)
            ),
            num_positives,
        )

    def select_negatives(
        block: Arrays, node: int, bounds: ScoreBounds
    ) -> Iterator[tuple]:
        positive_slice = slice(*block["offsets"][node : node + 2])
        positive_scores = block["positive_scores"][positive_slice].tolist()
        min_scores = [ceil(window[0] * score) for score in positive_scores]
        max_scores = [floor(window[1] * score) for score in positive_scores]
        ids, scores = bounds.rescore(
            bounds.candidates.labels != block["labels"][node],
            min(min_scores),
            max(max_scores),
        )
        for positive_id, min_score, max_score in zip(
            block["positive_ids"][positive_slice], min_scores, max_scores
        ):
            in_window = (scores >= min_score) & (scores <= max_score)
            yield positive_id, *_top_k(ids[in_window], scores[in_window], num_negatives)

    candidates_df, queries_df = (
        select_valid_vectors(df, "vec_id", "label") for df in (corpus_df, anchors_df)
    )
    shards = write_shards(
        candidates_df, lambda shard: vars(Labelled.of(shard)), shard_components
    )
    positives_df = _find_top_candidates(
        shards, queries_df, block_anchors, select_positives, num_positives
    )
    positives_df = settle(
        positives_df.select("anchor_id", "vec_id", "score").toDF(
            "anchor_id", "positive_id", "positive_score"
        )
    )

    positives_agg = F.collect_list(F.struct("positive_id", "positive_score")).alias(
        "positives"
    )
    paired_df = (
        positives_df.groupBy(F.col("anchor_id").alias("id"))
        .agg(positives_agg)
        .join(queries_df, "id")
    )
    negatives_df = _find_top_candidates(
        shards, paired_df, block_anchors, select_negatives, num_negatives
    )
    # Hint a sort-merge join: Spark would estimate the triplet count from the number of shards and broadcast them.
    triplets_df = negatives_df.toDF(
        "anchor_id", "positive_id", "rank", "negative_id", "negative_score"
    ).hint("merge")
    return triplets_df.join(positives_df, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
