"""Exact top-k search by inner product over an impact-ordered index (Anh and Moffat, 2006).

The index is partitioned into shards of vectors. Within a shard, each dimension's postings are grouped into segments by
quantised component value. A query processes the segments of all dimensions in descending order of score impact. A
vector's accumulated score plus the maximum contribution of the remaining segments is an upper bound on its score. The
query terminates early only when that bound puts all but a few candidates below k exact scores, then rescores those
candidates exactly.

A search does not shuffle the shards; it streams query blocks from the shared directory through each shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from titlebridge.llm.vectors import (
    QUERIES_PER_BLOCK,
    COMPONENTS_PER_SHARD,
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

IMPACT_LEVELS = 64

# Fractions of a shard's postings after which a query checks for early termination.
_CHECKPOINTS = (0.5, 0.65, 0.8, 0.9)
# Rescoring this fraction of a shard's vectors is cheaper than continuing to the next checkpoint.
_RESCORE_FRACTION = 1 / 8


@dataclass(frozen=True)
class Shard:
    """An index partition holding a subset of the vectors and their postings.

    Segment ``s`` starts at ``postings[offsets[s]]`` and lists the vectors whose component in ``dimensions[s]`` lies
    between ``lowest[s]`` and ``highest[s]``. Zero components have no postings.
    """

    ids: np.ndarray
    components: np.ndarray
    postings: np.ndarray
    offsets: np.ndarray
    dimensions: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, matrix: np.ndarray) -> "Shard":
        dimensions, row_indexes = np.nonzero(matrix.T)
        values = matrix[row_indexes, dimensions]
        step_sizes = 2 * np.abs(matrix).max(axis=0) // IMPACT_LEVELS + 1
        segments = dimensions * 2 * IMPACT_LEVELS + (
            values // step_sizes[dimensions]
        ).astype(np.int64)
        order = np.argsort(segments, kind="stable")
        offsets, values = run_offsets(segments[order]), values[order]
        bounds = (
            ufunc.reduceat(values, offsets[:-1]) for ufunc in (np.minimum, np.maximum)
        )
        postings = row_indexes[order].astype(np.int32)
        return cls(
            ids,
            matrix.ravel(),
            postings,
            offsets,
            dimensions[order[offsets[:-1]]],
            *bounds
        )

    @property
    def matrix(self) -> np.ndarray:
        return self.components.reshape(len(self.ids), -1)

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.matrix, axis=1)

    def _scores(self, row_indexes: np.ndarray, query: np.ndarray) -> np.ndarray:
        return exact_inner_products(
            self.matrix[row_indexes], self.norms[row_indexes], query
        )

    def possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the row indexes of a candidate set guaranteed to contain the top ``k`` vectors, including ties."""
        if len(self.ids) <= k:
            return np.arange(len(self.ids))
        weights = query[self.dimensions].astype(float)
        bounds = weights * self.lowest, weights * self.highest
        gains = np.maximum(*bounds)
        impacts = np.maximum(*np.abs(bounds))
        order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        sizes = np.diff(self.offsets)[order]
        cum_sizes = lengths_to_offsets(sizes)
        epsilon = 1e-9 * impacts.sum()
        acc_scores, start = np.zeros(len(self.ids)), 0
        for stop in [
            *np.searchsorted(cum_sizes, cum_sizes[-1] * np.array(_CHECKPOINTS)),
            len(order),
        ]:
            segments = order[start:stop]
            counts = sizes[start:stop]
            remaining = order[stop:]
            row_indexes = self.postings[concat_ranges(self.offsets[segments], counts)]
            acc_scores += np.bincount(
                row_indexes, np.repeat(gains[segments], counts), len(acc_scores)
            )
            # A vector appears in at most one segment per dimension.
            max_gains = np.zeros(len(query))
            np.maximum.at(max_gains, self.dimensions[remaining], gains[remaining])
            top_k = np.argpartition(acc_scores, -k)[-k:]
            candidates = np.flatnonzero(
                acc_scores + max_gains.sum() + epsilon
                >= float(self._scores(top_k, query).min())
            )
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(acc_scores)):
                break
            start = stop
        return candidates

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` vectors, breaking ties by smallest id."""
        candidates = self.possible_members(query, k)
        scores = self._scores(candidates, query)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_k]], scores[top_k]


def build_index(
    vectors_df: DataFrame, shard_postings: int = COMPONENTS_PER_SHARD
) -> BlockStore:
    """Build an index from ``vec_id, vector`` rows, where each vector is an array of integers of any size.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Missing components are treated
    as 0. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored. The same rules apply to
    the queries passed to :func:`search`.
    """

    def index_shard(shard: pa.Table) -> dict[str, np.ndarray]:
        return vars(Shard.build(shard["id"].to_numpy(), to_matrix(shard)))

    return write_shards(
        select_valid_vectors(vectors_df, "vec_id"), index_shard, shard_postings
    )


def search(
    index: BlockStore,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` largest inner products per ``query_id, vector`` row.

    Ties are broken by smallest ``vec_id``. With ``skip_own_id``, a query never matches the vector with the same id.
    The job fails if a returned score overflows 64 bits.
    """

    def to_query_arrays(block: pa.Table) -> dict[str, np.ndarray]:
        return {"ids": block["id"].to_numpy(), "components": to_matrix(block).ravel()}

    def find_hits(
        shard: Shard, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        ids, scores = shard.best(query, k + skip_own_id)
        hit_indexes = np.flatnonzero((ids != query_id) | (not skip_own_id))[:k]
        return (
            np.full(len(hit_indexes), query_id),
            ids[hit_indexes],
            scores[hit_indexes],
        )

    def search_shard(shard_arrays: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        shard = Shard(**shard_arrays)
        for block in query_blocks:
            query_matrix = resize_vectors(
                block["components"].reshape(len(block["ids"]), -1),
                shard.matrix.shape[1],
            )
            hits = [
                find_hits(shard, *query) for query in zip(block["ids"], query_matrix)
            ]
            query_ids, ids, scores = map(np.concatenate, zip(*hits))
            yield pa.record_batch(
                {"query_id": query_ids, "vec_id": ids, "score": to_score_array(scores)}
            )

    query_blocks = write_queries(
        select_valid_vectors(queries, "query_id"), to_query_arrays, block_queries
    )
    hits_df = index.flat_map(
        queries.sparkSession,
        search_shard,
        "query_id BIGINT, vec_id BIGINT, score BIGINT",
    )
    ranked_df = top_k_per_group(
        hits_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", assert_no_overflow("score"))
