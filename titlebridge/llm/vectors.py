"""Integer-valued vectors, exact inner products, and the block storage used for vector search.

Components are stored as doubles, which represent every quantised float exactly, regardless of magnitude.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.llm.shared_files import exists, map_arrays, create_folder, write_arrays
from titlebridge.llm.tables import freeing_shuffles, get_shuffle_partitions
from titlebridge.operators.ranking import best
from titlebridge.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    new_scratch_path,
)
from titlebridge.session import get_total_cores, repartition_for_parallelism

COMPONENTS_PER_SHARD = 1_000_000
QUERIES_PER_BLOCK = 1024

# Number of random hyperplanes used for locality-sensitive hashing (LSH), which groups similar vectors together.
_NUM_HYPERPLANES = 32

Arrays = dict[str, np.ndarray]

# Below this limit, consecutive doubles are at most one apart, so integers are represented exactly.
_EXACT_DOUBLE_LIMIT = 2.0**52


def quantise_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null and non-finite components are preserved."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < _EXACT_DOUBLE_LIMIT, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(embedding, quantise_component)


def select_valid_vectors(
    df: DataFrame, id_column: str, *extra_columns: str
) -> DataFrame:
    """Select ``id, vector`` and the integer ``extra_columns``, dropping rows with null or non-finite values."""
    long_columns = [
        F.col(id_column).cast("long").alias("id"),
        *(F.col(name).cast("long") for name in extra_columns),
    ]
    vectors = df.select(*long_columns, F.col("vector").cast("array<double>")).dropna()
    return vectors.filter(
        F.forall("vector", lambda component: F.abs(component) < float("inf"))
    )


def to_matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column to a zero-padded matrix."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def resize_vectors(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``width``, the dimension of the vectors they will be multiplied with."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(width - matrix.shape[1], 0))))


def exact_inner_products(
    matrix: np.ndarray, norms: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Compute each row's inner product with ``query``, falling back to Python integers where doubles could round."""
    products = matrix @ query
    large_rows = np.flatnonzero(norms * np.linalg.norm(query) >= _EXACT_DOUBLE_LIMIT)
    products[large_rows] = 0
    products = products.astype(np.int64)
    if len(large_rows):
        products = products.astype(object)
        products[large_rows] = [
            sum(int(a) * int(b) for a, b in zip(row, query))
            for row in matrix[large_rows]
        ]
    return products


def to_score_array(scores: np.ndarray) -> pa.Array:
    """Convert scores to an int64 array, raising if any is too large.

    Scores below the int64 range become null, since they may still be outranked; see :func:`assert_no_overflow`.
    """
    if scores.dtype == object and max(scores, default=0) >= 2**63:
        raise OverflowError("a score does not fit 64 bits")
    return pa.array(
        np.where(scores < -(2**63), None, scores) if scores.dtype == object else scores,
        pa.int64(),
    )


def assert_no_overflow(score_column: str) -> Column:
    """Return the score column, failing the query if a null from :func:`to_score_array` reaches the result."""
    return F.coalesce(
        score_column, F.raise_error("a score does not fit 64 bits")
    ).alias(score_column)


@dataclass(frozen=True)
class BlockStore:
    """Rows partitioned into ``count`` files of named arrays in the shared scratch folder.

    During a search, each task is assigned some shards and streams through the query blocks one at a time, so neither
    shards nor queries are replicated by a shuffle.
    """

    folder: str
    count: int

    def file(self, block_id: int) -> str:
        return f"{self.folder}/{block_id}.arrow"

    def _opened(self, block_ids: Iterable[int]) -> Iterator[Arrays]:
        return map(map_arrays, filter(exists, map(self.file, block_ids)))

    def __iter__(self) -> Iterator[Arrays]:
        return self._opened(range(self.count))

    def flat_map(
        self,
        spark: SparkSession,
        func: Callable[[Arrays], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to every block and return the resulting rows. Each block is read by a single task."""

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in self._opened(
                block_id for batch in batches for block_id in batch["id"].to_pylist()
            ):
                yield from func(block)

        num_tasks = min(self.count, get_shuffle_partitions(spark))
        return spark.range(self.count, numPartitions=num_tasks).mapInArrow(
            process_blocks, schema
        )


def _lsh_signature() -> Column:
    """Compute which side of each hyperplane a vector is on. Smaller angles tend to give longer common prefixes."""

    def signature_bit(plane: Column) -> Column:
        terms = F.transform(
            "vector", lambda component, index: component * F.hash(plane, index)
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) > 0

    return F.transform(F.sequence(F.lit(1), F.lit(_NUM_HYPERPLANES)), signature_bit)


def _assign_blocks(df: DataFrame, num_blocks: int, by_nearness: bool) -> DataFrame:
    """Add each row's block ``number``. Skewed LSH buckets are split by id, so duplicate vectors can span blocks."""
    if by_nearness:
        return df.repartitionByRange(num_blocks, _lsh_signature(), "id").withColumn(
            "number", F.spark_partition_id().cast("long")
        )
    return df.withColumn("number", F.pmod(F.xxhash64("id"), F.lit(num_blocks)))


def _write_blocks(
    df: DataFrame,
    to_arrays: Callable[[pa.Table], Arrays],
    num_blocks: int,
    by_nearness: bool = False,
) -> BlockStore:
    """Deduplicate by ``id``, keeping the smallest row, and write ``to_arrays`` of each block sorted by ``id``."""
    store = BlockStore(
        create_folder(df.sparkSession, new_scratch_path(df.sparkSession, "vectors")),
        num_blocks,
    )

    def write_block(block: pa.Table) -> pa.Table:
        write_arrays(store.file(block["number"][0]), to_arrays(block.sort_by("id")))
        return block.select(["number"]).slice(0, 1)

    assigned = _assign_blocks(
        best(df, ["id"], df.columns[::-1]), num_blocks, by_nearness
    )
    written = (
        repartition_for_parallelism(assigned, "number")
        .groupBy("number")
        .applyInArrow(write_block, "number BIGINT")
    )
    with freeing_shuffles(df.sparkSession):
        _, max_block_id = materialize_with_metrics(written, F.max("number"))
    # Range partitioning may not produce the requested number of partitions.
    return replace(store, count=max_block_id + 1)


def write_shards(
    df: DataFrame, to_arrays: Callable[[pa.Table], Arrays], components_per_shard: int
) -> BlockStore:
    """Write :func:`select_valid_vectors` rows in shards of about the given size, with at least one shard per core."""
    num_components = df.agg(F.count("*") * F.max(F.size("vector"))).first()[0] or 0
    return _write_blocks(
        df,
        to_arrays,
        max(
            ceil(num_components / components_per_shard),
            get_total_cores(df.sparkSession),
        ),
    )


def write_queries(
    df: DataFrame,
    to_arrays: Callable[[pa.Table], Arrays],
    queries_per_block: int,
    by_nearness: bool = False,
) -> BlockStore:
    """Write :func:`select_valid_vectors` rows in blocks of about ``queries_per_block`` rows.

    With ``by_nearness``, similar vectors tend to share a block.
    """
    df, num_queries = materialize_with_count(df)
    return _write_blocks(
        df, to_arrays, max(ceil(num_queries / queries_per_block), 1), by_nearness
    )
