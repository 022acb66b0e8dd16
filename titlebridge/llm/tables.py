"""Helpers for the input and intermediate tables of the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlebridge.scratch import materialize
from titlebridge.session import configure_session, get_total_cores
from titlebridge.sources.files import FileSystemClient

_BYTES_WORTH_A_SHUFFLE = 2 * 1024 * 1024
_TARGET_BYTES_PER_CORE = 32 * 1024 * 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``. Small tables with few files are repartitioned, since text processing is CPU-intensive."""
    path = f"{folder}/{name}.parquet"
    df = configure_session(spark).read.parquet(path)
    num_cores = get_total_cores(spark)
    is_small = (
        _BYTES_WORTH_A_SHUFFLE
        <= FileSystemClient(spark).size(path)
        < num_cores * _TARGET_BYTES_PER_CORE
    )
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes. Operators use it to choose a shard count."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def sort_for_determinism(docs: DataFrame) -> DataFrame:
    """Sort within partitions, for tasks where a record's shard depends on the other records in its slice.

    This ensures that a task retried after executor loss sends every record to the same shard.
    """
    return docs.sortWithinPartitions("doc_id", "text")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return the number of shards needed to stay within ``shard_size``, as a multiple of the shuffle partition count."""
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * max(ceil(total_size / shard_size / num_partitions), 1)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each write in the block, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and delete the shuffle files used to compute them."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the preceding rows in each group.

    The first of ``order_cols`` must split each group into buckets small enough for one task. Buckets are aggregated
    first, so each window partition contains only one bucket's rows or one total per bucket.
    """
    bucket_cols = [*group_cols, order_cols[0]]

    def sum_preceding(window: Window):
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(value_col)

    bucket_totals = rows.groupBy(*bucket_cols).agg(F.sum(value_col).alias(value_col))
    bucket_offsets = bucket_totals.select(
        *bucket_cols,
        sum_preceding(Window.partitionBy(*group_cols).orderBy(order_cols[0])).alias(
            output_col
        ),
    )
    return rows.join(bucket_offsets, bucket_cols).withColumn(
        output_col,
        F.col(output_col)
        + sum_preceding(Window.partitionBy(*bucket_cols).orderBy(*order_cols[1:])),
    )
