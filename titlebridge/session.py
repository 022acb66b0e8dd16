"""Spark session configuration and parallelism helpers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

_MIN_CLUSTER_PARTITIONS = 200
_TASKS_PER_CORE = 3
_DYNAMIC_PRUNING_KEY = "spark.sql.optimizer.dynamicPartitionPruning.enabled"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

_DEFAULT_SPARK_CONF = {
    # Split a skewed join key across tasks even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when the partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Titles are small but expensive to process, so even a small shuffle should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Unlike the default encoding, this one supports predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Check each IN value against the Parquet page index, instead of scanning the values' whole min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": "200",
    # Keep streaming state on disk, and checkpoint only its changelog after each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the jobs' default configuration to a session without overriding explicitly set values."""
    # Streams keep one state store per shuffle partition, so use as few partitions as possible in local mode.
    num_partitions = (
        get_total_cores(spark)
        if is_local(spark)
        else max(_MIN_CLUSTER_PARTITIONS, _TASKS_PER_CORE * get_total_cores(spark))
    )
    defaults = _DEFAULT_SPARK_CONF | {
        "spark.sql.shuffle.partitions": str(num_partitions),
        # A link table has a partition per language pair; list them with one task per core, not one per partition.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_total_cores(spark)
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def reading_all_languages(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable dynamic partition pruning for a job that reads every language partition.

    To prune partitions, Spark replans the entire other side of a join for every scan, and a table with updates
    requires several scans.
    """
    previous_value = spark.conf.get(_DYNAMIC_PRUNING_KEY)
    spark.conf.set(_DYNAMIC_PRUNING_KEY, "false")
    try:
        yield
    finally:
        spark.conf.set(_DYNAMIC_PRUNING_KEY, previous_value)


@contextmanager
def reading_in_pieces(spark: SparkSession, size_bytes: int) -> Iterator[None]:
    """Temporarily cap the input partition size for a job with high row fan-out, unless a size is already set."""
    if spark.conf.get(_MAX_PARTITION_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, size_bytes)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_PARTITION_BYTES_KEY)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if automatic broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def repartition_for_parallelism(
    df: DataFrame, *cols: Column | str, tasks: int | None = None
) -> DataFrame:
    """Repartition ahead of a high fan-out or CPU-intensive step; ``tasks`` defaults to the shuffle partition count.

    Adaptive query execution sizes tasks by input bytes, and would coalesce these rows into too few partitions.
    """
    return df.repartition(tasks or get_shuffle_partitions(df.sparkSession), *cols)


def create_local_session(threads: int | str = "*", memory: str = "8g") -> SparkSession:
    """Create a configured local session for tests and experiments."""
    builder = (
        SparkSession.builder.master(f"local[{threads}]")
        .appName("titlebridge")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Every sort, aggregate and broadcast allocates at least one memory page, which by default can be up to 64 MB.
        .config("spark.buffer.pageSize", "4m")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure_session(spark)
