"""Write tables as folders of evenly sized files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# On locally mounted paths, Hadoop's checksum files would double the file count.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# By default the JSON writer truncates timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Point lookups read whole pages and filter whole row groups, so make both smaller than the defaults.
_LOOKUP_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 2000,
    "parquet.block.size": 32 * 1024 * 1024,
    "parquet.bloom.filter.adaptive.enabled": "true",
    # Parquet v2 uses delta encoding for the sorted keys.
    "parquet.writer.version": "v2",
}


def write_folder(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    file_format: str = "parquet",
    rebalance: bool = True,
    clustered: bool = False,
    overlapping: bool = False,
    row_group_bytes: int | None = None,
) -> None:
    """Write ``df`` to a new folder. If the folder already exists, fail without modifying it.

    With ``rebalance``, a small partition becomes one file while a large one is split across as many tasks as it
    needs. With only a few partitions, disabling it avoids that shuffle by letting every task write to each partition.
    Sorting lets later scans skip most of each file.

    A ``clustered`` table is range-partitioned by the sort order, with Bloom filters on the first sort column.
    A selective scan on that column then skips most files and reads only a few pages of the rest. With
    ``overlapping`` ranges the shuffle is skipped, and such a scan reads a few pages from more files.

    ``row_group_bytes`` sets the row group size, which is the smallest file split that a task can read.
    """
    options = dict(_NO_CHECKSUM_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT)
    if clustered:
        df = df if overlapping else df.repartitionByRange(*partition_by, *sort_by)
        options |= _LOOKUP_PARQUET_OPTIONS | {
            f"parquet.bloom.filter.enabled#{sort_by[0]}": "true"
        }
    elif partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    if file_format == "parquet":
        options["compression"] = "zstd"
    if row_group_bytes:
        options["parquet.block.size"] = row_group_bytes
    df.write.format(file_format).options(**options).partitionBy(*partition_by).save(
        path
    )


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the written table."""
    write_folder(df, path, partition_by)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return restore_empty_partition_values(written_df, partition_by).select(*df.columns)


def restore_empty_partition_values(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Restore empty-string partition values, which Spark reads as null. Partition columns here are never null."""
    return df.fillna("", list(partition_by)) if partition_by else df
