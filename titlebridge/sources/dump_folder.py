"""Read a folder of SQL dumps into a DataFrame of lines, and write it back.

A dump is a plain or gzip file. A large dump may instead be a partition directory ``file_name=<its name>``
of part files ordered by name, which is the layout that :func:`write_dump_folder` uses for every file.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlebridge.functions.dumps import DUMP_NAME_PATTERN
from titlebridge.functions.literals import literal_table
from titlebridge.session import repartition_for_parallelism
from titlebridge.sources.files import FileEntry, FileSystemClient

_PARTITION_DIR_PREFIX = "file_name="
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LINES_SCHEMA = "file_name STRING, line_no STRUCT<part: STRING, offset: BIGINT, serial: BIGINT>, line_bytes BINARY"

# Once parsed into rows with position metadata, a line's tuples take about ten times its raw size.
_PARSED_BYTES_PER_TASK = 8 * 1024 * 1024
_GZIP_RATIO = 4


@dataclass(frozen=True)
class DumpFile:
    """A file in a dump folder. ``lang`` and ``table`` are None unless it is a page or link dump."""

    name: str
    lang: str | None
    table: str | None
    entry: FileEntry

    @property
    def fingerprint(self) -> str:
        """The size and modification time, used to detect when the file is downloaded again."""
        return f"{self.entry.size}@{self.entry.modified_ms}"


def list_dump_folder(spark: SparkSession, folder: str) -> list[DumpFile]:
    """List the files in ``folder`` and classify them by name, skipping those that Spark treats as hidden."""
    fs = FileSystemClient(spark)
    if not fs.exists(folder):
        raise FileNotFoundError(folder)
    dump_files = []
    for entry in fs.entries(folder):
        if entry.is_folder and entry.name.startswith(_PARTITION_DIR_PREFIX):
            name = unquote(entry.name.removeprefix(_PARTITION_DIR_PREFIX)).replace(
                _HIVE_DEFAULT_PARTITION, ""
            )
        elif entry.is_folder or entry.name.startswith(("_", ".")):
            continue
        else:
            name = entry.name
        match = re.fullmatch(DUMP_NAME_PATTERN, name)
        dump_files.append(
            DumpFile(name, *(match.groups() if match else (None, None)), entry)
        )
    return dump_files


def read_dump_lines(spark: SparkSession, files: Sequence[DumpFile]) -> DataFrame:
    """Read the lines of ``files`` as ``file_name, line_no, line_bytes``.

    Tasks read file splits independently, so ``line_no`` is a struct that sorts in line order rather
    than a number. :func:`assign_line_numbers` converts it to a sequential number.
    """
    partition_dirs = [file.entry.path for file in files if file.entry.is_folder]
    file_paths = [file.entry.path for file in files if not file.entry.is_folder]
    decoded_name = F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    )
    scans = []
    if plain_paths := [path for path in file_paths if not path.endswith(".gz")]:
        scans.append(_scan(spark, plain_paths, decoded_name))
    if gzip_paths := [path for path in file_paths if path.endswith(".gz")]:
        # Gzip is not splittable, so one task reads each file; repartition to parse it in parallel.
        scans.append(
            repartition_for_parallelism(
                _scan(spark, gzip_paths, decoded_name), "line_no"
            )
        )
    if partition_dirs:
        scans.append(
            _scan(
                spark,
                partition_dirs,
                F.coalesce("file_name", F.lit("")),
                "value STRING, file_name STRING",
            )
        )
    return (
        reduce(DataFrame.unionByName, scans)
        if scans
        else literal_table(spark, [], _LINES_SCHEMA)
    )


def estimate_parse_tasks(spark: SparkSession, files: Sequence[DumpFile]) -> int:
    """Estimate the number of tasks needed to parse ``files`` without any task holding too many tuples."""
    sizes = (
        (
            FileSystemClient(spark).size(file.entry.path)
            if file.entry.is_folder
            else file.entry.size
        )
        for file in files
    )
    uncompressed_bytes = sum(
        size * (_GZIP_RATIO if file.name.endswith(".gz") else 1)
        for file, size in zip(files, sizes)
    )
    return uncompressed_bytes // _PARSED_BYTES_PER_TASK + 1


def estimate_scan_tasks(spark: SparkSession, files: Sequence[DumpFile]) -> int:
    """Return the number of tasks used to scan the splittable files in ``files``."""
    splittable_files = [
        file for file in files if file.entry.is_folder or not file.name.endswith(".gz")
    ]
    return (
        read_dump_lines(spark, splittable_files).rdd.getNumPartitions()
        if splittable_files
        else 0
    )


def _scan(
    spark: SparkSession,
    paths: list[str],
    file_name: Column,
    schema: str = "value STRING",
) -> DataFrame:
    reader = spark.read.schema(schema).option("basePath", paths[0].rsplit("/", 1)[0])
    lines_df = reader.text(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths], lineSep="\n"
    )
    line_no = F.struct(
        F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return lines_df.select(
        file_name.alias("file_name"),
        line_no.alias("line_no"),
        F.col("value").cast("binary").alias("line_bytes"),
    )


def assign_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file to the output of :func:`read_dump_lines`, using per-split line counts."""
    split_key = ["file_name", "part", "offset"]
    lines_df = lines_df.select("file_name", "line_no.*", "line_bytes")
    splits_df = lines_df.groupBy(*split_key).agg(
        F.count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    preceding_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("part", "offset")
    ) - F.col("size")
    shifts_df = splits_df.select(
        *split_key, (preceding_lines + 1 - F.col("first_serial")).alias("shift")
    )
    line_no = F.col("serial") + F.col("shift")
    return lines_df.join(shifts_df, split_key).select(
        "file_name", line_no.alias("line_no"), "line_bytes"
    )


def write_dump_folder(lines_df: DataFrame, folder: str) -> None:
    """Restore a download folder from its archived table of lines, compressing ``.gz`` files with gzip."""
    is_gzip = F.col("file_name").endswith(".gz")
    for condition, compression, mode in (
        (~is_gzip, "none", "errorifexists"),
        (is_gzip, "gzip", "append"),
    ):
        sorted_df = lines_df.filter(condition).orderBy("file_name", "line_no")
        text_df = sorted_df.select("file_name", F.col("line_bytes").cast("string"))
        text_df.write.mode(mode).partitionBy("file_name").text(
            folder, compression=compression
        )
