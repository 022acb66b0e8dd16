"""Tab-separated exports: one ``id<TAB>title`` line per row, with language codes stored only in the partition path.

Lines are written and read as plain text, so values are never quoted, escaped, trimmed or parsed as null.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.functions.literals import literal_table
from titlebridge.scratch import run_concurrently
from titlebridge.sources.files import FileSystemClient
from titlebridge.sources.outputs import write_folder


@dataclass(frozen=True)
class TsvLayout:
    """The partition columns (``codes``) and title column of a TSV export."""

    codes: tuple[str, ...]
    title: str


PAGE_TSV_LAYOUT = TsvLayout(("lang",), "title")
LINK_TSV_LAYOUT = TsvLayout(("source_lang", "target_lang"), "target_title")


def write_tsv(df: DataFrame, layout: TsvLayout, folder: str) -> None:
    """Export to ``folder/lines``; rows with an invalid title or partition value go to ``folder/rejected`` as Parquet."""
    is_valid = ~F.col(layout.title).rlike(r"[\t\r\n]")
    for partition_col in layout.codes:
        is_valid &= F.col(partition_col) != ""
    lines = df.filter(is_valid).select(
        *layout.codes, F.concat_ws("\t", "page_id", layout.title).alias("value")
    )
    run_concurrently(
        df.sparkSession,
        lambda: write_folder(
            lines, f"{folder}/lines", layout.codes, file_format="text"
        ),
        lambda: write_folder(
            df.filter(~is_valid.eqNullSafe(True)), f"{folder}/rejected"
        ),
    )


def read_tsv(
    spark: SparkSession, layout: TsvLayout, folder: str, **partition_filters: str
) -> DataFrame:
    """Read a TSV export. Filters such as ``lang="cs"`` prune partitions; missing partitions return no rows."""
    schema = ", ".join(f"{name} STRING" for name in ("value", *layout.codes))
    path = f"{folder}/lines"
    lines = spark.read.schema(schema).text(path)
    if not any(entry.is_folder for entry in FileSystemClient(spark).entries(path)):
        # With no partition directories, the text source would treat the partition columns as data columns.
        lines = literal_table(spark, [], schema)
    for partition_col, value in partition_filters.items():
        lines = lines.filter(F.col(partition_col) == value)
    fields = F.split("value", "\t", 2)
    return lines.select(
        *layout.codes,
        fields[0].cast("bigint").alias("page_id"),
        fields[1].alias(layout.title),
    )
