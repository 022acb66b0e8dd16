"""Helpers for building small inputs and comparing results."""

import math
import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pathlib import Path
from pkgutil import iter_modules

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from titlebridge import queries
from titlebridge.sources import schemas

INPUT_SCHEMAS = {
    "dump_lines": schemas.DUMP_LINES_SCHEMA,
    "wiki_pages": schemas.PAGES_SCHEMA,
    "wiki_links": schemas.LINKS_SCHEMA,
    "manifests": schemas.MANIFESTS_SCHEMA,
    "lookup_requests": schemas.REQUESTS_SCHEMA,
    "lookup_picks": schemas.PICKS_SCHEMA,
    "typed_searches": schemas.TYPED_SEARCHES_SCHEMA,
    "link_changes": schemas.LINK_CHANGES_SCHEMA,
    "page_changes": schemas.PAGE_CHANGES_SCHEMA,
}


def discover_queries() -> dict:
    """Return every public function in the query modules that takes ``(spark, sf_dir)``, keyed by name."""
    modules = [
        import_module(f"{queries.__name__}.{module.name}")
        for module in iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if not name.startswith("_")
        and list(signature(function).parameters) == ["spark", "sf_dir"]
    }


def get_sample_folder(name: str) -> str:
    """Return the path of a shared sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(minutes: float = 0) -> datetime:
    """Return the UTC timestamp ``minutes`` after a fixed base time."""
    return datetime(2021, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def create_arrow_table(schema: str, records) -> pa.Table:
    """Create an Arrow table from dicts or tuples, filling omitted columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark: SparkSession, schema: str, records) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, records))


def write_inputs(folder: Path, **tables) -> str:
    """Write all input tables to a folder as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def create_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's input tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return [str(value) for value in row if not isinstance(value, float)], str(row)

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a list of tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        _to_sorted_rows(table),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_max_task_fraction(df: DataFrame) -> float:
    """Return the largest fraction of a DataFrame's rows produced by a single task, as a measure of skew."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute a DataFrame and return the number of rows written by each shuffle in its plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    row_counts, stack = [], [execution.executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += map(children.apply, range(children.size()))
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return row_counts


def _same(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding error."""
    assert (
        found.column_names == expected.column_names
    ), f"{found.column_names} != {expected.column_names}"
    for row, expected_row in zip(_to_sorted_rows(found), _to_sorted_rows(expected)):
        assert all(map(_same, row, expected_row)), f"{row} != {expected_row}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows != {expected.num_rows}"


def assert_same_index(refreshed, fresh) -> None:
    """Assert that a refreshed index equals a full rebuild, ignoring ``shards``, which may hold stale entries."""
    for table in ("documents", "postings", "vocabulary", "corpus"):
        columns = [
            name for name in getattr(refreshed, table).columns if name != "shards"
        ]
        assert rows(getattr(refreshed, table), *columns) == rows(
            getattr(fresh, table), *columns
        ), table
