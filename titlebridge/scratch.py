"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is reused, or that feeds the next iteration of a loop, is written out as Parquet and read back.
This truncates its lineage, makes it resilient to executor loss, and gives the optimizer accurate size statistics,
so that it is broadcast only when it really is small.
"""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from titlebridge.session import is_local
from titlebridge.sources.files import FileSystemClient
from titlebridge.sources.outputs import write_folder

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="titlebridge-"))
    return sc.getCheckpointDir()


@cache
def _get_run_folder(spark: SparkSession, root: str) -> str:
    return FileSystemClient(spark).temporary_folder(root, "titlebridge").path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing :func:`scratch_scope`, or the application, exits."""
    parent = _current_scope.get() or _get_run_folder(spark, _get_shared_root(spark))
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate in a long-running job."""
    folder = FileSystemClient(spark).temporary_folder(
        _get_shared_root(spark), "titlebridge"
    )
    token = _current_scope.set(folder.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.discard()


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back in ``session``, which defaults to the DataFrame's own."""
    spark = session or df.sparkSession
    path = new_scratch_path(spark, "table")
    write_folder(df, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Return the materialized ``df``, followed by numeric aggregates observed in the same pass (0 for empty input)."""
    observation = Observation()
    aliased_metrics = [metric.alias(f"measure_{i}") for i, metric in enumerate(metrics)]
    materialized_df = materialize(df.observe(observation, *aliased_metrics))
    return materialized_df, *(
        observation.get[f"measure_{i}"] or 0 for i in range(len(metrics))
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized ``df`` and its row count, computed in the same pass."""
    return materialize_with_metrics(df, F.count(F.lit(1)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), action)
            for action in actions
        ]
        return [future.result() for future in futures]
