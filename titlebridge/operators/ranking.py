"""Top-k selection per group, without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so a group of any size contributes at most ``k``
    rows per task. This optimization applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def best(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, partition_by, order_by, 1, "_rank").drop("_rank")


def most_common(value_col: str, count_col: str) -> Column:
    """Return an aggregate that selects the value with the highest count, breaking ties by the smallest value."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))


def latest(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, treating null as the smallest value."""
    # Comparisons on the first sort column are cheap, so lead with the ID rather than a low-cardinality language.
    partition_by = sorted(key_cols, key=lambda name: not name.endswith("_id"))
    return best(df, partition_by, [F.desc(name) for name in order_by])
