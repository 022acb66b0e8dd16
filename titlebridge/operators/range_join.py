"""Range join on strings, implemented with equi-joins only.

The values are treated as a trie. A value inside a range shares a prefix with one of the two bounds and then
branches off between them, at which point its entire subtree is in range. Each range therefore only checks the
branches along its two bounds, so the cost scales with the output size rather than with ranges times values.
All other branches are filtered out before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.operators.joins import materialize_with_stats


def _explode_depths(length: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), length))


def range_join(
    ranges: DataFrame, values: DataFrame, scope_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Join ``ranges`` to ``values`` on ``scope_cols`` where ``value_col`` is between ``low`` and ``high`` inclusive."""
    low = F.col("low")
    high = F.col("high")
    depth = F.col("depth")
    branch = F.col("branch")

    # At a value's maximum depth, branch equals stem and represents the exact value rather than a subtree.
    value_edges = (
        values.withColumn("depth", _explode_depths(F.length(value_col)))
        .withColumns(
            {"stem": F.left(value_col, depth), "branch": F.left(value_col, depth + 1)}
        )
        .drop("depth")
    )
    edge_key = ["branch", "stem", *scope_cols]

    bounds_diverge = (F.left(low, depth + 1) != F.left(high, depth + 1)) | (
        depth == F.length(low)
    )
    bound_prefixes = materialize_with_stats(
        ranges.filter(low <= high)
        .withColumn("depth", _explode_depths(F.greatest(F.length(low), F.length(high))))
        .filter(bounds_diverge)
        .withColumn(
            "stem",
            F.explode(
                F.array_distinct(F.array(F.left(low, depth), F.left(high, depth)))
            ),
        )
        .filter(F.length("stem") == depth)
        .drop("depth")
    )
    not_bound_prefix = ~low.startswith(branch) & ~high.startswith(branch)
    in_range = branch.between(low, high) & (
        not_bound_prefix | (branch == F.col("stem"))
    )
    candidate_edges = bound_prefixes.screen(
        value_edges.select(*edge_key), ["stem", *scope_cols]
    ).distinct()
    matched_edges = materialize_with_stats(
        bound_prefixes.rows.join(
            candidate_edges.hint("merge"), ["stem", *scope_cols]
        ).filter(in_range)
    )
    return matched_edges.rows.join(
        matched_edges.screen(value_edges, edge_key).hint("merge"), edge_key
    ).drop("stem", "branch")
