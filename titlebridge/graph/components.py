"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its neighbor with the lowest seeded hash, which shrinks the graph by a constant
factor regardless of its diameter. A high-degree node's edges are only grouped in aggregations that combine map-side.
"""

from collections.abc import Iterator
from itertools import count
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from titlebridge.scratch import materialize, materialize_with_count
from titlebridge.session import get_total_cores, repartition_for_parallelism

# Maximum number of edges of one connected component that a single task holds in memory.
MAX_TASK_EDGES = 500_000


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels; ``labels`` has two columns, node and label."""
    for endpoint in ("src", "dst"):
        edges = (
            edges.join(labels.toDF(endpoint, "label"), endpoint)
            .withColumn(endpoint, F.col("label"))
            .drop("label")
        )
    return edges


def compose_label_mappings(
    first_mapping: DataFrame, second_mapping: DataFrame
) -> DataFrame:
    """Compose two ``node, label`` mappings. Labels missing from the second mapping are left unchanged."""
    joined = first_mapping.join(second_mapping.toDF("label", "later"), "label", "left")
    return joined.select("node", F.coalesce("later", "label").alias("label"))


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for src, dst in zip(batch["src"].tolist(), batch["dst"].tolist()):
            parents[find_root(src)] = find_root(dst)
    yield pd.DataFrame(
        {"node": list(parents), "label": [find_root(node) for node in parents]},
        dtype="int64",
    )


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return ``node, component`` for every endpoint of the ``src, dst`` edges; a component's id is one of its nodes.

    The graph is contracted until at most ``max_task_edges`` edges remain, then a single task runs union-find on them.
    """

    def hash_node(node_col: str, seed: int) -> Column:
        return F.xxhash64(node_col, F.lit(seed))

    mappings = []
    for seed in count():
        candidates = edges.select(F.explode(F.array("src", "dst")).alias("node"), "src")
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(
                    F.min_by("src", hash_node("src", seed)).alias("label")
                )
            )
        )
        contracted = relabel_edges(edges.select("src", "dst"), mappings[-1]).where(
            F.col("src") != F.col("dst")
        )
        src_has_lower_hash = hash_node("src", seed + 1) < hash_node("dst", seed + 1)
        endpoints = F.when(src_has_lower_hash, F.array("src", "dst")).otherwise(
            F.array("dst", "src")
        )
        edges, edge_count = materialize_with_count(
            contracted.select(
                endpoints[0].alias("src"), endpoints[1].alias("dst")
            ).distinct()
        )
        if edge_count <= max_task_edges:
            break
    labels = (
        edges.repartition(1).mapInPandas(_union_find, "node BIGINT, label BIGINT")
        if edge_count
        else mappings.pop()
    )
    for mapping in reversed(mappings):
        labels = compose_label_mappings(mapping, labels)
    return labels.withColumnRenamed("label", "component")


def split_by_component_size(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> tuple[DataFrame, DataFrame]:
    """Label edges with their ``component`` and return two DataFrames: components that fit in one task, and the rest."""
    components = connected_components(edges, max_task_edges).withColumnRenamed(
        "node", "src"
    )
    labeled_edges = materialize(edges.join(components, "src"))
    large_components = materialize(
        labeled_edges.groupBy("component")
        .count()
        .where(F.col("count") > max_task_edges)
        .drop("count")
    )
    return labeled_edges.join(
        large_components, "component", "left_anti"
    ), labeled_edges.join(large_components, "component", "left_semi")


def group_by_key_bucket(
    df: DataFrame, key: str, total_rows: int, max_task_edges: int
) -> GroupedData:
    """Group rows by a hash bucket of ``key``, batching many small keys per group to reduce Python UDF calls."""
    num_buckets = max(
        ceil(total_rows / max(max_task_edges, 1)), 4 * get_total_cores(df.sparkSession)
    )
    return repartition_for_parallelism(
        df.withColumn("bundle", F.pmod(F.xxhash64(key), F.lit(num_buckets))), "bundle"
    ).groupBy("bundle")
