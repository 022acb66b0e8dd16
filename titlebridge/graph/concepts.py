"""Cluster transitively linked titles into concepts, and detect concepts merged by incorrect links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.graph.components import MAX_TASK_EDGES, connected_components
from titlebridge.graph.titles import TitleGraph
from titlebridge.operators.ranking import most_common
from titlebridge.scratch import materialize

_CLUSTER_KEY = ["cluster_lang", "cluster_title"]


def find_concept_clusters(
    graph: TitleGraph, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return each title with its cluster's representative (the smallest title) and size."""
    components = materialize(connected_components(graph.edges, max_task_edges))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("cluster_size")
    )
    labeled_clusters = clusters.join(graph.named("first", *_CLUSTER_KEY), "first")
    return (
        graph.nodes.join(components, "node")
        .join(labeled_clusters, "component")
        .select("lang", "title", *_CLUSTER_KEY, "cluster_size")
    )


def find_concept_conflicts(
    graph: TitleGraph, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return the clusters with multiple titles in one language, along with the language that has the most."""
    members = graph.nodes.join(
        connected_components(graph.edges, max_task_edges), "node"
    )
    lang_counts = members.groupBy("component", "lang").agg(
        F.count("*").alias("titles"), F.min("node").alias("first")
    )
    clusters = lang_counts.groupBy("component").agg(
        F.min("first").alias("first"),
        F.sum("titles").alias("titles"),
        F.count("*").alias("langs"),
        F.count_if(F.col("titles") > 1).alias("conflict_langs"),
        most_common("lang", "titles").alias("worst_lang"),
        F.max("titles").alias("worst_titles"),
    )
    conflicts = clusters.filter(F.col("conflict_langs") > 0)
    return (
        graph.named("first", *_CLUSTER_KEY)
        .join(conflicts, "first")
        .drop("first", "component")
    )
