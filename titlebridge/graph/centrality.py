"""PageRank on the title graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.graph.titles import TitleGraph
from titlebridge.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def compute_title_centrality(
    graph: TitleGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each title's in-degree (``in_edges``) and PageRank ``score`` after exactly ``iterations`` steps (min. 1).

    Most titles belong to wikis that are not stored, so they are dangling nodes with no outgoing edges. They affect
    other nodes only through their total score, which is one minus the total of the rest. All iterations but the
    last therefore run on the much smaller subgraph of non-dangling nodes.
    """
    node_count = max(graph.size, 1)
    non_dangling, non_dangling_count = materialize_with_count(
        graph.edges.groupBy("src").agg((1 / F.count("*")).alias("share"))
    )
    weighted_edges = graph.edges.join(non_dangling, "src").select("src", "dst", "share")
    # Zero-weight self-loops keep non-dangling nodes in the result when they have no incoming edges.
    self_loops = non_dangling.select(
        "src", F.col("src").alias("dst"), F.lit(0.0).alias("share")
    )
    subgraph_edges = materialize(
        weighted_edges.join(self_loops.select("dst"), "dst", "left_semi").unionByName(
            self_loops
        )
    )

    contribution_sum = F.sum(F.col("score") * F.col("share")).alias("received")
    scores = non_dangling.select("src", F.lit(1 / node_count).alias("score"))
    non_dangling_mass = non_dangling_count / node_count
    for _ in range(iterations - 1):
        base_score = (1 - damping * non_dangling_mass) / node_count
        contributions, total_contribution = materialize_with_metrics(
            subgraph_edges.join(scores, "src").groupBy("dst").agg(contribution_sum),
            F.sum("received"),
        )
        scores = contributions.select(
            F.col("dst").alias("src"),
            (base_score + damping * F.col("received")).alias("score"),
        )
        non_dangling_mass = (
            base_score * non_dangling_count + damping * total_contribution
        )

    final_contributions = (
        weighted_edges.join(scores, "src")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.count("*").alias("in_edges"), contribution_sum)
    )
    score = (1 - damping * non_dangling_mass) / node_count + damping * F.col("received")
    return (
        graph.nodes.join(final_contributions, "node", "left")
        .fillna(0)
        .select("lang", "title", "in_edges", score.alias("score"))
    )
