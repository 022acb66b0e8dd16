"""Shortest-path translation using multi-source breadth-first search (BFS) from all titles of a language."""

from collections import defaultdict
from functools import reduce
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.graph.components import (
    MAX_TASK_EDGES,
    group_by_key_bucket,
    split_by_component_size,
)
from titlebridge.graph.titles import TitleGraph
from titlebridge.languages import MAIN_LANGS, Langs
from titlebridge.scratch import materialize, materialize_with_count

_UNREACHED = -1


def _run_local_bfs(arcs: pd.DataFrame) -> pd.DataFrame:
    """Run an in-memory BFS over complete small components, starting from the arcs that already have a seed."""
    neighbors, frontier = defaultdict(list), {}
    for src, dst, seed in zip(
        *(arcs[name].tolist() for name in ("src", "dst", "seed"))
    ):
        neighbors[src].append(dst)
        if seed != _UNREACHED:
            frontier[src] = seed
    visited, hops = {}, 0
    while frontier:
        next_frontier, hops = {}, hops + 1
        for src, seed in frontier.items():
            for dst in neighbors[src]:
                if dst not in visited:
                    next_frontier[dst] = min(seed, next_frontier.get(dst, seed))
        visited |= {node: (node, seed, hops) for node, seed in next_frontier.items()}
        frontier = next_frontier
    return pd.DataFrame(
        list(visited.values()), columns=["node", "seed", "hops"], dtype="int64"
    )


def _search_small_components(
    arcs: DataFrame, arc_count: int, frontier: DataFrame, max_task_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes of small components with their hops from the frontier, and the arcs of large components."""
    small_arcs, large_arcs = split_by_component_size(arcs, max_task_edges)
    small_arcs = small_arcs.join(frontier.toDF("src", "seed"), "src", "left").fillna(
        _UNREACHED, ["seed"]
    )
    buckets = group_by_key_bucket(small_arcs, "component", arc_count, max_task_edges)
    local_results = buckets.applyInPandas(
        _run_local_bfs, "node BIGINT, seed BIGINT, hops INT"
    )
    return local_results, large_arcs.select("src", "dst")


def find_nearest_seeds(
    arcs: DataFrame, frontier: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return ``node, seed, hops`` for each node reachable from a seed, breaking ties by the smallest seed.

    ``frontier`` holds ``node, seed`` for the nodes at one hop; ``arcs`` holds the ``src, dst`` arcs into all farther
    nodes. Each hop is a join and prunes the arcs into newly visited nodes, which splits the remaining graph into
    smaller components. After 1, 2, 4, ... hops, components that fit in a task are finished with an in-memory BFS,
    so a long path does not cost one Spark job per link.
    """
    results = []
    for hops in count(1):
        results.append(frontier.withColumn("hops", F.lit(hops)))
        arcs, arc_count = materialize_with_count(arcs)
        if arc_count and hops.bit_count() == 1:
            local_results, large_arcs = _search_small_components(
                arcs, arc_count, frontier, max_task_edges
            )
            results.append(local_results.withColumn("hops", F.col("hops") + hops))
            arcs, arc_count = materialize_with_count(large_arcs)
        if not arc_count:
            break
        candidates_by_node = arcs.join(frontier.toDF("src", "seed"), "src").groupBy(
            F.col("dst").alias("node")
        )
        frontier, frontier_size = materialize_with_count(
            candidates_by_node.agg(F.min("seed").alias("seed"))
        )
        if not frontier_size:
            break
        arcs = arcs.join(
            frontier.select(F.col("node").alias("dst")), "dst", "left_anti"
        )
    return reduce(DataFrame.unionByName, results)


def _expand_first_hop(
    graph: TitleGraph, main_langs: Langs
) -> tuple[DataFrame, DataFrame]:
    """Build the arcs and frontier for :func:`find_nearest_seeds`, with distinct node ids in each layer.

    The first hop visits most of the graph, so it runs before the arcs are replicated per layer. Each language has
    a contiguous range of node ids, so seeds are identified by a range check instead of a join.
    """
    num_layers = len(main_langs)
    seeds = graph.nodes.where(F.col("lang").isin(*main_langs))
    id_ranges = {
        lang: bounds
        for lang, *bounds in seeds.groupBy("lang")
        .agg(F.min("node"), F.max("node"))
        .collect()
    }

    def is_seed(node_col: str, lang: str) -> Column:
        return (
            F.col(node_col).between(*id_ranges[lang])
            if lang in id_ranges
            else F.lit(False)
        )

    def encode_layered_id(node_col: str) -> Column:
        return (F.col(node_col) * num_layers + F.col("layer")).alias(node_col)

    lang_by_seed_col = {f"seed_{layer}": lang for layer, lang in enumerate(main_langs)}
    arcs = graph.edges.select("src", "dst").union(graph.edges.select("dst", "src"))
    seed_exprs = {
        name: F.when(is_seed("src", lang) & ~is_seed("dst", lang), F.col("src"))
        for name, lang in lang_by_seed_col.items()
    }
    candidates = arcs.withColumns(seed_exprs).dropna(
        how="all", subset=list(lang_by_seed_col)
    )
    first_hop = materialize(
        candidates.groupBy("dst").agg(
            *(F.min(name).alias(name) for name in lang_by_seed_col)
        )
    )
    frontier = first_hop.select(
        "dst", F.posexplode(F.array(*lang_by_seed_col)).alias("layer", "seed")
    ).dropna()

    unvisited_flags = (
        F.isnull(name) & ~is_seed("dst", lang)
        for name, lang in lang_by_seed_col.items()
    )
    layered_arcs = arcs.join(first_hop, "dst", "left").select(
        "*", F.posexplode(F.array(*unvisited_flags)).alias("layer", "open")
    )
    remaining_arcs = layered_arcs.where("open").select(
        encode_layered_id("src"), encode_layered_id("dst")
    )
    return remaining_arcs, frontier.select(
        encode_layered_id("dst").alias("node"), encode_layered_id("seed")
    )


def translation_hops(
    graph: TitleGraph,
    main_langs: Langs = MAIN_LANGS,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """For each title, return the nearest title in every other main language and its distance in hops.

    The graph is replicated into one layer per main language, so that all searches share the same Spark jobs.
    """

    def decode_layered_id(node_col: str) -> Column:
        return F.expr(f"{node_col} DIV {len(main_langs)}").alias(node_col)

    nearest_seeds = find_nearest_seeds(
        *_expand_first_hop(graph, main_langs), max_task_edges
    )
    seeds = graph.named("seed", "target_lang", "target_title").where(
        F.col("target_lang").isin(*main_langs)
    )
    return (
        nearest_seeds.select(
            decode_layered_id("node"), decode_layered_id("seed"), "hops"
        )
        .join(graph.nodes, "node")
        .join(seeds, "seed")
        .select("lang", "title", "target_lang", "target_title", "hops")
    )
