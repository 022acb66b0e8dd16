"""Split merged concepts into groups with at most one title per language while cutting few links.

Finding the minimum cut is NP-hard, so groups are merged greedily, following additive edge contraction (Keuper
et al., 2015). In each iteration, two groups with no language in common merge if each is the other's most strongly
linked neighbour, along with the groups whose best edge points to either of them. A local search then swaps titles
between groups until no swap reduces the number of cut links.

Each iteration is a few joins and aggregations over the active groups, with ties broken by title hashes. Clusters of
any size are therefore handled the same way, no task holds a whole cluster, and the cut is independent of partitioning.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.graph.components import connected_components, relabel_edges
from titlebridge.graph.titles import TitleGraph, with_node_numbers
from titlebridge.operators.joins import (
    materialize_with_stats,
    split_by_bloom_filter,
    prepare_for_skew_join,
)
from titlebridge.scratch import materialize, materialize_with_count

# MinHash signature length used to estimate the neighbour overlap between two groups.
_NEIGHBOUR_HASHES = 16


def _symmetrize_edges(edges: DataFrame, node_col: str, neighbour_col: str) -> DataFrame:
    return (
        edges.select("src", "dst", "links")
        .union(edges.select("dst", "src", "links"))
        .toDF(node_col, neighbour_col, "links")
    )


def _apply_label_changes(groups: DataFrame, changes: DataFrame) -> DataFrame:
    """Update ``node, lang, lot, label`` rows with the ``new_label`` from ``changes``, joining on its first column."""
    updated = groups.join(changes, changes.columns[0], "left").withColumn(
        "label", F.coalesce("new_label", "label")
    )
    return materialize(updated.select(*groups.columns))


def _find_mergeable_edges(
    edges: DataFrame, groups: DataFrame, group_attrs: DataFrame
) -> DataFrame:
    """Return one undirected edge for each pair of adjacent groups with no language in common."""
    return (
        relabel_edges(
            edges.select("src", "dst", "links"), groups.select("node", "label")
        )
        .filter(F.col("src") != F.col("dst"))
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(F.sum("links").alias("links"))
        .join(group_attrs.toDF("src", "src_langs", "src_lot"), "src")
        .join(group_attrs.toDF("dst", "dst_langs", "dst_lot"), "dst")
        .filter(~F.arrays_overlap("src_langs", "dst_langs"))
        .drop("src_langs", "dst_langs")
    )


def _select_best_edges(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each group's best edge as ``label, edge``, ranked by link count and then by neighbour overlap."""
    endpoint = F.explode(F.array("src", "dst")).alias("label")
    seeds = map(F.lit, range(_NEIGHBOUR_HASHES))
    hashes = [
        F.least(F.hash("src_lot", seed), F.hash("dst_lot", seed)) for seed in seeds
    ]
    signatures = prepare_for_skew_join(
        edges.select("*", endpoint).groupBy("label").agg(F.array(*map(F.min, hashes)))
    )
    with_signatures = edges.join(signatures.toDF("src", "src_hashes"), "src").join(
        signatures.toDF("dst", "dst_hashes"), "dst"
    )
    overlap = F.size(F.array_intersect("src_hashes", "dst_hashes")).alias("common")
    tiebreaker = F.xxhash64(
        F.col("src_lot").bitwiseXOR(F.col("dst_lot")), F.lit(iteration)
    ).alias("lot")
    scored = with_signatures.select(
        F.struct("links", overlap, tiebreaker, "src", "dst").alias("edge"), endpoint
    )
    return scored.groupBy("label").agg(F.max("edge").alias("edge"))


def _find_merges(best_edges: DataFrame, group_attrs: DataFrame) -> DataFrame:
    """Return ``label, new_label`` for mutual best pairs and for groups whose best edge points to such a pair.

    If several candidates share a language, the one with the best edge is merged and the others are deferred.
    """
    mutual_pairs = (
        best_edges.groupBy("edge.src", "edge.dst").count().filter(F.col("count") == 2)
    )
    merge_targets = mutual_pairs.select(
        F.explode(F.array("src", "dst")).alias("wanted"),
        F.col("src").alias("new_label"),
    )
    best_neighbour = F.when(
        F.col("label") == F.col("edge.src"), F.col("edge.dst")
    ).otherwise(F.col("edge.src"))
    candidates = (
        best_edges.join(group_attrs, "label")
        .withColumn("wanted", best_neighbour)
        .join(merge_targets, "wanted")
    )
    priority = F.struct("edge", "label", F.size("langs").alias("claims")).alias("claim")
    by_language = candidates.select(
        "new_label", F.explode("langs").alias("lang"), priority
    ).groupBy("new_label", "lang")
    win_counts = (
        by_language.agg(F.max("claim").alias("claim"))
        .groupBy("claim.label", "new_label", "claim.claims")
        .count()
    )
    return win_counts.filter(F.col("count") == F.col("claims")).select(
        "label", "new_label"
    )


def _merged(groups: DataFrame, best_edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply merges and return ``label, members``, the old labels as ``parts``, and ``open`` if the group had an edge."""
    joined = groups.join(best_edges, "label", "left").join(merges, "label", "left")
    grouped = joined.groupBy(
        F.coalesce("new_label", "label").alias("label"),
        F.col("edge").isNotNull().alias("open"),
    )
    return grouped.agg(
        F.flatten(F.collect_list("members")).alias("members"),
        F.collect_list("label").alias("parts"),
    )


def _grow(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge groups, each labelled with one of its nodes, until no adjacent groups can merge.

    A group with no mergeable neighbour can never gain one, so it is excluded from later iterations. Each group is
    stored as a single row, since it has at most one member per language.
    """
    members = F.collect_list(F.struct("node", "lang", "lot")).alias("members")
    active = materialize(groups.groupBy("label").agg(members))
    labels = groups.select("node", "label")
    finished = []
    for iteration in count():
        group_attrs = active.select(
            "label",
            F.col("members.lang").alias("langs"),
            F.array_min("members.lot").alias("lot"),
        )
        edges, edge_count = materialize_with_count(
            _find_mergeable_edges(edges, labels, group_attrs)
        )
        if not edge_count:
            return materialize(
                reduce(DataFrame.union, finished, active).select(
                    F.inline("members"), "label"
                )
            )
        best_edges = materialize(_select_best_edges(edges, iteration))
        merged = materialize(
            _merged(active, best_edges, _find_merges(best_edges, group_attrs))
        )
        finished.append(merged.filter(~F.col("open")).select(*active.columns))
        active = merged.filter("open").select(*active.columns)
        labels = merged.filter("open").select(F.explode("parts").alias("node"), "label")


def _find_improving_moves(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``node, new_label, move`` for swaps of same-language titles between groups that reduce the cut.

    A node can also move to a group with no title in its language. Each (group, language) slot is used only by its
    best move.
    """
    labelled = _symmetrize_edges(edges, "node", "other").join(
        groups.select("node", "label").toDF("other", "away"), "other"
    )
    link_counts = materialize(
        labelled.groupBy("node", "away").agg(F.sum("links").alias("node_away"))
    )
    candidates = link_counts.join(
        groups.withColumnRenamed("label", "home"), "node"
    ).filter(F.col("home") != F.col("away"))
    swap_partners = groups.select("node", "lang", "label").toDF("rival", "lang", "away")
    candidates = candidates.join(swap_partners, ["away", "lang"], "left")
    for node_col, group_col in (("node", "home"), ("rival", "home"), ("rival", "away")):
        count_col = f"{node_col}_{group_col}"
        candidates = candidates.join(
            link_counts.toDF(node_col, group_col, count_col),
            [node_col, group_col],
            "left",
        ).fillna(0, count_col)
    gain = (
        F.col("node_away")
        - F.col("node_home")
        + F.col("rival_home")
        - F.col("rival_away")
    )
    tiebreakers = groups.groupBy("label").agg(F.min("lot")).toDF("away", "away_lot")
    move = F.struct(
        gain.alias("saved"), "lot", "away_lot", "node", "away", "rival", "home"
    )
    improving = (
        candidates.filter(gain > 0)
        .join(tiebreakers, "away")
        .withColumn("label", F.explode(F.array("home", "away")))
    )
    best_moves = improving.groupBy("label", "lang").agg(F.max(move).alias("move"))
    accepted = best_moves.groupBy("move").count().filter(F.col("count") == 2)
    assignments = F.stack(F.lit(2), "move.node", "move.away", "move.rival", "move.home")
    return accepted.select(assignments.alias("node", "new_label"), "move")


def _apply_improving_moves(edges: DataFrame, groups: DataFrame) -> DataFrame | None:
    """Apply moves until none reduces the cut. Return the updated groups, or ``None`` if no move was applied."""
    for iteration in count():
        moves, move_count = materialize_with_count(_find_improving_moves(edges, groups))
        if not move_count:
            return groups if iteration else None
        # When two moves affect adjacent nodes, defer the lower-ranked one so the remaining gains stay additive.
        node_moves = moves.select("node", "move")
        conflicts = edges.join(node_moves.toDF("src", "one"), "src").join(
            node_moves.toDF("dst", "other"), "dst"
        )
        deferred = conflicts.select(F.least("one", "other").alias("move"))
        groups = _apply_label_changes(
            groups,
            moves.join(deferred, "move", "left_anti").select("node", "new_label"),
        )


def _relabel_by_component(edges: DataFrame, groups: DataFrame) -> DataFrame:
    labels = groups.select("node", "label")
    internal_edges = edges.join(labels.toDF("src", "label"), "src").join(
        labels.toDF("dst", "label"), ["dst", "label"]
    )
    components = connected_components(materialize(internal_edges)).toDF(
        "node", "new_label"
    )
    return _apply_label_changes(groups.withColumn("label", F.col("node")), components)


def _split_clusters(edges: DataFrame, titles: DataFrame) -> DataFrame:
    """Split complete clusters, given as ``node, lang, lot`` rows, into groups and return ``node, label``."""
    initial_groups = _grow(edges, titles.withColumn("label", F.col("node")))
    # Only groups incident to a cut edge can benefit from a move.
    cut_edges = relabel_edges(edges, initial_groups.select("node", "label")).filter(
        F.col("src") != F.col("dst")
    )
    groups = materialize(
        initial_groups.join(
            cut_edges.select(
                F.explode(F.array("src", "dst")).alias("label")
            ).distinct(),
            "label",
        )
    )
    finished = initial_groups.join(groups, "node", "left_anti")
    edges = materialize(
        edges.join(groups.select(F.col("node").alias("src")), "src", "left_semi")
    )
    while improved := _apply_improving_moves(edges, groups):
        # A move can disconnect a group or make a new merge possible.
        groups = _grow(edges, _relabel_by_component(edges, improved))
    return finished.unionByName(groups).select("node", "label")


def split_concepts(graph: TitleGraph) -> DataFrame:
    """Return ``node, label`` for all nodes. Nodes that share a label are connected and have distinct languages.

    A cluster with no duplicate language would merge into a single group anyway, so it skips the iterative algorithm.
    """
    titles = graph.nodes.select(
        "node", "lang", F.xxhash64("lang", "title").alias("lot")
    )
    clustered = titles.join(connected_components(graph.edges), "node", "left")
    clustered = materialize(
        clustered.select(
            *titles.columns, F.coalesce("component", "node").alias("label")
        )
    )
    duplicate_langs = (
        clustered.groupBy("label", "lang").count().filter(F.col("count") > 1)
    )
    conflict_labels = materialize(duplicate_langs.select("label").distinct())
    conflict_nodes = materialize_with_stats(
        clustered.join(conflict_labels, "label", "left_semi").select(*titles.columns)
    )
    edges = conflict_nodes.matching(
        graph.edges.withColumn("node", F.col("src")), ["node"]
    ).drop("node")
    conflict_free = clustered.join(conflict_labels, "label", "left_anti").select(
        "node", "label"
    )
    return materialize(
        conflict_free.union(_split_clusters(materialize(edges), conflict_nodes.rows))
    )


def _with_group_representative(groups: DataFrame) -> DataFrame:
    representatives = groups.groupBy("label").agg(
        F.min("node").alias("first"), F.count("*").alias("group_size")
    )
    return groups.join(representatives, "label").select("node", "first", "group_size")


def get_group_members(graph: TitleGraph, groups: DataFrame) -> DataFrame:
    """Return each title with its group's representative (the smallest title) and the group size."""
    memberships = _with_group_representative(groups).join(
        graph.named("first", "group_lang", "group_title"), "first"
    )
    return graph.nodes.join(memberships, "node").select(
        "lang", "title", "group_lang", "group_title", "group_size"
    )


def find_cut_links(graph: TitleGraph, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the ``links`` that cross between two ``groups``, identifying each group by its smallest title."""
    representatives = materialize(_with_group_representative(groups).drop("group_size"))
    cut_edges = graph.edges.join(
        representatives.toDF("src", "source_group"), "src"
    ).join(representatives.toDF("dst", "target_group"), "dst")
    cut_edges = materialize(
        cut_edges.filter(F.col("source_group") != F.col("target_group")).drop("links")
    )
    # Few links are cut, so pre-filter the titles and links to shuffle only those needed for the title lookup.
    cut_nodes = materialize_with_stats(
        cut_edges.select(
            F.explode(F.array(*cut_edges.columns)).alias("node")
        ).distinct()
    )
    nodes = materialize_with_stats(
        cut_nodes.matching(graph.nodes, ["node"]).select(*graph.nodes.columns)
    )
    group_cols = []
    for group in ("source_group", "target_group"):
        group_cols += [f"{group}_lang", f"{group}_title"]
        cut_edges = cut_edges.join(nodes.rows.toDF(*group_cols[-2:], group), group)
    links, _ = split_by_bloom_filter(
        links,
        nodes.rows.select("lang", "title").toDF("target_lang", "target_key"),
        nodes.count,
    )
    cut_links = with_node_numbers(links, nodes.rows).join(cut_edges, ["src", "dst"])
    return cut_links.select(
        "source_lang",
        "page_id",
        "target_lang",
        "source_title",
        "target_title",
        *group_cols,
    )
