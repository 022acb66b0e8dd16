"""Test graph jobs on topologies missing from the sample data, with task limits low enough to hit every code path."""

from collections import Counter
from random import Random

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    rows,
    create_duckdb_connection,
    write_inputs,
)
from titlebridge.graph.components import connected_components
from titlebridge.graph.hops import translation_hops
from titlebridge.graph.splitting import split_concepts
from titlebridge.graph.titles import build_title_graph
from titlebridge.queries import graphs
from titlebridge.queries.sql import build_statement
from titlebridge.sources.inputs import InputTables


def reference_components(edges) -> set[frozenset]:
    groups = {}
    for a, b in edges:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups |= dict.fromkeys(merged, merged)
    return set(groups.values())


def collect_groups(node_labels) -> set[frozenset]:
    groups = {}
    for node, label in node_labels:
        groups.setdefault(label, set()).add(node)
    return set(map(frozenset, groups.values()))


def write_wiki_from_edges(folder, edges) -> str:
    """Write input tables with one link per edge, where each node is a (language, page ID) tuple."""
    pages = [
        (lang, page_id, 0, f"T{page_id}", False, 1)
        for lang, page_id in {node for edge in edges for node in edge}
    ]
    links = [(*source, lang, f"T{page_id}") for source, (lang, page_id) in edges]
    return write_inputs(folder, wiki_pages=pages, wiki_links=links)


def build_round_trip_edges(page_ids):
    """Build edges so that each cs -> fi -> cs round trip leads to the next page ID in the sequence."""
    outbound = [(("cs", page_id), ("fi", page_id)) for page_id in page_ids[:-1]]
    return outbound + [
        (("fi", page_id), ("cs", next_id))
        for page_id, next_id in zip(page_ids, page_ids[1:])
    ]


@pytest.mark.parametrize("max_task_edges", [0, 10_000])
def test_connected_components_on_long_chain_hub_and_random_edges(spark, max_task_edges):
    rng = Random(0)
    edges = [(node, node + 1) for node in range(300)] + [
        (node, 1000) for node in range(1001, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(400)
    ]
    actual = connected_components(
        create_df(spark, "src BIGINT, dst BIGINT", edges), max_task_edges
    )
    assert collect_groups(rows(actual)) == reference_components(edges)


@pytest.mark.parametrize("length, max_task_edges", [(4, 12), (150, 10_000)])
def test_translation_hops_on_chain_with_language_at_each_end(
    spark, tmp_path, length, max_task_edges
):
    edges = build_round_trip_edges(range(length + 1)) + [
        (("sk", 9), ("cs", 0)),
        (("sk", 10), ("cs", length)),
    ]
    folder = write_wiki_from_edges(tmp_path, edges)
    actual = translation_hops(
        build_title_graph(*InputTables(spark, folder).wiki()),
        max_task_edges=max_task_edges,
    ).toArrow()
    assert max(actual["hops"].to_pylist()) == length + 1
    assert_same_rows(
        actual,
        create_duckdb_connection(folder)
        .sql(build_statement("translation_hops"))
        .to_arrow_table(),
    )


def test_round_trip_drift_on_long_chains_and_cycles(spark, tmp_path):
    lost = range(40)
    drifting = [*range(100, 140), 139]
    tailed_cycle = [*range(200, 260), 223]
    cycle = [*range(300, 316), 300]
    folder = write_wiki_from_edges(
        tmp_path,
        [
            edge
            for path in (lost, drifting, tailed_cycle, cycle)
            for edge in build_round_trip_edges(path)
        ],
    )
    actual = graphs.round_trip_drift(spark, folder)
    start_pages = actual.filter(
        "source_lang = 'cs' AND page_id IN (0, 100, 139, 200, 305)"
    )
    assert rows(start_pages.drop("source_lang", "target_lang")) == [
        (0, "lost", 40, 39),
        (100, "drifted", 40, 139),
        (139, "stable", 1, 139),
        (200, "cycle", 60, 259),
        (305, "cycle", 16, 304),
    ]
    assert_same_rows(
        actual.toArrow(),
        create_duckdb_connection(folder)
        .sql(build_statement("round_trip_drift"))
        .to_arrow_table(),
    )


def test_concept_split_cuts_single_incorrect_link(spark, tmp_path):
    wikis = ["cs", "fi", "sk"]
    edges = [
        ((a, page_id), (b, page_id))
        for page_id in (1, 2)
        for a in wikis
        for b in [*wikis, "en"]
        if a != b
    ]
    edges[edges.index((("sk", 1), ("en", 1)))] = (("sk", 1), ("en", 2))
    folder = write_wiki_from_edges(tmp_path, edges)
    assert rows(graphs.concept_split(spark, folder)) == [
        ("sk", 1, "en", "T1", "T2", "cs", "T1", "cs", "T2")
    ]
    members = [
        (lang, title, "cs", title, 4)
        for lang in sorted([*wikis, "en"])
        for title in ("T1", "T2")
    ]
    assert rows(graphs.concept_groups(spark, folder)) == members


def test_split_groups_are_connected_conflict_free_and_maximal(spark, odd_folder):
    graph = build_title_graph(*InputTables(spark, odd_folder).wiki())
    labels = dict(rows(split_concepts(graph)))
    edges = rows(graph.edges, "src", "dst")
    lang_counts = Counter(
        (labels[node], lang) for lang, node in rows(graph.nodes, "lang", "node")
    )
    assert max(lang_counts.values()) == 1
    internal_edges = [(a, b) for a, b in edges if labels[a] == labels[b]]
    assert reference_components(internal_edges) == {
        group for group in collect_groups(labels.items()) if len(group) > 1
    }
    for a, b in set(edges) - set(internal_edges):
        assert any(
            (labels[b], lang) in lang_counts
            for label, lang in lang_counts
            if label == labels[a]
        )


def brute_force_min_cut(nodes, edges, groups=()) -> int:
    if not nodes:
        return sum(
            not any(a in group and b in group for group in groups) for a, b in edges
        )
    node, *rest = nodes
    candidates = [
        group for group in groups if all(lang != node[0] for lang, _ in group)
    ] + [set()]
    return min(
        brute_force_min_cut(
            rest,
            edges,
            [group for group in groups if group is not candidate]
            + [candidate | {node}],
        )
        for candidate in candidates
    )


def test_concept_split_is_near_optimal_and_independent_of_partitioning(spark, tmp_path):
    rng, wikis = Random(0), ["cs", "fi", "sk"]
    subgraphs = [
        [
            (
                (a, base_id + offset),
                (b, base_id + (offset if rng.random() < 0.75 else 1 - offset)),
            )
            for offset in (0, 1)
            for a in wikis
            for b in [*wikis, "en"]
            if a != b and rng.random() < 0.8
        ]
        for base_id in range(0, 80, 2)
    ]
    min_cut_size = sum(
        brute_force_min_cut(list({node for edge in edges for node in edge}), edges)
        for edges in subgraphs
    )
    folder = write_wiki_from_edges(tmp_path, sum(subgraphs, []))
    other_session = spark.newSession()
    cut_links = rows(graphs.concept_split(spark, folder))
    assert min_cut_size <= len(cut_links) <= 1.1 * min_cut_size
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert rows(graphs.concept_split(other_session, folder)) == cut_links
