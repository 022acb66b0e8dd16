"""Multi-hop queries over the link graph."""

from pyspark.sql import DataFrame, SparkSession

from titlebridge.graph import centrality, concepts, drift, hops, splitting
from titlebridge.graph.titles import get_graph_links, build_title_graph
from titlebridge.sources.inputs import InputTables


def concept_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the titles into the connected components of the link graph.

    Ideally a cluster represents one concept in all its languages. It is identified by its minimum title.
    """
    return concepts.find_concept_clusters(
        build_title_graph(*InputTables(spark, sf_dir).wiki())
    )


def concept_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find clusters with multiple titles in one language, along with the language that has the most.

    A concept has one title per language, so some link in such a cluster connects two different concepts.
    """
    return concepts.find_concept_conflicts(
        build_title_graph(*InputTables(spark, sf_dir).wiki())
    )


def concept_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the links to cut so that each cluster has at most one title per language, with the groups on either side.

    Few links are cut, and they are the ones most likely to be incorrect.
    """
    pages, links = InputTables(spark, sf_dir).wiki()
    graph = build_title_graph(pages, links)
    return splitting.find_cut_links(
        graph, get_graph_links(pages, links), splitting.split_concepts(graph)
    )


def concept_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each title with its group after the links from :func:`concept_split` are cut.

    Each group has one title per language, so it forms a multilingual dictionary entry.
    """
    graph = build_title_graph(*InputTables(spark, sf_dir).wiki())
    return splitting.get_group_members(graph, splitting.split_concepts(graph))


def translation_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each title, find the nearest title in every other main language, treating links as undirected.

    This finds translations that have no direct link; the more ``hops``, the less reliable they are.
    """
    return hops.translation_hops(build_title_graph(*InputTables(spark, sf_dir).wiki()))


def round_trip_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follow repeated round trips from each page to another main wiki and back, and report where they end.

    A correctly linked page is stable. Drift and cycles reveal chains of incorrect links that each look plausible in
    isolation.
    """
    return drift.round_trip_drift(*InputTables(spark, sf_dir).wiki())


def title_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the PageRank of every title in the link graph.

    A title should be linked only from its own translations, so an unusually high score indicates a catch-all target.
    """
    return centrality.compute_title_centrality(
        build_title_graph(*InputTables(spark, sf_dir).wiki())
    )
