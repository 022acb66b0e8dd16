"""Build the title graph, whose nodes are titles in all languages and whose edges are links from namespace 0 pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titlebridge.functions.titles import in_content_namespace, title_key
from titlebridge.operators.translations import (
    SOURCE_PAGE_KEY,
    select_as_source_pages,
    is_translation,
    join_source_pages,
)
from titlebridge.scratch import materialize, materialize_with_count

_ENDPOINT_COLUMNS = {
    "src": ["source_lang", "source_title"],
    "dst": ["target_lang", "target_key"],
}
_TITLE_KEY = ["lang", "title"]

# Approximate number of incoming links at which a title counts as a hub (a hot key). Hubs are detected by sampling.
HUB_LINKS = 100_000
_SAMPLED_LINKS_PER_HUB = 100


@dataclass(frozen=True)
class TitleGraph:
    """The title graph with numeric node IDs.

    Attributes:
        nodes: ``lang, title, node``. IDs increase with language and title, so they preserve that sort order.
        edges: distinct ``src, dst`` pairs with the number of ``links`` behind each edge.
        size: the number of nodes.
    """

    nodes: DataFrame
    edges: DataFrame
    size: int

    def named(self, node: str, lang: str, title: str) -> DataFrame:
        """Return the nodes with their columns renamed, for joining on ``node``."""
        return self.nodes.toDF(lang, title, node)


def get_graph_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links that form edges, with ``source_title`` and ``target_key`` identifying their endpoints."""
    content_pages = pages.filter(in_content_namespace())
    joined = join_source_pages(
        links.filter(is_translation()),
        content_pages,
        F.col("title").alias("source_title"),
    )
    return joined.withColumn("target_key", title_key("target_title"))


def with_node_numbers(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the ``src`` and ``dst`` node IDs to the output of :func:`get_graph_links`."""
    for endpoint, join_keys in _ENDPOINT_COLUMNS.items():
        links = links.join(nodes.toDF(*join_keys, endpoint), join_keys)
    return links


def _assign_node_ids(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``node, source_lang, page_id, is_page`` for each page's own title and each title it links to.

    The ``first`` mention of a node also carries its ``lang`` and ``title``. A single sort co-locates equal titles and
    assigns their IDs, which avoids a second shuffle to join the IDs back. Links to a hub would skew that sort into one
    task, so they bypass it and get their IDs from a broadcast join.
    """
    page_titles = select_as_source_pages(
        pages, *_TITLE_KEY, F.lit(True).alias("is_page")
    )
    target_cols = F.col("target_lang").alias("lang"), title_key("target_title").alias(
        "title"
    )
    link_targets = links.select(
        *SOURCE_PAGE_KEY, *target_cols, F.lit(False).alias("is_page")
    )
    sample_counts = (
        link_targets.sample(min(_SAMPLED_LINKS_PER_HUB / HUB_LINKS, 1.0), seed=0)
        .groupBy(*_TITLE_KEY)
        .count()
    )
    hubs, hub_count = materialize_with_count(
        sample_counts.filter(F.col("count") >= _SAMPLED_LINKS_PER_HUB).select(
            *_TITLE_KEY
        )
    )
    deskewed = link_targets.join(
        F.broadcast(hubs), _TITLE_KEY, "left_anti"
    ).unionByName(hubs, allowMissingColumns=True)

    ordered = (
        page_titles.unionByName(deskewed if hub_count else link_targets)
        .repartitionByRange(*_TITLE_KEY)
        .sortWithinPartitions(*_TITLE_KEY)
    )
    with_row_ids = ordered.withColumn("place", F.monotonically_increasing_id())
    with_node_ids = with_row_ids.withColumn(
        "node", F.min("place").over(Window.partitionBy(*_TITLE_KEY))
    )
    is_first = F.col("node") == F.col("place")
    has_title = F.col("title").isNotNull().alias("titled")
    title_cols = (F.when(is_first, F.col(name)).alias(name) for name in _TITLE_KEY)
    mentions = materialize(
        with_node_ids.select(
            "node",
            *SOURCE_PAGE_KEY,
            "is_page",
            has_title,
            is_first.alias("first"),
            *title_cols,
        )
    )
    if not hub_count:
        return mentions
    hub_nodes = materialize(
        mentions.select(*_TITLE_KEY, "node").join(F.broadcast(hubs), _TITLE_KEY)
    )
    return mentions.unionByName(
        link_targets.join(F.broadcast(hub_nodes), _TITLE_KEY), allowMissingColumns=True
    )


def build_title_graph(pages: DataFrame, links: DataFrame) -> TitleGraph:
    """Build the title graph. Node IDs are assigned rather than hashed, because hashes of billions of titles collide."""
    mentions = _assign_node_ids(
        pages.filter(in_content_namespace()), links.filter(is_translation())
    )
    sources = mentions.filter("is_page").select(
        *SOURCE_PAGE_KEY, F.col("node").alias("src"), "titled"
    )
    targets = mentions.filter(~F.col("is_page")).select(
        *SOURCE_PAGE_KEY, F.col("node").alias("dst")
    )
    edges = materialize(
        targets.join(sources, SOURCE_PAGE_KEY).groupBy("src", "dst", "titled").count()
    )
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    linked_nodes = mentions.filter("first").join(endpoints, "node", "left_semi")
    nodes, node_count = materialize_with_count(linked_nodes.select(*_TITLE_KEY, "node"))
    return TitleGraph(
        nodes,
        edges.filter("titled").select("src", "dst", F.col("count").alias("links")),
        node_count,
    )
