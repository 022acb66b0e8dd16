"""Queries that diff loads and merge change feeds in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.operators import changes, history
from titlebridge.operators.dumps import parse_links, parse_pages
from titlebridge.operators.translations import translation_documents
from titlebridge.plans import indexes, ingest, maintenance
from titlebridge.plans.derived import refresh_derived_tables
from titlebridge.queries.indexing import title_postings, translation_postings
from titlebridge.queries.workspace import (
    create_combined_index_store,
    create_title_index_store,
    create_scratch_store,
)
from titlebridge.scratch import new_scratch_path
from titlebridge.sources.inputs import InputTables
from titlebridge.sources.outputs import publish
from titlebridge.sources.schemas import LINK_KEY
from titlebridge.sources.tables import LINKS, PAGES, TRANSLATIONS


def dump_diff_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview which pages would be added, removed or moved by loading the dumps.

    Wikis without a page dump are not compared.
    """
    inputs = InputTables(spark, sf_dir)
    return changes.diff_pages(inputs.pages(), parse_pages(inputs.dump_lines()))


def dump_diff_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview which links would be added, removed or retitled by loading the dumps.

    Wikis without a link dump are not compared.
    """
    inputs = InputTables(spark, sf_dir)
    return changes.diff_links(inputs.links(), parse_links(inputs.dump_lines()))


def merge_link_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the link change feed into a store to keep it current between dumps, and return all its links.

    The latest valid change to each link is applied, and its id is recorded in ``last_change_id``.
    """
    inputs = InputTables(spark, sf_dir)
    store = create_scratch_store(spark, {LINKS: inputs.links()})
    maintenance.merge_link_changes(store, inputs.link_changes())
    return store.read(LINKS).select(*LINK_KEY, "target_title", "last_change_id")


def merge_backlink_repairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert missing backlinks into a store and return the inserted links.

    An article gets a backlink only if it has no link to that wiki and exactly one article there links to it, so
    ambiguous cases are skipped and nothing is overwritten.
    """
    pages, links = InputTables(spark, sf_dir).wiki()
    return maintenance.repair_backlinks(
        create_scratch_store(spark, {LINKS: links}), pages
    ).select(*LINK_KEY, "target_title")


def refresh_title_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the page change feed into a store with a title index and return the index's postings.

    Only changed titles are analysed and written, but the result matches a full rebuild.
    """
    inputs = InputTables(spark, sf_dir)
    store = create_title_index_store(inputs)
    maintenance.merge_page_changes(store, inputs.page_changes())
    return title_postings(indexes.open_title_index(store))


def patch_title_index_from_dumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load newer page dumps into a store, incrementally update its title index and return the postings.

    Most titles are unchanged between dumps, so only those that differ are analysed and written. The result matches
    a full rebuild, and no change feed is needed.
    """
    inputs = InputTables(spark, sf_dir)
    store = create_title_index_store(inputs)
    with store.transaction():
        ingest.load_pages(store, inputs.dump_lines())
        refresh_derived_tables(store)
    return title_postings(indexes.open_title_index(store))


def refresh_combined_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge both change feeds into a store with a combined index and return the index's postings.

    This is the most expensive index to rebuild. Only changed translations are analysed and written, but the result
    matches a full rebuild.
    """
    inputs = InputTables(spark, sf_dir)
    store = create_combined_index_store(inputs)
    maintenance.merge_feeds(store, inputs.page_changes(), inputs.link_changes())
    return translation_postings(indexes.open_translation_index(store))


def combined_index_for_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index only Slovak-to-Finnish translations, then merge both change feeds into the store.

    A service for a few languages needs only a small index. The store persists the language selection, so the feeds
    need no filtering. Returns the index's vocabulary and size at the ``built`` and ``refreshed`` stages.
    """

    def snapshot_vocabulary(stage: str) -> DataFrame:
        index = indexes.open_translation_index(store)
        terms = index.vocabulary.join(index.corpus, "title_field")
        return terms.select(
            F.lit(stage).alias("stage"),
            "title_field",
            "term",
            "df",
            "cf",
            "documents",
            "mean_terms",
        )

    inputs = InputTables(spark, sf_dir)
    store = create_scratch_store(spark, {PAGES: inputs.pages(), LINKS: inputs.links()})
    indexes.build_combined_index(store, source_langs=["sk"], target_langs=["fi"])
    initial_vocabulary = snapshot_vocabulary("built")
    maintenance.merge_feeds(store, inputs.page_changes(), inputs.link_changes())
    return initial_vocabulary.unionByName(snapshot_vocabulary("refreshed"))


def maintain_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run full store maintenance: add missing backlinks, merge both change feeds, refresh both indexes and audit.

    Returns a summary of the changes and the store's final state for each language pair.
    """
    inputs = InputTables(spark, sf_dir)
    store = create_combined_index_store(inputs)
    indexes.build_title_index(store, inputs.pages(spread=True))
    return maintenance.maintain_store(
        store, inputs.page_changes(), inputs.link_changes()
    )


def links_broken_by_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find links broken by page renames and deletions in the change feed.

    The output is a work list for a bot: each link should be retargeted to its page's new title or removed.
    """
    inputs = InputTables(spark, sf_dir)
    return changes.find_links_broken_by_moves(*inputs.wiki(), inputs.page_changes())


def refresh_translation_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply both change feeds to the stored translations and return the inserts, updates and deletes.

    Downstream systems can keep their copy of the translations in sync from this changelog alone.
    """
    inputs = InputTables(spark, sf_dir)
    pages, links = inputs.wiki()
    store = create_scratch_store(
        spark,
        {PAGES: pages, LINKS: links, TRANSLATIONS: translation_documents(pages, links)},
    )
    return maintenance.refresh_translations(
        store, inputs.page_changes(), inputs.link_changes()
    )


def link_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history table with one row per validity period of a link's title.

    This supports point-in-time lookups of a page's translation at any time since the snapshot.
    """
    inputs = InputTables(spark, sf_dir)
    return publish(
        history.link_history(inputs.links(), inputs.link_changes()),
        new_scratch_path(spark, "history"),
    )
