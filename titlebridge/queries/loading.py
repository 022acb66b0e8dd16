"""Queries that ingest and validate dumps and export the stored tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.functions.dumps import LINK_TABLE, PAGE_TABLE
from titlebridge.operators.dumps import extract_link_tuples
from titlebridge.plans import ingest
from titlebridge.plans.manifest import update_manifest
from titlebridge.queries.workspace import create_scratch_store
from titlebridge.scratch import run_concurrently, materialize, new_scratch_path
from titlebridge.sources.dump_folder import list_dump_folder, write_dump_folder
from titlebridge.sources.inputs import InputTables
from titlebridge.sources.schemas import LINK_KEY
from titlebridge.sources.store import Store
from titlebridge.sources.tables import (
    COMBINED_INDEX,
    DUMP_LEDGER,
    LINKS,
    MANIFEST,
    PAGES,
    TRANSLATIONS,
)
from titlebridge.sources.tsv import (
    LINK_TSV_LAYOUT,
    PAGE_TSV_LAYOUT,
    read_tsv,
    write_tsv,
)


def _restore_dump_folder(spark: SparkSession, sf_dir: str) -> str:
    """Restore the files archived in ``dump_lines`` to a scratch directory and return its path."""
    dump_path = new_scratch_path(spark, "dumps")
    write_dump_folder(InputTables(spark, sf_dir).dump_lines(spread=False), dump_path)
    return dump_path


def _load_new_store(spark: SparkSession, sf_dir: str, **load_options: bool) -> Store:
    store = create_scratch_store(spark)
    ingest.load_dumps(store, _restore_dump_folder(spark, sf_dir), **load_options)
    return store


def ingest_dumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full load into a new store and return summary counts per wiki.

    Pages, links, target languages, terms and postings are counted from the stored tables, so the counts reflect the
    data that lookups and reports will read.
    """
    return ingest.build_load_summary(_load_new_store(spark, sf_dir))


def ingest_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a pages-only load, which also rebuilds the title index, and return the stored pages.

    Page dumps are far smaller than link dumps, so this is a cheap way to make new titles searchable.
    """
    return (
        _load_new_store(spark, sf_dir, pages_only=True)
        .read(PAGES)
        .select("lang", "page_id", "namespace_id", "title")
    )


def ingest_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a links-only load and return the stored links.

    This refreshes the translations and the manifest's languages without the cost of indexing titles.
    """
    return (
        _load_new_store(spark, sf_dir, links_only=True)
        .read(LINKS)
        .select(*LINK_KEY, "target_title")
    )


def ingest_dumps_combined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full load that builds the combined index instead of the title index.

    The resulting store also supports translation into the main languages. Returns the indexed translations with the
    term counts of both titles.
    """
    documents = _load_new_store(spark, sf_dir, combined_index=True).read(
        COMBINED_INDEX.documents
    )
    return documents.select(
        *TRANSLATIONS.columns,
        F.size("original_title_terms").alias("original_terms"),
        F.size("translated_terms").alias("translated_terms"),
    )


def reingest_replace_wikis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the dumps into a populated store and compare row counts before and after.

    A dump is a full snapshot, so it overwrites all stored rows for its wiki and table, and language pairs missing
    from it are deleted. Returns one row per wiki for pages and one per language pair for links.
    """
    inputs = InputTables(spark, sf_dir)
    store = create_scratch_store(spark, {PAGES: inputs.pages(), LINKS: inputs.links()})
    group_columns = ["table_name", "lang", "target_lang"]
    counts_before = (
        ingest.read_stored_titles(store)
        .groupBy(*group_columns)
        .agg(F.count("*").alias("rows_before"))
    )
    with store.transaction():
        pages, links = run_concurrently(
            spark,
            partial(ingest.load_pages, store, inputs.dump_lines()),
            partial(ingest.load_links, store, inputs.dump_lines(), LINKS),
        )
    counts_after = (
        ingest.read_stored_titles(store)
        .groupBy(*group_columns)
        .agg(F.count("*").alias("rows_after"))
    )
    loaded_wikis = pages.select(F.lit(PAGE_TABLE), "lang").union(
        links.select(F.lit(LINK_TABLE), "source_lang")
    )
    replaced_wikis = (
        loaded_wikis.toDF("table_name", "lang")
        .distinct()
        .withColumn("replaced", F.lit(True))
    )
    counts = counts_before.join(counts_after, group_columns, "full").join(
        replaced_wikis, ["table_name", "lang"], "left"
    )
    return counts.fillna({"rows_before": 0, "rows_after": 0, "replaced": False})


def ingest_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load half of the dumps, resume in a second run and return the store's dump ledger.

    The ledger acts as a checkpoint for resuming an interrupted load, and records whether each file was loaded or
    ignored.
    """
    dump_path = _restore_dump_folder(spark, sf_dir)
    store_path = new_scratch_path(spark, "store")
    dump_keys = {
        (file.lang, file.table)
        for file in list_dump_folder(spark, dump_path)
        if file.table
    }
    ingest.resume_load(
        Store(spark, store_path), dump_path, max_dumps=len(dump_keys) // 2
    )
    reopened_store = Store(spark, store_path)
    ingest.resume_load(reopened_store, dump_path)
    return reopened_store.read(DUMP_LEDGER).drop("fingerprint")


def dump_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy malformed dump lines to a quarantine directory and return the error type and byte count of each.

    A load silently skips whatever it cannot parse, so run this first to detect corrupt downloads.
    """
    quarantined = ingest.quarantine_dumps(
        InputTables(spark, sf_dir).dump_lines(), new_scratch_path(spark, "quarantine")
    )
    return quarantined.select(
        "file_name",
        "line_no",
        "fault",
        F.length("line_bytes").cast("bigint").alias("byte_count"),
    )


def manifest_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the manifest that each load mode (full, pages-only and links-only) would produce.

    Clients read the supported languages from the manifest. A pages-only load reads no links, so it keeps the
    previous list.
    """
    inputs = InputTables(spark, sf_dir)
    target_langs = materialize(
        extract_link_tuples(inputs.dump_lines()).select("target_lang").distinct()
    )

    def build_manifest(run_mode: str, links: DataFrame | None) -> DataFrame:
        manifest = update_manifest(
            create_scratch_store(spark, {MANIFEST: inputs.manifests()}), links
        )
        return manifest.select(
            F.lit(run_mode).alias("run_mode"),
            "all_langs",
            F.size("all_langs").alias("lang_count"),
            "previous_parse",
        )

    links_by_mode = {
        "full": target_langs,
        "pages_only": None,
        "links_only": target_langs,
    }
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(build_manifest, *args) for args in links_by_mode.items())
        ),
    )


def export_pages_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export page ids and titles as TSV, partitioned by wiki, and read them back.

    The export is for tools that cannot read Parquet. Titles that would break the line format are quarantined.
    """
    output_path = new_scratch_path(spark, "pages")
    write_tsv(InputTables(spark, sf_dir).pages(), PAGE_TSV_LAYOUT, output_path)
    return read_tsv(spark, PAGE_TSV_LAYOUT, output_path)


def export_links_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export links as TSV, partitioned by language pair, and read them back.

    Consumers that need one pair can read just its directory. Titles that would break the line format are quarantined.
    """
    output_path = new_scratch_path(spark, "links")
    write_tsv(InputTables(spark, sf_dir).links(), LINK_TSV_LAYOUT, output_path)
    return read_tsv(spark, LINK_TSV_LAYOUT, output_path).select(
        *LINK_KEY, "target_title"
    )
