"""Load folders of SQL dumps into a store."""

from collections.abc import Collection, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.dumps import LINK_TABLE, PAGE_TABLE
from titlebridge.functions.literals import literal_table
from titlebridge.languages import MAIN_LANGS, LANG_PAIR_COLUMNS, Langs
from titlebridge.operators.dumps import find_malformed_lines, parse_links, parse_pages
from titlebridge.operators.indexing import build_translation_documents
from titlebridge.operators.translations import SOURCE_PAGE_KEY
from titlebridge.plans.derived import (
    LINK_DERIVED_TABLES,
    PAGE_DERIVED_TABLES,
    refresh_derived_tables,
)
from titlebridge.plans.indexes import build_title_index, build_translation_index
from titlebridge.plans.manifest import write_language_pairs, update_manifest
from titlebridge.scratch import run_concurrently, materialize
from titlebridge.session import (
    get_total_cores,
    get_shuffle_partitions,
    repartition_for_parallelism,
)
from titlebridge.sources.dump_folder import (
    DumpFile,
    list_dump_folder,
    estimate_parse_tasks,
    read_dump_lines,
    estimate_scan_tasks,
)
from titlebridge.sources.outputs import publish
from titlebridge.sources.schemas import PAGE_KEY
from titlebridge.sources.store import Store, Table
from titlebridge.sources.tables import (
    COMBINED_INDEX,
    DUMP_LEDGER,
    LINKS,
    LINKS_BY_PAIR,
    MANIFEST,
    PAGES,
    TITLE_INDEX,
)

# Sized so that a task can sort its links, with both titles analysed, without spilling to disk.
_LINKS_PER_TASK = 500_000


class IndexExistsError(FileExistsError):
    """Raised when a load would overwrite an existing index and ``replace_index`` is not set."""


def load_pages(store: Store, lines: DataFrame) -> DataFrame:
    """Overwrite the page partitions of each wiki that has pages in the dump lines, and return the new pages."""
    with store.transaction():
        return store.replace_partitions(PAGES, parse_pages(lines))


def load_links(
    store: Store, lines: DataFrame, layout: Table = LINKS_BY_PAIR
) -> DataFrame:
    """Overwrite the link partitions of each wiki that has links in the dump lines, and return the new links."""
    with store.transaction():
        return store.replace_partitions(layout, parse_links(lines))


def _read_table_dump_lines(
    store: Store, files: Sequence[DumpFile], table: str
) -> DataFrame:
    files = [file for file in files if file.table == table]
    lines = read_dump_lines(store.spark, files)
    num_tasks = estimate_parse_tasks(store.spark, files)
    if num_tasks == 1 or estimate_scan_tasks(store.spark, files) >= min(
        num_tasks, get_total_cores(store.spark)
    ):
        return lines
    return lines.repartition(max(num_tasks, get_total_cores(store.spark)), "line_no")


def _build_translation_documents(store: Store, main_langs: Langs) -> DataFrame:
    pages = store.read(PAGES)
    links = store.read(LINKS)
    num_tasks = store.unmerged(LINKS).count() // _LINKS_PER_TASK + 1
    if num_tasks > get_shuffle_partitions(store.spark):
        pages = repartition_for_parallelism(pages, *PAGE_KEY, tasks=num_tasks)
        links = repartition_for_parallelism(links, *SOURCE_PAGE_KEY, tasks=num_tasks)
    return build_translation_documents(pages, links, main_langs)


def load_dumps(
    store: Store,
    dump_folder: str,
    *,
    pages_only: bool = False,
    links_only: bool = False,
    combined_index: bool = False,
    replace_index: bool = False,
    main_langs: Langs = MAIN_LANGS,
    aids: Collection[Table] = (),
) -> None:
    """Load a folder of dumps, index the stored titles and update the manifest in a single commit.

    Each wiki in the dumps is fully overwritten and other wikis are left unchanged, so the load is idempotent.
    It builds the combined index if ``combined_index`` is set, and otherwise the title index, with the given search
    ``aids``, unless ``links_only`` is set. Any other index in the store is updated incrementally for the documents
    that changed.

    Raises:
        IndexExistsError: if the index to build exists and ``replace_index`` is not set. Raised before any write.
    """
    if pages_only and links_only:
        raise ValueError("pages_only and links_only exclude each other")
    files = list_dump_folder(store.spark, dump_folder)

    def load_and_index_pages() -> None:
        if not links_only:
            load_pages(store, _read_table_dump_lines(store, files, PAGE_TABLE))
            if not combined_index:
                build_title_index(store, store.read(PAGES), main_langs, aids)

    def load_links_and_write_pairs() -> DataFrame | None:
        if pages_only:
            return None
        pairs = materialize(
            load_links(store, _read_table_dump_lines(store, files, LINK_TABLE))
            .select(*LANG_PAIR_COLUMNS)
            .distinct()
        )
        write_language_pairs(store, pairs)
        return pairs

    with store.transaction():
        index = COMBINED_INDEX if combined_index else TITLE_INDEX
        tables_to_build = [index.documents] if combined_index or not links_only else []
        if any(map(store.holds, tables_to_build)) and not replace_index:
            raise IndexExistsError(
                f"{store.root} already holds this index; set replace_index to rebuild it"
            )
        _, loaded_pairs = run_concurrently(
            store.spark, load_and_index_pages, load_links_and_write_pairs
        )
        if combined_index:
            build_translation_index(
                store, _build_translation_documents(store, main_langs)
            )
        affected_tables = LINK_DERIVED_TABLES if links_only else PAGE_DERIVED_TABLES
        refresh_derived_tables(
            store,
            main_langs=main_langs,
            tables=[table for table in affected_tables if table not in tables_to_build],
        )
        update_manifest(store, loaded_pairs)


def read_stored_titles(store: Store) -> DataFrame:
    """Return all stored pages and links as ``table_name, lang, target_lang, page_id, title``, for load statistics."""
    pages = store.read(PAGES).select(
        F.lit(PAGE_TABLE), "lang", F.lit(""), "page_id", "title"
    )
    links = store.read(LINKS).select(
        F.lit(LINK_TABLE), "source_lang", "target_lang", "page_id", "target_title"
    )
    return pages.union(links).toDF(
        "table_name", "lang", "target_lang", "page_id", "title"
    )


def build_load_summary(store: Store) -> DataFrame:
    """Return the table and title index sizes of each stored wiki, with the number of languages in the manifest."""
    is_link = F.col("table_name") == LINK_TABLE
    row_counts = (
        read_stored_titles(store).groupBy("table_name", "lang", "target_lang").count()
    )
    table_stats = row_counts.groupBy("lang").agg(
        F.sum(F.when(~is_link, F.col("count"))).alias("pages"),
        F.sum(F.when(is_link, F.col("count"))).alias("links"),
        F.count_if(is_link).alias("target_langs"),
    )
    index_stats = (
        store.read(TITLE_INDEX.vocabulary)
        .groupBy("lang")
        .agg(F.count("*").alias("index_terms"), F.sum("df").alias("postings"))
    )
    manifest_lang_count = (
        store.read(MANIFEST).select(F.size("all_langs").cast("bigint")).scalar()
    )
    return (
        table_stats.join(index_stats, "lang", "left")
        .withColumn("manifest_langs", manifest_lang_count)
        .fillna(0)
    )


def _record(store: Store, files: Sequence[DumpFile]) -> None:
    """Record each file in the ledger with its line count and the current row count for its wiki and table."""
    records = [
        {
            "file_name": file.name,
            "lang": file.lang,
            "table_name": file.table,
            "fingerprint": file.fingerprint,
        }
        for file in files
    ]
    file_metadata = literal_table(
        store.spark,
        records,
        "file_name STRING, lang STRING, table_name STRING, fingerprint STRING",
    )
    line_counts = (
        read_dump_lines(store.spark, files)
        .groupBy("file_name")
        .agg(F.count("*").alias("line_count"))
    )
    langs = {file.lang for file in files}
    tables = {file.table for file in files}
    is_affected = F.col("lang").isin(langs) & F.col("table_name").isin(tables)
    row_counts = (
        read_stored_titles(store)
        .filter(is_affected)
        .groupBy("table_name", "lang")
        .agg(F.count("*").alias("stored_rows"))
    )
    entries = (
        file_metadata.join(line_counts, "file_name", "left")
        .join(row_counts, ["table_name", "lang"], "left")
        .fillna(0)
    )
    store.add(
        DUMP_LEDGER,
        entries.withColumn(
            "status", F.when(F.col("lang").isNull(), "ignored").otherwise("loaded")
        ),
    )


def _find_pending_files(
    store: Store, files: Sequence[DumpFile]
) -> tuple[list[list[DumpFile]], list[DumpFile]]:
    """Return the dumps (each with all its files) and non-dump files that are new or changed relative to the ledger."""
    recorded_fingerprints = dict(
        store.read(DUMP_LEDGER).select("file_name", "fingerprint").collect()
    )
    changed_files = [
        file
        for file in files
        if recorded_fingerprints.get(file.name) != file.fingerprint
    ]
    pending_keys = sorted(
        {(file.table, file.lang) for file in changed_files if file.table}
    )
    pending_dumps = [
        [file for file in files if (file.table, file.lang) == dump_key]
        for dump_key in pending_keys
    ]
    return pending_dumps, [file for file in changed_files if not file.table]


def _load_and_record(store: Store, files: Sequence[DumpFile]) -> None:
    for table, load in ((PAGE_TABLE, load_pages), (LINK_TABLE, load_links)):
        if any(file.table == table for file in files):
            load(store, _read_table_dump_lines(store, files, table))
    _record(store, files)


def resume_load(
    store: Store,
    dump_folder: str,
    dumps_per_commit: int = 16,
    max_dumps: int | None = None,
    main_langs: Langs = MAIN_LANGS,
) -> bool:
    """Load the dumps not yet recorded in the store's ledger, and return whether the folder is now fully loaded.

    A dump is one table of one wiki, in one or two files. Its rows and ledger entry are committed atomically, so an
    interrupted load can safely be rerun; ``max_dumps`` limits the number of dumps loaded in one run. The commit
    that completes the folder also writes the manifest, records the non-dump files and incrementally updates any
    existing indexes.
    """
    files = list_dump_folder(store.spark, dump_folder)
    pending_dumps, non_dump_files = _find_pending_files(store, files)
    if not pending_dumps and not non_dump_files and store.holds(MANIFEST):
        return True
    dumps_to_load = pending_dumps[:max_dumps]
    is_final_run = len(dumps_to_load) == len(pending_dumps)
    batches = [
        list(chain(*dumps_to_load[start : start + dumps_per_commit]))
        for start in range(0, len(dumps_to_load), dumps_per_commit)
    ]
    final_batch = batches.pop() if is_final_run and batches else []
    for batch in batches:
        with store.transaction():
            _load_and_record(store, batch)
    if is_final_run:
        source_langs = [file.lang for file in files if file.table == LINK_TABLE]
        with store.transaction():
            _load_and_record(store, final_batch + non_dump_files)
            refresh_derived_tables(store, main_langs=main_langs)
            update_manifest(
                store,
                write_language_pairs(store).filter(
                    F.col("source_lang").isin(source_langs)
                ),
            )
    return is_final_run


def quarantine_dumps(lines: DataFrame, folder: str) -> DataFrame:
    """Write the malformed dump lines with their raw bytes to a new folder, partitioned by fault, and return them."""
    return publish(find_malformed_lines(lines), folder, partition_by=["fault"])
