"""A bucketed copy of a store's pages and links that colocates each page with its links.

Translations, the combined index and the audits all join links to their pages. Above the broadcast threshold, each of
those joins shuffles both tables. The copy incurs that shuffle once and is reused by every job until a table is reloaded.
Incremental updates do not invalidate it: they are partitioned into the same buckets on read, so only they are shuffled.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from titlebridge.scratch import run_concurrently
from titlebridge.session import get_shuffle_partitions
from titlebridge.sources import schemas
from titlebridge.sources.buckets import BucketedFolder
from titlebridge.sources.files import FileSystemClient
from titlebridge.sources.store import Store, Table
from titlebridge.sources.tables import LINKS, PAGES

_COPY, _BUCKETS = "colocated", "colocated/buckets"
_SCHEMAS = {PAGES: schemas.PAGES_SCHEMA, LINKS: schemas.LINKS_SCHEMA}


def _get_base_revisions(store: Store) -> dict[str, int]:
    return {
        f"{_COPY}/{table.name}/base": store.revision(table, with_updates=False)
        for table in _SCHEMAS
    }


def _is_copy_current(store: Store) -> bool:
    return _get_base_revisions(store).items() <= store.marks.items()


def _folder(
    spark: SparkSession, folder: str, buckets: int, table: Table
) -> BucketedFolder:
    lang_col, page_id_col, *_ = table.key
    return BucketedFolder(
        FileSystemClient(spark).qualified(f"{folder}/{table.name}"),
        (lang_col, page_id_col),
        buckets,
    )


def _select_data_columns(df: DataFrame, table: Table) -> DataFrame:
    return df.select(*StructType.fromDDL(_SCHEMAS[table]).names)


def open_colocated(
    spark: SparkSession, folder: str, buckets: int
) -> tuple[DataFrame, ...]:
    """Read the pages and links written by :func:`write_colocated` with the given number of buckets."""
    return tuple(
        _folder(spark, folder, buckets, table).read(spark, schema)
        for table, schema in _SCHEMAS.items()
    )


def write_colocated(
    pages: DataFrame, links: DataFrame, folder: str, buckets: int
) -> tuple[DataFrame, ...]:
    """Write pages and links to a new folder, both bucketed by wiki and page id, and read them back."""

    def write_table(table: Table, df: DataFrame) -> None:
        _folder(spark, folder, buckets, table).write(_select_data_columns(df, table))

    spark = pages.sparkSession
    run_concurrently(
        spark, lambda: write_table(PAGES, pages), lambda: write_table(LINKS, links)
    )
    return open_colocated(spark, folder, buckets)


def _get_copy_folder(store: Store, table: Table) -> BucketedFolder:
    return _folder(
        store.spark,
        f"{store.root}/{_COPY}/{store.marks[_COPY]:032x}",
        store.marks[_BUCKETS],
        table,
    )


def _write_copy(store: Store, table: Table) -> None:
    """Copy a table with its tombstones and edit timestamps, so a late-arriving edit cannot overwrite a newer one."""
    _get_copy_folder(store, table).write(store.read(table, with_deleted=True))


def _read_copy(store: Store, table: Table) -> DataFrame:
    """Read the copy and merge in updates. The latest row version wins, so reapplying an update is idempotent."""
    copy_folder = _get_copy_folder(store, table)
    updates = store.updates(table)
    df = copy_folder.read(store.spark, table.schema)
    if updates is not None:
        # A union of co-partitioned inputs preserves their partitioning, unless the first input is a filtered scan.
        df = table.merge(copy_folder.dealt(updates).unionByName(df), list(table.key))
    return _select_data_columns(df.filter(table.live), table)


def colocate(store: Store, buckets: int | None = None) -> None:
    """Create the colocated copy unless an up-to-date one exists. Defaults to one bucket per shuffle partition."""
    with store.transaction():
        if not _is_copy_current(store) or buckets not in (None, store.marks[_BUCKETS]):
            layout = {
                _COPY: uuid4().int,
                _BUCKETS: buckets or get_shuffle_partitions(store.spark),
            }
            store.marks.update(_get_base_revisions(store) | layout)
            run_concurrently(
                store.spark, *(partial(_write_copy, store, table) for table in _SCHEMAS)
            )


def refresh_colocated_copy(store: Store) -> None:
    """Refresh the colocated copy if one was previously created."""
    if _COPY in store.marks:
        colocate(store, store.marks[_BUCKETS])


def read_pages_and_links(store: Store) -> tuple[DataFrame, ...]:
    """Read pages and links for joining, from the colocated copy if it is current, otherwise from the store's tables."""
    return tuple(
        map(
            partial(_read_copy, store) if _is_copy_current(store) else store.read,
            _SCHEMAS,
        )
    )


def list_obsolete_copies(store: Store) -> list[str]:
    """List the folders of stale copies, which the store's owner may delete."""
    current_copy_id = f"{store.marks[_COPY]:032x}" if _is_copy_current(store) else None
    return [
        entry.path
        for entry in FileSystemClient(store.spark).entries(f"{store.root}/{_COPY}")
        if entry.name != current_copy_id
    ]
