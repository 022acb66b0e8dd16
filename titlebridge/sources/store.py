"""A store of Parquet tables with atomic commits.

Plain Parquet cannot be overwritten while it is being read, and a failed overwrite leaves a partial table. So every
write goes to a new folder, and a small versioned JSON commit file lists the folders that make up each table::

    <root>/<table>/<id>/...          immutable data files
    <root>/_commits/0000000007.json  the highest version is the current state

Nothing is ever deleted: an interrupted job leaves only orphaned folders that no commit references. A store supports
a single writer at a time and any number of concurrent readers.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from uuid import uuid4
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from titlebridge.functions.literals import literal_table
from titlebridge.operators.joins import (
    MeasuredTable,
    split_by_bloom_filter,
    prepare_for_skew_join,
)
from titlebridge.operators.ranking import latest
from titlebridge.session import get_broadcast_threshold, configure_session
from titlebridge.sources.files import FileSystemClient
from titlebridge.sources.outputs import restore_empty_partition_values, write_folder

# Number of update folders in the same tier (covering the same number of writes) that are compacted into one.
MERGE_FAN_IN = 4

# Approximate minimum on-disk row size, used to estimate the number of update rows.
_ROW_BYTES = 8


@dataclass(frozen=True)
class Table:
    """The schema and layout of a stored table.

    Rows added to a table with a ``key`` are upserts. On read, ``merge`` combines the rows for each key into
    one (last write wins by default), and rows that fail the SQL predicate ``live`` are treated as deleted.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    merge: Callable[[DataFrame, list[str]], DataFrame] | None = None
    live: str = "true"
    file_format: str = "parquet"
    rebalance: bool = True
    clustered: bool = False
    overlapping: bool = False
    row_group_bytes: int | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names


class Store:
    """A snapshot of the tables under ``root``, as of the latest commit when the store was opened or last written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self._files = FileSystemClient(spark)
        self._writing = False
        self._scans: dict[str, DataFrame] = {}
        commits = [entry.name for entry in self._files.entries(f"{self.root}/_commits")]
        self._version = max(
            (int(name[:-5]) for name in commits if name.endswith(".json")), default=0
        )
        self._load()

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _load(self) -> None:
        while self._files.exists(self._commit_path(self._version + 1)):
            self._version += 1
        self._state = {"base": {}, "updates": {}, "marks": {}}
        if self._version:
            self._state = json.loads(
                self._files.read_text(self._commit_path(self._version))
            )
        active_keys = {json.dumps(folder) for folder in self._folders_in_use()}
        self._scans = {
            cache_key: df
            for cache_key, df in self._scans.items()
            if cache_key in active_keys
        }

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or none if it fails. Nested blocks join the outer transaction."""
        if self._writing:
            yield
            return
        self._load()
        self._writing = True
        try:
            yield
            self._files.publish_text(
                self._commit_path(self._version + 1), json.dumps(self._state)
            )
        finally:
            self._writing = False
            self._load()

    @property
    def marks(self) -> dict[str, int]:
        """Progress counters, such as a stream's last batch ID, that are committed along with the tables."""
        return self._state["marks"]

    def holds(self, table: Table) -> bool:
        """Return whether the table has ever been written, even if empty."""
        return table.name in self._state["base"] or table.name in self._state["updates"]

    def revision(self, table: Table, with_updates: bool = True) -> int:
        """Return a checksum that changes on any write, or only on (partition) overwrites if not ``with_updates``."""
        updates = self._folders("updates", table) if with_updates else []
        return crc32(json.dumps(self._folders("base", table) + updates).encode())

    def updates(self, table: Table) -> DataFrame | None:
        """Return the rows added since the table was last replaced, or None if there are no updates."""
        folders = self._folders("updates", table)
        return self._scan(table, folders).drop("write_no") if folders else None

    def read(self, table: Table, with_deleted: bool = False) -> DataFrame:
        """Read the table with its updates merged in; empty if it was never written.

        Updates small enough to broadcast are merged only with rows that have matching keys, so other rows are not
        shuffled. For larger updates, a Bloom filter on their keys excludes most other rows from the shuffle. If
        broadcast joins are disabled, the table is scanned and shuffled once.
        """
        base = self._folders("base", table)
        updates = self._folders("updates", table)
        key = list(table.key)
        df = self._scan(table, base + updates)
        if key and updates:
            base_df = self._scan(table, base).drop("write_no")
            updates_df = self._scan(table, updates)
            update_bytes = self._size(updates)
            unaffected_dfs = []
            can_broadcast = update_bytes <= get_broadcast_threshold(self.spark)
            if base and 0 <= get_broadcast_threshold(self.spark) < update_bytes:
                base_df, *unaffected_dfs = split_by_bloom_filter(
                    base_df, updates_df.select(*key), update_bytes // _ROW_BYTES
                )
            if base and not table.merge:
                # With last-write-wins semantics, an update does not depend on the row that it replaces.
                df = base_df.join(updates_df, key, "left_anti").unionByName(
                    self._merge(table, updates_df)
                )
            elif base and can_broadcast:
                affected_df = base_df.join(updates_df, key, "left_semi").unionByName(
                    updates_df.drop("write_no")
                )
                df = base_df.join(updates_df, key, "left_anti").unionByName(
                    self._merge(table, affected_df)
                )
            else:
                df = self._merge(
                    table,
                    (
                        base_df.unionByName(updates_df.drop("write_no"))
                        if base
                        else updates_df
                    ),
                )
            df = reduce(DataFrame.unionByName, unaffected_dfs, df)
        return df.select(*table.columns).filter("true" if with_deleted else table.live)

    def unmerged(self, table: Table) -> DataFrame:
        """Read base and update rows without merging. Avoids a shuffle, but may include superseded or deleted rows."""
        return self._scan(
            table, self._folders("base", table) + self._folders("updates", table)
        ).drop("write_no")

    def lookup(
        self, table: Table, keys: DataFrame | MeasuredTable, with_deleted: bool = False
    ) -> DataFrame:
        """Return the rows that match ``keys``, whose columns are all or some of the table's key columns.

        If ``keys`` is a :class:`MeasuredTable`, few or none of the unmatched rows are shuffled.
        """
        updates = self._folders("updates", table)
        df = self._scan(table, self._folders("base", table) + updates)
        if isinstance(keys, MeasuredTable):
            df = keys.matching(df, keys.rows.columns)
        else:
            df = df.join(prepare_for_skew_join(keys), keys.columns, "left_semi")
        df = self._merge(table, df) if updates else df.select(*table.columns)
        return df.filter("true" if with_deleted else table.live)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``. Like every write, return the rows as read back from storage."""
        folder = self._write(table, rows)
        self._state["base"][table.name] = [folder]
        self._state["updates"].pop(table.name, None)
        return self._open(table, folder)

    def replace_partitions(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``rows``, as identified by the first partition column."""
        folder = self._write(table, rows)
        for kind in ("base", "updates"):
            pruned_folders = [
                existing
                | {
                    "parts": [
                        partition
                        for partition in existing["parts"]
                        if partition not in folder["parts"]
                    ]
                }
                for existing in self._folders(kind, table)
            ]
            self._state[kind][table.name] = [
                existing for existing in pruned_folders if existing["parts"]
            ]
        self._state["base"][table.name].append(folder)
        return self._open(table, folder)

    def add(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows``, or upsert them if the table has a key.

        Update folders are merged by tiered compaction. After n writes there are O(log n) folders, and
        each row has been rewritten at most O(log n) times.
        """
        # Updates are too small to be worth clustering.
        table, updates = replace(table, clustered=False), self._folders(
            "updates", table
        )
        while (
            len(updates) >= MERGE_FAN_IN
            and len({update.get("tier", 0) for update in updates[-MERGE_FAN_IN:]}) == 1
        ):
            tier_df = self._scan(table, updates[-MERGE_FAN_IN:])
            merged_folder = self._write(
                table,
                self._merge(table, tier_df) if table.key else tier_df.drop("write_no"),
            )
            updates = [
                *updates[:-MERGE_FAN_IN],
                merged_folder | {"tier": updates[-1].get("tier", 0) + 1},
            ]
        folder = self._write(table, rows)
        self._state["updates"][table.name] = [*updates, folder]
        return self._open(table, folder)

    def compact(self, table: Table) -> None:
        """Merge any updates into the table's base data, so that reading it is a plain scan again."""
        if self._folders("updates", table):
            self.replace(table, self.read(table, with_deleted=True))

    def obsolete_folders(self) -> list[str]:
        """List the folders that the tables no longer reference. They are safe to delete once no job is running."""
        active_folders = {folder["name"] for folder in self._folders_in_use()}
        return [
            entry.path
            for table in sorted({*self._state["base"], *self._state["updates"]})
            for entry in self._files.entries(f"{self.root}/{table}")
            if re.fullmatch("[0-9a-f]{32}", entry.name)
            and f"{table}/{entry.name}" not in active_folders
        ]

    def _folders_in_use(self) -> list[dict]:
        return [
            folder
            for kind in ("base", "updates")
            for folders in self._state[kind].values()
            for folder in folders
        ]

    def _folders(self, kind: str, table: Table) -> list[dict]:
        return self._state[kind].get(table.name, [])

    def _size(self, folders: list[dict]) -> int:
        return sum(
            self._files.size(f"{self.root}/{folder['name']}") for folder in folders
        )

    def _write(self, table: Table, rows: DataFrame) -> dict:
        if not self._writing:
            raise RuntimeError("tables can only be written inside store.transaction()")
        schema = StructType.fromDDL(table.schema)
        if unknown_cols := sorted(set(rows.columns) - set(schema.names)):
            raise ValueError(f"table {table.name} has no columns {unknown_cols}")
        folder_name = f"{table.name}/{uuid4().hex}"
        path = f"{self.root}/{folder_name}"
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in schema
            if field.name in rows.columns
        ]
        layout = (
            table.partition_by,
            table.sort_by,
            table.file_format,
            table.rebalance,
            table.clustered,
        )
        write_folder(
            rows.select(*columns),
            path,
            *layout,
            table.overlapping,
            table.row_group_bytes,
        )
        partitions = (
            [entry.name for entry in self._files.entries(path) if entry.is_folder]
            if table.partition_by
            else [""]
        )
        return {
            "name": folder_name,
            "parts": partitions,
            "partition_by": table.partition_by,
        }

    def _open(self, table: Table, folder: dict) -> DataFrame:
        if not folder["parts"]:
            return literal_table(self.spark, [], table.schema)
        cache_key = json.dumps(folder)
        if cache_key not in self._scans:
            path = f"{self.root}/{folder['name']}"
            reader = (
                self.spark.read.format(table.file_format)
                .schema(table.schema)
                .option("basePath", path)
            )
            df = reader.load([f"{path}/{partition}" for partition in folder["parts"]])
            self._scans[cache_key] = restore_empty_partition_values(
                df, folder["partition_by"]
            ).select(*table.columns)
        return self._scans[cache_key]

    def _scan(self, table: Table, folders: list[dict]) -> DataFrame:
        indexed_folders = enumerate(folders or [{"parts": []}])
        scans = [
            self._open(table, folder).withColumn("write_no", F.lit(i))
            for i, folder in indexed_folders
        ]
        return reduce(DataFrame.unionByName, scans)

    @staticmethod
    def _merge(table: Table, rows: DataFrame) -> DataFrame:
        key = list(table.key)
        merged_df = (
            table.merge(rows, key) if table.merge else latest(rows, key, ["write_no"])
        )
        return merged_df.select(*table.columns)
