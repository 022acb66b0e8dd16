from pathlib import Path

import pytest

from tests.support import create_df, rows
from titlebridge.scratch import materialize, new_scratch_path, scratch_scope
from titlebridge.sources import store as store_module
from titlebridge.sources.files import FileSystemClient
from titlebridge.sources.store import Store, Table
from titlebridge.sources.tables import LINKS, TITLE_INDEX

NAMES_TABLE = Table(
    "names",
    "lang STRING, id INT, name STRING",
    ("lang",),
    key=("lang", "id"),
    live="name IS NOT NULL",
)


def write(store, write_fn, *records):
    with store.transaction():
        write_fn(NAMES_TABLE, create_df(store.spark, NAMES_TABLE.schema, records))


def read_committed_rows(store):
    return rows(Store(store.spark, store.root).read(NAMES_TABLE))


def test_unwritten_table_is_empty(store):
    assert not store.holds(NAMES_TABLE)
    assert read_committed_rows(store) == []


def test_partition_values_stay_strings(store):
    records = sorted(
        (lang, 1, "x") for lang in ["", "0042", "NULL", "nan", "no", "a/b=c", "x*[y]"]
    )
    write(store, store.replace, *records)
    assert read_committed_rows(store) == records


def test_replace_partitions_drops_their_updates_and_preserves_other_partitions(store):
    write(store, store.replace, ("cs", 1, "a"), ("fi", 1, "b"))
    write(store, store.add, ("cs", 2, "c"), ("fi", 2, "d"))
    write(store, store.replace_partitions, ("cs", 3, "e"))
    assert read_committed_rows(store) == [
        ("cs", 3, "e"),
        ("fi", 1, "b"),
        ("fi", 2, "d"),
    ]


def test_latest_upsert_wins_before_and_after_compaction(store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    write(
        store, store.replace, ("cs", 1, "old"), ("cs", 2, "doomed"), ("cs", 3, "kept")
    )
    write(store, store.add, ("cs", 2, None))
    for name in "cba":
        write(store, store.add, ("cs", 1, name))
    assert read_committed_rows(store) == [("cs", 1, "a"), ("cs", 3, "kept")]
    assert rows(
        store.lookup(NAMES_TABLE, create_df(store.spark, "id INT", [(1,), (2,)]))
    ) == [("cs", 1, "a")]
    with store.transaction():
        store.compact(NAMES_TABLE)
    assert read_committed_rows(store) == [("cs", 1, "a"), ("cs", 3, "kept")]


@pytest.mark.parametrize("key", [(), ("id",)])
def test_small_writes_have_logarithmic_write_amplification(store, monkeypatch, key):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    table = Table("numbers", "id BIGINT", key=key)
    for i in range(17):
        with store.transaction():
            store.add(table, store.spark.range(i, i + 1, numPartitions=1))
    assert rows(Store(store.spark, store.root).read(table)) == list(zip(range(17)))
    assert len({Path(file).parent for file in store.read(table).inputFiles()}) == 2
    assert store.spark.read.parquet(f"{store.root}/numbers/*").count() == 17 + 16 * 4


@pytest.mark.parametrize(
    "table",
    [LINKS, TITLE_INDEX.postings, TITLE_INDEX.vocabulary],
    ids=lambda table: table.name,
)
def test_updated_table_is_scanned_and_shuffled_once_without_broadcasts(
    crowded_spark, tmp_path, capsys, table
):
    store = Store(crowded_spark, tmp_path)
    df = create_df(crowded_spark, table.schema, [{table.partition_by[0]: "cs"}])
    with store.transaction():
        base_folder = Path(store.replace(table, df).inputFiles()[0]).parents[1].name
        store.add(table, df)
    store.read(table).explain("formatted")
    plan_tree, *plan_nodes = capsys.readouterr().out.split("\n\n")
    (scan_id,) = [node.split()[0] for node in plan_nodes if base_folder in node]
    assert plan_tree[: plan_tree.index(scan_id)].count("Exchange") == 1


def test_failed_transaction_is_rolled_back(store):
    write(store, store.replace, ("cs", 1, "a"))
    with pytest.raises(ZeroDivisionError), store.transaction():
        write(store, store.replace, ("cs", 1, "b"))
        store.marks["batch"] = 1
        raise ZeroDivisionError
    assert (
        rows(store.read(NAMES_TABLE)) == read_committed_rows(store) == [("cs", 1, "a")]
    )
    assert store.marks == {}


def test_second_concurrent_commit_fails(store):
    concurrent_store = Store(store.spark, store.root)
    with pytest.raises(FileExistsError), store.transaction():
        write(store, store.replace, ("cs", 1, "slow"))
        write(concurrent_store, concurrent_store.replace, ("cs", 1, "quick"))
    assert read_committed_rows(store) == [("cs", 1, "quick")]


def test_writes_require_transaction_and_reject_unknown_columns(store):
    with pytest.raises(RuntimeError):
        store.replace(NAMES_TABLE, store.read(NAMES_TABLE))
    with pytest.raises(ValueError, match="surplus"), store.transaction():
        store.replace(
            NAMES_TABLE, store.read(NAMES_TABLE).selectExpr("*", "1 AS surplus")
        )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "table").startswith(checkpoint_dir)
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
        assert FileSystemClient(spark).exists(scoped_file)
    assert not FileSystemClient(spark).exists(scoped_file)
    assert unscoped_df.count() == 3
