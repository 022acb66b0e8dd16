"""Test the shuffle volume, output files and per-task data size of the jobs."""

import pyarrow.parquet as pq

from tests.support import create_df, rows
from titlebridge.graph import splitting
from titlebridge.graph.titles import TitleGraph
from titlebridge.operators.deletions import deletion_table
from titlebridge.operators.joins import materialize_with_stats
from titlebridge.plans import ingest
from titlebridge.queries.workspace import analysed_translations, create_scratch_store
from titlebridge.scratch import materialize
from titlebridge.sources import dump_folder
from titlebridge.sources.inputs import InputTables
from titlebridge.sources.store import Table
from titlebridge.sources.tables import COMBINED_INDEX


def find_shuffle_exchanges(df):
    plan = str(df._jdf.queryExecution().executedPlan())
    return [
        line
        for line in plan.splitlines()
        if "Exchange" in line and "Broadcast" not in line
    ]


def test_combined_postings_are_sorted_within_partitions_and_written_without_shuffle(
    spark,
):
    postings = spark.range(3000, numPartitions=3).selectExpr(
        "id AS page_id", "STRING(id % 10) AS term", "1 AS tf"
    )
    stored_df = create_scratch_store(spark, {COMBINED_INDEX.postings: postings}).read(
        COMBINED_INDEX.postings
    )
    terms_per_file = [
        pq.read_table(file.removeprefix("file:"))["term"].to_pylist()
        for file in stored_df.inputFiles()
    ]
    assert terms_per_file == [sorted("0123456789" * 100)] * 3


def test_deletion_variants_are_deduplicated_without_shuffle(spark):
    deletions_df = deletion_table(
        create_df(spark, "lang STRING, term STRING", [("cs", "aab"), ("cs", "b")])
    )
    assert not any("variant" in line for line in find_shuffle_exchanges(deletions_df))
    assert rows(deletions_df.groupBy("term").count()) == [("aab", 5), ("b", 2)]


def test_materialized_tables_use_zstd_compression(spark):
    [file] = materialize(spark.range(10, numPartitions=1)).inputFiles()
    assert (
        pq.read_metadata(file.removeprefix("file:")).row_group(0).column(0).compression
        == "ZSTD"
    )


def test_only_clusters_with_conflicts_are_grown_iteratively(spark, monkeypatch):
    grown_nodes = set()
    original_grow = splitting._grow
    monkeypatch.setattr(
        splitting,
        "_grow",
        lambda edges, node_subset: grown_nodes.update(rows(node_subset, "node"))
        or original_grow(edges, node_subset),
    )
    titles = [
        ("cs", "A", 0),
        ("cs", "B", 1),
        ("cs", "C", 2),
        ("sk", "A", 3),
        ("sk", "B", 4),
    ]
    nodes = create_df(spark, "lang STRING, title STRING, node BIGINT", titles)
    edges = create_df(
        spark, "src BIGINT, dst BIGINT, links BIGINT", [(0, 3, 1), (1, 4, 2), (2, 4, 1)]
    )
    labels = dict(rows(splitting.split_concepts(TitleGraph(nodes, edges, 5))))
    assert (
        labels[0] == labels[3]
        and labels[1] == labels[4]
        and len(set(labels.values())) == 3
    )
    assert grown_nodes == {(1,), (2,), (4,)}


def test_find_cut_links_joins_only_affected_titles(spark, monkeypatch):
    joined_dfs = []
    original_fn = splitting.with_node_numbers
    monkeypatch.setattr(
        splitting,
        "with_node_numbers",
        lambda links, node_subset: joined_dfs.append(node_subset)
        or original_fn(links, node_subset),
    )
    titles = [
        ("cs", "A", 0),
        ("cs", "B", 1),
        ("cs", "C", 2),
        ("sk", "A", 3),
        ("sk", "B", 4),
    ]
    nodes = create_df(spark, "lang STRING, title STRING, node BIGINT", titles)
    edges = create_df(
        spark, "src BIGINT, dst BIGINT, links BIGINT", [(0, 3, 1), (1, 4, 1), (2, 4, 1)]
    )
    labels = create_df(
        spark, "node BIGINT, label BIGINT", list(enumerate([0, 1, 2, 0, 1]))
    )
    links = create_df(
        spark,
        "page_id INT, source_title STRING, target_title STRING",
        list(zip(range(3), "ABC", "ABB")),
    )
    links = links.selectExpr(
        "*", "'cs' AS source_lang", "'sk' AS target_lang", "target_title AS target_key"
    )
    cut_links = splitting.find_cut_links(TitleGraph(nodes, edges, 5), links, labels)
    assert rows(cut_links) == [("cs", 2, "sk", "C", "B", "cs", "C", "cs", "B")]
    assert rows(joined_dfs[0], "node") == [(1,), (2,), (4,)]


def test_lookup_avoids_shuffle_when_keys_have_statistics(crowded_spark):
    table = Table("numbers", "id BIGINT", key=("id",))
    result_df = create_scratch_store(
        crowded_spark, {table: crowded_spark.range(100)}
    ).lookup(table, materialize_with_stats(crowded_spark.range(2)))
    assert not find_shuffle_exchanges(result_df) and rows(result_df) == [(0,), (1,)]


def test_most_rows_skip_shuffle_when_updates_are_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    table = Table("numbers", "id BIGINT, value INT", key=("id",))
    ids_df = session.range(20_000)
    store = create_scratch_store(
        session, {table: ids_df.selectExpr("id", "0 AS value")}
    )
    with store.transaction():
        store.add(table, ids_df.filter("id % 100 = 0").selectExpr("id", "1 AS value"))
    merged_df = store.read(table)
    assert sorted(merged_df.collect()) == [
        (i, int(i % 100 == 0)) for i in range(20_000)
    ]
    leaves = (
        merged_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    shuffle_stages = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "ShuffleQueryStage"
    ]
    assert (
        0
        < sum(
            stage.shuffle().metrics().apply("shuffleRecordsWritten").value()
            for stage in shuffle_stages
        )
        < 3000
    )


def test_analysed_translations_shuffles_pages_and_links_once(
    crowded_spark, odd_folder, monkeypatch
):
    monkeypatch.setattr("titlebridge.sources.inputs._BYTES_WORTH_A_SHUFFLE", 0)
    assert (
        len(
            find_shuffle_exchanges(
                analysed_translations(InputTables(crowded_spark, odd_folder))
            )
        )
        == 2
    )


def test_parsing_parallelism_scales_with_dump_size(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(dump_folder, "_PARSED_BYTES_PER_TASK", 1000)
    dump_sql = "".join(
        f"INSERT INTO `langlinks` VALUES ({page_id},'en','Title');\n"
        for page_id in range(600)
    )
    (tmp_path / "cswiki-latest-langlinks.sql").write_text(dump_sql)
    [file] = dump_folder.list_dump_folder(spark, str(tmp_path))
    partition_ids = rows(
        ingest._read_table_dump_lines(store, [file], file.table).selectExpr(
            "spark_partition_id() AS task"
        )
    )
    assert (
        len(partition_ids) == 600 and max(map(partition_ids.count, partition_ids)) < 50
    )
