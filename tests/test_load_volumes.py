"""Check shuffle volumes and parallelism when loading synthetic dumps."""

from tests.support import create_df, rows, get_shuffle_row_counts
from titlebridge.operators.dumps import parse_links
from titlebridge.plans import indexes, ingest
from titlebridge.sources import dump_folder, schemas
from titlebridge.sources.store import Store
from titlebridge.sources.tables import COMBINED_INDEX

LINK_DUMP = "cswiki-latest-langlinks.sql"
LINK_LINES = [
    f"INSERT INTO `langlinks` VALUES ({page_id},'en','Title');"
    for page_id in range(600)
]


def test_deduplication_shuffles_only_potential_duplicate_links(spark):
    lines = [*LINK_LINES, "INSERT INTO `langlinks` VALUES (7,'en','Later');"]
    links = parse_links(
        create_df(
            spark,
            schemas.DUMP_LINES_SCHEMA,
            [(LINK_DUMP, line_no, line.encode()) for line_no, line in enumerate(lines)],
        )
    )
    assert rows(links) == [
        ("cs", page_id, "en", "Later" if page_id == 7 else "Title")
        for page_id in range(600)
    ]
    assert 0 < sum(get_shuffle_row_counts(links)) < 30


def test_dump_is_not_repartitioned_when_scan_uses_all_cores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dump_folder, "_PARSED_BYTES_PER_TASK", 1000)
    store = Store(spark.newSession(), tmp_path / "store")
    store.spark.conf.set("spark.sql.files.maxPartitionBytes", 900)
    (tmp_path / LINK_DUMP).write_text("\n".join(LINK_LINES))
    [file] = dump_folder.list_dump_folder(spark, str(tmp_path))
    lines = ingest._read_table_dump_lines(store, [file], file.table)
    assert lines.count() == 600 and not get_shuffle_row_counts(lines)


def test_combined_index_sort_parallelism_scales_with_size(store, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "_LINKS_PER_TASK", 25)
    monkeypatch.setattr(indexes, "INVERTED_BYTES_PER_TASK", 4096)
    (tmp_path / LINK_DUMP).write_text("\n".join(LINK_LINES))
    page_values = ",".join(
        f"({page_id},0,'Page_{page_id}','',0)" for page_id in range(600)
    )
    (tmp_path / "cswiki-latest-page.sql").write_text(
        f"INSERT INTO `page` VALUES {page_values};"
    )
    store = Store(store.spark.newSession(), store.root)
    store.spark.conf.set("spark.sql.shuffle.partitions", 4)
    ingest.load_dumps(store, str(tmp_path), combined_index=True)
    documents, postings = map(
        store.read, (COMBINED_INDEX.documents, COMBINED_INDEX.postings)
    )
    assert len(documents.inputFiles()) == len(postings.inputFiles()) == 25
    assert postings.count() == 3 * 600
    assert store.spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
