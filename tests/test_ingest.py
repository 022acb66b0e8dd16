import json
from pathlib import Path

import pytest

from tests import small_wiki
from tests.support import create_df, rows
from titlebridge.plans import ingest
from titlebridge.plans.manifest import update_manifest
from titlebridge.sources import schemas
from titlebridge.sources.schemas import LINK_KEY
from titlebridge.sources.store import Store
from titlebridge.sources.tables import (
    COMBINED_INDEX,
    DUMP_LEDGER,
    LINKS,
    MANIFEST,
    PAGES,
    TITLE_INDEX,
)
from titlebridge.sources.tsv import LINK_TSV_LAYOUT, read_tsv, write_tsv

ALL_LANGS = [(["cs", "de", "en", "fi", "sk"],)]


@pytest.fixture
def dumps(tmp_path):
    return small_wiki.write_dumps(tmp_path / "dumps")


def read_stored_links(store):
    return rows(store.read(LINKS), *LINK_KEY, "target_title")


def test_reload_requires_replace_index_and_is_idempotent(store, dumps):
    ingest.load_dumps(store, dumps)
    summary = [
        ("cs", 6, 5, 2, 6, 8, 5),
        ("fi", 3, 3, 2, 4, 4, 5),
        ("sk", 12, 12, 4, 13, 17, 5),
    ]
    assert rows(ingest.build_load_summary(store)) == summary
    assert list(
        Path(store.root).glob("links/*/source_lang=sk/target_lang=de/*.parquet")
    )
    with pytest.raises(ingest.IndexExistsError):
        ingest.load_dumps(store, dumps)
    ingest.load_dumps(store, dumps, replace_index=True)
    assert rows(ingest.build_load_summary(store)) == summary


def test_partial_loads_leave_other_table_unchanged(store, dumps, tmp_path):
    ingest.load_dumps(store, dumps, links_only=True)
    assert not store.holds(PAGES) and not store.holds(TITLE_INDEX.documents)
    newer_dumps = small_wiki.write_dumps(
        tmp_path / "newer", [("sk", 1, 0, "Nová", False, 1)], [("sk", 1, "nan", "New")]
    )

    ingest.load_dumps(store, newer_dumps, pages_only=True)
    assert read_stored_links(store) == sorted(small_wiki.LINKS)
    assert rows(store.read(MANIFEST), "all_langs") == ALL_LANGS

    ingest.load_dumps(store, newer_dumps, links_only=True)
    unchanged_links = sorted(link for link in small_wiki.LINKS if link[0] != "sk")
    assert read_stored_links(store) == [*unchanged_links, ("sk", 1, "nan", "New")]
    assert rows(store.read(TITLE_INDEX.postings), "term") == [("nova",)]
    assert rows(store.read(MANIFEST), "all_langs") == [(["nan"],)]


def test_combined_load_skips_title_index(store, dumps):
    ingest.load_dumps(store, dumps, combined_index=True)
    assert store.read(COMBINED_INDEX.documents).count() == 19
    assert not store.holds(TITLE_INDEX.documents)


def test_load_resumes_after_failure_between_data_write_and_ledger_update(
    store, dumps, monkeypatch
):
    original_record = ingest._record
    recorded_batches = []

    def fail_on_second_call(store, files):
        recorded_batches.append({file.name for file in files})
        if len(recorded_batches) == 2:
            raise ConnectionError
        original_record(store, files)

    monkeypatch.setattr(ingest, "_record", fail_on_second_call)
    with pytest.raises(ConnectionError):
        ingest.resume_load(store, dumps, dumps_per_commit=2)

    reopened_store = Store(store.spark, store.root)
    assert {lang for lang, *_ in read_stored_links(reopened_store)} == {"cs", "fi"}
    assert not reopened_store.holds(MANIFEST)
    assert ingest.resume_load(reopened_store, dumps)
    assert recorded_batches[0].isdisjoint(recorded_batches[2])
    assert read_stored_links(reopened_store) == sorted(small_wiki.LINKS)
    assert rows(reopened_store.read(MANIFEST), "all_langs") == ALL_LANGS
    assert rows(
        reopened_store.read(DUMP_LEDGER).groupBy("status").sum("stored_rows")
    ) == [("ignored", 0), ("loaded", 41)]

    assert ingest.resume_load(reopened_store, dumps)
    assert len(recorded_batches) == 3


def test_corrupt_manifest_is_treated_as_missing(store):
    update_manifest(
        store, create_df(store.spark, schemas.LINKS_SCHEMA, small_wiki.LINKS)
    )
    (file,) = Path(store.root).glob("manifest/*/*.json")
    assert [(json.loads(file.read_text())["all_langs"],)] == ALL_LANGS
    # Deliberately corrupt the manifest with truncated JSON.
    file.write_text('{"last_parse": ')
    assert rows(
        update_manifest(Store(store.spark, store.root), None),
        "all_langs",
        "previous_parse",
    ) == [([], None)]


def test_tsv_lines_are_unquoted_and_invalid_rows_are_quarantined(spark, tmp_path):
    valid_rows = [
        ("cs", 1, "nan", ' "Q" \\ '),
        ("cs", 2, "nan", ""),
        ("cs", 3, "no", "NULL"),
    ]
    invalid_rows = [("cs", 4, "", "No code"), ("cs", 5, "no", "Two\nlines")]
    write_tsv(
        create_df(spark, schemas.LINKS_SCHEMA, valid_rows + invalid_rows),
        LINK_TSV_LAYOUT,
        str(tmp_path),
    )
    (file,) = tmp_path.glob("lines/source_lang=cs/target_lang=nan/*")
    assert sorted(file.read_text().splitlines()) == ['1\t "Q" \\ ', "2\t"]
    assert rows(spark.read.parquet(str(tmp_path / "rejected"))) == invalid_rows
    partition_df = read_tsv(
        spark, LINK_TSV_LAYOUT, str(tmp_path), source_lang="cs", target_lang="no"
    )
    assert rows(partition_df) == [("cs", "no", 3, "NULL")]
    assert (
        rows(
            read_tsv(
                spark,
                LINK_TSV_LAYOUT,
                str(tmp_path),
                source_lang="cs",
                target_lang="xx",
            )
        )
        == []
    )
