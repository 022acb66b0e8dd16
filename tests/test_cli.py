"""Tests for the check, resume, search, update and export CLI commands, run against the small wiki."""

from pathlib import Path

import pytest

from tests import small_wiki
from tests.support import at, create_df, rows
from titlebridge import cli
from titlebridge.sources import schemas
from titlebridge.sources.store import Store
from titlebridge.sources.tables import UPDATED_TABLES
from titlebridge.sources.tsv import LINK_TSV_LAYOUT, PAGE_TSV_LAYOUT, read_tsv


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout lines."""

    def run(*arguments):
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out.splitlines()

    return run


@pytest.fixture
def dumps(tmp_path):
    return Path(small_wiki.write_dumps(tmp_path / "dumps"))


def write_table(spark, path, schema, records):
    create_df(spark, schema, records).write.parquet(str(path))
    return path


def test_check_counts_faults_and_quarantines_malformed_lines(
    spark, run, dumps, tmp_path
):
    # Deliberately truncated for this test.
    truncated_line = b"INSERT INTO `page` VALUES (7,0,'Cut"
    (dumps / "lvwiki-latest-page.sql").write_bytes(b"-- page\n" + truncated_line)
    assert run("check", dumps, tmp_path / "quarantine") == [
        "cut_off: 1",
        "unknown_file: 1",
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "fault=cut_off"))
    assert rows(quarantined_df) == [("lvwiki-latest-page.sql", 2, truncated_line)]


def test_status_and_export_reflect_resumed_load(spark, run, dumps, store, tmp_path):
    assert run("status", store.root) == ["last load: never", "target languages: "]
    run("resume", dumps, store.root)
    run("--main-langs", "fi,sk", "index", store.root)
    assert run("status", store.root)[1:] == [
        "target languages: cs de en fi sk",
        "cs: 6 pages, 5 links, 0 indexed terms",
        "fi: 3 pages, 3 links, 4 indexed terms",
        "sk: 12 pages, 12 links, 13 indexed terms",
    ]
    run("export", store.root, tmp_path / "export")
    pages_df = read_tsv(spark, PAGE_TSV_LAYOUT, str(tmp_path / "export" / "pages"))
    links_df = read_tsv(spark, LINK_TSV_LAYOUT, str(tmp_path / "export" / "links"))
    assert rows(pages_df) == sorted(
        (lang, page_id, title) for lang, page_id, _, title, *_ in small_wiki.PAGES
    )
    assert rows(links_df, *schemas.LINK_KEY, "target_title") == sorted(small_wiki.LINKS)


def test_translates_results_for_every_search_kind(spark, run, dumps, store, tmp_path):
    searches = [
        {"kind": "phrase", "search_text": "chemicky vzorec"},
        {"kind": "wildcard", "search_text": "prv?k*"},
        {"kind": "term_range", "term_from": "b", "term_to": "c"},
        {"kind": "id_range", "id_from": 11, "id_to": 11},
        {"kind": "weighted", "boosts": [{"word": "dunaj", "boost": 2.0}]},
        {"kind": "phrase", "search_text": "vzorec chemicky"},
    ]
    search_rows = [
        search | {"search_id": search_id, "lang": "sk"}
        for search_id, search in enumerate(searches)
    ]
    searches_path = write_table(
        spark, tmp_path / "searches", schemas.TYPED_SEARCHES_SCHEMA, search_rows
    )
    run("load", dumps, store.root)
    run("search", store.root, searches_path, "cs", tmp_path / "found")
    assert rows(
        spark.read.parquet(str(tmp_path / "found")),
        "search_id",
        "source_title",
        "target_title",
    ) == [
        (0, "Chemický vzorec", "Chemický vzorec"),
        (1, "Chemický prvok", "Chemický prvek"),
        (2, "Bora Bora", None),
        (3, "Praha", "Kategorie:Praha"),
        (4, "Dunaj", "Dunaj"),
    ]
    run("answer-searches", store.root, searches_path, "cs", tmp_path / "answers")
    assert rows(
        spark.read.parquet(str(tmp_path / "answers")),
        "search_id",
        "status",
        "target_title",
        "suggestion",
    ) == [
        (0, "ok", "Chemický vzorec", None),
        (1, "ok", "Chemický prvek", None),
        (2, "untranslated", None, None),
        (3, "ok", "Praha", None),
        (4, "ok", "Dunaj", None),
        (5, "no_match", None, "vzorec chemicky"),
    ]


def test_merged_changes_are_searchable_and_survive_compaction(
    spark, run, dumps, store, tmp_path
):
    page_changes = [
        (1, "sk", 15, "set", 0, "Rieka_Dunaj", at(), at()),
        (2, "sk", 13, "delete", None, None, at(), at()),
    ]
    link_changes = [
        (1, "sk", 15, "de", "set", "Donau", at(), at()),
        (2, "sk", 10, "en", "delete", None, at(), at()),
    ]
    run("load", dumps, store.root)
    run("index", store.root, "--combined-index")
    assert run("compact", store.root) == []
    run(
        "merge-pages",
        store.root,
        write_table(
            spark, tmp_path / "page_edits", schemas.PAGE_CHANGES_SCHEMA, page_changes
        ),
    )
    run(
        "merge-links",
        store.root,
        write_table(
            spark, tmp_path / "link_edits", schemas.LINK_CHANGES_SCHEMA, link_changes
        ),
    )
    assert run("translate", store.root, "donau", "de", "sk", "--use-combined") == [
        "Donau\tRieka Dunaj"
    ]

    store_before = Store(spark, store.root)
    obsolete_folders = {Path(folder).name for folder in run("compact", store.root)}
    store_after = Store(spark, store.root)
    for table in filter(store_after.holds, UPDATED_TABLES):
        assert rows(store_after.read(table)) == rows(store_before.read(table))
        assert all(
            obsolete_folders & set(Path(file).parts)
            for file in store_before.read(table).inputFiles()
        )
        assert not any(
            obsolete_folders & set(Path(file).parts)
            for file in store_after.read(table).inputFiles()
        )
    assert run("translate", store.root, "rieka", "sk", "de") == ["Rieka Dunaj\tDonau"]


def test_answer_foreign_recover_near_and_watch_commands(
    spark, run, dumps, store, tmp_path
):
    def run_and_collect(command, *inputs, columns, options=()):
        run(command, store.root, *inputs, tmp_path / command, *options)
        return rows(spark.read.parquet(str(tmp_path / command)), *columns.split())

    request_rows = [(0, "formel", "de", "fi"), (1, "Ｄunaj", "sk", "cs")]
    requests_path = write_table(
        spark, tmp_path / "requests", schemas.REQUESTS_SCHEMA, request_rows
    )
    searches_path = write_table(
        spark,
        tmp_path / "searches",
        schemas.TYPED_SEARCHES_SCHEMA,
        [(7, "sk", "phrase", "hviezdne iv")],
    )
    title_change = 1, "sk", 18, "set", 0, "Hviezdne_IV", at(), at()
    feed_path = write_table(
        spark, tmp_path / "feed", schemas.PAGE_CHANGES_SCHEMA, [title_change]
    )
    run("load", dumps, store.root, "--no-aids")
    run("colocate", store.root)
    assert run_and_collect(
        "answer-foreign", requests_path, columns="query_id target_title"
    ) == [(0, "Kemiallinen kaava")]
    assert run_and_collect(
        "recover", requests_path, columns="query_id target_title"
    ) == [(1, "Dunaj")]
    assert run_and_collect(
        "near", searches_path, columns="page_id gap", options=["--gap", 1]
    ) == [(18, 1)]
    assert run_and_collect(
        "watch",
        searches_path,
        requests_path,
        feed_path,
        columns="search_id pages_before pages_after",
    ) == [(7, [], [18])]
