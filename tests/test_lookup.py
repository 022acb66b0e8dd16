"""Check lookups and reports on the small wiki against manually computed results."""

import pytest
from pyspark.sql import functions as F

from tests import small_wiki
from tests.support import create_df, rows
from titlebridge import cli
from titlebridge.operators.search import search_titles
from titlebridge.plans.indexes import build_translation_index, open_title_index
from titlebridge.sources import schemas
from titlebridge.sources.store import Store
from titlebridge.sources.tables import TRANSLATIONS

FORMULA = ("Chemický vzorec", "Chemický vzorec")
ELEMENT = ("Chemický prvok", "Chemický prvek")

# Each case is (request fields after query_id, expected translations, expected untranslated titles, expected failure).
CASES = [
    (
        ("CHEMICKY vzorec", "sk", "de"),
        [("Chemický vzorec", "Chemische Formel")],
        [],
        None,
    ),
    (("vzorec", "sk", "fi"), [("Chemický vzorec", "Kemiallinen kaava")], [], None),
    (
        ("vzorec", "sk", "fi", False, False, True),
        [("Chemický vzorec", "Kemiallinen kaava")],
        ["Vzorec"],
        None,
    ),
    (("bora", "sk", "fi"), [], ["Bora Bora"], None),
    (("praha", "sk", "cs"), [("Praha", "Praha")], [], None),
    (
        ("praha", "sk", "cs", False, True),
        [("Praha", "Praha"), ("Praha", "Kategorie:Praha")],
        [],
        None,
    ),
    (("vojny", "sk", "en"), [("Hviezdne vojny IV", " Episode IV")], [], None),
    (("nan", "sk", "cs"), [("NaN", "NaN")], [], None),
    (("chemicky vzorek", "sk", "cs"), [], [], ("no_match", "chemicky vzorec")),
    (("the", "sk", "cs"), [], [], ("no_match", None)),
    (("praha", "sk", "xx"), [], [], ("unknown_pair", None)),
    (("prague", "en", "sk"), [], [], ("unsupported_language", None)),
    (("prague", "en", "sk", True), [("Prague", "Praha")], [], None),
    (("dunaj", "sk", "fi", True), [("Dunaj", "Tonava")], [], None),
    (("chemicky vzorec", "sk", "cs", True), [FORMULA, ELEMENT], [], None),
    (("prague", "en", "de", True), [], [], ("unsupported_language", None)),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    cli.main(["load", small_wiki.write_dumps(folder / "dumps"), str(folder / "store")])
    cli.main(["index", str(folder / "store"), "--combined-index"])
    return Store(spark, folder / "store")


@pytest.fixture(scope="module")
def answers(spark, loaded, tmp_path_factory):
    folder = tmp_path_factory.mktemp("answers")
    requests = [(query_id, *case[0]) for query_id, case in enumerate(CASES)]
    create_df(spark, schemas.REQUESTS_SCHEMA, requests * 2).write.parquet(
        str(folder / "requests")
    )
    cli.main(["answer", loaded.root, str(folder / "requests"), str(folder)])
    return [
        rows(spark.read.parquet(str(folder / name)))
        for name in ("translations", "untranslated", "failures")
    ]


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=lambda number: str(CASES[number][0])
)
def test_answers(answers, number):
    translations, untranslated, failures = (
        [row for row in table if row[0] == number] for table in answers
    )
    failure = failures[0][-2:] if failures else None
    assert (
        [row[2:] for row in translations],
        [row[1] for row in untranslated],
        failure,
    ) == CASES[number][1:]


@pytest.mark.parametrize(
    "arguments, output",
    [
        (
            ["vzorec", "sk", "fi", "--show-not-found"],
            "Chemický vzorec\tKemiallinen kaava\nVzorec\t(no translation)\n",
        ),
        (["dunaj", "sk", "fi", "--use-combined"], "Dunaj\tTonava\n"),
        (["vzorek", "sk", "fi"], "no_match; try: vzorec\n"),
        (["", "sk", "xx"], "unknown_pair\n"),
    ],
)
def test_translate_single_request(loaded, capsys, arguments, output):
    cli.main(["translate", loaded.root, *arguments])
    assert capsys.readouterr().out == output


def test_scores(spark, loaded):
    requests = create_df(
        spark,
        schemas.REQUESTS_SCHEMA,
        [(1, "vzorec", "sk"), (2, "chemicky vzorec", "sk")],
    )
    hits = search_titles(requests, open_title_index(loaded)).select(
        "query_id", "page_id", F.round("score", 6)
    )
    assert rows(hits) == [(1, 16, 2.763078), (1, 20, 2.099939), (2, 20, 4.199878)]


def test_index_scan_prunes_language_partitions_and_pushes_down_term_filter(
    loaded, capsys
):
    open_title_index(loaded).postings.filter("lang = 'fi' AND term = 'praha'").explain(
        "formatted"
    )
    scan_filters = dict(
        line.split(": ", 1)
        for line in capsys.readouterr().out.splitlines()
        if "Filters: " in line
    )
    assert "= fi" in scan_filters["PartitionFilters"]
    assert "EqualTo(term,praha)" in scan_filters["PushedFilters"]


def test_documents_with_unknown_fields_are_rejected(store):
    with pytest.raises(ValueError, match="author"):
        build_translation_index(
            store, store.read(TRANSLATIONS).withColumn("author", F.lit("x"))
        )


def test_only_selected_reports_are_published(spark, loaded, tmp_path):
    cli.main(
        [
            "report",
            loaded.root,
            str(tmp_path),
            "--backlinks",
            "--stats",
            "--multiple-occurrences",
        ]
    )

    def read_report(name, *columns):
        return rows(spark.read.parquet(str(tmp_path / name)), *columns)

    assert not (tmp_path / "term_frequency").exists()
    assert read_report("multiple_occurrences") == [("sk", "bora", 2, 1)]
    assert read_report("backlinks/dead_titles", "source_title") == [
        ("Chemický_prvok",),
        ("Tonava",),
    ]
    assert read_report("backlinks/counts") == [
        ("cs", "fi", 1, 0, 0),
        ("cs", "sk", 4, 1, 0),
        ("fi", "cs", 1, 1, 0),
        ("fi", "sk", 1, 0, 1),
        ("sk", "cs", 4, 1, 1),
        ("sk", "fi", 1, 0, 0),
    ]
    assert read_report("stats") == [
        ("cs", 6, 1, ["Praha"], 2, 2, 2.5, 4, "sk", None, 1, 4),
        (
            "fi",
            3,
            0,
            ["Kemiallinen_kaava", "Praha", "Tonava"],
            1,
            2,
            1.5,
            2,
            "sk",
            1,
            None,
            2,
        ),
        ("sk", 12, 2, ["Praha"], 3, 4, 3.0, 8, "cs", 8, 1, None),
    ]
