"""Tests for compound search, where a page must match every clause regardless of clause kind."""

from math import log

import pytest

from tests import small_wiki
from tests.support import create_df, rows
from titlebridge import cli
from titlebridge.operators import indexing
from titlebridge.operators.compound_search import search_compound, search_while_typing
from titlebridge.plans.ingest import load_dumps
from titlebridge.scratch import materialize
from titlebridge.sources import schemas


def clause(search_id, kind, **fields):
    return {"search_id": search_id, "lang": "sk", "kind": kind} | fields


def words(search_id, text):
    return clause(search_id, "weighted", boosts=[{"word": text, "boost": 1.0}])


@pytest.fixture(scope="module")
def index(spark):
    return indexing.index_titles(
        materialize(
            indexing.build_title_documents(
                create_df(spark, schemas.PAGES_SCHEMA, small_wiki.PAGES)
            )
        )
    )


def test_clauses_are_intersected_before_top_k_selection(spark, index):
    clauses = [
        words(1, "praha"),
        clause(1, "id_range", id_from=12, id_to=20),
        clause(2, "wildcard", search_text="chem*"),
        clause(2, "wildcard", search_text="chem*"),
        clause(2, "term_range", term_from="va", term_to="vzz"),
        clause(3, "phrase", search_text="bora bora"),
        words(3, "bora"),
        words(4, "dunaj"),
        clause(4, "wildcard", search_text="x*"),
        words(5, "dunaj"),
        clause(5, "unknown"),
        words(6, "dunaj"),
        clause(6, "phrase"),
    ]
    hits_df = search_compound(
        create_df(spark, schemas.TYPED_SEARCHES_SCHEMA, clauses), index, k=1
    )
    assert rows(hits_df, "search_id", "page_id") == [(1, 12), (2, 20), (3, 13)]


def test_only_last_word_is_prefix_matched(spark, index):
    query_texts = ["Chemicky vz", "chem vzorec", "CHEM", "the", None]
    requests_df = create_df(
        spark,
        schemas.REQUESTS_SCHEMA,
        [(query_id, text, "sk") for query_id, text in enumerate(query_texts)],
    )
    assert rows(search_while_typing(requests_df, index), "query_id", "page_id") == [
        (0, 20),
        (2, 14),
        (2, 20),
    ]


def test_prefix_term_is_never_dropped_and_affects_ranking(spark):
    list_titles = [f"Seznam_ulic_Praha_část_{number}" for number in range(10, 22)]
    titles = [
        *list_titles,
        "Prahasta",
        "Berlin",
        "Canada",
        "Tokio",
        "Hrad_Bezdez",
        "Hrad_Karlstejn",
        "Hradec",
        "Praha",
    ]
    pages_df = create_df(
        spark,
        schemas.PAGES_SCHEMA,
        [("cs", page_id, 0, title) for page_id, title in enumerate(titles)],
    )
    query_texts = ["be", "can", "to", "hrad be", "the hrad b", "praha"]
    requests_df = create_df(
        spark,
        schemas.REQUESTS_SCHEMA,
        [(query_id, text, "cs") for query_id, text in enumerate(query_texts)],
    )
    hits = rows(
        search_while_typing(
            requests_df,
            indexing.index_titles(
                materialize(indexing.build_title_documents(pages_df))
            ),
        )
    )
    *matched_titles, praha_titles = (
        [
            titles[page_id]
            for hit_query_id, _, page_id, _ in hits
            if hit_query_id == query_id
        ]
        for query_id in range(6)
    )
    assert matched_titles == [
        ["Berlin", "Hrad_Bezdez"],
        ["Canada"],
        ["Tokio"],
        ["Hrad_Bezdez"],
        ["Hrad_Bezdez"],
    ]
    assert len(praha_titles) == 10 and praha_titles[0] == "Praha"


def test_phrase_and_wildcard_clauses_score_like_term_clauses(spark, index):
    clauses = [
        words(1, "vzorec"),
        clause(2, "phrase", search_text="vzorec"),
        clause(3, "wildcard", search_text="vz*"),
    ]
    hits = rows(
        search_compound(create_df(spark, schemas.TYPED_SEARCHES_SCHEMA, clauses), index)
    )
    # BM25 inputs: 12 titles with 18 terms in total; the query term occurs in two titles, of lengths 1 and 2.
    expected_scores = [
        (log(12 / 3) + 1) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * length / 1.5))
        for length in (1, 2)
    ]
    assert [hit[2:] for hit in hits] == [
        (1, 16, pytest.approx(expected_scores[0])),
        (2, 20, pytest.approx(expected_scores[1])),
    ] * 3


def test_cli_translates_compound_search_results(spark, store, tmp_path):
    load_dumps(store, small_wiki.write_dumps(tmp_path / "dumps"))
    clauses = [words(1, "vzorec"), clause(1, "wildcard", search_text="chem*")]
    searches_path = str(tmp_path / "searches")
    output_path = str(tmp_path / "found")
    create_df(spark, schemas.TYPED_SEARCHES_SCHEMA, clauses).write.parquet(
        searches_path
    )
    cli.main(["search", store.root, searches_path, "de", output_path, "--compound"])
    assert rows(spark.read.parquet(output_path)) == [
        (1, "sk", 1, 20, "Chemický vzorec", "de", "Chemische Formel")
    ]
