"""Test against hand-computed results for the small wiki, to catch bugs shared by a query and its reference SQL."""

import pytest

from tests import small_wiki
from tests.support import discover_queries, at, rows, write_inputs

EXTRA_LINKS = [
    ("cs", 101, "en", "Prag"),
    ("cs", 101, "de", "Prag"),
    ("cs", 100, "de", "Chemische_Formel"),
    ("sk", 13, "sk", "Bora Bora"),
    ("sk", 16, "fi", ""),
]
LINK_CHANGES = [
    (1, "sk", 15, "cs", "set", "Dunaj", at(1), at(1)),
    (2, "sk", 15, "cs", "set", "Donau", at(70), at(70)),
    (3, "sk", 15, "cs", "set", "Dunaj (řeka)", at(70), at(80)),
    (4, "sk", 15, "cs", "delete", None, at(200), at(200)),
    (5, "sk", 15, "cs", "set", "Dunaj", at(300), at(300)),
    (6, "cs", 104, "sk", "set", "Chemický prvok", at(5), at(150)),
    (7, "fi", 11, "cs", "delete", None, at(6), at(6)),
    (8, "sk", 10, "cs", "touch", "Brno", at(7), at(7)),
]
PAGE_CHANGES = [
    (1, "cs", 103, "set", 0, "Dunaj_(řeka)", at(), at()),
    (2, "cs", 105, "delete", None, None, at(), at()),
    (3, "cs", 101, "set", 0, "Praha_(město)", at(), at()),
    (4, "cs", 106, "set", 0, "Praha", at(), at()),
    (5, "cs", 104, "set", None, "Chemický_prvek", at(), at()),
]
REQUESTS = [
    {
        "query_id": query_id,
        "query_text": text,
        "source_lang": source,
        "target_lang": target,
        "requested_at": at(minutes),
    }
    for query_id, (text, source, target, minutes) in enumerate(
        [
            ("PRAG", "en", "de", 0),
            ("prague", "en", "de", 0),
            ("prag", "en", "cs", 0),
            *(("dunaj", "sk", "cs", minutes) for minutes in (0, 70, 80, 250, 400)),
        ]
    )
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("small"),
        wiki_pages=small_wiki.PAGES,
        wiki_links=small_wiki.LINKS + EXTRA_LINKS,
        link_changes=LINK_CHANGES * 2,
        page_changes=PAGE_CHANGES * 2,
        lookup_requests=REQUESTS * 2,
    )


@pytest.fixture(scope="module")
def rivers(spark, tmp_path_factory):
    names = list(enumerate(["Hron", "Nitra", "Váh"]))
    return write_inputs(
        tmp_path_factory.mktemp("rivers"),
        wiki_pages=[
            ("sk", page_id, 0, f"Rieka_{name}", False, 1) for page_id, name in names
        ],
        wiki_links=[("sk", page_id, "cs", f"Řeka {name}") for page_id, name in names],
    )


def test_link_history(spark, folder):
    periods = rows(discover_queries()["link_history"](spark, folder))
    assert len(periods) == len(small_wiki.LINKS + EXTRA_LINKS) + 3
    assert [period for period in periods if period[3] > 1 or any(period[5:])] == [
        ("cs", 104, "sk", 1, "Chemický prvok", at(5), None),
        ("fi", 11, "cs", 1, "Praha", None, at(6)),
        ("sk", 15, "cs", 1, "Dunaj", None, at(70)),
        ("sk", 15, "cs", 2, "Dunaj (řeka)", at(70), at(200)),
        ("sk", 15, "cs", 3, "Dunaj", at(300), None),
    ]


def test_term_lexicon_requires_three_titles_per_term(spark, rivers):
    assert rows(discover_queries()["term_lexicon"](spark, rivers)) == [
        ("sk", "cs", "rieka", "reka", 3, 1.0)
    ]


def test_word_alignment_maps_names_to_themselves_and_common_word_to_translation(
    spark, rivers
):
    # The three names are symmetric, so the model reduces to two parameters: p(rieka, reka) and p(name, same name).
    word_prob = name_prob = 1 / 2
    for _ in range(5):
        word_posterior = word_prob / (word_prob + 1 - name_prob)
        name_posterior = name_prob / (name_prob + 1 - word_prob)
        word_prob = word_posterior / (word_posterior + 1 - name_posterior)
        name_prob = name_posterior / (name_posterior + (1 - word_posterior) / 3)
    expected = {("rieka", "reka"): word_posterior}
    for river in ("hron", "nitra", "vah"):
        expected |= {
            (river, river): name_posterior,
            (river, "reka"): 1 - name_posterior,
        }
    actual = rows(discover_queries()["word_alignment"](spark, rivers))
    assert {
        (source, target): probability for _, _, source, target, probability in actual
    } == pytest.approx(expected)
