"""Test that hot keys (hub titles, popular requests, duplicate titles) do not concentrate work in a single task."""

import pytest

from tests.support import (
    discover_queries,
    at,
    get_max_task_fraction,
    rows,
    write_inputs,
)
from titlebridge.models.words import get_linked_articles
from titlebridge.sources.inputs import InputTables
from titlebridge.streaming.requests import deduplicate_within_batches

SIZE = 18_000


@pytest.fixture(scope="module")
def skewed_folder(spark, tmp_path_factory):
    """Write inputs where a third of links and requests target one page and another third of links misspell it."""
    titles = [f"Strana_{i}" for i in range(SIZE)]
    pages = [
        (lang, page_id, 0, title, False, 1)
        for lang in ("cs", "sk")
        for page_id, title in enumerate(titles)
    ]
    pages += [("sk", SIZE, 0, "Uzol", False, 1), ("cs", SIZE, 0, "Uzel", False, 1)]
    pages += [
        (lang, SIZE + offset, 0, "Jmenovec", False, 1)
        for lang in ("cs", "fi")
        for offset in range(1, 300)
    ]
    links = [
        ("cs", page_id, "sk", ["Uzol", "Uzool", title][page_id % 3])
        for page_id, title in enumerate(titles)
    ]
    links.append(("sk", SIZE, "cs", "Uzel"))
    texts = [str(i) if i % 3 else "uzol" for i in range(SIZE)]
    return write_inputs(
        tmp_path_factory.mktemp("skewed"),
        wiki_pages=pages,
        wiki_links=links,
        lookup_requests=[
            {
                "query_id": query_id,
                "query_text": text,
                "source_lang": "sk",
                "target_lang": "cs",
                "requested_at": at(),
            }
            for query_id, text in enumerate(texts)
        ],
        typed_searches=[
            {
                "search_id": search_id,
                "lang": "sk",
                "kind": "weighted",
                "boosts": [{"word": text, "boost": 2.0}],
            }
            for search_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "translate_titles",
        "translate_two_way",
        "search_match_counts",
        "search_weighted",
        "search_while_typing",
        "round_trip_mismatches",
        "dangling_link_repairs",
        "link_faults",
        "approx_similar_titles",
    ],
)
def test_each_task_produces_less_than_a_quarter_of_output(
    crowded_spark, skewed_folder, name
):
    assert (
        get_max_task_fraction(discover_queries()[name](crowded_spark, skewed_folder))
        < 0.25
    )


def test_hub_links_are_distributed_across_tasks_for_training(
    crowded_spark, skewed_folder
):
    assert (
        get_max_task_fraction(
            get_linked_articles(*InputTables(crowded_spark, skewed_folder).wiki())
        )
        < 0.25
    )


def test_duplicates_are_removed_within_batches_before_shuffle(spark):
    requests_df = spark.range(SIZE, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS query_id", "'uzol' AS text"
    )
    deduplicated_rows = rows(deduplicate_within_batches(requests_df))
    assert set(deduplicated_rows) == set(rows(requests_df))
    assert deduplicated_rows.count((None, "uzol")) == 4
