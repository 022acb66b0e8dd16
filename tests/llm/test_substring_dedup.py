from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, split
from tests.support import create_df, rows
from titlebridge.llm import substring_dedup
from titlebridge.llm.substring_dedup import remove_repeated_spans, split_into_unitigs


def brute_force_dedup(records, window):
    def enumerate_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text, *_ in records:
        for _, key in enumerate_windows(split(text)) if doc_id is not None else ():
            min_doc_ids[key] = min(doc_id, min_doc_ids.get(key, doc_id))
    for doc_id, text, *_ in records:
        words = split(text)
        duplicate_starts = [
            start
            for start, key in enumerate_windows(words)
            if doc_id is not None and min_doc_ids[key] < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, tuple(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


def check(spark, records, window):
    actual = rows(remove_repeated_spans(documents(spark, records), window))
    assert Counter(
        (doc_id, tuple(split(text)), *counts) for doc_id, text, *counts in actual
    ) == Counter(brute_force_dedup(records, window))
    return actual


def test_handles_edge_cases_duplicates_and_frequent_passage(spark):
    passage = generate_text(5, 60)
    passage_rows = [
        (doc_id, f"{generate_text(doc_id, 20)}\n{passage * (doc_id % 3 == 0)}  end")
        for doc_id in range(10, 130)
    ]
    near_duplicate_rows = [
        (950, LONG_TEXT.replace(" kalo ", " other ")),
        (951, "la " * 100),
        (952, "la " * 13),
        (953, "la " * 12),
    ]
    actual = check(spark, EDGE_CASE_ROWS + passage_rows + near_duplicate_rows, 13)
    assert (15, f"{generate_text(15, 20)}\n", 81, 61) in actual


@pytest.mark.parametrize(
    "window, fingerprints", [(2, 2**32 - 1), (6, 2**32 - 1), (6, 3)]
)
def test_handles_cyclic_graphs_and_fingerprint_collisions(
    spark, monkeypatch, window, fingerprints
):
    monkeypatch.setattr(substring_dedup, "_FINGERPRINTS", fingerprints)
    monkeypatch.setattr(substring_dedup, "_TEXT_BYTES_PER_SHARD", 100)
    rng = Random(window)
    check(
        spark,
        [
            (doc_id, " ".join(rng.choices("aabc", k=rng.randrange(40))))
            for doc_id in range(60)
        ],
        window,
    )


def test_walks_split_only_at_merge_and_branch_points(spark):
    walks_df = create_df(
        spark,
        "walk INT, owner INT, passage STRING",
        [(1, 1, "a b c d e f g"), (2, 2, "x b c d e f y")],
    )
    actual = rows(split_into_unitigs(walks_df, 3), "walk", "start", "stop", "unitig")
    assert [row[:3] for row in actual] == [
        (walk, *span) for walk in (1, 2) for span in [(0, 3), (1, 6), (4, 7)]
    ]
    assert len({row[3] for row in actual}) == 5


def test_handles_empty_input(spark):
    check(spark, [], 13)
