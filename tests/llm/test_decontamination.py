from math import ceil
from random import Random

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    lower,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from titlebridge.llm import decontamination
from titlebridge.llm.decontamination import detect_contamination, drop_contaminated
from titlebridge.operators import joins

QUESTION = generate_text(8, 25)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (10, QUESTION + " more"),
    (2, "One!"),
    (3, "two words"),
    (4, None),
    (5, " ... "),
    (None, "nobody wrote this"),
    (6, " ".join(LONG_TEXT.split()[-400:])),
]
RECORDS = EDGE_CASE_ROWS + [
    (1, QUESTION.upper().replace("É", "é").replace("Ö", "ö").replace(" ", ", ")),
    (2, " ".join(QUESTION.split()[3:12])),
    (3, " ".join(QUESTION.split()[3:13] * 2)),
    (4, "TWO_words, two swords, two"),
    (5, "so nobody wrote this one"),
]


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id BIGINT, text STRING", items)
    )


def tokenize_words(text):
    return split(lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_contamination(records, items, containment):
    windows = {}
    for item_id, words in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ):
        for start in range(max(len(words) - 9, 1)):
            windows.setdefault(tuple(words[start : start + 10]), set()).add(item_id)

    def find_matching_windows(ngram):
        if containment == 1:
            return [ngram] * (ngram in windows)
        shingle_slices = [
            slice(start, start + 3) for start in range(max(len(ngram) - 2, 1))
        ]
        candidates = [window for window in windows if len(window) == len(ngram)]
        min_matches = ceil(containment * len(shingle_slices))
        return [
            window
            for window in candidates
            if sum(window[s] == ngram[s] for s in shingle_slices) >= min_matches
        ]

    for doc_id, text in {record[:2] for record in records if record[0] is not None}:
        words = tuple(tokenize_words(text))
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, windows)):
            for start in range(len(words) - length + 1):
                for window in find_matching_windows(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    item_ids.update(windows[window])
        yield doc_id, len(words), len(matched_positions), sorted(item_ids - {None})


def check(spark, records, items, containment=1.0):
    result_df = detect_contamination(
        documents(spark, records), benchmark(spark, items), containment=containment
    )
    assert rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == sorted(
        brute_force_contamination(records, items, containment)
    )
    return result_df


def test_handles_edge_cases_without_python_udfs_or_cross_joins(
    spark, monkeypatch, capsys
):
    original_settle = decontamination.settle
    monkeypatch.setattr(
        decontamination, "settle", lambda df: df.explain() or original_settle(df)
    )
    result_df = check(spark, RECORDS, BENCHMARK_ITEMS)
    assert rows(result_df.where("doc_id = 5"), "spans") == [
        ([{"start": 1, "stop": 5}],)
    ]
    result_df.explain()
    plans = capsys.readouterr().out
    assert not [
        node
        for node in ("Python", "InArrow", "Pandas", "Cartesian", "NestedLoop")
        if node in plans
    ]


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_handles_frequent_shingles_without_broadcasting_benchmark(
    spark, monkeypatch, containment
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = Random(1)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(6, 30))) for _ in range(70)]
    check(spark, list(enumerate(texts[:60])), list(enumerate(texts[60:])), containment)


def test_handles_large_documents_with_many_matches(spark):
    records = [(1, "yes no " * 100_000), (2, "a " * 200_000)]
    result_df = check(spark, records, [(1, "Yes!"), (2, "a " * 12)])
    assert rows(result_df.selectExpr("doc_id", "size(spans)")) == [(1, 100_000), (2, 1)]


def test_drops_contaminated_rows_and_preserves_columns(spark):
    docs = documents(spark, RECORDS)
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "doc_id") == list(
        zip([-5, 2, 900, 901, 902, 904, 906, 906, 907, 907, 2**62])
    )


@pytest.mark.parametrize("records, items", [([], BENCHMARK_ITEMS), (RECORDS, [])])
def test_handles_empty_input(spark, records, items):
    check(spark, records, items)
