from collections import Counter
from math import exp, log
from random import Random
from string import ascii_lowercase

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from titlebridge.llm import toxicity
from titlebridge.llm.arrays import sums_by_key
from titlebridge.llm.toxicity import ToxicityModel

# Stems of synthetic toxic words.
TOXIC_STEMS = ["grumbl", "snarf", "blixt"]


def text(seed, suffixes):
    random = Random(seed)
    toxic_words = [
        random.choice(TOXIC_STEMS) + random.choice(suffixes)
        for _ in range(2 * bool(suffixes))
    ]
    return " ".join(
        [
            generate_text(seed, random.randrange(100)),
            *toxic_words,
            generate_text(-seed, 5),
        ]
    )


def train_model(spark, records, **train_kwargs):
    records_with_ids = [(doc_id, *record) for doc_id, record in enumerate(records)] + [
        (None, "nameless", 1)
    ] * bool(records)
    labelled_df = with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING, toxic INT", records_with_ids)
    )
    return toxicity.train(labelled_df, labelled_df, **train_kwargs)


def ngrams(text):
    """Return the hashes of a text's character 3- to 5-grams, computed one character at a time."""
    chars = [
        char if char.isalnum() or not char.isascii() else " "
        for char in f" {(text or '').lower()} "
    ]
    hashes = set()
    for start in range(len(chars)):
        state = 0
        for length, char in enumerate(chars[start : start + 5], 1):
            state = (state ^ state >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
            hashes |= {state >> 8} if length >= 3 else set()
    return hashes


def reference_log_count_ratios(examples):
    clean_counts, toxic_counts = (
        Counter(
            ngram
            for text, label in examples
            if label == class_label
            for ngram in ngrams(text)
        )
        for class_label in (0, 1)
    )
    vocabulary = clean_counts.keys() | toxic_counts.keys()
    total_ratio = (toxic_counts.total() + len(vocabulary)) / (
        clean_counts.total() + len(vocabulary)
    )
    return {
        ngram: log((toxic_counts[ngram] + 1) / (clean_counts[ngram] + 1) / total_ratio)
        for ngram in vocabulary
    }


LABELLED_ROWS = [
    (text(seed, ["er", "ing", "o", "ish"] * (seed % 5 == 0)), int(seed % 5 == 0))
    for seed in range(600)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        spark,
        LABELLED_ROWS
        + LABELLED_ROWS[:1] * 300
        + [(None, 0), ("", 1), ("grumbler", None), (LONG_TEXT, 0)],
    )


def test_log_count_ratios_match_reference(spark):
    examples = LABELLED_ROWS[:100] + [
        (text or "", 1) for _, text, _ in EDGE_CASE_ROWS[:6]
    ]
    ratios_df = toxicity.compute_log_count_ratios(
        create_df(spark, "text STRING, label BIGINT", examples).repartition(3)
    )
    assert dict(rows(ratios_df, "ngram", "ratio")) == pytest.approx(
        reference_log_count_ratios(examples)
    )


def test_task_flushes_partial_sums_to_bound_buffer_size(spark, monkeypatch):
    def size_checked_sums_by_key(keys, *values):
        assert len(keys) < 3000
        return sums_by_key(keys, *values)

    examples = [
        ("".join(Random(seed).choices(ascii_lowercase, k=60)), seed % 2)
        for seed in range(60)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    for name, value in {
        "sums_by_key": size_checked_sums_by_key,
        "_SLICE_BYTES": 100,
        "_HELD_SUMS": 1000,
    }.items():
        monkeypatch.setattr(toxicity, name, value)
    ratios_df = toxicity.compute_log_count_ratios(
        create_df(session, "text STRING, label BIGINT", examples).coalesce(1)
    )
    assert dict(rows(ratios_df, "ngram", "ratio")) == pytest.approx(
        reference_log_count_ratios(examples)
    )


def test_score_sums_weights_of_distinct_ngrams(spark, model):
    weights = Counter(dict(zip(model.ngrams.tolist(), model.weights.tolist())))
    docs_df = documents(
        spark,
        EDGE_CASE_ROWS
        + [(doc_id, text) for doc_id, (text, _) in enumerate(LABELLED_ROWS[:20])],
    )
    for scored_text, score in rows(docs_df.select("text", model.score("text"))):
        log_odds = model.intercept + sum(
            weights[ngram] for ngram in ngrams(scored_text)
        )
        assert score == pytest.approx(1 / (1 + exp(-log_odds)))


def test_learns_rare_toxic_word_among_many_stronger_ngrams(spark):
    # Two synthetic passages: one appears only in clean texts, the other only in toxic texts.
    passages = [
        "".join(Random(label).choices(ascii_lowercase, k=5000)) for label in (0, 1)
    ]
    strong_signal_examples = [
        (f"{generate_text(seed, 9)} {passages[seed % 2]}", seed % 2)
        for seed in range(60)
    ]
    rare_word_examples = [
        (f"{generate_text(seed, 9)} quoxxy", 1) for seed in range(60, 64)
    ]
    assert len(ngrams(" ".join(passages))) > 20_000
    model = train_model(
        spark,
        strong_signal_examples
        + rare_word_examples
        + [(generate_text(seed, 9), 0) for seed in range(64, 300)],
    )
    docs_df = documents(
        spark, [(1, f"{generate_text(999, 9)} quoxxy"), (2, generate_text(999, 9))]
    )
    assert rows(model.drop_toxic(docs_df), "doc_id") == [(2,)]


def test_drops_unseen_inflections_and_keeps_clean_texts(spark, model):
    docs_df = documents(
        spark,
        [(seed, text(seed, ["AGE!", "us"] * (seed % 2))) for seed in range(1000, 1200)],
    )
    clean_df = model.drop_toxic(docs_df)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id") == list(zip(range(1000, 1200, 2)))


def test_scores_each_row_independently_on_its_full_text(spark, model, tmp_path):
    docs_df = documents(
        spark,
        EDGE_CASE_ROWS + [(1, LONG_TEXT + " snarfo blixter"), (2, "gru"), (3, "mbler")],
    )
    scores = rows(docs_df.select("doc_id", model.score("text")))
    assert len(scores) == len(EDGE_CASE_ROWS) + 3 and all(
        0 < score < 1 for _, score in scores
    )
    assert (
        dict(scores)[905] < 0.5 < dict(scores)[1]
        and dict(scores)[900] == dict(scores)[901]
    )
    model.save(spark, str(tmp_path / "model.json"))
    reloaded_model = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    assert (
        rows(docs_df.repartition(16).select("doc_id", reloaded_model.score("text")))
        == scores
    )


@pytest.mark.parametrize(
    "records, expected",
    [([], 1 / 4), ([("fine", 0), ("good", 0)], 1 / 6), ([("", 0), ("", 1)], 1 / 3)],
)
def test_score_falls_back_to_prior_without_evidence(spark, records, expected):
    model = train_model(spark, records)
    assert rows(documents(spark, [(1, "anything")]).select(model.score("text"))) == [
        (pytest.approx(expected),)
    ]
    assert rows(model.drop_toxic(documents(spark, []))) == []


def test_training_respects_max_examples(spark):
    model = train_model(
        spark, [(generate_text(seed, 5), 0) for seed in range(50)], max_examples=7
    )
    assert model.intercept == pytest.approx(log(1 / (7 + 3)))
