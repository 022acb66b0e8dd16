"""All keys, tokens and passwords here are synthetic test data."""

from itertools import product
from random import Random
from string import ascii_letters, digits

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from titlebridge.llm import secret_scan
from titlebridge.llm.crf import INSIDE, OUTSIDE, Crf, _compute_marginals
from titlebridge.llm.secret_scan import SecretScanner, pattern_spans, redact_spans

LABELLED_SCHEMA = "text STRING, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
HEX = "0123456789abcdef01234567"


def example(seed):
    """Return (text, spans) with benign numbers and, for odd seeds, a multi-token secret that no regex matches."""
    rng = Random(seed)
    prefix = f"{generate_text(seed, rng.randrange(30))} 😀 +1 555-{seed:04d} v1.{seed} {rng.getrandbits(52)}\n"
    secret = rng.choice(["zq-live-", "zq_"])
    secret += "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40)))
    if seed % 2 == 0:
        return prefix + generate_text(-seed, 9), []
    prefix += rng.choice(["Bearer ", "auth: ", ""])
    return f"{prefix}{secret} {generate_text(-seed, 9)}", [
        {"start": len(prefix), "end": len(prefix + secret)}
    ]


def collect_spans(spark, find_spans, texts):
    spans_by_doc = dict(
        documents(spark, enumerate(texts))
        .select("doc_id", find_spans("text"))
        .collect()
    )
    return [
        [tuple(span) for span in spans_by_doc[doc_id]] for doc_id in range(len(texts))
    ]


@pytest.fixture(scope="module")
def scanner(spark):
    invalid_spans = [{"start": 3, "end": 99}, {"start": None, "end": 1}, None]
    edge_cases = [(None, None), ("", []), ("short", invalid_spans), (LONG_TEXT, None)]
    return secret_scan.train(
        with_conflicting_columns(
            create_df(
                spark, LABELLED_SCHEMA, [*map(example, range(400)), *edge_cases * 2]
            )
        )
    )


def test_pattern_spans_use_code_point_offsets_and_drop_short_matches(spark):
    cases = {
        f"😀é API_Key\" : '{HEX}'": [("assign", 15, 39), ("hex", 15, 39)],
        "token=abc12 passwd:abc123": [("assign", 19, 25)],
        "token=token = abcdefgh": [],
        "toKen=abcdefgh secret\t=abcdefgh": [],
        f"AKIA{'X' * 15} AKIA{'X' * 16} {HEX[1:]} {HEX.upper()}": [("access", 20, 40)],
        f"{LONG_TEXT} {HEX}": [("hex", len(LONG_TEXT) + 1, len(LONG_TEXT) + 25)],
    }
    assert collect_spans(spark, pattern_spans, list(cases)) == list(cases.values())


def test_whole_matches_include_key_name_but_filter_on_value_length(spark):
    untrained_scanner = secret_scan.train(create_df(spark, LABELLED_SCHEMA, []))
    texts = [f"😀é API_Key\" : '{HEX}'", "token=abc12 passwd:abc123"]
    actual = collect_spans(
        spark, lambda text: untrained_scanner.spans(text, whole_matches=True), texts
    )
    assert actual == [[("assign", 3, 39), ("hex", 15, 39)], [("assign", 12, 25)]]


def test_detects_held_out_secrets_with_exact_offsets(spark, scanner, tmp_path):
    scanner.save(spark, str(tmp_path / "field.json"))
    texts, labels = zip(*map(example, range(1000, 1200)))
    actual = collect_spans(
        spark, SecretScanner.load(spark, str(tmp_path / "field.json")).spans, texts
    )
    assert (
        sum(
            spans == [("crf", *span.values()) for span in expected]
            for spans, expected in zip(actual, labels)
        )
        >= 196
    )


def test_crf_trained_on_pattern_labels_generalizes_beyond_patterns(spark):
    rng = Random(0)
    tokens = [f'token = "{rng.getrandbits(160):040x}"' for _ in range(80)]
    corpus = [
        (seed, f"{example(2 * seed)[0]} {token} {generate_text(seed, 9)}")
        for seed, token in enumerate(tokens)
    ]
    scanner = secret_scan.train(
        documents(spark, corpus).select("text", pattern_spans("text").alias("spans"))
    )
    actual = collect_spans(
        spark, scanner.spans, ["kalo q7x2m9k4z8w1v5n3t6r0p2y4u8 mine", example(0)[0]]
    )
    assert actual == [[("crf", 5, 31)], []]


def test_handles_edge_case_rows_and_empty_input(spark, scanner):
    assert collect_spans(
        spark, scanner.spans, [text for _, text, _ in EDGE_CASE_ROWS]
    ) == [[]] * len(EDGE_CASE_ROWS)
    assert collect_spans(spark, scanner.spans, []) == []
    untrained_scanner = secret_scan.train(create_df(spark, LABELLED_SCHEMA, []))
    assert collect_spans(spark, untrained_scanner.spans, [HEX, LONG_TEXT]) == [
        [("hex", 0, 24)],
        [],
    ]


def test_overlapping_secrets_are_redacted_once(spark):
    docs = documents(spark, [(1, f"é token={HEX}Z, {HEX}"), (2, "clean"), (3, None)])
    redacted_df = docs.withColumn("spans", pattern_spans("text")).select(
        "doc_id", redact_spans("text", "spans")
    )
    assert rows(redacted_df) == [
        (1, "é token=[SECRET], [SECRET]"),
        (2, "clean"),
        (3, None),
    ]


def test_trains_on_and_redacts_large_text_with_many_secrets(spark):
    docs = documents(spark, [(1, "é password=abcdef1234 " * 50_000)]).withColumn(
        "spans", pattern_spans("text")
    )
    redacted_df = docs.select(
        redact_spans("text", secret_scan.train(docs).spans("text"))
    )
    assert rows(redacted_df) == [("é password=[SECRET] " * 50_000,)]


@pytest.mark.parametrize("seed", range(30))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(0, 2, (6, 3))
    transitions = rng.normal(0, 1, (3, 3))
    transitions[OUTSIDE, INSIDE] = -1e4
    tag_sequences = np.array(list(product(range(3), repeat=6)))
    scores = emissions[np.arange(6), tag_sequences].sum(axis=1) + transitions[
        tag_sequences[:, :-1], tag_sequences[:, 1:]
    ].sum(axis=1)
    probabilities = np.exp(scores) / np.exp(scores).sum()
    marginals = np.tensordot(probabilities, np.eye(3)[tag_sequences], 1)
    assert _compute_marginals(emissions[None], transitions)[0][0] == pytest.approx(
        marginals
    )
    scores += (
        transitions[OUTSIDE, tag_sequences[:, 0]]
        + transitions[tag_sequences[:, -1], OUTSIDE]
    )
    scores[tag_sequences[:, seed % 6] != OUTSIDE] = -np.inf
    assert (
        Crf(None, transitions).decode(emissions, [seed % 6]).tolist()
        == tag_sequences[scores.argmax()].tolist()
    )
