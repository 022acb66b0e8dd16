"""All chat turns here are synthetic test data."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import create_df, get_max_task_fraction, rows
from titlebridge.llm import prefix_trie as burst_trie
from titlebridge.llm.digests import compute_id_digests
from titlebridge.llm.prefix_trie import build_prefix_trie, build_turn_sequences
from titlebridge.llm.queries import build_trie_report

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def build_conversations(spark, records):
    return build_turn_sequences(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, records).repartition(3))
    )


def digest(ids):
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_trie(records, empty_conv_ids=()):
    paths = defaultdict(tuple, dict.fromkeys(empty_conv_ids, ()))
    sortable_rows = [
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in records
    ]
    for conv_id, *_, role, text in sorted(
        row for row in sortable_rows if row[0] is not None
    ):
        paths[conv_id] += ((role, text),)
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }
    for node, conv_ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        saved_bytes = sum(
            (len(members[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        metrics = (
            len(conv_ids),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            saved_bytes,
        )
        terminal_digest = digest(
            conv_id for conv_id in conv_ids if paths[conv_id] == node
        )
        yield min(conv_ids), len(node), (
            min(members[node[:-1]]) if node else None
        ), *metrics, terminal_digest


def generate_turns():
    rng, records = Random(0), []
    for conv_id in range(-20, 150):
        messages = ["Be brief."] * (conv_id % 3 > 0) + rng.choices(
            ["yes", "né", "", None], k=rng.randint(1, 4)
        )
        messages = ["again"] * (conv_id % 16) * (conv_id > 110) + messages
        records += [
            (conv_id * 701, turn, "ab"[turn % 2], text)
            for turn, text in enumerate(messages)
        ]
    edge_cases = [
        (1, None, "z", "first"),
        (1, 0, None, LONG_TEXT),
        (1, 0, "a", "tie"),
        (1, 0, "a", "other"),
    ]
    edge_cases += [
        (2, 5, "z", "first"),
        (2, 9, "", LONG_TEXT),
        (3, 0, "zf", "irst"),
        (None, 0, "a", ""),
    ]
    return records + edge_cases + [(4, 0, "a", "yes")] * 2


@pytest.mark.parametrize("container_suffixes", [1, 6, 1024])
def test_nodes_match_brute_force_regardless_of_burst_threshold(
    spark, container_suffixes
):
    records = generate_turns()
    duplicate_id_rows = (5, []), (5, [bytes(20)])
    empty_convs_df = create_df(
        spark,
        "conv_id BIGINT, turn_ids ARRAY<BINARY>",
        [(5, []), (6, None), (None, []), *duplicate_id_rows],
    )
    sequences_df = with_conflicting_columns(
        build_conversations(spark, records).union(empty_convs_df)
    )
    assert rows(
        build_trie_report(build_prefix_trie(sequences_df, container_suffixes))
    ) == sorted(brute_force_trie(records, [5, 6]))


def test_common_prefix_does_not_cause_task_skew(crowded_spark, monkeypatch):
    task_fractions = []
    original_sweep = burst_trie._swept

    def sweep_spy(df):
        task_fractions.append(get_max_task_fraction(original_sweep(df)))
        return original_sweep(df)

    monkeypatch.setattr(burst_trie, "_swept", sweep_spy)
    records = [
        (conv_id, turn, "a", "same" if turn < 3 else str(conv_id))
        for conv_id in range(3000)
        for turn in range(5)
    ]
    nodes_df = build_prefix_trie(build_conversations(crowded_spark, records)).nodes
    assert rows(
        nodes_df.filter("depth = 3"), "n_convs", "n_children", "saved_bytes"
    ) == [(3000, 3000, 4 * 2999)]
    assert max(task_fractions) < 0.2


def test_digest_spans_multiple_id_ranges(spark):
    ids = [*range(-3000, 9000, 3), 2**62]
    members_df = create_df(
        spark,
        "end_id BIGINT, conv_id BIGINT",
        [(1, conv_id) for conv_id in ids[::-1]] + [(2, 10), (2, 9)],
    )
    assert rows(compute_id_digests(members_df.repartition(4))) == [
        (1, digest(ids)),
        (2, digest([9, 10])),
    ]


def test_empty_input_produces_no_nodes(spark):
    assert (
        rows(build_trie_report(build_prefix_trie(build_conversations(spark, [])))) == []
    )
