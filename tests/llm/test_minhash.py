from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    components,
    documents,
    generate_text,
    shingles,
)
from tests.support import create_df, rows
from titlebridge.llm import minhash, set_links
from titlebridge.llm.set_links import Linkage

SIMILARITY = Fraction(85, 100)


def is_similar(one, other):
    return bool(one) and len(one & other) >= SIMILARITY * len(one | other)


def apply_random_edits(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(20)}"
    return " ".join(words)


@given(
    st.lists(st.none() | st.text("aAb é\n", max_size=30), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_distinct_shingles_have_unique_hashes(texts, size):
    hashes, offsets = minhash.compute_shingle_sets(pa.array(texts, pa.string()), size)
    actual = [
        set(hashes[start:stop].tolist()) for start, stop in zip(offsets, offsets[1:])
    ]
    expected = [set(shingles(text, size)) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@pytest.mark.parametrize("words", [4, 40, 2000])
def test_signatures_estimate_jaccard_similarity_even_when_most_bins_are_densified(
    words,
):
    starts = [10_000 * pair + shift for pair in range(400) for shift in (0, words // 4)]
    texts = pa.array(
        " ".join(map(str, range(start, start + words))) for start in starts
    )
    signatures = minhash.compute_signatures(
        *minhash.compute_shingle_sets(texts, 1), minhash.build_probe_orders(252)
    )
    assert signatures.min() >= 0
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        3 / 5, abs=0.01
    )


def test_star_edges_link_bucket_members_to_smallest_id(spark):
    members_df = create_df(
        spark, "bucket BIGINT, id BIGINT", [(1, i) for i in range(5, 900)] + [(2, 7)]
    )
    assert rows(minhash.build_star_edges(members_df)) == [
        (1, 5, i) for i in range(6, 900)
    ]


def test_clusters_match_brute_force_pairwise_comparison(spark):
    base = generate_text(7, 100)
    passage = generate_text(8, 60)
    chain = generate_text(9, 200).split()
    texts = [apply_random_edits(base, seed, seed % 5) for seed in range(150, 0, -1)]
    texts += [
        f"{passage} {generate_text(100 + seed, 3 + seed % 9)}" for seed in range(60)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 7)]
    texts += [
        apply_random_edits(LONG_TEXT, 1, 300),
        "one",
        "One two",
        "ONE\ttwo",
        " ".join(chain[:22]),
        " ".join(chain[:19]),
    ]
    records = [(doc_id, text, "a") for doc_id, text in enumerate(texts)] + [
        row for row in EDGE_CASE_ROWS if row[0] != 907
    ]
    sets = {
        doc_id: set(shingles(text, 3))
        for doc_id, text, _ in records
        if doc_id is not None
    }
    expected = components(sets, is_similar)
    result_df = minhash.find_near_duplicates(documents(spark, records), 3, SIMILARITY)
    assert rows(result_df.drop("version")) == [
        (doc_id, len(sets[doc_id]), expected[doc_id]) for doc_id in sorted(sets)
    ]
    assert (
        expected[len(texts) - 1] == len(texts) - 2
        and 20 < len(set(expected.values())) < 200
    )


def test_multi_pass_completion_finds_edges_missed_by_star_centres(spark, monkeypatch):
    monkeypatch.setattr(set_links, "_EDGES_PER_MEMBER", 12)
    rng = Random(0)
    sets = {i: set(rng.sample(range(24), rng.randint(17, 20))) for i in range(150)}
    sets |= {200 + i: sets[i % 3] | {-i - 1} for i in range(30)}
    sets_df = create_df(
        spark,
        "id BIGINT, elements ARRAY<BIGINT>",
        [(i, list(elements)) for i, elements in sets.items()],
    )
    linkage = Linkage.of(sets_df, SIMILARITY).completed(sets_df.select("id"))
    assert dict(rows(linkage.labelled(sets_df.select("id")))) == components(
        sets, is_similar
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS[:9],
            (907, "two texts", "b"),
            (907, "under one id", "b"),
            (None, "no id", "a"),
        ],
    )
    deduped_df = minhash.drop_near_duplicates(
        docs.unionByName(documents(spark, [(1000, EDGE_CASE_ROWS[0][1], "b")] * 500))
    )
    assert deduped_df.columns == docs.columns and rows(deduped_df, "doc_id") == list(
        zip([-5, *range(900, 908)])
    )


def test_handles_empty_input_and_rejects_invalid_similarity(spark):
    assert rows(minhash.find_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError):
        minhash.find_near_duplicates(documents(spark, []), similarity=Fraction(0))
