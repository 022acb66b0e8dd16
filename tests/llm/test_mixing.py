from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, split
from tests.support import rows
from titlebridge.llm.mixing import (
    mix,
    permute_indexes,
    compute_shard_counts,
    compute_target_sizes,
)

WEIGHTS = {"hot": 1, "small": 5, "a": 2, "b": 2, "é": 1, None: 3}
RECORDS = EDGE_CASE_ROWS + [
    (
        doc_id,
        " ".join(f"w{doc_id}.{position}" for position in range(doc_id % 90)),
        "hot" if doc_id % 9 else "small",
    )
    for doc_id in range(400)
]


def run_mix(spark, records, **kwargs):
    return mix(
        documents(spark, records), WEIGHTS, block_words=64, shard_blocks=50, **kwargs
    )


def test_small_source_shortfall_is_redistributed_to_other_sources():
    sizes = {"a": 1, "b": 10, "c": 100, "d": 0, "e": 9}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert compute_target_sizes(sizes, weights, 120, 3) == {
        "a": 3,
        "b": 30,
        "c": 87,
        "d": 0,
        "e": 0,
    }
    assert compute_target_sizes(sizes, weights, 33, 3) == {
        "a": 3,
        "b": 20,
        "c": 10,
        "d": 0,
        "e": 0,
    }


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_a_valid_permutation(size):
    permutations = [
        tuple(permute_indexes(np.arange(size), np.full(size, size), np.full(size, key)))
        for key in (1, 77, 2**60)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or len(set(permutations)) == 3


def test_shard_counts_fill_shards_and_meet_quotas_with_multinomial_variance():
    quotas = np.array([30_000, 0, 10_000, 7])
    offsets, counts = map(
        np.array,
        zip(
            *(compute_shard_counts(shard, quotas, 100, seed=3) for shard in range(401))
        ),
    )
    assert counts.sum(axis=1).tolist() == [100] * 400 + [7]
    assert (offsets == counts.cumsum(axis=0) - counts).all() and (
        counts.sum(axis=0) == quotas
    ).all()
    assert counts[:400, 0].var() == pytest.approx(100 * 0.75 * 0.25, rel=0.2)


def test_shard_counts_keep_multinomial_variance_with_billions_of_blocks():
    counts = [
        compute_shard_counts(10**5 * shard, np.array([3, 1]) * 10**10, 100, seed=3)[
            1
        ][0]
        for shard in range(300)
    ]
    assert np.var(counts) == pytest.approx(100 * 0.75 * 0.25, rel=0.25)


def test_sources_meet_targets_consistently_across_usage_blocks_and_documents(spark):
    result = run_mix(spark, RECORDS)
    usage = rows(result.usage())
    blocks = rows(result.blocks())
    docs = result.documents()
    sizes = [(doc_id, source, len(split(text))) for doc_id, text, source in RECORDS]
    assert Counter(row[:3] for row in usage) == Counter(sizes)
    assert all(taken <= 3 * size for _, _, size, _, _, taken in usage)
    targets = Counter({source: round(target) for _, source, _, _, target, _ in usage})
    assert (
        targets.total() == pytest.approx(sum(row[2] for row in usage), abs=3)
        and targets["Z"] == 0
    )
    assert (
        Counter(source for _, source, *_, taken in usage for _ in range(taken))
        == targets
    )

    block_word_counts = Counter(
        (source, word) for _, _, source, _, text in blocks for word in split(text)
    )
    assert Counter(source for source, _ in block_word_counts.elements()) == targets
    assert [block[:2] for block in blocks] == [
        divmod(i, 50) for i in range(len(blocks))
    ]
    assert sum(len(split(text)) != 64 for *_, text in blocks) <= 3 * len(WEIGHTS)

    assert docs.columns == documents(spark, []).columns
    assert (
        Counter(
            (source, word)
            for source, text in rows(docs, "source", "text")
            for word in split(text)
        )
        == block_word_counts
    )
    assert rows(docs.filter("doc_id = 904"), "text") == [(EDGE_CASE_ROWS[5][1],)] * 3


def test_mix_depends_on_seed_but_not_on_row_order_or_partitioning(spark, crowded_spark):
    usage = rows(run_mix(spark, RECORDS).usage())
    assert rows(run_mix(crowded_spark, RECORDS[::-1]).usage()) == usage
    assert rows(run_mix(spark, RECORDS, seed=1).usage()) != usage


@pytest.mark.parametrize("records", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, records):
    result = run_mix(spark, records)
    assert rows(result.usage()) == [(1, None, 0, 0, 0, 0)] * len(records)
    assert rows(result.blocks()) == rows(result.documents()) == []


def test_heavily_duplicated_row_keeps_its_row_count(spark):
    docs = documents(spark, [(7, "same two", "a")] * 50_000 + [(8, "other", "a")])
    mixed_df = mix(docs, {"a": 1}).documents()
    assert rows(mixed_df.groupBy("doc_id", "text").count()) == [
        (7, "same two", 50_000),
        (8, "other", 1),
    ]
