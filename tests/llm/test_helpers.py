import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower, split
from tests.support import rows
from titlebridge.llm import parcels
from titlebridge.llm.arrays import lexical_argsort, sums_by_key, slice_text_batches
from titlebridge.llm.elias_fano import EliasFano, TrieLevel, build_trie_levels
from titlebridge.llm.words import Words, words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é\n\t\x00😀", max_size=30), min_size=1, max_size=6
)


def test_words_are_split_on_ascii_whitespace_only(spark):
    result_df = documents(spark, EDGE_CASE_ROWS).select(
        "text", words("text"), words("text", lower=True)
    )
    assert all(
        (cased, lowercased) == (split(text), split(lower(text)))
        for text, cased, lowercased in rows(result_df)
    )


@given(TEXTS_STRATEGY)
def test_batch_tokenization_matches_reference_with_one_hash_per_distinct_word(texts):
    actual = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split(text)]
    assert actual.counts.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes())))
        == len(set(expected))
        == len(set(actual.hashes()))
    )


@given(TEXTS_STRATEGY)
def test_texts_without_removes_only_masked_words(texts):
    tokenized = Words.of(pa.array(texts, pa.string()))
    drop_mask = np.array(["a" in word for text in texts for word in split(text)], bool)
    assert list(map(split, tokenized.texts_without(drop_mask).to_pylist())) == [
        [word for word in split(text) if "a" not in word] for text in texts
    ]
    assert tokenized.texts_without(drop_mask & False).to_pylist() == [
        text or "" for text in texts
    ]


@given(TEXTS_STRATEGY, st.integers(1, 40))
def test_batch_slicing_keeps_texts_intact(texts, size):
    slices = slice_text_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], size
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts


@given(
    st.lists(
        st.tuples(*[st.one_of(st.integers(0, 2**bits) for bits in (2, 39, 62))] * 3),
        min_size=1,
    )
)
def test_lexical_argsort_handles_any_column_bit_width(records):
    assert [records[i] for i in lexical_argsort(list(np.array(records).T))] == sorted(
        records
    )


@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(0, 9) | st.integers(-(2**63), 2**63 - 1)
        ),
        min_size=1,
    )
)
def test_delta_encoded_column_round_trips_any_int64(records):
    packed = parcels.pack_records(*np.array(records).T, steady=0).to_pylist()
    actual = [
        (row["shard"], value)
        for row in packed
        for value in parcels._unpack_records(*list(row.values())[1:])[1]
    ]
    assert actual == sorted(records, key=lambda record: record[0])


@pytest.mark.parametrize("fan_out", [7, 300])
def test_packed_batches_reach_correct_shards_in_single_and_multi_stage_shuffles(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(parcels, "_FAN_OUT", fan_out)
    monkeypatch.setattr(parcels, "_MERGE_RECORDS", 7)
    keys = np.array([0, 1, 255, 256, -1, 2**63 - 1, -(2**63)])

    def emit_packed_batches(batches):
        for _ in batches:
            yield parcels.pack_records(
                keys % 300, keys, np.ones(7, int), np.zeros(7, int)
            )
            yield parcels.pack_records(keys[:0], keys[:0], keys[:0], keys[:0])

    def aggregate_shard(shard, batches):
        shard_keys, ones, zeros = parcels.aggregate_in_chunks(batches, sums_by_key)
        yield pa.record_batch(
            {
                "key": shard_keys,
                "shard": np.full(len(shard_keys), shard),
                "ones": ones,
                "zeros": zeros,
            }
        )

    packed_df = spark.range(5, numPartitions=5).mapInArrow(
        emit_packed_batches, parcels.PACKED_BATCH_SCHEMA
    )
    result_df = parcels.map_shards(
        packed_df,
        300,
        aggregate_shard,
        "key BIGINT, shard BIGINT, ones BIGINT, zeros BIGINT",
    )
    assert rows(result_df) == [(key, key % 300, 5, 0) for key in sorted(keys.tolist())]


@given(
    st.lists(
        st.integers(0, 40) | st.integers(0, 2**45), min_size=1, max_size=300
    ).map(sorted),
    st.data(),
)
def test_elias_fano_access_and_successor(values, data):
    values, sequence = np.array(values), EliasFano.encode(np.array(values))
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    targets = np.concatenate([values, values + 1, [0, 2**50]])
    positions, is_match = sequence.successor(
        targets, np.full(len(targets), start), np.full(len(targets), stop)
    )
    assert (
        positions.tolist()
        == (start + np.searchsorted(values[start:stop], targets)).tolist()
    )
    assert is_match.tolist() == np.isin(targets, values[start:stop]).tolist()


def test_elias_fano_is_compact():
    sequence = EliasFano.encode(
        np.sort(np.random.default_rng(0).integers(2**24, size=2**16))
    )
    assert (
        8 * sum(array.nbytes for array in vars(sequence).values()) / 2**16
        < 24 - 16 + 5.1
    )


@given(*[st.lists(st.tuples(*[st.integers(0, 4)] * 3), min_size=1, max_size=40)] * 2)
def test_trie_lookup_finds_exactly_the_stored_paths(stored, queries):
    nodes = np.zeros(len(queries), np.int64)
    for level, ids in zip(
        build_trie_levels(np.array(sorted(stored)).T), np.array(queries).T
    ):
        nodes = TrieLevel.from_arrays(
            TrieLevel.encode(*level).arrays("x"), "x"
        ).children(nodes, ids)
    assert nodes.tolist() == [
        sorted(set(stored)).index(path) if path in stored else -1 for path in queries
    ]
