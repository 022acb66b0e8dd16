"""Corpus word counts, sharded across memory-mapped files so that each task needs only a few of them.

A word is identified by a 62-bit hash of its ASCII-lowercased form, and its count is stored in that hash's shard. A
bounded number of *frequent* words are also stored in one file that every task maps. Their *code* is their rank by
descending count, which keeps most records small. Any other word, seen or unseen, is *rare*, and its code is its hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.llm.arrays import (
    distinct,
    groups,
    find_sorted_indices,
    fast_mod,
    sums_by_key,
    slice_text_batches,
)
from titlebridge.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    Columns,
    aggregate_in_chunks,
    pack_records,
    map_shards,
)
from titlebridge.llm.shared_files import exists, map_arrays, write_arrays
from titlebridge.llm.tables import freeing_shuffles
from titlebridge.llm.words import Words
from titlebridge.scratch import materialize_with_metrics

NO_WORD = 0
FREQUENT_WORDS = 2**21 - 1

# This bit is set in every hash and never in a rank, so the two kinds of code cannot collide.
_RARE_CODE_OFFSET = 2**62
_EOS_HASH = 0


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets. A text's tokens are its words followed by an end-of-sequence token."""
    words = Words.of(texts, lower=True)
    hashes = np.insert(words.hashes(), words.offsets[1:], _EOS_HASH) | _RARE_CODE_OFFSET
    return hashes, words.offsets + np.arange(len(words.offsets))


def is_rare(codes: np.ndarray) -> np.ndarray:
    return codes >= _RARE_CODE_OFFSET


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of ``types`` distinct tokens, ``frequent`` of them ranked, with ``tokens`` total occurrences."""

    folder: str
    shards: int
    types: int
    frequent: int
    tokens: int

    @property
    def _frequent_file(self) -> str:
        return f"{self.folder}/frequent-words.arrow"

    @cached_property
    def _frequent(self) -> dict[str, np.ndarray]:
        return map_arrays(self._frequent_file)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Map token hashes to codes."""
        codes, inverse = distinct(hashes)
        indices = find_sorted_indices(self._frequent["hashes"], codes)
        codes[indices >= 0] = self._frequent["ranks"][indices[indices >= 0]]
        return codes[inverse]

    def seen_more_than(self, count: int) -> int:
        """Return the rank of the last frequent word that occurs more than ``count`` times."""
        return int(np.count_nonzero(map_arrays(self._frequent_file)["counts"] > count))

    def homes(self, codes: np.ndarray) -> np.ndarray:
        """Return the shard that stores each rare word's count."""
        return fast_mod(codes, self.shards)

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Look up the corpus count of each token. This opens the shard file of every rare token."""
        rare_indices = np.flatnonzero(is_rare(codes))
        counts = self._frequent["counts"].take(codes, mode="clip")
        counts[rare_indices] = 0
        for shard, in_shard in groups(self.homes(codes[rare_indices])):
            if exists(path := f"{self.folder}/words-{shard}.arrow"):
                shard_arrays = map_arrays(path)
                indices = find_sorted_indices(
                    shard_arrays["hashes"], codes[rare_indices[in_shard]]
                )
                counts[rare_indices[in_shard]] = shard_arrays["counts"][indices] * (
                    indices >= 0
                )
        return counts

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-one smoothing. All out-of-vocabulary words count as one extra type."""
        return (counts + 1) / (self.tokens + self.types + 1)


def build_vocabulary(docs: DataFrame, folder: str, shards: int) -> Vocabulary:
    """Count the tokens of all texts and write the vocabulary to an existing folder."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes, counts = np.unique(
                hash_tokens(batch["text"])[0], return_counts=True
            )
            yield pack_records(hashes % shards, hashes, counts)

    def aggregate_shard(
        shard: int, parts: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        hashes, counts = aggregate_in_chunks(parts, sums_by_key)
        write_arrays(
            f"{folder}/words-{shard}.arrow", {"hashes": hashes, "counts": counts}
        )
        yield pa.record_batch({"hash": hashes, "count": counts})

    partial_counts = docs.select("text").mapInArrow(count_words, PACKED_BATCH_SCHEMA)
    word_counts, count = map_shards(
        partial_counts, shards, aggregate_shard, "hash BIGINT, count BIGINT"
    ), F.col("count")
    with freeing_shuffles(docs.sparkSession):
        word_counts, num_types, num_tokens = materialize_with_metrics(
            word_counts, F.count("*"), F.sum(count)
        )
    min_count, num_frequent = 1, num_types
    while num_frequent > FREQUENT_WORDS:
        min_count *= 2
        num_frequent = word_counts.filter(count >= min_count).count()
    hashes, counts = (
        column.to_numpy()
        for column in word_counts.filter(count >= min_count)
        .toArrow()
        .sort_by("hash")
        .columns
    )
    by_count = np.argsort(-counts, kind="stable")
    ranks, counts = 1 + np.argsort(by_count).astype(np.int32), np.append(
        0, counts[by_count]
    )
    vocabulary = Vocabulary(folder, shards, num_types, num_frequent, num_tokens)
    write_arrays(
        vocabulary._frequent_file, {"hashes": hashes, "ranks": ranks, "counts": counts}
    )
    return vocabulary
