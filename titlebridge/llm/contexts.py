"""Encode n-grams as paths of word codes and assign them to shards, with skew handling for hot contexts.

A path is an n-gram's context in reverse order (nearest word first), followed by the predicted word. Shorter contexts
are padded with ``NO_WORD``. Most n-grams are sharded by the nearest context word, which co-locates them with the
lower-order n-grams they back off to. A context is *hot* if its count exceeds the capacity of a *slot*, a quarter of
the average number of tokens per shard. A hot context gets as many slots, on consecutive shards, as its count requires.
Longer contexts that extend it are hash-partitioned across those slots by the added word, unless they are hot
themselves. Its own n-grams are partitioned by the predicted word into *parts*; parts that serve as backoff targets use
only every fourth slot.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.llm.arrays import (
    lengths_to_offsets,
    find_sorted_indices,
    fast_mod,
    splitmix64,
    slice_text_batches,
)
from titlebridge.llm.parcels import Columns
from titlebridge.llm.shared_files import map_arrays, write_arrays
from titlebridge.llm.vocabulary import NO_WORD, Vocabulary, hash_tokens

# Every task memory-maps the hot context list, so keep only the most frequent. This limit does not affect scores.
MAX_LISTED_CONTEXTS = 2**21

_SLOTS_PER_SHARD = 4
_HASH_PRIME = 2_654_435_761


def build_ngram_paths(
    texts: pa.Array, vocabulary: Vocabulary, order: int
) -> tuple[Columns, np.ndarray]:
    """Return the longest n-gram ending at each token, and each text's token count. Texts are left-padded with end tokens."""
    hashes, offsets = hash_tokens(texts)
    codes = vocabulary.codes(hashes)
    lengths = np.diff(offsets)
    path = [codes]
    for _ in range(1, order):
        path.append(np.roll(path[-1], 1))
        path[-1][offsets[:-1]] = codes[-1]
    return [*path[1:], codes], lengths


def truncate_context(path: Columns, length: int) -> Columns:
    """Truncate each n-gram's context to its ``length`` nearest words."""
    return [
        *path[:length],
        *[np.full_like(path[0], NO_WORD)] * (len(path) - length - 1),
        path[-1],
    ]


def _extend_context_keys(keys: np.ndarray, preceding_codes: np.ndarray) -> np.ndarray:
    """Return the keys of the contexts extended by one preceding word. A single-word context's key is its word code."""
    return np.where(
        preceding_codes == NO_WORD,
        keys,
        splitmix64(keys * _HASH_PRIME + preceding_codes),
    )


@dataclass(frozen=True)
class HotContexts:
    """A model's hot contexts. Each starts with one of the ``common`` most frequent (lowest-ranked) words."""

    folder: str
    shards: int
    common: int

    @cached_property
    def crowded(self) -> dict[str, np.ndarray]:
        """The hot contexts' sorted ``keys``, their ``totals``, and the ``offsets`` of their parts."""
        return map_arrays(f"{self.folder}/contexts.arrow")

    def _slots(self, hot_indices: np.ndarray) -> np.ndarray:
        return (
            self.crowded["offsets"][hot_indices + 1]
            - self.crowded["offsets"][hot_indices]
        )

    def parts(self, hot_indices: np.ndarray) -> np.ndarray:
        """Return the number of parts that serve as backoff targets for each given hot context."""
        return -(-self._slots(hot_indices) // _SLOTS_PER_SHARD)

    def locate(self, path: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's shard, the row indices of n-grams with a split context, and their hot context indices."""
        shard_ids, rows = fast_mod(path[0] * _HASH_PRIME, self.shards), np.flatnonzero(
            path[0] <= self.common
        )
        keys, predicted_codes = path[0][rows], path[-1]
        for length in range(1, len(path)):
            hot_indices = find_sorted_indices(self.crowded["keys"], keys)
            rows, keys, hot_indices = (
                column[hot_indices >= 0] for column in (rows, keys, hot_indices)
            )
            added_codes = path[length][rows]
            slot = splitmix64(
                np.where(added_codes == NO_WORD, predicted_codes[rows], added_codes)
            ) % self._slots(hot_indices)
            slot -= fast_mod(slot, _SLOTS_PER_SHARD) * (added_codes == NO_WORD)
            shard_ids[rows], keys = fast_mod(
                self.crowded["offsets"][hot_indices] + slot, self.shards
            ), _extend_context_keys(keys, added_codes)
        return shard_ids, rows, hot_indices


def count_hot_contexts(
    texts: DataFrame, vocabulary: Vocabulary, order: int
) -> HotContexts:
    """Find the hot contexts and their exact counts. Only contexts made up entirely of common words can be hot."""
    slot_capacity = vocabulary.tokens // (_SLOTS_PER_SHARD * vocabulary.shards) + 1
    num_common_words = vocabulary.seen_more_than(slot_capacity)

    def count_common_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            *context, _ = build_ngram_paths(batch["text"], vocabulary, order)[0]
            rows, keys = np.arange(len(context[0])), None
            for codes in context:
                is_common = codes[rows] <= num_common_words
                rows = rows[is_common]
                keys = (
                    codes[rows]
                    if keys is None
                    else _extend_context_keys(keys[is_common], codes[rows])
                )
                yield pa.record_batch(
                    list(np.unique(keys, return_counts=True)), ["key", "total"]
                )

    counts = (texts if num_common_words else texts.limit(0)).mapInArrow(
        count_common_contexts, "key BIGINT, total BIGINT"
    )
    hot_contexts = (
        counts.groupBy("key")
        .agg(F.sum("total").alias("total"))
        .filter(F.col("total") > slot_capacity)
    )
    top_contexts = (
        hot_contexts.orderBy(F.desc("total"), "key")
        .limit(MAX_LISTED_CONTEXTS)
        .toArrow()
        .sort_by("key")
    )
    keys, totals = (column.to_numpy() for column in top_contexts.columns)
    arrays = {
        "keys": keys,
        "totals": totals,
        "offsets": lengths_to_offsets(totals // slot_capacity + 1),
    }
    write_arrays(f"{vocabulary.folder}/contexts.arrow", arrays)
    return HotContexts(vocabulary.folder, vocabulary.shards, num_common_words)
