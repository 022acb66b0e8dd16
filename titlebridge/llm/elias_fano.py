"""Elias-Fano encoded sequences and the trie built on them, following Pibiri and Venturini (2017).

All data is stored in flat arrays that can be memory-mapped, and all lookups are vectorized over arrays of queries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

import numpy as np

from titlebridge.llm.arrays import lengths_to_offsets, run_offsets

# Lookup table of the set bit positions of each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    np.arange(256)[:, None] >> np.arange(8) & 1 == 0, axis=1, kind="stable"
).astype(np.uint8)


def _select(
    bits: np.ndarray, directory: np.ndarray, ranks: np.ndarray, zeros: bool = False
) -> np.ndarray:
    """Return the positions of the ones (or zeros) with the given ranks.

    ``directory`` holds the cumulative count of those bits before each word.
    """
    word_idx = np.searchsorted(directory, ranks.astype(directory.dtype), "right") - 1
    word = ~bits.take(word_idx) if zeros else bits.take(word_idx)
    rank = (ranks - directory.take(word_idx)).astype(np.uint8)
    bit_offset = np.zeros(len(ranks), np.uint8)
    for half_width in (32, 16, 8):
        lower_count = np.bitwise_count(word & np.uint64(2**half_width - 1))
        in_upper_half = rank >= lower_count
        rank -= lower_count * in_upper_half
        shift = in_upper_half * np.uint8(half_width)
        word >>= shift
        bit_offset += shift
    return 64 * word_idx + (
        bit_offset + _SET_BIT_POSITIONS.take(8 * (word.view(np.int64) & 255) + rank)
    )


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of n integers below u, using about 4 + log2(u / n) bits each, including directories.

    The low bits of the values are bit-packed. The high bits are unary-coded: value ``i`` sets bit ``high + i + 1``.
    """

    header: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        max_value = int(values[-1])
        width = min(max((max_value // len(values)).bit_length() - 1, 1), 56)
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        lows = np.packbits(
            np.unpackbits(value_bytes, axis=1, count=width, bitorder="little"),
            bitorder="little",
        )
        unary = np.zeros(((max_value >> width) + len(values) + 66) // 64 * 64, bool)
        unary[(values >> width) + np.arange(1, len(values) + 1)] = True
        highs = np.packbits(unary, bitorder="little").view("<u8")
        ones_before = lengths_to_offsets(np.bitwise_count(highs))[:-1]
        count_dtype = np.uint32 if len(unary) < 2**32 else np.int64
        directories = ones_before.astype(count_dtype), (
            64 * np.arange(len(highs)) - ones_before
        ).astype(count_dtype)
        return cls(
            np.array([width, max_value]),
            np.append(lows, np.zeros(8, np.uint8)),
            highs,
            *directories,
        )

    def _lows_at(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.header[0])
        unaligned_words = np.ndarray(len(self.lows) - 7, "<i8", self.lows, strides=(1,))
        bit_offsets = indices * width
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & 2**width - 1

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return _select(
            self.highs, self.ones_before, indices
        ) - indices - 1 << self.header[0] | self._lows_at(indices)

    def successor(
        self, targets: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index in each range whose value is at least the target, and a mask of exact matches.

        If a range has no such value, its stop index is returned.
        """
        width, max_value = self.header
        targets = np.minimum(targets, max_value + 1)
        high = targets >> width
        low = targets & 2**width - 1
        runs = run_offsets(high)
        buckets = high.take(runs[:-1])
        bounds = (
            _select(self.highs, self.zeros_before, rank, zeros=True) - rank
            for rank in (buckets, buckets + 1)
        )
        left, end = (
            np.repeat(bound, np.diff(runs)).clip(starts, stops) for bound in bounds
        )
        # Sort the largest buckets last, so the queries that need another binary search step always form a suffix.
        steps = np.frexp(end - left)[1].astype(np.uint8)
        order = np.argsort(steps, kind="stable")
        indices = left.take(order)
        last_indices = end.take(order) - 1
        target_lows = low.take(order)
        for step, offset in reversed(
            list(enumerate(np.cumsum(np.bincount(steps))[:-1]))
        ):
            probes = np.minimum(indices[offset:] + (2**step - 1), last_indices[offset:])
            indices[offset:] += (self._lows_at(probes) < target_lows[offset:]) * (
                probes + 1 - indices[offset:]
            )
        left[order] = indices
        return left, (left < end) & (self._lows_at(left) == low)


def build_trie_levels(
    columns: Sequence[np.ndarray],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a trie from sorted rows of ids and return the parents and ids of each level's nodes, in order."""
    levels = []
    nodes = np.zeros_like(columns[0])
    is_new_node = np.arange(len(columns[0])) == 0
    for ids in columns:
        is_new_node[1:] |= ids[1:] != ids[:-1]
        node_starts = np.flatnonzero(is_new_node)
        levels.append((nodes.take(node_starts), ids.take(node_starts)))
        nodes = np.cumsum(is_new_node) - 1
    return levels


@dataclass(frozen=True)
class TrieLevel:
    """One level of a trie, holding the children of the previous level's nodes.

    ``pointers`` holds the start offset of each parent's children. Child ids are stored relative to that context: each
    is added to the last label before that offset, so the labels of the whole level form one increasing sequence.
    """

    pointers: EliasFano
    labels: EliasFano

    @classmethod
    def encode(cls, parents: np.ndarray, ids: np.ndarray) -> "TrieLevel":
        """Compress a level returned by :func:`build_trie_levels`."""
        pointers = run_offsets(parents)
        gaps = np.diff(ids, prepend=0)
        gaps[pointers[:-1]] = ids[pointers[:-1]] + 1
        return cls(
            EliasFano.encode(pointers), EliasFano.encode(lengths_to_offsets(gaps))
        )

    def children(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each parent's child with the given id, or -1 if there is none or the parent is -1."""
        valid_idx = np.flatnonzero(parents >= 0)
        runs = run_offsets(parents[valid_idx])
        contexts = parents[valid_idx[runs[:-1]]]
        starts, stops = self.pointers.at(contexts), self.pointers.at(contexts + 1)
        starts, stops, bases = (
            np.repeat(values, np.diff(runs))
            for values in (starts, stops, self.labels.at(starts))
        )
        indices, is_match = self.labels.successor(
            bases + ids[valid_idx] + 1, starts + 1, stops + 1
        )
        child_nodes = np.full(len(parents), -1)
        child_nodes[valid_idx[is_match]] = indices[is_match] - 1
        return child_nodes

    def arrays(self, prefix: str) -> dict[str, np.ndarray]:
        """Return all of the level's arrays, keyed by prefixed name."""
        parts = vars(self).items()
        return {
            f"{prefix}.{part}.{name}": array
            for part, sequence in parts
            for name, array in vars(sequence).items()
        }

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray], prefix: str) -> "TrieLevel":
        names = [field.name for field in fields(EliasFano)]
        return cls(
            *(
                EliasFano(*(arrays[f"{prefix}.{part.name}.{name}"] for name in names))
                for part in fields(cls)
            )
        )
