"""Word tokenisation, both as column expressions and vectorised over Arrow batches inside tasks.

Unless an operator specifies otherwise, words are separated by ASCII whitespace. A null text has no words.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from titlebridge.llm.arrays import (
    to_bytes_array,
    hash_ranges,
    lengths_to_offsets,
    find_true_runs,
)

WHITE_SPACE = " \t\n\v\f\r"


def words(
    text: Column | str, lower: bool = False, separators: str = WHITE_SPACE
) -> Column:
    """Split a text into an array of words. With ``lower``, only the ASCII letters A to Z are lowercased."""
    from_chars = separators + (ascii_uppercase if lower else "")
    to_chars = " " * len(separators) + (ascii_lowercase if lower else "")
    # One table lookup per character and a split on a literal are several times faster than a regular expression.
    return F.array_remove(
        F.split(F.translate(F.coalesce(text, F.lit("")), from_chars, to_chars), " "), ""
    )


def text_version(text: Column | str = "text") -> Column:
    """Return a content hash that distinguishes different texts with the same id."""
    return F.xxhash64(text).alias("version")


def to_utf8_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each terminated by a newline, and their offsets."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    lines = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, newline
    )
    offsets = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1)
    return np.frombuffer(lines.buffers()[2], np.uint8, offsets[-1]), offsets


def lowercase_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the letters A to Z in an array of UTF-8 bytes."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges of ``data``.

    Text ``i`` starts at byte ``text_offsets[i]``, and its first word has index ``offsets[i]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        data, text_offsets = to_utf8_lines(texts)
        starts, ends = find_true_runs(~is_whitespace(data))
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            lowercase_ascii(data) if lower else data,
            text_offsets,
            starts,
            ends,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def texts_without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with the words in ``drop_mask`` removed, along with their trailing whitespace."""
        line_ends = self.text_offsets[1:] - 1
        next_starts = np.append(self.starts[1:], len(self.data))[: len(self.starts)]
        drop_lengths = (
            np.minimum(next_starts, np.repeat(line_ends, self.counts)) - self.starts
        ) * drop_mask
        deltas = np.zeros(len(self.data), np.int8)
        deltas[self.starts[drop_mask]] = 1
        deltas[(self.starts + drop_lengths)[drop_mask]] -= 1
        keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
        keep_mask[line_ends] = False
        offsets = (
            self.text_offsets
            - np.arange(len(self.text_offsets))
            - lengths_to_offsets(drop_lengths)[self.offsets]
        )
        return to_bytes_array(offsets, self.data[keep_mask], pa.string())
