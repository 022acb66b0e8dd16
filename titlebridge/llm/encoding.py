"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
from string import punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from titlebridge.llm.arrays import (
    distinct,
    hash_ranges,
    lengths_to_offsets,
    concat_ranges,
)
from titlebridge.llm.words import is_whitespace, lowercase_ascii, to_utf8_lines

# The regex that word-level BPE vocabularies use to split text into contractions, letters, digits and punctuation.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers that never look across ASCII whitespace, and pre-tokenizers that drop it and split letters from
# punctuation.
_WORD_LEVEL_NORMALIZERS = [
    *({"type": kind} for kind in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PRETOKENIZERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]

_REMEMBERED_BYTES = 96 * 1024 * 1024
_STRINGS_PER_BATCH = 8
_WORDS_PER_STRING = 256
_WORD_DELIMITER = b" \x01 "


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether a text's token ids always equal the concatenated token ids of its words."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            definition[component].get(sequence_key, [definition[component]])
            if definition.get(component)
            else []
        )

    pretokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(step in _WORD_PRETOKENIZERS for step in pretokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pretokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


class Encoder:
    """Encodes whole texts exactly as ``tokenizers`` does with special tokens, padding and truncation disabled.

    If the tokenizer drops whitespace and handles each word independently, each word is encoded once and its ids are
    cached, up to a fixed memory limit. This is about ten times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self.word_by_word = _supports_per_word_encoding(json.loads(definition))
        delimiter_ids = self._tokenizer.encode(
            _WORD_DELIMITER.decode(), add_special_tokens=False
        ).ids
        self._mark_id = delimiter_ids[0] if len(delimiter_ids) == 1 else -1
        no_split_chars = "'_" + "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._splitting_signs = np.isin(
            np.arange(256),
            [ord(char) for char in punctuation if char not in no_split_chars],
        )
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._starts, self._lengths = np.zeros((3, 0), np.int64)
        self._ids = np.zeros(0, np.min_scalar_type(self.largest_id))

    def _encode_each(self, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [self._ids[:0]]
        for start in range(0, len(strings), _STRINGS_PER_BATCH):
            batch = [
                string.decode(errors="replace")
                for string in strings[start : start + _STRINGS_PER_BATCH]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays += [
                np.array(encoding.ids, self._ids.dtype) for encoding in encodings
            ]
        return np.concatenate(id_arrays), np.array(
            [len(ids) for ids in id_arrays[1:]], np.int64
        )

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in delimited chunks to amortize the library's per-string overhead."""
        chunks = [
            words[start : start + _WORDS_PER_STRING]
            for start in range(0, len(words), _WORDS_PER_STRING)
        ]
        ids, lengths = self._encode_each(
            [_WORD_DELIMITER.join(chunk) + _WORD_DELIMITER for chunk in chunks]
        )
        encoded = [self._encode_each([])]
        for chunk, chunk_ids in zip(chunks, np.split(ids, np.cumsum(lengths))):
            delimiter_idx = np.flatnonzero(chunk_ids == self._mark_id)
            if len(delimiter_idx) == len(chunk):
                encoded.append(
                    (
                        np.delete(chunk_ids, delimiter_idx),
                        np.diff(delimiter_idx, prepend=-1) - 1,
                    )
                )
            else:
                encoded.append(self._encode_each(chunk))
        return tuple(map(np.concatenate, zip(*encoded)))

    def _remember(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, lengths = self._encode_words(words)
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._starts = np.insert(
            self._starts, insert_idx, len(self._ids) + lengths_to_offsets(lengths)[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_idx, lengths)
        self._ids = np.append(self._ids, ids)

    def _words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word.

        Punctuation after a letter is split off, so ``word`` and ``word,`` share a cache entry.
        """
        in_word = ~is_whitespace(data)
        is_punct_split = (
            lowercase_ascii(data[:-1]) - np.uint8(ord("a")) < 26
        ) & self._splitting_signs[data[1:]]
        is_boundary = np.append(is_punct_split | ~(in_word[:-1] & in_word[1:]), True)
        return (
            np.flatnonzero(in_word & np.roll(is_boundary, 1)),
            np.flatnonzero(in_word & is_boundary) + 1,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and their offsets. Null texts are treated as empty."""
        if not self.word_by_word:
            ids, lengths = self._encode_each(
                texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            )
            return ids, lengths_to_offsets(lengths)
        if 3 * self._hashes.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = to_utf8_lines(texts)
        starts, ends = self._words(data)
        hashes, inverse = distinct(hash_ranges(data, starts, ends))
        word_idx = np.empty(len(hashes), np.int64)
        word_idx[inverse] = np.arange(len(inverse))
        is_uncached = np.searchsorted(self._hashes, hashes) == np.searchsorted(
            self._hashes, hashes, "right"
        )
        raw = data.tobytes()
        spans = zip(
            starts[word_idx[is_uncached]].tolist(), ends[word_idx[is_uncached]].tolist()
        )
        self._remember(hashes[is_uncached], [raw[start:end] for start, end in spans])
        cache_idx = np.searchsorted(self._hashes, hashes)
        id_starts, lengths = (
            column.take(cache_idx).take(inverse)
            for column in (self._starts, self._lengths)
        )
        return (
            self._ids.take(concat_ranges(id_starts, lengths)),
            lengths_to_offsets(lengths)[np.searchsorted(starts, text_offsets)],
        )
