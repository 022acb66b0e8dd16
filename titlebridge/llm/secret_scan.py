"""Secret detection in text using regex patterns and a conditional random field (CRF).

The CRF assigns each token a BIO tag (begin, inside or outside a secret) based on its shape, its neighbouring tokens and
document-level features. It can be trained on hand-labelled spans or on the pattern matches in a corpus; either way it
also detects secrets that no pattern covers. Scanning does not require a shuffle.

A span is ``kind, start, end``, with offsets in code points and an exclusive end.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.llm.arrays import (
    ranges_to_mask,
    hash_ranges,
    to_list_array,
    concat_ranges,
    splitmix64,
    slice_text_batches,
)
from titlebridge.llm.crf import BEGIN, NUM_FEATURES, INSIDE, OUTSIDE, Crf
from titlebridge.llm.words import WHITE_SPACE, lowercase_ascii, to_utf8_lines
from titlebridge.session import repartition_for_parallelism
from titlebridge.sources.files import FileSystemClient

# Maps each kind to (regex, capture group holding the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CRF_KIND = "crf"

# Size limits for the CRF training sample.
MAX_TEXTS = 4000
MAX_WINDOWS = 20_000

_SECRET_KINDS = [*SECRET_PATTERNS, CRF_KIND]
_SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
_BINARY_TYPE = pa.large_binary()
_SLICE_BYTES = 1024 * 1024
_WINDOW_TOKENS = 24
# In addition to the secrets, 1 in N unusual tokens and 1 in N plain tokens are sampled as training window anchors.
_UNUSUAL_STEP, _PLAIN_STEP = 4, 512
# Oversampling factor for windows around a secret, relative to other windows.
_SECRET_SAMPLING_WEIGHT = 16
_NEIGHBOUR_OFFSETS = (-4, -3, -2, -1, 1, 2)
# Per-column offset, so that equal values in different feature columns map to different feature indices.
_FEATURE_STRIDE = 7919

_WHITE = 0
_SIGN = 1
_LOWER = 2
_UPPER = 4
_DIGIT = 8
_FOREIGN = 16
_BYTE_CLASSES = np.full(256, _FOREIGN, np.uint8)
_BYTE_CLASSES[:128] = _SIGN
_BYTE_CLASSES[list(WHITE_SPACE.encode())] = _WHITE
_BYTE_CLASSES[list(ascii_lowercase.encode())] = _LOWER
_BYTE_CLASSES[list(ascii_uppercase.encode())] = _UPPER
_BYTE_CLASSES[list(digits.encode())] = _DIGIT


@dataclass(frozen=True)
class _Tokens:
    """Tokens stored as byte ranges of ``data``: alphanumeric runs, single symbols and one end marker per text."""

    data: np.ndarray
    classes: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        data, text_offsets = to_utf8_lines(texts)
        classes = _BYTE_CLASSES[data]
        classes[text_offsets[1:] - 1] = _SIGN
        in_word = classes > _SIGN
        is_boundary = np.append(~(in_word[:-1] & in_word[1:]), True)
        non_space = classes != _WHITE
        starts = np.flatnonzero(non_space & np.roll(is_boundary, 1))
        ends = np.flatnonzero(non_space & is_boundary) + 1
        return cls(
            data,
            classes,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def _share_of_file(self, byte_mask: np.ndarray) -> np.ndarray:
        """Return, for each token, the bucketed fraction of its text's bytes that are set in ``byte_mask``."""
        ratios = np.diff(
            np.searchsorted(np.flatnonzero(byte_mask), self.text_offsets)
        ) / np.diff(self.text_offsets)
        return np.repeat(
            np.searchsorted([0.02, 0.1, 0.3], ratios), np.diff(self.offsets)
        )

    def features(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return two lists of feature index columns: token features and context features."""
        class_bits = np.bitwise_or.reduceat(self.classes, self.starts).astype(np.int64)
        length_bucket = np.searchsorted(
            [2, 4, 6, 12, 20], self.ends - self.starts, "right"
        )
        # Random strings switch often between digits, lowercase and uppercase letters. Words and numbers do not.
        alnum = self.classes & (_LOWER | _UPPER | _DIGIT)
        class_changes = np.flatnonzero(
            (alnum[1:] != alnum[:-1]) & (alnum[1:] > 0) & (alnum[:-1] > 0)
        )
        class_changes = np.bincount(
            np.searchsorted(self.starts, class_changes, "right") - 1,
            minlength=len(class_bits),
        )
        randomness = (
            6 * np.searchsorted([2, 4, 7], class_changes, "right") + length_bucket
        )
        adjoins_previous = np.append(False, self.starts[1:] == self.ends[:-1])
        adjoins_previous[self.offsets[:-1]] = False
        token_hash = hash_ranges(lowercase_ascii(self.data), self.starts, self.ends)
        shape = 6 * class_bits + length_bucket
        token_counts = np.diff(self.offsets)
        tokens_before = concat_ranges(0, token_counts)
        tokens_after = np.repeat(token_counts, token_counts) - tokens_before - 1

        def get_neighbour(values: np.ndarray, offset: int) -> np.ndarray:
            return np.where(
                (tokens_before if offset < 0 else tokens_after) >= abs(offset),
                np.roll(values, -offset),
                -1,
            )

        token_features = [
            np.zeros_like(class_bits),
            shape,
            randomness,
            np.where(class_bits == _SIGN, token_hash, 0),
        ]
        context_features = [
            adjoins_previous,
            *(get_neighbour(token_hash, offset) for offset in _NEIGHBOUR_OFFSETS),
            *(
                get_neighbour(2 * shape + adjoins_previous, offset)
                for offset in (-1, 1)
            ),
            *(
                self._share_of_file(self.classes == byte_class)
                for byte_class in (_DIGIT, _SIGN)
            ),
        ]
        shifted = (
            values + _FEATURE_STRIDE * i
            for i, values in enumerate(token_features + context_features)
        )
        feature_indices = [
            values.astype(np.int32) & NUM_FEATURES - 1 for values in shifted
        ]
        return (
            feature_indices[: len(token_features)],
            feature_indices[len(token_features) :],
        )

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets, both relative to the start of the concatenated texts."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.data >> 6 == 2), byte_offsets
        )


def _find_pattern_matches(texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(row, start, kind index, end, full match start)`` for each secret matched by the regex patterns."""
    raw = texts.cast(_BINARY_TYPE).fill_null(b"")
    for kind, (pattern, group, min_length) in enumerate(SECRET_PATTERNS.values()):
        # Prefilter with Arrow's regex engine, which skips the many non-matching texts far faster than Python's.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(raw, pattern)
        ).to_pylist():
            for match in re.finditer(
                pattern, raw[row].as_py().decode(errors="replace"), re.ASCII
            ):
                if len(match[group]) >= min_length:
                    yield row, match.start(group), kind, match.end(group), match.start()


def _find_crf_spans(texts: pa.Array, crf: Crf) -> Iterator[tuple[int, int, int, int]]:
    """Return ``(row, start, kind index, end)`` for each secret detected by the CRF."""
    tokens = _Tokens.of(texts)
    emissions = sum(
        crf.weights.take(column, axis=0)
        for columns in tokens.features()
        for column in columns
    )
    tags = crf.decode(emissions, tokens.offsets[1:] - 1)
    first_tokens = np.flatnonzero(tags == BEGIN)
    last_tokens = np.flatnonzero((tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE))
    rows = np.searchsorted(tokens.offsets, first_tokens, "right") - 1
    byte_offsets = np.stack(
        [
            tokens.text_offsets[rows],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        ]
    )
    text_starts, starts, ends = tokens.code_points(byte_offsets)
    return zip(
        rows.tolist(),
        (starts - text_starts).tolist(),
        [_SECRET_KINDS.index(CRF_KIND)] * len(rows),
        (ends - text_starts).tolist(),
    )


def _make_span_udf(crf: Crf | None, whole_matches: bool = False):
    def find_spans(texts: pa.Array) -> pa.Array:
        matches, crf_spans = list(_find_pattern_matches(texts)), (
            _find_crf_spans(texts, crf) if crf else ()
        )
        matched_ranges = {(row, start, end) for row, start, _, end, _ in matches}
        matches = [
            (row, match_start if whole_matches else start, kind, end)
            for row, start, kind, end, match_start in matches
        ]
        all_spans = sorted(
            [
                *matches,
                *(
                    span
                    for span in crf_spans
                    if (*span[:2], span[3]) not in matched_ranges
                ),
            ]
        )
        rows, starts, kinds, ends = np.array(all_spans, np.int64).reshape(-1, 4).T
        spans = pa.StructArray.from_arrays(
            [pa.array(_SECRET_KINDS).take(kinds), starts, ends],
            ["kind", "start", "end"],
        )
        return to_list_array(np.searchsorted(rows, np.arange(len(texts) + 1)), spans)

    def find_secrets(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
        return pa.concat_arrays([find_spans(batch["text"]) for batch in slices])

    return F.arrow_udf(find_secrets, _SPANS_SCHEMA)


def pattern_spans(text: Column | str) -> Column:
    """Return the spans matched by ``SECRET_PATTERNS``, sorted by start and kind. Spans of one kind do not overlap."""
    return _make_span_udf(None)(text)


def _extract_training_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield token windows around every secret, and around a sample of hard negatives and plain tokens."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        tokens = _Tokens.of(batch["text"])
        spans = batch["spans"].flatten()
        text_starts = np.repeat(
            tokens.code_points(tokens.text_offsets[:-1]),
            batch["spans"].value_lengths().to_numpy(),
        )
        first_tokens = np.searchsorted(
            tokens.code_points(tokens.ends),
            text_starts + spans.field("start").to_numpy(),
            "right",
        )
        stop_tokens = np.searchsorted(
            tokens.code_points(tokens.starts),
            text_starts + spans.field("end").to_numpy(),
        )
        is_secret = ranges_to_mask(len(tokens.starts), first_tokens, stop_tokens)
        tags = np.where(
            is_secret, np.where(np.roll(is_secret, 1), INSIDE, BEGIN), OUTSIDE
        ).astype(np.int8)
        token_features, context_features = tokens.features()
        features = np.stack(token_features + context_features, axis=1)
        token_counts = np.diff(tokens.offsets)
        sample_keys = splitmix64(
            np.repeat(batch["lot"].to_numpy(), token_counts)
            + concat_ranges(0, token_counts)
        )
        has_digit = np.bitwise_or.reduceat(tokens.classes, tokens.starts) & _DIGIT > 0
        is_unusual = has_digit | (tokens.ends - tokens.starts >= 16)
        anchors = np.flatnonzero(
            (tags == BEGIN)
            | (sample_keys % np.where(is_unusual, _UNUSUAL_STEP, _PLAIN_STEP) == 0)
        )
        sample_keys = sample_keys[anchors]
        rows = np.searchsorted(tokens.offsets, anchors, "right") - 1
        # Windows that extend past the end of their text are padded with its end marker.
        starts = np.maximum(anchors - _WINDOW_TOKENS // 4, tokens.offsets[rows])
        windows = np.minimum(
            starts[:, None] + np.arange(_WINDOW_TOKENS),
            tokens.offsets[rows + 1, None] - 1,
        )
        window_features = features[windows]
        window_offsets = np.arange(len(windows) + 1)
        # Data augmentation: half of the single-token secrets get the context features of another token in the same
        # text, so the CRF also learns to recognise a secret by its shape when there are no contextual cues.
        augmented = np.flatnonzero(
            (tags[anchors] == BEGIN)
            & (np.roll(tags, -1)[anchors] == OUTSIDE)
            & (sample_keys % 2 == 0)
        )
        context_tokens = (tokens.offsets[rows] + sample_keys // 2 % token_counts[rows])[
            augmented
        ]
        window_features[
            augmented, (anchors - starts)[augmented], len(token_features) :
        ] = features[context_tokens, len(token_features) :]
        yield pa.record_batch(
            {
                "lot": np.where(
                    tags[anchors] == BEGIN,
                    sample_keys // _SECRET_SAMPLING_WEIGHT,
                    sample_keys,
                ),
                "features": to_list_array(
                    window_offsets * _WINDOW_TOKENS * features.shape[1],
                    window_features.ravel(),
                ),
                "tags": to_list_array(
                    window_offsets * _WINDOW_TOKENS, tags[windows].ravel()
                ),
            }
        )


@dataclass(frozen=True)
class SecretScanner:
    """A secret scanner that combines the regex patterns with a trained CRF."""

    crf: Crf

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the CRF parameters to a new JSON file."""
        nonzero_rows = np.flatnonzero(self.crf.weights.any(axis=1))
        arrays = nonzero_rows, self.crf.weights[nonzero_rows], self.crf.transitions
        FileSystemClient(spark).publish_text(
            path, json.dumps([array.tolist() for array in arrays])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretScanner":
        nonzero_rows, values, transitions = json.loads(
            FileSystemClient(spark).read_text(path)
        )
        weights = np.zeros((NUM_FEATURES, 3), np.float32)
        weights[nonzero_rows] = np.reshape(values, (-1, 3))
        return cls(Crf(weights, np.array(transitions)))

    def spans(self, text: Column | str, whole_matches: bool = False) -> Column:
        """Return the pattern spans plus any additional CRF spans (kind ``crf``), sorted by start and kind.

        The result depends only on the text, which is never truncated. A null or empty text has no spans.
        An assignment's span covers its value; with ``whole_matches`` it starts at the name being assigned to.
        """
        return _make_span_udf(self.crf, whole_matches)(text)


def redact_spans(
    text: Column | str, spans: Column | str, mask: str = "[SECRET]"
) -> Column:
    """Replace each span in the text with ``mask``, merging overlapping spans.

    Spans need not be sorted, and null spans are treated as empty. A null text stays null.
    """

    def apply_mask(content: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for start, end in sorted((span["start"], span["end"]) for span in text_spans):
            if start >= cursor:
                parts += [content[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join(parts) + content[cursor:]

    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        decoded = (
            None if raw is None else raw.decode(errors="replace")
            for raw in texts.cast(_BINARY_TYPE).to_pylist()
        )
        pairs = zip(decoded, span_lists.to_pylist())
        return pa.array(
            [
                apply_mask(content, text_spans) if content and text_spans else content
                for content, text_spans in pairs
            ],
            pa.string(),
        )

    return F.arrow_udf(redact, "string")(text, spans)


def train(
    labelled: DataFrame, max_texts: int = MAX_TEXTS, max_windows: int = MAX_WINDOWS
) -> SecretScanner:
    """Train a scanner on ``text, spans`` rows, where ``spans`` lists the ``start`` and ``end`` of each secret.

    The CRF is fitted on a bounded, hash-based stratified sample: about ``max_texts`` distinct texts, half of them with
    secrets, and at most ``max_windows`` token windows. Null texts are skipped, null spans are treated as empty, and
    out-of-bounds spans are ignored. A scanner trained without any secrets returns only the pattern matches.
    """

    def filter_valid_spans(length: Column) -> Column:
        return F.filter(
            "spans",
            lambda span: (span.start >= 0)
            & (span.start < span.end)
            & (span.end <= length),
        )

    # Bind the length to a lambda variable so it is computed once per text instead of once per span.
    spans = F.coalesce(
        F.transform(F.array(F.length("text")), filter_valid_spans)[0], F.array()
    )
    rows = labelled.select(
        "text", spans.alias("spans"), F.xxhash64("text").alias("lot")
    ).dropna(subset="text")
    has_secret = F.size("spans") > 0
    class_counts = dict(
        rows.groupBy(has_secret).agg(F.approx_count_distinct("lot")).collect()
    )
    positive_rate, negative_rate = (
        max_texts / 2 / class_counts.get(label, 1) for label in (True, False)
    )
    is_sampled = F.pmod("lot", F.lit(2**40)) / 2**40 < F.when(
        has_secret, positive_rate
    ).otherwise(negative_rate)
    sample = repartition_for_parallelism(rows.filter(is_sampled).distinct(), "lot")
    windows = sample.mapInArrow(
        _extract_training_windows,
        "lot BIGINT, features ARRAY<INT>, tags ARRAY<TINYINT>",
    )
    sampled_windows = windows.orderBy("lot", "features").limit(max_windows).toArrow()
    features, tags = (
        sampled_windows[name].combine_chunks().flatten().to_numpy()
        for name in ("features", "tags")
    )
    tags = tags.reshape(-1, _WINDOW_TOKENS)
    return SecretScanner(
        Crf.fit(features.reshape(*tags.shape, features.size // max(tags.size, 1)), tags)
    )
