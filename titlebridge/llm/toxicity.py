"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, 2012) lowers the effective penalty on individually discriminative n-grams, so the model
relies on those and can detect a few abusive words, in any inflection, within a long text. Spark counts the n-grams
and fits the regression on a bounded sample of labelled rows. Scoring requires no shuffle.

All n-grams are hashed into a fixed feature space, and regularization alone selects the features. Most weights are
zero, so training uses a working set: after each fit, one pass computes the loss gradient for all features, and those
whose gradient exceeds the L1 penalty are added to the set for the next fit. Once no such features remain, up to a
tolerance, the solution matches a fit on the full feature space.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.llm.arrays import (
    concat_ranges,
    run_offsets,
    sums_by_key,
    slice_text_batches,
)
from titlebridge.llm.logistic import (
    EXAMPLES_SCHEMA,
    L1_RATIO,
    fit,
    sigmoid,
    pack_examples,
)
from titlebridge.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    Columns,
    aggregate_in_chunks,
    iter_record_chunks,
    concat_batches,
    pack_records,
    map_shards,
)
from titlebridge.llm.tables import freeing_shuffles, settle, get_shuffle_partitions
from titlebridge.scratch import materialize_with_metrics
from titlebridge.sources.files import FileSystemClient

NGRAM_LENGTHS = (3, 4, 5)
MAX_EXAMPLES = 500_000
THRESHOLD = 0.5

_HASH_BITS = 24
_SLICE_BYTES = 1024 * 1024
# A task flushes its partial sums once it has buffered this many n-grams.
_HELD_SUMS = 500_000
# Training converges when no excluded feature's gradient exceeds its penalty by more than this times the feature's norm.
_TOLERANCE = 0.1
# Gradients are summed as fixed-point integers, so the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**30
# Lowercase letters and digits are kept; all other ASCII characters map to a space.
_ASCII_CLASSES = np.array(
    [code if chr(code).isalnum() else ord(" ") for code in range(128)], np.uint32
)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the row indices and hashes of all n-grams in ``texts``."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in raw_texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    code_points = np.where(
        code_points < 128, _ASCII_CLASSES[code_points & 127], code_points
    )
    rows = np.repeat(np.arange(len(padded), dtype=np.int32), list(map(len, padded)))
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length - 1 :]
        ) * np.uint32(0x9E3779B1)
        if length in NGRAM_LENGTHS:
            within_text = rows[: len(hashes)] == rows[length - 1 :]
            yield rows[: len(hashes)][within_text], hashes[
                within_text
            ] >> 32 - _HASH_BITS


def _distinct_pairs(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(
        [rows.astype(np.int64) << _HASH_BITS | values for rows, values in pairs]
    )
    keys.sort()
    return np.divmod(keys[run_offsets(keys)[:-1]], 2**_HASH_BITS)


def _match_ngrams(
    batches: Iterator[pa.RecordBatch], ngrams: np.ndarray
) -> Iterator[tuple]:
    """Yield each batch slice with the sorted row and ``ngrams`` indices of its matches. ``ngrams`` must be sorted."""
    in_vocabulary = np.zeros(2**_HASH_BITS, bool)
    in_vocabulary[ngrams] = True
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        matches = (
            (rows, hashes, np.flatnonzero(in_vocabulary[hashes]))
            for rows, hashes in _hash_ngrams(batch["text"])
        )
        rows, hashes = _distinct_pairs(
            (rows[indices], hashes[indices]) for rows, hashes, indices in matches
        )
        yield batch, rows, np.searchsorted(ngrams, hashes)


def _sum_by_ngram(
    examples: DataFrame, value_fn: Callable[..., Columns], *output_cols: str
) -> DataFrame:
    """For each ``ngram``, sum per-example values over the examples that contain it.

    ``value_fn`` takes a batch's labels and the row indices and hashes of its distinct (row, n-gram) pairs. It returns
    one array of per-example integers for each of ``output_cols``.
    """
    num_shards = get_shuffle_partitions(examples.sparkSession)

    def aggregate_batch(batch: pa.RecordBatch) -> Columns:
        hashes, rows = _distinct_pairs(
            pair[::-1] for pair in _hash_ngrams(batch["text"])
        )
        group_starts = run_offsets(hashes)[:-1]
        columns = value_fn(batch["label"].to_numpy(), rows, hashes)
        return [
            hashes[group_starts],
            *(np.add.reduceat(column[rows], group_starts) for column in columns),
        ]

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = None
        for chunk in iter_record_chunks(
            map(aggregate_batch, slice_text_batches(batches, _SLICE_BYTES)), _HELD_SUMS
        ):
            sums = sums_by_key(*(concat_batches([sums, chunk]) if sums else chunk))
            if len(sums[0]) >= _HELD_SUMS:
                yield pack_records(sums[0] % num_shards, *sums)
                sums = None
        if sums:
            yield pack_records(sums[0] % num_shards, *sums)

    def merge_partial_sums(
        _: int, batches: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            aggregate_in_chunks(batches, sums_by_key), ["ngram", *output_cols]
        )

    schema = ", ".join(f"{name} BIGINT" for name in ("ngram", *output_cols))
    return map_shards(
        examples.mapInArrow(emit_partial_sums, PACKED_BATCH_SCHEMA),
        num_shards,
        merge_partial_sums,
        schema,
    )


def compute_log_count_ratios(examples: DataFrame) -> DataFrame:
    """Compute the naive Bayes log-count ratio of every n-gram in the ``text, label`` examples.

    Returns ``ngram``, ``holders`` (document frequency), ``ratio`` and ``error`` (the ratio's standard error).
    """
    counts = _sum_by_ngram(
        examples, lambda labels, *_: [labels, 1 - labels], "toxic", "clean"
    )
    toxic = F.col("toxic") + 1
    clean = F.col("clean") + 1
    counts, total_toxic, total_clean = materialize_with_metrics(
        counts, F.sum(toxic), F.sum(clean)
    )
    ratio = F.log(toxic / total_toxic) - F.log(clean / total_clean)
    stats = counts.select(
        "ngram", toxic + clean - 2, ratio, F.sqrt(1 / toxic + 1 / clean)
    )
    return stats.toDF("ngram", "holders", "ratio", "error")


def _compute_gradients(
    examples: DataFrame, ngrams: np.ndarray, weights: np.ndarray, intercept: float
) -> DataFrame:
    """Return ``ngram, slope``: the gradient of the total loss with respect to each n-gram's weight."""

    def compute_residuals(
        labels: np.ndarray, rows: np.ndarray, hashes: np.ndarray
    ) -> Columns:
        starts = np.searchsorted(hashes, ngrams)
        doc_freqs = np.searchsorted(hashes, ngrams, "right") - starts
        log_odds = intercept + np.bincount(
            rows[concat_ranges(starts, doc_freqs)],
            np.repeat(weights, doc_freqs),
            len(labels),
        )
        return [
            np.rint((sigmoid(log_odds) - labels) * _FIXED_POINT_SCALE).astype(np.int64)
        ]

    return _sum_by_ngram(examples, compute_residuals, "slope").withColumn(
        "slope", F.col("slope") / _FIXED_POINT_SCALE
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity model. A text's log odds are the ``intercept`` plus the weights of the ``ngrams`` it contains."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        FileSystemClient(spark).publish_text(
            path,
            json.dumps([self.ngrams.tolist(), self.weights.tolist(), self.intercept]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        ngrams, weights, intercept = json.loads(FileSystemClient(spark).read_text(path))
        return cls(np.array(ngrams, np.int64), np.array(weights, float), intercept)

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is toxic. Texts are scored independently and in full; null is empty."""

        def toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_batches:
                matches = _match_ngrams([pa.record_batch({"text": texts})], self.ngrams)
                weight_sums = [
                    np.bincount(rows, self.weights[feature_indices], len(batch))
                    for batch, rows, feature_indices in matches
                ]
                yield pa.array(
                    sigmoid(self.intercept + np.concatenate([[], *weight_sums]))
                )

        return F.arrow_udf(toxicity, "double")(text)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep rows whose ``text`` scores below ``threshold``, preserving all columns. Rows are scored independently."""
        return docs.filter(self.score("text") < threshold)


def _fit(examples: DataFrame, features: pa.Table, penalty: float) -> ToxicityModel:
    """Fit the logistic regression on ``features``, a table of ``ngram, ratio, holders``."""
    ngrams, ratios, doc_freqs = (
        column.to_numpy() for column in features.sort_by("ngram").columns
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_examples(batch["label"], rows, feature_indices)
            for batch, rows, feature_indices in _match_ngrams(batches, ngrams)
        )

    weights, intercept = fit(
        examples.mapInArrow(extract_features, EXAMPLES_SCHEMA),
        ratios,
        doc_freqs,
        penalty,
    )
    return ToxicityModel(ngrams[weights != 0], weights[weights != 0], intercept)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the ``doc_id, text`` rows that have ``labels`` (``doc_id, toxic``), where ``toxic`` is 0 or 1.

    At most ``max_examples`` labels are sampled by a hash of the ID, then broadcast to avoid shuffling the corpus.
    Every n-gram is a candidate feature, and ``penalty`` sets the regularization strength.

    Label rows containing nulls are skipped, null texts are treated as empty, and examples are deduplicated by text and
    label. Unless both classes are present, the model predicts the smoothed fraction of toxic examples for every text,
    which is 1/4 for an empty training set. Other columns are ignored.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("long") != 0).cast("long").alias("label")
    ).dropna()
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
    )
    labelled_docs = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(sampled_labels, "doc_id")
        .drop("doc_id")
    )
    with freeing_shuffles(docs.sparkSession):
        examples, num_examples, num_toxic = materialize_with_metrics(
            labelled_docs.distinct(), F.count("*"), F.sum("label")
        )
    model = ToxicityModel(
        np.zeros(0, np.int64),
        np.zeros(0),
        log((num_toxic + 1) / (num_examples - num_toxic + 3)),
    )
    if num_toxic in (0, num_examples):
        return model
    abs_ratio = F.abs("ratio")
    in_working_set = F.col("working")
    kkt_violation = abs_ratio * F.abs("slope") - penalty * L1_RATIO
    # Any initial working set is valid. This one saves passes, as does adding rare features close to the L1 threshold.
    should_add = kkt_violation > -penalty * L1_RATIO / (2 * F.sqrt("holders"))
    features = compute_log_count_ratios(examples).withColumn(
        "working", abs_ratio > 1 + F.col("error")
    )
    while True:
        if (
            working_set := features.filter(in_working_set)
            .select("ngram", "ratio", "holders")
            .toArrow()
        ):
            model = _fit(examples, working_set, penalty)
        with_gradients = settle(
            features.join(
                _compute_gradients(
                    examples, model.ngrams, model.weights, model.intercept
                ),
                "ngram",
            )
        )
        if with_gradients.filter(
            ~in_working_set
            & (kkt_violation > _TOLERANCE * abs_ratio * F.sqrt("holders"))
        ).isEmpty():
            return model
        features = with_gradients.withColumn(
            "working", in_working_set | should_add
        ).drop("slope")
