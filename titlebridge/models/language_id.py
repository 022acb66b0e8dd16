"""Title language identification using naive Bayes over character unigrams, character bigrams, suffixes and words.

Features are hashed into a fixed number of buckets, so the model does not grow with the data: it has at most one
weight per bucket and language.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.scratch import run_concurrently, materialize
from titlebridge.session import repartition_for_parallelism
from titlebridge.sources.outputs import write_folder

_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS

# The 64-bit golden ratio constant used in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Dirichlet smoothing: total pseudo-count added to each language, distributed by feature frequency over all languages.
_SMOOTHING = 300.0

# Overlapping features count the same evidence several times, so the prior is scaled up to match.
_PRIOR_WEIGHT = 3.0

# Limits each broadcast to this many weights per bucket. Additional languages are scored in further blocks.
_LANGS_PER_BLOCK = 400


def _normalise_title(title_column: str) -> Column:
    """Lowercase a title and surround each word with spaces. Digits become 0, and a prefix keeps its colon."""
    words = F.regexp_extract_all(
        F.regexp_replace(F.lower(title_column), r"\p{N}", "0"),
        F.lit(r"[\p{L}\p{M}0]++:?"),
        0,
    )
    return F.concat(F.lit(" "), F.concat_ws(" ", words), F.lit(" ")).alias("spelling")


def _extract_features(titles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each normalised title's distinct features as parallel arrays of row indices (ascending) and buckets."""
    chars = np.frombuffer(
        "".join(titles.to_pylist()).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    rows = np.repeat(np.arange(len(titles)), pc.utf8_length(titles))
    bigrams = chars[:-1] * _HASH_MULTIPLIER + chars[1:]
    within_row = rows[:-1] == rows[1:]

    spaces = np.flatnonzero(chars == ord(" "))
    is_word = np.diff(spaces) > 1
    starts = spaces[:-1][is_word]
    ends = spaces[1:][is_word]
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(bigrams * bigrams)])
    words = prefix_sums[ends] - prefix_sums[starts]
    suffixes = ~bigrams[ends - 2]

    hashes = np.concatenate(
        [chars, bigrams[within_row], suffixes, words]
    ) * _HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)
    feature_rows = np.concatenate([rows, rows[1:][within_row], rows[ends], rows[ends]])
    keys = np.sort(feature_rows * _NUM_BUCKETS + hashes.astype(np.int64))
    return np.divmod(keys[np.diff(keys, prepend=-1) > 0], _NUM_BUCKETS)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, (rows, buckets) = batch.column(
            "lang"
        ).dictionary_encode(), _extract_features(batch.column("spelling"))
        keys = langs.indices.to_numpy().astype(np.int64)[rows] * _NUM_BUCKETS + buckets
        keys, counts = np.unique(keys, return_counts=True)
        columns = [
            langs.dictionary.take(keys // _NUM_BUCKETS),
            keys % _NUM_BUCKETS,
            counts,
        ]
        yield pa.record_batch(columns, ["lang", "bucket", "count"])


def train(examples: DataFrame, folder: str) -> None:
    """Train on ``lang, title`` rows and save the model to a new folder."""
    normalised = repartition_for_parallelism(examples, "title").select(
        "lang", _normalise_title("title")
    )
    partial_counts = normalised.mapInArrow(
        _count_features, "lang STRING, bucket BIGINT, count BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )

    bucket_totals = counts.groupBy("bucket").agg(F.sum("count").alias("everywhere"))
    pseudo_count = (
        _SMOOTHING * F.col("everywhere") / counts.agg(F.sum("count")).scalar()
    )
    weight = F.log1p(F.col("count") / pseudo_count).cast("float").alias("weight")
    languages = (
        examples.groupBy("lang")
        .agg((_PRIOR_WEIGHT * F.log(F.count("*"))).alias("prior"))
        .join(
            counts.groupBy("lang").agg(
                F.log(F.sum("count") + _SMOOTHING).alias("feature_cost")
            ),
            "lang",
        )
    )
    run_concurrently(
        examples.sparkSession,
        lambda: write_folder(
            counts.join(bucket_totals, "bucket").select("lang", "bucket", weight),
            f"{folder}/weights",
        ),
        lambda: write_folder(languages, f"{folder}/languages"),
    )


def _sum_feature_weights(
    weights: np.ndarray, features: np.ndarray, feature_counts: np.ndarray
) -> np.ndarray:
    """Sum the weights of each title's features, vectorised across titles one feature position at a time."""
    starts = np.cumsum(feature_counts) - feature_counts
    totals = np.zeros((len(feature_counts), weights.shape[1]), weights.dtype)
    for position in range(feature_counts.max()):
        rows = np.flatnonzero(feature_counts > position)
        totals[rows] += weights[features[starts[rows] + position]]
    return totals


def _score_block(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score one block of languages, updating ``predicted_lang`` and ``score`` where one beats the previous best."""
    langs, priors, feature_costs, buckets, lang_indices, values = block.value
    weights = np.zeros((_NUM_BUCKETS, len(langs)), np.float32)
    weights[buckets, lang_indices] = values
    for batch in batches:
        rows, features = _extract_features(batch.column("spelling"))
        feature_counts = np.bincount(rows)
        scores = (
            priors
            + _sum_feature_weights(weights, features, feature_counts)
            - np.outer(feature_counts, feature_costs)
        )
        block_best = scores.max(axis=1)
        previous_best = batch.column("score").to_numpy()
        predicted = np.where(
            block_best > previous_best,
            langs[scores.argmax(axis=1)],
            batch.column("predicted_lang"),
        )
        yield pa.record_batch(
            [
                *batch.columns[:2],
                pa.array(predicted),
                np.maximum(block_best, previous_best),
            ],
            schema=batch.schema,
        )


class LanguageIdentifier:
    """Predicts the language of titles using a model saved by :func:`train`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._weights = spark.read.parquet(f"{folder}/weights")
        self._languages = sorted(spark.read.parquet(f"{folder}/languages").collect())

    def _block(self, languages: list) -> Broadcast:
        langs, priors, feature_costs = zip(*languages)
        weights = self._weights.filter(F.col("lang").isin(*langs)).toArrow()
        lang_indices = (
            pc.index_in(weights["lang"], pa.array(langs)).to_numpy().astype(np.int16)
        )
        lang_params = np.array(langs, object), np.array(priors), np.array(feature_costs)
        sparse_weights = (
            weights["bucket"].to_numpy().astype(np.uint16),
            lang_indices,
            weights["weight"].to_numpy(),
        )
        return self._weights.sparkSession.sparkContext.broadcast(
            lang_params + sparse_weights
        )

    def predict(
        self, titles: DataFrame, langs_per_block: int = _LANGS_PER_BLOCK
    ) -> DataFrame:
        """Return ``title, predicted_lang`` for each distinct non-null ``title``."""
        distinct_titles = repartition_for_parallelism(
            titles.select("title").dropna().distinct(), "title"
        )
        initial_prediction = F.lit(None).cast("string").alias("predicted_lang"), F.lit(
            float("-inf")
        ).alias("score")
        scored = distinct_titles.select(
            "title", _normalise_title("title"), *initial_prediction
        )
        for start in range(0, len(self._languages), langs_per_block):
            block = self._block(self._languages[start : start + langs_per_block])
            scored = scored.mapInArrow(partial(_score_block, block), scored.schema)
        return scored.select("title", "predicted_lang")
