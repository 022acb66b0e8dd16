"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output shard samples its
per-source slot counts from a multinomial. A source's n-th slot is mapped to a block by a pseudorandom permutation,
with a new permutation for each pass over the source. Slots and blocks are then joined by index, so no source is ever
collected into a single partition, and texts are shuffled only when requested.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.llm.arrays import concat_ranges, splitmix64
from titlebridge.llm.tables import (
    settle,
    get_shuffle_partitions,
    with_exclusive_prefix_sum,
)
from titlebridge.llm.words import words

BLOCK_WORDS = 2048
SHARD_BLOCKS = 4096
MAX_PASSES = 3

SourceWeights = Mapping[str | None, float]

_FEISTEL_ROUNDS = 4


def compute_target_sizes(
    sizes: Mapping, weights: Mapping, total: float, max_passes: float
) -> dict:
    """Allocate ``total`` across sources by weight, capping each at ``max_passes`` times its size.

    A capped source's shortfall is redistributed among the remaining sources. Sources without a weight get 0.
    """
    targets = dict.fromkeys(sizes, 0.0)
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining * positive_weights[source] / remaining_weight,
            Fraction(max_passes) * sizes[source],
        )
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materialising the permutation.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.int64) + 1) // 2
    permuted = indexes.copy()
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        left, right = np.divmod(permuted[pending], 1 << bits)
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ splitmix64(
                splitmix64(keys[pending] + round_no) ^ right
            ) % (1 << bits)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted


def _draw_source_counts(
    rng: np.random.Generator, num_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial source counts for ``num_slots`` slots, conditioned on the overall totals equalling ``quotas``.

    This is a multivariate hypergeometric draw. NumPy's sampler is limited to a billion items, so this uses repeated
    binomial splits: each item is selected with probability 0.5, then whichever side has too many is split again.
    """
    counts = np.zeros_like(quotas)
    while 0 < num_slots < quotas.sum():
        selected = rng.binomial(quotas, 0.5)
        if selected.sum() <= num_slots:
            counts = counts + selected
            num_slots = num_slots - selected.sum()
            quotas = quotas - selected
        else:
            quotas = selected
    return counts + quotas * (num_slots > 0)


def compute_shard_counts(
    shard: int, quotas: np.ndarray, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's slot counts before and within a shard. Across all shards, each exactly fills its quota.

    Counts are sampled by bisecting the shard range with a deterministic seed for each step, so any task can compute
    any shard independently in a few draws.
    """
    low = 0
    high = -(-int(quotas.sum()) // shard_blocks)
    offsets = np.zeros_like(quotas)
    while high - low > 1:
        mid = (low + high) // 2
        left_counts = _draw_source_counts(
            np.random.default_rng([seed, low, high]), (mid - low) * shard_blocks, quotas
        )
        if shard < mid:
            high, quotas = mid, left_counts
        else:
            low = mid
            offsets = offsets + left_counts
            quotas = quotas - left_counts
    return offsets, quotas


def _slots(
    spark: SparkSession,
    sources: pa.Table,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign a block and word count to each slot, returning ``shard, slot, source_no, pass_no, block, length``."""
    sizes = np.maximum(sources["source_size"].to_numpy(), 1)
    targets = np.rint(sources["target"].to_numpy()).astype(np.int64)
    num_blocks = -(-sizes // block_words)
    quotas = targets // sizes * num_blocks - (-(targets % sizes) // block_words)

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = compute_shard_counts(shard, quotas, shard_blocks, seed)
            source = np.repeat(np.arange(len(counts)), counts)
            pass_no, block = np.divmod(
                concat_ranges(offsets, counts), num_blocks[source]
            )
            words_left = (
                np.minimum(sizes[source], targets[source] - pass_no * sizes[source])
                - block * block_words
            )
            # A source's partial final block stays last in every pass, so that a pass can end at any word.
            num_full_blocks = sizes[source] // block_words
            is_full = block < num_full_blocks
            keys = splitmix64(splitmix64(splitmix64(source) + seed) + pass_no)
            block[is_full] = permute_indexes(
                block[is_full], num_full_blocks[is_full], keys[is_full]
            )
            slots = np.random.default_rng([seed, shard]).permutation(len(source))
            columns = (
                np.full(len(source), shard),
                slots,
                source,
                pass_no,
                block,
                np.minimum(words_left, block_words),
            )
            yield pa.record_batch(list(columns), col_names)

    col_names = ["shard", "slot", "source_no", "pass_no", "block", "length"]
    shards = spark.range(-(-int(quotas.sum()) // shard_blocks))
    # Force a sort-merge join: Spark would estimate one row per shard and broadcast the slots.
    return shards.mapInArrow(
        assign_slots, ", ".join(f"{name} BIGINT" for name in col_names)
    ).hint("merge")


def _row_fingerprint() -> Column:
    """Build a key that identifies input rows, even without an id. It is cast to its stored type to avoid a shuffle."""
    return F.struct("doc_id", F.xxhash64("text", "source")).cast(
        "struct<doc_id: bigint, version: bigint>"
    )


def _slice_words(start: Column, stop: Column) -> Column:
    return F.array_join(
        F.slice("words", start.cast("int") + 1, (stop - start).cast("int")), " "
    )


@dataclass(frozen=True)
class Mix:
    """The result of :func:`mix`.

    ``placed`` has one row per input row, keyed by ``source_no`` and ``first_word`` if the row has words. ``pieces``
    maps each row's word spans, ``start`` to ``stop``, to a ``shard`` and ``slot``.
    """

    docs: DataFrame
    placed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, taken`` for each input row; all counts are in words."""
        join_keys = ["source_no", "first_word", "size"]
        sampled_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum(F.col("stop") - F.col("start")).alias("taken")
        )
        usage_df = self.placed.join(sampled_counts, join_keys, "left").fillna(
            0, ["taken"]
        )
        return usage_df.select(
            "identity.doc_id", "source", "size", "source_size", "target", "taken"
        )

    def _with_rows(self, samples: DataFrame, *columns: str) -> DataFrame:
        """Join the input ``row`` and its ``words`` onto each sample. Each text is shuffled and tokenised only once.

        Samples are grouped separately for each copy of a duplicate row, so list size is bounded by one text's pieces.
        """
        rows = self.docs.select(
            _row_fingerprint().alias("identity"), F.struct("*").alias("row")
        )
        grouped_df = samples.groupBy("identity", "first_word").agg(
            F.collect_list(F.struct(*columns)).alias("uses")
        )
        joined_df = grouped_df.join(rows.dropDuplicates(["identity"]), "identity")
        return joined_df.withColumn("words", words("row.text")).select(
            "row", "words", F.inline("uses")
        )

    def blocks(self) -> DataFrame:
        """Return the mix as ``shard, slot, source, doc_ids, text`` training blocks, with one line per document."""
        pieces = self._with_rows(
            self.pieces, "shard", "slot", "first_word", "start", "stop"
        )
        part = F.struct(
            "first_word",
            "row.doc_id",
            _slice_words(F.col("start"), F.col("stop")).alias("text"),
        )
        blocks = pieces.groupBy("shard", "slot", "row.source").agg(
            F.sort_array(F.collect_list(part)).alias("parts")
        )
        text = F.array_join("parts.text", "\n").alias("text")
        return blocks.select(
            "shard", "slot", "source", F.col("parts.doc_id").alias("doc_ids"), text
        )

    def documents(self) -> DataFrame:
        """Return the mix as input rows with all their columns, once for each pass that samples from them.

        If a pass samples only some of a document's blocks, the text is reduced to those spans, one per line.
        """
        passes = self.pieces.groupBy("identity", "first_word", "pass_no", "size").agg(
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
            (F.sum(F.col("stop") - F.col("start")) == F.col("size")).alias("whole"),
        )
        partial_text = F.array_join(
            F.transform(
                "spans", lambda span: _slice_words(span["start"], span["stop"])
            ),
            "\n",
        )
        row = F.when(F.col("whole"), F.col("row")).otherwise(
            F.col("row").withField("text", partial_text)
        )
        return self._with_rows(passes, "spans", "whole").select(F.inline(F.array(row)))


def mix(
    docs: DataFrame,
    weights: SourceWeights | Callable[[list[str | None]], SourceWeights],
    fraction: float = 1.0,
    max_passes: int = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mix:
    """Sample ``fraction`` of the total word count of ``doc_id, text, source`` rows, split across sources by ``weights``.

    ``weights`` may also be a function that takes the list of sources, sorted by code point with null last.

    Each source contributes its :func:`compute_target_sizes` target, rounded to the nearest word, and no word is sampled
    more than ``max_passes`` times. Only the last block of a pass over a source can be partial. The result is
    deterministic for the same rows and seed.

    A null source is treated as a regular source and uses the weight for ``None``. Null and empty texts have no words
    and are never sampled, and long texts span as many blocks as needed. Every row is a separate document, even if it
    is a duplicate or has no id. Other columns are ignored.
    """
    spark = docs.sparkSession
    word_count = F.size(words("text")).cast("long").alias("size")
    doc_sizes = settle(
        docs.select(_row_fingerprint().alias("identity"), "source", word_count)
    )
    totals = doc_sizes.groupBy("source").agg(F.sum("size")).collect()
    sizes = dict(sorted(totals, key=lambda row: (row.source is None, row.source)))
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_target_sizes(
        sizes, weights, fraction * sum(sizes.values()), max_passes
    )
    sources = pa.table(
        {
            "name": pa.array(sizes, pa.string()),
            "source_no": np.arange(len(sizes)),
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array(targets.values(), pa.float64()),
        }
    )
    joined_df = doc_sizes.join(
        spark.createDataFrame(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    sort_key = F.xxhash64("identity", F.lit(seed))
    keyed_df = joined_df.withColumns(
        {
            "lot": sort_key,
            "part": F.shiftright(
                sort_key, 62 - get_shuffle_partitions(spark).bit_length()
            ),
        }
    )
    doc_offsets = settle(
        with_exclusive_prefix_sum(
            keyed_df, "first_word", "size", ["source_no"], ["part", "lot", "identity"]
        )
    )

    doc_start = F.col("first_word")
    doc_end = F.col("first_word") + F.col("size")
    blocks = F.sequence(
        F.expr(f"first_word DIV {block_words}"),
        F.expr(f"(first_word + size - 1) DIV {block_words}"),
    )
    doc_blocks = doc_offsets.filter(F.col("size") > 0).withColumn(
        "block", F.explode(blocks)
    )
    assigned_df = doc_blocks.join(
        _slots(spark, sources, block_words, shard_blocks, seed), ["source_no", "block"]
    )
    block_start = F.col("block") * block_words
    block_end = block_start + F.col("length")
    span = {
        "start": F.greatest(doc_start, block_start) - doc_start,
        "stop": F.least(doc_end, block_end) - doc_start,
    }
    pieces = assigned_df.withColumns(span).filter(F.col("start") < F.col("stop"))
    output_columns = (
        "shard",
        "slot",
        "source_no",
        "pass_no",
        "identity",
        "first_word",
        "size",
        "start",
        "stop",
    )
    return Mix(docs, doc_offsets, pieces.select(*output_columns))
