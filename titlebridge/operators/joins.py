"""Helpers for size-aware join strategies and skew handling that Spark does not apply automatically.

Spark cannot estimate the output size of a join or an explode, so joining a batch of requests with an index would
shuffle the index. :func:`materialize_with_stats` measures the batch first, so that a small one can be broadcast. A
very small batch is also pushed down as a filter, which skips nearly all of a clustered table. For a large
batch, a Bloom filter is broadcast so that few non-matching index rows are shuffled.

Spark splits a skewed join key across tasks only in some plans. :func:`prepare_for_skew_join` ensures such a plan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Row limits for pushing keys down as a scan filter. Prefixes are tested one by one, so their limit is lower.
MAX_FILTER_VALUES = 1000
MAX_FILTER_PREFIXES = 100

# The Bloom filter is a table of 64-bit words. Once capped by the broadcast limit, extra keys eventually saturate it.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 64
_BROADCAST_BYTES_PER_WORD = 64

_ALL_PARTITIONS = 2**31 - 1


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized table with its row count, uncompressed size and any extra requested metrics (``figures``)."""

    rows: DataFrame
    count: int
    size_bytes: int
    figures: Sequence[int] = ()

    def fits_broadcast(self, copies: int = 1) -> bool:
        """Return whether the rows fit within the broadcast limit when replicated ``copies`` times."""
        return self.size_bytes * copies <= MAX_BROADCAST_BYTES

    def join(self, table: DataFrame, key: Sequence[str]) -> DataFrame:
        """Inner join with a large ``table``, broadcasting these rows to avoid a shuffle if they fit."""
        if self.fits_broadcast():
            return F.broadcast(self.rows).join(table, list(key))
        return self.rows.join(self.screen(table, key), list(key))

    def screen(self, table: DataFrame, key: Sequence[str]) -> DataFrame:
        """Bloom-filter a large ``table`` by these rows' keys without shuffling it. False positives may remain."""
        return split_by_bloom_filter(table, self.rows.select(*key), self.count)[0]

    def matching(self, table: DataFrame, key: Sequence[str]) -> DataFrame:
        """Semi-join a large ``table`` with these rows' keys."""
        keys = self.rows.select(*key)
        if self.fits_broadcast():
            return table.join(F.broadcast(keys), list(key), "left_semi")
        return self.screen(table, key).join(
            prepare_for_skew_join(keys.distinct()), list(key), "left_semi"
        )

    def narrow(self, table: DataFrame, key: Sequence[str]) -> DataFrame:
        """Prefilter a large ``table`` for an outer join: exactly if these rows fit a broadcast, else approximately."""
        return (
            self.matching(table, key)
            if self.fits_broadcast()
            else self.screen(table, key)
        )

    def _few_values(self, column: str, max_rows: int) -> list | None:
        if self.count > max_rows or not self.fits_broadcast():
            return None
        return (
            sorted({value for value, in self.rows.select(column).dropna().collect()})
            if self.count
            else []
        )

    def skip_to(self, table: DataFrame, column: str) -> DataFrame:
        """Push these rows' values down as a filter on a ``table`` clustered by ``column``, if there are few enough."""
        values = self._few_values(column, MAX_FILTER_VALUES)
        return table if values is None else table.filter(F.col(column).isin(values))

    def skip_to_prefixes(self, table: DataFrame, column: str, prefix: str) -> DataFrame:
        """Like :meth:`skip_to`, but match values of ``column`` that start with any row's ``prefix``."""
        prefixes = self._few_values(prefix, MAX_FILTER_PREFIXES)
        if prefixes is None:
            return table
        return table.filter(
            reduce(or_, map(F.col(column).startswith, prefixes))
            if prefixes
            else F.lit(False)
        )


def materialize_with_stats(rows: DataFrame, *extra_metrics: Column) -> MeasuredTable:
    """Materialize ``rows``, computing their count, size and any ``extra_metrics`` aggregates in the same pass."""
    size_expr = F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))
    table, count, size_bytes, *metric_values = materialize_with_metrics(
        rows, F.count(F.lit(1)), size_expr, *extra_metrics
    )
    return MeasuredTable(table, count, size_bytes, metric_values)


def split_by_bloom_filter(
    table: DataFrame, keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows that may match one of roughly ``count`` ``keys`` and rows that definitely do not.

    Each key sets two bits in one word of a Bloom filter. Spark builds and broadcasts it, so the table is not shuffled.
    """
    num_words = min(
        count // _KEYS_PER_WORD + 1, MAX_BROADCAST_BYTES // _BROADCAST_BYTES_PER_WORD
    )
    # Values of different types, or under a collation, can compare equal but hash differently.
    hash_columns = [
        name
        for name, dtype in keys.dtypes
        if (name, dtype) in table.dtypes and "collate" not in dtype
    ]
    if not hash_columns or count >= num_words * _MAX_KEYS_PER_WORD:
        return table, table.filter(F.lit(False))
    key_hash = F.col("_hash")
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6)
    )
    bit_mask = first_bit.bitwiseOR(second_bit)
    hashed_keys, hashed_table = (
        df.withColumn("_hash", F.xxhash64(*hash_columns)) for df in (keys, table)
    )
    bloom_filter = hashed_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = hashed_table.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) == bit_mask
    return tuple(
        probed.filter(predicate).drop("_hash", "_word", "_bits")
        for predicate in (may_match, ~may_match)
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping key with a table that may be skewed on that key.

    Adaptive query execution splits a skewed key only if both join sides come directly from a shuffle. An aggregate is
    already partitioned by its key, so the join would run in the same stage, with each key in a single task. Coalescing
    without reducing the partition count moves no data but makes Spark discard the known output partitioning.
    """
    return aggregated.coalesce(_ALL_PARTITIONS)
