"""Shuffle billions of small integer records as packed, compressed batches.

As a Spark row, a record of a few bytes costs tens of bytes and almost a microsecond to shuffle. Instead, each task
sorts a slice of its records by shard and emits one compressed row per shard, called a packed batch.

With many thousands of shards, a slice has too few records per shard for packing to pay off. Batches are therefore
addressed by only the last digit of the shard id in base ``_FAN_OUT``, and repacked in an extra shuffle stage for each
additional digit.

Each shard receives its batches in a deterministic order, so a task that is retried after executor loss produces the
same output.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import accumulate, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.llm.arrays import fast_mod, run_offsets, stable_argsort
from titlebridge.llm.tables import get_shuffle_partitions

PACKED_BATCH_SCHEMA = "shard BIGINT, records BIGINT, widths BINARY, data BINARY"

Columns = list[np.ndarray]
ShardHandler = Callable[[int, Iterator[Columns]], Iterable[pa.RecordBatch]]

_FAN_OUT = 1024
_MERGE_RECORDS = 2_000_000
# Added to a column's byte width to mark the column as XOR-delta encoded.
_XOR_DELTA_FLAG = 128


def _split_byte_planes(
    column: np.ndarray, order: np.ndarray, restart_offsets: np.ndarray | None = None
) -> list[np.ndarray]:
    """Reorder a column and split it into byte planes, least significant first, omitting all-zero high planes.

    If ``restart_offsets`` is given, each value is XORed with its predecessor, except at those offsets.
    """
    column = column.astype(np.int64, copy=False).view(np.uint64)
    max_value = int(column.max(initial=0))
    values = (
        column.astype(np.min_scalar_type(max_value)).take(order) if max_value else None
    )
    if max_value and restart_offsets is not None:
        previous = np.roll(values, 1)
        previous[restart_offsets] = 0
        values ^= previous
    return [
        (values >> shift).astype(np.uint8)
        for shift in range(0, max_value.bit_length(), 8)
    ]


def pack_records(
    shards: np.ndarray, *columns: np.ndarray, digits: int = 1, steady: int | None = None
) -> pa.RecordBatch:
    """Pack records into batches addressed by the last ``digits`` digits of their shard ids.

    The remaining high digits are stored as an extra first column.

    ``steady`` is the index of a column that changes little between consecutive records. It is XOR-delta encoded, which
    compresses well no matter how many shards its runs of equal values are spread across.
    """
    high_digits = shards // _FAN_OUT**digits
    shards = fast_mod(shards, _FAN_OUT**digits)
    order = stable_argsort(shards)
    shards = shards.take(order)
    codec = pa.Codec("zstd")
    offsets = run_offsets(shards)
    delta_flags = [index == steady for index in range(-1, len(columns))]
    planes = [
        _split_byte_planes(column, order, offsets[:-1] if is_delta else None)
        for column, is_delta in zip((high_digits, *columns), delta_flags)
    ]
    widths = bytes(
        len(column_planes) + _XOR_DELTA_FLAG * is_delta
        for column_planes, is_delta in zip(planes, delta_flags)
    )
    spans = map(slice, offsets[:-1].tolist(), offsets[1:].tolist())
    data = [
        codec.compress(
            b"".join(
                plane[span] for column_planes in planes for plane in column_planes
            ),
            asbytes=True,
        )
        for span in spans
    ]
    return pa.record_batch(
        {
            "shard": pa.array(shards[offsets[:-1]], pa.int64()),
            "records": np.diff(offsets),
            "widths": pa.array([widths] * len(data), pa.binary()),
            "data": pa.array(data, pa.binary()),
        }
    )


def _unpack_records(records: int, widths: bytes, data: bytes) -> Columns:
    delta_flags, widths = zip(*(divmod(width, _XOR_DELTA_FLAG) for width in widths))
    planes = np.frombuffer(
        pa.decompress(data, records * sum(widths), "zstd"), np.uint8
    ).reshape(-1, records)
    columns = np.zeros((len(widths), records, 8), np.uint8)
    for column, first_plane, width in zip(
        columns, accumulate(widths, initial=0), widths
    ):
        for byte_index in range(width):
            column[:, byte_index] = planes[first_plane + byte_index]
    return [
        np.bitwise_xor.accumulate(values) if is_delta else values
        for values, is_delta in zip(columns.view("<i8")[:, :, 0], delta_flags)
    ]


def _unpack_and_apply(
    packed_df: DataFrame, handler: Callable, schema: str, *key: str
) -> DataFrame:
    """Group each partition's packed batches by ``key``, and call ``handler`` with each key and its unpacked records."""
    get_key = itemgetter(*map(packed_df.columns.index, key))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for group_key, group_rows in groupby(rows, get_key):
            yield from handler(
                group_key, (_unpack_records(*row[1:]) for row in group_rows)
            )

    unpack.__name__ = handler.__name__
    sorted_df = (
        packed_df.withColumn("order", F.xxhash64("data"))
        .sortWithinPartitions(*key, "order")
        .drop("order")
    )
    return sorted_df.mapInArrow(unpack, schema)


def _repack_for_next_stage(packed_df: DataFrame, digits: int) -> DataFrame:
    """Repack batches addressed by ``digits`` digits to use one more. Spark can split an address across many tasks.

    Shards that share an address may receive records with different columns, so only batches with the same layout are
    merged.
    """

    def repack(
        key: tuple[int, bytes], parts: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        address, widths = key
        delta_index = next(
            (
                index
                for index, width in enumerate(widths[1:])
                if width >= _XOR_DELTA_FLAG
            ),
            None,
        )
        for high_digits, *columns in iter_record_chunks(parts, _MERGE_RECORDS):
            yield pack_records(
                high_digits * _FAN_OUT**digits + address,
                *columns,
                digits=digits + 1,
                steady=delta_index,
            )

    return _unpack_and_apply(
        packed_df.hint("rebalance", "shard"),
        repack,
        PACKED_BATCH_SCHEMA,
        "shard",
        "widths",
    )


def hops(shards: int) -> int:
    """Return the number of shuffle stages needed to route a packed batch to one of ``shards`` shards."""
    return next(digits for digits in count(1) if _FAN_OUT**digits >= shards)


def map_shards(
    packed_df: DataFrame,
    shards: int,
    handler: ShardHandler,
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Shuffle packed batches to their shards, and call ``handler`` with each shard's id and its unpacked batches.

    Shards are distributed across ``tasks`` partitions, which defaults to the session's shuffle partition count.
    """

    @wraps(handler)
    def process_shard(shard: int, parts: Iterator[Columns]) -> Iterable[pa.RecordBatch]:
        return handler(shard, (columns for _, *columns in parts))

    for digits in range(1, hops(shards)):
        packed_df = _repack_for_next_stage(packed_df, digits)
    partitioned_df = packed_df.repartitionById(
        tasks or get_shuffle_partitions(packed_df.sparkSession),
        F.col("shard").cast("int"),
    )
    return _unpack_and_apply(partitioned_df, process_shard, schema, "shard")


def concat_batches(parts: Iterable[Columns]) -> Columns:
    """Concatenate the records of several unpacked batches, column by column."""
    return [np.concatenate(column) for column in zip(*parts)]


def iter_record_chunks(parts: Iterable[Columns], records: int) -> Iterator[Columns]:
    """Merge unpacked batches into chunks of roughly ``records`` records each."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part[0])
        if size >= records:
            chunk = concat_batches(buffer)
            buffer = []
            size = 0
            yield chunk
    if buffer:
        chunk, buffer = concat_batches(buffer), []
        yield chunk


def aggregate_in_chunks(
    parts: Iterable[Columns], aggregate: Callable[..., Columns]
) -> Columns:
    """Aggregate a shard's records chunk by chunk, so that memory use scales with distinct keys, not record count."""
    acc = None
    for chunk in iter_record_chunks(parts, _MERGE_RECORDS):
        acc = aggregate(*(chunk if acc is None else concat_batches([acc, chunk])))
    return acc
