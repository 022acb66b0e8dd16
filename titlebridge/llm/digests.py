"""Compute digests of id sets that may be too large to fit in a single row."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ID_RANGE_BITS = 10
_DIGESTS_PER_BATCH = 50_000


def compute_id_digests(df: DataFrame) -> DataFrame:
    """Return each group with the ``sha256`` of its ids, sorted in ascending order and joined by commas.

    ``df`` must have two integer columns: the group key and the id. Ids are split into chunks by range, which are sorted
    and serialized in parallel. Hashing is sequential, so all chunks of a group are then streamed through a single task,
    which holds one batch in memory at a time.
    """
    group_col, id_col = df.columns

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hash_chunks(chunks: Iterator[tuple]) -> str:
            hasher = sha256(next(chunks)[1])
            for _, serialized_ids in chunks:
                hasher.update(b"," + serialized_ids)
            return hasher.hexdigest()

        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        digests = (
            {group_col: key, "sha256": hash_chunks(chunks)}
            for key, chunks in groupby(rows, itemgetter(0))
        )
        while output_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows)

    serialized_ids = F.array_join(
        F.sort_array(F.collect_list(id_col)).cast("array<string>"), ","
    ).cast("binary")
    chunks_df = df.groupBy(
        group_col, F.shiftright(id_col, _ID_RANGE_BITS).alias("stretch")
    ).agg(serialized_ids.alias("listed"))
    sorted_df = (
        chunks_df.repartition(group_col)
        .sortWithinPartitions(group_col, "stretch")
        .drop("stretch")
    )
    return sorted_df.mapInArrow(hash_partition, f"{group_col} BIGINT, sha256 STRING")
