"""Token IDs packed into fixed-length sequences and stored as Arrow stream files that a trainer can memory-map.

Documents are concatenated in ID order, each followed by an EOS token, and split into sequences. Each row of a file is
one sequence:

    input_ids       fixed-size list of 16-bit token IDs, or 32-bit if the vocabulary requires it
    attention_mask  fixed-size list of booleans; false for the padding in a file's last sequence
    documents       the ID and length of each document that starts in the sequence

Documents never span files. The ``manifest`` Parquet table lists the files in order, with their token and sequence
offsets. Only files in the manifest are part of the output, since failed task attempts may leave orphaned files.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.llm.arrays import (
    SLICE_BYTES,
    to_bytes_array,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    slice_text_batches,
)
from titlebridge.llm.encoding import Encoder
from titlebridge.llm.shared_files import (
    memory_map_stream,
    create_folder,
    read_parquet,
    write_arrow_stream,
)
from titlebridge.llm.tables import (
    settle,
    get_shuffle_partitions,
    with_exclusive_prefix_sum,
)
from titlebridge.llm.words import text_version
from titlebridge.session import repartition_for_parallelism
from titlebridge.sources.files import FileSystemClient
from titlebridge.sources.outputs import write_folder

SEQUENCE_LENGTH = 2048
FILE_TOKENS = 16 * 1024 * 1024

_BATCH_TOKENS = 1024 * 1024
_MAX_OPEN_FILES = 256


def _build_sequence_table(
    doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray, sequence_length: int
) -> pa.Table:
    padded = np.pad(token_ids, (0, -len(token_ids) % sequence_length))
    mask = np.pad(np.ones(len(token_ids), bool), (0, len(padded) - len(token_ids)))
    doc_offsets = np.searchsorted(
        lengths_to_offsets(lengths)[:-1], np.arange(0, len(padded) + 1, sequence_length)
    )
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "documents": to_list_array(
                doc_offsets,
                pa.StructArray.from_arrays([doc_ids, lengths], ["doc_id", "n_tokens"]),
            ),
        }
    )


def _group_into_files(
    encoded_batches: Iterable[tuple], file_tokens: int
) -> Iterator[list[tuple]]:
    buffer, num_tokens = [], 0
    for batch in encoded_batches:
        buffer.append(batch)
        num_tokens += len(batch[-1])
        if num_tokens >= file_tokens:
            yield buffer
            buffer, num_tokens = [], 0
    if buffer:
        yield buffer


class SequenceFile:
    """Random-access reader for the sequences in one file. Opening it reads only the record batch headers."""

    def __init__(self, path: str):
        self.table = memory_map_stream(path)

    def __len__(self) -> int:
        return len(self.table)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask as views of the memory-mapped file."""
        return (
            self.table["input_ids"][index].values.to_numpy(),
            self.table["attention_mask"][index].values,
        )

    def documents(self, first_token: int) -> Iterator[pa.RecordBatch]:
        doc_ids, lengths = self.table["documents"].combine_chunks().flatten().flatten()
        tokens = pa.chunked_array(
            [chunk.flatten() for chunk in self.table["input_ids"].chunks]
        )
        offsets = lengths_to_offsets(lengths.to_numpy())
        batch_bounds = run_offsets(offsets[:-1] // _BATCH_TOKENS)
        for start, stop in zip(batch_bounds, batch_bounds[1:]):
            batch_offsets = offsets[start : stop + 1]
            data = tokens[batch_offsets[0] : batch_offsets[-1]].to_numpy().astype("<u4")
            token_ids = to_bytes_array(
                4 * (batch_offsets - batch_offsets[0]), data, pa.binary()
            )
            columns = [
                doc_ids[start:stop],
                first_token + batch_offsets[:-1],
                lengths[start:stop],
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


@dataclass(frozen=True)
class TokenFiles:
    """A directory of token files and its ``manifest``: ``file, first_token, n_tokens, first_sequence, n_sequences``."""

    folder: str
    manifest: DataFrame

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        eos_token_id: int,
        sequence_length: int = SEQUENCE_LENGTH,
        file_tokens: int = FILE_TOKENS,
    ) -> "TokenFiles":
        """Tokenize every ``doc_id, text`` row into a new directory. ``tokenizer_file`` is only needed on the driver.

        A null or empty text produces only the EOS token. Duplicate rows are all written; rows that share an ID are
        ordered by a hash of their text, and null IDs sort last. Long texts are not truncated and span as many
        sequences as needed. Empty input produces no token files. Other columns are ignored.
        """
        spark = docs.sparkSession
        with open(tokenizer_file, encoding="utf-8") as file:
            tokenizer_json = file.read()
        token_dtype = (
            np.uint16
            if max(Encoder(tokenizer_json).largest_id, eos_token_id) < 2**16
            else np.uint32
        )
        # Python workers reuse broadcast values across tasks, so an encoder cached in one is built once per worker.
        tokenizer_bc, folder = spark.sparkContext.broadcast(
            {"definition": tokenizer_json}
        ), create_folder(spark, folder)

        def encode_batch(batch: pa.RecordBatch) -> tuple:
            if "encoder" not in tokenizer_bc.value:
                tokenizer_bc.value["encoder"] = Encoder(
                    tokenizer_bc.value["definition"]
                )
            token_ids, offsets = tokenizer_bc.value["encoder"].encode(batch["text"])
            # Copy the document IDs, because a view would keep the whole text batch in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"]])
            return (
                doc_ids,
                np.diff(offsets) + 1,
                np.insert(token_ids.astype(token_dtype), offsets[1:], eos_token_id),
            )

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Each task has one core, but the tokenizers library defaults to one thread per core on the host.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            partition_id = TaskContext.get().partitionId()
            slices = slice_text_batches(batches, min(file_tokens, SLICE_BYTES))
            for file_index, file_batches in enumerate(
                _group_into_files(map(encode_batch, slices), file_tokens)
            ):
                doc_ids, lengths, token_ids = zip(*file_batches)
                token_ids = np.concatenate(token_ids)
                table = _build_sequence_table(
                    pa.concat_arrays(doc_ids),
                    np.concatenate(lengths),
                    token_ids,
                    sequence_length,
                )
                file_name = (
                    f"tokens-{partition_id:06d}-{file_index:04d}-{uuid4().hex}.arrow"
                )
                write_arrow_stream(
                    f"{folder}/{file_name}",
                    table,
                    max(_BATCH_TOKENS // sequence_length, 1),
                )
                entry = {
                    "part": partition_id,
                    "number": file_index,
                    "file": file_name,
                    "n_tokens": len(token_ids),
                    "n_sequences": len(table),
                }
                yield pa.RecordBatch.from_pylist([entry])

        sort_keys = F.asc_nulls_last("doc_id"), "version"
        keyed_docs = docs.select(F.col("doc_id").cast("long"), text_version(), "text")
        keyed_docs = keyed_docs.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        schema = "part BIGINT, number BIGINT, file STRING, n_tokens BIGINT, n_sequences BIGINT"
        manifest = settle(keyed_docs.mapInArrow(write_files, schema))
        for offset_col, count_col in (
            ("first_token", "n_tokens"),
            ("first_sequence", "n_sequences"),
        ):
            manifest = with_exclusive_prefix_sum(
                manifest, offset_col, count_col, [], ["part", "number"]
            )
        write_folder(manifest.drop("part", "number"), f"{folder}/manifest")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenFiles":
        return cls(
            FileSystemClient(spark).qualified(folder),
            spark.read.parquet(f"{folder}/manifest"),
        )

    def documents(self) -> DataFrame:
        """Read the documents back from the token files as ``doc_id, start, n_tokens, ids``.

        ``start`` is the token count of all preceding documents. ``ids`` is a binary column of little-endian uint32s.
        """
        folder = self.folder

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                yield from SequenceFile(f"{folder}/{entry['file']}").documents(
                    entry["first_token"]
                )

        return repartition_for_parallelism(self.manifest).mapInArrow(
            read_files, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        )


class SequenceDataset:
    """Map-style training dataset over all sequences in a directory of token files. Needs no Spark session."""

    def __init__(self, folder: str):
        manifest = read_parquet(f"{folder}/manifest").sort_by("first_sequence")
        self._paths = [
            f"{folder}/{file_name}" for file_name in manifest["file"].to_pylist()
        ]
        self._offsets = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._open = lru_cache(_MAX_OPEN_FILES)(SequenceFile)

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask as zero-copy views."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        file_index = np.searchsorted(self._offsets, number, "right") - 1
        return self._open(self._paths[file_index])[number - self._offsets[file_index]]
