"""Arrow stream files that tasks write to and memory-map from a directory shared by all executors."""

from collections.abc import Mapping
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from titlebridge.sources.files import FileSystemClient


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory and return its fully qualified path for use in tasks. Fail if it already exists."""
    fs_client = FileSystemClient(spark)
    if fs_client.exists(folder):
        raise FileExistsError(folder)
    fs_client.make_folder(folder)
    return fs_client.qualified(folder)


def _locate(path: str) -> tuple[FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(path)


def read_parquet(path: str) -> pa.Table:
    """Read a small Parquet table without Spark."""
    fs, fs_path = _locate(path)
    return pq.read_table(fs_path, filesystem=fs)


def exists(path: str) -> bool:
    fs, fs_path = _locate(path)
    return fs.get_file_info(fs_path).is_file


def write_arrow_stream(
    path: str, table: pa.Table, batch_rows: int | None = None
) -> None:
    """Write a table atomically, so readers never see a partial file, even with concurrent task attempts."""
    fs, fs_path = _locate(path)
    temp_path = f"{fs_path}.{uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, table.schema
    ) as writer:
        writer.write_table(table, batch_rows)
    fs.move(temp_path, fs_path)


def memory_map_stream(path: str) -> pa.Table:
    """Return a zero-copy table. Files on a mounted filesystem are memory-mapped; others are downloaded once."""
    fs, fs_path = _locate(path)
    with (
        pa.memory_map(fs_path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(fs_path)
    ) as file:
        return pa.ipc.open_stream(file.read_buffer()).read_all()


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays, which may differ in length, to a single file."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    write_arrow_stream(path, pa.table(columns))


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """Return read-only views of the arrays written by :func:`write_arrays`."""
    table = memory_map_stream(path)
    return {name: table[name].chunk(0).values.to_numpy() for name in table.column_names}
