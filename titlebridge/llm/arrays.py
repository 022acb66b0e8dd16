"""NumPy helpers for executor-side code. Ragged lists are stored as one flat array plus offsets."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at a time. Bounds memory use regardless of partition size.
SLICE_BYTES = 4 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the number of values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(numbers: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of small non-negative integers."""
    return np.argsort(
        numbers.astype(np.min_scalar_type(numbers.max(initial=0))), kind="stable"
    )


def lexical_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort rows of non-negative integers lexicographically, with the first column as primary key.

    NumPy's ``sort`` is several times faster than ``argsort``, so each pass packs the row index and as many columns as
    fit into one integer key, working from the last column to the first.
    """
    num_rows = len(columns[0])
    index_bits = num_rows.bit_length()
    order = None
    remaining = list(columns)
    while remaining:
        keys = remaining.pop().astype(np.uint64)
        key_range = int(keys.max(initial=0)) + 1
        if key_range << index_bits > 2**64:
            return np.lexsort(columns[::-1])
        while (
            remaining
            and (combined_range := key_range * (int(remaining[-1].max(initial=0)) + 1))
            << index_bits
            <= 2**64
        ):
            keys += remaining.pop().astype(np.uint64) * np.uint64(key_range)
            key_range = combined_range
        keys = (keys if order is None else keys.take(order)) << np.uint64(
            index_bits
        ) | np.arange(num_rows, dtype=np.uint64)
        keys.sort()
        indices = keys.view(np.int64) & 2**index_bits - 1
        order = indices if order is None else order.take(indices)
    return order


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices. Optimised for input with many duplicates."""
    encoded = pa.array(values).dictionary_encode()
    unique_values, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return unique_values, inverse.take(encoded.indices.to_numpy())


def fast_mod(numbers: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``numbers % divisor`` using floor division, which is several times faster in NumPy."""
    return numbers - numbers // divisor * divisor


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(indices, mode="clip") == values, indices, -1)


def groups(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group an array of small non-negative integers by value, yielding each value with its indices."""
    order = stable_argsort(numbers)
    offsets = run_offsets(numbers[order])
    return (
        (int(numbers[order[start]]), order[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def sums_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys, followed by the per-key sums of each array in ``values``."""

    def sum_runs(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        run_starts = run_offsets(keys)[:-1]
        return [
            keys.take(run_starts),
            *(np.add.reduceat(column, run_starts) for column in values),
        ]

    columns = sum_runs(keys, *values)
    order = np.argsort(columns[0], kind="stable")
    return sum_runs(*(column.take(order) for column in columns))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash values to non-negative 63-bit integers with the SplitMix64 output function."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return (mixed >> np.uint64(1)).view(np.int64)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 63-bit hash of each range of a byte array. Ranges must be non-empty."""
    int64_view = np.ndarray(
        len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    masks = np.array([(1 << 8 * size) - 1 for size in range(8)] + [-1])
    lengths = ends - starts
    hashes = splitmix64(int64_view[starts] & masks[np.minimum(lengths, 8)]) + lengths
    long_ranges = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, extra_chunk_counts)
    byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        int64_view[starts[range_ids] + byte_offsets]
        & masks[np.minimum(lengths[range_ids] - byte_offsets, 8)]
    )
    hashes[long_ranges] += np.add.reduceat(
        splitmix64(chunks ^ splitmix64(byte_offsets)),
        lengths_to_offsets(extra_chunk_counts)[:-1],
    )
    return splitmix64(hashes)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_bytes_array(
    offsets: np.ndarray, data: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array. ``offsets`` are in bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each slice holds about ``target_bytes`` of the ``text`` column."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = run_offsets(lengths_to_offsets(lengths)[:-1] // target_bytes)
        yield from (
            batch.slice(start, stop - start)
            for start, stop in zip(boundaries, boundaries[1:])
        )
