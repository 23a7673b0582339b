"""Moving between Arrow batches and flat NumPy arrays inside tasks.

A list per row is held as one array of values and ``offsets``: row ``i`` owns the values from
``offsets[i]`` up to ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Bytes of text that are worked on at once, which bounds a task's temporary arrays.
SLICE_BYTES = 1 << 20


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most ``limit`` plus their last element."""
    starts = run_starts(counts_to_offsets(weights)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def byte_lengths(values: pa.Array) -> np.ndarray:
    """The length in bytes of each string or binary value; 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, by: str = "text"
) -> Batches:
    """The same rows in batches that hold about ``limit`` bytes in the column ``by``."""
    for batch in batches:
        for rows in slices_by_weight(byte_lengths(batch[by]), limit):
            yield batch[rows]
        release_memory()


def release_memory() -> None:
    """Hand back what Arrow has freed, which a long-lived worker would otherwise keep."""
    pa.default_memory_pool().release_unused()


def align_batches_to_keys(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """The same sorted rows in batches that never part neighbours with equal ``keys``."""
    held = None
    for batch in filter(len, batches):
        batch = batch if held is None else pa.concat_batches([held, batch])
        last = run_starts(*columns(batch, *keys))[-1]
        held = batch[last:]
        if last:
            yield batch[:last]
    if held is not None:
        yield held


def columns(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of string or binary values, with null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per row: the raw bytes of that row's ``values``."""
    bounds = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, data])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """One struct per element of the equally long ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(values: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """The inverse of :func:`pack_rows`, for one row or more."""
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets of rows that own ``counts`` values."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The row that owns each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of each row's ``flags`` are set."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``arange(start, start + count)`` for every pair, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where the runs of neighbours with equal ``keys`` begin."""
    is_new = np.zeros(len(keys[0]), bool)
    is_new[:1] = True
    for key in keys:
        is_new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_new)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The runs of neighbours with equal ``keys``, as offsets."""
    return np.append(run_starts(*keys), len(keys[0]))
