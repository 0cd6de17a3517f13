"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of about this size, since the intermediate arrays are many times larger.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the size estimate, which also caps the number of rows in a slice.
_ROW_BYTES = 256

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent range for each element of ``ranges(..., lengths)``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def byte_view(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their zero-based offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``data`` into binary values, with ``lengths`` measured in elements."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * data.itemsize)
    buffers = [None, offsets, pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def sliding_uint64_view(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte of ``data`` plus ``padding`` trailing zeros."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split items into slices that exceed ``limit`` by less than the size of their last item."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def sliced(
    batches: Iterable[pa.RecordBatch], *text_columns: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes in the non-null ``text_columns``."""
    for batch in batches:
        sizes = sum(pc.binary_length(batch[name]).to_numpy() for name in text_columns)
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes + _ROW_BYTES, limit)
        )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by numeric ``keys`` so that no key spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = int(find_runs(*columns_to_numpy(batch, *keys))[0][-1])
        if last_start:
            yield pa.Table.from_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def then_release(
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run ``task``, then release freed memory to the operating system.

    Spark reuses Python workers across jobs, so their allocators would otherwise stay at peak usage.
    """
    yield from task(batches)
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def pack_records_by_key(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and one binary value of records per key, for a cheaper shuffle."""
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    return keys[order[starts]], binary_array(records[order], lengths)


def unpack_records(values: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode the binary values produced by ``pack_records_by_key`` into records."""
    return byte_view(values)[0].view(dtype)
