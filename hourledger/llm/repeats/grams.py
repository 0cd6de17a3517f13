"""Byte n-gram (fixed-width substring) operations on the text segments within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hourledger.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    byte_view,
    sliding_uint64_view,
    slice_by_size,
    lengths_to_offsets,
    owners,
    ranges,
    find_runs,
)


class GramSegments(NamedTuple):
    """Segments of ``count`` consecutive n-grams at ``start`` in ``data`` and corpus ``address``."""

    data: np.ndarray
    width: int
    start: np.ndarray
    address: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int) -> GramSegments:
        """Build one segment per ``(address, data)`` row, covering all of its n-grams."""
        data, offsets = byte_view(batch["data"])
        count = np.maximum(np.diff(offsets) - width + 1, 0)
        return cls(data, width, offsets[:-1], batch["address"].to_numpy(), count)

    def parts(
        self, segment_idx: np.ndarray, skipped: np.ndarray, count: np.ndarray
    ) -> GramSegments:
        """Return sub-segments of ``count`` n-grams, at offset ``skipped`` in the given segments."""
        start = self.start[segment_idx] + skipped
        address = self.address[segment_idx] + skipped
        return self._replace(start=start, address=address, count=count)

    def take(self, indices: np.ndarray | slice) -> GramSegments:
        return self.parts(indices, 0, self.count[indices])

    def sizes(self) -> np.ndarray:
        return self.count + (self.width - 1)

    def compacted(self) -> GramSegments:
        """Return the same n-grams, with ``data`` reduced to the concatenated segments."""
        offsets = lengths_to_offsets(self.sizes())
        if len(self.start) and np.array_equal(self.start - self.start[0], offsets[:-1]):
            data = self.data[self.start[0] :][: offsets[-1]]
        else:
            data = self.data[ranges(self.start, self.sizes())]
        return self._replace(data=data, start=offsets[:-1])

    def slices(self) -> Iterator[GramSegments]:
        """Yield compacted slices of bounded size, splitting long segments as needed."""
        num_chunks = -(-self.count // SLICE_BYTES)
        segment_idx = owners(num_chunks)
        offset = ranges(np.zeros_like(num_chunks), num_chunks) * SLICE_BYTES
        chunks = self.parts(
            segment_idx,
            offset,
            np.minimum(self.count[segment_idx] - offset, SLICE_BYTES),
        )
        return (
            chunks.take(indices).compacted()
            for indices in slice_by_size(chunks.sizes())
        )

    def split_by(self, keys: np.ndarray) -> GramSegments:
        """Split compacted segments wherever ``keys`` (one per byte of ``data``) change."""
        is_boundary = np.append(True, keys[1:] != keys[:-1])
        is_boundary[self.start] = True
        start = np.flatnonzero(is_boundary)
        segment_idx = np.searchsorted(self.start, start, "right") - 1
        offset = start - self.start[segment_idx]
        count = np.minimum(
            np.diff(start, append=len(keys)), self.count[segment_idx] - offset
        )
        return self.parts(segment_idx, offset, count).take(count > 0)

    def first_occurrences(self) -> tuple[np.ndarray, GramSegments, np.ndarray]:
        """Find the first occurrence of each n-gram. Addresses must be in ascending order.

        N-grams are grouped into runs whose first occurrences are also consecutive. Returns each
        run's segment index, the runs themselves, and the address at which each run's leading
        n-gram first occurs.
        """
        first_idx = _find_first_matches(
            self.data, self.width, ranges(self.start, self.count)
        )
        address = ranges(self.address, self.count)
        segment_idx = owners(self.count)
        rank = address[first_idx]
        run_starts, count = find_runs(segment_idx, rank - address)
        segment_idx = segment_idx[run_starts]
        runs = self.parts(
            segment_idx, address[run_starts] - self.address[segment_idx], count
        )
        return segment_idx, runs, rank[run_starts]


def gram_hashes(
    data: np.ndarray, width: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the ``width`` bytes at each of ``starts``, or at every byte offset by default."""
    hashes = np.uint64(width)
    for word in _pack_grams(data, width):
        hashes = (hashes ^ (word if starts is None else word[starts])) * GOLDEN_GAMMA
        hashes ^= hashes >> 32
    return hashes * GOLDEN_GAMMA


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of the window starting at each index, truncating windows at the end."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values, previous = np.empty_like(values), values
        np.minimum(previous[:-step], previous[step:], out=values[:-step])
        values[-step:] = previous[-step:]
        current_size += step
    return values


def _pack_grams(data: np.ndarray, width: int) -> list[np.ndarray]:
    """Return arrays of uint64 words that together encode the n-gram at each byte offset."""
    words = sliding_uint64_view(data, width).copy()
    if width < 8:
        return [words[: len(data)] & ((1 << 8 * width) - 1)]
    return [
        words[offset : offset + len(data)]
        for offset in [*range(0, width - 8, 8), width - 8]
    ]


def _find_first_matches(data: np.ndarray, width: int, starts: np.ndarray) -> np.ndarray:
    """Return the index of each n-gram's first occurrence.

    Sorts by hash, then compares bytes. Hash collisions are resolved in further iterations.
    """
    index_bits = len(starts).bit_length()
    first_idx = np.arange(len(starts))
    keys = np.sort(
        gram_hashes(data, width, starts) >> index_bits << index_bits
        | first_idx.astype(np.uint64)
    )
    words = _pack_grams(data, width)
    while len(keys):
        group_starts, group_sizes = find_runs(keys >> index_bits)
        gram_idx = (keys & ((1 << index_bits) - 1)).astype(np.int64)
        candidate_idx = np.repeat(gram_idx[group_starts], group_sizes)
        pending = np.flatnonzero(gram_idx != candidate_idx)
        gram_idx = gram_idx[pending]
        candidate_idx = candidate_idx[pending]
        gram_pos, candidate_pos = starts[gram_idx], starts[candidate_idx]
        is_match = np.logical_and.reduce(
            [word[gram_pos] == word[candidate_pos] for word in words]
        )
        first_idx[gram_idx[is_match]] = candidate_idx[is_match]
        keys = keys[pending[~is_match]]
    return first_idx
