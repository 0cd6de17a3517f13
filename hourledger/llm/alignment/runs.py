"""Write, read and merge sorted runs of records, streaming one zstd frame at a time."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import zstandard

Run = list[bytes]
Blocks = Iterator[np.ndarray]

PAIR_COUNT_DTYPE = np.dtype([("pair", "<i8"), ("count", "<i8")])

_FRAME_RECORDS = 1 << 15


def write_run(blocks: Iterable[np.ndarray]) -> Run:
    """Encode blocks as zstd frames, byte-shuffling the records for much better compression."""
    compressor = zstandard.ZstdCompressor(level=1)
    frames = (
        block[start : start + _FRAME_RECORDS]
        for block in blocks
        for start in range(0, len(block), _FRAME_RECORDS)
    )
    transposed_frames = (
        records.view(np.uint8).reshape(len(records), -1).T for records in frames
    )
    return [compressor.compress(frame.tobytes()) for frame in transposed_frames]


def read_run(run: Run, layout: np.dtype) -> Blocks:
    for frame in run:
        byte_planes = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(
            layout.itemsize, -1
        )
        yield byte_planes.T.copy().view(layout).ravel()


def merge_counts(runs: Iterable[Blocks]) -> Blocks:
    """K-way merge sorted ``PAIR_COUNT_DTYPE`` runs into one, summing the counts for each pair."""
    entries = [
        (entry for block in blocks for entry in block.tolist()) for blocks in runs
    ]
    by_pair = groupby(heapq.merge(*entries), itemgetter(0))
    totals = ((pair, sum(count for _, count in group)) for pair, group in by_pair)
    while len(block := np.fromiter(islice(totals, _FRAME_RECORDS), PAIR_COUNT_DTYPE)):
        yield block


class RunCursor:
    """A forward-only cursor over a run sorted by ``pair``."""

    def __init__(self, blocks: Blocks):
        self._blocks = blocks
        self._block = next(blocks, None)

    def through(self, max_pair: int) -> Blocks:
        """Advance the cursor, yielding all records up to and including ``max_pair``."""
        while self._block is not None:
            end = np.searchsorted(self._block["pair"], max_pair, "right")
            yield self._block[:end]
            if end < len(self._block):
                self._block = self._block[end:]
                return
            self._block = next(self._blocks, None)
