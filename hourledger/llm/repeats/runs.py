"""Run-length encoded suffix ranks.

The rank of a suffix at a given depth is the minimum address at which its first ``depth`` bytes
occur. A suffix that is unique, or is the first occurrence, has its own address as its rank and is
not stored. Within a copied passage, ranks increase with the addresses, so the whole passage is a
single run: ``length`` suffixes starting at ``address``, with ranks starting at ``rank``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hourledger.llm.arrays import lengths_to_offsets, owners, ranges, find_runs

RUN_SCHEMA = "address long, length long, rank long"
RUN_DTYPE = np.dtype([("address", "<i8"), ("length", "<i4"), ("rank", "<i8")])

_INT64_MAX = np.iinfo(np.int64).max


class RankRuns(NamedTuple):
    address: np.ndarray
    length: np.ndarray
    rank: np.ndarray

    @classmethod
    def from_records(cls, records: np.ndarray) -> RankRuns:
        return cls(*(records[name].astype(np.int64) for name in cls._fields))

    def records(self) -> np.ndarray:
        return np.rec.fromarrays(self, dtype=RUN_DTYPE).view(np.ndarray)

    def table(self) -> pa.Table:
        return pa.table(self._asdict())

    def merged(self) -> RankRuns:
        """Sort the runs by address and merge those that are contiguous in address and rank."""
        order = np.argsort(self.address, kind="stable")
        address, length, rank = (column[order] for column in self)
        run_starts, _ = find_runs(
            address - lengths_to_offsets(length)[:-1], rank - address
        )
        return RankRuns(
            address[run_starts], np.add.reduceat(length, run_starts), rank[run_starts]
        )

    def edges(self) -> np.ndarray:
        """Return the distinct start and end addresses, in order. Requires merged runs."""
        boundaries = np.column_stack([self.address, self.address + self.length]).ravel()
        return boundaries[find_runs(boundaries)[0]]

    def rank_at(self, addresses: np.ndarray) -> np.ndarray:
        """Look up the ranks of the suffixes at ``addresses``. Requires merged runs."""
        if not len(self.address):
            return addresses
        run_idx = np.maximum(np.searchsorted(self.address, addresses, "right") - 1, 0)
        offset = addresses - self.address[run_idx]
        return np.where(
            (offset >= 0) & (offset < self.length[run_idx]),
            self.rank[run_idx] + offset,
            addresses,
        )

    def through(self, mapping: RankRuns) -> RankRuns:
        """Remap each rank by looking it up as an address in ``mapping``, splitting runs to fit."""
        boundaries = np.concatenate([[-1], mapping.edges(), [_INT64_MAX]])
        first_idx = np.searchsorted(boundaries, self.rank, "right") - 1
        num_parts = np.searchsorted(boundaries, self.rank + self.length) - first_idx
        run_idx = owners(num_parts)
        boundary_idx = ranges(first_idx, num_parts)
        start = np.maximum(boundaries[boundary_idx], self.rank[run_idx])
        end = np.minimum(
            boundaries[boundary_idx + 1], (self.rank + self.length)[run_idx]
        )
        return RankRuns(
            start + (self.address - self.rank)[run_idx],
            end - start,
            mapping.rank_at(start),
        )
