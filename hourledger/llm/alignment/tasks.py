"""Executor-side alignment tasks: spill records, merge pair counts and join them back to documents.

A *record* holds the number of links for one id pair in one document. A *spill* holds the records of
a set of documents, radix-partitioned by the low bits of the A id and sorted by pair. All pairs of
an A id are therefore contiguous in one partition, so a single pass finds their maximum count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hourledger.llm.alignment.aligner import AlignedBatch, Aligner
from hourledger.llm.alignment.runs import (
    PAIR_COUNT_DTYPE,
    Blocks,
    RunCursor,
    merge_counts,
    read_run,
    write_run,
)
from hourledger.llm.alignment.vocabularies import ID_BITS, TokenizerPair
from hourledger.llm.arrays import (
    byte_view,
    lengths_to_offsets,
    owners,
    find_runs,
    sliced,
)

Batches = Iterator[pa.RecordBatch]

SPILL_SCHEMA = (
    "spill long, runs array<array<binary>>, documents array<struct<doc_id long, n_a long, "
    "n_b long, n_groups long, n_links long, groups_sha256 string>>"
)

_RECORD_DTYPE = np.dtype([("pair", "<i8"), ("place", "<u2"), ("links", "<u4")])
_DOC_INDEX_BITS = 16
_NUMERIC_COLUMNS = "doc_id", "n_a", "n_b", "n_groups", "n_links"
_DOC_STATS_SCHEMA = pa.schema(
    dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()) | {"groups_sha256": pa.string()}
)
_RUN_TYPE = pa.list_(pa.binary())


def spill(
    tokenizers: TokenizerPair, partitions: int, most_records: int, batches: Batches
) -> Batches:
    """Align ``(doc_id, text)`` documents, yielding one spill row per buffer flush."""
    aligner, buffer = None, _SpillBuffer()
    for batch in sliced(batches, "text"):
        aligner = aligner or Aligner(tokenizers)
        if (
            buffer.records >= most_records
            or (buffer.documents + len(batch)) >> _DOC_INDEX_BITS
        ):
            yield buffer.spilled(partitions)
            buffer = _SpillBuffer()
        buffer.add(batch["doc_id"].to_numpy().copy(), aligner(batch["text"]))
        # The word cache is reallocated for each slice, and Arrow would retain the old buffers.
        pa.default_memory_pool().release_unused()
    if buffer.documents:
        yield buffer.spilled(partitions)


def list_groups(tokenizers: TokenizerPair, batches: Batches) -> Batches:
    """Replace the ``text`` column with ``groups``, serialized as in ``AlignedBatch``."""
    aligner = None
    for batch in sliced(batches, "text"):
        aligner = aligner or Aligner(tokenizers)
        groups = aligner(batch["text"]).groups.cast(pa.string())
        yield batch.drop_columns(["text"]).append_column("groups", groups)


def count_records(runs: pa.Table) -> pa.Table:
    """Merge record runs from one partition into a single run of document counts per pair."""
    count_runs = (
        map(_count_pairs, read_run(run.as_py(), _RECORD_DTYPE)) for run in runs["run"]
    )
    return _build_run_row(runs, merge_counts(count_runs))


def add_counts(runs: pa.Table) -> pa.Table:
    """Merge count runs from one partition, summing the counts for each pair."""
    return _build_run_row(
        runs,
        merge_counts(read_run(run.as_py(), PAIR_COUNT_DTYPE) for run in runs["run"]),
    )


def hand_back(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """Compute each document's partial ``n_best`` and ``count_sum`` for one partition."""
    doc_ids = runs["doc_ids"].combine_chunks()
    doc_offsets = lengths_to_offsets(doc_ids.value_lengths().to_numpy())
    cursors = [RunCursor(read_run(run.as_py(), _RECORD_DTYPE)) for run in runs["run"]]
    n_best, count_sum = np.zeros((2, doc_offsets[-1]), np.int64)
    for pairs, counts, is_best in _flag_top_pairs(
        totals["run"].combine_chunks().flatten().to_pylist()
    ):
        for doc_offset, cursor in zip(doc_offsets, cursors):
            for records in cursor.through(pairs[-1]):
                pair_counts = _count_pairs(records)
                link_counts = records["links"].astype(np.int64)
                pair_indices = np.repeat(
                    np.searchsorted(pairs, pair_counts["pair"]), pair_counts["count"]
                )
                np.add.at(
                    n_best,
                    doc_offset + records["place"],
                    link_counts * is_best[pair_indices],
                )
                np.add.at(
                    count_sum,
                    doc_offset + records["place"],
                    link_counts * counts[pair_indices],
                )
    partial_sums = pa.table(
        {"doc_id": doc_ids.flatten(), "n_best": n_best, "count_sum": count_sum}
    )
    return partial_sums.filter(count_sum > 0)


def list_pairs(batches: Batches) -> Batches:
    """Expand each ``run`` of total counts into one row per pair."""
    for run in (run for batch in batches for run in batch["run"]):
        for pairs, counts, is_best in _flag_top_pairs(run.as_py()):
            a_id, b_id = np.divmod(pairs, 1 << ID_BITS)
            yield pa.record_batch(
                {"a_id": a_id, "b_id": b_id, "count": counts, "is_best": is_best}
            )


class _SpillBuffer:
    """Buffer records for one spill, keyed by ``pair << _DOC_INDEX_BITS | doc_index``."""

    def __init__(self):
        self.documents = self.records = 0
        self._keys: list[np.ndarray] = []
        self._links: list[np.ndarray] = []
        self._described: list[pa.StructArray] = []

    def add(self, doc_ids: np.ndarray, aligned: AlignedBatch) -> None:
        n_links = aligned.links.value_lengths().to_numpy()
        doc_indices = owners(n_links) + self.documents
        keys = aligned.links.flatten().to_numpy() << _DOC_INDEX_BITS | doc_indices
        keys.sort()
        starts, link_counts = find_runs(keys)
        self._keys.append(keys[starts])
        self._links.append(link_counts.astype(np.uint32))

        columns = [doc_ids, *aligned.sizes.T, n_links, _hash_groups(aligned.groups)]
        self._described.append(
            pa.record_batch(columns, schema=_DOC_STATS_SCHEMA).to_struct_array()
        )
        self.documents += len(doc_ids)
        self.records += len(starts)

    def spilled(self, partitions: int) -> pa.RecordBatch:
        keys = np.concatenate(self._keys)
        link_counts = np.concatenate(self._links)
        partition_ids = (
            (keys >> (ID_BITS + _DOC_INDEX_BITS)) & (partitions - 1)
        ).astype(np.uint16)
        partition_order = np.argsort(partition_ids, kind="stable")
        runs = []
        for start, end in pairwise(
            lengths_to_offsets(np.bincount(partition_ids, minlength=partitions))
        ):
            indices = partition_order[start:end][
                np.argsort(keys[partition_order[start:end]])
            ]
            records = np.empty(len(indices), _RECORD_DTYPE)
            records["pair"], records["place"] = np.divmod(
                keys[indices], 1 << _DOC_INDEX_BITS
            )
            records["links"] = link_counts[indices]
            runs.append(write_run([records]))

        documents = pa.concat_arrays(self._described)
        return pa.record_batch(
            {
                "spill": documents.field("doc_id")[:1],
                "runs": pa.array([runs], pa.list_(_RUN_TYPE)),
                "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
            }
        )


def _hash_groups(groups: pa.Array) -> list[str]:
    """Return the SHA-256 of each text's groups without the trailing semicolon, or "" if empty."""
    data, offsets = byte_view(groups)
    return [
        hashlib.sha256(data[start : end - 1]).hexdigest() if start < end else ""
        for start, end in pairwise(offsets.tolist())
    ]


def _count_pairs(records: np.ndarray) -> np.ndarray:
    starts, lengths = find_runs(records["pair"])
    return np.rec.fromarrays([records["pair"][starts], lengths], PAIR_COUNT_DTYPE)


def _build_run_row(runs: pa.Table, blocks: Blocks) -> pa.Table:
    run = pa.array([write_run(blocks)], _RUN_TYPE)
    return runs.select(["partition", "stripe"])[:1].append_column("run", run)


def _flag_top_pairs(
    totals: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a count run's pairs, their counts, and a mask of the maximum counts per A id."""
    for block in _rebatch_by_a_id(read_run(totals, PAIR_COUNT_DTYPE)):
        pairs = block["pair"].copy()
        counts = block["count"].copy()
        starts, lengths = find_runs(pairs >> ID_BITS)
        yield pairs, counts, counts == np.repeat(
            np.maximum.reduceat(counts, starts), lengths
        )


def _rebatch_by_a_id(blocks: Blocks) -> Blocks:
    """Rebatch so that no A id spans two blocks. An A id has at most one pair per B id."""
    pending = np.zeros(0, PAIR_COUNT_DTYPE)
    for block in blocks:
        block = np.concatenate([pending, block])
        last_start = find_runs(block["pair"] >> ID_BITS)[0][-1]
        if last_start:
            yield block[:last_start]
        pending = block[last_start:]
    if len(pending):
        yield pending
