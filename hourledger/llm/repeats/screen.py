"""Prefilter that discards provably unique suffixes before ranking.

A window's fingerprint (the ``mark`` field) is its minimizer: the minimum hash of its n-grams.
Equal windows have equal fingerprints, and adjacent windows usually share one. A window whose
fingerprint was selected at only one position in the corpus cannot occur twice. This is purely an
optimization: it does not confirm matches, and has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourledger.llm.arrays import pack_records_by_key, find_runs, unpack_records
from hourledger.llm.repeats.corpus import Corpus
from hourledger.llm.repeats.grams import GramSegments, gram_hashes, sliding_minimum
from hourledger.llm.repeats.stripes import SkewedBuckets
from hourledger.workspace import materialize

_TEXT_BYTES_PER_BUCKET = 32 << 20
_MOST_BUCKET_BYTES = 64 << 20
_FINGERPRINT_DTYPE = np.dtype([("mark", "<u8"), ("address", "<i8"), ("length", "<i4")])
_FINGERPRINT_SCHEMA = "bucket long, marks binary"
_RANGE_SCHEMA = "address long, length int"


def find_candidate_ranges(corpus: Corpus, window: int, gram: int) -> DataFrame:
    """Return ``(address, length)`` ranges that contain the start of every duplicated window."""
    transform = partial(
        _bucket_fingerprints, window, gram, corpus.buckets(_TEXT_BYTES_PER_BUCKET)
    )
    fingerprints_df = materialize(
        corpus.texts().mapInArrow(transform, _FINGERPRINT_SCHEMA), "marks"
    )
    if hot := SkewedBuckets.among(
        fingerprints_df.dropna(), "marks", _MOST_BUCKET_BYTES
    ):
        reduced_df = (
            hot.striped(fingerprints_df)
            .groupBy("bucket", "stripe")
            .applyInArrow(_reduce_stripe, _FINGERPRINT_SCHEMA)
        )
        fingerprints_df = hot.others(fingerprints_df).union(
            materialize(reduced_df, "marks")
        )
    local_duplicates_df = fingerprints_df.filter("bucket IS NULL").mapInArrow(
        _unpack_ranges, _RANGE_SCHEMA
    )
    by_bucket = corpus.dealt(
        fingerprints_df.filter("bucket IS NOT NULL"), "bucket", times_text=1
    )
    return local_duplicates_df.unionByName(
        by_bucket.applyInArrow(_find_duplicate_ranges, _RANGE_SCHEMA)
    )


def _bucket_fingerprints(
    window: int, gram: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each distinct fingerprint in a slice to its bucket.

    Ranges duplicated within the slice are already candidates, so they get a null bucket.
    """
    for batch in batches:
        for windows in GramSegments.of(batch, window).slices():
            local_duplicates, distinct = _deduplicate_fingerprints(
                _compute_fingerprints(windows, gram)
            )
            keys, packed = pack_records_by_key(
                np.zeros(len(local_duplicates), np.int64), local_duplicates
            )
            yield pa.record_batch(
                {"bucket": pa.nulls(len(keys), pa.int64()), "marks": packed}
            )

            bucket, packed = pack_records_by_key(
                ((distinct["mark"] >> 8) % buckets).astype(np.int64), distinct
            )
            yield pa.record_batch({"bucket": bucket, "marks": packed})


def _compute_fingerprints(windows: GramSegments, gram: int) -> np.ndarray:
    hashes = gram_hashes(windows.data, gram)
    index_bits = len(hashes).bit_length()
    indexed_hashes = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = sliding_minimum(indexed_hashes, windows.width - gram + 1)
    segments = windows.split_by(minimizers)
    fingerprints = np.empty(len(segments.start), _FINGERPRINT_DTYPE)
    fingerprints["mark"] = hashes[minimizers[segments.start] & ((1 << index_bits) - 1)]
    fingerprints["address"], fingerprints["length"] = segments.address, segments.count
    return fingerprints


def _deduplicate_fingerprints(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges with a duplicate fingerprint, and one record per distinct fingerprint.

    A distinct record keeps its range only if the fingerprint occurs once; otherwise its length
    is set to zero.
    """
    _, first_indices, inverse, counts = np.unique(marked["mark"], True, True, True)
    distinct = marked[first_indices]
    distinct["length"][counts > 1] = 0
    return _joined(marked[(counts[inverse] > 1) & (marked["length"] > 0)]), distinct


def _reduce_stripe(stripe: pa.Table) -> pa.Table:
    parts = [
        part.tobytes()
        for part in _deduplicate_fingerprints(
            unpack_records(stripe["marks"], _FINGERPRINT_DTYPE)
        )
    ]
    return pa.table({"bucket": [None, stripe["bucket"][0].as_py()], "marks": parts})


def _joined(marked: np.ndarray) -> np.ndarray:
    """Merge consecutive ranges that are contiguous."""
    run_starts, _ = find_runs(
        marked["address"] + marked["length"] - np.cumsum(marked["length"])
    )
    merged = marked[run_starts]
    merged["length"] = np.add.reduceat(marked["length"], run_starts)
    return merged


def _find_duplicate_ranges(bucket: pa.Table) -> pa.Table:
    fingerprints = unpack_records(bucket["marks"], _FINGERPRINT_DTYPE)
    _, inverse, counts = np.unique(
        fingerprints["mark"], return_inverse=True, return_counts=True
    )
    return pa.Table.from_batches(
        [
            _to_range_batch(
                fingerprints[(counts[inverse] > 1) & (fingerprints["length"] > 0)]
            )
        ]
    )


def _unpack_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _to_range_batch(unpack_records(batch["marks"], _FINGERPRINT_DTYPE))
        for batch in batches
    )


def _to_range_batch(marked: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: marked[name].copy() for name in ("address", "length")}
    )
