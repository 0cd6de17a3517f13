"""Initial ranks for prefix doubling, computed by comparing the leading bytes of each suffix.

Each slice of text is ranked locally first, so an n-gram is shuffled only once per slice. The
remaining n-grams are then bucketed and matched across slices. The bucket is derived from the
n-gram's minimizer (the minimum hash of its substrings). Adjacent n-grams usually share a
minimizer, so they can be shuffled as one text segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourledger.llm.arrays import (
    binary_array,
    byte_view,
    mix64,
    lengths_to_offsets,
    pack_records_by_key,
    ranges,
    find_runs,
    unpack_records,
)
from hourledger.llm.repeats.corpus import Corpus
from hourledger.llm.repeats.grams import GramSegments, gram_hashes, sliding_minimum
from hourledger.llm.repeats.runs import RUN_DTYPE, RUN_SCHEMA, RankRuns
from hourledger.llm.repeats.stripes import SkewedBuckets
from hourledger.workspace import materialize

_TEXT_BYTES_PER_BUCKET = 1 << 20
_MOST_BUCKET_BYTES = 16 << 20
_ROUTING_BYTES = 12
# Each routed segment overlaps the end of the previous one, and also stores its address.
_MAX_SHUFFLE_AMPLIFICATION = 2
_HOT_BUCKET_FACTOR = 3
_MAX_HOT_BUCKETS = 100_000
_LOAD_SAMPLE = 0.05

_SEGMENT_DTYPE = np.dtype([("address", "<i8"), ("count", "<i4"), ("slice", "<i8")])
_SLICE_SCHEMA = "slice long, runs binary, address long, data binary"
_BUCKET_SCHEMA = "bucket long, segments binary, data binary"


def compute_initial_ranks(
    corpus: Corpus, suffixes_df: DataFrame, depth: int
) -> DataFrame:
    """Rank the suffixes in the ``spans`` of each ``document`` by their first ``depth`` bytes."""
    candidates_df = corpus.texts().join(suffixes_df, "document")
    slices_df = materialize(
        candidates_df.mapInArrow(partial(_rank_slices, depth), _SLICE_SCHEMA), "slices"
    )
    distinct_df = slices_df.filter("data IS NOT NULL").drop("runs")
    route = partial(_route, depth, corpus.buckets(_TEXT_BYTES_PER_BUCKET))

    sample_df = distinct_df.sample(_LOAD_SAMPLE, seed=0)
    hot_bucket_sizes = _find_hot_buckets(
        sample_df.mapInArrow(partial(route, []), _BUCKET_SCHEMA)
    )
    route = partial(route, list(hot_bucket_sizes))
    routed_sample_df, routed_df = (
        df.mapInArrow(route, _BUCKET_SCHEMA) for df in (sample_df, distinct_df)
    )
    max_sample_bytes = _MOST_BUCKET_BYTES * _LOAD_SAMPLE
    keys = ["bucket"]
    if max(hot_bucket_sizes.values(), default=0) > max_sample_bytes:
        if hot := SkewedBuckets.among(routed_sample_df, "data", max_sample_bytes):
            routed_df = _assign_stripes(routed_df, hot, depth)
            keys = ["bucket", "stripe"]
    global_runs_df = corpus.dealt(
        routed_df, *keys, times_text=_MAX_SHUFFLE_AMPLIFICATION
    ).applyInArrow(
        lambda bucket: _rank_bucket(depth, bucket), "slice long, runs binary"
    )
    local_runs_df = slices_df.filter("runs IS NOT NULL").select(
        "slice", "runs", F.lit(True).alias("within")
    )
    all_runs_df = local_runs_df.unionByName(
        global_runs_df.withColumn("within", F.lit(False))
    )
    return all_runs_df.groupBy("slice").applyInArrow(_merge_slice_runs, RUN_SCHEMA)


def _find_hot_buckets(routed_df: DataFrame) -> dict[int, int]:
    """Return the byte size of each bucket skewed by a frequent substring, for load balancing only."""
    sizes_df = materialize(
        routed_df.groupBy("bucket").agg(F.sum(F.octet_length("data")).alias("load")),
        "loads",
    )
    mean_size = sizes_df.agg(F.avg("load")).first()[0] or 0
    hot_df = sizes_df.filter(F.col("load") > _HOT_BUCKET_FACTOR * mean_size).orderBy(
        F.desc("load")
    )
    return dict(hot_df.take(_MAX_HOT_BUCKETS))


def _assign_stripes(routed_df: DataFrame, hot: SkewedBuckets, depth: int) -> DataFrame:
    """Salt the skewed buckets by adding a ``stripe`` column.

    A bucket's first occurrences are replicated to all its stripes, so each stripe can be ranked
    independently.
    """

    def deduplicate(table: pa.Table) -> pa.Table:
        return _deduplicate_grams(depth, table)

    striped_df = materialize(hot.striped(routed_df), "stripes")
    stripe_distinct_df = striped_df.groupBy("bucket", "stripe").applyInArrow(
        deduplicate, _BUCKET_SCHEMA
    )
    bucket_distinct_df = stripe_distinct_df.groupBy("bucket").applyInArrow(
        deduplicate, _BUCKET_SCHEMA
    )
    unskewed_df = hot.others(routed_df).withColumn("stripe", F.lit(0))
    return unskewed_df.union(striped_df).union(
        hot.in_every_stripe(materialize(bucket_distinct_df, "first-grams"))
    )


def _rank_slices(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank n-grams within each slice, and yield the text segments of their first occurrences.

    The rank runs of the slice's duplicate n-grams are stored in its first row.
    """
    for batch in batches:
        spans = batch["spans"]
        start, end = (bound.to_numpy() for bound in spans.flatten().flatten())
        candidates = GramSegments.of(batch, depth).parts(
            spans.value_parent_indices().to_numpy(), start, end - start
        )
        for grams in candidates.take(np.argsort(candidates.address)).slices():
            _, runs, rank = grams.first_occurrences()
            is_duplicate = rank != runs.address
            records = RankRuns(
                runs.address[is_duplicate], runs.count[is_duplicate], rank[is_duplicate]
            ).records()
            distinct = runs.take(~is_duplicate).compacted()
            num_rows = len(distinct.start)
            yield pa.record_batch(
                {
                    "slice": np.full(num_rows, grams.address[0]),
                    "runs": pa.array(
                        [records.tobytes()] + [None] * (num_rows - 1), pa.binary()
                    ),
                    "address": distinct.address,
                    "data": binary_array(distinct.data, distinct.sizes()),
                }
            )


def _route(
    depth: int, buckets: int, crowded: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_lookup = batch.select(["address", "slice"]).sort_by("address")
        for grams in GramSegments.of(batch, depth).slices():
            segments, bucket = _split_by_bucket(grams, buckets, crowded)
            row_idx = (
                np.searchsorted(
                    slice_lookup["address"].to_numpy(), segments.address, "right"
                )
                - 1
            )
            records = np.empty(len(bucket), _SEGMENT_DTYPE)
            records["address"], records["count"] = segments.address, segments.count
            records["slice"] = slice_lookup["slice"].to_numpy()[row_idx]

            order = np.argsort(bucket, kind="stable")
            segments = segments.take(order).compacted()
            group_starts, group_sizes = find_runs(bucket[order])
            yield pa.record_batch(
                {
                    "bucket": bucket[order[group_starts]],
                    "segments": binary_array(records[order], group_sizes),
                    "data": binary_array(
                        segments.data, np.add.reduceat(segments.sizes(), group_starts)
                    ),
                }
            )


def _split_by_bucket(
    grams: GramSegments, buckets: int, crowded: list[int]
) -> tuple[GramSegments, np.ndarray]:
    """Split n-grams into segments that share a bucket, and return them with their bucket ids.

    N-grams in the hot buckets listed in ``crowded`` are redistributed by their full hash.
    """

    def split(keys: np.ndarray) -> tuple[GramSegments, np.ndarray]:
        segments = grams.split_by(keys)
        return segments, (mix64(keys[segments.start]) % buckets).astype(np.int64)

    width = min(_ROUTING_BYTES, grams.width)
    keys = sliding_minimum(gram_hashes(grams.data, width), grams.width - width + 1)
    segments, bucket = split(keys)
    hot_segments = segments.take(np.isin(bucket, crowded))
    if not len(hot_segments.start):
        return segments, bucket
    starts = ranges(hot_segments.start, hot_segments.count)
    keys[starts] = gram_hashes(grams.data, grams.width, starts)
    return split(keys)


def _rank_bucket(depth: int, bucket: pa.Table) -> pa.Table:
    slice_ids, runs, rank = _match_routed_grams(depth, bucket)
    is_duplicate = rank != runs.address
    records = RankRuns(
        runs.address[is_duplicate], runs.count[is_duplicate], rank[is_duplicate]
    ).records()
    slices, packed = pack_records_by_key(slice_ids[is_duplicate], records)
    return pa.table({"slice": slices, "runs": packed})


def _deduplicate_grams(depth: int, table: pa.Table) -> pa.Table:
    """Combine a bucket's rows into one row, keeping only the first occurrence of each n-gram."""
    slice_ids, runs, rank = _match_routed_grams(depth, table)
    is_first = rank == runs.address
    distinct = runs.take(is_first).compacted()
    records = np.rec.fromarrays(
        [distinct.address, distinct.count, slice_ids[is_first]], _SEGMENT_DTYPE
    )
    payload = {"segments": [records.tobytes()], "data": [distinct.data.tobytes()]}
    return pa.table({"bucket": table["bucket"][:1], **payload})


def _match_routed_grams(
    depth: int, table: pa.Table
) -> tuple[np.ndarray, GramSegments, np.ndarray]:
    """Return the ``first_occurrences`` of routed n-grams, with each run's source slice id."""
    records = unpack_records(table["segments"], _SEGMENT_DTYPE)
    data, _ = byte_view(table["data"])
    start = lengths_to_offsets(records["count"] + (depth - 1))[:-1]
    grams = GramSegments(data, depth, start, records["address"], records["count"])
    order = np.argsort(grams.address)
    segment_idx, runs, rank = grams.take(order).first_occurrences()
    return records["slice"][order[segment_idx]], runs, rank


def _merge_slice_runs(one_slice: pa.Table) -> pa.Table:
    local_runs, global_runs = (
        RankRuns.from_records(
            unpack_records(one_slice["runs"].filter(mask), RUN_DTYPE)
        ).merged()
        for mask in (one_slice["within"], pc.invert(one_slice["within"]))
    )
    return (
        RankRuns(
            *map(np.concatenate, zip(global_runs, local_runs.through(global_runs)))
        )
        .merged()
        .table()
    )
