"""Prefix doubling (Manber and Myers, 1993) over run-length encoded ranks.

A suffix's rank at depth ``d + offset`` is determined by a pair: its own rank at depth ``d``, and
the rank of the suffix ``offset`` bytes later. Each iteration sorts by position to build the pairs,
then by pair to compute the new ranks. Suffixes that have become unique are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourledger.llm.arrays import (
    columns_to_numpy,
    lengths_to_offsets,
    owners,
    ranges,
    find_runs,
    rebatch_by_key,
)
from hourledger.llm.repeats.corpus import Corpus
from hourledger.llm.repeats.runs import RankRuns
from hourledger.operators.joins import lookup
from hourledger.workspace import materialize

_PAIR_COLUMNS = ["left", "right", "length"]
_PAIR_SCHEMA = "address long, left long, right long, length long"
_RANKED_SCHEMA = (
    "left long, right long, length long, skipped long, count long, rank long"
)


def rank_by_prefix_doubling(
    corpus: Corpus, runs_df: DataFrame, depth: int, threshold: int
) -> DataFrame:
    """Refine ranks from ``depth`` until all suffixes are unique or ``threshold`` is reached."""
    runs_df = materialize(runs_df, "ranks")
    while depth < threshold and not runs_df.isEmpty():
        offset = min(depth, threshold - depth)
        build_pairs = partial(_build_rank_pairs, offset, corpus.place_bits)
        pairs_df = materialize(
            corpus.in_text_order(runs_df, build_pairs, _PAIR_SCHEMA), "pairs"
        )
        runs_df = materialize(_update_ranks(corpus, pairs_df, offset), "ranks")
        depth += offset
    return runs_df


def _update_ranks(corpus: Corpus, pairs_df: DataFrame, offset: int) -> DataFrame:
    gap = F.col("right") - F.col("left")
    # If the halves' first occurrences are contiguous, as inside a copied passage, the combined
    # prefix first occurs there too, so it keeps the left rank.
    contiguous_df = pairs_df.filter(gap == offset).select(
        "address", "length", F.col("left").alias("rank")
    )

    noncontiguous_df = pairs_df.filter(gap != offset)
    pair_ranks_df = (
        noncontiguous_df.groupBy(*_PAIR_COLUMNS)
        .agg(F.min("address").alias("address"))
        .withColumns({"document": corpus.document_of("left"), "gap": gap})
        .repartition("document", "gap")
        .sortWithinPartitions("document", "gap", "left")
        .mapInArrow(_rank_pairs, _RANKED_SCHEMA)
    )
    reranked_df = lookup(
        noncontiguous_df, pair_ranks_df, _PAIR_COLUMNS, "inner", row_id="address"
    ).select(
        (F.col("address") + F.col("skipped")).alias("address"),
        F.col("count").alias("length"),
        "rank",
    )
    return contiguous_df.unionByName(reranked_df.filter("rank != address"))


def _build_rank_pairs(
    offset: int, place_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive rank pairs, omitting those where both ranks equal their address."""
    for batch in rebatch_by_key(batches, "document"):
        runs = RankRuns(*columns_to_numpy(batch, *RankRuns._fields)).merged()
        boundaries = runs.edges()
        doc_starts = boundaries >> place_bits << place_bits
        split_points = np.sort(
            np.concatenate([boundaries, np.maximum(boundaries - offset, doc_starts)])
        )
        address = split_points[:-1]
        length = np.diff(split_points)
        left = runs.rank_at(address)
        right = runs.rank_at(address + offset)
        pairs = pa.record_batch(
            [address, left, right, length], ["address", *_PAIR_COLUMNS]
        )
        yield pairs.filter(
            (length > 0) & ((left != address) | (right != address + offset))
        )


def _rank_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank each pair by the minimum address at which it occurs.

    Runs share a pair only if they have the same ``gap`` and overlap in ``left``, so they are
    adjacent after sorting. No run is longer than the offset, and each group lies within one
    document.
    """
    for batch in rebatch_by_key(batches, "document", "gap"):
        left, gap, length, address = columns_to_numpy(
            batch, "left", "gap", "length", "address"
        )
        max_length, deltas = length.max(), np.diff(left)
        overlaps = (np.diff(gap) == 0) & (deltas >= 0) & (deltas < max_length)
        pair_ids = ranges(
            lengths_to_offsets(np.where(overlaps, deltas, max_length)), length
        )

        min_address = np.full(pair_ids.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_address, pair_ids, ranges(address, length))
        run_idx, run_offset, rank = (
            owners(length),
            ranges(np.zeros_like(length), length),
            min_address[pair_ids],
        )
        run_starts, count = find_runs(run_idx, rank - run_offset)
        key_columns = {
            name: values[run_idx[run_starts]]
            for name, values in zip(
                _PAIR_COLUMNS, columns_to_numpy(batch, *_PAIR_COLUMNS)
            )
        }
        yield pa.record_batch(
            key_columns
            | {
                "skipped": run_offset[run_starts],
                "count": count,
                "rank": rank[run_starts],
            }
        )
