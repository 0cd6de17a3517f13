"""Executor-side functions for near-duplicate detection: signatures and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hourledger.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    columns_to_numpy,
    find_runs,
    sliced,
    rebatch_by_key,
)
from hourledger.llm.probminhash import (
    WeightedSet,
    probability_jaccard,
    compute_signatures,
    similarity_bounds,
)
from hourledger.llm.words import hash_words, build_shingles

Batches = Iterator[pa.RecordBatch]

TILE_COLUMNS = ["bucket", "low_block", "high_block"]

_SKETCH_MARGIN_SIGMAS = 5
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 3 in a
    million. The last two settings only affect performance: ``block_size`` is the number of short
    documents per block, and ``crowded_blocks`` is the number of blocks of dissimilar documents a
    bucket may hold before it is rebucketed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5
    block_size: int = 256
    crowded_blocks: int = 16

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> int:
        """Minimum matching registers; pairs with fewer are too far below the threshold to verify."""
        mean = self.registers * self.threshold
        return math.floor(
            mean - _SKETCH_MARGIN_SIGMAS * math.sqrt(mean * (1 - self.threshold))
        )

    def is_reached_by(self, value: np.ndarray | float) -> np.ndarray | bool:
        return value >= self.threshold - _ROUNDING_TOLERANCE


def sign(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Replace ``text`` with LSH ``buckets`` (one per band) and a ``sketch`` (one byte per register)."""

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    for batch in sliced(batches, "text"):
        registers = _compute_registers(batch["text"], similarity)
        buckets = registers.reshape(len(batch), similarity.bands, -1).sum(axis=2)
        result = batch.drop_columns(["text"])
        result = result.append_column(
            "buckets", to_list_array(buckets.astype(np.int64))
        )
        yield result.append_column("sketch", to_list_array(registers.astype(np.int8)))


def list_registers(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Explode to one row per register, replacing ``text`` with a leading ``bucket`` column."""
    for batch in sliced(batches, "text"):
        values = pa.array(
            _compute_registers(batch["text"], similarity).astype(np.int64).ravel()
        )
        exploded = batch.drop_columns(["text"]).take(
            np.arange(len(values)) // similarity.registers
        )
        yield exploded.add_column(0, "bucket", values)


def verify_pairs(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield the pairs ``(a, b)`` whose ``a_text`` and ``b_text`` meet the similarity threshold."""
    for batch in sliced(batches, "a_text", "b_text"):
        sets = [
            _build_weighted_sets(batch[name], similarity)
            for name in ("a_text", "b_text")
        ]
        scores = np.fromiter(map(probability_jaccard, *sets), float)
        yield batch.select(["a", "b"]).filter(similarity.is_reached_by(scores))


def screen_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield the rows that have a candidate in their tile, and so need their text for verification."""
    for table in rebatch_by_key(batches, *TILE_COLUMNS):
        candidates_per_row = np.bincount(_candidates(table, similarity).ravel())
        yield from table.take(np.flatnonzero(candidates_per_row)).to_batches()


def link_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield edges ``(a, b)`` that form a spanning forest of the similar classes in the tiles."""
    for table in rebatch_by_key(batches, *TILE_COLUMNS):
        doc_id, class_id = columns_to_numpy(table, "doc_id", "class_id")
        _, first_rows, set_index = np.unique(
            doc_id, return_index=True, return_inverse=True
        )
        sets = _build_weighted_sets(
            table["text"].take(first_rows).combine_chunks(), similarity
        )
        left, right = _candidates(table, similarity)
        order = np.argsort(left, kind="stable")
        starts, _ = find_runs(left[order])

        labels, edges = class_id.copy(), []
        for row, partners in zip(
            left[order[starts]], np.split(right[order], starts[1:])
        ):
            partners = partners[labels[partners] != labels[row]]
            row_set = sets[set_index[row]]
            partner_sets = [sets[idx] for idx in set_index[partners]]
            for i in np.flatnonzero(
                similarity.is_reached_by(similarity_bounds(row_set, partner_sets))
            ):
                a, b = sorted(labels[[row, partners[i]]])
                if a != b and similarity.is_reached_by(
                    probability_jaccard(row_set, partner_sets[i])
                ):
                    labels[labels == b] = a
                    edges.append((a, b))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
        )


def _compute_registers(texts: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    """Compute signatures, salting each register by position so only corresponding registers match."""
    shingles = build_shingles(hash_words(texts), similarity.shingle_words)
    salts = np.arange(similarity.registers, dtype=np.uint64) * GOLDEN_GAMMA
    return mix64(
        mix64(compute_signatures(shingles, len(texts), similarity.registers)) + salts
    )


def _build_weighted_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> list[WeightedSet]:
    sets = []
    for batch in sliced([pa.record_batch({"text": texts})], "text"):
        shingles = build_shingles(hash_words(batch["text"]), similarity.shingle_words)
        boundaries = find_runs(shingles.text)[0][1:]
        sets += map(
            WeightedSet,
            np.split(shingles.hashes, boundaries),
            np.split(shingles.counts, boundaries),
        )
    return sets


def _candidates(table: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return a 2 x N array of row index pairs that share a tile and have similar sketches.

    Each row is compared with the rows at offsets 1, 2, ..., vectorized across all tiles. A pair
    that shares several bands is emitted only for the bucket of the first.
    """
    bucket, low, high, block, class_id = columns_to_numpy(
        table, *TILE_COLUMNS, "block", "class_id"
    )
    sketch, bands = (
        table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        for name in ("sketch", "buckets")
    )
    is_current_bucket = bands == bucket[:, None]
    is_earlier_band = (
        np.arange(similarity.bands) < is_current_bucket.argmax(axis=1)[:, None]
    )
    starts, sizes = find_runs(bucket, low, high)
    tile_end = np.repeat(starts + sizes, sizes)

    pairs = [np.zeros((2, 0), np.int64)]
    active = np.arange(len(table))
    for offset in range(1, sizes.max()):
        active = active[active + offset < tile_end[active]]
        a, b = active, active + offset
        a = a[
            (class_id[a] != class_id[b])
            & ((block[a] != block[b]) | (low[a] == high[a]))
        ]
        match_counts = (sketch[a] == sketch[a + offset]).sum(axis=1, dtype=np.int32)
        a = a[match_counts >= similarity.least_agreement]
        a = a[~((bands[a] == bands[a + offset]) & is_earlier_band[a]).any(axis=1)]
        pairs.append(np.stack([a, a + offset]))
    return np.concatenate(pairs, axis=1)
