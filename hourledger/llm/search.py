"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are sharded by similarity. A query first probes its most promising shard, and then only the
shards whose upper bound reaches the kth score found there. Each task searches one shard for one
group of queries, so task size is independent of the size of either input. Within a shard, vectors
are ordered by similarity and split into blocks. The positive and negative parts of a dimension are
treated as two terms, and each block stores the maximum of every term. The amount of pruning
depends on the data, but never affects the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hourledger.llm.arrays import find_runs
from hourledger.llm.frames import deduplicate_by_key, ceil_div
from hourledger.llm.search_regions import (
    SCORE_UPPER_BOUND,
    OVERFLOW_SCORE,
    RegionIndex,
    to_int64,
    to_matrices,
)
from hourledger.operators.joins import lookup
from hourledger.session import get_shuffle_partitions
from hourledger.workspace import empty_table, materialize

_HIT_SCHEMA = "query_id long, vec_id long, score long"
_WAVE_GROWTH = 4


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each x in ``embedding`` to floor(scale * x).

    Null vectors, vectors with a null or non-finite component, and rows with a null id are dropped.
    Rows are deduplicated by id, and other columns are ignored. A component that overflows 64 bits
    fails the query, since the only alternatives are to drop it or return a wrong value.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        overflow_error = F.raise_error(
            f"a component times {scale} does not fit 64 bits"
        )
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            overflow_error
        )

    deduplicated = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    is_finite = F.forall("embedding", lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    return deduplicated.filter(is_finite).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", quantize_component).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    block_size: int = 32,
    shard_size: int = 16_384,
    group_size: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``. Ties are broken by the smaller id, and a query with
    fewer than ``k`` candidates returns all of them. Shorter vectors are zero-padded. If either
    input is empty, no rows are returned. Scores are exact at any magnitude, and the query fails
    only if a score in the result overflows 64 bits.

    The size parameters only affect performance: a shard is replicated once per group of queries
    that probes it, and a task holds one upper bound per query and block.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(queries.select("vec_id", "vector"), "queries")
    vectors = materialize(vectors.select("vec_id", "vector"), "vectors")
    if not (num_vectors := vectors.count()):
        return _rank_top_k(empty_table(vectors.sparkSession, _HIT_SCHEMA), k)
    region_index = RegionIndex.of(vectors, num_vectors, shard_size)

    def search_shard(query_group: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(query_group, shard, k, block_size, exclude_own_id)

    def find_hits(visits: DataFrame) -> DataFrame:
        query_groups, shards = _tiles(visits, region_index.vectors, group_size)
        return query_groups.cogroup(shards).applyInArrow(search_shard, _HIT_SCHEMA)

    min_score = F.lit(-OVERFLOW_SCORE)
    unbounded_queries = queries.withColumn("floor", min_score)
    initial_hits = materialize(
        _rank_top_k(find_hits(region_index.visits(unbounded_queries, first=True)), k),
        "first-hits",
    )
    kth_scores = (
        initial_hits.filter(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    bounded_queries = queries.join(kth_scores, "vec_id", "left").withColumn(
        "floor", F.coalesce("floor", min_score)
    )
    top_k = _rank_top_k(
        find_hits(region_index.visits(bounded_queries, first=False)).union(
            initial_hits.drop("rank")
        ),
        k,
    )

    valid_score = F.when(F.abs("score") < OVERFLOW_SCORE, F.col("score"))
    overflow_error = F.raise_error("a score does not fit 64 bits")
    return top_k.withColumn("score", valid_score.otherwise(overflow_error))


def _tiles(visits: DataFrame, vectors: DataFrame, group_size: int) -> list[GroupedData]:
    """Hash-partition each shard's queries into groups, and replicate the shard for each group."""
    query_counts = materialize(visits.groupBy("shard").count(), "visitors")
    num_groups = ceil_div(F.col("count"), group_size)
    visits_with_counts = lookup(
        visits, query_counts, "shard", "inner", row_id="vec_id", counted_in="count"
    )
    exploded_groups = F.explode(F.sequence(F.lit(0), num_groups - 1))
    sides = (
        visits_with_counts.withColumn(
            "group", F.pmod(F.xxhash64("shard", "vec_id"), num_groups)
        ),
        vectors.join(query_counts, "shard").withColumn("group", exploded_groups),
    )
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    tile_keys = ("group", "shard")
    return [
        side.drop("count").repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for side in sides
    ]


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class TopKAccumulator:
    """Running top ``k`` ``ids`` and ``scores`` per query, ignoring scores below its threshold."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self._vacant = thresholds[:, None] - 1
        self.ids = np.zeros((len(thresholds), k), np.int64)
        self.scores = self._vacant.repeat(k, axis=1)

    def would_admit(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[query_indices, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[query_indices, -1])
        )

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge ``scores``, which has one row per query and one column per id, into the top k."""
        can_improve = self.would_admit(query_indices, ids.min(), scores.max(axis=1))
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        if len(query_indices):
            ids = np.hstack(
                [self.ids[query_indices], np.broadcast_to(ids, scores.shape)]
            )
            scores = np.hstack([self.scores[query_indices], scores])
            top_indices = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
            self.ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)
            self.scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every filled slot."""
        is_filled = self.scores > self._vacant
        return np.nonzero(is_filled)[0], self.ids[is_filled], self.scores[is_filled]


class BlockIndex:
    """Block-max index for one shard: the ids, forward index and term maxima of each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        order = _order_by_similarity(vectors, np.argsort(ids), block_size)
        ids, vectors, starts = (
            ids[order],
            vectors[order],
            np.arange(0, len(ids), block_size),
        )
        self._ids = np.split(ids, starts[1:])
        self._forward = np.split(vectors, starts[1:])
        self._least_ids = np.minimum.reduceat(ids, starts)
        self._maxima = np.maximum.reduceat(np.hstack([vectors, -vectors]), starts)
        self.blocks_scored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded: np.ndarray | None = None,
        thresholds: np.ndarray | int = -OVERFLOW_SCORE,
    ) -> TopKAccumulator:
        """Return the top ``k`` vectors for each row of ``queries``, skipping its ``excluded`` id.

        Each query scans blocks in descending order of upper bound, in waves of increasing size,
        until a bound drops below its threshold or its kth score. Queries that reach a block in the
        same wave are scored in a single matrix multiplication.
        """
        weights = np.maximum(np.hstack([queries, -queries]), 0)
        upper_bounds = to_int64(weights @ self._maxima.T)
        block_order = np.argsort(-upper_bounds, axis=1)
        top_k = TopKAccumulator(np.full(len(queries), thresholds), k)
        active = np.arange(len(queries))
        start, end = 0, 1
        while len(active) and start < len(self._ids):
            wave = block_order[active, start:end]
            for block, query_indices in _group_queries_by_block(active, wave):
                block_bounds = upper_bounds[query_indices, block]
                query_indices = query_indices[
                    top_k.would_admit(
                        query_indices, self._least_ids[block], block_bounds
                    )
                ]
                self.blocks_scored += len(query_indices)
                scores = to_int64(queries[query_indices] @ self._forward[block].T)
                if excluded is not None:
                    scores[excluded[query_indices, None] == self._ids[block]] = (
                        -SCORE_UPPER_BOUND
                    )
                top_k.offer(query_indices, self._ids[block], scores)
            active = active[
                upper_bounds[active, wave[:, -1]] >= top_k.scores[active, -1]
            ]
            start, end = end, end * _WAVE_GROWTH
        return top_k


def _group_queries_by_block(
    query_indices: np.ndarray, wave: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Invert ``wave``, which has one row of blocks per query, into (block, query indices) pairs."""
    order = np.argsort(wave, axis=None)
    blocks = wave.ravel()[order]
    starts, _ = find_runs(blocks)
    return zip(
        blocks[starts], np.split(query_indices[order // wave.shape[1]], starts[1:])
    )


def _search_tile(
    query_group: pa.Table,
    shard: pa.Table,
    k: int,
    block_size: int,
    exclude_own_id: bool,
) -> pa.Table:
    columns = [np.zeros(0, np.int64)] * 3
    if len(query_group) and len(shard):
        query_matrix, shard_matrix = to_matrices(
            query_group["vector"].combine_chunks(), shard["vector"].combine_chunks()
        )
        index = BlockIndex(shard["vec_id"].to_numpy(), shard_matrix, block_size)
        query_ids = query_group["vec_id"].to_numpy()
        thresholds = query_group["floor"].to_numpy()
        top_k = index.search(
            query_matrix, k, query_ids if exclude_own_id else None, thresholds
        )
        query_indices, ids, scores = top_k.hits()
        columns = [query_ids[query_indices], ids, scores]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _order_by_similarity(
    vectors: np.ndarray, row_indices: np.ndarray, block_size: int
) -> np.ndarray:
    """Recursively bisect the rows on their highest-variance dimension to tighten block maxima."""
    if len(row_indices) <= block_size:
        return row_indices
    subset = vectors[row_indices].astype(np.float64, copy=False)
    row_indices = row_indices[
        np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")
    ]
    midpoint = math.ceil(len(row_indices) / block_size / 2) * block_size
    halves = row_indices[:midpoint], row_indices[midpoint:]
    return np.concatenate(
        [_order_by_similarity(vectors, half, block_size) for half in halves]
    )
