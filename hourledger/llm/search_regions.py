"""Similarity-based vector sharding, so queries can prune shards that cannot reach their top k.

Each vector is assigned to the *region* of its nearest centroid, and each region is split into
shards of bounded size. The centroids come from a bounded sample and do not affect the results,
because a region's bounds are computed over all its vectors. The number of regions is capped, so
their bounds are small enough to ship in the task closure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourledger.llm.arrays import lengths_to_offsets, owners, ranges
from hourledger.session import get_shuffle_partitions
from hourledger.workspace import materialize

SCORE_UPPER_BOUND = 2**63 - 1
# Overflowing scores are clamped to this magnitude, preserving their order relative to valid scores.
OVERFLOW_SCORE = SCORE_UPPER_BOUND - 1

_DOUBLE_EXACT_INT_LIMIT = 2**53
_MAX_REGIONS = 1024
_SAMPLE_PER_REGION = 16
_VECTOR_SCHEMA = "vec_id long, vector array<long>"


@dataclass(frozen=True)
class RegionIndex:
    """Materialized ``vectors`` with their ``shard`` assignment.

    ``corners`` holds the bounding boxes: the per-dimension maxima of every region, followed by the
    minima. Region ``i`` owns the shard ids in ``[first_shards[i], first_shards[i + 1])``.
    """

    vectors: DataFrame
    corners: pa.Array
    first_shards: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, num_vectors: int, shard_size: int) -> RegionIndex:
        """Build the index from materialized ``vectors``. ``num_vectors`` must be at least 1."""
        shard_size = min(
            shard_size,
            math.ceil(num_vectors / get_shuffle_partitions(vectors.sparkSession)),
        )
        num_regions = min(math.ceil(num_vectors / shard_size), _MAX_REGIONS)
        sample = vectors.orderBy(F.xxhash64("vec_id")).limit(
            num_regions * _SAMPLE_PER_REGION
        )
        assign_fn = partial(
            _assign_regions,
            _select_centroids(sample.toArrow()["vector"].combine_chunks(), num_regions),
        )
        assigned = materialize(
            vectors.mapInArrow(assign_fn, f"{_VECTOR_SCHEMA}, region int"), "regions"
        )

        boxes = {
            box.region: box[1:] for box in _compute_bounding_boxes(assigned).collect()
        }
        sizes, uppers, lowers = zip(
            *(boxes.get(region, (0, [], [])) for region in range(num_regions))
        )
        first_shards = lengths_to_offsets(-(-np.array(sizes) // shard_size))
        sharded = assigned.withColumn(
            "shard", _assign_shard(first_shards, F.col("region"))
        )
        corners = pa.array(uppers + lowers, pa.list_(pa.int64()))
        return cls(sharded.drop("region"), corners, first_shards)

    def visits(self, queries: DataFrame, *, first: bool) -> DataFrame:
        """Add ``shard`` to ``queries(vec_id, vector, floor)``, with one row per shard to probe.

        The ``first`` pass probes one shard of the most promising region. The second pass probes
        all remaining shards of the regions whose upper bound reaches the ``floor`` score.
        """
        score_fn = partial(_score_regions, self.corners, np.diff(self.first_shards) > 0)
        scored = queries.mapInArrow(
            score_fn, f"{_VECTOR_SCHEMA}, floor long, home int, open array<int>"
        )
        initial_shard = _assign_shard(self.first_shards, F.col("home"))
        if first:
            return scored.select(*queries.columns, initial_shard.alias("shard"))
        start, end = _shard_range(self.first_shards, F.col("region"))
        return (
            scored.withColumn("region", F.explode("open"))
            .withColumn("shard", F.explode(F.sequence(start, end - 1)))
            .filter(F.col("shard") != initial_shard)
            .select(*queries.columns, "shard")
        )


def to_matrices(*arrays: pa.Array) -> list[np.ndarray]:
    """Convert arrays of vectors to zero-padded matrices of equal width.

    Uses float64 if every inner product is exactly representable, and Python ints otherwise.
    """
    lengths = np.concatenate([array.value_lengths().to_numpy() for array in arrays])
    values = np.concatenate([array.flatten().to_numpy() for array in arrays])
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[owners(lengths), ranges(np.zeros_like(lengths), lengths)] = values
    product_bound = int(np.abs(values).max(initial=0)) ** 2 * matrix.shape[1]
    matrix = matrix.astype(
        np.float64 if product_bound < _DOUBLE_EXACT_INT_LIMIT else object
    )
    return np.split(matrix, np.cumsum([len(array) for array in arrays])[:-1])


def to_int64(products: np.ndarray) -> np.ndarray:
    if products.dtype == object:
        products = products.clip(-OVERFLOW_SCORE, OVERFLOW_SCORE)
    return products.astype(np.int64)


def _select_centroids(sample: pa.Array, num_centroids: int) -> pa.Array:
    """Sample centroids by squared distance from those already selected (k-means++ seeding)."""
    points = to_matrices(sample)[0].astype(np.float64)
    rng = np.random.default_rng(0)
    selected = [0]
    distances = np.full(len(points), np.inf)
    while len(selected) < num_centroids:
        distances = np.minimum(
            distances, np.square(points - points[selected[-1]]).sum(axis=1)
        )
        if not distances.any():
            break
        selected.append(rng.choice(len(points), p=distances / distances.sum()))
    return sample.take(selected)


def _assign_regions(
    seeds: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points, centroids = (
            matrix.astype(np.float64) for matrix in to_matrices(batch["vector"], seeds)
        )
        nearest = (2 * points @ centroids.T - np.square(centroids).sum(axis=1)).argmax(
            axis=1
        )
        yield batch.append_column("region", pa.array(nearest, pa.int32()))


def _compute_bounding_boxes(vectors: DataFrame) -> DataFrame:
    """Return the size and bounding box of each ``region``. Missing components count as 0."""
    exploded = F.posexplode(F.array_append("vector", 0)).alias("place", "value")
    aggregates = (
        F.count("*").alias("size"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
    )
    sorted_components = F.sort_array(
        F.collect_list(F.struct("place", "size", "high", "low"))
    )

    def zero_if_padded(component: Column) -> Column:
        return F.when(component["size"] < F.col("size"), 0)

    return (
        vectors.select("region", exploded)
        .groupBy("region", "place")
        .agg(*aggregates)
        .groupBy("region")
        .agg(F.max("size").alias("size"), sorted_components.alias("components"))
        .select(
            "region",
            "size",
            F.transform(
                "components", lambda c: F.greatest(c["high"], zero_if_padded(c))
            ).alias("upper"),
            F.transform(
                "components", lambda c: F.least(c["low"], zero_if_padded(c))
            ).alias("lower"),
        )
    )


def _score_regions(
    corners: pa.Array, is_used: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the ``home`` and ``open`` columns to each query.

    ``home`` is the region whose bounding-box midpoint scores highest. ``open`` lists the non-empty
    regions whose upper bound reaches the query's ``floor``.
    """
    for batch in batches:
        queries, corner_matrix = to_matrices(batch["vector"], corners)
        upper, lower = np.split(corner_matrix, 2)
        score_bounds = to_int64(
            np.maximum(queries, 0) @ upper.T + np.minimum(queries, 0) @ lower.T
        )
        is_candidate = is_used & (score_bounds >= batch["floor"].to_numpy()[:, None])
        region_ids = np.nonzero(is_candidate)[1].astype(np.int32)
        candidate_regions = pa.ListArray.from_arrays(
            lengths_to_offsets(is_candidate.sum(axis=1)), region_ids
        )
        midpoint_scores = np.where(
            is_used, (queries @ (upper + lower).T).astype(np.float64), -np.inf
        )
        scored = batch.append_column(
            "home", pa.array(midpoint_scores.argmax(axis=1), pa.int32())
        )
        yield scored.append_column("open", candidate_regions)


def _shard_range(first_shards: np.ndarray, region: Column) -> tuple[Column, Column]:
    starts = F.from_json(F.lit(str(first_shards.tolist())), "array<bigint>")
    return starts[region], starts[region + 1]


def _assign_shard(first_shards: np.ndarray, region: Column) -> Column:
    start, end = _shard_range(first_shards, region)
    return start + F.pmod(F.xxhash64("vec_id"), end - start)
