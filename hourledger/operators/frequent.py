"""Heavy hitter detection using a mergeable, bounded-size sketch."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_SHARDS = 256
_COUNTERS_PER_HEAVY_HITTER = 16


def merge_shard() -> Column:
    """Return a grouping key for merging per-partition sketches in parallel before the final merge."""
    return (F.spark_partition_id() % _MERGE_SHARDS).alias("_shard")


def find_heavy_hitters(df: DataFrame, value: Column, share: float) -> DataFrame:
    """Find the non-null values whose estimated count exceeds ``share`` of all non-null values.

    Returns fewer than ``2 / share`` rows with ``value``, ``estimate`` and the exact ``total``.
    The estimation error is less than ``share * total / 4``, regardless of row order.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = F.lit(math.ceil(_COUNTERS_PER_HEAVY_HITTER / share))
    shard_sketches = (
        df.select(value.alias("value"))
        .dropna()
        .groupBy(merge_shard())
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged_sketch = shard_sketches.groupBy(F.lit(True).alias("_all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    estimates = merged_sketch.select(
        F.inline(top_items).alias("value", "estimate"), "total"
    )
    return estimates.filter(F.col("estimate") > F.col("total") * share)
