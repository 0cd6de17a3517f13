"""Salting for buckets skewed by a single hot passage, which no bucketing scheme can prevent.

A very frequent passage emits the same record from every slice of the corpus. Its bucket is salted
into stripes, and each stripe deduplicates its records before the stripes are merged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourledger.operators.joins import lookup
from hourledger.workspace import materialize


class SkewedBuckets(NamedTuple):
    """The ``buckets`` that exceed the size limit, each with its salt count in ``stripes``."""

    buckets: DataFrame

    @classmethod
    def among(
        cls, df: DataFrame, column: str, max_bytes: float
    ) -> SkewedBuckets | None:
        num_stripes = F.ceil(F.sum(F.octet_length(column)) / max_bytes).alias("stripes")
        buckets = materialize(
            df.groupBy("bucket").agg(num_stripes).filter("stripes > 1"), "overloaded"
        )
        return None if buckets.isEmpty() else cls(buckets)

    def striped(self, df: DataFrame) -> DataFrame:
        """Return the rows in skewed buckets, with a ``stripe`` salt column added."""
        stripe = F.pmod(F.col("lot"), F.col("stripes")).alias("stripe")
        return self._joined(df, "inner").select(*df.columns, stripe)

    def in_every_stripe(self, df: DataFrame) -> DataFrame:
        stripe = F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)).alias("stripe")
        return self._joined(df, "inner").select(*df.columns, stripe)

    def others(self, df: DataFrame) -> DataFrame:
        return self._joined(df, "left_anti").select(*df.columns)

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        hashed_df = df.withColumn("lot", F.xxhash64(*df.columns))
        return lookup(
            hashed_df, self.buckets, "bucket", how, row_id="lot", counted_in="stripes"
        )
