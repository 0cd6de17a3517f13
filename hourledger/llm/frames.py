"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.workspace import scratch

# Parquet options for multi-megabyte rows. Spark reads up to a whole row group at a time.
LARGE_ROW_WRITE_OPTIONS = {"parquet.block.row.count.limit": "4", "compression": "zstd"}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 4 << 20


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the smallest ``order_col`` for each key.

    The key column is checked for duplicates first, to avoid shuffling full rows if there are none.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row_struct = F.struct("*")
    ranked_df = df.select(
        key,
        row_struct.alias("row"),
        F.struct(order_col, F.to_json(row_struct)).alias("rank"),
    )
    return (
        ranked_df.groupBy(key).agg(F.min_by("row", "rank").alias("row")).select("row.*")
    )


def join_results(
    df: DataFrame, results_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``results_df`` to ``df`` on ``key``, replacing existing columns with the same names."""
    result_cols = [name for name in results_df.columns if name != key]
    return df.drop(*result_cols).join(results_df, key, how)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Without this, the optimizer may inline ``value`` into a lambda and recompute it per element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def null_safe_key(column: Column) -> Column:
    """Return a non-null join key that sorts like ``column`` by code point, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), column.cast("string")), F.lit("1"))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    return int_div(dividend + (divisor - 1), divisor)


def scan_task_bytes(spark: SparkSession) -> int:
    """Return the session's maximum partition size for file scans, in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batches sent to Python workers at a few megabytes.

    Each batch is copied several times, off-heap and in the worker, and Spark's default limits let
    text batches grow to tens of megabytes. If the session's limit is already lower, it is kept.
    """
    original_value = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    needs_override = (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > _SMALL_BATCH_BYTES
    )
    if needs_override:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        if needs_override:
            spark.conf.set(_ARROW_BATCH_BYTES_CONF, original_value)


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like ``scratch``, but clean up each step's shuffle files as soon as it is materialized."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch(spark) as materialize:
            yield materialize
    finally:
        if original_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
