"""Deduplicate to one row per key, using aggregation so hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_FIXED_WIDTH_TYPES = NumericType, BooleanType, DateType, TimestampType, TimestampNTZType
_MIN_LONG = -(2**63)


def latest(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the row with the maximum ``by`` per key, plus any ``totals`` aggregated per key."""
    return _select_row_per_key(F.max_by, rows, keys, by, totals)


def earliest(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the row with the minimum ``by`` per key, plus any ``totals`` aggregated per key."""
    return _select_row_per_key(F.min_by, rows, keys, by, totals)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    total_aggs = [total.alias(name) for name, total in totals.items()]
    if value_columns and _supports_hash_aggregate(rows.schema, value_columns, by):
        # Every aggregate sees the same rows in the same order, so ties resolve to the same row.
        sort_key = F.coalesce(F.col(by[0]).cast("long"), F.lit(_MIN_LONG))
        value_aggs = [
            agg_func(F.col(name), sort_key).alias(name) for name in value_columns
        ]
        return rows.groupBy(*keys).agg(*value_aggs, *total_aggs)
    selected_row = agg_func(F.struct(*value_columns), F.struct(*by)).alias("_chosen")
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *total_aggs)
        .select(*keys, "_chosen.*", *totals)
    )


def _supports_hash_aggregate(
    schema: StructType, value_columns: Sequence[str], by: Sequence[str]
) -> bool:
    """Return whether ``by`` is a single integer column and all value columns are fixed-width.

    Spark hash-aggregates fixed-width values in place, whereas a struct forces a sort aggregate
    that sorts the rows twice.
    """
    has_integer_sort_key = len(by) == 1 and isinstance(
        schema[by[0]].dataType, IntegralType
    )
    return has_integer_sort_key and all(
        isinstance(schema[name].dataType, _FIXED_WIDTH_TYPES) for name in value_columns
    )
