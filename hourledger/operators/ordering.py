"""Row numbering and window functions for groups too large for a single task.

A standard window shuffles an entire group to one task. Here rows are range-partitioned into evenly
sized, sorted slices and materialized, because Spark resamples the range bounds on every
evaluation. Each slice is processed independently, then adjusted using one summary row from each
of the other slices.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourledger.workspace import materialize

_SLICE = "_slice"
_SEQUENCE = "_sequence"


def sort_into_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort rows into materialized slices for ``apply_split_window``. ``order_by`` must have no ties."""
    slice_columns = {
        _SLICE: F.spark_partition_id(),
        _SEQUENCE: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(slice_columns), "ordered")


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, a consecutive, 1-based global row number ordered by ``order_by``."""
    numbered_df, _ = with_list_positions(
        df.withColumn("_list", F.lit("all")), "_list", order_by
    )
    return numbered_df.drop("_list")


def with_list_positions(
    df: DataFrame, group_column: str, order_by: Sequence[Column | str]
) -> tuple[DataFrame, Counter[str]]:
    """Add a 1-based ``position`` per low-cardinality ``group_column`` and also return the group sizes."""
    sorted_df = sort_into_slices(df, group_column, *order_by)
    # Collects one row per slice, plus one for each group boundary inside a slice.
    slice_stats = (
        sorted_df.groupBy(_SLICE, group_column)
        .agg(F.min(_SEQUENCE), F.count("*"))
        .collect()
    )
    num_slices = 1 + max((row[_SLICE] for row in slice_stats), default=0)
    group_sizes: Counter[str] = Counter()
    offsets = {
        group: [0] * num_slices for group in {row[group_column] for row in slice_stats}
    }
    for slice_no, group, first_sequence, count in sorted(slice_stats):
        offsets[group][slice_no] = group_sizes[group] + 1 - first_sequence
        group_sizes[group] += count
    offset_map = F.from_json(F.lit(json.dumps(offsets)), "map<string, array<bigint>>")
    position = F.col(_SEQUENCE) + offset_map[F.col(group_column)][F.col(_SLICE)]
    return (
        sorted_df.withColumn("position", position).drop(_SLICE, _SEQUENCE),
        group_sizes,
    )


@dataclass(frozen=True)
class SplitWindowFunction:
    """A window function that can be evaluated independently on each slice of a group.

    ``summary`` aggregates a slice to one value. ``window`` is applied to the rows within a slice
    and again to the group's slice summaries. ``combine`` merges the two results.
    """

    value: Column
    summary: Column
    window: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> SplitWindowFunction:
    """Return the running sum of ``value`` over the group's preceding rows, or 0 for its first row."""
    return SplitWindowFunction(
        value,
        F.sum(value),
        lambda column, window: F.sum(column).over(_preceding_rows(window)),
        lambda slice_sum, carry_sum: F.zeroifnull(slice_sum) + F.zeroifnull(carry_sum),
    )


def last_before(value: Column) -> SplitWindowFunction:
    """Return the last non-null ``value`` among the group's preceding rows."""
    return SplitWindowFunction(
        value,
        F.max_by(value, F.when(value.isNotNull(), F.col(_SEQUENCE))),
        lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        F.coalesce,
    )


def first_after(value: Column) -> SplitWindowFunction:
    """Return ``value`` from the group's next row, like ``lead``. ``value`` must not be null."""
    return SplitWindowFunction(
        value,
        F.min_by(value, _SEQUENCE),
        lambda column, window: F.lead(column).over(window),
        F.coalesce,
    )


def apply_split_window(
    sorted_df: DataFrame, group_column: str, **functions: SplitWindowFunction
) -> DataFrame:
    """Add one column per window function, with no task holding more than one slice of a group.

    ``sorted_df`` must come from ``sort_into_slices`` with the non-null ``group_column`` as its
    first sort key. It may be filtered after sorting.
    """
    within_slice = Window.partitionBy(group_column, _SLICE).orderBy(_SEQUENCE)
    across_slices = Window.partitionBy(group_column).orderBy(_SLICE)
    carry_functions = {
        f"_carried_{name}": function for name, function in functions.items()
    }
    carry_df = (
        sorted_df.groupBy(group_column, _SLICE)
        .agg(
            *(
                function.summary.alias(carry_column)
                for carry_column, function in carry_functions.items()
            )
        )
        .withColumns(
            {
                carry_column: function.window(F.col(carry_column), across_slices)
                for carry_column, function in carry_functions.items()
            }
        )
        .dropna(how="all", subset=list(carry_functions))
    )
    result_columns = {
        name: function.combine(
            function.window(function.value, within_slice), F.col(carry_column)
        )
        for name, (carry_column, function) in zip(functions, carry_functions.items())
    }
    return (
        sorted_df.join(carry_df, [group_column, _SLICE], "left")
        .withColumns(result_columns)
        .drop(*carry_functions)
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
