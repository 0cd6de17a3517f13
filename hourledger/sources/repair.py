"""Refresh a landed snapshot without a change feed by reloading only the id ranges that differ.

The source is scanned to compute digests, and only ranges whose digests differ from the snapshot's
are re-read and saved. This repeats until a comparison finds no differences, so the result is a
consistent state of the source even while a loader is writing to it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from itertools import count
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hourledger.errors import SourceChangedError
from hourledger.functions.money import finite_or_null
from hourledger.operators.digest_tree import (
    NODE_KEYS,
    DigestTree,
    compute_leaf_digests,
    range_no,
)
from hourledger.session import run_concurrently
from hourledger.sources.schemas import SYNCED_COLUMNS
from hourledger.sources.tables import SOURCE_SNAPSHOT, Tables
from hourledger.workspace import (
    empty_table,
    exists,
    literal_table,
    new_scratch_path,
    publish_atomically,
    save,
)

RANGE_WIDTH = 4096

_MAX_INTERVALS = 32
_INT64_RANGE = range(-(2**63), 2**63)


class RepairResult(NamedTuple):
    """The repaired ``snapshot``, the reloaded ``ranges`` and a per-table ``report``."""

    snapshot: Tables
    ranges: DataFrame
    report: DataFrame


def repair_snapshot(
    snapshot: Tables,
    read_table: Callable[[str], DataFrame],
    folder: str,
    range_width: int = RANGE_WIDTH,
    attempts: int = 3,
) -> RepairResult:
    """Publish a copy of the source to a new ``folder``, reusing unchanged ranges from ``snapshot``.

    ``read_table`` returns the current state of a source table. Non-finite numbers are compared and
    stored as null. The three tables are published atomically, along with their digests for the next
    repair. If the source still differs after ``attempts`` reloads, this raises
    ``SourceChangedError`` and publishes nothing. The old snapshot is never modified.
    """
    spark = snapshot.spark
    digests_dir = f"digests-{range_width}"

    def build_tree(leaves: DataFrame) -> DigestTree:
        return DigestTree.store(leaves, new_scratch_path(spark, "digests"))

    tables = _read_synced_tables(snapshot.read)
    if exists(
        spark, digests_path := f"{snapshot.folder}/{SOURCE_SNAPSHOT}/{digests_dir}"
    ):
        snapshot_tree = DigestTree.read(spark, digests_path)
    else:
        snapshot_tree = build_tree(compute_leaf_digests(tables, range_width))

    reloaded_ranges = empty_table(spark, snapshot_tree.leaves.select(*NODE_KEYS).schema)
    for attempt in count(1):
        source, staging = _read_synced_tables(read_table), Tables(
            spark, f"{folder}/repair/attempt-{attempt}"
        )
        source_tree = DigestTree.store(
            compute_leaf_digests(source, range_width), f"{staging.folder}/{digests_dir}"
        )
        mismatches = snapshot_tree.differences(source_tree)
        if mismatches.isEmpty():
            break
        if attempt > attempts:
            raise SourceChangedError(
                f"the source changed during all {attempts} attempts; see {folder}"
            )

        ranges = {
            name: _MismatchedRanges(mismatches, name, range_width) for name in tables
        }
        patches = _reload_ranges(source, ranges, staging)
        tables = {
            name: ranges[name].outside(tables[name]).union(patches[name])
            for name in tables
        }
        unchanged_leaves = snapshot_tree.leaves.join(mismatches, NODE_KEYS, "left_anti")
        snapshot_tree = build_tree(
            unchanged_leaves.union(compute_leaf_digests(patches, range_width))
        )
        reloaded_ranges = reloaded_ranges.union(mismatches).distinct()

    run_concurrently(
        spark, *(partial(save, df, staging.path(name)) for name, df in tables.items())
    )
    report = save(
        _build_repair_report(source_tree.leaves, reloaded_ranges),
        f"{folder}/repair/report",
    )
    reloaded_ranges = save(
        reloaded_ranges.toDF("source_table", "range_no"), f"{folder}/repair/ranges"
    )
    publish_atomically(spark, staging.folder, f"{folder}/{SOURCE_SNAPSHOT}")
    return RepairResult(Tables(spark, folder), reloaded_ranges, report)


class _MismatchedRanges:
    """The id ranges in which one table differs between the snapshot and the source."""

    def __init__(self, mismatches: DataFrame, table: str, width: int):
        self._nodes = mismatches.filter(F.col("source_table") == table).select("node")
        self._width = width

    def outside(self, df: DataFrame) -> DataFrame:
        return df.join(
            self._nodes, range_no(df, self._width) == F.col("node"), "left_anti"
        )

    def inside(self, df: DataFrame) -> DataFrame:
        if isinstance(df.schema["id"].dataType, IntegralType):
            df = df.filter(self._intervals())
        return df.join(
            self._nodes, range_no(df, self._width) == F.col("node"), "left_semi"
        )

    def _intervals(self) -> Column:
        """Build a filter of a few id intervals covering the ranges. Unlike a join, it is pushed down."""
        bounds = F.min("node"), F.max("node")
        min_node, max_node = self._nodes.agg(*bounds).first()
        if min_node is None:
            return F.lit(False)
        shift = ((max_node - min_node) // _MAX_INTERVALS).bit_length()
        buckets = (
            self._nodes.groupBy(F.shiftright("node", shift)).agg(*bounds).collect()
        )
        intervals = [
            F.col("id").between(
                max(first * self._width, _INT64_RANGE[0]),
                min((last + 1) * self._width - 1, _INT64_RANGE[-1]),
            )
            for _, first, last in sorted(buckets)
        ]
        return reduce(or_, intervals)


def _read_synced_tables(read_table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    tables = {
        name: read_table(name).select(*columns)
        for name, columns in SYNCED_COLUMNS.items()
    }
    return {
        name: df.withColumns(
            {c: finite_or_null(c) for c, dtype in df.dtypes if dtype == "double"}
        )
        for name, df in tables.items()
    }


def _reload_ranges(
    source: dict[str, DataFrame], ranges: dict[str, _MismatchedRanges], target: Tables
) -> dict[str, DataFrame]:
    def save_patch(name: str) -> DataFrame:
        return save(ranges[name].inside(source[name]), target.path(name))

    return dict(
        zip(
            source,
            run_concurrently(
                target.spark, *(partial(save_patch, name) for name in source)
            ),
        )
    )


def _build_repair_report(leaves: DataFrame, reloaded_ranges: DataFrame) -> DataFrame:
    table_names = literal_table(
        leaves.sparkSession, "source_table string", list(zip(SYNCED_COLUMNS))
    )
    ranges = leaves.join(
        reloaded_ranges.withColumn("differed", F.lit(True)), NODE_KEYS, "full"
    )
    counts = ranges.groupBy("source_table").agg(
        F.count("*").alias("ranges_compared"),
        F.count("differed").alias("ranges_differing"),
        F.sum(F.when(F.col("differed"), F.col("rows"))).alias("rows_landed"),
    )
    return table_names.join(counts, "source_table", "left").fillna(0)
