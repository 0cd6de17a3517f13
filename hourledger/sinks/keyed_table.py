"""A merge-on-read table with incremental upserts whose cost scales with the size of the change."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourledger.operators.latest import latest
from hourledger.sinks.versions import VersionedTable
from hourledger.workspace import cached, list_child_names, materialize

_STEP_COLUMN = "_step"
_BUCKETS = "buckets"
_BUCKET_COLUMN = "bucket"
_MAX_BUCKET_BITS = 16


class KeyedTable:
    """A table upserted in numbered steps. Reads return the latest row for each key.

    ``initial`` provides the starting rows and the schema. Each step writes only a delta, except
    that every ``compact_every``-th step also compacts all earlier steps. A step must be computed
    from ``read(before=step)``, so that a retry replaces the previous attempt and streams get
    exactly-once results. A running job deletes its compacted steps at the next compaction, so a
    read stays valid for at least ``compact_every`` more steps.

    ``found_by`` lists the lookup columns, which an upsert must never change. If it is set, the
    steps and a copy of ``initial`` (written when the folder is new) are hash-partitioned by those
    columns, so a lookup scans only the buckets for the requested values.
    """

    def __init__(
        self,
        folder: str,
        key: Sequence[str],
        initial: DataFrame,
        found_by: Sequence[str] = (),
        compact_every: int = 32,
    ):
        self.key = list(key)
        self.columns = initial.columns
        self._spark = initial.sparkSession
        self._found_by = list(found_by)
        self._initial = self._stamped(initial, -1)
        self._versions = VersionedTable(self._spark, f"{folder}/steps", tidy=True)
        self._compact_every = compact_every
        if found_by:
            initial_table = VersionedTable(self._spark, f"{folder}/initial")
            self._initial_copy = initial_table.current() or [
                self._write(initial_table, self._initial, 0, True)
            ]

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the table's state prior to step ``before``, or its latest state by default.

        ``among`` filters the rows before deduplication. It holds distinct values of the
        ``found_by`` columns, in the same order, or of the key if ``found_by`` is not set.
        """
        step_paths = self._versions.current(before)
        if not self._found_by:
            rows = reduce(DataFrame.union, map(self._scan, step_paths), self._initial)
            rows = rows if among is None else rows.join(among, self.key, "left_semi")
        elif among is None:
            rows = reduce(
                DataFrame.union, map(self._scan, [*self._initial_copy, *step_paths])
            )
        else:
            rows = self._among([*self._initial_copy, *step_paths], among)
        return (latest(rows, self.key, [_STEP_COLUMN]) if step_paths else rows).select(
            *self.columns
        )

    def upsert(self, rows: DataFrame, step: int) -> DataFrame:
        """Write ``rows`` as step ``step`` and return them from storage. Keys must be unique."""
        versioned_rows = self._stamped(rows, step)
        should_compact = (step + 1) % self._compact_every == 0
        if should_compact and (previous_paths := self._versions.current(step)):
            all_rows = reduce(
                DataFrame.union, map(self._scan, previous_paths), versioned_rows
            )
            versioned_rows = latest(all_rows, self.key, [_STEP_COLUMN])
        written = self._scan(
            self._write(self._versions, versioned_rows, step, should_compact)
        )
        return written.filter(F.col(_STEP_COLUMN) == step).select(*self.columns)

    def _among(self, paths: list[str], lookup_keys: DataFrame) -> DataFrame:
        lookup_schema = self._initial.select(*self._found_by).schema.toNullable()
        # Materialize the keys so Spark knows their size and can broadcast them if they are small.
        lookup_keys = materialize(
            lookup_keys.toDF(*self._found_by).to(lookup_schema), "wanted-keys"
        )
        bucket_counts = {path: self._bucket_count(path) for path in paths}
        bucket_ids = [0]
        if (max_buckets := max(bucket_counts.values())) > 1:
            bucket_ids = [
                row[0]
                for row in lookup_keys.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        scans = [
            self._scan(path, {n % count for n in bucket_ids})
            for path, count in bucket_counts.items()
        ]
        # Both join sides come directly from scans, so AQE handles skewed keys automatically.
        return reduce(DataFrame.union, scans).join(
            lookup_keys, self._found_by, "left_semi"
        )

    def _write(
        self, versions: VersionedTable, rows: DataFrame, version: int, is_full: bool
    ) -> str:
        if not self._found_by:
            return versions.write(rows, version, whole=is_full)
        with cached(rows):
            # Use a power of two near sqrt(rows) / 10, so bucket count and size grow at the same rate.
            buckets = 1 << min(
                max(rows.count().bit_length() // 2 - 3, 0), _MAX_BUCKET_BITS
            )
            bucketed = rows.withColumns(
                {_BUCKETS: F.lit(buckets), _BUCKET_COLUMN: self._bucket(buckets)}
            )
            rebalanced = bucketed.hint("rebalance", _BUCKET_COLUMN)
            return versions.write(
                rebalanced, version, _BUCKETS, _BUCKET_COLUMN, whole=is_full
            )

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._found_by), F.lit(buckets)).cast("int")

    def _bucket_count(self, path: str) -> int:
        partition_specs = (
            name.partition("=") for name in list_child_names(self._spark, path)
        )
        return next(
            (int(count) for name, _, count in partition_specs if name == _BUCKETS), 1
        )

    def _scan(self, path: str, bucket_ids: set[int] | None = None) -> DataFrame:
        schema = StructType([*self._initial.schema]).add(_BUCKET_COLUMN, "integer")
        rows = self._spark.read.schema(schema).parquet(path)
        if bucket_ids is not None:
            rows = rows.filter(
                f"{_BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
            )
        return rows.select(*self.columns, _STEP_COLUMN)

    def _stamped(self, rows: DataFrame, step: int) -> DataFrame:
        return rows.select(*self.columns, F.lit(step).cast("long").alias(_STEP_COLUMN))
