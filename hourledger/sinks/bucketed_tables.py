"""A destination backed by bucketed catalog tables, which a sync never has to shuffle.

The buckets hold only the record that matching selects for each key. Bucketed keys are therefore
unique, so duplicate or null keys cause no skew. The remaining records are unmatchable: hidden,
missing a key or shadowed by a duplicate. Syncs never modify them, so they are written once to a
separate path. A run shuffles its source rows to match the bucketing, then merges each bucket into
its next version in a single task.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import CLIENTS, CREATE, ENTITIES, KEEP, UPDATE, Entity
from hourledger.operators.joins import lookup_preserving_partitioning
from hourledger.operators.matching import SCAN_ORDER, client_links, key_index
from hourledger.operators.mutations import MutationPlan
from hourledger.session import run_concurrently, get_shuffle_partitions
from hourledger.sinks.destination import Destination
from hourledger.sinks.record_tables import build_new_records
from hourledger.sinks.versions import SUCCESS_MARKER_OPTIONS, VersionedTable
from hourledger.sources.schemas import SCHEMAS
from hourledger.sources.tables import Tables
from hourledger.workspace import (
    list_child_names,
    exists,
    publish_atomically,
    qualify_path,
)

_BUCKETS_PREFIX = "buckets-"


class BucketedTables(Destination):
    """Bucketed client and project tables in ``folder``, initialized by ``create``.

    Each write creates a new version and a new external table. A later session finds the latest
    version in the folder and registers it again if it is missing from the catalog.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = qualify_path(spark, folder)

    @classmethod
    def create(
        cls, snapshot: Tables, folder: str, buckets: int | None = None
    ) -> BucketedTables:
        """Create any tables missing from ``folder`` by bucketing a snapshot in a one-time shuffle.

        Each table is published atomically, so this is safe to retry after a crash. Each bucket is
        processed by a single task, so size ``buckets`` for the tables' expected growth.
        """
        tables, buckets = cls(
            snapshot.spark, folder
        ), buckets or get_shuffle_partitions(snapshot.spark)
        staging = cls(snapshot.spark, f"{folder}/staged/{uuid.uuid4().hex}")

        def create_if_missing(entity: Entity) -> None:
            if not exists(tables.spark, target := f"{folder}/{entity.table}"):
                staging._load(snapshot.records(entity), entity, buckets)
                publish_atomically(
                    tables.spark, f"{staging.folder}/{entity.table}", target
                )

        run_concurrently(
            snapshot.spark, *(partial(create_if_missing, entity) for entity in ENTITIES)
        )
        return tables

    def read(self, entity: Entity) -> DataFrame:
        """Return all records, with the ``action`` that the last write applied to each."""
        unmatchable = self.spark.read.schema(SCHEMAS[entity.table]).parquet(
            self._idle_path(entity)
        )
        return self.candidates(entity).unionByName(
            unmatchable.withColumn("action", F.lit(KEEP))
        )

    def candidates(self, entity: Entity) -> DataFrame:
        return self.spark.table(self.table_name(entity))

    def with_links(self, project_rows: DataFrame) -> DataFrame:
        links = client_links(self.candidates(CLIENTS))
        return lookup_preserving_partitioning(
            project_rows, links, "client_id", row_id="source_id"
        )

    def write(self, mutations: MutationPlan) -> None:
        """Apply a mutation plan idempotently."""
        if mutations.calls():
            entity = mutations.entity
            previous_table = self.table_name(entity)
            self._store(self._merged(mutations), entity, self._buckets(entity))
            # Dropping an external table keeps its files, so existing readers are unaffected.
            self.spark.sql(f"DROP TABLE {previous_table}")

    def table_name(self, entity: Entity) -> str:
        """Register the entity's table of matchable records if needed, and return its name.

        The name is valid until the next write.
        """
        buckets = self._buckets(entity)
        (path,) = self._versions(entity, buckets).current()
        name = _catalog_table_name(entity, path)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({SCHEMAS[entity.table].toDDL()}, action STRING) "
            f"USING parquet CLUSTERED BY ({entity.key}) SORTED BY ({entity.key}) "
            f"INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return name

    def _load(self, records: DataFrame, entity: Entity, buckets: int) -> None:
        other_columns = [
            name for name in records.columns if name not in (entity.key, *SCAN_ORDER)
        ]
        matchable = key_index(records, entity, *other_columns).repartition(
            buckets, entity.key
        )
        self._store(
            matchable.select(*records.columns, F.lit(KEEP).alias("action")),
            entity,
            buckets,
        )
        unmatchable = records.join(self.candidates(entity), "record_id", "left_anti")
        unmatchable.write.parquet(self._idle_path(entity))
        self.spark.sql(f"DROP TABLE {self.table_name(entity)}")

    def _merged(self, mutations: MutationPlan) -> DataFrame:
        entity = mutations.entity
        columns = mutations.entity.value_columns
        existing = self.candidates(entity)
        creates = build_new_records(
            mutations.rows(CREATE), self.read(entity), entity, columns
        )
        updates = mutations.rows(UPDATE).select(
            entity.key, "record_id", *columns, "action"
        )
        incoming = creates.unionByName(updates, allowMissingColumns=True)
        new_row = F.col("new")

        is_created = F.col("record_id").isNull()
        is_updated = (new_row["action"] == UPDATE) & (
            new_row["record_id"] == F.col("record_id")
        )

        def merge_column(name: str) -> Column:
            is_written = (
                is_created | is_updated if name in updates.columns else is_created
            )
            return F.when(is_written, new_row[name]).otherwise(F.col(name))

        return (
            existing.withColumn("action", F.lit(KEEP))
            .join(
                incoming.select(entity.key, F.struct("*").alias("new")),
                entity.key,
                "full",
            )
            .withColumns({name: merge_column(name) for name in incoming.columns})
            .select(*existing.columns)
        )

    def _store(self, records: DataFrame, entity: Entity, buckets: int) -> None:
        versions = self._versions(entity, buckets)
        path = versions.new_path(versions.next_number(), whole=True)
        writer = records.write.bucketBy(buckets, entity.key).sortBy(entity.key)
        writer.saveAsTable(
            _catalog_table_name(entity, path),
            "parquet",
            path=path,
            **SUCCESS_MARKER_OPTIONS,
        )

    def _buckets(self, entity: Entity) -> int:
        for name in list_child_names(self.spark, f"{self.folder}/{entity.table}"):
            if name.startswith(_BUCKETS_PREFIX):
                return int(name.removeprefix(_BUCKETS_PREFIX))
        raise FileNotFoundError(f"{self.folder} holds no bucketed {entity.name}")

    def _versions(self, entity: Entity, buckets: int) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{entity.table}/{_BUCKETS_PREFIX}{buckets}"
        )

    def _idle_path(self, entity: Entity) -> str:
        return f"{self.folder}/{entity.table}/idle"


def _catalog_table_name(entity: Entity, path: str) -> str:
    return f"{entity.table}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
