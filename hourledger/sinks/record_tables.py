"""Destination backed by two Spark tables, so it scales with the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hourledger.entities import CREATE, KEEP, UPDATE, Entity
from hourledger.functions.keys import new_record_id
from hourledger.operators.matching import filter_matchable_records
from hourledger.operators.mutations import MutationPlan
from hourledger.sinks.destination import Destination
from hourledger.sinks.versions import VersionedTable
from hourledger.sources.schemas import SCHEMAS
from hourledger.sources.tables import Tables
from hourledger.workspace import empty_table


class RecordTables(Destination):
    """The client and project tables, stored in ``folder`` with one version per write.

    Before its first write, a table is read from the read-only ``snapshot``, or is empty without one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, snapshot: Tables | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.snapshot = snapshot

    def read(self, entity: Entity) -> DataFrame:
        """Read the current table, with the last write's effect on each record in ``action``.

        Later writes do not affect the returned DataFrame.
        """
        schema = SCHEMAS[entity.table]
        if paths := self._versions(entity).current():
            schema_with_action = StructType(
                [*schema, StructField("action", StringType())]
            )
            return self.spark.read.schema(schema_with_action).parquet(*paths)
        initial_df = (
            self.snapshot.records(entity)
            if self.snapshot
            else empty_table(self.spark, schema)
        )
        return initial_df.withColumn("action", F.lit(KEEP))

    def was_written(self, entity: Entity) -> bool:
        return bool(self._versions(entity).current())

    def write(self, mutations: MutationPlan) -> None:
        """Apply the updates, then the creates. Applying a plan is idempotent."""
        if mutations.calls():
            self.store(
                apply_mutations(self.read(mutations.entity), mutations),
                mutations.entity,
            )

    def store(self, records: DataFrame, entity: Entity) -> None:
        """Write the table's next version. A partially written version is never read."""
        versions = self._versions(entity)
        versions.write(records, versions.next_number(), whole=True)

    def _versions(self, entity: Entity) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{entity.table}")


def apply_mutations(existing_df: DataFrame, mutations: MutationPlan) -> DataFrame:
    """Apply a mutation plan to ``existing_df``, recording each row's outcome in ``action``."""
    entity = mutations.entity
    records = existing_df.withColumn("action", F.lit(KEEP))
    if mutations.counts[UPDATE]:
        records = apply_updates(records, mutations.rows(UPDATE), entity.value_columns)
    if mutations.counts[CREATE]:
        existing_keys = (
            filter_matchable_records(existing_df, entity).select(entity.key).distinct()
        )
        pending_creates = mutations.rows(CREATE).join(
            existing_keys, entity.key, "left_anti"
        )
        new_records = build_new_records(
            pending_creates, existing_df, entity, entity.value_columns
        )
        records = records.unionByName(new_records, allowMissingColumns=True)
    return records


def apply_updates(
    records: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` in the records that match ``updates`` by id. Nulls overwrite too."""
    values = F.struct(*columns, F.lit(UPDATE).alias("action"))
    new_values = updates.select("record_id", values.alias("new"))
    updated_columns = {
        column: F.when(F.col("new").isNull(), F.col(column)).otherwise(
            F.col("new")[column]
        )
        for column in (*columns, "action")
    }
    return (
        records.join(new_values, "record_id", "left")
        .withColumns(updated_columns)
        .select(*records.columns)
    )


def build_new_records(
    creates: DataFrame, existing_df: DataFrame, entity: Entity, columns: Sequence[str]
) -> DataFrame:
    """Build visible records for ``creates``, placed after ``existing_df`` in ``position`` order."""
    return creates.withColumn(
        "scan_pos", scan_pos_after(existing_df, F.col("position"))
    ).select(
        new_record_id(entity.name, F.col(entity.key), F.col("scan_pos")).alias(
            "record_id"
        ),
        "scan_pos",
        F.lit(True).alias("in_view"),
        entity.key,
        *columns,
        F.lit(CREATE).alias("action"),
    )


def scan_pos_after(existing_df: DataFrame, position: Column) -> Column:
    """Return the highest ``scan_pos`` in ``existing_df`` (-1 if empty) plus ``position``."""
    return existing_df.agg(F.coalesce(F.max("scan_pos"), F.lit(-1))).scalar() + position
