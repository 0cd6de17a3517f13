"""Streaming jobs that sync clients, project changes and entry changes to destination records."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hourledger.entities import (
    CLIENTS,
    CREATE,
    KEEP,
    PROJECT_DETAILS,
    PROJECTS,
    TOTALS,
    UPDATE,
    Entity,
)
from hourledger.functions.keys import id_to_key
from hourledger.operators.balances import finalize_balances
from hourledger.operators.financials import synced_projects, filter_known_clients
from hourledger.operators.latest import latest
from hourledger.operators.matching import (
    SCAN_ORDER,
    client_rows,
    filter_matchable_records,
    project_rows,
    with_action,
    with_client_links,
)
from hourledger.operators.mutations import MutationPlan
from hourledger.plans.extract import validate_source
from hourledger.plans.run import LENIENT_OPTIONS, sync
from hourledger.plans.table_sync import with_record_ref
from hourledger.sinks.keyed_table import KeyedTable
from hourledger.sinks.record_tables import RecordTables, build_new_records
from hourledger.sinks.versions import VersionedTable
from hourledger.sources.tables import Tables
from hourledger.streaming.job import (
    StreamJob,
    foreach_micro_batch,
    align_stream_id_types,
    replay,
)
from hourledger.streaming.totals import CHANGE_COLUMNS, CorrectedTotals
from hourledger.workspace import resolve_output_folder


def stream_client_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream source clients into the client table and return the result."""
    tables = Tables(spark, data_dir)
    job = ClientSync.over(tables, resolve_output_folder(spark, out_dir, "client-sync"))
    return replay(job, tables.clients).drop(*SCAN_ORDER, "last_change_id")


def stream_project_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the project table after streaming inserts, renames, and status and client changes."""
    tables = Tables(spark, data_dir)
    job = ProjectSync.over(
        tables, resolve_output_folder(spark, out_dir, "project-sync")
    )
    return replay(job, tables.project_changes).drop(*SCAN_ORDER, "in_view")


def stream_totals_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the project table after an initial sync and streaming updates from entry changes."""
    tables = Tables(spark, data_dir)
    job = TotalsSync.over(tables, resolve_output_folder(spark, out_dir, "totals-sync"))
    records = replay(job, tables.entry_changes.select(*CHANGE_COLUMNS))
    return records.select(
        "action", "ref", "project_id", "client_record_id", *TOTALS, "notes"
    )


class _RecordSync(StreamJob):
    """Upserts source rows into a table initialized from ``records``.

    Each micro-batch is matched against the result of earlier batches, so a redelivered row
    updates the record it originally created. ``action`` indicates whether a record was
    created, updated or left unchanged.
    """

    def __init__(self, folder: str, entity: Entity, records: DataFrame):
        super().__init__(folder)
        self.entity = entity
        initial_records = records.withColumns(
            {"action": F.lit(KEEP), "last_change_id": F.lit(None).cast("long")}
        )
        self.records = _create_record_table(
            f"{folder}/records", initial_records, entity
        )
        # Version n stores the maximum scan position before batch n.
        self._scan_ends = VersionedTable(
            records.sparkSession, f"{folder}/scan-ends", tidy=True
        )
        if not self._scan_ends.current():
            self._note_scan_end(records, 0)

    def upsert(self, source_df: DataFrame, batch_id: int) -> None:
        """Upsert rows with unique keys, skipping those with a stale ``last_change_id``."""
        entity = self.entity
        columns = self.records.columns
        candidates = self.records.read(
            before=batch_id, among=source_df.select(entity.key)
        )
        matches = latest(
            filter_matchable_records(candidates, entity), [entity.key], SCAN_ORDER
        ).select(entity.key, "record_id", F.struct(*columns).alias("stored"))
        is_stale = (
            F.col("last_change_id") <= F.col("stored.last_change_id")
        ).eqNullSafe(True)
        joined = with_action(source_df.join(matches, entity.key, "left"))
        plan = MutationPlan.plan(joined.filter(~is_stale), entity)

        write_columns = [*entity.value_columns, "last_change_id"]
        action = (
            F.when(F.col("stored.action") == CREATE, CREATE)
            .otherwise(UPDATE)
            .alias("action")
        )
        preserved_columns = [
            f"stored.{name}"
            for name in columns
            if name not in (*write_columns, "action")
        ]
        updated = plan.rows(UPDATE).select(*write_columns, *preserved_columns, action)
        max_scan_pos = source_df.sparkSession.read.parquet(
            *self._scan_ends.current(before=batch_id + 1)
        )
        created = build_new_records(
            plan.rows(CREATE), max_scan_pos, entity, write_columns
        )
        upserted = self.records.upsert(
            updated.unionByName(created, allowMissingColumns=True), batch_id
        )
        self._note_scan_end(
            upserted.select("scan_pos").union(max_scan_pos), batch_id + 1
        )

    def result(self) -> DataFrame:
        return with_record_ref(self.records.read(), self.entity)

    def _note_scan_end(self, records: DataFrame, batch_id: int) -> None:
        self._scan_ends.write(
            records.agg(F.max("scan_pos").alias("scan_pos")), batch_id, whole=True
        )


class ClientSync(_RecordSync):
    """Upserts a stream of source clients."""

    feeds = ("src_clients",)

    def __init__(self, folder: str, client_records: DataFrame):
        super().__init__(folder, CLIENTS, client_records)

    @classmethod
    def over(cls, tables: Tables, folder: str) -> Self:
        return cls(folder, tables.client_records)

    def writer(self, clients: DataFrame) -> DataStreamWriter:
        return foreach_micro_batch(client_rows(clients), self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = latest(batch_df, [CLIENTS.key], CLIENTS.value_columns)
        self.upsert(
            deduplicated.withColumn("last_change_id", F.lit(None).cast("long")),
            batch_id,
        )


class ProjectSync(_RecordSync):
    """Upserts a stream of project changes without modifying the stored totals.

    Ignores deletes, since records are never removed, and changes that reference an unknown client.
    """

    feeds = ("project_changes",)

    def __init__(
        self,
        folder: str,
        project_records: DataFrame,
        clients: DataFrame,
        client_records: DataFrame,
    ):
        super().__init__(folder, PROJECT_DETAILS, project_records)
        self._ids = clients.select(F.col("id").alias("client_id"))
        self.clients = KeyedTable(
            f"{folder}/clients", ["id"], clients.select("id"), ["id"]
        )
        self.client_records = _create_record_table(
            f"{folder}/client-records", client_records, CLIENTS
        )

    @classmethod
    def over(cls, tables: Tables, folder: str) -> Self:
        return cls(
            folder, tables.project_records, tables.clients, tables.client_records
        )

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        project_versions = changes.filter(~F.col("is_deleted")).select(
            "project_id",
            F.col("name").alias("project_name"),
            "is_active",
            "client_id",
            "created_at",
            F.col("change_id").alias("last_change_id"),
        )
        return foreach_micro_batch(
            align_stream_id_types(project_versions, self._ids, "client_id"), self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        client_ids = batch_df.select(F.col("client_id").alias("id")).distinct()
        clients = self.clients.read(among=client_ids)
        client_records = self.client_records.read(
            among=client_ids.select(id_to_key("id"))
        )
        valid_versions = filter_known_clients(
            batch_df.distinct(), clients, row_id="last_change_id"
        )
        latest_projects = project_rows(
            latest(valid_versions, ["project_id"], ["last_change_id"])
        )
        self.upsert(with_client_links(latest_projects, client_records), batch_id)


class TotalsSync(CorrectedTotals):
    """Syncs the projects in ``tables`` once, then incrementally updates their stored totals.

    Projects and clients are static; only entry changes are streamed.
    """

    def __init__(self, folder: str, tables: Tables):
        validate_source(tables, PROJECTS)
        super().__init__(folder, tables.entries)
        destination = RecordTables(tables.spark, f"{folder}/first-sync", tables)
        if not destination.was_written(PROJECTS):
            totals = finalize_balances(self.ledger.opening).drop("entries")
            projects = synced_projects(tables.projects, tables.clients)
            source = {
                PROJECTS: project_rows(projects.join(totals, "project_id", "left"))
            }
            sync(tables.spark, source, destination, LENIENT_OPTIONS)
        self.records = _create_record_table(
            f"{folder}/records", destination.read(PROJECTS), PROJECTS
        )

    @classmethod
    def over(cls, tables: Tables, folder: str) -> Self:
        return cls(folder, tables)

    def correct(self, versions: DataFrame, batch_id: int) -> DataFrame:
        updated_balances = super().correct(versions, batch_id)
        totals = finalize_balances(updated_balances).select(
            id_to_key("project_id").alias("project_id"), *TOTALS
        )
        # Only totals change after the initial sync, so every batch can read the initial snapshot.
        records = self.records.read(before=0, among=totals.select("project_id"))
        synced = records.filter(F.col("action") != KEEP)
        self.records.upsert(synced.drop(*TOTALS).join(totals, "project_id"), batch_id)
        return updated_balances

    def result(self) -> DataFrame:
        return with_record_ref(self.records.read(), PROJECTS)


def _create_record_table(folder: str, records: DataFrame, entity: Entity) -> KeyedTable:
    return KeyedTable(folder, ["record_id"], records, found_by=[entity.key])
