"""Sync jobs that write to a pair of destination tables.

Jobs that take a single ``data_dir`` read both the source and the destination snapshot from it,
skip records without a key, and write the tables to a new directory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import (
    CLIENTS,
    CREATE,
    ENTITIES,
    KEEP,
    PROJECTS,
    TOTALS,
    UPDATE,
    Entity,
    build_per_entity,
    with_common_names,
)
from hourledger.operators.joins import lookup
from hourledger.operators.mutations import BATCH_SIZE
from hourledger.plans.extract import extract, source_id_from_key
from hourledger.plans.run import (
    LENIENT_OPTIONS,
    EntityReport,
    SyncOptions,
    plan_entity,
    save_counts,
    save_report,
    sync,
)
from hourledger.session import run_concurrently
from hourledger.sinks.control_totals import AuditedTables
from hourledger.sinks.destination import Destination
from hourledger.sinks.record_tables import RecordTables
from hourledger.sources.schemas import SCHEMAS
from hourledger.sources.tables import Tables
from hourledger.workspace import resolve_output_folder, save

_RECORD_TABLES = [entity.table for entity in ENTITIES]
_SYNCED_COLUMNS = ("name", "is_active", "client_id", "client_record_id", *TOTALS)


def sync_tables(
    spark: SparkSession,
    source_dir: str,
    destination_dir: str,
    snapshot_dir: str | None = None,
    options: SyncOptions = SyncOptions(),
    report_dir: str | None = None,
) -> tuple[RecordTables, list[EntityReport]]:
    """Sync the source tables in ``source_dir`` to the tables in ``destination_dir``.

    The first run starts from the records in ``snapshot_dir``, or from empty tables. Later runs
    with the same arguments resume from the last stored state, even after a crash. If given,
    ``report_dir`` must be a new directory and receives the run's counts and skipped records.
    """
    snapshot = Tables(spark, snapshot_dir) if snapshot_dir else None
    source, _ = run_concurrently(
        spark,
        lambda: extract(Tables(spark, source_dir)),
        lambda: snapshot and snapshot.require(*_RECORD_TABLES),
    )
    destination = RecordTables(spark, destination_dir, snapshot)
    reports = sync(spark, source, destination, options)
    if report_dir:
        save_report(spark, reports, destination, report_dir)
    return destination, reports


def sync_with_control_totals(
    tables: Tables,
    destination: AuditedTables,
    report_dir: str,
    options: SyncOptions = SyncOptions(),
) -> DataFrame:
    """Sync to audited tables and return the ``control_totals`` saved with the report."""
    reports = sync(tables.spark, extract(tables), destination, options)
    save_counts(tables.spark, reports, report_dir)
    return save(destination.control_totals(), f"{report_dir}/control_totals")


def full_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all clients, then all projects, and return the resulting records of both tables."""
    destination_dir = resolve_output_folder(spark, out_dir, "destination")
    destination, _ = sync_tables(
        spark,
        data_dir,
        destination_dir,
        data_dir,
        LENIENT_OPTIONS,
        f"{destination_dir}/report",
    )
    return read_all_records(destination)


def client_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert only the clients and return the resulting client table."""
    return _sync_single_entity(Tables(spark, data_dir), CLIENTS, out_dir)


def project_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert only the projects, with totals and client links, and return the resulting table."""
    return _sync_single_entity(Tables(spark, data_dir), PROJECTS, out_dir)


def initial_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load an empty destination and return each new record with its batch number."""
    destination, _ = sync_tables(
        spark, data_dir, resolve_output_folder(spark, out_dir, "destination")
    )
    # In an initially empty table, scan_pos follows creation order and starts at 0.
    batch_no = F.call_function("div", F.col("scan_pos"), F.lit(BATCH_SIZE))
    return build_per_entity(
        lambda entity: with_common_names(destination.read(entity), entity)
    ).select(
        "entity",
        "record_key",
        "record_id",
        batch_no.alias("batch_no"),
        *_SYNCED_COLUMNS,
    )


def same_run_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync and link new clients in a single run; return each project with its linked client."""
    options = replace(LENIENT_OPTIONS, link_new_clients=True)
    destination_dir = resolve_output_folder(spark, out_dir, "destination")
    destination, _ = sync_tables(spark, data_dir, destination_dir, data_dir, options)
    return linked_projects(destination).select(
        source_id_from_key(Tables(spark, data_dir), PROJECTS, "project_id"),
        "action",
        F.when(F.col("action") == UPDATE, F.col("record_id")).alias("old_record_id"),
        (F.col("linked_client_action") == CREATE).alias("client_is_new"),
        "client_record_id",
        "linked_client_key",
        "linked_client_name",
        *TOTALS,
    )


def update_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update existing project records without creating any, and return the resulting table."""
    tables = Tables(spark, data_dir)
    destination = create_working_copy(tables, out_dir)
    plan = plan_entity(extract(tables, PROJECTS)[PROJECTS], PROJECTS, destination)
    destination.write(plan.only(UPDATE))
    record_id, *other_columns = SCHEMAS[PROJECTS.table].names
    is_updated = (F.col("action") == UPDATE).alias("updated")
    return destination.read(PROJECTS).select(record_id, is_updated, *other_columns)


def create_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create and return the missing project records, writing them twice to simulate a retry."""
    tables = Tables(spark, data_dir)
    destination = create_working_copy(tables, out_dir)
    create_plan = plan_entity(
        extract(tables, PROJECTS)[PROJECTS], PROJECTS, destination
    ).only(CREATE)
    destination.write(create_plan)
    destination.write(create_plan)
    created_df = destination.read(PROJECTS).join(
        tables.project_records, "record_id", "left_anti"
    )
    other_columns = [
        name for name in SCHEMAS[PROJECTS.table].names if name != PROJECTS.key
    ]
    return created_df.select(PROJECTS.key, *other_columns)


def create_working_copy(snapshot: Tables, out_dir: str | None = None) -> RecordTables:
    """Create a new destination initialized from the snapshot."""
    destination_dir = resolve_output_folder(snapshot.spark, out_dir, "destination")
    return RecordTables(snapshot.spark, destination_dir, snapshot)


def read_all_records(destination: Destination) -> DataFrame:
    """Return the records of both tables, each with the action applied by the last run."""
    records_df = build_per_entity(
        lambda e: with_common_names(with_record_ref(destination.read(e), e), e)
    )
    return records_df.select(
        "entity",
        "action",
        "ref",
        "record_id",
        "record_key",
        "in_view",
        *_SYNCED_COLUMNS,
        "notes",
    )


def with_record_ref(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Put ``action`` and ``ref`` first; ``ref`` is the key for new records, otherwise the ID."""
    ref = F.when(F.col("action") == CREATE, F.col(entity.key)).otherwise(
        F.col("record_id")
    )
    other_columns = [name for name in records_df.columns if name != "action"]
    return records_df.select("action", ref.alias("ref"), *other_columns)


def read_last_written(destination: Destination, entity: Entity) -> DataFrame:
    """Return the records updated or created by the last write."""
    return destination.read(entity).filter(F.col("action") != KEEP)


def linked_projects(destination: Destination) -> DataFrame:
    """Join the most recently written project records to their linked client records."""
    clients_df = destination.read(CLIENTS).select(
        F.col("record_id").alias("client_record_id"),
        F.col("client_id").alias("linked_client_key"),
        F.col("name").alias("linked_client_name"),
        F.col("action").alias("linked_client_action"),
    )
    projects_df = read_last_written(destination, PROJECTS)
    return lookup(projects_df, clients_df, "client_record_id", row_id="record_id")


def _sync_single_entity(
    tables: Tables, entity: Entity, out_dir: str | None
) -> DataFrame:
    destination = create_working_copy(tables, out_dir)
    sync(tables.spark, extract(tables, entity), destination, LENIENT_OPTIONS)
    return with_record_ref(destination.read(entity), entity)
