"""Repeated table syncs: rerun, restart after an interruption, and run until convergence."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import (
    CLIENTS,
    CREATE,
    ENTITIES,
    PROJECTS,
    TOTALS,
    UPDATE,
    Entity,
    build_per_entity,
    with_common_names,
)
from hourledger.errors import CallBudgetExceededError, SyncError
from hourledger.operators.matching import any_column_differs, key_index
from hourledger.plans.dry_runs import count_planned_writes
from hourledger.plans.extract import SourceFrames, extract, source_id_from_key
from hourledger.plans.run import LENIENT_OPTIONS, SyncOptions, sync
from hourledger.plans.table_sync import (
    read_last_written,
    linked_projects,
    sync_tables,
    create_working_copy,
)
from hourledger.sinks.destination import Destination
from hourledger.sinks.record_tables import RecordTables
from hourledger.sources.tables import Tables
from hourledger.workspace import resolve_output_folder, materialize

log = logging.getLogger(__name__)

# The first run creates records, the second links to them, and the third confirms nothing changes.
_MAX_CONVERGENCE_RUNS = 3


def full_sync_rerun(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync twice to link projects to new clients, and return each project's final record."""
    tables = Tables(spark, data_dir)
    return sync_twice(tables, create_working_copy(tables, out_dir))


def sync_twice(tables: Tables, destination: Destination) -> DataFrame:
    """Sync twice and return each project's record with the run that linked it to its client."""
    spark = tables.spark
    source = _extract_with_pinned_totals(tables)
    sync(spark, source, destination, LENIENT_OPTIONS)
    first_run_df = read_last_written(destination, PROJECTS).select(
        "record_id",
        F.when(F.col("action") == UPDATE, F.col("record_id")).alias("old_record_id"),
        F.when(F.col("client_record_id").isNotNull(), 1).otherwise(2).alias("link_run"),
    )
    sync(spark, source, destination, LENIENT_OPTIONS)
    return (
        linked_projects(destination)
        .join(first_run_df, "record_id")
        .select(
            source_id_from_key(tables, PROJECTS, "project_id"),
            "old_record_id",
            "link_run",
            "linked_client_key",
            "linked_client_name",
            "project_name",
            *TOTALS,
        )
    )


def full_sync_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Interrupt a run halfway through its project creates, then restart from the stored state.

    Returns each client and project with the run that created its record and the number of visible
    records for its key, to show that the restart neither lost nor duplicated records.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "destination")
    planned_counts = {row.entity: row for row in count_planned_writes(tables).collect()}
    client_counts = planned_counts[CLIENTS.name]
    project_counts = planned_counts[PROJECTS.name]
    call_budget = client_counts.update_batches + client_counts.create_batches
    call_budget += project_counts.update_batches + project_counts.create_batches // 2
    try:
        sync_tables(
            spark,
            data_dir,
            folder,
            data_dir,
            replace(LENIENT_OPTIONS, max_calls=call_budget),
        )
    except CallBudgetExceededError as exc:
        log.warning("%s; starting again", exc)
    destination, _ = sync_tables(spark, data_dir, folder, data_dir, LENIENT_OPTIONS)
    final_dfs = {
        CLIENTS: read_last_written(destination, CLIENTS),
        PROJECTS: linked_projects(destination),
    }

    def build_lineage(entity: Entity) -> DataFrame:
        created_in = (
            F.when(F.col("action") == CREATE, "restart")
            .when(_is_within_scan_range(tables.records(entity)), "before")
            .otherwise("stopped_run")
        )
        key_counts_df = key_index(destination.read(entity), entity).select(
            entity.key, F.col("records").alias("visible_records")
        )
        lineage_df = (
            final_dfs[entity]
            .join(key_counts_df, entity.key)
            .withColumn("created_in", created_in)
        )
        source_id = source_id_from_key(tables, entity, entity.key)
        return with_common_names(lineage_df.withColumn("source_id", source_id), entity)

    return build_per_entity(build_lineage).select(
        "entity",
        "source_id",
        "created_in",
        "visible_records",
        "name",
        "linked_client_key",
        *TOTALS,
    )


def sync_until_stable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync until a run changes nothing, and return change counts per run and table."""
    tables = Tables(spark, data_dir)
    return sync_until_converged(
        _extract_with_pinned_totals(tables),
        create_working_copy(tables, out_dir),
        LENIENT_OPTIONS,
    )


def sync_until_converged(
    source: SourceFrames, destination: RecordTables, options: SyncOptions
) -> DataFrame:
    """Repeat the sync until a run leaves the destination tables unchanged."""
    options = replace(options, changed_only=False)
    run_reports = []
    for run_no in range(1, _MAX_CONVERGENCE_RUNS + 1):
        counts_df = _sync_and_compare(source, destination, options)
        run_reports.append(
            materialize(
                counts_df.select(F.lit(run_no).alias("run_no"), "*"), "run-report"
            )
        )
        if run_reports[-1].filter(F.col("creates") + F.col("changed") > 0).isEmpty():
            return reduce(DataFrame.unionByName, run_reports)
    raise SyncError(
        "the destination does not settle; is the source changing between runs?"
    )


def _sync_and_compare(
    source: SourceFrames, destination: RecordTables, options: SyncOptions
) -> DataFrame:
    before_dfs = {entity: destination.read(entity) for entity in ENTITIES}
    sync(destination.spark, source, destination, options)

    def count_changes(entity: Entity) -> DataFrame:
        stored_df = before_dfs[entity].select(
            "record_id", F.struct(*entity.value_columns).alias("stored")
        )
        is_update = F.col("action") == UPDATE
        is_unlinked = (
            F.col("client_record_id").isNull()
            if entity.links_to_clients
            else F.lit(False)
        )
        return (
            read_last_written(destination, entity)
            .join(stored_df, "record_id", "left")
            .agg(
                F.count_if(is_update).alias("updates"),
                F.count_if(~is_update).alias("creates"),
                F.count_if(is_update & any_column_differs(*entity.value_columns)).alias(
                    "changed"
                ),
                F.count_if(is_unlinked).alias("unlinked"),
            )
        )

    return build_per_entity(count_changes)


def _extract_with_pinned_totals(tables: Tables) -> SourceFrames:
    """Extract the source and materialize project totals so reruns do not rescan time entries."""
    source = extract(tables)
    return {**source, PROJECTS: materialize(source[PROJECTS], "projects")}


def _is_within_scan_range(records_df: DataFrame) -> Column:
    return F.col("scan_pos") <= records_df.agg(F.max("scan_pos")).scalar()
