"""Archive the records of deleted projects, which the sync itself never removes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import PROJECTS
from hourledger.functions.keys import is_canonical_id, id_to_key
from hourledger.operators.joins import lookup
from hourledger.operators.latest import latest
from hourledger.sources.tables import Tables
from hourledger.workspace import resolve_output_folder, materialize, save


def retire_deleted_projects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive records of projects deleted from the source; return each record with its location.

    The archive is written before the new project table, so an interrupted run loses no records.
    """
    tables = Tables(spark, data_dir)
    records_df = tables.project_records
    changes_df = tables.changes_to("src_projects")
    flagged_df = materialize(
        mark_retired(records_df, tables.projects, changes_df), "retirements"
    )

    output_tables = Tables(spark, resolve_output_folder(spark, out_dir, "retirement"))
    archive_df = save(
        flagged_df.filter("retired").drop("retired"),
        output_tables.path("archived_projects"),
    )
    retained_df = flagged_df.filter(~F.col("retired")).select(*records_df.columns)
    destination_df = save(retained_df, output_tables.path(PROJECTS.table))

    record_id, *other_columns = records_df.columns
    combined_df = archive_df.withColumn("location", F.lit("archive")).unionByName(
        destination_df.withColumn("location", F.lit("destination")),
        allowMissingColumns=True,
    )
    return combined_df.select(record_id, "location", "deleted_at", *other_columns)


def mark_retired(
    records_df: DataFrame, projects_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Add ``retired`` to the project records, and ``deleted_at`` if the change feed has the delete.

    Only visible records whose key is a well-formed id can be retired. Hidden records and malformed
    keys are left for manual handling. With string ids a malformed key cannot be detected, so a
    record is retired only if the change feed contains its delete event.
    """
    snapshot_df = projects_df.select(
        F.col("id").alias("project_id"), F.lit(False).alias("is_deleted")
    )
    events_df = changes_df.select("project_id", "change_id", "is_deleted", "changed_at")
    # Snapshot rows have a null change_id, so any change event takes precedence.
    states_df = snapshot_df.unionByName(events_df, allowMissingColumns=True)
    latest_state_df = latest(states_df, ["project_id"], ["change_id"]).select(
        id_to_key("project_id").alias(PROJECTS.key), "is_deleted", "changed_at"
    )
    is_deleted = F.col("is_deleted")
    if dict(projects_df.dtypes)["id"] != "string":
        is_deleted = F.coalesce(is_deleted, is_canonical_id(F.col(PROJECTS.key)))
    is_retired = (F.col("in_view") & is_deleted).eqNullSafe(True)
    return lookup(records_df, latest_state_df, PROJECTS.key, row_id="record_id").select(
        *records_df.columns,
        is_retired.alias("retired"),
        F.when(is_retired, F.col("changed_at")).alias("deleted_at"),
    )
