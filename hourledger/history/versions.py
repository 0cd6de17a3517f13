"""Historical versions of projects and their totals, which a sync would otherwise overwrite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourledger.entities import TOTALS
from hourledger.operators.balances import (
    BALANCE_COLUMNS,
    CONTRIBUTION_COLUMNS,
    balances,
    change_versions,
    entry_versions,
    opening_balances,
    finalize_balances,
)
from hourledger.operators.latest import latest
from hourledger.operators.ordering import (
    first_after,
    sort_into_slices,
    last_before,
    apply_split_window,
    sum_before,
)
from hourledger.sources.tables import Tables
from hourledger.workspace import resolve_output_folder, save

_TRACKED_COLUMNS = ("name", "is_active", "client_id")


def project_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each project's name, status and client with its validity period."""
    tables = Tables(spark, data_dir)
    history = project_versions(tables.projects, tables.changes_to("src_projects"))
    return save(history, resolve_output_folder(spark, out_dir, "project-history"))


def financials_as_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals a nightly sync would have seen, for each load date when they changed."""
    tables = Tables(spark, data_dir)
    return totals_by_load_date(tables.entries, tables.changes_to("time_entries"))


def project_versions(projects: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from the stored rows and every change to a tracked column.

    The feed may be skewed toward one project, so a project's changes are split over many tasks.
    Projects that are absent from the feed have a single version and skip the sort.
    """
    initial_states = projects.withColumn("is_deleted", F.lit(False)).select(
        F.col("id").alias("project_id"), _state_struct()
    )
    change_states = changes.select(
        "project_id",
        _state_struct(),
        "change_id",
        F.col("changed_at").alias("valid_from"),
    )
    affected_ids = changes.select("project_id").distinct()
    states = change_states.distinct().unionByName(
        initial_states.join(affected_ids, "project_id", "left_semi"),
        allowMissingColumns=True,
    )
    sorted_states = sort_into_slices(
        states, "project_id", F.asc_nulls_first("change_id")
    )
    with_previous = apply_split_window(
        sorted_states, "project_id", before=last_before(F.col("state"))
    )
    versions = apply_split_window(
        with_previous.filter(~F.equal_null("state", "before")),
        "project_id",
        earlier_versions=sum_before(F.lit(1)),
        valid_to=first_after(F.col("valid_from")),
    )
    unchanged = initial_states.join(affected_ids, "project_id", "left_anti")
    return versions.unionByName(unchanged, allowMissingColumns=True).select(
        "project_id",
        (F.zeroifnull("earlier_versions") + 1).cast("int").alias("version_no"),
        "state.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def totals_by_load_date(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute running totals by replaying the change feed by load date, without daily snapshots.

    A version is added on the day it becomes current and subtracted on the day it is superseded.
    Both windows run over days, so their partition sizes are bounded by the date range. The stored
    entries have a null load date, which sorts first.
    """
    loaded_versions = change_versions(
        changes, F.col("loaded_at").cast("date").alias("load_date")
    )
    daily_versions = latest(loaded_versions, ["entry_id", "load_date"], ["change_id"])
    superseded_entries = entry_versions(entries).join(
        daily_versions, "entry_id", "left_semi"
    )

    entry_window = Window.partitionBy("entry_id").orderBy("load_date")
    is_latest_version = F.equal_null("change_id", F.max("change_id").over(entry_window))
    validity_periods = (
        daily_versions.unionByName(superseded_entries, allowMissingColumns=True)
        .withColumn("takes_over", is_latest_version)
        .filter("takes_over")
        .withColumn("replaced_on", F.lead("load_date").over(entry_window))
    )
    period_bounds = F.stack(F.lit(2), "load_date", F.lit(1), "replaced_on", F.lit(-1))
    signed_contributions = validity_periods.select(
        *CONTRIBUTION_COLUMNS, period_bounds.alias("day", "sign")
    ).dropna(subset="day")
    deltas = balances(signed_contributions, "day").unionByName(
        opening_balances(entries), allowMissingColumns=True
    )

    project_window = Window.partitionBy("project_id").orderBy("day")
    running_balances = deltas.withColumns(
        {name: F.sum(name).over(project_window) for name in BALANCE_COLUMNS}
    )
    reported_totals = F.when(F.col("entries") > 0, F.struct("entries", *TOTALS))
    return (
        finalize_balances(running_balances, "day")
        .withColumn(
            "moved",
            ~F.equal_null(reported_totals, F.lag(reported_totals).over(project_window)),
        )
        .filter(F.col("moved") & F.col("day").isNotNull())
        .select("project_id", F.col("day").alias("load_date"), "entries", *TOTALS)
    )


def _state_struct() -> Column:
    tracked_columns = [
        F.when(~F.col("is_deleted"), F.col(name)).alias(name)
        for name in _TRACKED_COLUMNS
    ]
    return F.struct("is_deleted", *tracked_columns).alias("state")
