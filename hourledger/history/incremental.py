"""Incremental updates of entries, totals and project records from the change feeds.

For each entry or project, the change with the highest id is applied: a delete removes the row,
and any other change upserts the full row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import PROJECTS, TOTALS
from hourledger.operators.balances import (
    add_balances,
    compute_balance_deltas,
    opening_balances,
    finalize_balances,
)
from hourledger.operators.financials import synced_projects
from hourledger.operators.latest import latest
from hourledger.operators.matching import match_records, project_rows, with_client_links
from hourledger.session import run_concurrently
from hourledger.sinks.ledger import Ledger
from hourledger.sources.schemas import SYNCED_COLUMNS
from hourledger.sources.tables import Tables
from hourledger.workspace import (
    new_scratch_path,
    resolve_output_folder,
    materialize,
    save,
)

_SYNCED_COLUMNS = ("project_name", "is_active", "client_id", *TOTALS)


def entry_changes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the time entries, then write and return the result."""
    tables = Tables(spark, data_dir)
    merged = apply_change_feed(
        tables.entries, tables.changes_to("time_entries"), "entry_id"
    )
    return save(merged, resolve_output_folder(spark, out_dir, "merged-entries"))


def incremental_financials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist project totals, apply the change feed's deltas and flag the totals that changed."""
    tables = Tables(spark, data_dir)
    ledger, corrections = _build_ledger_and_corrections(
        tables, resolve_output_folder(spark, out_dir, "balances")
    )
    ledger.post(corrections, step=0)

    old = finalize_balances(ledger.opening).toDF(
        "project_id", "old_entries", "old_cost", "old_billing"
    )
    new = finalize_balances(ledger.read()).toDF(
        "project_id", "new_entries", "new_cost", "new_billing"
    )
    is_unchanged = F.equal_null("old_cost", "new_cost") & F.equal_null(
        "old_billing", "new_billing"
    )
    return new.join(old, "project_id", "left").select(
        "project_id",
        F.zeroifnull("old_entries").alias("old_entries"),
        "new_entries",
        "old_cost",
        "new_cost",
        "old_billing",
        "new_billing",
        (~is_unchanged).alias("moved"),
    )


def incremental_project_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan writes only for projects whose synced values change in the project or entry feed."""
    tables = Tables(spark, data_dir)
    ledger, corrections = _build_ledger_and_corrections(
        tables, new_scratch_path(spark, "balances")
    )
    projects = tables.projects
    changes = tables.changes_to("src_projects")
    changed_projects = altered_projects(
        tables.clients, projects, changes, ledger.opening, corrections
    )
    linked_projects = with_client_links(
        project_rows(changed_projects), tables.client_records
    )
    action = F.when(F.col("reason") == "removed", "none").otherwise(F.col("action"))
    return match_records(linked_projects, tables.project_records, PROJECTS).select(
        F.col("source_id").alias("project_id"),
        "reason",
        action.alias("action"),
        "record_id",
        "project_name",
        "is_active",
        F.col("source_client_id").alias("client_id"),
        "client_record_id",
        *TOTALS,
    )


def apply_change_feed(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge ``changes`` into ``table``, matching ``key`` to ``id``, and add ``last_change_id``."""
    renamed = changes.withColumnRenamed(key, "id").select(
        *table.columns, "change_id", "is_deleted"
    )
    latest_changes = latest(renamed, ["id"], ["change_id"])
    upserts = latest_changes.filter(~F.col("is_deleted")).select(
        *table.columns, F.col("change_id").alias("last_change_id")
    )
    return table.join(latest_changes, "id", "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )


def altered_projects(
    clients: DataFrame,
    projects: DataFrame,
    project_changes: DataFrame,
    stored_balances: DataFrame,
    corrections: DataFrame,
) -> DataFrame:
    """Return the projects that were ``added``, ``removed`` or ``changed``, with their new values.

    ``corrections`` holds the deltas to ``stored_balances``. Only projects that appear in a change
    feed are compared.
    """
    feed_ids = project_changes.select("project_id").union(
        corrections.select("project_id")
    )
    affected_ids = feed_ids.distinct()
    old_projects = projects.select(*SYNCED_COLUMNS["src_projects"]).join(
        affected_ids.toDF("id"), "id", "left_semi"
    )
    old_balances = stored_balances.join(affected_ids, "project_id", "left_semi")

    def build_state(alias: str, df: DataFrame, balances: DataFrame) -> DataFrame:
        with_totals = synced_projects(df, clients).join(
            finalize_balances(balances), "project_id", "left"
        )
        return with_totals.select("project_id", F.struct(*_SYNCED_COLUMNS).alias(alias))

    old = build_state("old", old_projects, old_balances)
    new = build_state(
        "new",
        apply_change_feed(old_projects, project_changes, "project_id"),
        add_balances(old_balances, corrections),
    )
    reason = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    diff = old.join(new, "project_id", "full").filter(~F.equal_null("old", "new"))
    return materialize(
        diff.select("project_id", reason.alias("reason"), "new.*"), "altered-projects"
    )


def _build_ledger_and_corrections(
    tables: Tables, folder: str
) -> tuple[Ledger, DataFrame]:
    entries = tables.entries
    changes = tables.changes_to("time_entries")
    ledger, corrections = run_concurrently(
        tables.spark,
        lambda: Ledger(folder, opening_balances(entries)),
        lambda: materialize(compute_balance_deltas(entries, changes), "corrections"),
    )
    return ledger, corrections
