"""Reports with one row per project, or per project and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourledger.entities import PROJECTS, TOTALS
from hourledger.functions.money import (
    EXACT_DECIMAL_TYPE,
    as_money,
    exact_sum,
    finite_or_null,
    money_columns,
)
from hourledger.operators.financials import money_sums, project_owners, roll_up
from hourledger.operators.ordering import with_position
from hourledger.plans.extract import validate_source
from hourledger.sources.tables import Tables


def project_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost and billing, exact to the cent, per project with a known client, newest first."""
    tables = Tables(spark, data_dir)
    validate_source(tables, PROJECTS)
    financials = roll_up(tables.clients, tables.projects, tables.entries)
    return with_position(financials, F.desc_nulls_first("created_at"), "project_id")


def monthly_project_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each synced project's totals by month worked, accumulating to the synced totals."""
    tables = Tables(spark, data_dir)
    return compute_monthly_totals(
        tables.entries, project_owners(tables.projects, tables.clients)
    )


def budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's hours used against budget, and the first day it ended over budget."""
    tables = Tables(spark, data_dir)
    return compute_budget_burn(tables.projects, tables.entries)


def unpriced_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects whose totals are understated because entries are missing a rate."""
    return summarize_unpriced_hours(Tables(spark, data_dir).entries)


def compute_monthly_totals(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute monthly and running totals for ``projects``.

    Undated entries are grouped under a null month, which sorts first. The window runs over
    monthly aggregates, so its size is bounded by the number of months rather than entries.
    """
    monthly_totals = (
        entries.groupBy(
            "project_id", F.trunc("spent_date", "month").alias("month_start")
        )
        .agg(F.count("*").alias("entries"), *money_sums())
        .join(projects, "project_id", "left_semi")
    )
    running_window = Window.partitionBy("project_id").orderBy(
        F.asc_nulls_first("month_start")
    )
    running_totals = {
        "running_cost": as_money(F.sum("total_cost").over(running_window)),
        "running_billing": as_money(F.sum("total_billing").over(running_window)),
    }
    return monthly_totals.withColumns(running_totals).withColumns(
        money_columns(*TOTALS)
    )


def compute_budget_burn(projects: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute budget usage for each project with a positive budget.

    The window runs over daily aggregates rather than individual entries.
    """
    budgets = projects.filter(finite_or_null("budget_hours") > 0).select(
        F.col("id").alias("project_id"), "budget_hours"
    )
    daily_hours = (
        entries.filter(
            F.col("spent_date").isNotNull() & finite_or_null("hours").isNotNull()
        )
        .groupBy("project_id", "spent_date")
        .agg(exact_sum("hours").alias("hours"))
    )
    running_hours = F.sum("hours").over(
        Window.partitionBy("project_id").orderBy("spent_date")
    )
    usage = (
        budgets.withColumn("limit", F.col("budget_hours").try_cast(EXACT_DECIMAL_TYPE))
        .join(daily_hours, "project_id", "left")
        .withColumn("over", running_hours > F.col("limit"))
        .groupBy("project_id", "budget_hours")
        .agg(
            F.zeroifnull(F.sum("hours").cast("double")).alias("used_hours"),
            F.min(F.when(F.col("over"), F.col("spent_date"))).alias("first_over_date"),
        )
    )
    used_share = (F.col("used_hours") / F.col("budget_hours")).alias("used_share")
    return usage.select(
        "project_id", "budget_hours", "used_hours", used_share, "first_over_date"
    )


def summarize_unpriced_hours(entries: DataFrame) -> DataFrame:
    """Sum hours missing a cost rate and billable hours missing a billing rate, per project."""
    is_uncosted = finite_or_null("cost_rate").isNull()
    is_unbilled = F.col("billable") & finite_or_null("billable_rate").isNull()
    hour_columns = {
        "total_hours": F.col("hours"),
        "uncosted_hours": F.when(is_uncosted, F.col("hours")),
        "unbilled_hours": F.when(is_unbilled, F.col("hours")),
    }
    return (
        entries.filter(
            F.col("project_id").isNotNull() & finite_or_null("hours").isNotNull()
        )
        .groupBy("project_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(is_uncosted).alias("uncosted_entries"),
            F.count_if(is_unbilled).alias("unbilled_entries"),
            *(
                F.zeroifnull(as_money(exact_sum(expr))).alias(name)
                for name, expr in hour_columns.items()
            ),
        )
        .filter(F.col("uncosted_entries") + F.col("unbilled_entries") > 0)
    )
