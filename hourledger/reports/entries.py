"""Reports on how late-arriving and unpriced entries affect the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourledger.functions.money import as_money, finite_or_null
from hourledger.functions.times import month_number
from hourledger.operators.financials import money_sums
from hourledger.operators.joins import lookup
from hourledger.sources.tables import Tables


def late_entry_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving entries changed each month's cost and billing after month end."""
    return compute_monthly_restatements(Tables(spark, data_dir).entries)


def cost_rate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries missing a cost rate, backfilled with the user's latest known rate."""
    return backfill_cost_rates(Tables(spark, data_dir).entries)


def compute_monthly_restatements(entries: DataFrame) -> DataFrame:
    """Compute incremental and cumulative cost and billing by month worked and months late."""
    months_late = month_number(F.col("created_at").cast("date")) - month_number(
        F.col("spent_date")
    )
    increments = (
        entries.dropna(subset=["spent_date", "created_at"])
        .groupBy(
            F.trunc("spent_date", "month").alias("month_start"),
            F.greatest(months_late, F.lit(0)).alias("months_late"),
        )
        .agg(F.count("*").alias("entries"), *money_sums())
    )
    running_window = Window.partitionBy("month_start").orderBy("months_late")
    return increments.select(
        "month_start",
        "months_late",
        "entries",
        as_money("total_cost").alias("added_cost"),
        as_money("total_billing").alias("added_billing"),
        as_money(F.sum("total_cost").over(running_window)).alias("restated_cost"),
        as_money(F.sum("total_billing").over(running_window)).alias("restated_billing"),
    )


def backfill_cost_rates(entries: DataFrame) -> DataFrame:
    """As-of join each unpriced entry to the user's latest priced entry on or before its date.

    Entries are pre-aggregated to one row per user and day. This bounds the forward-fill window
    by the number of days, even when most entries belong to a single user.
    """
    rate = finite_or_null("cost_rate")
    priced_id = F.when(rate.isNotNull(), F.col("id"))
    user_day_key = ["user_id", "spent_date"]
    daily_rates = (
        entries.dropna(subset=user_day_key)
        .groupBy(*user_day_key)
        .agg(
            F.max(priced_id).alias("donor_entry_id"),
            F.max_by(rate, priced_id).alias("filled_rate"),
            F.bool_or(rate.isNull()).alias("needs_rate"),
        )
    )
    fill_window = Window.partitionBy("user_id").orderBy("spent_date")
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(fill_window)
        for name in ("donor_entry_id", "filled_rate")
    }
    filled_rates = (
        daily_rates.withColumns(forward_filled).filter("needs_rate").drop("needs_rate")
    )
    unpriced = entries.filter(rate.isNull()).select(
        "id", "project_id", "hours", *user_day_key
    )
    return lookup(unpriced, filled_rates, user_day_key, row_id="id").select(
        F.col("id").alias("entry_id"),
        "project_id",
        "donor_entry_id",
        "filled_rate",
        finite_or_null(F.col("hours") * F.col("filled_rate")).alias("added_cost"),
    )
