"""Forecast each active project's cost for the next month.

A project is active if it has entries in the previous three months. A single ridge regression,
shared by all projects, is fitted on every earlier month in which a project was active. The target
is ln(1 + cost), and the normal equation solver needs only one pass over the examples.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourledger.functions.money import as_money, entry_cost, exact_sum, finite_or_null
from hourledger.models.evaluation import round_estimate
from hourledger.sources.tables import Tables
from hourledger.workspace import materialize

BACKTEST_MONTH = date(2024, 11, 1)

_LOOKBACK_MONTHS = 3
_CLOSING_DAYS = 10
_REGULARIZATION = 1e-3


def forecast_project_cost(
    spark: SparkSession, data_dir: str, month: date = BACKTEST_MONTH
) -> DataFrame:
    """Return each active project's forecast for ``month`` with its actual and prior-month cost."""
    tables = Tables(spark, data_dir)
    return forecast_month(tables.entries, tables.projects, month)


def forecast_month(entries: DataFrame, projects: DataFrame, month: date) -> DataFrame:
    """Forecast the month starting on ``month`` from earlier entries.

    Falls back to the previous month's cost only when there is no training data.
    """
    features = _feature_columns()
    examples = project_months(entries, projects, month).select(
        "project_id",
        "month",
        F.col("cost_1").alias("last_cost"),
        F.col("cost_0").alias("actual_cost"),
        _log_scale("cost_0").alias("label"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    examples = assembler.transform(materialize(examples, "project-months"))
    train_df = examples.filter(F.col("month") < month)
    forecast_df = examples.filter(F.col("month") == month)

    count, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if not count:
        predicted = F.greatest("last_cost", F.lit(0.0))
    elif min_label == max_label:
        predicted = round_estimate(F.expm1(F.lit(max_label)), places=2)
    else:
        regression = LinearRegression(solver="normal", regParam=_REGULARIZATION)
        forecast_df = regression.fit(train_df).transform(forecast_df)
        clipped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(max_label))
        predicted = round_estimate(F.expm1(clipped), places=2)
    return forecast_df.select(
        "project_id", "last_cost", "actual_cost", predicted.alias("predicted_cost")
    )


def project_months(
    entries: DataFrame, projects: DataFrame, last_month: date
) -> DataFrame:
    """Return one row per project and month it was active at the start of, up to ``last_month``.

    ``cost_0`` is the cost of that month. All other columns are known at the start of the month.
    """
    days_left = F.datediff(F.last_day("spent_date"), "spent_date")
    monthly_totals = (
        entries.filter(F.col("spent_date") < F.add_months(F.lit(last_month), 1))
        .groupBy("project_id", F.trunc("spent_date", "month").alias("worked_month"))
        .agg(
            as_money(exact_sum(entry_cost())).alias("cost"),
            F.sum(F.when(days_left < _CLOSING_DAYS, entry_cost())).alias(
                "closing_cost"
            ),
            F.sum(finite_or_null("hours")).alias("hours"),
            F.count("*").alias("entries"),
            F.max("spent_date").alias("last_day"),
        )
    )

    def lagged_value(lag_months: int, column: str) -> Column:
        return F.zeroifnull(F.max(F.when(F.col("ago") == lag_months, F.col(column))))

    is_prior_month = F.col("ago") > 0
    project_window = Window.partitionBy("project_id").orderBy("month")
    history_window = project_window.rowsBetween(Window.unboundedPreceding, -1)
    monthly_features = (
        monthly_totals.repartition("project_id")
        .withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(_LOOKBACK_MONTHS))))
        .groupBy("project_id", F.add_months("worked_month", "ago").alias("month"))
        .agg(
            *(
                lagged_value(n, "cost").alias(f"cost_{n}")
                for n in range(_LOOKBACK_MONTHS + 1)
            ),
            lagged_value(0, "hours").alias("hours_0"),
            lagged_value(1, "closing_cost").alias("closing_cost"),
            lagged_value(1, "entries").alias("last_entries"),
            F.sum(F.when(is_prior_month, F.col("entries"))).alias("recent_entries"),
            F.max(F.when(is_prior_month, F.col("last_day"))).alias("last_day"),
        )
        .withColumn("hours_so_far", F.sum("hours_0").over(history_window))
        .dropna(subset="last_day")
        .drop("hours_0")
    )
    project_attrs = projects.select(
        F.col("id").alias("project_id"), "created_at", "budget_hours"
    )
    return monthly_features.join(project_attrs, "project_id")


def _feature_columns() -> dict[str, Column]:
    level = _log_scale((F.col("cost_1") + F.col("cost_2") + F.col("cost_3")) / 3)
    log_idle_days = F.log(F.datediff("month", "last_day"))
    log_age_days = _log_scale(F.datediff("month", F.col("created_at").cast("date")))
    budget_used = F.try_divide("hours_so_far", finite_or_null("budget_hours"))
    clipped_budget_used = F.least(F.greatest(budget_used, F.lit(0.0)), F.lit(2.0))
    modifiers = {
        "idle": log_idle_days,
        "age": log_age_days,
        "burned": clipped_budget_used,
        "has_budget": budget_used.isNotNull().cast("double"),
        "recent_share": F.col("last_entries") / F.col("recent_entries"),
    }
    return {
        **{
            f"log_{name}": _log_scale(name)
            for name in ("cost_1", "cost_2", "cost_3", "closing_cost")
        },
        **{
            f"log_{name}": _log_scale(name)
            for name in ("last_entries", "recent_entries")
        },
        "level": level,
        **modifiers,
        **{
            f"level_by_{name}": level * modifier for name, modifier in modifiers.items()
        },
    }


def _log_scale(amount: Column | str) -> Column:
    """Return ln(1 + amount), treating null and negative amounts as zero."""
    return F.log1p(F.greatest(amount, F.lit(0.0)))
