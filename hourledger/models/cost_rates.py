"""Impute cost rates for entries that are excluded from the totals because they have none.

Cost rates are set per user and change from year to year. The model predicts the user's mean rate
for the year. If there is none, it falls back to the mean rate for the task and year plus the
user's mean residual.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.functions.money import finite_or_null
from hourledger.models.evaluation import TRAIN, round_estimate, assign_split
from hourledger.operators.financials import sum_columns
from hourledger.operators.joins import lookup
from hourledger.sources.tables import Tables
from hourledger.workspace import materialize

_UNKNOWN_YEAR = 0


def predict_cost_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a cost rate for entries that are missing one and for held-out entries."""
    rate = finite_or_null("cost_rate")
    entries = Tables(spark, data_dir).entries.withColumns(
        {"cost_rate": rate, "split": assign_split("id", rate, "missing")}
    )
    training_rate = F.when(F.col("split") == TRAIN, F.col("cost_rate"))
    model = CostRateModel.fit(entries.withColumn("cost_rate", training_rate))
    return model.predict(entries.filter(F.col("split") != TRAIN)).select(
        F.col("id").alias("entry_id"), "split", "cost_rate", "predicted_rate"
    )


@dataclass(frozen=True)
class CostRateModel:
    """Fitted lookup tables, kept distributed because they grow with the users and tasks."""

    overall: DataFrame
    going_rates: DataFrame
    people: DataFrame

    @classmethod
    def fit(cls, entries: DataFrame) -> CostRateModel:
        """Fit in one pass on the non-null ``cost_rate`` values, which must be finite.

        All entries are counted, so ``predict`` can identify hot keys without another pass.
        """
        user_task_stats = (
            _with_features(entries)
            .groupBy("user_id", "work")
            .agg(
                F.count("*").alias("rows"),
                F.count("cost_rate").alias("entries"),
                F.sum("cost_rate").alias("rates"),
                F.min("cost_rate").alias("least"),
                F.max("cost_rate").alias("greatest"),
            )
        )
        user_task_stats = materialize(user_task_stats, "rate-cells")
        bounds = [F.min("least").alias("least"), F.max("greatest").alias("greatest")]
        task_stats = user_task_stats.groupBy("work").agg(
            *sum_columns("rows", "entries", "rates"), *bounds
        )
        task_stats = materialize(task_stats, "rate-works")
        overall = task_stats.agg(
            F.struct(_mean_per_entry("rates").alias("rate"), *bounds)
        )
        mean_rate = F.try_divide("rates", "entries").alias("going_rate")
        task_rates = task_stats.select(
            "work", mean_rate, F.col("rows").alias("work_rows")
        )
        user_year_stats = (
            lookup(
                user_task_stats,
                task_rates,
                "work",
                row_id="user_id",
                counted_in="work_rows",
            )
            .withColumn(
                "excess", F.col("rates") - F.col("entries") * F.col("going_rate")
            )
            .groupBy("user_id", "work.year")
            .agg(
                _mean_per_entry("rates").alias("rate"),
                *sum_columns("excess", "entries", "rows"),
            )
        )
        user_stats = user_year_stats.groupBy("user_id").agg(
            F.map_from_entries(F.collect_list(F.struct("year", "rate"))).alias(
                "yearly_rates"
            ),
            _mean_per_entry("excess").alias("usual_excess"),
            F.sum("rows").alias("person_rows"),
        )
        return cls(overall, task_rates, materialize(user_stats, "rate-people"))

    def predict(self, entries: DataFrame) -> DataFrame:
        """Add ``predicted_rate``, clipped to the range of rates seen in training."""
        enriched = _with_features(entries)
        enriched = lookup(
            enriched, self.going_rates, "work", row_id="id", counted_in="work_rows"
        )
        enriched = lookup(
            enriched, self.people, "user_id", row_id="id", counted_in="person_rows"
        )
        rate = F.coalesce(
            F.col("yearly_rates")[F.col("work.year")],
            F.coalesce("going_rate", "overall.rate") + F.zeroifnull("usual_excess"),
        )
        rate = round_estimate(rate, places=6)
        clipped = F.least(F.greatest(rate, "overall.least"), "overall.greatest")
        return enriched.withColumn("overall", self.overall.scalar()).select(
            *entries.columns, clipped.alias("predicted_rate")
        )


def _with_features(entries: DataFrame) -> DataFrame:
    year = F.coalesce(F.year("spent_date"), F.lit(_UNKNOWN_YEAR))
    return entries.withColumn("work", F.struct("task", year.alias("year")))


def _mean_per_entry(total_col: str) -> Column:
    return F.try_divide(F.sum(total_col), F.sum("entries"))
