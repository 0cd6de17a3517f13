"""Sketches and a sample of the time entries, each computed in one pass over a few columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.functions.money import (
    entry_billing,
    entry_cost,
    exact_sum,
    finite_or_null,
)
from hourledger.operators.financials import project_owners, sum_columns
from hourledger.operators.frequent import find_heavy_hitters, merge_shard
from hourledger.sources.tables import Tables
from hourledger.workspace import resolve_output_folder, save

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_SHARE = 0.0015
SAMPLE_ONE_IN = 10

# A HyperLogLog sketch of 2**13 registers has a standard error of 1.2%.
_PEOPLE_SKETCH_BITS = 13
# A KLL sketch of this size has a rank error within 0.15% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2000


def approx_people_per_client(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct people who worked for each client, per year and overall."""
    tables = Tables(spark, data_dir)
    sketches = people_sketches(
        tables.entries, project_owners(tables.projects, tables.clients)
    )
    return estimate_distinct_people(
        save(sketches, resolve_output_folder(spark, out_dir, "people-sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of hours, cost and billing per task."""
    return amount_quantiles(Tables(spark, data_dir).entries)


def approx_heavy_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter projects by share of time entries, with estimated counts.

    Every project with over 0.2% of the entries is reported, and none with under 0.1%.
    """
    heavy_hitters = find_heavy_hitters(
        Tables(spark, data_dir).entries, F.col("project_id"), HEAVY_HITTER_SHARE
    )
    return heavy_hitters.toDF("project_id", "estimated_entries", "total_entries")


def sampled_financials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 10% audit sample of the entries and estimate yearly totals from it."""
    dated_entries = Tables(spark, data_dir).entries.dropna(subset="spent_date")
    sample = save(
        draw_sample(dated_entries),
        resolve_output_folder(spark, out_dir, "audit-sample"),
    )
    return estimate_yearly_totals(dated_entries, sample)


def people_sketches(entries: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the entry count and a mergeable HLL sketch of user ids per client and year.

    Entries are pre-aggregated per user, because Spark sorts the input of a sketch aggregation
    that has many groups.
    """
    user_sketch = F.hll_sketch_agg("user_id", _PEOPLE_SKETCH_BITS)
    return (
        entries.dropna(subset=["user_id", "spent_date"])
        .groupBy("project_id", F.year("spent_date").alias("work_year"), "user_id")
        .agg(F.count("*").alias("entries"))
        .groupBy("project_id", "work_year")
        .agg(*sum_columns("entries"), user_sketch.alias("sketch"))
        .join(owners, "project_id")
        .groupBy("client_id", "work_year")
        .agg(*_sketch_merge_aggregates())
    )


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    """Estimate distinct people from the yearly sketches, and from their union as period ``all``."""
    yearly = sketches.withColumn("period", F.col("work_year").cast("string")).drop(
        "work_year"
    )
    all_time = sketches.groupBy("client_id", F.lit("all").alias("period")).agg(
        *_sketch_merge_aggregates()
    )
    people_count = F.hll_sketch_estimate("sketch").alias("people")
    return yearly.unionByName(all_time).select(
        "client_id", "period", "entries", people_count
    )


def amount_quantiles(entries: DataFrame) -> DataFrame:
    """Return the exact count, min and max, and approximate ``QUANTILES`` per task and measure."""
    measures = {
        "hours": finite_or_null("hours"),
        "cost": entry_cost(),
        "billing": entry_billing(),
    }
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            F.kll_sketch_agg_double(measure, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        for measure in measures
    ]
    shards = (
        entries.withColumns(measures)
        .groupBy("task", merge_shard())
        .agg(F.array(*summaries).alias("summaries"))
        .select("task", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
    )
    merged = shards.groupBy("task", "measure").agg(
        *sum_columns("value_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return merged.select(
        "task", "measure", "value_count", "min_value", *quantiles, "max_value"
    )


def draw_sample(
    entries: DataFrame, one_in: int = SAMPLE_ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample entries by a hash of their id, so the result is stable across runs and row orders."""
    return entries.filter(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(one_in)) == 0)


def estimate_yearly_totals(
    entries: DataFrame, sample: DataFrame, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Return the exact entry count and the totals extrapolated from the sample, per work year."""
    year = F.year("spent_date").alias("work_year")
    estimates = sample.groupBy(year).agg(
        F.count("*").alias("sampled_entries"),
        (exact_sum(entry_cost()) * one_in).cast("double").alias("estimated_cost"),
        (exact_sum(entry_billing()) * one_in).cast("double").alias("estimated_billing"),
    )
    entry_counts = entries.groupBy(year).agg(F.count("*").alias("entries"))
    return entry_counts.join(estimates, "work_year", "left").fillna(
        0, subset=estimates.columns[1:]
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [*sum_columns("entries"), F.hll_union_agg("sketch").alias("sketch")]
