"""Rank outlier time entries for review before their totals are synced.

Hours and rates are compared on a log scale with the user's other entries for the same task. Each
entry is excluded from its own baseline (leave-one-out), and baselines with few entries are shrunk
towards the statistics of all users for that task. The score is the absolute z-score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.audits.source import HOURS_IN_A_DAY
from hourledger.functions.money import entry_billing, entry_cost, finite_or_null
from hourledger.models.evaluation import round_estimate
from hourledger.operators.financials import PRICING_COLUMNS
from hourledger.operators.joins import is_broadcastable, lookup
from hourledger.operators.latest import latest
from hourledger.operators.ordering import with_position
from hourledger.sources.tables import Tables
from hourledger.workspace import materialize

MIN_OUTLIER_SCORE = 4.0

_MEASURES = ("hours", "cost_rate", "billable_rate")
_MOMENTS = ("count", "sum", "squares")
_NOT_BILLABLE = "project_not_billable"
_OUTPUT_COLUMNS = ("entry_id", "project_id", "user_id", "task", "cost", "billing")
# Weight of the task-level prior in each user's baseline, as a pseudo-count of entries.
_TASK_WEIGHT = 4
# Without a floor, a yearly raise on a previously constant rate would be flagged as an outlier.
_MIN_STDDEV = 0.1


def unusual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier entries ranked by descending score, with the reason and the expected value."""
    tables = Tables(spark, data_dir)
    return rank_outliers(tables.entries, tables.projects)


def rank_outliers(
    entries: DataFrame, projects: DataFrame, min_score: float = MIN_OUTLIER_SCORE
) -> DataFrame:
    """Rank entries that score at least ``min_score``, keeping the top finding for each.

    Entries with more hours than a day, or billed to a non-billable project, are always included.
    """
    priced_entries = entries.select(
        F.col("id").alias("entry_id"),
        *PRICING_COLUMNS,
        "user_id",
        "task",
        # A struct key makes the join null-safe when the user or task is unknown.
        F.struct("user_id", "task").alias("role"),
        entry_cost().alias("cost"),
        entry_billing().alias("billing"),
    )
    has_invalid_hours = (F.col("reason") == "hours") & (
        F.abs("observed") > HOURS_IN_A_DAY
    )
    role_stats, project_stats = _summarize(priced_entries)
    flagged = _flag_billing_errors(priced_entries, project_stats, projects)
    violates_rule = has_invalid_hours | (F.col("reason") == _NOT_BILLABLE)
    scored = score_measures(flagged, fit_baselines(role_stats)).withColumn(
        "score", F.greatest("score", F.when(violates_rule, min_score))
    )
    findings = scored.filter(F.col("score") >= min_score)
    top_findings = latest(findings, ["entry_id"], ["score", "reason"])
    ranked = with_position(top_findings, F.desc("score"), "entry_id")
    return ranked.withColumnRenamed("position", "review_rank")


def fit_baselines(role_stats: DataFrame) -> DataFrame:
    """Return each ``role``'s entry count and per-measure moments, smoothed with the task prior."""
    mean_moments = {
        f"{measure}_{moment}": F.try_divide(
            F.sum(f"{measure}_{moment}"), F.sum(f"{measure}_count")
        )
        for measure in _MEASURES
        for moment in _MOMENTS
    }
    prior = F.struct(*(mean.alias(name) for name, mean in mean_moments.items())).alias(
        "typical"
    )
    role_stats = role_stats.withColumn("work", F.struct("role.task"))
    task_priors = materialize(
        role_stats.groupBy("work").agg(prior, F.count("*").alias("roles")), "tasks"
    )
    smoothed = [
        (F.col(n) + _TASK_WEIGHT * F.col("typical")[n]).alias(n) for n in mean_moments
    ]
    joined = lookup(role_stats, task_priors, "work", row_id="role", counted_in="roles")
    return materialize(joined.select("role", "entries", *smoothed), "habits")


def score_measures(entries: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return one row per entry and measure with ``reason``, ``observed``, ``usual`` and ``score``.

    Entries flagged as ``wrongly_billed`` get an additional finding with a null score.
    """

    def build_finding(
        reason: str, observed: Column, expected: Column, score: Column
    ) -> Column:
        values = {
            "reason": F.lit(reason),
            "observed": observed,
            "usual": expected,
            "score": score,
        }
        return F.struct(*(value.alias(name) for name, value in values.items()))

    def score_measure(measure: str) -> Column:
        count, total, sum_squares = (
            F.col(f"{measure}_{moment}") for moment in _MOMENTS
        )
        log_value = _log_magnitude(F.col(measure))
        mean = (total - log_value) / (count - 1)
        variance = (sum_squares - log_value * log_value) / (count - 1) - mean * mean
        z_score = F.abs(log_value - mean) / F.sqrt(
            F.greatest(variance, F.lit(_MIN_STDDEV**2))
        )
        expected = round_estimate(F.exp(mean), places=2)
        score = round_estimate(z_score, places=2)
        return build_finding(measure, finite_or_null(measure), expected, score)

    billing_finding = build_finding(
        _NOT_BILLABLE, F.col("billable_rate"), F.lit(0.0), F.lit(None)
    )
    findings = F.array(
        *map(score_measure, _MEASURES), F.when(F.col("wrongly_billed"), billing_finding)
    )
    joined = lookup(entries, baselines, "role", row_id="entry_id", counted_in="entries")
    return joined.select(*_OUTPUT_COLUMNS, F.inline(findings))


def _summarize(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the moments per role and the billed entry count per project in a single pass."""
    aggs = [
        F.count("*").alias("entries"),
        F.count_if(F.col("billing") != 0).alias("billed"),
    ]
    for measure in _MEASURES:
        log_value = _log_magnitude(F.col(measure))
        moments = F.count(log_value), F.sum(log_value), F.sum(log_value * log_value)
        aggs += [agg.alias(f"{measure}_{name}") for name, agg in zip(_MOMENTS, moments)]
    stats = entries.groupingSets([["role"], ["project_id"]], "role", "project_id").agg(
        *aggs
    )
    stats = materialize(stats, "summaries")
    return stats.dropna(subset="role"), stats.filter(F.col("role").isNull())


def _flag_billing_errors(
    entries: DataFrame, project_stats: DataFrame, projects: DataFrame
) -> DataFrame:
    flags = projects.select(F.col("id").alias("project_id"), "is_billable")
    project_counts = project_stats.select("project_id", "entries", "billed").join(
        flags, "project_id", "left"
    )
    project_counts = materialize(project_counts, "booked-projects")
    # Usually few projects are affected, so broadcasting only those avoids shuffling the entries.
    affected = materialize(
        project_counts.filter(~F.col("is_billable") & (F.col("billed") > 0)),
        "wrongly-billed",
    )
    lookup_df = affected if is_broadcastable(affected) else project_counts
    joined = lookup(
        entries, lookup_df, "project_id", row_id="entry_id", counted_in="entries"
    )
    is_billing_error = ~F.col("is_billable") & (F.col("billing") != 0)
    return joined.select(*entries.columns, is_billing_error.alias("wrongly_billed"))


def _log_magnitude(value: Column) -> Column:
    """Return ln(abs(value)), or null for zero. Negative corrections are scored by magnitude."""
    return F.log(F.abs(finite_or_null(value)))
