"""Project totals that support retractions, for incremental updates from a change feed.

A *posting* adds one version of an entry to a project (``sign`` 1) or retracts it (-1). A
*balance* is the exact sum of postings. It also counts its priced entries, because a total must
become null rather than zero when the last one is retracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourledger.functions.money import (
    EXACT_DECIMAL_TYPE,
    as_money,
    entry_billing,
    entry_cost,
    exact_sum,
)
from hourledger.operators.latest import latest

CONTRIBUTION_COLUMNS = ("project_id", "cost", "billing")
_COUNT_COLUMNS = ("entries", "cost_terms", "billing_terms")
_SUM_COLUMNS = ("cost_sum", "billing_sum")
BALANCE_COLUMNS = (*_COUNT_COLUMNS, *_SUM_COLUMNS)


def entry_versions(entries: DataFrame) -> DataFrame:
    """Return each stored entry's contribution as an initial version that precedes all changes."""
    return entries.select(
        F.col("id").alias("entry_id"),
        F.lit(None).cast("long").alias("change_id"),
        "project_id",
        entry_cost().alias("cost"),
        entry_billing().alias("billing"),
    )


def change_versions(changes: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return an entry's contribution after each change. Deletes have a null ``project_id``."""
    return changes.select(
        "entry_id",
        "change_id",
        F.when(~F.col("is_deleted"), F.col("project_id")).alias("project_id"),
        entry_cost().alias("cost"),
        entry_billing().alias("billing"),
        *extra_cols,
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each entry's latest version by change id, regardless of arrival order or duplicates."""
    return latest(versions, ["entry_id"], ["change_id"])


def postings(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Union the added versions (``sign`` 1) with the retracted versions (``sign`` -1)."""
    additions = added.withColumn("sign", F.lit(1))
    if removed is None:
        return additions
    return additions.unionByName(
        removed.withColumn("sign", F.lit(-1)), allowMissingColumns=True
    )


def balances(postings_df: DataFrame, *keys: str) -> DataFrame:
    """Sum postings by project and any additional ``keys``, dropping those with a null project."""
    sign = F.col("sign")
    return (
        postings_df.filter(F.col("project_id").isNotNull())
        .groupBy("project_id", *keys)
        .agg(
            F.sum(sign).alias("entries"),
            F.sum(F.nvl2("cost", sign, F.lit(0))).alias("cost_terms"),
            F.sum(F.nvl2("billing", sign, F.lit(0))).alias("billing_terms"),
            exact_sum(F.col("cost") * sign).alias("cost_sum"),
            exact_sum(F.col("billing") * sign).alias("billing_sum"),
        )
    )


def opening_balances(entries: DataFrame) -> DataFrame:
    return balances(postings(entry_versions(entries)))


def compute_balance_deltas(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the net balance change for each project affected by the change feed."""
    latest_versions = get_latest_versions(change_versions(changes))
    superseded = entry_versions(entries).join(latest_versions, "entry_id", "left_semi")
    return balances(postings(latest_versions, superseded))


def add_balances(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.unionByName(right)
        .groupBy("project_id")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            *(
                F.sum(name).cast(EXACT_DECIMAL_TYPE).alias(name)
                for name in _SUM_COLUMNS
            ),
        )
    )


def finalize_balances(balances_df: DataFrame, *keys: str) -> DataFrame:
    """Return balances for reporting: ``entries`` plus cost and billing totals rounded to cents."""
    return balances_df.select(
        "project_id",
        *keys,
        "entries",
        F.when(F.col("cost_terms") > 0, as_money("cost_sum")).alias("total_cost"),
        F.when(F.col("billing_terms") > 0, as_money("billing_sum")).alias(
            "total_billing"
        ),
    )
