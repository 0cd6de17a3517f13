"""Aggregate time entries into cost and billing totals per project.

Entries are aggregated by project before any join, so the largest table is scanned once and
pruned to four columns. Partial aggregation reduces even a heavily skewed project to one row per
input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hourledger.entities import TOTALS
from hourledger.functions.money import (
    decimal_product_sum,
    entry_billing,
    entry_cost,
    exact_sum,
    finite_or_null,
    money_columns,
)
from hourledger.operators.joins import lookup
from hourledger.workspace import materialize

PRICING_COLUMNS = ("project_id", "hours", "cost_rate", "billable_rate")
MEASURES = ("total_hours", *TOTALS)


def entry_sums() -> list[Column]:
    """Return aggregates for the ``entries`` count and the three exact, unrounded ``MEASURES``."""
    return [
        F.count("*").alias("entries"),
        exact_sum(finite_or_null("hours")).alias("total_hours"),
        *money_sums(),
    ]


def money_sums() -> list[Column]:
    """Return exact, unrounded ``total_cost`` and ``total_billing`` aggregates over entries."""
    return [
        exact_sum(entry_cost()).alias("total_cost"),
        exact_sum(entry_billing()).alias("total_billing"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def price_entries(entries: DataFrame) -> DataFrame:
    """Compute the unrounded ``cost`` and ``billing`` of each entry."""
    return entries.select(
        F.col("id").alias("entry_id"),
        "project_id",
        "hours",
        entry_cost().alias("cost"),
        entry_billing().alias("billing"),
    )


def project_totals(entries: DataFrame) -> DataFrame:
    """Compute the ``entries`` count and exact totals per project id, including unknown projects.

    Supports streaming DataFrames. If hours and rate are both decimals, their products are not
    rounded.
    """

    def sum_amount(rate_column: str, amount: Column) -> Column:
        factor_types = {
            name: entries.schema[name].dataType for name in ("hours", rate_column)
        }
        all_decimal = all(
            isinstance(data_type, DecimalType) for data_type in factor_types.values()
        )
        return decimal_product_sum(factor_types) if all_decimal else exact_sum(amount)

    return (
        entries.filter(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(
            F.count("*").alias("entries"),
            sum_amount("cost_rate", entry_cost()).alias("total_cost"),
            sum_amount("billable_rate", entry_billing()).alias("total_billing"),
        )
    )


def select_client_names(clients: DataFrame) -> DataFrame:
    return clients.select(
        F.col("id").alias("client_id"), F.col("name").alias("client_name")
    )


def select_project_details(projects: DataFrame) -> DataFrame:
    return projects.select(
        F.col("id").alias("project_id"),
        F.col("name").alias("project_name"),
        "is_active",
        "client_id",
        "created_at",
    )


def filter_known_clients(
    df: DataFrame, clients: DataFrame, *, row_id: str
) -> DataFrame:
    """Keep the rows whose ``client_id`` exists in the source ``clients`` table."""
    client_ids = clients.select(F.col("id").alias("client_id"))
    return lookup(df, client_ids, "client_id", "left_semi", row_id=row_id)


def synced_projects(projects: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the projects to sync: those whose client exists in the source, active or not."""
    return filter_known_clients(
        select_project_details(projects), clients, row_id="project_id"
    )


def project_owners(projects: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the ``project_id`` and ``client_id`` of each synced project."""
    return synced_projects(projects, clients).select("project_id", "client_id")


def with_totals(projects: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each project's totals, rounded to cents. Totals are null if it has no priced entries."""
    rounded_totals = totals.select("project_id", *TOTALS).withColumns(
        money_columns(*TOTALS)
    )
    return projects.join(rounded_totals, "project_id", "left")


def roll_up(clients: DataFrame, projects: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per synced project, with its client name and totals."""
    projects_with_clients = lookup(
        select_project_details(projects),
        select_client_names(clients),
        "client_id",
        "inner",
        row_id="project_id",
    )
    return with_totals(projects_with_clients, project_totals(entries)).select(
        "project_id",
        "project_name",
        "is_active",
        "client_id",
        "client_name",
        "created_at",
        *TOTALS,
    )


def entry_detail(
    clients: DataFrame, projects: DataFrame, entries: DataFrame
) -> DataFrame:
    """Full outer join priced entries with projects, including each project's client.

    Spark cannot broadcast a full outer join or split its skewed partitions, so this unions a left
    join from entries with the projects that have no entries. ``synced`` flags the rows that are
    included in a synced project's totals.
    """
    projects_with_clients = lookup(
        select_project_details(projects).select(
            "project_id", "project_name", "client_id"
        ),
        select_client_names(clients).withColumn("synced", F.lit(True)),
        "client_id",
        row_id="project_id",
    )
    projects_with_clients = materialize(projects_with_clients, "projects")
    priced_entries = price_entries(entries).withColumnRenamed(
        "project_id", "entry_project_id"
    )
    enriched_entries = lookup(
        priced_entries,
        projects_with_clients.withColumn("entry_project_id", F.col("project_id")),
        "entry_project_id",
        row_id="entry_id",
    )
    unmatched_projects = projects_with_clients.join(
        entries.select("project_id").distinct(), "project_id", "left_anti"
    )
    return enriched_entries.unionByName(
        unmatched_projects, allowMissingColumns=True
    ).select(
        *priced_entries.columns,
        "project_id",
        "project_name",
        "client_id",
        "client_name",
        F.col("synced").isNotNull().alias("synced"),
    )
