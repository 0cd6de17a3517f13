"""Reports that aggregate project financials by client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourledger.entities import TOTALS
from hourledger.functions.money import money_columns, round_to_cents
from hourledger.operators.financials import (
    MEASURES,
    select_client_names,
    entry_sums,
    select_project_details,
    project_owners,
    project_totals,
    sum_columns,
    synced_projects,
)
from hourledger.operators.joins import lookup
from hourledger.operators.ordering import with_position
from hourledger.sources.tables import Tables

TOP_PROJECTS = 3


def client_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's totals, margin and billing rank. Totals match the project records."""
    tables = Tables(spark, data_dir)
    return rank_clients(tables.clients, tables.projects, project_totals(tables.entries))


def top_projects_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's top three projects by billing, with their share of its billing."""
    tables = Tables(spark, data_dir)
    projects = synced_projects(tables.projects, tables.clients)
    return top_projects(projects, project_totals(tables.entries))


def financials_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours, cost and billing by client and year, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return cube_by_client_and_year(
        tables.entries, project_owners(tables.projects, tables.clients)
    )


def rank_clients(
    clients: DataFrame, projects: DataFrame, totals: DataFrame
) -> DataFrame:
    """Sum the rounded project ``totals`` per client and rank clients by billing.

    Ties share a rank. Clients with null billing get a null rank.
    """
    client_totals = (
        select_project_details(projects)
        .join(totals, "project_id", "left")
        .groupBy("client_id")
        .agg(
            F.count("*").alias("projects"),
            F.count_if("is_active").alias("active_projects"),
            *(F.sum(round_to_cents(total)).alias(total) for total in TOTALS),
        )
    )
    all_clients = select_client_names(clients).join(client_totals, "client_id", "left")
    ordered = with_position(
        all_clients, F.desc_nulls_last("total_billing"), "client_id"
    )
    ranks = ordered.groupBy("total_billing").agg(
        F.min("position").alias("billing_rank")
    )
    margin = F.when(
        F.coalesce(*TOTALS).isNotNull(),
        F.zeroifnull("total_billing") - F.zeroifnull("total_cost"),
    )
    return lookup(ordered, ranks, "total_billing", row_id="client_id").select(
        "client_id",
        "client_name",
        F.zeroifnull("projects").alias("projects"),
        F.zeroifnull("active_projects").alias("active_projects"),
        *(F.col(total).cast("double") for total in TOTALS),
        margin.cast("double").alias("margin"),
        "billing_rank",
    )


def top_projects(
    projects: DataFrame, totals: DataFrame, top_n: int = TOP_PROJECTS
) -> DataFrame:
    """Return each client's ``top_n`` projects by billing, excluding those with null billing.

    Spark also applies the row-number limit before the shuffle, so even a heavily skewed client
    shuffles only ``top_n`` rows from each partition.
    """
    billing = totals.select(
        "project_id", round_to_cents("total_billing").alias("billing")
    ).dropna()
    billed = projects.join(billing, "project_id")
    rank_window = Window.partitionBy("client_id").orderBy(
        F.desc("billing"), "project_id"
    )
    ranked = billed.withColumn("place", F.row_number().over(rank_window))
    top_ranked = ranked.filter(F.col("place") <= top_n)
    client_totals = billed.groupBy("client_id").agg(
        F.sum("billing").cast("double").alias("client_billing")
    )
    project_billing = F.col("billing").cast("double")
    return top_ranked.join(client_totals, "client_id").select(
        "client_id",
        "place",
        "project_id",
        "project_name",
        project_billing.alias("total_billing"),
        F.try_divide(project_billing, "client_billing").alias("billing_share"),
    )


def cube_by_client_and_year(entries: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute all four grains from exact sums pre-aggregated by project and year."""
    project_years = (
        entries.groupBy("project_id", F.year("spent_date").alias("work_year"))
        .agg(*entry_sums())
        .join(owners, "project_id")
    )
    grain = F.get(
        F.lit(["client_year", "client", "year", "all"]), F.grouping_id().cast("int")
    )
    cube = project_years.cube("client_id", "work_year").agg(
        grain.alias("grain"),
        F.count_distinct("project_id").alias("projects"),
        *sum_columns("entries", *MEASURES),
    )
    return cube.withColumns(money_columns(*MEASURES)).select(
        "grain", "client_id", "work_year", "entries", "projects", *MEASURES
    )
