"""Validate stored links and totals against their expected values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import CLIENTS, PROJECTS, TOTALS
from hourledger.functions.money import as_money, exact_sum, finite_or_null
from hourledger.operators.joins import lookup
from hourledger.operators.matching import (
    compare_records,
    any_column_differs,
    key_index,
    visible,
)
from hourledger.plans.extract import source_rows
from hourledger.sources.tables import Tables

_PROJECT_TOTALS = PROJECTS.without(*(set(PROJECTS.value_columns) - set(TOTALS)))


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visible project record's client link with its expected target and status."""
    tables = Tables(spark, data_dir)
    return validate_links(tables.project_records, tables.client_records)


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored totals against totals recomputed from the source, per client."""
    tables = Tables(spark, data_dir)
    return reconcile_totals(source_rows(tables, PROJECTS), tables.project_records)


def validate_links(project_records: DataFrame, client_records: DataFrame) -> DataFrame:
    """Classify links: ``ok`` if and only if the target is the match for the project's client id."""
    expected = key_index(client_records, CLIENTS).select(
        "client_id", F.col("record_id").alias("expected_record_id")
    )
    targets = client_records.select(
        F.col("record_id").alias("client_record_id"),
        F.col("client_id").alias("target_key"),
        F.col("in_view").alias("target_in_view"),
    )
    links = visible(project_records).select(
        "record_id", "client_id", "client_record_id"
    )
    with_expected = lookup(links, expected, "client_id", row_id="record_id")
    with_targets = lookup(
        with_expected, targets, "client_record_id", row_id="record_id"
    )
    status = (
        F.when(F.col("client_record_id").isNull(), "unset")
        .when(F.col("target_in_view").isNull(), "dangling")
        .when(
            ~(F.col("target_key") == F.col("client_id")).eqNullSafe(True),
            "wrong_client",
        )
        .when(~F.col("target_in_view"), "hidden")
        .when(F.col("client_record_id") != F.col("expected_record_id"), "shadowed")
        .otherwise("ok")
    )
    return with_targets.select(
        *links.columns, "expected_record_id", status.alias("status")
    )


def reconcile_totals(project_rows: DataFrame, project_records: DataFrame) -> DataFrame:
    """Count unsynced and stale projects and sum expected and stored amounts per source client."""
    amount_columns = {
        "due_cost": "total_cost",
        "due_billing": "total_billing",
        "stored_cost": "stored.total_cost",
        "stored_billing": "stored.total_billing",
    }
    return (
        compare_records(project_rows, project_records, _PROJECT_TOTALS)
        .groupBy(F.col("source_client_id").alias("client_id"))
        .agg(
            F.count("*").alias("projects"),
            F.count_if(F.col("record_id").isNull()).alias("unsynced"),
            F.count_if(any_column_differs(*TOTALS)).alias("stale"),
            *(
                as_money(exact_sum(finite_or_null(column))).alias(name)
                for name, column in amount_columns.items()
            ),
        )
    )
