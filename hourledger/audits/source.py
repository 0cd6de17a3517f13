"""Find source rows that a sync would drop or that would distort its totals."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.errors import SchemaMismatchError
from hourledger.functions.money import (
    as_money,
    entry_billing,
    entry_cost,
    exact_multiple,
    finite_or_null,
    money_columns,
)
from hourledger.functions.text import is_blank
from hourledger.operators.financials import MEASURES, entry_sums, sum_columns
from hourledger.operators.joins import lookup
from hourledger.session import run_concurrently
from hourledger.sources.schemas import SCHEMAS, SYNCED_COLUMNS
from hourledger.sources.tables import Tables
from hourledger.workspace import resolve_output_folder, materialize, save

HOURS_IN_A_DAY = 24


def source_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per source row and failed check, and save the full invalid rows to a report."""
    tables = Tables(spark, data_dir)
    report_dir = resolve_output_folder(spark, out_dir, "source-problems")
    tables.require(*SYNCED_COLUMNS)
    for name in SYNCED_COLUMNS:
        if missing := sorted(set(SCHEMAS[name].names) - set(tables.read(name).columns)):
            raise SchemaMismatchError(f"{name} lacks the columns {missing}")
    checks = {
        "src_clients": partial(client_problems, tables.clients),
        "src_projects": partial(project_problems, tables.projects, tables.clients),
        "time_entries": partial(entry_problems, tables.entries, tables.projects),
    }

    def validate_and_save(table: str) -> DataFrame:
        return save(checks[table](), f"{report_dir}/{table}").select(
            F.lit(table).alias("source_table"),
            "id",
            F.explode("problems").alias("problem"),
        )

    results = run_concurrently(
        spark, *(partial(validate_and_save, table) for table in checks)
    )
    return reduce(DataFrame.unionByName, results)


def dropped_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for entries that reach synced projects and those each join drops."""
    tables = Tables(spark, data_dir)
    return reconcile_entries(tables.entries, tables.projects, tables.clients)


def repeated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate time entries submitted under different ids, and the amounts they add."""
    return find_duplicate_entries(Tables(spark, data_dir).entries)


def client_problems(clients: DataFrame) -> DataFrame:
    """Return invalid clients, with their failed checks in ``problems``."""
    return _find_invalid_rows(
        clients, clients.columns, blank_name=is_blank(F.col("name"))
    )


def project_problems(projects: DataFrame, clients: DataFrame) -> DataFrame:
    """Return invalid projects with their ``problems``, excluding any inherited from the client."""
    return _find_invalid_rows(
        _flag_missing_parents(projects, "client_id", clients),
        projects.columns,
        blank_name=is_blank(F.col("name")),
        no_client=F.col("client_id").isNull(),
        unknown_client=F.col("unknown"),
        no_created_at=F.col("created_at").isNull(),
    )


def entry_problems(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Return invalid entries with their ``problems``, excluding any inherited from the project."""
    return _find_invalid_rows(
        _flag_missing_parents(entries, "project_id", projects),
        entries.columns,
        no_project=F.col("project_id").isNull(),
        unknown_project=F.col("unknown"),
        no_hours=finite_or_null("hours").isNull(),
        over_24_hours=F.abs(finite_or_null("hours")) > HOURS_IN_A_DAY,
    )


def reconcile_entries(
    entries: DataFrame, projects: DataFrame, clients: DataFrame
) -> DataFrame:
    """Aggregate entries by sync outcome (``fate``). The rows sum to the totals of the full table."""
    known_clients = clients.select(
        F.col("id").alias("client_id"), F.lit(True).alias("has_client")
    )
    known_projects = lookup(
        projects.select(F.col("id").alias("project_id"), "client_id"),
        known_clients,
        "client_id",
        row_id="project_id",
    ).withColumn("has_project", F.lit(True))
    outcome = (
        F.when(F.col("project_id").isNull(), "no_project")
        .when(F.col("has_project").isNull(), "unknown_project")
        .when(F.col("client_id").isNull(), "no_client")
        .when(F.col("has_client").isNull(), "unknown_client")
        .otherwise("synced")
    )
    return (
        entries.groupBy("project_id")
        .agg(*entry_sums())
        .join(known_projects, "project_id", "left")
        .groupBy(outcome.alias("fate"))
        .agg(
            *sum_columns("entries"),
            F.count("project_id").alias("projects"),
            *sum_columns(*MEASURES),
        )
        .withColumns(money_columns(*MEASURES))
    )


def find_duplicate_entries(entries: DataFrame) -> DataFrame:
    """Return one row per group of duplicates. They have equal amounts, so no self-join is needed."""
    numeric_columns = [
        finite_or_null(name).alias(name)
        for name in ("hours", "cost_rate", "billable_rate")
    ]
    # Nearly every entry is unique and gets shuffled, so hash the notes to reduce the shuffle size.
    notes_digest = F.unhex(F.sha2("notes", 256)).alias("notes_digest")
    duplicate_groups = (
        entries.groupBy(
            "project_id",
            "user_id",
            "task",
            "spent_date",
            notes_digest,
            *numeric_columns,
        )
        .agg(
            F.min("id").alias("first_entry_id"),
            (F.count("*") - 1).alias("extra_entries"),
        )
        .filter(F.col("extra_entries") > 0)
    )
    return duplicate_groups.select(
        "first_entry_id",
        "project_id",
        "spent_date",
        "extra_entries",
        as_money(exact_multiple(entry_cost(), F.col("extra_entries"))).alias(
            "extra_cost"
        ),
        as_money(exact_multiple(entry_billing(), F.col("extra_entries"))).alias(
            "extra_billing"
        ),
    )


def _flag_missing_parents(
    df: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Set ``unknown`` on rows whose foreign key has no matching parent.

    There are usually few missing parents, in which case ``df`` is not shuffled, regardless of the
    size of ``parents``.
    """
    referenced_ids = df.select(foreign_key).dropna().distinct()
    missing_ids = referenced_ids.join(
        parents.select(F.col("id").alias(foreign_key)), foreign_key, "left_anti"
    )
    unknown_parents = materialize(missing_ids, "unknown-parents").withColumn(
        "unknown", F.lit(True)
    )
    return lookup(df, unknown_parents, foreign_key, row_id="id")


def _find_invalid_rows(
    df: DataFrame, columns: list[str], **checks: Column
) -> DataFrame:
    failed_checks = [
        F.when(condition, problem) for problem, condition in checks.items()
    ]
    problems = F.array_compact(F.array(*failed_checks)).alias("problems")
    return df.filter(F.coalesce(*failed_checks).isNotNull()).select(*columns, problems)
