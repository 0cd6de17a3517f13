"""Individual sync steps as standalone jobs, for tracing how a synced value was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import (
    CLIENTS,
    CREATE,
    PROJECT_DETAILS,
    PROJECTS,
    TOTALS,
    UPDATE,
    Entity,
    build_per_entity,
    union_entities,
    with_common_names,
)
from hourledger.functions.keys import link_list
from hourledger.functions.money import money_columns, round_to_cents
from hourledger.operators.financials import entry_detail, price_entries, project_totals
from hourledger.operators.matching import key_index, filter_matchable_records, visible
from hourledger.operators.ordering import with_position
from hourledger.operators.payloads import payload
from hourledger.plans.dry_runs import linked_rows, planned_rows
from hourledger.plans.extract import source_rows
from hourledger.sources.tables import Tables


def client_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, id and active flag of every client, including inactive ones."""
    clients_df = source_rows(Tables(spark, data_dir), CLIENTS)
    return clients_df.select("name", F.col("source_id").alias("client_id"), "is_active")


def entry_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded cost and billing amounts of each time entry."""
    return price_entries(Tables(spark, data_dir).entries)


def entries_projects_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each time entry to its project and client, keeping projects that have no entries."""
    tables = Tables(spark, data_dir)
    return entry_detail(tables.clients, tables.projects, tables.entries)


def projects_clients_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined entry and project rows whose client exists; these feed the totals."""
    return entries_projects_full_join(spark, data_dir).filter("synced").drop("synced")


def money_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time entry totals per project id in whole cents, rounded once after aggregation."""
    return project_totals(Tables(spark, data_dir).entries).select(
        "project_id",
        (round_to_cents("total_cost") * 100).cast("long").alias("cost_cents"),
        (round_to_cents("total_billing") * 100).cast("long").alias("billing_cents"),
    )


def money_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time entry totals per project id as the doubles sent to the destination."""
    totals_df = project_totals(Tables(spark, data_dir).entries)
    return totals_df.withColumns(money_columns(*TOTALS)).select("project_id", *TOTALS)


def clients_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients in write order: by name (binary collation, nulls last), then by id."""
    clients_df = with_position(
        source_rows(Tables(spark, data_dir), CLIENTS), *CLIENTS.order()
    )
    return clients_df.select(F.col("source_id").alias("client_id"), "name", "position")


def projects_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank synced projects in write order: by ``created_at`` descending (nulls first), then id."""
    projects_df = source_rows(Tables(spark, data_dir), PROJECT_DETAILS).select(
        "source_id", "created_at"
    )
    return with_position(projects_df, *PROJECTS.order()).withColumnRenamed(
        "source_id", "project_id"
    )


def key_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join key used to match each client and synced project to a record."""
    tables = Tables(spark, data_dir)
    key_dfs = [
        with_common_names(source_rows(tables, entity), entity).select(
            "source_id", "record_key"
        )
        for entity in (CLIENTS, PROJECT_DETAILS)
    ]
    return union_entities(*key_dfs)


def view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination records that are visible in the sync's view."""
    tables = Tables(spark, data_dir)
    visible_df = build_per_entity(
        lambda entity: with_common_names(visible(tables.records(entity)), entity)
    )
    return visible_df.drop("in_view")


def key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and id of every visible record with a non-null key, including duplicates."""
    tables = Tables(spark, data_dir)
    matchable_df = build_per_entity(
        lambda e: with_common_names(filter_matchable_records(tables.records(e), e), e)
    )
    return matchable_df.select("entity", "record_key", "record_id", "scan_pos")


def last_record_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index used for matching and linking: the last visible record for each key."""
    tables = Tables(spark, data_dir)
    index_df = build_per_entity(
        lambda e: with_common_names(key_index(tables.records(e), e), e)
    )
    return index_df.select("entity", "record_key", "record_id", "scan_pos", "records")


def matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients and projects whose key exists in the destination."""
    return _rows_for_action(Tables(spark, data_dir), UPDATE).select(
        "entity", "source_id", "name"
    )


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients and projects whose key is missing from the destination."""
    return _rows_for_action(Tables(spark, data_dir), CREATE).select(
        "entity", "source_id", "name"
    )


def record_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of the record that each matched client and project would update."""
    return _rows_for_action(Tables(spark, data_dir), UPDATE).select(
        "entity", "source_id", "record_id"
    )


def link_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client record id for each synced project, or null if there is none yet."""
    return linked_rows(Tables(spark, data_dir), PROJECT_DETAILS).select(
        F.col("source_id").alias("project_id"),
        F.col("source_client_id").alias("client_id"),
        "client_record_id",
    )


def link_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each synced project's client link as the JSON array sent to the destination."""
    link_json = F.to_json(link_list("client_record_id")).alias("link_json")
    return link_lookup(spark, data_dir).select("project_id", link_json)


def client_update_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client update's JSON payload: the record id and three fields."""
    return _build_payloads(Tables(spark, data_dir), CLIENTS, UPDATE)


def client_create_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client create's JSON payload: three fields."""
    return _build_payloads(Tables(spark, data_dir), CLIENTS, CREATE)


def project_update_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project update's JSON payload: the record id and six fields, without the key."""
    return _build_payloads(Tables(spark, data_dir), PROJECTS, UPDATE)


def project_create_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project create's JSON payload: seven fields, including the key."""
    return _build_payloads(Tables(spark, data_dir), PROJECTS, CREATE)


def _rows_for_action(tables: Tables, action: str) -> DataFrame:
    planned_dfs = [
        with_common_names(planned_rows(tables, e), e)
        for e in (CLIENTS, PROJECT_DETAILS)
    ]
    return union_entities(*planned_dfs).filter(F.col("action") == action)


def _build_payloads(tables: Tables, entity: Entity, action: str) -> DataFrame:
    planned_df = planned_rows(tables, entity).filter(F.col("action") == action)
    return planned_df.select(
        F.col("source_id").alias(entity.key), payload(entity).alias("payload")
    )
