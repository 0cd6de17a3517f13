"""Find destination keys that block a sync, are orphaned, or cause duplicate creates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import (
    CLIENTS,
    PROJECT_DETAILS,
    PROJECTS,
    Entity,
    build_per_entity,
    union_entities,
    with_common_names,
)
from hourledger.functions.keys import normalize_key, is_canonical_id, id_to_key
from hourledger.operators.joins import lookup
from hourledger.operators.matching import SCAN_ORDER, filter_matchable_records, visible
from hourledger.plans.extract import source_rows
from hourledger.sources.tables import Tables
from hourledger.workspace import resolve_output_folder, save


def sync_preflight(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count invalid keys per table and report whether a strict run can start.

    The invalid records are saved to a report.
    """
    tables = Tables(spark, data_dir)
    report_dir = resolve_output_folder(spark, out_dir, "key-problems")
    invalid_records = save(
        build_per_entity(lambda e: key_problems(tables.records(e), e)), report_dir
    )
    return build_per_entity(
        lambda e: _summarize_key_checks(
            tables.records(e), invalid_records.filter(F.col("entity") == e.name)
        )
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visible records that are never synced because the source row or its client is gone."""
    tables = Tables(spark, data_dir)
    return find_orphans(
        tables.clients, tables.projects, tables.client_records, tables.project_records
    )


def avoidable_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find creates that would duplicate a record that is hidden or has a mistyped key."""
    tables = Tables(spark, data_dir)
    near_matches = [
        find_near_matches(source_rows(tables, entity), tables.records(entity), entity)
        for entity in (CLIENTS, PROJECT_DETAILS)
    ]
    return union_entities(*near_matches)


def key_problems(records: DataFrame, entity: Entity) -> DataFrame:
    """Return visible records flagged ``keyless``, ``repeated`` or ``unusable`` (non-canonical)."""
    key = F.col("record_key")
    visible_records = visible(records).select(
        *SCAN_ORDER, F.col(entity.key).alias("record_key")
    )
    duplicate_keys = (
        visible_records.groupBy("record_key").count().filter(F.col("count") > 1)
    )
    flagged = lookup(
        visible_records, duplicate_keys, "record_key", row_id="record_id"
    ).select(
        *visible_records.columns,
        key.isNull().alias("keyless"),
        F.col("count").isNotNull().alias("repeated"),
        (key.isNotNull() & ~is_canonical_id(key)).alias("unusable"),
    )
    return flagged.filter("keyless OR repeated OR unusable")


def find_orphans(
    clients: DataFrame,
    projects: DataFrame,
    client_records: DataFrame,
    project_records: DataFrame,
) -> DataFrame:
    """Return orphaned records from both tables, with a linked project count for each client."""
    known_clients = clients.select(
        F.col("id").alias("client_id"), F.lit(True).alias("synced")
    )
    source_by_entity = {
        CLIENTS: known_clients.withColumnRenamed("client_id", "id"),
        PROJECTS: lookup(
            projects.select("id", "client_id"), known_clients, "client_id", row_id="id"
        ),
    }

    def find_entity_orphans(records: DataFrame, entity: Entity) -> DataFrame:
        source = source_by_entity[entity].select(
            id_to_key("id").alias("record_key"),
            F.col("synced").isNotNull().alias("synced"),
        )
        matchable = with_common_names(filter_matchable_records(records, entity), entity)
        stored = matchable.select("record_id", "record_key", "name")
        reason = F.when(F.col("synced").isNull(), "not_in_source").when(
            ~F.col("synced"), "client_missing"
        )
        joined = lookup(stored, source, "record_key", row_id="record_id")
        return joined.select(*stored.columns, reason.alias("reason")).dropna(
            subset="reason"
        )

    orphan_clients = find_entity_orphans(client_records, CLIENTS).join(
        count_links(project_records, "linked_projects"), "record_id", "left"
    )
    return union_entities(
        orphan_clients.fillna({"linked_projects": 0}),
        find_entity_orphans(project_records, PROJECTS),
    )


def count_links(project_records: DataFrame, output_col: str) -> DataFrame:
    """Count the project records, including hidden ones, that link to each client ``record_id``."""
    by_client_record = project_records.groupBy(
        F.col("client_record_id").alias("record_id")
    )
    return by_client_record.agg(F.count("*").alias(output_col))


def find_near_matches(
    source_df: DataFrame, records: DataFrame, entity: Entity
) -> DataFrame:
    """Find likely matches for unmatched source rows among hidden records and mistyped keys."""
    existing_keys = (
        filter_matchable_records(records, entity).select(entity.key).distinct()
    )
    creates = source_df.join(existing_keys, entity.key, "left_anti").select(
        F.col(entity.key).alias("intended"), "source_id"
    )
    key = F.col(entity.key)
    candidates = records.select(
        "record_id",
        key.alias("record_key"),
        "in_view",
        normalize_key(key).alias("intended"),
    ).filter(~F.col("in_view") | (F.col("record_key") != F.col("intended")))
    cause = F.when(F.col("record_key") == F.col("intended"), "hidden").otherwise(
        "mistyped"
    )
    return lookup(candidates, creates, "intended", "inner", row_id="record_id").select(
        "source_id", "record_id", "record_key", "in_view", cause.alias("cause")
    )


def _summarize_key_checks(records: DataFrame, invalid_records: DataFrame) -> DataFrame:
    first_keyless = F.min(F.when(F.col("keyless"), F.struct(*SCAN_ORDER)))
    summary = invalid_records.agg(
        F.count_if("keyless").alias("keyless"),
        first_keyless["record_id"].alias("first_keyless_record"),
        F.count_distinct(F.when(F.col("repeated"), F.col("record_key"))).alias(
            "repeated_keys"
        ),
        F.count_if("unusable").alias("unusable_keys"),
    )
    return summary.select(
        records.agg(F.count("*")).scalar().alias("records"),
        records.agg(F.count_if(~F.col("in_view"))).scalar().alias("hidden"),
        "*",
        (F.col("keyless") == 0).alias("may_run"),
    )
