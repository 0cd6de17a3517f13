"""Dry runs that preview a sync without writing to the destination."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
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
)
from hourledger.operators.matching import (
    drop_noop_updates,
    compare_records,
    any_column_differs,
    match_records,
    visible,
    with_client_links,
)
from hourledger.operators.mutations import BATCH_SIZE, MutationPlan
from hourledger.operators.ordering import with_position
from hourledger.operators.payloads import payload, sparse_payload
from hourledger.plans.extract import source_rows
from hourledger.remote.pacing import CALL_INTERVAL_MS
from hourledger.session import run_concurrently
from hourledger.sources.pages import record_schema
from hourledger.sources.tables import Tables


def linked_rows(tables: Tables, entity: Entity) -> DataFrame:
    """Return the entity's source rows, with client links resolved for projects."""
    source_df = source_rows(tables, entity)
    return (
        with_client_links(source_df, tables.client_records)
        if entity.links_to_clients
        else source_df
    )


def planned_rows(tables: Tables, entity: Entity) -> DataFrame:
    """Return the entity's source rows with their planned ``action`` and ``record_id``."""
    return match_records(linked_rows(tables, entity), tables.records(entity), entity)


def client_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's planned upsert action and its position in name order."""
    planned_df = with_position(
        planned_rows(Tables(spark, data_dir), CLIENTS), *CLIENTS.order()
    )
    client_id = F.col("source_id").alias("client_id")
    return planned_df.select(
        client_id, "name", "is_active", "action", "record_id", "position"
    )


def project_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each synced project with its totals, client link and position within its action."""
    plan = MutationPlan.plan(planned_rows(Tables(spark, data_dir), PROJECTS), PROJECTS)
    return plan.rows().select(
        F.col("source_id").alias("project_id"),
        "action",
        "record_id",
        F.col("source_client_id").alias("client_id"),
        "client_record_id",
        "project_name",
        "is_active",
        *TOTALS,
        "position",
    )


def client_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload of each client mutation and the values parsed back from it."""
    return _build_and_parse_payloads(Tables(spark, data_dir), CLIENTS).select(
        "client_id",
        "action",
        "payload",
        *_sent(
            CLIENTS, sent_key="client_id", sent_name="name", sent_active="is_active"
        ),
        "null_fields",
    )


def project_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload of each project mutation and the values parsed back from it."""
    sent_columns = _sent(
        PROJECTS,
        sent_key="project_id",
        sent_name="project_name",
        sent_cost="total_cost",
        sent_billing="total_billing",
    )
    link_json = F.to_json(_sent_field(PROJECTS, "client_record_id")).alias("link_json")
    return _build_and_parse_payloads(Tables(spark, data_dir), PROJECTS).select(
        "project_id",
        "action",
        "payload",
        *sent_columns,
        "field_count",
        "null_fields",
        link_json,
    )


def write_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ordered updates and creates of both entities into batches, one per API call."""
    tables = Tables(spark, data_dir)

    def build_batches(entity: Entity) -> DataFrame:
        return MutationPlan.plan(planned_rows(tables, entity), entity).batches(
            F.col(entity.key)
        )

    batch_dfs = run_concurrently(
        spark, partial(build_batches, CLIENTS), partial(build_batches, PROJECT_DETAILS)
    )
    return union_entities(*batch_dfs).select(
        "entity",
        "action",
        "batch_no",
        F.size("members").alias("batch_size"),
        F.array_join("members", ",").alias("record_keys"),
    )


def sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return read, update and create counts per table, with the rate-limited write duration."""
    return count_planned_writes(Tables(spark, data_dir))


def count_planned_writes(tables: Tables) -> DataFrame:
    """Return one row of counts for each of the two entities, even if its tables are empty."""

    def compute_counts(entity: Entity) -> DataFrame:
        is_unlinked = (
            F.col("client_record_id").isNull()
            if entity.links_to_clients
            else F.lit(False)
        )
        planned_df = planned_rows(tables, entity).select(
            "action", is_unlinked.alias("unlinked")
        )
        visible_df = visible(tables.records(entity)).select(
            F.col(entity.key).isNull().alias("keyless")
        )
        return planned_df.unionByName(visible_df, allowMissingColumns=True).agg(
            F.count("action").alias("source_rows"),
            F.count("keyless").alias("records_read"),
            F.count_if("keyless").alias("keyless"),
            F.count_if(F.col("action") == UPDATE).alias("updates"),
            F.count_if(F.col("action") == CREATE).alias("creates"),
            F.ceil(F.count_if(F.col("action") == UPDATE) / BATCH_SIZE).alias(
                "update_batches"
            ),
            F.ceil(F.count_if(F.col("action") == CREATE) / BATCH_SIZE).alias(
                "create_batches"
            ),
            F.count_if("unlinked").alias("unresolved_links"),
        )

    paced_ms = (F.col("update_batches") + F.col("create_batches")) * CALL_INTERVAL_MS
    return union_entities(
        compute_counts(CLIENTS), compute_counts(PROJECT_DETAILS)
    ).withColumn("paced_ms", paced_ms)


def changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each changed field in the matched records."""
    tables = Tables(spark, data_dir)

    def diff_fields(entity: Entity) -> DataFrame:
        compared_df = _compare_with_destination(tables, entity)
        field_changes = [
            F.when(any_column_differs(column), _field_change_struct(column))
            for column in entity.value_columns
        ]
        return compared_df.select(
            "record_id", F.inline(F.array(*field_changes))
        ).dropna(subset="field_name")

    return build_per_entity(diff_fields)


def changed_only_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return JSON update payloads containing only changed fields, skipping no-op updates."""
    tables = Tables(spark, data_dir)

    def build_sparse_updates(entity: Entity) -> DataFrame:
        mutations_df = drop_noop_updates(
            _compare_with_destination(tables, entity), entity
        )
        return mutations_df.filter(F.col("action") == UPDATE).select(
            "record_id",
            F.size("changed").alias("field_count"),
            sparse_payload(entity, F.col("changed")).alias("payload"),
        )

    return build_per_entity(build_sparse_updates)


def _compare_with_destination(tables: Tables, entity: Entity) -> DataFrame:
    return compare_records(linked_rows(tables, entity), tables.records(entity), entity)


def _field_change_struct(column: str) -> Column:
    values = [F.col("stored")[column], F.col(column)]
    nulls = [F.lit(None), F.lit(None)]
    texts, amounts = (nulls, values) if column in TOTALS else (values, nulls)
    return F.struct(F.lit(column), *texts, *amounts).cast(
        "struct<field_name string, old_text string, new_text string, "
        "old_amount double, new_amount double>"
    )


def _build_and_parse_payloads(tables: Tables, entity: Entity) -> DataFrame:
    payloads_df = planned_rows(tables, entity).select(
        F.col("source_id").alias(entity.key), "action", payload(entity).alias("payload")
    )
    field_map = F.from_json("payload", "fields map<string, string>")["fields"]
    parsed_df = payloads_df.withColumns(
        {
            "sent": F.from_json("payload", record_schema(entity)),
            "values": F.map_values(field_map),
        }
    )
    non_null_count = F.size(F.array_compact("values"))
    return parsed_df.withColumns(
        {
            "field_count": F.size("values"),
            "null_fields": F.size("values") - non_null_count,
        }
    )


def _sent(entity: Entity, **columns: str) -> list[Column]:
    fields = [
        _sent_field(entity, column).alias(alias) for alias, column in columns.items()
    ]
    return [F.col("sent.id").alias("sent_id"), *fields]


def _sent_field(entity: Entity, column: str) -> Column:
    (label,) = [field.label for field in entity.fields if field.column == column]
    return F.col("sent.fields")[label]
