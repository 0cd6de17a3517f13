"""Reconstruct the store's tables after a run from the payloads that were sent to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourledger.entities import CREATE, UPDATE, Entity, Field
from hourledger.operators.mutations import BATCH_SIZE
from hourledger.sinks.record_tables import scan_pos_after
from hourledger.sinks.store_api import WRITTEN
from hourledger.sources.pages import record_schema


def payload_field_names(payload: Column | str) -> Column:
    """Return the store field names present in a payload, including fields set to null."""
    return F.json_object_keys(F.get_json_object(payload, "$.fields"))


def apply_write_results(
    records: DataFrame, results: DataFrame, entity: Entity, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Apply the successful mutations in a run's ``results`` to the entity's ``records``.

    Values come from the payloads, so fields that were not sent are unchanged. New records use
    the IDs assigned by the store. The next run can use the output instead of scanning the store.
    """

    def get_sent_value(field: Field) -> Column:
        value = F.col("sent")[field.label]
        return F.get(value, 0) if field.is_link else value

    def get_updated_value(field: Field) -> Column:
        was_sent = F.array_contains("labels", field.label)
        return F.when(was_sent, get_sent_value(field)).otherwise(F.col(field.column))

    written = results.filter(
        (F.col("entity") == entity.name) & (F.col("status") == WRITTEN)
    )
    parsed = written.withColumn(
        "sent", F.from_json("payload", record_schema(entity))["fields"]
    )
    updates = parsed.filter(F.col("action") == UPDATE).select(
        F.col("target_record_id").alias("record_id"),
        "sent",
        payload_field_names("payload").alias("labels"),
    )
    position = F.col("batch_no") * batch_size + F.col("place") + 1
    creates = parsed.filter(F.col("action") == CREATE).select(
        F.col("new_record_id").alias("record_id"),
        scan_pos_after(records, position).alias("scan_pos"),
        F.lit(True).alias("in_view"),
        *(get_sent_value(field).alias(field.column) for field in entity.fields),
    )
    return (
        records.join(updates, "record_id", "left")
        .withColumns(
            {field.column: get_updated_value(field) for field in entity.fields}
        )
        .select(*records.columns)
        .unionByName(creates, allowMissingColumns=True)
    )
