"""Serialize mutations as JSON payloads for the record store API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourledger.entities import CREATE, UPDATE, Entity, Field
from hourledger.functions.keys import link_list

# Nulls must be sent explicitly, because they clear the stored value.
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def payload(entity: Entity) -> Column:
    """Serialize a matched row to JSON: ``{id, fields}`` for an update, ``{fields}`` for a create."""
    update_struct = F.struct(F.col("record_id").alias("id"), _fields(entity, UPDATE))
    create_struct = F.struct(_fields(entity, CREATE))
    return F.when(
        F.col("action") == UPDATE, F.to_json(update_struct, _KEEP_NULLS_OPTIONS)
    ).otherwise(F.to_json(create_struct, _KEEP_NULLS_OPTIONS))


def sparse_payload(entity: Entity, changed_columns: Column) -> Column:
    """Like ``payload``, but updates include only the fields in the ``changed_columns`` array."""
    json_members = [
        F.when(
            F.array_contains(changed_columns, field.column),
            _json_member(_labelled_column(field)),
        )
        for field in entity.fields_for(UPDATE)
    ]
    update_json = F.format_string(
        '{%s,"fields":{%s}}',
        _json_member(F.col("record_id").alias("id")),
        F.concat_ws(",", *json_members),
    )
    return F.when(F.col("action") == UPDATE, update_json).otherwise(payload(entity))


def request_body(payloads: Column) -> Column:
    """Build the request body for one write call from an array of payloads."""
    return F.concat(F.lit('{"records":['), F.array_join(payloads, ","), F.lit("]}"))


def _fields(entity: Entity, action: str) -> Column:
    return F.struct(*map(_labelled_column, entity.fields_for(action))).alias("fields")


def _labelled_column(field: Field) -> Column:
    return (link_list(field.column) if field.is_link else F.col(field.column)).alias(
        field.label
    )


def _json_member(aliased_column: Column) -> Column:
    """Serialize a column as a single ``"label":value`` JSON object member."""
    json_object = F.to_json(F.struct(aliased_column), _KEEP_NULLS_OPTIONS)
    return F.substring(json_object, 2, F.length(json_object) - 2)
