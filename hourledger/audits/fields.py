"""Detect schema drift between the store's actual fields and the fields the sync maps.

A scan reads records with a declared schema, so a field that users have renamed or retyped silently
becomes null. This module parses records as variants instead, which require no schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import ENTITIES
from hourledger.sources.pages import extract_raw_records, record_schema
from hourledger.sources.tables import Tables
from hourledger.workspace import literal_table, resolve_output_folder

# Maps each non-numeric Spark base type name to its JSON type.
_JSON_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def store_field_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag store fields that are unmapped, missing or not of the type the sync writes."""
    output_dir = resolve_output_folder(spark, out_dir, "field-drift")
    return classify_field_drift(
        count_fields(extract_raw_records(Tables(spark, data_dir).fetches, output_dir))
    )


def count_fields(records: DataFrame) -> DataFrame:
    """Compute ``records`` and ``first_scan_pos`` per ``entity``, ``field_name`` and ``found_type``.

    The input has ``entity``, ``scan_pos`` and the JSON ``record``. Field names are matched exactly,
    and nested values are not flattened. A record whose ``fields`` is not an object has no fields.
    """
    parsed = records.select(
        "entity", "scan_pos", _parse_record_fields(F.col("record")).alias("fields")
    )
    exploded_fields = records.sparkSession.tvf.variant_explode(F.col("fields").outer())
    fields = parsed.lateralJoin(exploded_fields).filter(F.col("key").isNotNull())
    found_type = _json_type(F.schema_of_variant("value")).alias("found_type")
    return fields.groupBy("entity", F.col("key").alias("field_name"), found_type).agg(
        F.count("*").alias("records"), F.min("scan_pos").alias("first_scan_pos")
    )


def classify_field_drift(field_counts: DataFrame) -> DataFrame:
    """Add ``expected_type``, ``status`` and a row per missing field to ``count_fields`` output."""
    mapped_fields = [
        (
            entity.name,
            field.label,
            fields_schema[field.label].dataType.simpleString().upper(),
        )
        for entity in ENTITIES
        for fields_schema in [record_schema(entity)["fields"].dataType]
        for field in entity.fields
    ]
    schema = "entity string, field_name string, kind string"
    expected = literal_table(field_counts.sparkSession, schema, mapped_fields).select(
        "entity", "field_name", _json_type(F.col("kind")).alias("expected_type")
    )
    status = (
        F.when(F.col("found_type").isNull(), "missing")
        .when(F.col("expected_type").isNull(), "unmapped")
        .when(F.col("found_type").isin(F.col("expected_type"), "null"), "ok")
        .otherwise("retyped")
    )
    return field_counts.join(expected, ["entity", "field_name"], "full").select(
        "entity",
        "field_name",
        F.coalesce("found_type", F.lit("absent")).alias("found_type"),
        "expected_type",
        status.alias("status"),
        F.zeroifnull("records").alias("records"),
        "first_scan_pos",
    )


def _json_type(spark_type: Column) -> Column:
    base_type = F.substring_index(spark_type, "<", 1)
    cases = [
        F.when(base_type == type_name, json_type)
        for type_name, json_type in _JSON_TYPES.items()
    ]
    return F.coalesce(*cases, F.lit("number"))


def _parse_record_fields(record: Column) -> Column:
    """Parse a record's ``fields`` as a variant.

    Variants cannot hold duplicate keys, so the last value of each key is kept, as in a scan.
    """
    field_map = F.from_json(record, "fields map<string, variant>")["fields"]
    reversed_entries = F.reverse(F.map_entries(field_map))
    deduped_entries = F.filter(
        reversed_entries,
        lambda entry, i: F.array_position(reversed_entries["key"], entry["key"])
        == i + 1,
    )
    parsed_fields = F.try_variant_get(F.try_parse_json(record), "$.fields", "variant")
    return F.coalesce(
        parsed_fields, F.to_variant_object(F.map_from_entries(deduped_entries))
    )
