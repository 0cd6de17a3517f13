"""Declared schemas for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BOOLEAN = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PROJECT_FIELDS = dict(
    name=_STRING, is_active=_BOOLEAN, client_id=_LONG, created_at=_TIMESTAMP
)
_ENTRY = dict(
    project_id=_LONG,
    hours=_DOUBLE,
    cost_rate=_DOUBLE,
    billable_rate=_DOUBLE,
    user_id=_LONG,
    task=_STRING,
    spent_date=DateType(),
    billable=_BOOLEAN,
    notes=_STRING,
    created_at=_TIMESTAMP,
)
_CHANGE_TIME_FIELDS = dict(changed_at=_TIMESTAMP, loaded_at=_TIMESTAMP)
_RECORD_FIELDS = dict(record_id=_STRING, scan_pos=_LONG, in_view=_BOOLEAN)

# The source columns that a sync reads, by table.
SYNCED_COLUMNS = {
    "src_clients": ["id", "name", "is_active"],
    "src_projects": ["id", "name", "is_active", "client_id", "created_at"],
    "time_entries": ["id", "project_id", "hours", "cost_rate", "billable_rate"],
}

# Source table -> (its change feed, {source id column: feed id column}).
FEEDS = {
    "src_projects": ("project_changes", {"id": "project_id", "client_id": "client_id"}),
    "time_entries": ("entry_changes", {"id": "entry_id", "project_id": "project_id"}),
}

SCHEMAS = {
    "src_clients": _build_schema(
        id=_LONG, name=_STRING, is_active=_BOOLEAN, created_at=_TIMESTAMP
    ),
    "src_projects": _build_schema(
        id=_LONG, **_PROJECT_FIELDS, is_billable=_BOOLEAN, budget_hours=_DOUBLE
    ),
    "time_entries": _build_schema(id=_LONG, **_ENTRY),
    "entry_changes": _build_schema(
        change_id=_LONG,
        entry_id=_LONG,
        is_deleted=_BOOLEAN,
        **_ENTRY,
        **_CHANGE_TIME_FIELDS,
    ),
    "project_changes": _build_schema(
        change_id=_LONG,
        project_id=_LONG,
        is_deleted=_BOOLEAN,
        **_PROJECT_FIELDS,
        **_CHANGE_TIME_FIELDS,
    ),
    "dest_clients": _build_schema(
        **_RECORD_FIELDS,
        client_id=_STRING,
        name=_STRING,
        is_active=_BOOLEAN,
        notes=_STRING,
    ),
    "dest_projects": _build_schema(
        **_RECORD_FIELDS,
        project_id=_STRING,
        client_id=_STRING,
        project_name=_STRING,
        client_record_id=_STRING,
        is_active=_BOOLEAN,
        total_cost=_DOUBLE,
        total_billing=_DOUBLE,
        notes=_STRING,
    ),
    "dest_pages": _build_schema(
        fetch_id=_LONG,
        entity=_STRING,
        page_no=_LONG,
        page_token=_STRING,
        fetched_at=_TIMESTAMP,
        http_status=_INT,
        body=_STRING,
    ),
    "store_replies": _build_schema(
        fetch_id=_LONG,
        entity=_STRING,
        stretch_no=_LONG,
        page_token=_STRING,
        http_status=_INT,
        body=_STRING,
    ),
    "write_calls": _build_schema(
        call_id=_LONG,
        run_id=_LONG,
        entity=_STRING,
        write_kind=_STRING,
        batch_no=_LONG,
        sent_at=_TIMESTAMP,
        latency_ms=_INT,
        http_status=_INT,
        error_text=_STRING,
        record_keys=ArrayType(_STRING),
    ),
}


def resolve_source_type(table: str, column: str, stored_type: DataType) -> DataType:
    """Return a column's read type: the declared one, unless the source uses string ids or decimals."""
    declared_type = SCHEMAS[table][column].dataType
    is_string_id = declared_type == _LONG and stored_type == _STRING
    is_decimal_amount = declared_type == _DOUBLE and isinstance(
        stored_type, DecimalType
    )
    is_synced = column in SYNCED_COLUMNS.get(table, ())
    is_feed_id = any(
        table == feed and column in id_columns.values()
        for feed, id_columns in FEEDS.values()
    )
    return (
        stored_type
        if (is_synced or is_feed_id) and (is_string_id or is_decimal_amount)
        else declared_type
    )


def schema_with_string_ids(table: str) -> StructType:
    """Return the table's schema for a source that stores its ids as strings."""
    return _build_schema(
        **{
            name: resolve_source_type(table, name, _STRING)
            for name in SCHEMAS[table].names
        }
    )
