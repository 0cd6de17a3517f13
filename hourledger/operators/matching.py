"""Match source rows to destination records by business key.

A *source row* has a ``source_id`` and the entity's mapped columns in the destination's types.
A *record* has ``record_id``, ``scan_pos``, ``in_view`` and the same mapped columns.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hourledger.entities import CLIENTS, CREATE, UPDATE, Entity
from hourledger.functions.keys import id_to_key, numeric_key_to_string
from hourledger.operators.joins import lookup
from hourledger.operators.latest import latest

SCAN_ORDER = ("scan_pos", "record_id")


def client_rows(clients: DataFrame) -> DataFrame:
    """Build the source rows for the client table."""
    return clients.select(
        F.col("id").alias("source_id"),
        id_to_key("id").alias("client_id"),
        "name",
        "is_active",
    )


def project_rows(projects: DataFrame) -> DataFrame:
    """Build the source rows for the project table from synced projects, with or without totals.

    ``source_id`` and ``source_client_id`` preserve the two ids in their original source type.
    """
    source_ids = {
        "source_id": F.col("project_id"),
        "source_client_id": F.col("client_id"),
    }
    business_keys = {
        "project_id": id_to_key("project_id"),
        "client_id": id_to_key("client_id"),
    }
    return projects.withColumns(source_ids).withColumns(business_keys)


def visible(records: DataFrame) -> DataFrame:
    """Keep the records in the sync's view. Hidden records are treated as missing."""
    return records.filter("in_view")


def filter_matchable_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Keep visible records with a non-null key, converted to a string. Keys may be duplicated."""
    keyed_records = visible(records).filter(F.col(entity.key).isNotNull())
    if isinstance(records.schema[entity.key].dataType, NumericType):
        return keyed_records.withColumn(
            entity.key, numeric_key_to_string(F.col(entity.key))
        )
    return keyed_records


def key_index(records: DataFrame, entity: Entity, *extra_columns: str) -> DataFrame:
    """Deduplicate records by business key, keeping the last one in scan order.

    Returns the key, ``record_id``, ``scan_pos``, any ``extra_columns`` of that record, and
    ``records``, the number of visible records with the key.
    """
    candidates = filter_matchable_records(records, entity).select(
        entity.key, *SCAN_ORDER, *extra_columns
    )
    return latest(candidates, [entity.key], SCAN_ORDER, records=F.count("*"))


def match_records(
    source_df: DataFrame, records: DataFrame, entity: Entity
) -> DataFrame:
    """Add each source row's matching ``record_id`` (null if unmatched) and its ``action``."""
    index = key_index(records, entity).select(entity.key, "record_id")
    return with_action(source_df.join(index, entity.key, "left"))


def compare_records(
    source_df: DataFrame, records: DataFrame, entity: Entity
) -> DataFrame:
    """Like ``match_records``, but also add the matched record's values as a ``stored`` struct."""
    index = key_index(records, entity, *entity.value_columns).select(
        entity.key, "record_id", F.struct(*entity.value_columns).alias("stored")
    )
    return with_action(source_df.join(index, entity.key, "left"))


def with_action(df: DataFrame) -> DataFrame:
    """Add the upsert ``action``: update if the row has a ``record_id``, otherwise create."""
    return df.withColumn(
        "action", F.when(F.col("record_id").isNull(), CREATE).otherwise(UPDATE)
    )


def any_column_differs(*columns: str) -> Column:
    """Return whether a ``compare_records`` row differs from its matched record in any of ``columns``."""
    conditions = [
        ~F.col(column).eqNullSafe(F.col("stored")[column]) for column in columns
    ]
    return F.col("record_id").isNotNull() & reduce(or_, conditions)


def drop_noop_updates(compared_df: DataFrame, entity: Entity) -> DataFrame:
    """Drop no-op updates from ``compare_records`` output and list modified columns in ``changed``."""
    names_if_changed = [
        F.when(any_column_differs(column), column) for column in entity.value_columns
    ]
    needs_write = (F.col("action") == CREATE) | any_column_differs(
        *entity.value_columns
    )
    changed_columns = F.array_compact(F.array(*names_if_changed))
    return (
        compared_df.filter(needs_write)
        .withColumn("changed", changed_columns)
        .drop("stored")
    )


def client_links(client_records: DataFrame) -> DataFrame:
    """Map each ``client_id`` to the id of its matching record, as ``client_record_id``."""
    index = key_index(client_records, CLIENTS)
    return index.select("client_id", F.col("record_id").alias("client_record_id"))


def with_client_links(df: DataFrame, client_records: DataFrame) -> DataFrame:
    """Add ``client_record_id``, the record id of each project's client, or null if unmatched."""
    return lookup(df, client_links(client_records), "client_id", row_id="source_id")
