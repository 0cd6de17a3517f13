"""Check the integrity of paginated store scans and detect manual changes to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import TOTALS, build_per_entity, with_common_names
from hourledger.operators.joins import lookup
from hourledger.operators.latest import latest
from hourledger.operators.matching import visible
from hourledger.sources.pages import (
    PAGE_KEY,
    filter_synced_entities,
    parse_fetches,
    parse_records,
    is_readable,
    get_latest_readable_fetches,
)
from hourledger.sources.tables import Tables
from hourledger.workspace import materialize

_COMPARED_COLUMNS = sorted(
    [
        "record_key",
        "name",
        "is_active",
        "notes",
        "client_id",
        "client_record_id",
        *TOTALS,
    ]
)


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch counts, duplicate records and pagination token continuity for each page."""
    return audit_pages(Tables(spark, data_dir).fetches)


def destination_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that users added, removed or edited between the snapshot and the latest scan."""
    tables = Tables(spark, data_dir)
    snapshot = build_per_entity(
        lambda e: with_common_names(visible(tables.records(e)), e)
    )
    return find_drift(snapshot, tables.fetches)


def audit_pages(fetches: DataFrame) -> DataFrame:
    """Summarize each page's fetches and classify its pagination status.

    A page is ``lost`` if no fetch is readable, ``last`` if it has no next token, ``continued`` if
    another page was fetched with that token, and ``broken`` otherwise.
    """
    record_ids = F.transform(
        "records", lambda record: F.from_json(record, "id string")["id"]
    )
    fetch = F.struct("fetch_id", "page_token", "next_token", record_ids.alias("ids"))
    pages = (
        parse_fetches(fetches)
        .select(*PAGE_KEY, F.when(is_readable(), fetch).alias("fetch"))
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(F.col("fetch").isNull()).alias("unreadable"),
            F.max_by("fetch", "fetch.fetch_id").alias("used"),
        )
    )
    pages = materialize(pages.select("*", "used.*").drop("used"), "pages")

    requested_tokens = pages.select(
        "entity", F.col("page_token").alias("next_token")
    ).distinct()
    flagged_pages = lookup(
        pages.withColumn("records", F.array_size("ids").cast("long")).drop("ids"),
        requested_tokens.withColumn("followed", F.lit(True)),
        ["entity", "next_token"],
        row_id="page_no",
    )
    status = (
        F.when(F.col("fetch_id").isNull(), "lost")
        .when(F.col("next_token").isNull(), "last")
        .when(F.col("followed"), "continued")
        .otherwise("broken")
    )
    return flagged_pages.join(
        _count_duplicates_per_page(pages), PAGE_KEY, "left"
    ).select(
        *PAGE_KEY,
        "fetches",
        "unreadable",
        F.col("fetch_id").alias("used_fetch_id"),
        F.zeroifnull("records").alias("records"),
        F.zeroifnull("repeated_records").alias("repeated_records"),
        status.alias("status"),
    )


def find_drift(snapshot: DataFrame, fetches: DataFrame) -> DataFrame:
    """Diff a snapshot (all entities' visible records) against the scanned records by record id."""
    pages = get_latest_readable_fetches(filter_synced_entities(fetches))
    exploded = pages.select(*PAGE_KEY, F.posexplode("records").alias("place", "json"))
    parsed = parse_records(exploded, "json")
    key_columns = ["entity", "record_id"]
    scanned = latest(parsed, key_columns, ["page_no", "place"]).dropna(
        subset="record_id"
    )

    old = snapshot.select(*key_columns, F.struct(*_COMPARED_COLUMNS).alias("old"))
    new = scanned.select(*key_columns, F.struct(*_COMPARED_COLUMNS).alias("new"))
    edited_fields = F.concat_ws(
        ",",
        *(
            F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), c)
            for c in _COMPARED_COLUMNS
        ),
    )
    drift = (
        F.when(F.col("old").isNull(), "appeared")
        .when(F.col("new").isNull(), "vanished")
        .when(edited_fields != "", "edited")
    )
    return (
        old.join(new, key_columns, "full")
        .select(
            *key_columns,
            drift.alias("drift"),
            F.when(drift == "edited", edited_fields).alias("edited_fields"),
            F.col("old.record_key").alias("old_key"),
            F.col("new.record_key").alias("new_key"),
        )
        .dropna(subset="drift")
    )


def _count_duplicates_per_page(pages: DataFrame) -> DataFrame:
    """Count each page's ids minus those first seen on that page, avoiding a self-join on id."""
    id_counts = (
        pages.select(*PAGE_KEY, F.explode("ids").alias("id"))
        .dropna()
        .groupBy(*PAGE_KEY, "id")
        .count()
    )
    first_page_adjustments = id_counts.groupBy("entity", "id").agg(
        F.min("page_no").alias("page_no"),
        (-F.min_by("count", "page_no")).alias("count"),
    )
    signed_counts = id_counts.unionByName(first_page_adjustments)
    return signed_counts.groupBy(*PAGE_KEY).agg(
        F.sum("count").alias("repeated_records")
    )
