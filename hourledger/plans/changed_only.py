"""Sync only changed data to the record store, which is the only way to shorten a rate-limited run."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import ENTITIES, TOTALS, Entity, build_per_entity
from hourledger.plans.extract import SourceFrames, extract
from hourledger.plans.run import (
    LENIENT_OPTIONS,
    EntityReport,
    SyncOptions,
    save_report,
    sync,
)
from hourledger.plans.sending import save_outcomes
from hourledger.plans.store_sync import resolve_transport, with_parsed_payload
from hourledger.remote.pacing import RateLimit
from hourledger.remote.rehearsal import AlwaysSucceedTransport
from hourledger.remote.transport import Transport
from hourledger.session import run_concurrently
from hourledger.sinks.mirror import apply_write_results, payload_field_names
from hourledger.sinks.store_api import RemoteStore
from hourledger.sources.tables import Tables
from hourledger.workspace import resolve_output_folder, save


def changed_only_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    transport: Transport | None = None,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Send only new records and changed fields, and return each mutation as it was sent."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "store-run")
    transport, pace = resolve_transport(transport, pace, AlwaysSucceedTransport())
    return with_parsed_payload(
        send_changes(tables, transport, folder, LENIENT_OPTIONS, pace)
    ).select(
        "entity",
        "record_key",
        "action",
        "record_id",
        "call_no",
        "payload",
        F.array_join(F.array_sort(payload_field_names("payload")), ",").alias(
            "sent_fields"
        ),
        "name",
        "is_active",
        "client_record_id",
        *TOTALS,
    )


def send_changes(
    tables: Tables,
    transport: Transport,
    folder: str,
    options: SyncOptions = SyncOptions(),
    pace: RateLimit = RateLimit(),
) -> DataFrame:
    """Send the changes relative to the store's snapshot and return the outcome of each mutation.

    Also writes the post-sync state of both tables to the new ``folder``, along with
    ``report/savings``, the number of records and calls saved compared with a full sync.
    """
    spark, source = tables.spark, extract(tables)
    store = RemoteStore(spark, tables.records, transport, folder, pace)
    try:
        reports = sync(spark, source, store, replace(options, changed_only=True))
    finally:
        results = save_outcomes(spark, folder)

    def save_updated_snapshot(entity: Entity) -> None:
        records = apply_write_results(
            tables.records(entity), results, entity, options.batch_size
        )
        save(records, Tables(spark, folder).path(entity.table))

    run_concurrently(
        spark,
        *(partial(save_updated_snapshot, entity) for entity in ENTITIES),
        lambda: save_report(spark, reports, store, f"{folder}/report"),
        lambda: save(
            _compute_savings(source, reports, options.batch_size),
            f"{folder}/report/savings",
        ),
    )
    return results


def _compute_savings(
    source: SourceFrames, reports: list[EntityReport], batch_size: int
) -> DataFrame:
    """Compute savings over a full sync, which makes the same creates and updates all remaining rows."""

    def compute_entity_savings(entity: Entity) -> DataFrame:
        (entity_report,) = [
            report for report in reports if report.entity == entity.name
        ]
        row_counts = (
            F.lit(entity_report.updates),
            F.lit(entity_report.creates),
            F.count("*") - entity_report.creates,
        )
        update_calls, create_calls, full_update_calls = (
            F.ceil(n / batch_size) for n in row_counts
        )
        records_sent = F.lit(entity_report.updates + entity_report.creates).cast("long")
        return source[entity].agg(
            records_sent.alias("records_sent"),
            (F.count("*") - records_sent).alias("records_saved"),
            (update_calls + create_calls).alias("calls_made"),
            (full_update_calls - update_calls).alias("calls_saved"),
        )

    return build_per_entity(compute_entity_savings)
