"""Sync into bucketed tables to avoid shuffling a large destination on every nightly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourledger.entities import Entity, build_per_entity
from hourledger.operators.matching import match_records
from hourledger.plans.extract import extract
from hourledger.plans.reruns import sync_twice
from hourledger.plans.run import EntityReport, SyncOptions, save_report, sync
from hourledger.sinks.bucketed_tables import BucketedTables
from hourledger.sources.tables import Tables
from hourledger.workspace import resolve_output_folder


def sync_bucketed(
    spark: SparkSession,
    source_dir: str,
    destination_dir: str,
    snapshot_dir: str,
    options: SyncOptions = SyncOptions(),
    report_dir: str | None = None,
    buckets: int | None = None,
) -> tuple[BucketedTables, list[EntityReport]]:
    """Like ``sync_tables``, but bucketed. Only the first run reads the snapshot and applies ``buckets``."""
    source = extract(Tables(spark, source_dir))
    destination = BucketedTables.create(
        Tables(spark, snapshot_dir), destination_dir, buckets
    )
    reports = sync(spark, source, destination, options)
    if report_dir:
        save_report(spark, reports, destination, report_dir)
    return destination, reports


def bucketed_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match clients and projects against bucketed tables, returning each action, record id and link."""
    tables = Tables(spark, data_dir)
    source = extract(tables)
    destination = _create_bucketed_copy(tables, out_dir)

    def match_entity(entity: Entity) -> DataFrame:
        source_df, link_columns = source[entity], []
        if entity.links_to_clients:
            source_df = destination.with_links(source_df)
            link_columns = ["client_record_id"]
        matched_df = match_records(source_df, destination.candidates(entity), entity)
        return matched_df.select("source_id", "action", "record_id", *link_columns)

    return build_per_entity(match_entity)


def bucketed_sync_rerun(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync twice into bucketed tables without shuffling them, and return the final projects."""
    tables = Tables(spark, data_dir)
    return sync_twice(tables, _create_bucketed_copy(tables, out_dir))


def _create_bucketed_copy(snapshot: Tables, out_dir: str | None) -> BucketedTables:
    return BucketedTables.create(
        snapshot, resolve_output_folder(snapshot.spark, out_dir, "destination")
    )
