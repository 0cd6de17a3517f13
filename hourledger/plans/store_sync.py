"""Sync jobs that write to a remote record store through a transport.

Jobs that take a ``data_dir`` are simulations unless a transport is provided: their calls go to a
stub transport with no rate limit.
"""

from __future__ import annotations

import logging
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import CLIENTS, PROJECT_DETAILS, TOTALS
from hourledger.errors import IncompleteScanError
from hourledger.operators.mutations import MutationPlan
from hourledger.plans.dry_runs import planned_rows
from hourledger.plans.extract import extract, source_id_from_key
from hourledger.plans.run import LENIENT_OPTIONS, SyncOptions, save_report, sync
from hourledger.plans.sending import save_outcomes
from hourledger.remote.pacing import CALL_INTERVAL_MS, NO_RATE_LIMIT, RateLimit
from hourledger.remote.rehearsal import (
    AlwaysSucceedTransport,
    RecordingTransport,
    LinkValidatingTransport,
)
from hourledger.remote.transport import HTTP_UNPROCESSABLE_ENTITY, Transport
from hourledger.session import run_concurrently
from hourledger.sinks.outbox import with_last_response
from hourledger.sinks.store_api import (
    FAILED,
    WRITTEN,
    RemoteStore,
    accepted,
    no_results,
    outbox_of,
    write_calls,
)
from hourledger.sources.chains import ingest_page_chains
from hourledger.sources.database import Database, land_source
from hourledger.sources.pages import Scan, fetch_pages, ingest_scan, parse_records
from hourledger.sources.tables import Tables
from hourledger.workspace import resolve_output_folder, save

log = logging.getLogger(__name__)

REJECTED = "rejected"

_SCAN_COLUMNS = (
    "entity scan_pos page_no record_id record_key name is_active client_id client_record_id"
    " total_cost total_billing notes"
).split()


def sync_live(
    spark: SparkSession,
    database: Database,
    transport: Transport,
    folder: str,
    options: SyncOptions = SyncOptions(),
    rate_limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Sync a live database into a live store and return the outcome of every mutation.

    The same ``rate_limit`` applies to store reads and writes. The source tables, raw pages and
    call log are kept in the new ``folder`` so that audits can be run on it afterwards.
    """
    landed_tables, _ = run_concurrently(
        spark,
        lambda: land_source(spark, database, folder),
        lambda: fetch_pages(
            spark, transport, Tables(spark, folder).path("dest_pages"), rate_limit
        ),
    )
    return sync_pages(landed_tables, transport, folder, options, rate_limit)


def sync_pages(
    tables: Tables,
    transport: Transport,
    folder: str,
    options: SyncOptions = SyncOptions(),
    rate_limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Sync landed source tables into the store, using its landed raw pages as the current state.

    Returns the outcome of every mutation. These ``results`` and the ``write_calls`` table are
    saved to ``folder`` even if the run is interrupted; a ``report`` is saved only on completion.
    Use ``send_planned`` to resume a run that was interrupted while sending.
    Raises ``IncompleteScanError`` before sending if a page is missing or a token chain is broken.
    """
    spark = tables.spark

    def ingest_and_validate_scan() -> Scan:
        scan = ingest_scan(tables.fetches, f"{folder}/scan")
        scan.require_complete()
        return scan

    source, scan = run_concurrently(
        spark, lambda: extract(tables), ingest_and_validate_scan
    )
    store = RemoteStore(spark, scan.of, transport, folder, rate_limit)
    save_tasks = [lambda: save_outcomes(spark, folder)]
    try:
        reports = sync(spark, source, store, options)
        save_tasks.append(
            lambda: save_report(spark, reports, store, f"{folder}/report")
        )
    finally:
        results_df, *_ = run_concurrently(spark, *save_tasks)
    return results_df


def destination_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the store's raw pages into typed records, numbered per entity in scan order."""
    scan = ingest_scan(
        Tables(spark, data_dir).fetches, resolve_output_folder(spark, out_dir, "scan")
    )
    return scan.records.select(*_SCAN_COLUMNS)


def token_chain_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Order responses by pagination token alone, flagging breaks, cycles and abandoned pages."""
    return ingest_page_chains(
        Tables(spark, data_dir).replies, resolve_output_folder(spark, out_dir, "scan")
    ).pages


def token_chain_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return typed records from the responses reachable by pagination token, in scan order."""
    chains = ingest_page_chains(
        Tables(spark, data_dir).replies, resolve_output_folder(spark, out_dir, "scan")
    )
    return chains.scan.records.select(*_SCAN_COLUMNS)


def paged_store_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    transport: Transport | None = None,
    rate_limit: RateLimit | None = None,
) -> DataFrame:
    """Run the sync from raw pages to write requests, and return each mutation as it was sent.

    The default stub records the requests in a folder. Returns no rows if the scan is incomplete.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "store-run")
    transport, rate_limit = resolve_transport(
        transport, rate_limit, RecordingTransport(f"{folder}/requests")
    )
    try:
        results_df = sync_pages(tables, transport, folder, LENIENT_OPTIONS, rate_limit)
    except IncompleteScanError as exc:
        log.error(
            "the run failed and sent nothing: %s; see %s/scan/quarantine", exc, folder
        )
        results_df = no_results(spark)
    return with_parsed_payload(results_df).select(
        "entity",
        "record_key",
        "action",
        "record_id",
        "call_no",
        "name",
        "is_active",
        "client_record_id",
        *TOTALS,
    )


def paced_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    transport: Transport | None = None,
    rate_limit: RateLimit | None = None,
) -> DataFrame:
    """Send names, flags and links; return each call's start offset under the store's rate limit."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "store-run")
    transport, rate_limit = resolve_transport(
        transport, rate_limit, AlwaysSucceedTransport()
    )
    store = RemoteStore(spark, tables.records, transport, folder, rate_limit)
    sync(spark, extract(tables, CLIENTS, PROJECT_DETAILS), store, LENIENT_OPTIONS)
    return store.calls().select(
        "call_no",
        "entity",
        "action",
        "batch_no",
        F.size("members").alias("batch_size"),
        (F.col("call_no") * CALL_INTERVAL_MS).alias("offset_ms"),
        "records_sent",
    )


def write_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    transport: Transport | None = None,
    rate_limit: RateLimit | None = None,
) -> DataFrame:
    """Run a full sync and return each mutation's outcome. The default stub rejects unset links."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "store-run")
    transport, rate_limit = resolve_transport(
        transport, rate_limit, LinkValidatingTransport()
    )
    source = extract(tables)
    store = RemoteStore(spark, tables.records, transport, folder, rate_limit)
    try:
        sync(spark, source, store, LENIENT_OPTIONS)
    finally:
        results_df = store.save_results()
    return results_df.drop("call_no", "place", "payload")


def isolate_rejected_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    transport: Transport | None = None,
    rate_limit: RateLimit | None = None,
) -> DataFrame:
    """Send the projects, bisecting rejected batches, and return the last call for each project."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "store-run")
    transport, rate_limit = resolve_transport(
        transport, rate_limit, LinkValidatingTransport()
    )
    plan = MutationPlan.plan(planned_rows(tables, PROJECT_DETAILS), PROJECT_DETAILS)
    return send_with_bisection(plan, transport, folder, rate_limit).select(
        source_id_from_key(tables, PROJECT_DETAILS, "record_key").alias("project_id"),
        "action",
        "batch_no",
        "status",
        "round_no",
        "call_size",
    )


def send_with_bisection(
    plan: MutationPlan,
    transport: Transport,
    folder: str,
    rate_limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Send mutations, bisecting rejected batches to isolate records the store does not identify.

    A rejected batch is split in half and retried until each invalid record is rejected alone and
    saved to ``folder/quarantine``. Other failures are not retried, because the store may have
    applied the write. Returns each record's ``status`` and the last call that included it.
    """
    batch_size = F.size("members")
    midpoint = F.ceil(batch_size / 2).cast("int")
    halves = F.array(
        F.slice("members", 1, midpoint), F.slice("members", midpoint + 1, batch_size)
    )
    is_rejected = F.col("http_status").eqNullSafe(HTTP_UNPROCESSABLE_ENTITY)
    should_split = is_rejected & (batch_size > 1)

    calls_df, completed_dfs = write_calls(plan), []
    outbox = outbox_of(calls_df.sparkSession, folder)
    for round_no in count(1):
        outbox.add({f"halved-{round_no - 1}-times": calls_df})
        outbox.send(transport, rate_limit)
        responses_df = with_last_response(outbox.lists()[-1].answered())
        completed_dfs.append(
            responses_df.filter(~should_split).withColumn("round_no", F.lit(round_no))
        )
        retry_df = responses_df.filter(should_split)
        if retry_df.isEmpty():
            break
        calls_df = retry_df.select(*calls_df.columns).withColumn(
            "members", F.explode(halves)
        )

    results_df = reduce(DataFrame.unionByName, completed_dfs).select(
        F.inline("members"),
        "action",
        "batch_no",
        F.when(accepted(), WRITTEN)
        .when(is_rejected, REJECTED)
        .otherwise(FAILED)
        .alias("status"),
        "round_no",
        batch_size.alias("call_size"),
        "reply",
    )
    save(results_df.filter(F.col("status") == REJECTED), f"{folder}/quarantine")
    return results_df


def with_parsed_payload(results_df: DataFrame) -> DataFrame:
    """Add the field values parsed from each ``payload`` to a run's results."""
    sent_df = results_df.withColumns(
        {"source_key": F.col("record_key"), "sent": F.col("payload")}
    )
    parsed_df = parse_records(sent_df, "sent")
    return parsed_df.drop("record_key").withColumnRenamed("source_key", "record_key")


def resolve_transport(
    transport: Transport | None, rate_limit: RateLimit | None, stub_transport: Transport
) -> tuple[Transport, RateLimit]:
    """Return the transport and rate limit, defaulting to the store's limit (none for the stub)."""
    if transport is None:
        return stub_transport, rate_limit or NO_RATE_LIMIT
    return transport, rate_limit or RateLimit()
