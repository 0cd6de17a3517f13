"""Two-step store sync: persist all API calls to an outbox, then send them, resuming as needed.

The calls can be reviewed between the steps. The send step reads only the run folder, so another
session can resume a long-running send even if the source has changed since planning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourledger.plans.extract import extract
from hourledger.plans.run import SyncOptions, save_report, sync
from hourledger.remote.pacing import RateLimit
from hourledger.remote.transport import Transport
from hourledger.session import run_concurrently
from hourledger.sinks.outbox import Outbox
from hourledger.sinks.store_api import DeferredStore, as_write_log, outbox_of, outcomes
from hourledger.sources.tables import Tables
from hourledger.workspace import list_child_names, exists, save


def plan_send(
    tables: Tables, folder: str, options: SyncOptions = SyncOptions()
) -> Outbox:
    """Plan a sync against the store snapshot and persist its calls in a new ``folder``."""
    if options.link_new_clients:
        raise ValueError(
            "links to new clients cannot be planned before the store has named them"
        )
    store = DeferredStore(tables.spark, tables.records, folder)
    reports = sync(tables.spark, extract(tables), store, options)
    save_report(tables.spark, reports, store, f"{folder}/report")
    return store.outbox


def send_planned(
    spark: SparkSession,
    folder: str,
    transport: Transport,
    rate_limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Send the calls in ``folder`` that have no response yet; a completed run sends nothing.

    Returns the outcome of every mutation, including those sent earlier. ``save_outcomes`` persists
    the outcomes so far even if this attempt is interrupted.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no run in {folder}")
    try:
        outbox_of(spark, folder).send(transport, rate_limit)
    finally:
        results_df = save_outcomes(spark, folder)
    return results_df


def save_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Write a run's per-mutation ``results`` and its ``write_calls`` table; return the results.

    Existing output is never overwritten: later saves go to ``resumed/1``, ``resumed/2`` and so on.
    """
    outbox, target_folder = outbox_of(spark, folder), folder
    if exists(spark, f"{folder}/results"):
        target_folder = (
            f"{folder}/resumed/{1 + len(list_child_names(spark, f'{folder}/resumed'))}"
        )
    calls_df = outbox.answered()
    log_path = Tables(spark, target_folder).path("write_calls")
    results_df, _ = run_concurrently(
        spark,
        lambda: save(outcomes(calls_df), f"{target_folder}/results"),
        lambda: save(as_write_log(calls_df, outbox.run_id()), log_path),
    )
    return results_df
