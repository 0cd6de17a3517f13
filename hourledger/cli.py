"""Command-line interface: ``python -m hourledger COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourledger.catalog import all_jobs, all_streams
from hourledger.entities import CLIENTS, ENTITIES, PROJECTS
from hourledger.errors import SyncError
from hourledger.plans.bucketed_sync import sync_bucketed
from hourledger.plans.run import SyncOptions
from hourledger.plans.sending import send_planned
from hourledger.plans.store_sync import sync_live
from hourledger.plans.table_sync import sync_with_control_totals, sync_tables
from hourledger.remote.pacing import RateLimit
from hourledger.remote.rehearsal import DryRunTransport
from hourledger.remote.web import WebTransport
from hourledger.session import build_session
from hourledger.sinks.control_totals import AuditedTables
from hourledger.sinks.store_api import FAILED
from hourledger.sources.database import Database, repair_source
from hourledger.sources.repair import RANGE_WIDTH
from hourledger.sources.tables import Tables
from hourledger.streaming.job import read_feed
from hourledger.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Secrets come from the environment, which keeps them out of process lists and shell histories.
DATABASE_LOGIN_ENV_VARS = {
    "user": "HOURLEDGER_DB_USER",
    "password": "HOURLEDGER_DB_PASSWORD",
}
STORE_TOKEN_ENV_VAR = "HOURLEDGER_STORE_TOKEN"

_DATABASE_TABLES = {
    "src_clients": "clients",
    "src_projects": "projects",
    "time_entries": "time_entries",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if a sync aborted or any of its writes failed."""
    given = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        given.command(given)
    except SyncError as error:
        log.error("%s", error)
        return 1
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    lines = [
        f"{name}: {inspect.getdoc(job).splitlines()[0]}\n"
        for name, job in all_jobs().items()
    ]
    print("".join(lines), end="")


def _run_job(given: argparse.Namespace) -> None:
    job = all_jobs()[given.job]
    job_args = [build_session(), given.data]
    if not given.output:
        job(*job_args).show(truncate=40)
        return
    if "out_dir" in inspect.signature(job).parameters:
        job_args.append(f"{given.output}/written")
    job(*job_args).write.parquet(f"{given.output}/result")


def _run_stream(given: argparse.Namespace) -> None:
    spark = build_session()
    job = all_streams()[given.job].over(Tables(spark, given.data), given.folder)
    streams = [
        read_feed(spark, table, f"{given.inbox}/{table}", text_ids=given.text_ids)
        for table in job.feeds
    ]
    job.start(*streams, every=given.every).awaitTermination()
    if given.output:
        job.result().write.parquet(given.output)


def _sync_tables(given: argparse.Namespace) -> None:
    spark = build_session()
    options = _build_sync_options(given)
    folders = given.source, given.destination, given.snapshot
    if given.buckets:
        if given.control_totals or not given.snapshot:
            raise SyncError(
                "--buckets needs a --snapshot, and does not go with --control-totals"
            )
        sync_bucketed(spark, *folders, options, given.report, given.buckets)
    elif given.control_totals:
        if not given.report:
            raise SyncError("--control-totals needs a --report to go into")
        snapshot = Tables(spark, given.snapshot) if given.snapshot else None
        destination = AuditedTables(spark, given.destination, snapshot)
        sync_with_control_totals(
            Tables(spark, given.source), destination, given.report, options
        )
    else:
        sync_tables(spark, *folders, options, given.report)


def _sync_store(given: argparse.Namespace) -> None:
    transport = _build_web_transport(given)
    spark = build_session()
    folder = resolve_output_folder(spark, given.run_folder, "store-run")
    if given.dry_run:
        transport = DryRunTransport(transport, f"{folder}/requests")
    results = sync_live(
        spark,
        _build_database(given),
        transport,
        folder,
        _build_sync_options(given),
        _pace(given),
    )
    _raise_on_failed_writes(results, folder)


def _resume_store(given: argparse.Namespace) -> None:
    results = send_planned(
        build_session(), given.run_folder, _build_web_transport(given), _pace(given)
    )
    _raise_on_failed_writes(results, given.run_folder)


def _repair_snapshot(given: argparse.Namespace) -> None:
    spark = build_session()
    folder = resolve_output_folder(spark, given.output, "snapshot")
    repair = repair_source(
        Tables(spark, given.snapshot), _build_database(given), folder, given.width
    )
    repair.report.show()


def _raise_on_failed_writes(results: DataFrame, folder: str) -> None:
    if failed_count := results.filter(F.col("status") == FAILED).count():
        raise SyncError(
            f"{failed_count} records were not written; see the results in {folder}"
        )


def _pace(given: argparse.Namespace) -> RateLimit:
    return RateLimit(given.interval_ms, given.writers, given.retries)


def _build_database(given: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in DATABASE_LOGIN_ENV_VARS.items()
        if env_var in os.environ
    }
    tables = {
        table: f"{given.schema}.{name}" for table, name in _DATABASE_TABLES.items()
    }
    return Database(given.jdbc_url, credentials, tables, given.connections)


def _build_web_transport(given: argparse.Namespace) -> WebTransport:
    if STORE_TOKEN_ENV_VAR not in os.environ:
        raise SyncError(f"set {STORE_TOKEN_ENV_VAR} to the record store's access token")
    tables = {CLIENTS.name: given.clients_table, PROJECTS.name: given.projects_table}
    filters = {
        CLIENTS.name: given.clients_filters,
        PROJECTS.name: given.projects_filters,
    }
    return WebTransport(
        given.store_url, tables, os.environ[STORE_TOKEN_ENV_VAR], given.view, filters
    )


def _build_sync_options(given: argparse.Namespace) -> SyncOptions:
    return SyncOptions(
        skip_keyless=given.skip_keyless,
        link_new_clients=given.link_new_clients,
        changed_only=given.changed_only,
        max_calls=given.max_calls,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hourledger")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler, description, parents=()):
        subparser = subparsers.add_parser(name, help=description, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    sync_parser = argparse.ArgumentParser(add_help=False)
    add = sync_parser.add_argument
    add(
        "--skip-keyless",
        action="store_true",
        help="go on despite records without a key",
    )
    add(
        "--link-new-clients",
        action="store_true",
        help="link to clients that this run creates",
    )
    add("--changed-only", action="store_true", help="write only the values that differ")
    add("--max-calls", type=int, help="stop after this many batches")

    db_parser = argparse.ArgumentParser(add_help=False)
    add = db_parser.add_argument
    add("--jdbc-url", required=True)
    add(
        "--schema",
        required=True,
        help="the schema of clients, projects and time_entries",
    )
    add(
        "--connections",
        type=int,
        default=Database.pieces,
        help="parallel reads per table",
    )

    store_parser = argparse.ArgumentParser(add_help=False)
    add = store_parser.add_argument
    defaults = RateLimit()
    add(
        "--store-url",
        required=True,
        help="the address below which the store's tables lie",
    )
    add("--clients-table", required=True)
    add("--projects-table", required=True)
    add("--view", help="the view that records are matched in")
    for entity in ENTITIES:
        add(
            f"--{entity.name}-filters",
            nargs="*",
            help="query strings that cut the view in parts",
        )
    add(
        "--interval-ms",
        type=float,
        default=defaults.interval_ms,
        help="least time between calls",
    )
    add(
        "--writers",
        type=int,
        default=defaults.writers,
        help="tasks that share the calls",
    )
    add(
        "--retries",
        type=int,
        default=defaults.throttle_retries,
        help="of a throttled write",
    )

    add_command("jobs", _list_jobs, "list the jobs")

    add = add_command("run", _run_job, "run one job over a folder of tables")
    add("job", choices=sorted(all_jobs()), metavar="JOB")
    add("--data", required=True, help="the folder of input tables")
    add(
        "--output",
        help="a new folder for all that the job gives; else some rows are shown",
    )

    add = add_command("stream", _run_stream, "run a streaming job, or resume it")
    add("job", choices=sorted(all_streams()))
    add("--data", required=True, help="the folder of the tables that stay fixed")
    add(
        "--inbox",
        required=True,
        help="where files land, in a subfolder named for their table",
    )
    add(
        "--folder",
        required=True,
        help="the folder that keeps the job's tables and progress",
    )
    add(
        "--text-ids",
        action="store_true",
        help="the files that land keep their ids as text",
    )
    add("--every", help="keep running, as in '1 minute'; else stop once caught up")
    add("--output", help="a new folder for the job's result once it has caught up")

    add = add_command(
        "sync-tables", _sync_tables, "sync landed tables into tables", [sync_parser]
    )
    add("--source", required=True, help="the folder of source tables")
    add("--destination", required=True, help="the folder that keeps the synced tables")
    add("--snapshot", help="the folder of records that the first run starts from")
    add(
        "--report",
        help="a new folder for the run's counts and the records that it skipped",
    )
    add(
        "--buckets",
        type=int,
        help="keep the tables in buckets, which later runs do not shuffle",
    )
    add(
        "--control-totals",
        action="store_true",
        help="report the records and money written",
    )

    description = "sync a database into a record store"
    add = add_command(
        "sync-store", _sync_store, description, [sync_parser, db_parser, store_parser]
    )
    add(
        "--run-folder",
        required=True,
        help="a new folder for what the run reads and sends",
    )
    add(
        "--dry-run",
        action="store_true",
        help="keep the requests in that folder; send none",
    )

    add = add_command(
        "resume-store",
        _resume_store,
        "make the calls that a run has left",
        [store_parser],
    )
    add("--run-folder", required=True, help="the folder of the stopped run")

    description = "bring a landed source up to date"
    add = add_command("repair-snapshot", _repair_snapshot, description, [db_parser])
    add(
        "--snapshot",
        required=True,
        help="the folder of the source tables as they were landed",
    )
    add("--output", required=True, help="a new folder for the repaired tables")
    add("--width", type=int, default=RANGE_WIDTH, help="ids per range that is compared")
    return parser
