"""Tests for streaming job state across micro-batches and after crash recovery.

``run_batch`` creates a new job instance for every micro-batch and processes each batch twice,
simulating a job that crashes after writing its output but before committing its checkpoint.
"""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hourledger.errors import DuplicateIdsError
from hourledger.operators.financials import project_owners, synced_projects
from hourledger.sources.schemas import SCHEMAS
from hourledger.sources.tables import Tables
from hourledger.streaming.feeds import ChangeIngestionJob, EntryProjectJoin
from hourledger.streaming.job import read_feed, replay
from hourledger.streaming.records import ClientSync, ProjectSync, TotalsSync
from hourledger.streaming.store import KeyIndex, WriteMonitor
from hourledger.streaming.totals import CorrectedTotals, DailyTotals, ProjectTotals
from tests.small_firm import TABLES
from tests.stores import page
from tests.support import (
    make_arrow_table,
    by_key,
    make_df,
    collect_sorted_rows,
    write_tables,
)

NOON = datetime(2025, 1, 10, 12)


@pytest.fixture
def firm(spark, tmp_path):
    return Tables(spark, write_tables(tmp_path / "firm", **TABLES))


@pytest.fixture
def feeding(spark, tmp_path):
    def make_batch_runner(make_job, *tables):
        batch_ids = count()

        def run_batch(*rows_per_table):
            batch_id = next(batch_ids)
            for table, rows in zip(tables, rows_per_table, strict=True):
                (tmp_path / table).mkdir(exist_ok=True)
                path = tmp_path / table / f"{batch_id}.parquet"
                pq.write_table(make_arrow_table(SCHEMAS[table], rows), path)
            streams = [
                read_feed(spark, table, str(tmp_path / table)) for table in tables
            ]
            job = make_job(str(tmp_path / "job"))
            job.start(*streams).awaitTermination()
            Path(job.folder, "progress", "commits", str(batch_id)).unlink()
            job.start(*streams).awaitTermination()
            return job

        return run_batch

    return make_batch_runner


def change(change_id, load_delay_hours=0, **values):
    timestamps = {
        "changed_at": NOON,
        "loaded_at": NOON + timedelta(hours=load_delay_hours),
    }
    return {"change_id": change_id, "is_deleted": False, **timestamps, **values}


def make_time_entry(project_id, hours, **values):
    return {"project_id": project_id, "hours": hours, "cost_rate": 0.01, **values}


def test_project_totals_are_rounded_once_across_batches(feeding, firm):
    projects_df = synced_projects(firm.projects, firm.clients)
    run_batch = feeding(
        lambda job_dir: ProjectTotals(job_dir, projects_df), "time_entries"
    )
    for entry_count in (1, 2):
        totals = by_key(
            run_batch([make_time_entry(10, 0.5), make_time_entry(13, 1.0)]).result(),
            "project_id",
        )
        assert (totals[10].entries, totals[10].total_cost) == (entry_count, 0.01)
    assert (totals[11].entries, totals[11].total_cost) == (0, None) and 13 not in totals


def test_late_entry_updates_existing_daily_totals(feeding, firm):
    owners_df = project_owners(firm.projects, firm.clients)
    run_batch = feeding(lambda job_dir: DailyTotals(job_dir, owners_df), "time_entries")
    old_timestamp = datetime(2020, 1, 1)
    run_batch(
        [
            make_time_entry(10, 1.0, created_at=old_timestamp),
            make_time_entry(10, 4.0, created_at=NOON),
        ]
    )
    daily_totals_df = run_batch(
        [make_time_entry(14, 2.0, created_at=old_timestamp)]
    ).result()
    assert collect_sorted_rows(
        daily_totals_df, "client_id", "booked_date", "entries", "total_hours"
    ) == [
        (1, old_timestamp.date(), 2, 3.0),
        (1, NOON.date(), 1, 4.0),
    ]


def test_stale_change_does_not_overwrite_newer_change(feeding, firm):
    run_batch = feeding(
        lambda job_dir: CorrectedTotals(job_dir, firm.entries), "entry_changes"
    )

    delete = change(5, entry_id=3, is_deleted=True)
    assert 12 not in by_key(run_batch([delete]).result(), "project_id")

    late_update = change(4, entry_id=3, **make_time_entry(12, 9.0))
    reassignment = change(6, entry_id=1, project_id=11)
    totals = by_key(
        run_batch([late_update, reassignment, reassignment]).result(), "project_id"
    )
    assert 12 not in totals
    assert (totals[10], totals[11]) == ((10, 1, 60.0, None), (11, 1, None, None))


def test_entry_changes_apply_only_to_synced_records(feeding, firm):
    run_batch = feeding(lambda job_dir: TotalsSync(job_dir, firm), "entry_changes")
    run_batch([change(1, entry_id=3, **make_time_entry(11, 300.0))])
    records_df = run_batch(
        [change(2, entry_id=50, **make_time_entry(88, 300.0))]
    ).result()
    assert collect_sorted_rows(records_df, "project_id", "action", "total_cost") == [
        ("10", "update", 160.0),
        ("11", "update", 3.0),
        ("12", "create", None),
        ("14", "create", -0.13),
        ("15", "update", 0.01),
        ("88", "keep", 1.0),
    ]


def test_streaming_sync_rejects_duplicate_source_ids(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path / "firm", src_projects=[(1,), (1,)]))
    with pytest.raises(DuplicateIdsError):
        TotalsSync(str(tmp_path / "job"), tables)
    assert not (tmp_path / "job").exists()


def test_repeated_client_updates_previously_created_record(feeding, firm):
    run_batch = feeding(
        lambda job_dir: ClientSync(job_dir, firm.client_records), "src_clients"
    )
    (created,) = (
        run_batch([(3, "Cedar", True)] * 2)
        .result()
        .filter("action = 'create'")
        .collect()
    )
    records = by_key(
        run_batch([(3, None, False), (6, "Fir", True)]).result(), "scan_pos"
    )

    assert len(records) == 8
    updated = records[created.scan_pos]
    assert (updated.action, updated.record_id, updated.name) == (
        "create",
        created.record_id,
        None,
    )


def test_project_changes_apply_in_change_order_and_preserve_totals(feeding, firm):
    run_batch = feeding(
        lambda job_dir: ProjectSync(
            job_dir, firm.project_records, firm.clients, firm.client_records
        ),
        "project_changes",
    )
    rename = change(5, project_id=10, name="Newer", client_id=2)
    run_batch([rename, change(1, project_id=20, client_id=1)])
    job = run_batch(
        [
            change(4, project_id=10, name="Older", client_id=1),
            change(6, project_id=10, is_deleted=True),
            change(7, project_id=20, name="Named", client_id=3),
            change(8, project_id=20, name="Stray", client_id=99),
        ]
    )
    written_df = job.result().filter("action != 'keep'")
    assert collect_sorted_rows(
        written_df, "ref", "project_name", "client_record_id", "total_cost"
    ) == [
        ("20", "Named", None, None),
        ("recP10", "Newer", "recC2a", 160.0),
    ]


def test_ingestion_deduplicates_changes_and_partitions_by_date(feeding, spark):
    run_batch = feeding(
        lambda job_dir: ChangeIngestionJob(job_dir, spark), "entry_changes"
    )
    old_change = change(1, entry_id=1) | {"changed_at": datetime(2020, 1, 1)}
    run_batch([old_change, old_change, change(2, entry_id=1)])
    job = run_batch([old_change, change(3, entry_id=1)])

    expected = [(1, date(2020, 1, 1)), (2, NOON.date()), (3, NOON.date())]
    assert collect_sorted_rows(job.result(), "change_id", "change_date") == expected
    assert len(list(Path(job.path).glob("change_date=*"))) == 2


@pytest.mark.parametrize(
    ("forget_after", "landed"), [("1 day", 2), ("1 millisecond", 3)]
)
def test_ingestion_can_expire_deduplication_state(
    spark, tmp_path, forget_after, landed
):
    changes_df = make_df(
        spark, "entry_changes", [change(change_id) for change_id in (1, 2, 1)]
    )
    job = ChangeIngestionJob(str(tmp_path), spark, forget_after)
    assert replay(job, changes_df.coalesce(1)).count() == landed


def test_entry_is_buffered_until_matched_to_earliest_project_version(feeding, firm):
    run_batch = feeding(
        lambda job_dir: EntryProjectJoin(job_dir, firm.projects),
        "entry_changes",
        "project_changes",
    )
    columns = ("change_id", "client_id", "waited")

    job = run_batch(
        [change(1, entry_id=1, project_id=20), change(2, entry_id=2, project_id=10)], []
    )
    assert collect_sorted_rows(job.result(), *columns) == [(2, 1, False)]
    assert collect_sorted_rows(job.waiting(), "change_id") == [(1,)]

    job = run_batch(
        [], [change(7, 3, project_id=20, client_id=4), change(8, -9, project_id=10)]
    )
    assert collect_sorted_rows(job.result(), *columns) == [(1, 4, True), (2, 1, False)]

    job = run_batch([], [change(9, -1, project_id=20, client_id=5)])
    assert collect_sorted_rows(job.result(), *columns) == [(1, 5, False), (2, 1, False)]
    assert job.waiting().isEmpty()


def test_newer_fetch_removes_stale_page_keys_from_index(feeding, spark):
    def make_fetch(fetch_id, page_no, *keys, status=200):
        records = [(f"rec{fetch_id}", {"client_id": key}) for key in keys]
        return fetch_id, "clients", page_no, None, NOON, status, page(*records)

    run_batch = feeding(lambda job_dir: KeyIndex(job_dir, spark), "dest_pages")
    columns = ("record_key", "record_id", "occurrences")

    job = run_batch([make_fetch(1, 0, "a"), make_fetch(2, 1, "a", "b")])
    assert collect_sorted_rows(job.result(), *columns) == [
        ("a", "rec2", 2),
        ("b", "rec2", 1),
    ]
    run_batch([make_fetch(4, 1), make_fetch(5, 0, "c", status=503)])
    job = run_batch([make_fetch(3, 1, "late")])
    assert collect_sorted_rows(job.result(), *columns) == [("a", "rec1", 1)]
    assert collect_sorted_rows(job.quarantine.read(), "fetch_id", "problem") == [
        (5, "error_status")
    ]


def test_alerts_only_when_failure_rate_exceeds_ten_percent(feeding, spark):
    def make_call(call_id, status):
        return call_id, 1, "clients", "update", 0, NOON, 5, status, None, ["a", "b"]

    run_batch = feeding(lambda job_dir: WriteMonitor(job_dir, spark), "write_calls")
    columns = ("calls", "records_failed", "alert")

    job = run_batch(
        [make_call(0, 429), *(make_call(call_id, 200) for call_id in range(1, 10))]
    )
    assert collect_sorted_rows(job.result(), *columns) == [(10, 2, False)] * 2
    assert (
        collect_sorted_rows(
            run_batch([make_call(0, 429), make_call(10, None)]).result(), *columns
        )
        == [(11, 4, True)] * 2
    )
