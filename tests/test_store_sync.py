"""Tests for syncing to a remote store: which requests are sent, when, and failure handling."""

from datetime import datetime
from itertools import groupby

import pytest
from hourledger.errors import CallBudgetExceededError, IncompleteScanError
from hourledger.plans.run import SyncOptions, sync
from hourledger.plans.store_sync import paged_store_sync, sync_pages
from hourledger.remote.pacing import NO_RATE_LIMIT
from hourledger.remote.rehearsal import AlwaysSucceedTransport, RecordingTransport
from hourledger.sinks import outbox
from hourledger.sources.tables import Tables
from tests.small_firm import SOURCE, clients
from tests.stores import page, read_recorded_requests
from tests.support import collect_sorted_rows, write_tables


def records_by_entity_and_action(requests_dir):
    return {
        (request["entity"], request["action"]): request["records"]
        for request in read_recorded_requests(requests_dir)
    }


@pytest.mark.parametrize(
    ("reply", "fault"),
    [((503, ""), "lost"), ((200, page(offset="never-read")), "broken")],
)
def test_incomplete_scan_sends_no_requests(spark, tmp_path, caplog, reply, fault):
    fetched_at = datetime(2025, 1, 1)
    fetches = [
        (1, "clients", 0, None, fetched_at, 200, page()),
        (2, "projects", 0, None, fetched_at, *reply),
    ]
    data_dir = write_tables(tmp_path / "tables", **SOURCE, dest_pages=fetches)
    transport = RecordingTransport(str(tmp_path))

    with pytest.raises(IncompleteScanError, match=f"projects page 0 is {fault}"):
        sync_pages(Tables(spark, data_dir), transport, str(tmp_path / "run"))
    assert paged_store_sync(spark, data_dir, transport=transport).isEmpty()
    assert "the run failed" in caplog.text
    assert read_recorded_requests(tmp_path) == []


def test_dry_run_saves_requests_and_report_to_path_with_special_characters(
    spark, tmp_path
):
    missing_key_pages = [
        (
            1,
            "clients",
            0,
            None,
            datetime(2025, 1, 1),
            200,
            page(("recX", {"Name": "Lost"})),
        )
    ]
    run_dir = tmp_path / "run of 100% é"
    paged_store_sync(
        spark,
        write_tables(tmp_path, **clients(12), dest_pages=missing_key_pages),
        str(run_dir),
    )
    assert len(read_recorded_requests(run_dir / "requests")) == 2
    skipped_df = spark.read.parquet(str(run_dir / "report" / "skipped"))
    assert collect_sorted_rows(skipped_df, "entity", "record_id", "name") == [
        ("clients", "recX", "Lost")
    ]


def test_exceeding_call_budget_preserves_partial_results_and_call_log(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path, **clients(25)))
    run_dir = str(tmp_path / "run")
    with pytest.raises(CallBudgetExceededError):
        sync_pages(
            tables,
            AlwaysSucceedTransport(),
            run_dir,
            SyncOptions(max_calls=2),
            NO_RATE_LIMIT,
        )
    assert spark.read.parquet(f"{run_dir}/results").count() == 20
    assert collect_sorted_rows(Tables(spark, run_dir).write_calls, "batch_no") == [
        (0,),
        (1,),
    ]
