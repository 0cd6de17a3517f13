"""Test that a changed-only sync produces the same store state as a full sync."""

import pytest

from hourledger.entities import ENTITIES
from hourledger.plans.changed_only import changed_only_sync, send_changes
from hourledger.plans.run import LENIENT_OPTIONS
from hourledger.plans.table_sync import sync_tables
from hourledger.remote.pacing import NO_RATE_LIMIT
from hourledger.sources.tables import Tables
from tests.small_firm import TABLES, clients
from tests.stores import FailOnMarkerStore
from tests.support import collect_sorted_rows, sample_dir, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return Tables(spark, str(tmp_path / "run"))


def test_applied_payloads_match_full_sync(spark, tmp_path, run):
    data_dir = sample_dir("sf0.001")
    changed_only_sync(spark, data_dir, run.folder)
    full_sync_tables, _ = sync_tables(
        spark, data_dir, str(tmp_path / "full"), data_dir, LENIENT_OPTIONS
    )
    for entity in ENTITIES:
        expected_df = full_sync_tables.read(entity).drop("record_id", "action")
        assert collect_sorted_rows(
            run.records(entity).drop("record_id")
        ) == collect_sorted_rows(expected_df)


def test_unchanged_rows_are_filtered_before_batching(spark, tmp_path, run):
    existing_rows = [
        (f"rec{n}", n, True, str(n), f"Client {n:03d}", n % 3 > 0) for n in range(33)
    ]
    null_key_row = ("recX", 99, True, None)
    data_dir = write_tables(
        tmp_path / "tables", **clients(35), dest_clients=[*existing_rows, null_key_row]
    )

    sent_counts_df = (
        changed_only_sync(spark, data_dir, run.folder)
        .groupBy("call_no", "sent_fields")
        .count()
    )
    assert collect_sorted_rows(sent_counts_df) == [
        (0, "Is Active?", 10),
        (1, "Is Active?", 1),
        (2, "Is Active?,Name,client_id", 2),
    ]
    savings_df = spark.read.parquet(f"{run.folder}/report/savings")
    assert collect_sorted_rows(savings_df) == [
        ("clients", 13, 22, 3, 2),
        ("projects", 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{run.folder}/report/skipped"), "record_id"
    ) == [("recX",)]


def test_rejected_request_leaves_its_records_unchanged(spark, tmp_path, run):
    tables = Tables(spark, write_tables(tmp_path / "tables", **TABLES))
    send_changes(
        tables, FailOnMarkerStore("Client Name", 422), run.folder, pace=NO_RATE_LIMIT
    )
    assert collect_sorted_rows(run.project_records) == collect_sorted_rows(
        tables.project_records
    )
    assert run.client_records.count() == 9
