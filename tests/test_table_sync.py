"""Test the table sync against manually calculated results."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from hourledger.catalog import all_jobs
from hourledger.entities import CLIENTS, ENTITIES, PROJECTS
from hourledger.errors import (
    CallBudgetExceededError,
    DuplicateIdsError,
    MissingRecordKeyError,
    SchemaMismatchError,
)
from hourledger.plans.dry_runs import client_upsert, project_upsert
from hourledger.plans.extract import extract
from hourledger.plans.reruns import sync_until_stable
from hourledger.plans.retirement import retire_deleted_projects
from hourledger.plans.run import EntityReport, SyncOptions, plan_entity, sync
from hourledger.plans.table_sync import full_sync, sync_tables, create_working_copy
from hourledger.reports.projects import project_financials
from hourledger.sinks.record_tables import RecordTables
from hourledger.sources.tables import Tables
from tests.small_firm import DESTINATION, SOURCE, TABLES
from tests.support import by_key, collect_sorted_rows, write_tables


@pytest.fixture
def firm(tmp_path):
    return write_tables(tmp_path / "firm", **TABLES)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "destination")


def stored(destination):
    return [
        collect_sorted_rows(destination.read(entity).drop("action"))
        for entity in ENTITIES
    ]


def test_project_totals_are_rounded_to_cents_and_sorted_newest_first(spark, firm):
    financials_df = project_financials(spark, firm)
    assert collect_sorted_rows(
        financials_df, "position", "project_id", "total_cost", "total_billing"
    ) == [
        (1, 14, -0.13, 0.0),
        (2, 11, None, None),
        (3, 12, 15.05, None),
        (4, 10, 160.0, 200.0),
        (5, 15, 0.01, 60.0),
    ]


def test_client_upsert_matches_last_visible_record_by_exact_key(spark, firm):
    assert collect_sorted_rows(
        client_upsert(spark, firm), "position", "client_id", "record_id"
    ) == [
        (1, 1, "recC1"),
        (2, 2, "recC2a"),
        (3, 3, None),
        (4, 5, None),
        (5, 4, None),
    ]


def test_project_upsert_links_only_to_existing_clients(spark, firm):
    assert collect_sorted_rows(
        project_upsert(spark, firm), "project_id", "action", "client_record_id"
    ) == [
        (10, "update", "recC1"),
        (11, "update", "recC2a"),
        (12, "create", None),
        (14, "create", "recC1"),
        (15, "update", None),
    ]


def test_sync_writes_mapped_fields_and_preserves_other_data(spark, firm, folder):
    destination, reports = sync_tables(spark, firm, folder, firm)

    assert reports == [
        EntityReport("clients", records_read=5, keyless=0, updates=2, creates=3),
        EntityReport("projects", records_read=4, keyless=0, updates=3, creates=2),
    ]
    clients, projects = stored(destination)
    assert (len(clients), len(projects)) == (9, 6)
    assert ("recC2a", 2, True, "2", "Birch", False, "keep") in clients
    assert (
        "recP11",
        1,
        True,
        "11",
        "2",
        "App",
        "recC2a",
        False,
        None,
        None,
        "keep",
    ) in projects
    assert (
        "recP15",
        2,
        True,
        "15",
        "3",
        "Move",
        None,
        True,
        0.01,
        60.0,
        "keep",
    ) in projects
    original_rows = DESTINATION["dest_clients"] + DESTINATION["dest_projects"]
    unchanged_ids = {row[0] for row in original_rows if row in clients + projects}
    assert unchanged_ids == {
        "recC1",
        "recC2z",
        "recC4",
        "recC5",
        "recC9",
        "recP10",
        "recP88",
    }


def test_second_run_backfills_links_and_third_run_changes_nothing(spark, firm):
    assert collect_sorted_rows(sync_until_stable(spark, firm)) == [
        (1, "clients", 2, 3, 1, 0),
        (1, "projects", 3, 2, 2, 2),
        (2, "clients", 5, 0, 0, 0),
        (2, "projects", 5, 0, 2, 0),
        (3, "clients", 5, 0, 0, 0),
        (3, "projects", 5, 0, 0, 0),
    ]


def test_link_new_clients_converges_in_one_run(spark, firm, folder):
    destination, _ = sync_tables(
        spark, firm, folder, firm, SyncOptions(link_new_clients=True)
    )
    new_client = destination.read(CLIENTS).filter("client_id = '3'").first()
    new_project = destination.read(PROJECTS).filter("project_id = '12'").first()
    assert new_project.client_record_id == new_client.record_id

    paths_before_rerun = sorted(Path(folder).rglob("*"))
    _, reports = sync_tables(spark, firm, folder, firm, SyncOptions(changed_only=True))
    assert [(report.updates, report.creates) for report in reports] == [(0, 0), (0, 0)]
    assert sorted(Path(folder).rglob("*")) == paths_before_rerun


def test_changed_only_sync_matches_full_sync(spark, firm, folder):
    full_destination, _ = sync_tables(spark, firm, f"{folder}-all", firm)
    changed_only_destination, reports = sync_tables(
        spark, firm, folder, firm, SyncOptions(changed_only=True)
    )
    assert [report.updates for report in reports] == [1, 2]
    assert stored(changed_only_destination) == stored(full_destination)


@pytest.mark.parametrize(
    ("max_calls", "records_so_far"),
    [(0, [6, 4]), (2, [8, 4]), (4, [9, 4]), (5, [9, 4])],
)
def test_rerun_completes_sync_after_call_budget_is_exceeded(
    spark, firm, folder, max_calls, records_so_far
):
    with pytest.raises(CallBudgetExceededError):
        sync_tables(
            spark, firm, folder, firm, SyncOptions(max_calls=max_calls, batch_size=2)
        )
    partial_destination = RecordTables(spark, folder, Tables(spark, firm))
    assert list(map(len, stored(partial_destination))) == records_so_far

    destination, _ = sync_tables(spark, firm, folder, firm)
    assert list(map(len, stored(destination))) == [9, 6]


def test_changed_only_sync_completes_across_budget_limited_runs(spark, firm, folder):
    options = SyncOptions(changed_only=True, max_calls=2)
    with pytest.raises(CallBudgetExceededError):
        sync_tables(spark, firm, folder, firm, options)
    _, reports = sync_tables(spark, firm, folder, firm, options)
    assert [(report.updates, report.creates) for report in reports] == [(0, 0), (2, 2)]


def test_rerun_after_failure_between_table_writes_creates_no_duplicates(
    spark, firm, folder
):
    class FailingRecordTables(RecordTables):
        def write(self, mutations):
            if mutations.entity is PROJECTS:
                raise OSError("the storage went away")
            super().write(mutations)

    tables = Tables(spark, firm)
    with pytest.raises(OSError):
        sync(spark, extract(tables), FailingRecordTables(spark, folder, tables))
    _, reports = sync_tables(spark, firm, folder, firm)
    assert [(report.updates, report.creates) for report in reports] == [(5, 0), (3, 2)]


def test_writing_a_plan_is_idempotent(spark, firm):
    tables = Tables(spark, firm)
    destination = create_working_copy(tables)
    plan = plan_entity(extract(tables)[PROJECTS], PROJECTS, destination)
    destination.write(plan)
    after_first_write = stored(destination)
    destination.write(plan)
    assert stored(destination) == after_first_write


def test_recreating_hidden_record_assigns_new_record_id(spark, tmp_path, folder):
    source_dir = write_tables(tmp_path / "source", src_clients=[(1, "Acme", True)])
    original_record = (
        sync_tables(spark, source_dir, f"{folder}-1")[0].read(CLIENTS).first()
    )
    hidden_records = [(original_record.record_id, original_record.scan_pos, False, "1")]
    snapshot_dir = write_tables(tmp_path / "snapshot", dest_clients=hidden_records)
    destination, _ = sync_tables(spark, source_dir, f"{folder}-2", snapshot_dir)
    assert len(by_key(destination.read(CLIENTS), "record_id")) == 2


@pytest.mark.parametrize(("collation", "order"), [(None, "Zaé"), ("UNICODE", "aéZ")])
def test_clients_are_created_in_name_order(spark, tmp_path, folder, collation, order):
    source_dir = write_tables(
        tmp_path / "source", src_clients=[(1, "é"), (2, "a"), (3, "Z")]
    )
    options = SyncOptions(name_collation=collation)
    destination, _ = sync_tables(spark, source_dir, folder, options=options)
    assert collect_sorted_rows(destination.read(CLIENTS), "scan_pos", "name") == list(
        enumerate(order)
    )


def test_empty_source_writes_nothing(spark, tmp_path, folder):
    data_dir = write_tables(tmp_path / "no-source", **DESTINATION)
    sync_tables(spark, data_dir, folder, data_dir)
    assert not Path(folder).exists()


def test_missing_record_key_fails_strict_sync_before_writing(
    spark, tmp_path, folder, caplog
):
    data_dir = write_tables(
        tmp_path / "firm", **SOURCE, dest_projects=[("recP1", 0, True, None)]
    )
    with pytest.raises(MissingRecordKeyError, match="projects"):
        sync_tables(spark, data_dir, folder, data_dir)
    assert not Path(folder).exists()

    _, reports = sync_tables(
        spark, data_dir, folder, data_dir, SyncOptions(skip_keyless=True)
    )
    assert [report.keyless for report in reports] == [0, 1]
    assert "without a key" in caplog.text


@pytest.mark.parametrize("table", ["src_clients", "src_projects"])
def test_duplicate_source_ids_fail_sync_before_writing(spark, tmp_path, folder, table):
    data_dir = write_tables(tmp_path / "firm", **{**SOURCE, table: SOURCE[table] * 2})
    with pytest.raises(DuplicateIdsError, match=table):
        sync_tables(spark, data_dir, folder)
    assert not Path(folder).exists()


@pytest.mark.parametrize(
    ("table", "column", "names"),
    [
        ("time_entries", "cost_rate", "full_sync project_upsert project_financials"),
        ("dest_clients", "in_view", "client_sync stream_client_sync full_sync_rerun"),
        (
            "dest_projects",
            "in_view",
            "project_sync update_sink create_sink sync_until_stable",
        ),
        ("dest_projects", "project_id", "stream_project_sync stream_totals_sync"),
        ("dest_pages", "page_token", "paged_store_sync"),
    ],
)
def test_missing_column_raises_instead_of_reading_as_null(
    spark, firm, table, column, names
):
    path = f"{firm}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    for job_name in names.split():
        with pytest.raises(SchemaMismatchError, match=f"{table}.{column}"):
            all_jobs()[job_name](spark, firm)


def write_with_column_types(spark, source_dir, folder, **column_types):
    for table in SOURCE:
        df = Tables(spark, source_dir).read(table)
        cast_columns = {
            name: df[name].cast(column_types[name])
            for name in df.columns
            if name in column_types
        }
        df.withColumns(cast_columns).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_string_ids_and_decimal_amounts_produce_same_records(spark, firm, folder):
    id_types = dict.fromkeys(["id", "client_id", "project_id"], "string")
    amount_types = dict.fromkeys(
        ["hours", "cost_rate", "billable_rate"], "decimal(10,2)"
    )
    source_dir = write_with_column_types(
        spark, firm, f"{firm}-2", **id_types, **amount_types
    )
    destination, _ = sync_tables(spark, source_dir, folder, firm)
    assert stored(destination) == stored(
        sync_tables(spark, firm, f"{folder}-plain", firm)[0]
    )


def test_rejects_mismatched_join_key_types(spark, firm, folder):
    with pytest.raises(SchemaMismatchError, match="same type"):
        sync_tables(
            spark,
            write_with_column_types(spark, firm, f"{firm}-2", id="string"),
            folder,
        )


def test_full_sync_reports_counts_and_skipped_records(spark, tmp_path, folder):
    keyless_records = [
        ("recP1", 0, True, None, None, "Nameless"),
        ("recP2", 1, False, None),
    ]
    full_sync(
        spark,
        write_tables(tmp_path / "firm", **SOURCE, dest_projects=keyless_records),
        folder,
    )
    counts_df, skipped_df = (
        spark.read.parquet(f"{folder}/report/{name}") for name in ("counts", "skipped")
    )
    assert collect_sorted_rows(counts_df) == [
        ("clients", 0, 0, 0, 5),
        ("projects", 1, 1, 0, 5),
    ]
    assert collect_sorted_rows(skipped_df) == [("projects", "recP1", 0, "Nameless")]


def test_archives_only_visible_records_of_deleted_or_unknown_projects(spark, tmp_path):
    timestamp = datetime(2025, 1, 5)
    # Project 1 is deleted, 2 is deleted then restored, 3 is unchanged, 4 is new and 9 was never in the source.
    changes = [(7, 1, True), (7, 1, True), (9, 2, False), (8, 2, True), (1, 4, False)]
    source_tables = {
        "src_projects": [(1,), (2,), (3,)],
        "project_changes": [
            (*change, None, None, None, None, timestamp, timestamp)
            for change in changes
        ],
    }
    keys = ["1", "1", "9", "2", "3", "4", None, "", "01", "1.0", " 1", "9" * 24]
    records = [(f"rec{n}", n, True, key) for n, key in enumerate(keys)] + [
        ("hid", 99, False, "1")
    ]

    data_dir = write_tables(tmp_path / "first", **source_tables, dest_projects=records)
    result_df = retire_deleted_projects(spark, data_dir)
    archived_rows = collect_sorted_rows(
        result_df.filter("location = 'archive'"), "record_id", "deleted_at"
    )
    assert archived_rows == [("rec0", timestamp), ("rec1", timestamp), ("rec2", None)]
    assert len(by_key(result_df, "record_id")) == len(records)

    remaining_rows = collect_sorted_rows(
        result_df.filter("location = 'destination'").drop("location", "deleted_at")
    )
    rerun_df = retire_deleted_projects(
        spark, write_tables(tmp_path, **source_tables, dest_projects=remaining_rows)
    )
    assert collect_sorted_rows(rerun_df, "location") == [("destination",)] * len(
        remaining_rows
    )


def test_read_error_fails_sync_before_writing(spark, firm, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        sync_tables(spark, firm, folder, f"{firm}/absent")
    assert not Path(folder).exists()
