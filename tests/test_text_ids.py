"""Test that jobs preserve string IDs and keep numerically equal IDs distinct."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StringType, StructField, StructType

from hourledger.catalog import all_jobs
from hourledger.errors import SchemaMismatchError
from hourledger.sources.repair import repair_snapshot
from hourledger.sources.schemas import SCHEMAS
from hourledger.sources.tables import Tables
from hourledger.streaming.job import read_feed
from hourledger.streaming.totals import CorrectedTotals
from tests.support import make_arrow_table, collect_sorted_rows, write_tables

IDS = ["#10", "035", "35"]
ID_COLUMNS = {
    "project_upsert": ["project_id", "client_id"],
    "link_lookup": ["project_id", "client_id"],
    "incremental_project_sync": ["project_id", "client_id"],
    "same_run_links": ["project_id"],
    "isolate_rejected_records": ["project_id"],
    "full_sync_rerun": ["project_id"],
    "bucketed_sync_rerun": ["project_id"],
    "full_sync_restart": ["source_id"],
    "totals_reconciliation": ["client_id"],
}
STREAMED_ID_COLUMNS = {
    "stream_totals_sync": ["project_id"],
    "stream_project_sync": ["project_id", "client_id"],
    "stream_entries_with_projects": ["entry_id", "project_id", "client_id"],
    "stream_corrected_financials": ["project_id"],
    "stream_client_sync": ["client_id"],
    "stream_daily_totals": ["client_id"],
    "stream_project_financials": ["project_id", "client_id"],
    "stream_change_landing": ["entry_id", "project_id"],
}
NOON = datetime(2025, 1, 10, 12)


def write_with_string_ids(folder, **tables):
    write_tables(folder)
    for name, rows in tables.items():
        id_columns = ("id", "entry_id", "project_id", "client_id")
        fields = [
            StructField(f.name, StringType()) if f.name in id_columns else f
            for f in SCHEMAS[name]
        ]
        pq.write_table(
            make_arrow_table(StructType(fields), rows), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_with_string_ids(
        tmp_path_factory.mktemp("text-ids"),
        src_clients=[(key, "Client", True) for key in IDS],
        src_projects=[(key, "Project", True, key) for key in IDS],
        time_entries=[(key, key, 1.0, 2.0) for key in IDS],
        entry_changes=[(n, key, False, key, 2.0, 2.0) for n, key in enumerate(IDS)],
        dest_clients=[("recC", 0, True, "35")],
        dest_projects=[("recP", 0, True, "035")],
    )
    jobs = all_jobs()
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(jobs[name], spark, data_dir) for name in ID_COLUMNS}


@pytest.mark.parametrize("name", ID_COLUMNS)
def test_batch_jobs_preserve_distinct_string_ids(results, name):
    columns = ID_COLUMNS[name]
    actual_ids = collect_sorted_rows(results[name].result().select(*columns).distinct())
    assert actual_ids == [(key,) * len(columns) for key in IDS]


def test_link_lookup_requires_exact_string_match(results):
    links = collect_sorted_rows(
        results["link_lookup"].result(), "client_id", "client_record_id"
    )
    assert links == [("#10", None), ("035", None), ("35", "recC")]


@pytest.mark.parametrize(
    "deleted", [["35", "#10"], [35]], ids=["text feed", "number feed"]
)
def test_delete_archives_only_record_with_matching_id(spark, tmp_path, deleted):
    delete_events = [
        {
            "change_id": n,
            "project_id": key,
            "is_deleted": True,
            "changed_at": datetime(2025, 1, 1),
        }
        for n, key in enumerate(deleted)
    ]
    records = [(f"rec{n}", n, True, key) for n, key in enumerate([*IDS, "36"])]
    tables = {"src_projects": list(zip(IDS)), "dest_projects": records}
    if deleted == [35]:
        data_dir = write_with_string_ids(tmp_path, **tables)
        change_feed = make_arrow_table(SCHEMAS["project_changes"], delete_events)
        pq.write_table(change_feed, tmp_path / "project_changes.parquet")
    else:
        data_dir = write_with_string_ids(
            tmp_path, **tables, project_changes=delete_events
        )
    archived_df = all_jobs()["retire_deleted_projects"](spark, data_dir).filter(
        "location = 'archive'"
    )
    assert collect_sorted_rows(archived_df, "project_id") == sorted(
        zip(map(str, deleted))
    )


def test_rejects_string_id_feed_for_numeric_id_source(spark, tmp_path):
    tables = Tables(spark, write_with_string_ids(tmp_path, project_changes=[]))
    with pytest.raises(SchemaMismatchError, match="project_changes.project_id is text"):
        tables.changes_to("src_projects")


def test_repairs_snapshot_with_string_ids(spark, tmp_path):
    stale_tables, current_tables = (
        Tables(
            spark,
            write_with_string_ids(tmp_path / names, src_clients=list(zip(IDS, names))),
        )
        for names in ("abc", "axc")
    )
    repair = repair_snapshot(
        stale_tables, current_tables.read, str(tmp_path / "repaired")
    )
    assert collect_sorted_rows(repair.snapshot.clients, "id", "name") == list(
        zip(IDS, "axc")
    )
    assert collect_sorted_rows(repair.report)[0] == ("src_clients", 3, 1, 1)


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """Yield a future per streaming job. The change feed raises the nth project's cost from n to 10 * n."""
    indexed_ids = list(enumerate(IDS, 1))
    change_metadata = {"is_deleted": False, "changed_at": NOON, "loaded_at": NOON}
    entry_defaults = {"cost_rate": 1.0, "created_at": NOON}
    data_dir = write_with_string_ids(
        tmp_path_factory.mktemp("streamed-text-ids"),
        src_clients=[(key, "Client", True) for key in IDS],
        src_projects=[(key, "Project", True, key) for key in IDS],
        time_entries=[
            entry_defaults | {"id": key, "project_id": key, "hours": n}
            for n, key in indexed_ids
        ],
        entry_changes=[
            entry_defaults
            | change_metadata
            | dict(change_id=n, entry_id=key, project_id=key, hours=10 * n)
            for n, key in indexed_ids
        ],
        project_changes=[
            change_metadata | {"change_id": n, "project_id": key, "client_id": key}
            for n, key in indexed_ids
        ],
        dest_clients=[("recC", 0, True, "35")],
        dest_projects=[("recP", 0, True, "035")],
    )
    jobs = all_jobs()
    with ThreadPoolExecutor(len(STREAMED_ID_COLUMNS)) as pool:
        yield {
            name: pool.submit(jobs[name], spark, data_dir)
            for name in STREAMED_ID_COLUMNS
        }


@pytest.mark.parametrize("name", STREAMED_ID_COLUMNS)
def test_streaming_jobs_preserve_string_ids_without_duplicates(streamed, name):
    columns = STREAMED_ID_COLUMNS[name]
    assert collect_sorted_rows(streamed[name].result(), *columns) == [
        (key,) * len(columns) for key in IDS
    ]


@pytest.mark.parametrize(
    "name, key, costs",
    [
        ("stream_project_financials", "project_id", [1, 2, 3]),
        ("stream_daily_totals", "client_id", [1, 2, 3]),
        ("stream_corrected_financials", "project_id", [10, 20, 30]),
        ("stream_totals_sync", "project_id", [10, 20, 30]),
    ],
)
def test_streaming_jobs_aggregate_costs_by_exact_id(streamed, name, key, costs):
    assert collect_sorted_rows(streamed[name].result(), key, "total_cost") == list(
        zip(IDS, costs)
    )


@pytest.mark.parametrize("changed", ["35", 35], ids=["text feed", "number feed"])
def test_streamed_change_updates_only_entry_with_matching_id(spark, tmp_path, changed):
    entries = [(key, key, 1.0, 1.0) for key in IDS]
    tables = Tables(
        spark, write_with_string_ids(tmp_path / "source", time_entries=entries)
    )
    has_string_ids = isinstance(changed, str)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    changes_df = read_feed(
        spark, "entry_changes", str(input_dir), text_ids=has_string_ids
    )
    change = (1, changed, False, changed, 5.0, 1.0)
    pq.write_table(
        make_arrow_table(changes_df.schema, [change]), input_dir / "0.parquet"
    )

    job = CorrectedTotals.over(tables, str(tmp_path / "job"))
    job.start(changes_df).awaitTermination()
    assert collect_sorted_rows(job.result(), "project_id", "total_cost") == list(
        zip(IDS, [1, 1, 5])
    )


def test_rejects_string_id_stream_for_numeric_id_source(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path / "source"))
    job = CorrectedTotals.over(tables, str(tmp_path / "job"))
    with pytest.raises(SchemaMismatchError, match="stream.entry_id is text"):
        job.start(read_feed(spark, "entry_changes", str(tmp_path), text_ids=True))
