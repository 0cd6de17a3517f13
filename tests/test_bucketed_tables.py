"""Test that bucketed destination tables match unbucketed ones and are not reshuffled."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hourledger.entities import CLIENTS, ENTITIES, PROJECTS
from hourledger.plans.bucketed_sync import sync_bucketed
from hourledger.plans.extract import extract
from hourledger.plans.run import LENIENT_OPTIONS, plan_entity
from hourledger.plans.table_sync import sync_tables
from hourledger.sinks.bucketed_tables import BucketedTables
from hourledger.sources.tables import Tables
from tests.small_firm import TABLES
from tests.support import collect_sorted_rows, count_shuffled_rows, write_tables

NUM_RECORDS = 30_000


def stored(destination):
    return [collect_sorted_rows(destination.read(entity)) for entity in ENTITIES]


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a small source skewed to one client, and large destinations with 1/3 of rows on one key."""
    keys = [[str(n), "0", None][n % 3] for n in range(NUM_RECORDS)]
    records = [(f"rec{n}", n, n % 11 > 0, key) for n, key in enumerate(keys)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        src_clients=[(n, "Client", True) for n in range(40)],
        src_projects=[(n, "Project", True, n % 2 * n % 40) for n in range(90)],
        time_entries=[(n, n % 90, 1.0, 2.0) for n in range(200)],
        dest_clients=records,
        dest_projects=records,
    )


def test_second_run_avoids_destination_shuffle_and_matches_unbucketed_sync(
    large_spark, crowded, tmp_path
):
    unbucketed_dir = str(tmp_path / "plain")
    bucketed_dir = str(tmp_path / "it's bucketed")

    def run_sync():
        sync_bucketed(
            large_spark, crowded, bucketed_dir, crowded, LENIENT_OPTIONS, buckets=5
        )

    assert count_shuffled_rows(large_spark, run_sync) > NUM_RECORDS
    destination = BucketedTables(large_spark, bucketed_dir)
    large_spark.sql(f"DROP TABLE {destination.table_name(PROJECTS)}")
    assert count_shuffled_rows(large_spark, run_sync) < NUM_RECORDS / 15

    for _ in range(2):
        unbucketed, _ = sync_tables(
            large_spark, crowded, unbucketed_dir, crowded, LENIENT_OPTIONS
        )
    assert stored(destination) == stored(unbucketed)
    latest_dir = max(Path(bucketed_dir).glob("dest_clients/buckets-5/*/*"))
    row_counts = [
        pq.read_metadata(file).num_rows for file in latest_dir.glob("*.parquet")
    ]
    assert len(row_counts) == 5 and max(row_counts) < 1.2 * min(row_counts)


def test_sync_options_match_unbucketed_behavior(spark, tmp_path):
    data_dir = write_tables(tmp_path / "firm", **TABLES)
    options = replace(LENIENT_OPTIONS, link_new_clients=True, changed_only=True)
    (bucketed, bucketed_reports), (unbucketed, unbucketed_reports) = (
        sync(spark, data_dir, str(tmp_path / sync.__name__), data_dir, options)
        for sync in (sync_bucketed, sync_tables)
    )
    assert (stored(bucketed), bucketed_reports) == (
        stored(unbucketed),
        unbucketed_reports,
    )


def test_failed_initial_sync_can_be_rerun(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path / "firm", **TABLES)
    bucketed_dir = str(tmp_path / "bucketed")

    def raise_storage_error(*_):
        raise OSError("the storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BucketedTables, "_idle_path", raise_storage_error)
        sync_bucketed(spark, data_dir, bucketed_dir, data_dir)
    assert (
        sync_bucketed(spark, data_dir, bucketed_dir, data_dir)[0].read(CLIENTS).count()
        == 9
    )


def test_writing_a_plan_is_idempotent(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path / "firm", **TABLES))
    destination = BucketedTables.create(tables, str(tmp_path / "bucketed"), buckets=2)
    plan = plan_entity(extract(tables)[CLIENTS], CLIENTS, destination)
    snapshots = []
    for _ in range(2):
        destination.write(plan)
        snapshots.append(collect_sorted_rows(destination.read(CLIENTS).drop("action")))
    assert snapshots[0] == snapshots[1] and len(snapshots[0]) == 9
