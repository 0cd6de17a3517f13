"""Tests that a one-row micro-batch reads a small part of a large table and leaves no temp data."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hourledger.sources.schemas import SCHEMAS
from hourledger.sources.tables import Tables
from hourledger.streaming.feeds import EntryProjectJoin
from hourledger.streaming.job import read_feed
from hourledger.streaming.records import ClientSync, ProjectSync, TotalsSync
from hourledger.streaming.store import KeyIndex
from hourledger.streaming.totals import CorrectedTotals, DailyTotals
from tests.stores import page
from tests.support import make_arrow_table, count_input_rows, write_tables

RECORD_SYNCS = [ClientSync, ProjectSync, TotalsSync]
OTHER_JOBS = [CorrectedTotals, DailyTotals, KeyIndex, EntryProjectJoin]
NUM_ROWS = 40_000
EVENT_TIME = datetime(2025, 1, 10)


def change(number, **values):
    timestamps = {"changed_at": EVENT_TIME, "loaded_at": EVENT_TIME}
    return (
        {"change_id": number, "project_id": number % NUM_ROWS, "is_deleted": False}
        | timestamps
        | values
    )


def fetch(number):
    page_no = number % (NUM_ROWS // 4)
    records = [
        (f"rec{n}", {"client_id": n}) for n in range(4 * page_no, 4 * page_no + 4)
    ]
    return number, "clients", page_no, None, EVENT_TIME, 200, page(*records)


def entry(number):
    return {
        "id": number,
        "project_id": number % NUM_ROWS,
        "hours": 1.0,
        "created_at": EVENT_TIME,
    }


FEED_ROW_FACTORIES = {
    "src_clients": lambda number: (number % NUM_ROWS, f"Client {number}"),
    "time_entries": entry,
    "entry_changes": lambda number: change(
        number, entry_id=number % NUM_ROWS, hours=2.0
    ),
    "project_changes": lambda number: change(number, client_id=number % NUM_ROWS),
    "dest_pages": fetch,
}


@pytest.fixture(scope="module")
def tables(large_spark, tmp_path_factory):
    records = [(f"rec{n}", n, True, str(n)) for n in range(NUM_ROWS)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("large"),
        src_clients=zip(range(NUM_ROWS)),
        src_projects=[{"id": n, "client_id": n} for n in range(NUM_ROWS)],
        time_entries=map(entry, range(NUM_ROWS)),
        dest_clients=records,
        dest_projects=records,
    )
    return Tables(large_spark, data_dir)


@pytest.mark.parametrize("kind", RECORD_SYNCS + OTHER_JOBS)
def test_single_row_batch_avoids_full_scan_and_cleans_up_temp_data(
    tables, tmp_path, kind
):
    spark = tables.spark
    job = kind.over(tables, str(tmp_path / "job"))

    def run_batch(row_ids):
        for table in job.feeds:
            (tmp_path / table).mkdir(exist_ok=True)
            arrow_table = make_arrow_table(
                SCHEMAS[table], map(FEED_ROW_FACTORIES[table], row_ids)
            )
            pq.write_table(arrow_table, tmp_path / table / f"{row_ids[0]}.parquet")
        query = job.start(
            *(read_feed(spark, table, str(tmp_path / table)) for table in job.feeds)
        )
        query.awaitTermination()
        return query.runId

    def list_shared_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("hourledger/*/*"))

    dirs_before = list_shared_dirs()
    run_batch(range(NUM_ROWS))
    assert 0 < count_input_rows(spark, lambda: run_batch([NUM_ROWS])) < NUM_ROWS / 4
    assert list_shared_dirs() == dirs_before
