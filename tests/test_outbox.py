"""Tests for outbox retries and journaling when sends crash, resume or are throttled."""

import os
from collections import Counter
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from hourledger.plans.sending import plan_send, send_planned
from hourledger.remote.journal import (
    Journal,
    Lease,
    LeaseLostError,
    start_new_term,
    open_journal,
)
from hourledger.remote.pacing import RateLimit
from hourledger.remote.rehearsal import AlwaysSucceedTransport
from hourledger.sources.tables import Tables
from tests.small_firm import TABLES, clients
from tests.stores import CrashOnMarkerStore, LoggingTransport
from tests.support import collect_sorted_rows, write_tables

SINGLE_WRITER_LIMIT = RateLimit(0, writers=1)


@pytest.fixture
def run(tmp_path):
    return str(tmp_path / "run")


@pytest.fixture
def planned(spark, tmp_path, run):
    return lambda tables: plan_send(
        Tables(spark, write_tables(tmp_path / "tables", **tables)), run
    )


@pytest.fixture
def logged(tmp_path):
    return lambda store: LoggingTransport(store, tmp_path / "deliveries")


def deliveries(store):
    return Counter(request["idempotency_key"] for request in store.requests())


def test_task_retry_resends_only_in_flight_request(spark, planned, logged, run):
    planned(clients(300))
    store = logged(CrashOnMarkerStore("Client 100", attempts=1))
    results = send_planned(spark, run, store, SINGLE_WRITER_LIMIT)

    assert list(deliveries(store).values()) == [1] * 10 + [2] + [1] * 19
    assert collect_sorted_rows(results.groupBy("status").count()) == [("written", 300)]
    assert results.select("new_record_id").distinct().count() == 300


def test_all_batches_are_persisted_before_sending_and_resume_in_order(
    spark, planned, logged, run
):
    outbox = planned(TABLES)
    with pytest.raises(PythonException):
        send_planned(
            spark, run, logged(CrashOnMarkerStore("Cedar")), SINGLE_WRITER_LIMIT
        )
    assert collect_sorted_rows(outbox.unanswered(), "call_no") == [(1,), (2,), (3,)]

    store = logged(AlwaysSucceedTransport())
    send_planned(spark, run, store, SINGLE_WRITER_LIMIT)
    assert [(request["entity"], request["action"]) for request in store.requests()] == [
        ("clients", "update"),
        *[("clients", "create")] * 3,
        ("projects", "update"),
        ("projects", "create"),
    ]


def test_zombie_writers_send_no_further_requests(spark, planned, logged, run):
    outbox = planned(clients(1000))
    rate_limit = RateLimit(0, writers=2)
    with pytest.raises(PythonException):
        outbox.send(
            logged(CrashOnMarkerStore("Client 040", latency_seconds=0.05)), rate_limit
        )
    store = logged(AlwaysSucceedTransport())
    outbox.send(store, rate_limit)
    # Allow two duplicates for the crashed writer's two attempts and at most one for the other writer.
    assert len(deliveries(store)) == 100 and deliveries(store).total() <= 103


def test_missing_run_raises_instead_of_appearing_complete(spark, run):
    with pytest.raises(FileNotFoundError):
        send_planned(spark, run, AlwaysSucceedTransport())


def test_truncated_journal_entry_is_treated_as_in_flight(tmp_path):
    journal = Journal(str(tmp_path))
    response = {"sent_at": datetime(2025, 1, 1), "http_status": 429}
    for attempt in (0, 1):
        journal.record(12_345, "key", attempt, response)
    (retry_file,) = tmp_path.glob("*/key.1.json")
    retry_file.write_bytes(retry_file.read_bytes()[:-3])
    assert journal.tries(12_345, "key") == [response]
    assert journal.tries(0, "other") == []


def test_journal_creates_one_file_per_writer(spark, planned, run):
    planned(clients(1000)).send(AlwaysSucceedTransport(), RateLimit(0, writers=2))
    files = Path(run).glob("**/journal/*/*")
    assert [len(file.read_bytes().splitlines()) for file in files] == [50, 50]


def test_journal_syncs_to_disk_after_each_append(tmp_path, monkeypatch):
    synced = []

    def fake_fdatasync(file):
        synced.append(Path(file.name).read_bytes())

    monkeypatch.setattr(os, "fdatasync", fake_fdatasync, raising=False)
    with closing(open_journal(str(tmp_path), 0, 0, 0)) as journal:
        for batch_no in range(3):
            journal.record(
                batch_no, f"key-{batch_no}", 0, {"sent_at": datetime(2025, 1, 1)}
            )
    assert [content.count(b"\n") for content in synced] == [1, 2, 3]


def test_reopened_journal_recovers_complete_entries_from_all_shards(tmp_path):
    journal_dir = str(tmp_path)
    response = {"sent_at": datetime(2025, 1, 1), "http_status": 429}
    Journal(journal_dir).record(4, "single", 0, response)
    with closing(open_journal(journal_dir, term=0, writer=1, attempt=7)) as journal:
        for entry in [(5, "early", 0), (12_345, "late", 0), (12_345, "late", 1)]:
            journal.record(*entry, response)
        assert journal.tries(12_345, "late") == [response] * 2
    (last_file,) = tmp_path.glob("1/*")
    last_file.write_bytes(last_file.read_bytes()[:-3])

    for reopened in (
        open_journal(journal_dir, 0, 1, 8),
        open_journal(journal_dir, 2, 0, 0),
    ):
        for request in [(4, "single"), (5, "early"), (12_345, "late")]:
            assert reopened.tries(*request) == [response]
        assert reopened.tries(12_346, "unsent") == []


def test_lease_is_revoked_by_later_attempt_or_new_term(tmp_path):
    lease_dir = str(tmp_path)
    term = start_new_term(lease_dir)
    current, stale, other = (
        Lease(lease_dir, term, *holder) for holder in [(0, 10), (0, 9), (1, 2)]
    )
    current.check()
    other.check()
    with pytest.raises(LeaseLostError):
        stale.check()

    Lease(lease_dir, start_new_term(lease_dir), 0, 1).check()
    with pytest.raises(LeaseLostError):
        other.check()
