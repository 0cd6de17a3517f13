"""Tests for fetching and parsing store pages. The malformed response bodies are synthetic."""

import json
from datetime import datetime

import pytest

from hourledger.audits.scans import audit_pages
from hourledger.entities import CLIENTS
from hourledger.errors import IncompleteScanError
from hourledger.remote.pacing import NO_RATE_LIMIT, RateLimit
from hourledger.remote.transport import StoreResponse
from hourledger.sources.pages import (
    fetch_pages,
    ingest_scan,
    parse_fetches,
    parse_records,
)
from tests.stores import ScriptedPageStore, page
from tests.support import make_df, collect_sorted_rows


def client(client_id):
    return f"rec{client_id}", {"client_id": client_id}


def test_classifies_invalid_fetches_by_failure_reason(spark):
    cases = [
        (200, ' {"records": []}\n', None),
        (200, '{"records": [1, null]}', None),
        (None, None, "no_reply"),
        (429, '{"records": []}', "error_status"),
        (200, None, "no_body"),
        (200, "", "malformed"),
        (200, "<html>", "malformed"),
        (200, '{"records": [{"id": "a"}', "malformed"),
        (200, '{"records": []} and more', "malformed"),
        (200, '{"records": []},{"records": []}', "malformed"),
        (200, '{"records": []}],"seal":"guessed"} junk', "malformed"),
        (200, '{"records": [NaN]}', "malformed"),
        (200, '[{"records": []}]', "malformed"),
        (200, '{"error": "sorry"}', "no_records"),
    ]
    fetches = make_df(spark, "http_status int, body string, expected string", cases)
    for fetch in parse_fetches(fetches).collect():
        assert fetch.problem == fetch.expected, fetch.body


def test_double_encoded_json_is_not_parsed_as_record(spark, tmp_path):
    record = {"id": "rec1", "fields": {"client_id": "1", "Notes": '["{'}}
    body = json.dumps(
        {"records": [json.dumps(record), record, f"\n {json.dumps(record)}"]}
    )
    fetches = make_df(
        spark, "dest_pages", [(1, "clients", 0, None, datetime(2025, 1, 1), 200, body)]
    )
    actual = collect_sorted_rows(
        ingest_scan(fetches, str(tmp_path)).records, "scan_pos", "record_id", "notes"
    )
    assert actual == [(0, None, None), (1, "rec1", '["{'), (2, None, None)]


def test_type_mismatch_nulls_field_and_keeps_record(spark):
    fields = {
        "total_cost": "12.5",
        "Client Name": "not a list",
        "Is Active?": "yes",
        "project_id": 123456789012345678901234,
        "Project Name": ' padded é\n"',
        "total_billing": 7,
    }
    rows = [("projects", json.dumps({"fields": fields, "id": "rec1"}))]
    (record,) = parse_records(
        make_df(spark, "entity string, json string", rows), "json"
    ).collect()
    assert {
        name: value for name, value in record.asDict().items() if value is not None
    } == {
        "entity": "projects",
        "record_id": "rec1",
        "record_key": "123456789012345678901234",
        "name": ' padded é\n"',
        "total_billing": 7.0,
    }


def test_keeps_latest_valid_fetch_per_page(large_spark, tmp_path):
    fetched_at = datetime(2025, 1, 1)
    fetches = [
        (1, "clients", 9, "t", fetched_at, 200, page(client(1))),
        (2, "clients", 9, "t", fetched_at, 200, page(client(2), client(3))),
        (3, "clients", 9, "t", fetched_at, 200, page(client(4))[:-5]),
        (
            4,
            "clients",
            2,
            None,
            fetched_at,
            200,
            page(client(3), (None, {"client_id": 5}), offset="t"),
        ),
    ]
    scan = ingest_scan(make_df(large_spark, "dest_pages", fetches), str(tmp_path))

    scan.require_complete()
    keys = collect_sorted_rows(scan.of(CLIENTS), "scan_pos", "client_id")
    assert keys == [(0, "3"), (1, None), (2, "2"), (3, "3")]
    assert collect_sorted_rows(scan.quarantine, "fetch_id", "problem") == [
        (3, "malformed")
    ]


@pytest.mark.parametrize("pace", [NO_RATE_LIMIT, RateLimit(interval_ms=2, writers=2)])
def test_live_scan_follows_pagination_tokens_in_every_segment(spark, tmp_path, pace):
    last_page = page(client(2))
    store = ScriptedPageStore(
        {
            ("clients", "a", None): [
                StoreResponse(200, page(client(1), offset="next"))
            ],
            ("clients", "a", "next"): [
                StoreResponse(429, "slow"),
                StoreResponse(200, last_page[:9]),
                StoreResponse(200, last_page),
            ],
            ("clients", "b", None): [StoreResponse(200, page(client(3)))],
        }
    )
    fetches = fetch_pages(spark, store, str(tmp_path / "pages"), pace)
    scan = ingest_scan(fetches, str(tmp_path / "scan"))

    assert collect_sorted_rows(scan.records, "scan_pos", "record_key") == [
        (0, "1"),
        (1, "2"),
        (2, "3"),
    ]
    pages = audit_pages(fetches).orderBy("entity", "page_no").collect()
    assert [(page.fetches, page.status) for page in pages] == [
        (1, "continued"),
        (3, "last"),
        (1, "last"),
        (1, "last"),
    ]


def test_scan_is_incomplete_when_page_retries_are_exhausted(spark, tmp_path):
    store = ScriptedPageStore({("clients", None, None): [StoreResponse(503, "down")]})
    fetches = fetch_pages(
        spark, store, str(tmp_path / "pages"), NO_RATE_LIMIT, attempts=3
    )
    scan = ingest_scan(fetches, str(tmp_path / "scan"))
    assert scan.quarantine.count() == 3
    with pytest.raises(IncompleteScanError, match="clients page 0"):
        scan.require_complete()


def test_scan_is_incomplete_when_pagination_tokens_cycle(spark, tmp_path):
    responses = [StoreResponse(200, page(offset="again"))]
    store = ScriptedPageStore(
        {("clients", None, None): responses, ("clients", None, "again"): responses}
    )
    fetches = fetch_pages(spark, store, str(tmp_path / "pages"), NO_RATE_LIMIT)
    scan = ingest_scan(fetches, str(tmp_path / "scan"))
    assert "circle" in scan.quarantine.first().body
    with pytest.raises(IncompleteScanError, match="clients page 2"):
        scan.require_complete()
