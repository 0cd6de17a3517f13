"""Tests for reading a store through ``spark.read``: filter pushdown and returned rows."""

import sys
from itertools import product

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from hourledger.entities import CLIENTS
from hourledger.remote.pacing import NO_RATE_LIMIT, RateLimit
from hourledger.remote.transport import StoreResponse, Transport
from hourledger.sources.live_store import LiveStore
from tests.stores import LoggingTransport, ScriptedPageStore, page
from tests.support import collect_sorted_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeViewStore(Transport):
    """Serve records 0 to 11 in two scan segments, two per page. The "Even" view omits odd IDs."""

    def stretches(self, entity):
        return ["0", "6"]

    def fetch(self, request):
        ids = range(int(request.stretch), int(request.stretch) + 6)
        ids = {None: ids, "Even": ids[::2], "None": []}[request.view]
        start = int(request.token or 0)
        end = start + 2
        records = [
            (f"rec{n}", {"client_id": n, "project_id": n}) for n in ids[start:end]
        ]
        return StoreResponse(
            200, page(*records, offset=end if end < len(ids) else None)
        )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    transport = LoggingTransport(FakeViewStore(), tmp_path_factory.mktemp("requests"))
    return (
        LiveStore(spark, transport, ["Even", "None"], RateLimit(1, writers=3)),
        transport,
    )


@pytest.fixture(scope="module")
def everything(spark, store):
    return spark.createDataFrame(store[0].records().toArrow())


def capture_requests(transport, action):
    start = len(transport.requests())
    result = action()
    return result, {
        (r["entity"], r["view"], r["stretch"]) for r in transport.requests()[start:]
    }


@pytest.mark.parametrize(
    ("condition", "entities", "views", "stretches"),
    [
        (
            "view = 'Even' AND record_key != '4'",
            ["clients", "projects"],
            ["Even"],
            "06",
        ),
        (
            "view IS NULL AND entity = 'clients' AND stretch_no = 1",
            ["clients"],
            [None],
            "6",
        ),
        (
            "view IN ('Even', 'None') AND entity = 'projects'",
            ["projects"],
            ["Even", "None"],
            "06",
        ),
        (
            "view LIKE '%v_n' AND entity = 'clients'",
            ["clients"],
            ["Even", "None"],
            "06",
        ),
        ("view = 'Unknown'", [], [], ""),
    ],
)
def test_filter_is_pushed_down_and_matches_filtered_full_scan(
    store, everything, condition, entities, views, stretches
):
    live_store, transport = store
    rows, requests = capture_requests(
        transport, lambda: collect_sorted_rows(live_store.records().filter(condition))
    )
    assert rows == collect_sorted_rows(everything.filter(condition))
    assert requests == set(product(entities, views, stretches))


def test_pushed_filter_does_not_leak_into_next_query(store, everything):
    records = store[0].records()
    assert records.filter(F.col("view") == "Even").count() == 12
    assert records.count() == everything.count() == 36


def test_snapshot_orders_view_records_before_hidden_records(store):
    snapshot = store[0].snapshot(CLIENTS, "Even")
    expected = [(str(n), n % 2 == 0) for n in [*range(0, 12, 2), *range(1, 12, 2)]]
    assert [
        row[1:]
        for row in collect_sorted_rows(snapshot, "scan_pos", "client_id", "in_view")
    ] == expected


def test_read_fails_when_page_retries_are_exhausted(spark):
    responses = {
        ("clients", None, None): [
            StoreResponse(200, page(("rec1", {}), offset="next"))
        ],
        ("clients", None, "next"): [StoreResponse(503, "down")],
    }
    with pytest.raises(
        PythonException, match="stretch 0 of the clients could not be read whole"
    ):
        LiveStore(
            spark, ScriptedPageStore(responses), pace=NO_RATE_LIMIT
        ).records().collect()
