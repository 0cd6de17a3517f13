"""Tests for schema drift detection (renamed, retyped or added fields) on synthetic pages."""

import json
from datetime import datetime

from hourledger.audits.fields import store_field_drift
from tests.stores import page
from tests.support import collect_sorted_rows, write_tables


def test_reports_each_field_by_exact_name_and_json_type(spark, tmp_path, capsys):
    bodies = [
        page(
            (
                "rec0",
                {"client_id": "1", "name": "A", "Is Active?": None, "a.b": {"Name": 1}},
            ),
            (
                "rec1",
                {"client_id": 10**40, "Name ": [], "Is Active?": True, "": -0.5e-7},
            ),
        ),
        json.dumps(
            {"records": [None, {"fields": ["Name"]}, {"fields": {"client_id": "2"}}]}
        ),
        '{"records": [{"fields": {"Notes": 1, "client_id": "3", "Notes": "twice"}}]}',
        page(("rec9", {"Name": "cut off"}))[:-1],
    ]
    fetched_at = datetime(2025, 1, 1)
    fetches = [
        (n, "clients", n, None, fetched_at, 200, body) for n, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, dest_pages=fetches)
    out_dir = str(tmp_path / "out")
    drift = store_field_drift(spark, data_dir, out_dir)

    assert collect_sorted_rows(drift.filter("entity = 'clients'").drop("entity")) == [
        ("", "number", None, "unmapped", 1, 1),
        ("Is Active?", "boolean", "boolean", "ok", 1, 1),
        ("Is Active?", "null", "boolean", "ok", 1, 0),
        ("Name", "absent", "string", "missing", 0, None),
        ("Name ", "array", None, "unmapped", 1, 1),
        ("Notes", "string", None, "unmapped", 1, 5),
        ("a.b", "object", None, "unmapped", 1, 0),
        ("client_id", "number", "string", "retyped", 1, 1),
        ("client_id", "string", "string", "ok", 3, 0),
        ("name", "string", None, "unmapped", 1, 0),
    ]
    assert (
        collect_sorted_rows(drift.filter("entity = 'projects'"), "status")
        == [("missing",)] * 7
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/quarantine"), "fetch_id"
    ) == [(3,)]
    drift.explain()
    plan = capsys.readouterr().out
    assert "variant_explode" in plan and "Python" not in plan and "Arrow" not in plan
