"""Test individual sync steps on the small_firm dataset against manually calculated results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourledger.catalog import all_jobs
from tests.small_firm import TABLES
from tests.support import collect_sorted_rows, write_tables

C, P = "clients", "projects"

# Maps each job name to the columns to compare and the full list of expected rows.
EXPECTED = {
    "entries_projects_full_join": (
        "entry_id project_id",
        [(None, 11), (1, 10), (2, 10), (3, 12), (4, 13), (5, 14), (6, 15), (7, 15)]
        + [(8, None), (9, None)],
    ),
    "last_record_per_key": (
        "*",
        [(C, "04", "recC4", 3, 1), (C, "1", "recC1", 0, 1), (C, "2", "recC2a", 2, 2)]
        + [
            (C, "9", "recC9", 5, 1),
            (P, "10", "recP10", 0, 1),
            (P, "11", "recP11", 1, 1),
        ]
        + [(P, "15", "recP15", 2, 1), (P, "88", "recP88", 3, 1)],
    ),
    "sync_summary": (
        "*",
        [(C, 5, 5, 0, 2, 3, 1, 1, 0, 400), (P, 5, 4, 0, 3, 2, 1, 1, 2, 400)],
    ),
    "write_batches": (
        "*",
        [(C, "create", 0, 3, "3,5,4"), (C, "update", 0, 2, "1,2")]
        + [(P, "create", 0, 2, "14,12"), (P, "update", 0, 3, "11,10,15")],
    ),
    "paced_write": (
        "*",
        [(0, C, "update", 0, 2, 0, 2), (1, C, "create", 0, 3, 200, 5)]
        + [(2, P, "update", 0, 3, 400, 8), (3, P, "create", 0, 2, 600, 10)],
    ),
    "write_results": (
        "entity record_key status target_record_id",
        [(C, "1", "written", "recC1"), (C, "2", "written", "recC2a")]
        + [(C, key, "written", None) for key in "345"]
        + [
            (P, "10", "failed", "recP10"),
            (P, "11", "failed", "recP11"),
            (P, "12", "failed", None),
        ]
        + [(P, "14", "failed", None), (P, "15", "failed", "recP15")],
    ),
    "clients_by_name": ("position client_id", [(1, 1), (2, 2), (3, 3), (4, 5), (5, 4)]),
    "projects_newest_first": (
        "position project_id",
        [(1, 14), (2, 11), (3, 12), (4, 10), (5, 15)],
    ),
    "matched_rows": ("entity source_id", [(C, 1), (C, 2), (P, 10), (P, 11), (P, 15)]),
    "missing_rows": ("entity source_id", [(C, 3), (C, 4), (C, 5), (P, 12), (P, 14)]),
    "link_lookup": (
        "*",
        [
            (10, 1, "recC1"),
            (11, 2, "recC2a"),
            (12, 3, None),
            (14, 1, "recC1"),
            (15, 3, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("firm"), **TABLES)
    jobs = all_jobs()
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(jobs[name], spark, data_dir) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_sync_step_returns_expected_rows(results, name):
    columns, expected_rows = EXPECTED[name]
    assert (
        collect_sorted_rows(results[name].result(), *columns.split()) == expected_rows
    )
