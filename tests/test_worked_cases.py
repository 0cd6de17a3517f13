"""Test report, audit and history jobs on synthetic data against manually calculated results."""

from datetime import date, datetime
from itertools import count

import pytest

from hourledger.catalog import all_jobs
from tests.small_firm import SOURCE, TABLES
from tests.stores import page
from tests.support import collect_sorted_rows, write_tables

NAN = float("nan")
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    data_dirs = (tmp_path / str(index) for index in count())
    return lambda job_name, **tables: collect_sorted_rows(
        all_jobs()[job_name](spark, write_tables(next(data_dirs), **tables))
    )


def entries(*rows):
    """Build time entries with sequential IDs from (project_id, hours, cost_rate, billable_rate) tuples.

    Each tuple may end with a dict of extra columns.
    """
    columns = "project_id", "hours", "cost_rate", "billable_rate"
    return [
        {"id": entry_id, **dict(zip(columns, row)), **(row[4] if row[4:] else {})}
        for entry_id, row in enumerate(rows, 1)
    ]


def spent_on(spent_date, **extra_columns):
    return {"spent_date": spent_date, **extra_columns}


def at(day):
    return datetime(2025, 1, day)


def test_client_financials_sum_rounded_project_totals_and_rank_ties_equally(run):
    projects = [
        (10, "", True, 1),
        (11, "", None, 1),
        (20, "", False, 2),
        (30, "", True, 3),
    ]
    time_entries = entries(
        (10, 0.5, 0.01, 10.0),
        (11, 0.5, 0.01, None),
        (20, 1.0, NAN, 5.0),
        (30, 1.0, 2.0, -1.0),
    )
    source_tables = {
        "src_clients": [(1, "A"), (2, "B"), (3, "C"), (4, None)],
        "src_projects": projects,
    }
    assert run("client_financials", **source_tables, time_entries=time_entries) == [
        (1, "A", 2, 1, 0.02, 5.0, 4.98, 1),
        (2, "B", 1, 0, None, 5.0, 5.0, 1),
        (3, "C", 1, 1, 2.0, -1.0, -3.0, 3),
        (4, None, 0, 0, None, None, None, None),
    ]


def test_top_projects_break_ties_by_id_and_report_share_of_client_billing(run):
    billing = {
        10: 1.0,
        11: 4.0,
        12: 4.0,
        13: -1.0,
        14: None,
        20: 2.0,
        21: -2.0,
        90: 9.0,
    }
    assert run(
        "top_projects_per_client",
        src_clients=[(1,), (2,)],
        src_projects=[
            (project_id, f"P{project_id}", True, project_id // 10)
            for project_id in billing
        ],
        time_entries=entries(
            *((project_id, 1.0, None, rate) for project_id, rate in billing.items())
        ),
    ) == [
        (1, 1, 11, "P11", 4.0, 0.5),
        (1, 2, 12, "P12", 4.0, 0.5),
        (1, 3, 10, "P10", 1.0, 0.125),
        (2, 1, 20, "P20", 2.0, None),
        (2, 2, 21, "P21", -2.0, None),
    ]


def test_rollup_aggregates_raw_entries_at_every_grain(run):
    time_entries = entries(
        (10, 0.5, 0.01, None, spent_on(JAN)),
        (10, 0.5, 0.01, None, spent_on(None)),
        (11, 1.0, None, 3.0, spent_on(FEB)),
        (13, 9.0, 9.0, 9.0, spent_on(JAN)),
    )
    assert run("financials_rollup", **SOURCE | {"time_entries": time_entries}) == [
        ("all", None, None, 3, 2, 2.0, 0.01, 3.0),
        ("client", 1, None, 2, 1, 1.0, 0.01, None),
        ("client", 2, None, 1, 1, 1.0, None, 3.0),
        ("client_year", 1, None, 1, 1, 0.5, 0.01, None),
        ("client_year", 1, 2024, 1, 1, 0.5, 0.01, None),
        ("client_year", 2, 2024, 1, 1, 1.0, None, 3.0),
        ("year", None, None, 1, 1, 0.5, 0.01, None),
        ("year", None, 2024, 2, 2, 1.5, 0.01, 3.0),
    ]


def test_running_totals_start_with_null_month_and_end_at_synced_totals(run):
    time_entries = entries(
        (10, 0.5, 0.01, None, spent_on(None)),
        (10, 0.5, 0.01, 4.0, spent_on(date(2024, 1, 31))),
        (10, 1.0, 2.0, None, spent_on(MAR)),
        (13, 1.0, 1.0, 1.0, spent_on(JAN)),
    )
    assert run(
        "monthly_project_financials", **SOURCE | {"time_entries": time_entries}
    ) == [
        (10, None, 1, 0.01, None, 0.01, None),
        (10, JAN, 1, 0.01, 2.0, 0.01, 2.0),
        (10, MAR, 1, 2.0, None, 2.01, 2.0),
    ]
    assert run("project_financials", **SOURCE | {"time_entries": time_entries})[0][
        6:8
    ] == (2.01, 2.0)


def test_budget_overrun_uses_end_of_day_totals_and_is_never_reset(run):
    budgets = {1: 4.0, 2: 0.3, 3: 8.0, 4: 0.0, 5: None, 6: NAN}
    rows = [
        (1, 9.0, JAN),
        (1, -6.0, JAN),
        (1, 2.0, FEB),
        (1, -3.0, MAR),
        (1, 50.0, None),
    ]
    rows += [(2, 0.1, JAN), (2, 0.2, JAN), (2, NAN, FEB), (4, 1.0, JAN)]
    assert run(
        "budget_burn",
        src_projects=[
            {"id": project_id, "budget_hours": hours}
            for project_id, hours in budgets.items()
        ],
        time_entries=entries(
            *(
                (project, hours, None, None, spent_on(day))
                for project, hours, day in rows
            )
        ),
    ) == [(1, 4.0, 2.0, 0.5, FEB), (2, 0.3, 0.3, 1.0, None), (3, 8.0, 0.0, 0.0, None)]


def test_hours_are_unpriced_only_when_rate_is_missing(run):
    billable = {"billable": True}
    time_entries = entries(
        (1, 1.005, NAN, None, billable),
        (1, -2.0, None, 5.0, billable),
        (1, 4.0, 0.0, None),
        (1, None, None, None, billable),
        (2, 1.0, 0.0, 0.0, billable),
        (3, 2.0, None, None, {"billable": False}),
        (None, 1.0, None, None),
    )
    assert run("unpriced_hours", time_entries=time_entries) == [
        (1, 3, 2, 1, 3.01, -1.0, 1.01),
        (3, 1, 1, 0, 2.0, 2.0, 0.0),
    ]


def test_lateness_is_measured_in_calendar_months_and_clamped_at_zero(run):
    def make_entry_dates(spent_date, created_year, created_month):
        return spent_on(spent_date, created_at=datetime(created_year, created_month, 1))

    time_entries = entries(
        (1, 0.5, 0.01, None, make_entry_dates(JAN, 2023, 12)),
        (None, 0.5, 0.01, 2.0, make_entry_dates(date(2024, 1, 31), 2024, 2)),
        (1, 1.0, 3.0, None, make_entry_dates(JAN, 2025, 1)),
        (1, 1.0, 9.0, 9.0, make_entry_dates(None, 2024, 1)),
        (1, 1.0, 9.0, 9.0, spent_on(JAN)),
    )
    assert run("late_entry_restatements", time_entries=time_entries) == [
        (JAN, 0, 1, 0.01, None, 0.01, None),
        (JAN, 1, 1, 0.01, 1.0, 0.01, 1.0),
        (JAN, 12, 1, 3.0, None, 3.01, 1.0),
    ]


def test_backfill_uses_latest_user_rate_as_of_spent_date(run):
    rows = [
        (1, FEB, None, 2.0),
        (1, FEB, 10.0, 1.0),
        (1, FEB, 20.0, 1.0),
        (1, JAN, None, 1.0),
    ]
    rows += [(1, MAR, NAN, None), (1, None, None, 1.0), (1, None, 99.0, 1.0)]
    rows += [(None, JAN, 99.0, 1.0), (None, FEB, None, 1.0), (2, MAR, None, 1.0)]
    time_entries = entries(
        *(
            (7, hours, rate, None, spent_on(day, user_id=user_id))
            for user_id, day, rate, hours in rows
        )
    )
    assert run("cost_rate_backfill", time_entries=time_entries) == [
        (1, 7, 3, 20.0, 40.0),
        (4, 7, None, None, None),
        (5, 7, 3, 20.0, None),
        (6, 7, None, None, None),
        (9, 7, None, None, None),
        (10, 7, None, None, None),
    ]


def test_clusters_records_transitively_by_normalized_key_and_name(run):
    records = [
        ("a", 5, True, "7", "Acme  Works"),
        ("b", 9, False, " 007.0", "Other"),
        ("c", 1, True, "8", " ACME works "),
        ("d", 2, True, "TBD", "other"),
        ("e", 3, True, "TBD", " "),
        ("f", 4, True, "000", ""),
        ("g", 6, True, "0", None),
    ]
    assert run("client_record_clusters", dest_clients=records) == [
        *((record_id, "b", 4, 2) for record_id in "abcd"),
        *((record_id, record_id, 1, 0) for record_id in "efg"),
    ]


def test_create_is_avoidable_when_record_is_hidden_or_key_is_mistyped(run):
    key_cases = [
        (" 012.0 ", False),
        ("12", False),
        ("013", True),
        ("010", True),
        ("10", True),
    ]
    key_cases += [("14.00", True), (None, True)]
    records = [
        (f"rec{n}", n, in_view, key) for n, (key, in_view) in enumerate(key_cases)
    ]
    assert run("avoidable_creates", **TABLES | {"dest_projects": records}) == [
        ("clients", 4, "recC4", "04", True, "mistyped"),
        ("clients", 5, "recC5", "5", False, "hidden"),
        ("projects", 12, "rec0", " 012.0 ", False, "mistyped"),
        ("projects", 12, "rec1", "12", False, "hidden"),
    ]


def test_reconciliation_uses_stored_totals_of_matched_records_only(run):
    ignored_records = [
        {
            "record_id": record_id,
            "scan_pos": scan_pos,
            "in_view": scan_pos < 0,
            "project_id": "10",
        }
        | {"total_cost": 9.0}
        for record_id, scan_pos in (("shadowed", -1), ("hidden", 99))
    ]
    records = TABLES["dest_projects"] + ignored_records
    assert run("totals_reconciliation", **TABLES | {"dest_projects": records}) == [
        (1, 2, 1, 0, 159.87, 200.0, 160.0, 200.0),
        (2, 1, 0, 1, None, None, 5.0, 5.0),
        (3, 2, 1, 1, 15.06, 60.0, 1.0, 1.0),
    ]


def test_drift_compares_visible_records_with_last_fetched_versions(run):
    record_ids = "same", "edit", "gone", "hid"
    clients = [
        (record_id, n, record_id != "hid", str(n), "A")
        for n, record_id in enumerate(record_ids)
    ]
    clients_page = page(
        ("same", {"client_id": "0", "Name": "B"}),
        ("edit", {"client_id": "01", "Name": "a", "Is Active?": False}),
        ("hid", {"client_id": 3}),
        ("same", {"client_id": 0, "Name": "A"}),
        (None, {"client_id": "2"}),
    )
    projects_page = page(
        ("same", {"project_id": "5", "total_cost": 0, "Client Name": ["x"]})
    )
    bodies = {"clients": clients_page, "projects": projects_page}
    fetches = [
        (n, entity, 0, None, at(1), 200, bodies[entity])
        for n, entity in enumerate(bodies)
    ]
    snapshot = {"dest_clients": clients, "dest_projects": [("same", 0, True, "5")]}
    assert run("destination_drift", **snapshot, dest_pages=fetches) == [
        ("clients", "edit", "edited", "is_active,name,record_key", "1", "01"),
        ("clients", "gone", "vanished", None, "2", None),
        ("clients", "hid", "appeared", None, None, "3"),
        ("projects", "same", "edited", "client_record_id,total_cost", "5", "5"),
    ]


def test_each_entry_has_exactly_one_sync_outcome(run):
    time_entries = [*SOURCE["time_entries"], (10, 16, None)]
    projects = [*SOURCE["src_projects"], (16, "Loose")]
    outcomes = run(
        "dropped_entries",
        **SOURCE | {"src_projects": projects, "time_entries": time_entries},
    )
    assert outcomes == [
        ("no_client", 1, 1, None, None, None),
        ("no_project", 1, 0, 1.0, 10.0, 20.0),
        ("synced", 6, 4, 4.75, 174.93, 260.0),
        ("unknown_client", 1, 1, 1.0, 10.0, 20.0),
        ("unknown_project", 1, 1, 1.0, 10.0, 20.0),
    ]
    assert sum(outcome[1] for outcome in outcomes) == len(time_entries)


def test_duplicate_detection_requires_equal_notes_and_treats_non_finite_values_as_null(
    run,
):
    time_entries = entries(
        (1, 0.5, 0.01, None, spent_on(JAN, notes="x ")),
        (1, 0.5, 0.01, None, spent_on(JAN, notes="x")),
        (1, 0.5, 0.01, NAN, spent_on(JAN, notes="x", billable=True)),
        (1, 0.5, 0.01, None, spent_on(JAN, notes="x")),
        *((None, None, None, None, {"notes": notes}) for notes in ("", None, None)),
    )
    assert run("repeated_entries", time_entries=time_entries) == [
        (2, 1, JAN, 2, 0.01, None),
        (6, None, None, 1, None, None),
    ]


def test_replay_plans_keys_whose_last_write_failed(run):
    def make_write_call(call_id, day, status, *keys, entity="clients"):
        return call_id, 1, entity, "update", 0, at(day), 5, status, None, list(keys)

    write_calls = [
        make_write_call(9, 1, 503, "2"),
        make_write_call(1, 2, 200, "2"),
        *[make_write_call(2, 3, 429, "1", "2", "2", None)] * 2,
        make_write_call(3, 3, 200, "1"),
        make_write_call(4, 4, None, "2", "5", "04"),
        make_write_call(5, 4, 422, "13", entity="projects"),
    ]
    assert run("failed_write_replay", **TABLES, write_calls=write_calls) == [
        ("clients", "04", 4, None, 1, None, "drop", None),
        ("clients", "2", 4, None, 2, at(2), "update", "recC2a"),
        ("clients", "5", 4, None, 1, None, "create", None),
        ("projects", "13", 5, 422, 1, None, "drop", None),
    ]


def test_incremental_sync_plans_only_projects_with_changed_synced_values(run):
    project_changes = [
        (2, 11, True),
        (1, 11, False, "Older", True, 2),
        (3, 13, False, "Found", True, 2),
        (4, 14, False, "Credit", True, 1, at(1)),
    ]
    # Project 15's cost changes from 0.01 to 0.011, so it is unchanged after rounding to cents.
    entry_changes = [(1, 2, False, 12, 1.0, 1.0), (2, 6, False, 15, 0.5, 0.012, 60.0)]
    change_feeds = {"project_changes": project_changes, "entry_changes": entry_changes}
    assert run("incremental_project_sync", **TABLES, **change_feeds) == [
        (10, "changed", "update", "recP10", "Site", True, 1, "recC1", 100.0, 200.0),
        (11, "removed", "none", "recP11", None, None, None, None, None, None),
        (12, "changed", "create", None, "Audit", True, 3, None, 16.05, None),
        (13, "added", "create", None, "Found", True, 2, "recC2a", 10.0, 20.0),
    ]


def test_project_history_adds_version_only_when_values_change(run):
    def make_change(change_id, project_id, name, is_deleted=False):
        return (
            change_id,
            project_id,
            is_deleted,
            name,
            None,
            None,
            None,
            at(change_id),
            at(20),
        )

    changes = [
        make_change(5, 1, "a"),
        make_change(2, 1, "A"),
        make_change(3, 1, "a"),
        make_change(3, 1, "a"),
    ]
    changes += [
        make_change(4, 1, None, True),
        make_change(6, 2, None, True),
        make_change(7, 2, None, True),
    ]
    assert run("project_history", src_projects=[(1, "A")], project_changes=changes) == [
        (1, 1, False, "A", None, None, None, at(3), False),
        (1, 2, False, "a", None, None, at(3), at(4), False),
        (1, 3, True, None, None, None, at(4), at(5), False),
        (1, 4, False, "a", None, None, at(5), None, True),
        (2, 1, True, None, None, None, at(6), None, True),
    ]


def test_historical_totals_apply_changes_by_load_date(run):
    def make_change(change_id, load_day, **values):
        timestamps = {"changed_at": at(1), "loaded_at": at(load_day)}
        return (
            {"change_id": change_id, "entry_id": 1, "is_deleted": not values}
            | timestamps
            | values
        )

    reassignment = make_change(5, 2, project_id=2, hours=1.0, cost_rate=3.0)
    changes = [reassignment, reassignment, make_change(4, 3, project_id=1, hours=9.0)]
    changes += [
        make_change(6, 4, project_id=2, hours=3.0, cost_rate=1.0),
        make_change(7, 5),
    ]
    time_entries = entries((1, 1.0, 2.0, 4.0), (1, 1.0, 1.0, None))
    assert run(
        "financials_as_loaded", time_entries=time_entries, entry_changes=changes
    ) == [
        (1, at(2).date(), 1, 1.0, None),
        (2, at(2).date(), 1, 3.0, None),
        (2, at(5).date(), 0, None, None),
    ]
