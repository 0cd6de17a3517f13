"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from hourledger.audits.scans import destination_drift
from hourledger.entities import PROJECTS
from hourledger.operators.balances import change_versions, get_latest_versions
from hourledger.operators.financials import roll_up
from hourledger.plans.extract import source_rows
from hourledger.reports.clients import top_projects_per_client
from hourledger.sources.tables import Tables
from tests.support import sample_dir


@pytest.fixture
def tables(large_spark):
    return Tables(large_spark, sample_dir("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_roll_up_scans_entries_once_with_column_pruning_and_partial_aggregation(
    tables, plan_of
):
    plan = plan_of(roll_up(tables.clients, tables.projects, tables.entries))
    assert plan.count("time_entries.parquet") == 1
    assert (
        "struct<project_id:bigint,hours:double,cost_rate:double,billable_rate:double>"
        in plan
    )
    assert re.search(
        r"Exchange \(\d+\)\W+HashAggregate \(\d+\)\W+Filter \(\d+\)\W+Scan", plan
    )
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_client_skew_detection_does_not_scan_entries(tables, plan_of):
    assert "time_entries" not in plan_of(
        source_rows(tables, PROJECTS).select("client_id")
    )


def test_top_projects_applies_window_limit_before_shuffle(tables, plan_of):
    plan = plan_of(top_projects_per_client(tables.spark, tables.folder))
    assert "row_number(), 3, Partial" in plan


def test_get_latest_versions_uses_hash_aggregate_without_sort(tables, plan_of):
    plan = plan_of(get_latest_versions(change_versions(tables.entry_changes)))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_json_is_parsed_once_per_page_and_once_per_record(tables, plan_of):
    plan = plan_of(destination_drift(tables.spark, tables.folder))
    fallback_parses = re.findall(
        r"CASE WHEN RLIKE\(body.*? THEN zip_with\(.*?from_json\(", plan
    )
    assert len(fallback_parses) == 1
    assert plan.count("from_json(") - len(fallback_parses) == 1 + 2
