"""Test the tables and reports that jobs write in addition to their returned DataFrame."""

import pytest

from hourledger.audits.duplicates import merge_duplicate_records
from hourledger.audits.keys import sync_preflight
from hourledger.audits.records import link_audit
from hourledger.audits.source import source_validation
from hourledger.history.incremental import (
    entry_changes_merge,
    incremental_financials,
    apply_change_feed,
)
from hourledger.sources.tables import Tables
from tests.small_firm import TABLES
from tests.support import collect_sorted_rows, write_tables

CHANGES = [(1, 3, False, 11, 1.0, 5.0), (2, 1, True), (3, 50, False, 10, 1.0, 2.0)]


@pytest.fixture
def firm(tmp_path):
    return write_tables(tmp_path / "firm", **TABLES, entry_changes=CHANGES)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


def test_rejects_existing_output_directory(spark, firm):
    with pytest.raises(FileExistsError):
        merge_duplicate_records(spark, firm, firm)


def test_preflight_report_lists_records_with_duplicate_or_invalid_keys(
    spark, firm, out_dir
):
    sync_preflight(spark, firm, out_dir)
    assert collect_sorted_rows(
        spark.read.parquet(out_dir), "record_id", "repeated", "unusable"
    ) == [
        ("recC2a", True, False),
        ("recC2z", True, False),
        ("recC4", False, True),
    ]


def test_validation_report_preserves_all_source_columns(spark, firm, out_dir):
    source_validation(spark, firm, out_dir)
    report_df = spark.read.parquet(f"{out_dir}/time_entries")
    assert report_df.columns == [*Tables(spark, firm).entries.columns, "problems"]
    assert collect_sorted_rows(report_df, "id", "problems") == [
        (8, ["unknown_project"]),
        (9, ["no_project"]),
    ]


def test_merged_output_has_no_duplicate_keys_or_shadowed_links(spark, firm, out_dir):
    merge_duplicate_records(spark, firm, out_dir)
    assert collect_sorted_rows(
        sync_preflight(spark, out_dir), "records", "repeated_keys"
    ) == [(4, 0), (5, 0)]
    assert set(collect_sorted_rows(link_audit(spark, firm), "status")) == {
        ("ok",),
        ("shadowed",),
    }
    assert set(collect_sorted_rows(link_audit(spark, out_dir), "status")) == {("ok",)}


def test_change_feed_merge_is_idempotent(spark, firm, out_dir):
    first_merge_df = entry_changes_merge(spark, firm, out_dir)
    stored_df = spark.read.parquet(out_dir).drop("last_change_id")
    second_merge_df = apply_change_feed(
        stored_df, Tables(spark, firm).entry_changes, "entry_id"
    )
    assert collect_sorted_rows(second_merge_df) == collect_sorted_rows(first_merge_df)


def test_rewrites_only_totals_affected_by_change_feed(spark, firm, out_dir):
    incremental_financials(spark, firm, out_dir)
    corrected_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{out_dir}/corrected"
    )
    assert collect_sorted_rows(corrected_df, "project_id") == [(10,), (11,), (12,)]
