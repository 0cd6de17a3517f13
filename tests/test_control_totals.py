"""Test control totals collected during writes against hand-computed values."""

import sys

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.errors import PythonException

from hourledger.entities import PROJECTS
from hourledger.plans.extract import extract
from hourledger.plans.run import sync
from hourledger.plans.table_sync import sync_with_control_totals
from hourledger.sinks.control_totals import AuditedTables
from hourledger.sinks.record_tables import RecordTables
from hourledger.sources.tables import Tables
from tests.small_firm import DESTINATION, TABLES
from tests.support import collect_sorted_rows, count_input_rows, write_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPECTED = [
    ("clients", "create", 3, 0, 0, None, None),
    ("clients", "keep", 4, 0, 0, None, None),
    ("clients", "update", 2, 0, 0, None, None),
    ("projects", "create", 2, 1, 1, 14.92, 0.0),
    ("projects", "keep", 1, 0, 0, 1.0, 1.0),
    ("projects", "update", 3, 1, 1, 160.01, 260.0),
]


class FlakyTables(AuditedTables):
    """Fails each task of the first projects write ``failures`` times, after it yields its rows."""

    failures = 0

    def store(self, records, entity):
        failures = self.failures

        def fail_after_last_batch(batches):
            yield from batches
            if TaskContext.get().attemptNumber() < failures:
                raise RuntimeError("the executor is gone")

        if entity is PROJECTS:
            self.failures, records = 0, records.mapInArrow(
                fail_after_last_batch, records.schema
            )
        super().store(records, entity)


@pytest.fixture
def firm(spark, tmp_path):
    return Tables(spark, write_tables(tmp_path / "firm", **TABLES))


@pytest.mark.parametrize("failures", [1, 99], ids=["task retried", "write retried"])
def test_retries_do_not_double_count(spark, tmp_path, firm, failures):
    destination = FlakyTables(spark, str(tmp_path / "tables"), firm)
    destination.failures = failures
    sync_with_control_totals(firm, destination, str(tmp_path / "report"))
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "report/control_totals")))
        == EXPECTED
    )
    assert destination.read(PROJECTS).count() == 6


def test_permanently_failed_write_records_no_totals(spark, tmp_path, firm):
    destination = FlakyTables(spark, str(tmp_path / "tables"), firm, attempts=1)
    destination.failures = 99
    with pytest.raises(PythonException):
        sync_with_control_totals(firm, destination, str(tmp_path / "report"))
    assert collect_sorted_rows(destination.control_totals()) == EXPECTED[:3]


def test_control_totals_require_no_extra_scan(spark, tmp_path, firm):
    audited_tables = AuditedTables(spark, str(tmp_path / "counted"), firm)

    def run_sync(destination):
        sync(spark, extract(firm), destination)

    baseline_count = count_input_rows(
        spark, lambda: run_sync(RecordTables(spark, str(tmp_path / "plain"), firm))
    )
    assert count_input_rows(spark, lambda: run_sync(audited_tables)) == baseline_count
    totals_df = audited_tables.control_totals()
    assert collect_sorted_rows(totals_df) == EXPECTED and not totals_df.inputFiles()


def test_control_totals_include_unchanged_tables(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path / "firm", **DESTINATION))
    destination = AuditedTables(spark, str(tmp_path / "tables"), tables)
    totals_df = sync_with_control_totals(tables, destination, str(tmp_path / "report"))
    assert collect_sorted_rows(totals_df.filter("records > 0")) == [
        ("clients", "keep", 6, 0, 0, None, None),
        ("projects", "keep", 4, 0, 0, 167.0, 207.0),
    ]
    assert totals_df.count() == 6
