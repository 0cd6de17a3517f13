"""Tests for shared workspace storage and versioned tables."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from hourledger.session import run_concurrently
from hourledger.sinks.keyed_table import KeyedTable
from hourledger.sinks.versions import VersionedTable
from hourledger.workspace import (
    TempTableManager,
    exists,
    materialize,
    save,
    scratch,
    get_shared_root,
)
from tests.support import make_df, collect_sorted_rows


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert all(
        f"{root}/hourledger/" in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=sc, conf={}))


def test_scratch_tables_are_deleted_on_exit_unless_retained(spark):
    def files_exist(df):
        return all(exists(spark, path) for path in df.inputFiles())

    with scratch(spark) as retain:
        with scratch(spark) as retain_for_outer:
            (inner_df,) = run_concurrently(
                spark, lambda: materialize(spark.range(3), "inner")
            )
            outer_df = retain_for_outer(inner_df, "outer")
        assert files_exist(outer_df) and not files_exist(inner_df)
        result_df = retain(outer_df, "result")
    assert result_df.count() == 3 and not files_exist(outer_df)


def test_save_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep"


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "tests")
    assert run_concurrently(spark, lambda: 1, lambda: sc.getLocalProperty("owner")) == [
        1,
        "tests",
    ]


def test_version_without_success_marker_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    committed_path = table.write(spark.range(1), table.next_number(), whole=True)
    Path(
        table.write(spark.range(1), table.next_number(), whole=True), "_SUCCESS"
    ).unlink()
    assert table.current() == [committed_path]
    assert table.current(before=1) == []


def test_versions_are_found_across_subdirectories(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    paths = [table.write(spark.range(1), n, whole=n < 100) for n in (9, 99, 100, 1000)]
    assert table.current() == paths[:0:-1]
    assert table.next_number() == 1001


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key long, value string", rows)


def test_upsert_keeps_latest_row_per_key_across_compactions(pairs, spark, tmp_path):
    initial_df = pairs((0, "first"), (9, "first"))
    table = KeyedTable(
        str(tmp_path), ["key"], initial_df, found_by=["key"], compact_every=3
    )
    for step in range(5):
        rows = [(0, f"step {step}"), (step + 1, None)]
        assert collect_sorted_rows(table.upsert(pairs(*rows), step)) == rows

    assert collect_sorted_rows(table.read()) == [
        (0, "step 4"),
        *((n, None) for n in range(1, 6)),
        (9, "first"),
    ]
    assert collect_sorted_rows(
        table.read(before=2, among=spark.range(1).toDF("key"))
    ) == [(0, "step 1")]
    versions_read = set(
        re.findall(r"/steps/\d+/(v\d+)", " ".join(table.read().inputFiles()))
    )
    assert versions_read == {"v00000002", "v00000003", "v00000004"}


def test_retried_step_replaces_previous_attempt(pairs, tmp_path):
    table = KeyedTable(str(tmp_path), ["key"], pairs())
    table.upsert(pairs((1, "lost attempt"), (2, "lost attempt")), 0)
    table.upsert(pairs((1, "retry")), 0)
    assert collect_sorted_rows(table.read()) == [(1, "retry")]


def test_long_run_deletes_own_superseded_steps_and_can_still_retry(pairs, tmp_path):
    def list_stored_steps():
        return sorted(int(path.name[1:9]) for path in tmp_path.glob("steps/*/v*"))

    previous_run_table, table = (
        KeyedTable(str(tmp_path), ["key"], pairs(), (), 3) for _ in range(2)
    )
    previous_run_table.upsert(pairs((0, "first")), 0)
    for step in range(1, 9):
        table.upsert(pairs((step, "first")), step)
    assert list_stored_steps() == [0, 5, 6, 7, 8]

    table.upsert(pairs((8, "retry")), 8)
    assert list_stored_steps() == [0, 5, 6, 7, 8]
    assert collect_sorted_rows(table.read()) == [
        *((step, "first") for step in range(8)),
        (8, "retry"),
    ]


def test_temp_table_cleanup_preserves_preexisting_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    temp_tables = TempTableManager(spark)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        temp_tables.write(spark.range(1), str(tmp_path))
    temp_tables.keep_only([])
    assert (tmp_path / "precious").read_text() == "keep"
