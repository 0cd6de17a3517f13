"""Tests that snapshot repair reloads only changed ranges and matches a full copy of the source."""

import pytest
from pyspark.sql import functions as F

from hourledger.errors import SourceChangedError
from hourledger.sources.repair import repair_snapshot
from hourledger.sources.schemas import SYNCED_COLUMNS
from hourledger.sources.tables import SOURCE_SNAPSHOT, Tables
from tests.support import collect_sorted_rows, write_tables

ENTRIES = [(number, number % 7, 1.0, 2.0, None) for number in range(-500, 70_000)]


@pytest.fixture
def landed(spark, tmp_path):
    return lambda name, **tables: Tables(spark, write_tables(tmp_path / name, **tables))


def contents(tables):
    return {
        name: collect_sorted_rows(tables.read(name), *columns)
        for name, columns in SYNCED_COLUMNS.items()
    }


def test_repair_reloads_only_changed_range_and_is_idempotent(spark, tmp_path, landed):
    snapshot = landed("old", time_entries=ENTRIES)
    updated_hours = F.when(F.col("id") == -1, 1.5).otherwise(F.col("hours"))
    entries_df = snapshot.entries.withColumn("hours", updated_hours).select(
        *SYNCED_COLUMNS["time_entries"]
    )

    def read_source(table):
        return entries_df if table == "time_entries" else snapshot.read(table)

    first = repair_snapshot(
        snapshot, read_source, str(tmp_path / "first"), range_width=10
    )
    assert collect_sorted_rows(first.ranges) == [("time_entries", -1)]
    assert collect_sorted_rows(first.report) == [
        ("src_clients", 0, 0, 0),
        ("src_projects", 0, 0, 0),
        ("time_entries", 7050, 1, 10),
    ]
    patch_df = Tables(spark, str(tmp_path / "first/repair/attempt-1")).entries
    assert collect_sorted_rows(patch_df, "id") == list(zip(range(-10, 0)))
    assert first.snapshot.entries.toArrow().sort_by(
        "id"
    ) == entries_df.toArrow().sort_by("id")

    second = repair_snapshot(
        first.snapshot, read_source, str(tmp_path / "second"), range_width=10
    )
    assert collect_sorted_rows(second.report)[-1] == ("time_entries", 7050, 0, 0)
    assert second.snapshot.entries.count() == len(ENTRIES)


def test_repair_compares_values_exactly_and_handles_added_and_removed_ranges(
    tmp_path, landed
):
    min_long = -(2**63)
    max_long = 2**63 - 1
    nan = float("nan")
    snapshot = landed(
        "old",
        src_clients=[
            (min_long, "a"),
            (0, ""),
            (3, "same"),
            (6, "x"),
            (7, "y"),
            (9, "gone"),
        ],
        time_entries=[(0, 1, 2.0, None), (3, 1, nan), (6, 1, 0.1), (9, 1, -0.0)],
    )
    source = landed(
        "new",
        src_clients=[
            (min_long, "A"),
            (0, None),
            (3, "same"),
            (6, "y"),
            (7, "x"),
            (max_long, "new"),
        ],
        time_entries=[
            (0, 1, None, 2.0),
            (3, 1, None),
            (6, 1, 0.1 + 2**-56),
            (9, 1, 0.0),
        ],
    )
    repair = repair_snapshot(
        snapshot, source.read, str(tmp_path / "repaired"), range_width=3
    )

    assert contents(repair.snapshot) == contents(source)
    assert collect_sorted_rows(repair.ranges) == [
        *(
            ("src_clients", range_id)
            for range_id in (min_long // 3, 0, 2, 3, max_long // 3)
        ),
        *(("time_entries", range_id) for range_id in (0, 2)),
    ]
    assert collect_sorted_rows(repair.report)[0] == ("src_clients", 6, 5, 5)


@pytest.mark.parametrize("attempts", [1, 2])
def test_source_change_during_repair_retries_or_raises(tmp_path, landed, attempts):
    states = [landed(f"state-{n}", src_clients=[(100 * n, "moved")]) for n in range(3)]
    initial_reads = iter([states[1]] * 3)

    def read_source(table):
        return next(initial_reads, states[2]).read(table)

    def run_repair():
        return repair_snapshot(
            states[0], read_source, str(tmp_path / "repaired"), 8, attempts
        )

    if attempts == 1:
        with pytest.raises(SourceChangedError):
            run_repair()
        assert not (tmp_path / "repaired" / SOURCE_SNAPSHOT).exists()
    else:
        assert contents(run_repair().snapshot) == contents(states[2])
