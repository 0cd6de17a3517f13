"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourledger.sources.schemas import SCHEMAS

# Disable auto-broadcast and partition coalescing so joins and sorts run as they would at scale.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

Rows = Iterable[Mapping | Sequence]


def sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from mappings or tuples in schema order. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_or_ddl: str, rows: Rows) -> DataFrame:
    schema = SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def count_input_rows(spark: SparkSession, action: Callable[[], str | None]) -> int:
    """Count the rows read by the jobs that ``action`` runs, or by the job group it returns."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], None]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark: SparkSession, action: Callable[[], str | None]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        job_group = action() or job_group
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


@contextmanager
def database_over(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        yield conn


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with database_over(data_dir) as conn:
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def by_key(df: DataFrame, key: str) -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_matches_sql(
    result: pa.Table, sql: str, data_dir: str, ignored_columns: Sequence[str] = ()
):
    """Assert that ``result`` has the same schema and rows as the query, ignoring row order."""
    result = result.drop_columns(list(ignored_columns))
    with database_over(data_dir) as conn:
        conn.register("result", result)
        actual = conn.sql("FROM result")
        expected = conn.sql(sql)
        assert _get_column_types(actual) == _get_column_types(expected)
        actual_rows = _to_row_counter(actual)
        expected_rows = _to_row_counter(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not (extra or missing), (
        f"{extra.total()} rows too many, such as {sorted(extra, key=repr)[:3]}\n"
        f"{missing.total()} rows missing, such as {sorted(missing, key=repr)[:3]}"
    )


def _get_column_types(relation) -> list[tuple[str, str]]:
    return list(zip(relation.columns, map(str, relation.types)))


def _to_row_counter(relation) -> Counter:
    columns = relation.columns
    return Counter(
        tuple(map(_normalize_value, columns, row)) for row in relation.fetchall()
    )


def _normalize_value(column: str, value):
    if column == "payload":
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, float):
        # Spark and DuckDB may differ in the last bit when casting a decimal to a double.
        return "NaN" if math.isnan(value) else float(f"{value:.14g}")
    return value
