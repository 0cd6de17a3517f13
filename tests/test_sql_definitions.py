"""Tests that each job matches its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourledger.catalog import all_jobs
from hourledger.definitions import has_sql_definition, sql_definition
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    sample_dir,
    session_with_settings,
    write_tables,
)

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql_definition(name)]
STORE_GENERATED_COLUMNS = {"write_results": ["new_record_id", "error_text"]}
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, tmp_path_factory):
    """Yield the input directory and a future for each selected job, keyed by job name."""
    if request.param == "sample":
        data_dir = sample_dir("sf0.001")
    elif request.param == "empty":
        data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    else:
        data_dir = write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        )
        conf_overrides = {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
        }
        spark = session_with_settings(spark, LARGE_DATA_SETTINGS | conf_overrides)

    def run_job(job):
        return job(spark, data_dir).toArrow()

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield data_dir, {
        name: pool.submit(run_job, JOBS[name]) for name in JOBS if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(runs, name):
    data_dir, futures = runs
    generated_columns = STORE_GENERATED_COLUMNS.get(name, [])
    assert_matches_sql(
        futures[name].result(), sql_definition(name), data_dir, generated_columns
    )
