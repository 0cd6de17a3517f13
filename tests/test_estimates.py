"""Check that each approximate result is within its error bound of the exact result."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from hourledger.entities import CLIENTS
from hourledger.estimates.entries import (
    QUANTILES,
    approx_amount_quantiles,
    approx_heavy_projects,
    approx_people_per_client,
    estimate_distinct_people,
    draw_sample,
    people_sketches,
    sampled_financials,
)
from hourledger.estimates.keys import (
    approx_key_filter,
    approx_sync_forecast,
    forecast_matches,
)
from hourledger.sources.tables import Tables
from tests.awkward import generate_edge_case_tables
from tests.support import by_key, collect_sorted_rows, run_sql, sample_dir, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


def values(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir)]


def load_key_sets(entity, key_col, data_dir):
    source_rows = values(f"SELECT id::VARCHAR FROM src_{entity}", data_dir)
    store_rows = values(f"SELECT {key_col} FROM dest_{entity} WHERE in_view", data_dir)
    return {key for (key,) in source_rows}, {key for (key,) in store_rows} - {None}


def test_sync_forecast_is_exact_below_sketch_capacity(spark, data_dir):
    forecast = by_key(approx_sync_forecast(spark, data_dir), "entity")
    for entity, key_col in [("clients", "client_id"), ("projects", "project_id")]:
        source, store = load_key_sets(entity, key_col, data_dir)
        key_sets = [source, store, source & store, source - store, store - source]
        assert forecast[entity][1:] == tuple(map(len, key_sets))


def test_sync_forecast_is_within_tolerance_at_high_cardinality(spark):
    records = spark.range(200_000, 600_000).select(
        F.col("id").cast("string").alias("client_id"), F.lit(True).alias("in_view")
    )
    forecast = forecast_matches(spark.range(300_000), records, CLIENTS).first()
    assert tuple(forecast) == pytest.approx(
        (300_000, 400_000, 100_000, 200_000, 300_000), rel=0.05
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    source, store = load_key_sets("projects", "project_id", data_dir)
    results = by_key(approx_key_filter(spark, data_dir), "project_id")
    positives = {
        str(project_id) for project_id, row in results.items() if row.maybe_present
    }
    assert len(results) == len(source) and positives >= source & store
    assert len(positives - store) <= 3 + 0.02 * len(source - store)


def test_estimates_distinct_people_per_client_and_period(spark, data_dir):
    exact = values(
        """SELECT client_id, coalesce(year(spent_date)::VARCHAR, 'all'), count(*),
                  count(DISTINCT user_id)
           FROM time_entries JOIN src_projects p ON p.id = project_id
           WHERE client_id IN (SELECT id FROM src_clients)
             AND user_id IS NOT NULL AND spent_date IS NOT NULL
           GROUP BY client_id, ROLLUP (year(spent_date))""",
        data_dir,
    )
    estimated = collect_sorted_rows(approx_people_per_client(spark, data_dir))
    for actual, expected in zip(estimated, sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=1)


def test_yearly_people_sketches_merge_for_large_client(spark):
    entries = spark.range(150_000).select(
        (F.col("id") % 7).alias("project_id"),
        (F.col("id") % 100_000).alias("user_id"),
        F.expr("make_date(2022 + id div 75000, 1, 1)").alias("spent_date"),
    )
    owners = spark.range(7).select(
        F.col("id").alias("project_id"), F.lit(1).alias("client_id")
    )
    counts = dict(
        collect_sorted_rows(
            estimate_distinct_people(people_sketches(entries, owners)),
            "period",
            "people",
        )
    )
    assert counts == pytest.approx(
        {"2022": 75_000, "2023": 75_000, "all": 100_000}, rel=0.05
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = values(
        """SELECT task, measure, list(value ORDER BY value)
           FROM (SELECT task, hours, hours * cost_rate AS cost, hours * billable_rate AS billing
                 FROM time_entries) UNPIVOT (value FOR measure IN (hours, cost, billing))
           WHERE isfinite(value)
           GROUP BY ALL""",
        data_dir,
    )
    estimated = {
        row[:2]: row for row in approx_amount_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for task, measure, ordered in exact:
        row, count = estimated[task, measure], len(ordered)
        assert (row.value_count, row.min_value, row.max_value) == (
            count,
            ordered[0],
            ordered[-1],
        )
        for name, quantile in QUANTILES.items():
            assert bisect_left(ordered, row[name]) <= (quantile + 0.005) * count + 1
            assert bisect_right(ordered, row[name]) >= (quantile - 0.005) * count - 1


def test_heavy_hitters_include_frequent_projects_and_exclude_rare_ones(spark, data_dir):
    sql = "SELECT project_id, count(*) FROM time_entries WHERE project_id IS NOT NULL GROUP BY 1"
    counts = dict(values(sql, data_dir))
    total = sum(counts.values())
    reported = by_key(approx_heavy_projects(spark, data_dir), "project_id")

    assert reported.keys() >= {
        project for project, n in counts.items() if n > 0.002 * total
    }
    for project, row in reported.items():
        assert row.total_entries == total and counts[project] >= 0.001 * total
        assert abs(row.estimated_entries - counts[project]) <= 0.001 * total


def test_sampled_yearly_cost_is_within_error_bound(spark, data_dir):
    exact = values(
        """SELECT year(spent_date), count(*), sum(cost), sum(cost * cost)
           FROM (SELECT *, if(isfinite(hours * cost_rate), hours * cost_rate, 0) AS cost
                 FROM time_entries WHERE spent_date IS NOT NULL)
           GROUP BY 1""",
        data_dir,
    )
    estimated = by_key(sampled_financials(spark, data_dir), "work_year")
    assert len(estimated) == len(exact)
    for year, count, cost, sum_of_squares in exact:
        assert estimated[year].entries == count
        assert abs(estimated[year].sampled_entries - count / 10) <= 1 + 1.5 * math.sqrt(
            count
        )
        assert abs(estimated[year].estimated_cost - cost) <= 15 * math.sqrt(
            sum_of_squares
        )


def test_sampling_is_independent_of_row_order(spark, data_dir):
    entries = Tables(spark, data_dir).entries
    shuffled = entries.repartition(5).sortWithinPartitions("hours")
    assert collect_sorted_rows(draw_sample(shuffled), "id") == collect_sorted_rows(
        draw_sample(entries), "id"
    )
