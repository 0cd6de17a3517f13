"""Tests for the models: holdout accuracy, data leakage and edge-case inputs."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hourledger.models.billable import (
    BillableModel,
    predict_billable,
    with_project_flag,
)
from hourledger.models.cost_forecast import (
    BACKTEST_MONTH,
    forecast_month,
    forecast_project_cost,
)
from hourledger.models.cost_rates import predict_cost_rates
from hourledger.models.name_matching import match_keyless_records
from hourledger.models.outliers import unusual_entries
from hourledger.sources.tables import Tables
from tests.support import (
    by_key,
    collect_sorted_rows,
    count_input_rows,
    run_sql,
    sample_dir,
    write_tables,
)


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.01")


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def collect_test_split(df):
    return df.where("split = 'test'").toArrow().to_pandas()


def test_predicted_rates_outperform_mean_baseline(spark, sample):
    holdout = collect_test_split(predict_cost_rates(spark, sample))
    entries = table(sample, "time_entries")
    train_mean = entries[entries.id % 5 != 0].cost_rate.mean()
    mae = (holdout.predicted_rate - holdout.cost_rate).abs().mean()
    assert len(holdout) == (entries.cost_rate.notna() & (entries.id % 5 == 0)).sum()
    assert mae < 0.05 * (train_mean - holdout.cost_rate).abs().mean()


def test_predicted_rates_use_hierarchical_fallback_and_ignore_holdout(spark, tmp_path):
    def make_entry(entry_id, user_id, year, rate=None, task="Design"):
        spent_date = year and date(year, 1, 1)
        return dict(
            id=entry_id,
            user_id=user_id,
            spent_date=spent_date,
            cost_rate=rate,
            task=task,
        )

    entries = [
        make_entry(1, 1, 2023, 40.0),
        make_entry(2, 2, 2023, 60.0),
        make_entry(3, 2, 2024, 80.0),
    ]
    entries += [
        make_entry(5, 1, 2023, 9999.0),
        make_entry(6, 1, 2024, float("nan")),
        make_entry(7, 3, 2023),
    ]
    entries += [make_entry(8, None, None, task=None)]
    predicted = predict_cost_rates(spark, write_tables(tmp_path, time_entries=entries))
    assert collect_sorted_rows(predicted) == [
        (5, "test", 9999.0, 40.0),
        (6, "missing", None, 70.0),
        (7, "missing", None, 50.0),
        (8, "missing", None, 60.0),
    ]


def test_billable_scores_meet_auc_and_calibration_thresholds(spark, sample):
    holdout = collect_test_split(predict_billable(spark, sample))
    billable = holdout.billable.astype(bool)
    u_statistic = (
        holdout.score.rank()[billable].sum() - billable.sum() * (billable.sum() + 1) / 2
    )
    assert u_statistic / billable.sum() / (~billable).sum() > 0.88
    assert holdout.score.mean() == pytest.approx(billable.mean(), abs=0.02)


def test_scores_ignore_holdout_labels_and_billing_rates(spark, tmp_path):
    entries = pq.read_table(f"{sample_dir('sf0.001')}/time_entries.parquet").to_pylist()
    altered = [
        entry
        | {"billable_rate": 1.0}
        | ({"billable": False} if entry["id"] % 5 == 0 else {})
        for entry in entries
    ]
    data_dirs = [
        write_tables(tmp_path / name, time_entries=rows)
        for name, rows in [("plain", entries), ("altered", altered)]
    ]
    scores = [
        dict(collect_sorted_rows(predict_billable(spark, d), "entry_id", "score"))
        for d in data_dirs
    ]
    assert scores[1] == pytest.approx(scores[0], abs=1e-6)


def test_billable_model_reports_convergence(spark, caplog):
    tables = Tables(spark, sample_dir("sf0.001"))
    train_df = with_project_flag(
        tables.entries.dropna(subset="billable"), tables.projects
    )
    assert BillableModel.fit(train_df).converged and not caplog.text
    assert not BillableModel.fit(train_df, max_iterations=2).converged
    assert "did not converge" in caplog.text


@pytest.mark.parametrize("job", [predict_billable, predict_cost_rates, unusual_entries])
def test_model_scans_entries_at_most_three_times(large_spark, sample, job):
    def run_job():
        job(large_spark, sample).write.format("noop").mode("append").save()

    assert (
        1
        <= count_input_rows(large_spark, run_job) / len(table(sample, "time_entries"))
        <= 3
    )


def test_project_flag_join_avoids_sort_on_skewed_entries(large_spark, tmp_path, capsys):
    projects = [{"id": 1, "is_billable": True}, {"id": 2, "is_billable": False}]
    entries = list(enumerate([1] * 500 + [2, 3, None]))
    data_dir = write_tables(tmp_path, src_projects=projects, time_entries=entries)
    tables = Tables(large_spark, data_dir)
    flagged = with_project_flag(tables.entries, tables.projects)
    flagged.explain()
    assert "Sort" not in capsys.readouterr().out
    assert collect_sorted_rows(flagged.groupBy("is_billable").count()) == [
        (None, 2),
        (False, 1),
        (True, 500),
    ]


def test_scores_entries_in_session_with_observed_metrics(spark, tmp_path):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    entries = [{"id": 1, "billable": True}, {"id": 2, "billable": False}, {"id": 3}]
    scored = predict_billable(session, write_tables(tmp_path, time_entries=entries))
    assert collect_sorted_rows(scored) == [(3, "missing", None, 0.5)]


def test_scores_entries_with_single_class_training_data(spark, tmp_path):
    entries = [{"id": 1, "billable": True}, {"id": 2, "billable": True}, {"id": 3}]
    scored = predict_billable(spark, write_tables(tmp_path, time_entries=entries))
    assert collect_sorted_rows(scored) == [(3, "missing", None, 0.75)]


def test_client_suggestions_outperform_exact_match_baseline(spark):
    data_dir = sample_dir("sf0.1")
    clients = table(data_dir, "src_clients")
    id_by_name = clients.groupby(clients.name.str.strip().str.lower()).id.min()
    holdout = collect_test_split(match_keyless_records(spark, data_dir)).merge(
        table(data_dir, "dest_clients")
    )

    baseline_correct = (
        holdout.name.str.strip().str.lower().map(id_by_name) == holdout.true_client_id
    )
    correct = holdout.suggested_client_id == holdout.true_client_id
    assert correct.mean() > baseline_correct.mean() + 0.03
    assert holdout.score.mean() == pytest.approx(
        correct[holdout.score.notna()].mean(), abs=0.03
    )


def test_fuzzy_matches_name_variants_to_clients(large_spark, tmp_path):
    long_name = "Long " * 5000
    clients = [(1, "Acme Works"), (2, "Birch Mills"), (3, long_name + "Ltd"), (4, "")]
    clients += [(client_id, "Same Name") for client_id in range(10, 40)]
    # These typos are synthetic.
    expected = {
        " ACME  works": 1,
        "Amce Works": 1,
        "AcmeW orks": 1,
        "Birch Mils": 2,
        "Birch Millls": 2,
        "Birch": 2,
        "Birch Mills (old)": 2,
        long_name + "Lt": 3,
        "same name": 10,
        "Nothing Alike": None,
        "": None,
        None: None,
    }
    records = [(f"rec{n:02d}", n, True, None, name) for n, name in enumerate(expected)]
    data_dir = write_tables(tmp_path, src_clients=clients, dest_clients=records)

    suggestions = sorted(match_keyless_records(large_spark, data_dir).collect())
    assert [row.suggested_client_id for row in suggestions] == list(expected.values())
    assert all(
        (row.score is None) == (row.suggested_client_id is None) for row in suggestions
    )


def test_forecast_outperforms_last_month_baseline(spark, sample):
    forecast = forecast_project_cost(spark, sample).toArrow().to_pandas()
    expected = run_sql(
        """SELECT project_id,
                  coalesce(round(sum(cost) FILTER (month = 10), 2), 0)::DOUBLE AS last_cost,
                  coalesce(round(sum(cost) FILTER (month = 11), 2), 0)::DOUBLE AS actual_cost
           FROM (SELECT *, (hours * cost_rate)::DECIMAL(38, 8) AS cost, month(spent_date) AS month
                 FROM time_entries WHERE year(spent_date) = 2024)
           WHERE project_id IN (SELECT id FROM src_projects)
           GROUP BY 1 HAVING bool_or(month BETWEEN 8 AND 10) ORDER BY 1""",
        sample,
    )
    actuals = forecast.drop(columns="predicted_cost").sort_values("project_id")
    assert actuals.to_dict("records") == expected

    log_costs = np.log1p(forecast.clip(lower=0))
    error = np.linalg.norm(log_costs.predicted_cost - log_costs.actual_cost)
    assert error < 0.85 * np.linalg.norm(log_costs.last_cost - log_costs.actual_cost)
    assert forecast.predicted_cost.min() >= 0


def forecast_with_falling_costs(spark, tmp_path, examples):
    # Each project's cost drops about 90% per month; only `examples` projects have September data.
    project_months = [
        (n, month)
        for n in range(150)
        for month in (9, 10, 11)
        if month > 9 or n < examples
    ]
    entries = [
        {
            "id": n,
            "project_id": project,
            "hours": 10.0 ** (11 - month),
            "cost_rate": 50.0 + n % 7,
        }
        | {"spent_date": date(2024, month, 15)}
        for n, (project, month) in enumerate(project_months)
    ]
    data_dir = write_tables(
        tmp_path, time_entries=entries, src_projects=zip(range(150))
    )
    return forecast_project_cost(spark, data_dir).toArrow().to_pandas()


def test_forecast_predicts_label_of_single_training_example(spark, tmp_path):
    assert set(
        forecast_with_falling_costs(spark, tmp_path, examples=1).predicted_cost
    ) == {510}


def test_forecast_learns_from_small_training_set(spark, tmp_path):
    log_costs = np.log1p(forecast_with_falling_costs(spark, tmp_path, examples=49))
    error = np.linalg.norm(log_costs.predicted_cost - log_costs.actual_cost)
    assert len(log_costs) == 150
    assert error <= 0.95 * np.linalg.norm(log_costs.last_cost - log_costs.actual_cost)


def test_forecast_has_no_leakage_from_target_month(spark):
    tables = Tables(spark, sample_dir("sf0.001"))

    def predict_costs(entries):
        forecast = forecast_month(entries, tables.projects, BACKTEST_MONTH)
        return dict(collect_sorted_rows(forecast, "project_id", "predicted_cost"))

    history = tables.entries.where(F.col("spent_date") < BACKTEST_MONTH)
    assert predict_costs(tables.entries) == pytest.approx(
        predict_costs(history), rel=1e-6
    )


def test_injected_anomalies_rank_highest_for_review(large_spark, tmp_path):
    rng = random.Random(3)

    def make_entry(user_id, **overrides):
        defaults = {
            "hours": rng.uniform(0.8, 1.2) * user_id,
            "cost_rate": 20.0 * user_id,
        }
        return {
            "project_id": 1,
            "user_id": user_id,
            "task": "Design",
            **defaults,
            **overrides,
        }

    anomalies = {
        "hours": make_entry(1, hours=23.0),
        "cost_rate": make_entry(8, cost_rate=1.6),
        "project_not_billable": make_entry(1, project_id=2, billable_rate=100.0),
    }
    inliers = [make_entry(user_id) for user_id in (1, 8) for _ in range(150)]
    inliers += [
        make_entry(8, hours=-8.0),
        make_entry(1, hours=0.0),
        make_entry(1, hours=float("nan")),
        {},
    ]
    entries = [
        {"id": n, **row} for n, row in enumerate([*anomalies.values(), *inliers])
    ]
    projects = [{"id": 1, "is_billable": True}, {"id": 2, "is_billable": False}]
    data_dir = write_tables(tmp_path, time_entries=entries, src_projects=projects)

    ranked = unusual_entries(large_spark, data_dir)
    assert collect_sorted_rows(ranked, "entry_id", "reason") == list(
        enumerate(anomalies)
    )
    assert by_key(ranked, "review_rank")[3].reason == "project_not_billable"


def test_flags_all_entries_over_24_hours_with_low_overall_flag_rate(spark, sample):
    entries = table(sample, "time_entries")
    flagged = by_key(unusual_entries(spark, sample), "entry_id")
    assert flagged.keys() >= set(entries[entries.hours.abs() > 24].id)
    assert len(flagged) < 0.005 * len(entries)
