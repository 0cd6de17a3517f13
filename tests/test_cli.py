from hourledger import cli
from hourledger.catalog import all_jobs
from hourledger.cli import main
from hourledger.entities import PROJECTS
from hourledger.plans.sending import plan_send
from hourledger.remote.rehearsal import AlwaysSucceedTransport
from hourledger.sinks.bucketed_tables import BucketedTables
from hourledger.sinks.record_tables import RecordTables
from hourledger.sources.tables import Tables
from tests.small_firm import SOURCE, TABLES
from tests.support import by_key, make_df, write_tables


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == all_jobs().keys()
    assert all(description.endswith(".") for description in listed_jobs.values())


def test_job_writes_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "firm", **TABLES)
    output_dir = str(tmp_path / "output")
    assert (
        main(["run", "orphan_records", "--data", data_dir, "--output", output_dir]) == 0
    )
    assert spark.read.parquet(f"{output_dir}/result").count() == 3


def test_job_writes_report_to_output_dir(spark, tmp_path):
    data_dir = write_tables(tmp_path / "firm", **TABLES)
    output_dir = str(tmp_path / "output")
    assert (
        main(["run", "sync_preflight", "--data", data_dir, "--output", output_dir]) == 0
    )
    assert spark.read.parquet(f"{output_dir}/written").count() == 3


def test_stream_resumes_and_processes_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "firm", **TABLES)
    landing_dir = tmp_path / "inbox/time_entries"
    path_args = [
        f"--data={data_dir}",
        f"--inbox={landing_dir.parent}",
        f"--folder={tmp_path}/job",
    ]
    for run_number in (1, 2):
        make_df(spark, "time_entries", [(run_number, 10, 2.0, 3.0)]).write.parquet(
            f"{landing_dir}/{run_number}"
        )
        output_dir = str(tmp_path / f"night-{run_number}")
        assert (
            main(["stream", "ProjectTotals", *path_args, f"--output={output_dir}"]) == 0
        )
        assert (
            by_key(spark.read.parquet(output_dir), "project_id")[10].total_cost
            == 6.0 * run_number
        )


def test_sync_fails_on_null_key_unless_skip_keyless_is_set(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "firm", **SOURCE, dest_clients=[("recC1", 0, True, None)]
    )
    dest_dir = str(tmp_path / "destination")
    command = [
        "sync-tables",
        "--source",
        data_dir,
        "--snapshot",
        data_dir,
        "--destination",
        dest_dir,
    ]

    assert main(command) == 1
    assert main([*command, "--skip-keyless"]) == 0
    assert RecordTables(spark, dest_dir).read(PROJECTS).count() == 5


def test_sync_tables_supports_bucketing_or_control_totals(spark, tmp_path):
    data_dir = write_tables(tmp_path / "firm", **TABLES)
    command = [
        "sync-tables",
        "--source",
        data_dir,
        "--snapshot",
        data_dir,
        "--destination",
    ]

    assert main([*command, f"{tmp_path}/bucketed", "--buckets=2"]) == 0
    assert BucketedTables(spark, f"{tmp_path}/bucketed").read(PROJECTS).count() == 6
    control_totals_command = [*command, f"{tmp_path}/counted", "--control-totals"]
    assert main(control_totals_command) == 1
    assert main([*control_totals_command, f"--report={tmp_path}/report"]) == 0
    assert spark.read.parquet(f"{tmp_path}/report/control_totals").count() == 6


def test_resume_store_sends_planned_requests_from_run_folder(
    spark, tmp_path, monkeypatch
):
    run_dir = str(tmp_path / "run")
    outbox = plan_send(
        Tables(spark, write_tables(tmp_path / "firm", **SOURCE)), run_dir
    )
    monkeypatch.setattr(cli, "WebTransport", lambda *args: AlwaysSucceedTransport())
    # The token and URL are dummy values.
    monkeypatch.setenv(cli.STORE_TOKEN_ENV_VAR, "not-a-real-token")
    store_args = [
        "--store-url=https://store.invalid",
        "--clients-table=C",
        "--projects-table=P",
    ]

    assert (
        main(
            ["resume-store", *store_args, f"--run-folder={run_dir}", "--interval-ms=0"]
        )
        == 0
    )
    assert outbox.answered().count() == 2
