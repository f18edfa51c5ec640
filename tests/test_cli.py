import signal
from pathlib import Path

import pytest

from zonalog.cli import main
from zonalog.plans.catalog import JOBS
from zonalog.sources.logs import FolderLog
from zonalog.sources.tables import table_path


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args], spark) == 0
        return capsys.readouterr().out

    return run_command


def test_subscribers_receive_messages_produced_after_subscribing(run, tmp_path):
    log_args = ("--log", tmp_path / "log")
    archive_cmd = (
        "archive",
        *log_args,
        "--output",
        tmp_path / "archives",
        "--label",
        "trial",
        "--subscriber",
        "Ana",
        "--once",
    )
    analyze_cmd = ("analyze", *log_args, "--output", tmp_path / "live", "--once")
    assert "received 0 messages" in run(*archive_cmd)
    run(*analyze_cmd)

    assert "sent 1005 (datos-usuarios-zona1: 201" in run(
        "produce", *log_args, "--label", "trial", "--count", 1005
    )
    assert "received 1005 messages" in run(*archive_cmd)
    assert "|zona3|datos-usuarios-zona3|201 " in run(*analyze_cmd)
    assert (
        tmp_path
        / "archives"
        / "label-trial"
        / "dataset_demo_trial_ana"
        / "sql"
        / "00-create-table.sql"
    ).exists()
    assert "|201 " in run(
        "monitor", "zone_throughput", *log_args, "--start", "earliest", "--once"
    )
    assert run("offsets", *log_args).count("datos-usuarios-zona") == 15


def test_publish_and_run_all_process_stored_records(run, odd, tmp_path):
    records_args = ("--records", table_path(odd.path, "person_outbox"))
    assert "0 failed" in run("publish", *records_args, "--log", tmp_path / "one")
    assert "archived_mean_income" in run(
        "run-all", *records_args, "--log", tmp_path / "other"
    )


def test_lists_and_runs_jobs_by_name(spark, run, odd, tmp_path):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(JOBS)
    assert "zona-desconocida" in run("job", "topic_to_zone", "--data", odd.path)
    run(
        "job",
        "domain_violations",
        "--data",
        odd.path,
        "--output",
        tmp_path / "rows",
        "--save",
        tmp_path / "report",
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 11
    assert "failed_fields" in spark.read.parquet(f"{tmp_path}/rows").columns


def test_archive_all_journal_compact_and_files_commands(run, tmp_path):
    log_args = ("--log", tmp_path / "log")
    archive_args = ("--output", tmp_path / "archives", "--label", "trial")
    for _ in range(2):
        assert (
            run("produce", *log_args, "--count", 30, "--step", 20).count("sent_up_to")
            == 2
        )
        stdout = run(
            "archive-all",
            *log_args,
            *archive_args,
            "--start",
            "earliest",
            "--once",
            "--subscribers",
            "Ana",
            "luis",
        )
    assert "luis received 30 messages in session 2; position saved" in stdout
    subscriber_args = (*archive_args, "--subscriber", "ana")
    assert "messages_per_second" in run("journal", *subscriber_args)
    assert (
        "0 are obsolete" in run("compact", *subscriber_args)
        and run("files", "obsolete", *subscriber_args) == ""
    )
    (file,) = run("files", "csv", *subscriber_args).splitlines()
    assert len(Path(file).read_text().splitlines()) == 61


def test_finish_runs_and_erase_commands(run, odd, tmp_path):
    finish_cmd = (
        "finish-runs",
        "--data",
        odd.path,
        "--log",
        tmp_path / "log",
        "--output",
        tmp_path / "runs",
    )
    assert "distinct_ids" in run(*finish_cmd) and "sent 0 (" in run(*finish_cmd)
    assert "personas_demo" in run(
        "erase", "censo", "--data", odd.path, "--output", tmp_path / "purged"
    )


def test_interrupted_run_completes_current_step_and_resumes(
    spark, run, tmp_path, monkeypatch
):
    original_append = FolderLog.append

    def append_with_sigint(log, messages, token):
        signal.raise_signal(signal.SIGINT)
        return original_append(log, messages, token)

    produce_cmd = [
        "produce",
        "--log",
        f"{tmp_path}/log",
        "--output",
        f"{tmp_path}/run",
        "--count",
        "25",
        "--step",
        "10",
    ]
    with monkeypatch.context() as patch:
        patch.setattr(FolderLog, "append", append_with_sigint)
        assert main(produce_cmd, spark) == 130
    assert FolderLog(spark, tmp_path / "log").read().count() == 10
    assert "sent 15 (" in run(*produce_cmd)
