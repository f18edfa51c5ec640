"""Tests for publishing runs in steps: incremental progress totals and crash recovery without duplicates or data loss."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, struct

from tests.odd_tables import START
from tests.support import SimulatedCrash, as_dicts, assert_same_rows, create_df
from zonalog.operators import log_health
from zonalog.operators.encoding import encode, decode_encoded_messages
from zonalog.operators.generating import generate_people
from zonalog.operators.sending import with_max_sent_id
from zonalog.plans.publishing import producer_progress
from zonalog.plans.sql import load_statements
from zonalog.sources.logs import FolderLog, open_log
from zonalog.sources.tables import SCHEMAS
from zonalog.streaming.producer import PublishError
from zonalog.streaming.runs import STEP_SETTING, RunPublisher, extract_run_id

RUN_SIZES = {-70_000: 3, 1: 2_345, 2: 0, 3: -4, 2**40: 1_002}


@pytest.fixture
def runs(spark):
    return create_df(
        spark,
        [(run_id, "censo", size, START) for run_id, size in RUN_SIZES.items()],
        SCHEMAS["producer_runs"],
    )


@pytest.fixture
def log(spark, tmp_path):
    return open_log(spark, f"{tmp_path}/log")


def read_people(log):
    return decode_encoded_messages(log.read(), extract_run_id()).drop(
        "topic", "msg_key"
    )


def test_totals_update_after_each_step_and_match_the_log(spark, runs, log, tmp_path):
    publisher = RunPublisher(spark, log, tmp_path / "job")
    reported = {}
    snapshots = []

    def on_progress(progress_df):
        reported.update(
            {
                (row.run_id, row.topic): row.sent
                for row in progress_df.collect()
                if row.sent
            }
        )
        assert reported == Counter(
            map(tuple, log.read().select(extract_run_id(), "topic").collect())
        )
        snapshots.append(
            sorted(tuple(row[:3]) for row in publisher.running_totals().collect())
        )

    assert (
        publisher.plan(runs, seed=3, step_records=1_200)
        and publisher.remaining() == 3_350
    )
    report = publisher.publish(on_progress)
    assert (
        sum(report.sent_by_topic.values()) == 3_350
        and report.failed == publisher.remaining() == 0
    )
    final_totals = [(1, 1000, 200), (1, 2000, 400), (2**40, 1000, 200)]
    assert snapshots == [final_totals[:1], final_totals[:2], final_totals]
    assert_same_rows(read_people(log), generate_people(runs, seed=3))


def test_stored_progress_matches_reference_sql_with_small_steps(spark, odd, settings):
    settings({STEP_SETTING: "777"})
    expected_rows = odd.sql(
        load_statements()["producer_progress"].replace("100000000", "777")
    )
    assert_same_rows(producer_progress(spark, odd.path), expected_rows)
    assert {row["step"] for row in expected_rows} == {0, 1, 2}


@pytest.mark.parametrize(
    "stored", [True, False], ids=["after_the_send", "before_the_send"]
)
def test_crashed_job_resumes_without_duplicates_or_data_loss(
    spark, runs, log, tmp_path, stored
):
    tokens = []

    class CrashingLog(FolderLog):
        def append(self, messages, token=""):
            tokens.append(token)
            if len(tokens) != 2 or stored:
                super().append(messages, token)
            if len(tokens) == 2:
                raise SimulatedCrash

    def create_publisher():
        return RunPublisher(
            spark, CrashingLog(spark, tmp_path / "log"), tmp_path / "job"
        )

    create_publisher().plan(runs, seed=3, step_records=1_200)
    with pytest.raises(SimulatedCrash):
        create_publisher().publish()
    assert (
        log.read().count() == 1_200 * (1 + stored)
        and create_publisher().remaining() == 2_150
    )
    assert not create_publisher().plan(runs.limit(1), seed=4, step_records=5)
    create_publisher().publish()
    assert sum(create_publisher().publish().sent_by_topic.values()) == 0

    assert list(Counter(tokens).values()) == [1, 2, 1]
    assert_same_rows(read_people(log), generate_people(runs, seed=3))
    assert log_health.offset_gaps(log.read()).isEmpty()
    reconciliation = as_dicts(create_publisher().reconcile())
    assert len(reconciliation) == 25 and all(
        row["published"] == row["distinct_ids"] == row["reported"]
        for row in reconciliation
    )


def test_failed_step_is_reported_and_earlier_steps_stay_committed(
    spark, runs, log, tmp_path
):
    class DiskFullLog(FolderLog):
        def append(self, messages, token=""):
            if not self.read().isEmpty():
                raise OSError("no space left")
            super().append(messages, token)

    publisher = RunPublisher(
        spark, DiskFullLog(spark, tmp_path / "log"), tmp_path / "job"
    )
    publisher.plan(runs, step_records=3_000)
    with pytest.raises(PublishError) as exc_info:
        publisher.publish()
    report = exc_info.value.report
    assert (
        sum(report.sent_by_topic.values()),
        report.failed,
        publisher.remaining(),
    ) == (3_350, 350, 350)
    assert (
        sum(row.in_step for row in publisher.progress().collect())
        == log.read().count()
        == 3_000
    )


def test_publishes_only_ids_above_max_sent_id(spark, runs, log, tmp_path):
    sent_ids = [
        (1, 7),
        (1, 2_338),
        (1, 2_338),
        (1, 2_346),
        (-70_000, -1),
        (2, 5),
        (2**40, 1_002),
        (99, 1),
    ]
    interrupted_runs_df = with_max_sent_id(
        runs, create_df(spark, sent_ids, "run_id long, id_persona long")
    )
    assert dict(interrupted_runs_df.select("run_id", "reached_id").collect()) == {
        -70_000: 0,
        1: 2_338,
        2: 0,
        3: 0,
        2**40: 1_002,
    }
    publisher = RunPublisher(spark, log, tmp_path / "job")
    publisher.plan(interrupted_runs_df)
    publisher.publish()
    assert_same_rows(
        read_people(log),
        generate_people(runs).filter("run_id < 0 OR id_persona > 2338"),
    )


def test_run_without_valid_max_sent_id_starts_from_first_id(spark, log, tmp_path):
    max_sent_ids = {1: None, 2: -3, 3: 4}
    rows = [
        (run_id, "censo", 6, START, max_sent_id)
        for run_id, max_sent_id in max_sent_ids.items()
    ]
    publisher = RunPublisher(spark, log, tmp_path / "job")
    publisher.plan(
        create_df(spark, rows, f"{SCHEMAS['producer_runs']}, reached_id int")
    )
    publisher.publish()
    assert sorted(read_people(log).select("run_id", "id_persona").collect()) == [
        (run_id, person_id)
        for run_id, first_id in {1: 1, 2: 1, 3: 5}.items()
        for person_id in range(first_id, 7)
    ]


def test_reconcile_ignores_messages_from_other_producers(spark, runs, log, tmp_path):
    def make_header(key, value):
        return struct(lit(key).alias("key"), lit(value).cast("binary").alias("value"))

    external_headers = array(
        make_header("hop", "a"),
        make_header("hop", "b"),
        make_header("run_id", "nightly"),
    ).alias("headers")
    log.append(encode(generate_people(runs), external_headers))
    publisher = RunPublisher(spark, log, tmp_path / "job")
    publisher.plan(runs)
    publisher.publish()
    reconciliation = publisher.reconcile().collect()
    assert sum(row.published for row in reconciliation) == 3_350
    assert all(
        row.published == row.distinct_ids == row.reported for row in reconciliation
    )
