"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import json
import logging
import os
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from tests import brute_force, expected, odd_tables
from tests.support import (
    as_dicts,
    assert_same_rows,
    create_df,
    group_rows,
    select_fields,
)
from zonalog.operators import subscriptions, totals
from zonalog.operators.joining import BROADCAST_LIMIT_SETTING
from zonalog.plans import live
from zonalog.plans.catalog import JOBS
from zonalog.plans.sql import load_statements
from zonalog.schema import PARTITION_COLUMNS, PERSON_KEY, POSITION_COLUMNS
from zonalog.sources.folders import Folder
from zonalog.sources.logs import FolderLog
from zonalog.sources.manifests import parse_batch_ids, batch_name
from zonalog.sources.tables import BATCH_BYTES_SETTING, read_table
from zonalog.streaming import monitors
from zonalog.streaming.analytics import STATE_RESULT, ZONE_RESULT, LiveAnalytics
from zonalog.streaming.hourly import HourlyTable, get_hour_buckets
from zonalog.streaming.live_table import LiveTable, UpsertTable
from zonalog.streaming.running import copy_session, await_queries, configure_state_store
from zonalog.workspace import shared_folder


@pytest.fixture
def in_instalments(spark, odd, tmp_path):
    """Run a job three times against one output folder, adding another third of the shuffled rows before each run."""

    def run_incrementally(job_name):
        odd_tables.write_table(
            tmp_path / "producer_runs.parquet",
            "producer_runs",
            odd.rows("producer_runs"),
        )
        for index in range(3):
            for table in ("zone_messages", "send_log"):
                odd_tables.write_table(
                    tmp_path / f"{table}.parquet" / f"{index}.parquet",
                    table,
                    odd.rows(table)[index::3],
                )
            result = JOBS[job_name](spark, str(tmp_path), f"{tmp_path}/out")
        return result

    return run_incrementally


@pytest.fixture
def three_batches(spark, odd, tmp_path):
    for index in range(3):
        odd_tables.write_table(
            tmp_path / "log" / f"{index}.parquet",
            "zone_messages",
            odd.rows("zone_messages")[index::3],
        )
    return FolderLog(spark, tmp_path / "log", {"maxFilesPerTrigger": "1"}).stream()


@pytest.mark.parametrize(
    "name",
    [
        "ingest_progress",
        "live_analytics",
        "stream_current_income",
        "stream_reject_alerts",
        "stream_run_completion",
        "stream_run_sessions",
        "stream_sliding_income",
        "stream_zone_throughput",
    ],
)
def test_restarts_and_late_messages_do_not_affect_results(odd, in_instalments, name):
    assert_same_rows(in_instalments(name), getattr(expected, name)(odd))


def test_sends_are_matched_when_either_side_arrives_late(odd, in_instalments):
    assert_same_rows(
        in_instalments("stream_unmatched_sends"),
        odd.sql(load_statements()["stream_unmatched_sends"]),
    )


def assert_deduplicated(result, tables):
    messages = {
        tuple(select_fields(row, *POSITION_COLUMNS).values()): row
        for row in brute_force.decode_zone_messages(tables.rows("zone_messages"))
    }
    dedup_key = ("topic", "msg_key", "msg_value", "msg_time")
    retained = []
    for row in as_dicts(result):
        retained.append(messages[tuple(select_fields(row, *POSITION_COLUMNS).values())])
        value = retained[-1]["msg_value"]
        assert row == {
            **select_fields(retained[-1], *POSITION_COLUMNS, "msg_time", *PERSON_KEY),
            "value_bytes": None if value is None else len(value),
        }
    assert (
        len(retained)
        == len(group_rows(retained, *dedup_key))
        == len(group_rows(messages.values(), *dedup_key))
        < len(messages)
    )


def test_retries_are_deduplicated(spark, tables):
    assert_deduplicated(live.stream_drop_retries(spark, tables.path), tables)


def test_retries_are_deduplicated_across_restarts(odd, in_instalments):
    assert_deduplicated(in_instalments("stream_drop_retries"), odd)


def test_approx_distinct_people_is_within_five_percent(spark, tables):
    keyed_messages = [
        row
        for row in brute_force.decode_zone_messages(tables.rows("zone_messages"))
        if None not in select_fields(row, *PERSON_KEY).values()
    ]
    groups = {
        (False, state): rows
        for (state,), rows in group_rows(keyed_messages, "estado").items()
    } | {(True, None): keyed_messages}
    estimates = as_dicts(live.approx_distinct_people(spark, tables.path))
    assert len(estimates) == len(groups)
    for row in estimates:
        messages = groups[row["is_total"], row["estado"]]
        exact_count = len(group_rows(messages, *PERSON_KEY))
        assert row["messages"] == len(messages)
        assert abs(row["approx_people"] - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_distinct_people_ignores_duplicates_and_order(spark, tmp_path):
    base_message = {
        "topic": "datos-usuarios-zona1",
        "msg_partition": 0,
        "msg_offset": 0,
        "msg_time": odd_tables.START,
    }
    messages = [
        {
            **base_message,
            "msg_value": f'{{"demo_id": "a", "id_persona": {person_id}, "estado": "{person_id % 7 == 0}"}}'.encode(),
        }
        for person_id in range(30_000)
    ]
    estimates = []
    for name, files in {
        "once": [messages],
        "twice": [messages[::-1], messages[:900], messages[900:]],
    }.items():
        for index, rows in enumerate(files):
            odd_tables.write_table(
                tmp_path / name / "zone_messages.parquet" / f"{index}.parquet",
                "zone_messages",
                rows,
            )
        estimates.append(
            live.approx_distinct_people(spark, f"{tmp_path}/{name}").drop("messages")
        )
    assert_same_rows(*estimates)
    assert abs(estimates[0].filter("is_total").first().approx_people - 30_000) < 1_500


def assert_quantiles(result, tables):
    rows_by_state = group_rows(
        brute_force.decode_zone_messages(tables.rows("zone_messages")), "estado"
    )
    incomes = {
        state: expected.finite_incomes(rows)
        for (state,), rows in rows_by_state.items()
        if expected.finite_incomes(rows)
    }
    estimates = as_dicts(result)
    assert Counter(row["estado"] for row in estimates) == Counter(list(incomes))
    for row in estimates:
        values = incomes[row["estado"]]
        assert (
            row["incomes"] == len(values)
            and row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        )
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in values
            assert sum(value < estimate for value in values) * 100 <= (
                percentile + 1
            ) * len(values)
            assert sum(value <= estimate for value in values) * 100 >= (
                percentile - 1
            ) * len(values)


def test_income_quantiles_are_within_one_percent_rank_error(spark, tables):
    assert_quantiles(live.approx_income_quantiles(spark, tables.path), tables)


def test_income_quantile_error_bound_holds_across_batches(odd, in_instalments):
    assert_quantiles(in_instalments("approx_income_quantiles"), odd)


def test_both_results_print_every_batch_and_hidden_groups_are_still_aggregated(
    odd, three_batches, tmp_path, capsys
):
    analytics = LiveAnalytics(three_batches, f"{tmp_path}/out")
    await_queries(*analytics.start())
    stdout = capsys.readouterr().out
    assert all(
        f"{name}, batch {batch_id}" in stdout
        for name in (ZONE_RESULT, STATE_RESULT)
        for batch_id in range(3)
    )
    assert "|datos-usuarios-zona1|" in stdout
    all_groups = [
        {name: value for name, value in row.items() if name != "place"}
        for row in expected.both_live_results(odd)
    ]
    assert len(all_groups) > 30
    assert_same_rows(analytics.all_groups(), all_groups)


def test_query_failure_propagates_and_stops_the_other_query(three_batches, tmp_path):
    def failing_show(name, batch_id, rows):
        if name == STATE_RESULT:
            raise OSError("screen lost")

    queries = LiveAnalytics(three_batches, f"{tmp_path}/out", failing_show).start(
        follow=True
    )
    with pytest.raises(StreamingQueryException, match="screen lost"):
        await_queries(*queries)
    assert not any(query.isActive for query in queries)


def test_result_history_contains_one_version_per_batch(spark, odd, settings, tmp_path):
    settings({BATCH_BYTES_SETTING: "1"})
    batches = [odd.rows("zone_messages")[index::3] for index in range(3)]
    for index, rows in enumerate(batches):
        odd_tables.write_table(
            tmp_path / "zone_messages.parquet" / f"{index}.parquet",
            "zone_messages",
            rows,
        )
        os.utime(
            tmp_path / "zone_messages.parquet" / f"{index}.parquet",
            (1e9 + index, 1e9 + index),
        )
    history = as_dicts(live.live_result_history(spark, str(tmp_path)))
    versions = group_rows(history, "batch_id")
    assert sorted(versions) == [(0,), (1,), (2,)]
    for (batch_id,), version_rows in versions.items():
        cumulative_input = SimpleNamespace(
            rows=lambda _: [row for rows in batches[: batch_id + 1] for row in rows]
        )
        assert_same_rows(
            version_rows,
            [
                {**row, "batch_id": batch_id}
                for row in expected.live_analytics(cumulative_input)
            ],
        )


def message(offset, minutes=0, **fields):
    return {
        "topic": "datos-usuarios-zona1",
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_key": b"1",
        "msg_time": odd_tables.START + timedelta(minutes=minutes),
        "msg_value": json.dumps(fields).encode(),
    }


def test_person_changing_state_is_retracted_from_previous_aggregate(spark, tmp_path):
    def run_batch(*messages):
        path = (
            tmp_path / "zone_messages.parquet" / f"{messages[0]['msg_offset']}.parquet"
        )
        odd_tables.write_table(path, "zone_messages", messages)
        return sorted(
            live.stream_current_income(
                spark, str(tmp_path), f"{tmp_path}/out"
            ).collect()
        )

    def person_message(offset, minutes, person_id, state, income):
        return message(
            offset,
            minutes,
            demo_id="a",
            id_persona=person_id,
            estado=state,
            ingreso_mensual=income,
            activo=True,
        )

    initial = run_batch(
        person_message(0, 5, 1, "A", 1.5e308),
        person_message(1, 5, 2, "A", 1.5e308),
        person_message(2, 5, 3, "A", 0.1),
    )
    assert initial == [("A", 3, 3, pytest.approx(1e308))]
    updated = run_batch(
        person_message(3, 9, 1, "B", 0.0),
        person_message(4, 9, 2, "B", -7.0),
        person_message(5, 1, 3, "late", 5.0),
    )
    assert updated == [("A", 1, 1, 0.1), ("B", 2, 2, -3.5)]
    large_incomes_df = read_table(spark, str(tmp_path), "zone_messages").filter(
        "msg_offset < 2"
    )
    assert totals.income_by_state(large_incomes_df).collect() == [("A", 1.5e308, 2)]


def test_all_alerts_in_a_batch_are_emitted(spark, tmp_path, caplog):
    messages = [
        message(offset, 10 * (offset // 20), edad="old") for offset in range(50 * 20)
    ]
    odd_tables.write_table(
        tmp_path / "zone_messages.parquet", "zone_messages", messages
    )
    live.stream_reject_alerts(spark, str(tmp_path), f"{tmp_path}/out").count()
    assert (
        spark.read.parquet(f"{tmp_path}/out/alerts/*").count() == 50
        and "50 windows refused" in caplog.text
    )


def test_late_row_scans_only_batches_in_its_hour_bucket(spark, tmp_path):
    table = HourlyTable(Folder(spark, tmp_path), "time timestamp_ntz", "time")
    batches = [
        create_df(
            spark, [(odd_tables.START + timedelta(hours=hour),)], "time timestamp_ntz"
        )
        for hour in range(50)
    ]
    for batch_id, batch_df in enumerate(batches):
        table.add(batch_df, batch_id)
    matched_df = table.during(
        get_hour_buckets(batches[2].union(batches[49]), col("time")), before=50
    )
    assert matched_df.count() == 2 and {
        path.split("/")[-2].partition(".")[0] for path in matched_df.inputFiles()
    } == {batch_name(2), batch_name(49)}


def test_delivery_counts_avoid_join_fan_out_with_many_subscribers(spark, settings):
    settings(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    partition_cols = (lit("t").alias("topic"), lit(0).alias("msg_partition"))
    messages_df = spark.range(2_000_000).select(
        *partition_cols, col("id").alias("msg_offset")
    )
    start_offsets_df = spark.range(2_000).select(
        *partition_cols,
        lit("a").alias("demo_id"),
        col("id").alias("subscriber"),
        (col("id") * 1_001).alias("next_offset"),
    )
    counts = subscriptions.delivery_counts(messages_df, start_offsets_df).collect()
    assert {row.subscriber: row.skipped for row in counts} == {
        n: min(n * 1_001, 2_000_000) for n in range(2_000)
    }


def test_configure_state_store_does_not_modify_caller_session(
    spark, three_batches, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "500",
            "spark.zonalog.batchInterval": "1 second",
        }
    )
    stream_conf = configure_state_store(three_batches, large=False).sparkSession.conf
    assert (
        stream_conf.get("spark.sql.shuffle.partitions"),
        stream_conf.get("spark.zonalog.batchInterval"),
    ) == ("8", "1 second")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_current_income_invokes_watch_callback_per_batch(odd, three_batches, tmp_path):
    versions = []
    table = monitors.current_income(three_batches, f"{tmp_path}/out")
    await_queries(table.start(watch=lambda result: versions.append(as_dicts(result))))
    people_counts = [sum(row["people"] for row in version) for version in versions]
    assert (
        len(people_counts) == 3
        and people_counts[0] < people_counts[1] < people_counts[2]
    )
    assert_same_rows(versions[-1], expected.stream_current_income(odd))


def test_written_but_uncommitted_batch_is_counted_once(odd, three_batches, tmp_path):
    def crash(table, batch_id):
        if batch_id == 1:
            raise OSError("power lost")

    counts_df = three_batches.groupBy(*PARTITION_COLUMNS).count()
    with pytest.raises(StreamingQueryException, match="power lost"):
        UpsertTable(
            "counts",
            counts_df,
            f"{tmp_path}/out",
            PARTITION_COLUMNS,
            snapshot_every=2,
            after_batch=crash,
        ).catch_up()
    table = UpsertTable(
        "counts", counts_df, f"{tmp_path}/out", PARTITION_COLUMNS, snapshot_every=2
    )
    partitions = group_rows(
        brute_force.filter_zone_messages(odd.rows("zone_messages")), *PARTITION_COLUMNS
    )
    assert_same_rows(
        table.catch_up(),
        [
            {**select_fields(rows[0], *PARTITION_COLUMNS), "count": len(rows)}
            for rows in partitions.values()
        ],
    )
    assert [
        row.batch_id for row in table.history().select("batch_id").distinct().collect()
    ] == [1]


def test_progress_and_alerts_are_logged(spark, odd, caplog):
    caplog.set_level(logging.INFO, "zonalog")
    partition_count = live.ingest_progress(spark, odd.path).count()
    assert caplog.text.count("last offset") == partition_count
    assert live.stream_reject_alerts(spark, odd.path).filter("is_alert").count() > 0
    assert any(
        record.levelno == logging.WARNING and "refused" in record.message
        for record in caplog.records
    )


def test_live_queries_start_in_session_reused_with_core_configs(spark, odd, tmp_path):
    reused_session = spark.newSession()
    # Simulate a second ``getOrCreate`` call on a session that no other test uses.
    options = {
        "spark.executor.memory": "3g",
        "spark.checkpoint.dir": f"{tmp_path}/shared",
        BATCH_BYTES_SETTING: "12345",
    }
    try:
        reused_session = SparkSession(
            spark.sparkContext, reused_session._jsparkSession, options
        )
        session_copy = copy_session(reused_session)
        assert (
            shared_folder(session_copy),
            session_copy.conf.get(BATCH_BYTES_SETTING),
        ) == (f"{tmp_path}/shared", "12345")
        assert_same_rows(
            live.ingest_progress(reused_session, odd.path),
            expected.ingest_progress(odd),
        )
    finally:
        SparkSession(spark.sparkContext, spark._jsparkSession)


def test_batch_row_counts_sum_to_messages_received(
    spark, odd, in_instalments, tmp_path
):
    batches = sorted(in_instalments("ingest_rate").collect())
    received = sum(
        row.received
        for row in live.ingest_progress(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
    )
    batch_sizes = [
        len(brute_force.filter_zone_messages(odd.rows("zone_messages")[index::3]))
        for index in range(3)
    ]
    assert [(row.batch_id, row.messages) for row in batches] == list(
        enumerate(batch_sizes)
    ) and sum(batch_sizes) == received
    assert len({row.run_id for row in batches}) == 3
    for row in batches:
        assert 0 < row.writing_seconds <= row.seconds and row.started_at is not None
        assert row.messages_per_second == pytest.approx(row.messages / row.seconds)


def test_old_live_table_versions_expire(
    spark, odd, three_batches, tmp_path, monkeypatch
):
    monkeypatch.setattr(LiveTable, "_snapshots_kept", 1)
    counts_df = three_batches.groupBy(*PARTITION_COLUMNS).count()
    complete_df = LiveTable("whole", counts_df, f"{tmp_path}/whole").catch_up()
    upserted_df = UpsertTable(
        "updated", counts_df, f"{tmp_path}/updated", PARTITION_COLUMNS, snapshot_every=1
    ).catch_up()
    assert_same_rows(complete_df, upserted_df)
    assert sum(row["count"] for row in complete_df.collect()) == len(
        brute_force.filter_zone_messages(odd.rows("zone_messages"))
    )
    folders = ("whole/snapshots", "updated/snapshots", "updated/changes")
    assert [
        parse_batch_ids(Folder(spark, tmp_path / name).names()) for name in folders
    ] == [[2], [1, 2], [1, 2]]


def test_batch_scans_only_buckets_containing_its_keys(spark, tmp_path):
    initial_messages = [
        message(offset, demo_id=f"run {offset}", id_persona=1) for offset in range(640)
    ]
    for name, messages in (
        ("crowd", initial_messages),
        ("one", [message(1000, 1, demo_id="run 7", id_persona=2)]),
    ):
        odd_tables.write_table(
            tmp_path / "log" / f"{name}.parquet", "zone_messages", messages
        )
        people_table = monitors.current_people(
            FolderLog(spark, tmp_path / "log").stream(), f"{tmp_path}/out"
        )
        people_table.catch_up()
    scanned_df = people_table.neighbours(1)
    assert len(scanned_df.inputFiles()) == 1 and "run 7" in {
        row.demo_id for row in scanned_df.collect()
    }
    assert scanned_df.count() < 30 and people_table.read().count() == 641
