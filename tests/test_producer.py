import json
import random
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, udf, when

from tests.odd_tables import START
from tests.support import (
    as_dicts,
    assert_same_rows,
    create_df,
    group_rows,
    select_fields,
)
from zonalog.operators import generating, log_health
from zonalog.plans import publishing
from zonalog.schema import FIELD_NAMES, PARTITION_COLUMNS, POSITION_COLUMNS
from zonalog.sources import logs
from zonalog.sources.tables import SCHEMAS, read_table, stream_table
from zonalog.streaming import producer, runs
from zonalog.streaming.outbox import OutboxPublisher
from zonalog.vocabulary import CATEGORIES, RANGES, ZONE_TOPICS, ZONES


def create_runs_df(spark, *sizes):
    return create_df(
        spark,
        [(run_id, "censo", size, START) for run_id, size in enumerate(sizes)],
        SCHEMAS["producer_runs"],
    )


def test_each_run_gets_sequential_ids_routed_round_robin(spark, tables):
    published = as_dicts(publishing.produce_people(spark, tables.path))
    expected_rows = [
        {
            "run_id": run["run_id"],
            "demo_id": run["demo_id"],
            "id_persona": person_id,
            "msg_key": str(person_id),
            "topic": ZONE_TOPICS[(person_id - 1) % 5],
            "topic_destino": ZONE_TOPICS[(person_id - 1) % 5],
            "zona": ZONES[(person_id - 1) % 5],
        }
        for run in tables.rows("producer_runs")
        for person_id in range(1, run["total_registros"] + 1)
    ]
    assert_same_rows(
        [select_fields(row, *expected_rows[0]) for row in published], expected_rows
    )
    assert all(value not in (None, "") for row in published for value in row.values())


def test_generated_values_are_uniform_and_independent(spark):
    people = as_dicts(generating.generate_people(create_runs_df(spark, 20_000)))
    domains = {
        **CATEGORIES,
        "activo": (True, False),
        "edad": range(18, 66),
        "antiguedad_anos": range(1, 16),
    }
    for name, domain in domains.items():
        counts, expected_count = Counter(person[name] for person in people), len(
            people
        ) / len(domain)
        assert set(counts) == set(domain)
        assert all(
            abs(count - expected_count) < 5 * expected_count**0.5
            for count in counts.values()
        ), name
    assert all(
        abs(len(group) - 200) < 70
        for group in group_rows(people, "estado", "ocupacion").values()
    )

    low, high = RANGES["ingreso_mensual"]
    incomes = [person["ingreso_mensual"] for person in people]
    assert low <= min(incomes) < low + 50 and high - 50 < max(incomes) <= high
    assert all(round(income, 2) == income for income in incomes)
    assert all(
        len(group_rows(group, "genero")) == 1
        for group in group_rows(people, "nombre").values()
    )
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", person["fecha_registro"])
        for person in people
    )


def test_generated_values_depend_on_seed_and_not_on_partitioning(spark, monkeypatch):
    runs_df = create_runs_df(spark, 2_345, 0, 7)
    baseline = as_dicts(generating.generate_people(runs_df, seed=3))
    monkeypatch.setattr(generating, "_IDS_PER_PIECE", 7)
    monkeypatch.setattr(generating, "_PIECES_PER_SPAN", 9)
    assert_same_rows(
        generating.generate_people(runs_df.repartition(3), seed=3), baseline
    )
    assert (
        generating.generate_people(runs_df, seed=4)
        .intersect(generating.generate_people(runs_df, seed=3))
        .count()
        == 0
    )


def test_run_reports_totals_per_topic_and_every_thousand_records(spark, tmp_path):
    report, totals_df = runs.produce(
        spark,
        logs.FolderLog(spark, tmp_path / "log"),
        f"{tmp_path}/totals",
        count=2_502,
    )
    assert list(report.sent_by_topic.values()) == [501, 501, 500, 500, 500]
    assert report.failed == 0 and report.elapsed_seconds > 0
    assert sorted(totals_df.drop("run_id").collect()) == [
        (1000, *[200] * 5),
        (2000, *[400] * 5),
    ]


def test_appends_partition_by_key_and_keep_offsets_contiguous(spark, odd, tmp_path):
    log = logs.FolderLog(spark, tmp_path / "log")
    outbox_df = read_table(spark, odd.path, "person_outbox")
    producer.publish(outbox_df.repartition(3), log, f"{tmp_path}/first")
    first_batch = as_dicts(log.read())
    assert (
        sum(
            producer.publish(
                outbox_df.limit(0), log, f"{tmp_path}/none"
            ).sent_by_topic.values()
        )
        == 0
    )
    producer.publish(outbox_df, log, f"{tmp_path}/second")
    messages = as_dicts(log.read())

    unroutable_count = sum(
        row["id_persona"] is None for row in odd.rows("person_outbox")
    )
    assert spark.read.parquet(f"{tmp_path}/first").count() == unroutable_count > 0
    assert (
        len(group_rows(messages, *POSITION_COLUMNS))
        == len(messages)
        == 2 * (outbox_df.count() - unroutable_count)
    )
    assert set(group_rows(first_batch, *POSITION_COLUMNS, "msg_value")) <= set(
        group_rows(messages, *POSITION_COLUMNS, "msg_value")
    )
    for partition, rows in group_rows(messages, *PARTITION_COLUMNS).items():
        assert sorted(row["msg_offset"] for row in rows) == list(range(len(rows)))
        assert (
            max(
                row["msg_offset"]
                for row in group_rows(first_batch, *PARTITION_COLUMNS)[partition]
            )
            == len(rows) // 2 - 1
        )
    assert log_health.offset_gaps(log.read()).isEmpty()
    assert all(
        len(group_rows(rows, *PARTITION_COLUMNS)) == 1
        for rows in group_rows(messages, "msg_key").values()
    )
    assert all(tuple(json.loads(row["msg_value"])) == FIELD_NAMES for row in messages)


def create_numbered_messages(spark):
    """Create a multi-partition DataFrame of messages whose values are their input row indexes."""
    topic = (
        when(col("id") % 3 == 0, ZONE_TOPICS[0])
        .otherwise(ZONE_TOPICS[1])
        .alias("topic")
    )
    binary_fields = {"msg_key": col("id") % 7, "msg_value": col("id")}
    columns = (
        value.cast("string").cast("binary").alias(name)
        for name, value in binary_fields.items()
    )
    return spark.range(3000, numPartitions=5).select(topic, *columns)


def assert_contiguous_offsets(log, count):
    messages = as_dicts(log.read())
    assert sorted(int(row["msg_value"]) for row in messages) == list(range(count))
    for rows in group_rows(messages, *PARTITION_COLUMNS).values():
        assert sorted(row["msg_offset"] for row in rows) == list(range(len(rows)))
    return messages


def test_append_evaluates_payloads_once_and_preserves_order(spark, tmp_path):
    call_counter = spark.sparkContext.accumulator(0)

    @udf("binary", useArrow=False)
    def count_calls(value):
        call_counter.add(1)
        return value

    log = logs.FolderLog(spark, tmp_path / "log")
    counts_by_topic = log.append(
        create_numbered_messages(spark).withColumn(
            "msg_value", count_calls("msg_value")
        )
    )
    assert call_counter.value == 3000 and counts_by_topic == {
        ZONE_TOPICS[0]: 1000,
        ZONE_TOPICS[1]: 2000,
    }
    for rows in group_rows(
        assert_contiguous_offsets(log, 3000), *PARTITION_COLUMNS
    ).values():
        values = [
            int(row["msg_value"])
            for row in sorted(rows, key=lambda row: row["msg_offset"])
        ]
        assert values == sorted(values)


def test_offsets_stay_contiguous_with_nondeterministic_partitioning(
    spark, tmp_path, caplog
):
    # Each evaluation repartitions the rows differently, as can happen on a retry after a nondeterministic shuffle.
    random_partition = udf(
        lambda _: random.randrange(4), "int", useArrow=False
    ).asNondeterministic()
    log = logs.FolderLog(spark, tmp_path / "log")
    log.append(
        create_numbered_messages(spark)
        .withColumn("task", random_partition("msg_key"))
        .repartition(4, "task")
        .drop("task")
    )
    assert_contiguous_offsets(log, 3000)
    assert "dealt to other tasks" in caplog.text and not list(
        (tmp_path / "log" / "_drafts").iterdir()
    )


def test_failed_write_raises_and_reports_failed_sends(spark, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(producer.PublishError) as exc_info:
        runs.produce(
            spark,
            logs.FolderLog(spark, tmp_path / "file" / "log"),
            f"{tmp_path}/totals",
            count=7,
        )
    assert (
        exc_info.value.report.failed == 7
        and not (tmp_path / "totals" / "steps").exists()
    )


def test_failed_kafka_write_reports_unknown_failure_count(spark, tmp_path):
    with pytest.raises(producer.PublishError, match="unknown number failed"):
        runs.produce(
            spark,
            logs.KafkaLog(spark, "nowhere.invalid:9092"),
            f"{tmp_path}/totals",
            count=7,
        )


def test_outbox_publishes_exactly_once_after_outage_and_lost_ack(spark, odd, tmp_path):
    class FlakyLog(logs.FolderLog):
        """Log that rejects writes to one topic and persists writes to another without acknowledging them."""

        def append(self, messages, token=""):
            topic = messages.first().topic
            if topic != ZONE_TOPICS[0]:
                super().append(messages, token)
            if topic in ZONE_TOPICS[:2]:
                raise OSError("topic is down")

    def create_publisher(log_type):
        records_df = stream_table(spark, odd.path, "person_outbox")
        return OutboxPublisher(
            records_df, log_type(spark, tmp_path / "log"), f"{tmp_path}/publisher"
        )

    ids = [row["id_persona"] for row in odd.rows("person_outbox")]
    expected_counts = Counter(
        ZONE_TOPICS[(person_id - 1) % 5] for person_id in ids if person_id is not None
    )
    flaky_publisher = create_publisher(FlakyLog)
    report = flaky_publisher.run_pass()
    assert (
        report.failed
        == expected_counts[ZONE_TOPICS[0]] + expected_counts[ZONE_TOPICS[1]]
    )
    assert report.sent_by_topic == {
        **expected_counts,
        ZONE_TOPICS[0]: 0,
        ZONE_TOPICS[1]: 0,
    }
    assert (
        flaky_publisher.failed()
        .filter(col("send_error").contains("topic is down"))
        .count()
        == report.failed
    )
    assert flaky_publisher.unroutable().count() == ids.count(None)

    second_report = create_publisher(logs.FolderLog).run_pass()
    third_report = create_publisher(logs.FolderLog).run_pass()
    assert (
        sum(second_report.sent_by_topic.values()),
        second_report.failed,
        sum(third_report.sent_by_topic.values()),
    ) == (report.failed, 0, 0)
    assert (
        dict(
            logs.FolderLog(spark, tmp_path / "log")
            .read()
            .groupBy("topic")
            .count()
            .collect()
        )
        == expected_counts
    )


def test_kafka_options_subscribe_to_all_topics_and_can_be_overridden(spark):
    log = logs.open_log(spark, "kafka://one:9092,two:9092", {"kafka.acks": "all"})
    reader_options = log.reader_options(ZONE_TOPICS, logs.LATEST)
    assert select_fields(
        reader_options,
        "kafka.bootstrap.servers",
        "subscribe",
        "startingOffsets",
        "failOnDataLoss",
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": ",".join(ZONE_TOPICS),
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert select_fields(log.writer_options(), "kafka.acks", "kafka.retries") == {
        "kafka.acks": "all",
        "kafka.retries": "5",
    }
    assert (
        "topic" not in log.writer_options() and "kafka.group.id" not in reader_options
    )


def test_kafka_columns_map_to_messages_with_utc_timestamps(spark):
    sink_df = logs.to_kafka_columns(
        create_df(
            spark,
            [("t", b"1", b"{}")],
            "topic string, msg_key binary, msg_value binary",
        )
    )
    source_df = sink_df.withColumns(
        {
            "partition": lit(2),
            "offset": lit(2**31),
            "timestamp": lit("2025-11-02 09:30:00.000001Z").cast("timestamp"),
        }
    )
    assert logs.from_kafka_columns(source_df).collect() == [
        (b"1", b"{}", "t", 2, 2**31, datetime(2025, 11, 2, 9, 30, 0, 1))
    ]
