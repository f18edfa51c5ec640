"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from tests.support import get_executed_plan
from zonalog.plans.catalog import JOBS


def get_scanned_columns(plan):
    return re.findall(r"FileScan parquet \[(.*?)\]", plan)


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "name",
    [
        "decode_messages",
        "normalize_defaults",
        "routing_audit",
        "table_fit_check",
        "compare_subscriber_archives",
    ],
)
def test_ordinary_payloads_are_parsed_once_and_never_inside_a_filter(spark, odd, name):
    plan = get_executed_plan(JOBS[name](spark, odd.path))
    assert len(get_scanned_columns(plan)) == 1
    assert len(re.findall(r"(?:\[|, )from_json\(", plan)) == 1
    assert not re.search(r"Filter .*from_json", plan)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("topic_to_zone", {"topic"}),
        ("late_messages", {"topic", "msg_partition", "msg_offset", "msg_time"}),
        ("routing_audit", {"topic", "msg_key", "msg_value"}),
        (
            "income_gap_by_gender",
            {"genero", "ocupacion", "nivel_estudios", "ingreso_mensual"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, odd, name, columns):
    for scan in get_scanned_columns(get_executed_plan(JOBS[name](spark, odd.path))):
        assert set(re.findall(r"(\w+)#", scan)) == columns


def test_consumer_lag_reads_end_offsets_from_log_summary(spark, odd):
    assert not [
        scan
        for scan in get_scanned_columns(
            get_executed_plan(JOBS["consumer_lag"](spark, odd.path))
        )
        if "msg_offset" in scan
    ]


def test_topic_filter_is_pushed_down_to_scan(spark, odd):
    assert "PushedFilters: [In(topic, [datos-usuarios-zona1," in get_executed_plan(
        JOBS["decode_messages"](spark, odd.path)
    )


@pytest.mark.parametrize(
    "name",
    ["decode_messages", "normalize_defaults", "encode_messages", "table_fit_check"],
)
def test_row_level_jobs_do_not_shuffle(spark, odd, name):
    assert "Exchange" not in get_executed_plan(JOBS[name](spark, odd.path))


@pytest.mark.parametrize(
    "name",
    ["decode_messages", "normalize_defaults", "encode_messages", "table_fit_check"],
)
def test_generated_methods_stay_under_jit_size_limit(spark, odd, name):
    plan = JOBS[name](spark, odd.path)._jdf.queryExecution().executedPlan()
    stages = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(
        plan
    )
    assert all(
        stages.apply(index)._3().maxMethodCodeSize() < 8000
        for index in range(stages.size())
    )
