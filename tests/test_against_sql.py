import pytest

from tests.support import assert_same_rows
from zonalog.operators.joining import BROADCAST_LIMIT_SETTING
from zonalog.plans.catalog import JOBS
from zonalog.plans.sql import load_statements

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, tables, name):
    expected = tables.sql(STATEMENTS[name])
    result = JOBS[name](spark, tables.path)
    assert_same_rows(result, expected)
    if expected:
        assert result.columns == list(expected[0])


@pytest.mark.parametrize(
    "name",
    [
        "consumer_lag",
        "income_outliers",
        "resume_from_commits",
        "run_drift",
        "subscribe_from_join_time",
        "top_earners_by_state",
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(spark, odd, settings, name):
    settings(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert_same_rows(JOBS[name](spark, odd.path), odd.sql(STATEMENTS[name]))
