import pytest

from tests import expected
from tests.support import assert_same_rows
from zonalog.operators.joining import BROADCAST_LIMIT_SETTING
from zonalog.plans.catalog import JOBS


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(expected, name)])
def test_job_matches_brute_force(spark, tables, name):
    assert_same_rows(JOBS[name](spark, tables.path), getattr(expected, name)(tables))


@pytest.mark.parametrize(
    "name",
    [
        "blocking_messages",
        "missing_id_ranges",
        "person_identity_clusters",
        "upsert_personas",
    ],
)
def test_job_matches_brute_force_with_broadcast_disabled(spark, odd, settings, name):
    settings(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert_same_rows(JOBS[name](spark, odd.path), getattr(expected, name)(odd))
