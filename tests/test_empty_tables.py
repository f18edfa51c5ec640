import pytest

from tests import odd_tables
from zonalog.plans.catalog import JOBS

# These jobs report on a fixed list of topics, fields, keys or tables, regardless of the input data.
FIXED_ROW_COUNTS = {
    "publish_archive_analyze": 5,
    "domain_violations": 11,
    "payload_key_profile": 16,
    "erase_run_label": 1,
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    odd_tables.write(folder, {})
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty, name):
    assert len(JOBS[name](spark, empty).collect()) == FIXED_ROW_COUNTS.get(name, 0)
