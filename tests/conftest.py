import os

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import Tables

BUILT = "built"


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default=f"{BUILT},sf0.01",
        help=f"comma-separated folders of TEST_DATA_DIR to check jobs on; '{BUILT}' is the tests' own odd tables",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("--data").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # The edge-case tables span this time zone's DST gap; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(data_dir, odd_tables.build_tables())
    return Tables(data_dir)


@pytest.fixture(scope="session")
def tables(request):
    if request.param == BUILT:
        return request.getfixturevalue("odd")
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that atomically adds a message file to the test's log, so it is safe for running queries."""

    def write_messages(name, messages):
        odd_tables.write_table(tmp_path / "arriving.parquet", "zone_messages", messages)
        target_path = tmp_path / "log" / f"{name}.parquet"
        target_path.parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "arriving.parquet").rename(target_path)

    return write_messages


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
