"""Test helpers for reading tables without Spark and comparing results."""

import math
from collections import defaultdict
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonalog.sources.tables import SCHEMAS, table_path


class Tables:
    """A test data folder, exposed to Spark via ``path`` and to the brute-force implementations as lists of dicts."""

    def __init__(self, path):
        self.path = str(path)
        self.rows = cache(
            lambda name: pq.read_table(table_path(self.path, name)).to_pylist()
        )

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(table_path(self.path, name)).create_view(name)
            result = connection.execute(statement)
            columns = [column[0] for column in result.description]
            return [dict(zip(columns, row)) for row in result.fetchall()]


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts."""
    struct_type = StructType.fromDDL(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def as_dicts(rows):
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def select_fields(row, *names):
    return {name: row[name] for name in names}


def mean(values):
    values = [value for value in values if value is not None and math.isfinite(value)]
    return math.fsum(values) / len(values) if values else None


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, matching columns by name and floats within a 1e-9 tolerance."""
    actual, expected = as_dicts(actual), as_dicts(expected)
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])
    columns = sorted(expected[0]) if expected else []
    float_columns = [
        name for name in columns if any(isinstance(row[name], float) for row in actual)
    ]

    def sort_key(row):
        exact_values = [str(row[name]) for name in columns if name not in float_columns]
        return exact_values + [
            "" if row[name] is None else f"{row[name] + 0.0:.7g}"
            for name in float_columns
        ]

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            _values_equal(left[name], right[name]) for name in columns
        ), f"got {left}\nexpected {right}"
    assert len(actual) == len(expected)


def get_executed_plan(df):
    """Execute a query and return its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.executedPlan().execute().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


class SimulatedCrash(BaseException):
    """Simulates a process crash: no library exception handler catches it or cleans up after it."""
