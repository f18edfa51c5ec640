"""Common helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    isnull,
    lit,
    map_from_arrays,
    transform,
    xxhash64,
)

DIGEST_COLUMNS = ("digest_high", "digest_low")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def array_of(values: Iterable) -> Column:
    return array(*map(lit, values))


def map_of(mapping: Mapping) -> Column:
    return map_from_arrays(array_of(mapping), array_of(mapping.values()))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once and pass the result to ``func``.

    Inside a conditional branch, Spark would otherwise re-evaluate it for every reference.
    """
    return transform(array(expr), func)[0]


def digest(columns: Sequence[str], seed: int = 0) -> list[Column]:
    """Return a 128-bit hash of the columns as two bigints, to shuffle instead of full rows that are only compared."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [*columns, *(isnull(name) for name in columns)]
    return [
        xxhash64(lit(f"{seed}/{digest_col}"), *hash_inputs).alias(digest_col)
        for digest_col in DIGEST_COLUMNS
    ]


def sort_prefix_hash(*keys: Column | str) -> Column:
    """Return a hash of the keys to use as the leading grouping key in a sort-based aggregation.

    Spark sorts on an eight-byte prefix of the first key and compares full rows only on a tie. Labels and ids
    are both heavily repeated, so without the hash nearly every prefix comparison is a tie.
    """
    return xxhash64(*keys)


def int_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division, truncating towards zero. Unlike ``/``, this is exact for every bigint."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division, rounding up."""
    return int_div(dividend, divisor) + (dividend % divisor > 0).cast("long")


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))
