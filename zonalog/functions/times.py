"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. Subtraction and casts to string do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    make_dt_interval,
    substring,
    timestamp_seconds,
    when,
)

from zonalog.functions.basics import int_div

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")


def seconds(num_seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds, which may be fractional."""
    return make_dt_interval(secs=lit(num_seconds))


def microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the tumbling window of ``period_seconds`` that contains the timestamp."""
    return int_div(
        (timestamp - _timestamp_literal("0001-01-01")).cast("long"), period_seconds
    )


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return _timestamp_literal("1970-01-01") + (instant - timestamp_seconds(lit(0)))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring(timestamp.cast("string"), 1, _TIMESTAMP_LENGTH)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in exactly the format ``yyyy-MM-dd HH:mm:ss``; return null for anything else."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
