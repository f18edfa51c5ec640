"""Latency between message send time and commit time for each consumer group."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnull, log1p, signum

from zonalog.functions.times import seconds_between
from zonalog.operators.joining import union_by_name
from zonalog.operators.ordered import least_of, number_chunk, with_running_totals
from zonalog.operators.quantiles import exact_quantiles
from zonalog.operators.subscriptions import (
    GROUP_PARTITION_KEY,
    get_messages_from_offsets,
)
from zonalog.schema import POSITION_COLUMNS
from zonalog.workspace import settled, stage

_GROUP_DAY_KEY = ["group_id", "msg_date"]
_LATENCY_QUANTILES = {
    "p50_seconds": Fraction(50, 100),
    "p95_seconds": Fraction(95, 100),
    "p99_seconds": Fraction(99, 100),
    "max_seconds": Fraction(1),
}


def _compute_commit_delays(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the commit delay per group and message, starting at the group's lowest committed offset.

    The delay is null for uncommitted messages. To avoid a range join, each commit is unioned with the messages
    at the last offset it covers. A running minimum in descending offset order then gives every message the
    earliest commit time at or above its offset.
    """
    start_offsets = commits.groupBy(*GROUP_PARTITION_KEY).agg(
        F.min("next_offset").alias("next_offset")
    )
    group_messages = get_messages_from_offsets(
        messages.select(*POSITION_COLUMNS, "msg_time"), start_offsets
    )
    commit_times = commits.groupBy(
        *GROUP_PARTITION_KEY, (col("next_offset") - 1).alias("msg_offset")
    ).agg(F.min("committed_at").alias("committed_at"))
    events = with_running_totals(
        union_by_name(group_messages, commit_times),
        GROUP_PARTITION_KEY,
        ["msg_offset"],
        number_chunk(col("msg_offset")),
        {"saved_at": least_of(col("committed_at"))},
        descending=True,
    )
    return events.filter(col("msg_time").isNotNull()).select(
        "group_id",
        col("msg_time").cast("date").alias("msg_date"),
        seconds_between(col("msg_time"), col("saved_at")).alias("delay"),
    )


@settled
def commit_latency(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return committed and uncommitted message counts and exact latency percentiles per group and send date.

    A message counts as committed (``saved``) at the group's earliest commit past its offset, even if the group
    later rewinds. Clock skew can produce negative delays.
    """
    delays = stage(_compute_commit_delays(commits, messages))
    counts = delays.groupBy(*_GROUP_DAY_KEY).agg(
        count("delay").alias("saved"), count_if(isnull("delay")).alias("unsaved")
    )
    # Use log-scale buckets because delays cluster near zero with a long tail spanning days.
    delay = col("delay").cast("double")
    bucket = floor(signum(delay) * log1p(F.abs(delay)) * 1000)
    return counts.join(
        exact_quantiles(delays, _GROUP_DAY_KEY, "delay", bucket, _LATENCY_QUANTILES),
        _GROUP_DAY_KEY,
        "left",
    ).select(
        *counts.columns, *(col(name).cast("double") for name in _LATENCY_QUANTILES)
    )
