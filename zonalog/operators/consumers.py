"""Lag and health metrics for consumer groups, derived from their committed offsets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, struct, when

from zonalog.functions.basics import zero_if_null
from zonalog.functions.times import microsecond, period_index, seconds
from zonalog.operators.decoding import WRONG_TYPE, in_topics, validate, value_bytes
from zonalog.operators.joining import join_lookup
from zonalog.operators.ordered import (
    PartialAggregate,
    greatest_of,
    least_of,
    neighbours,
    offset_axis,
    sum_of,
    aggregate_cells,
    time_axis,
    with_totals_from_cells,
    with_count_between,
    with_totals_from,
)
from zonalog.operators.subscriptions import (
    GROUP_PARTITION_KEY,
    get_latest_commits,
    get_messages_from_offsets,
    expand_to_partitions,
)
from zonalog.schema import PARTITION_COLUMNS
from zonalog.workspace import checkpoint


def _with_totals_from_offset(
    positions: DataFrame,
    offset_col: str,
    messages: DataFrame,
    **totals: PartialAggregate
) -> DataFrame:
    positions = positions.withColumn("msg_offset", col(offset_col))
    return with_totals_from(
        positions, messages, PARTITION_COLUMNS, offset_axis(), totals
    ).drop("msg_offset")


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each group's lag in every zone-topic partition, in offsets and in stored messages.

    Metrics that depend on the committed offset are null where a group has never committed. The log is scanned once.
    """
    positions = checkpoint(
        in_topics(get_latest_commits(commits)).withColumnRenamed(
            "next_offset", "msg_offset"
        )
    )
    backlog_aggs = {
        "pending": sum_of(lit(1)),
        "oldest_pending": least_of(col("msg_time")),
    }
    end_offset_aggs = {"last_offset": greatest_of(col("msg_offset"))}
    cells = aggregate_cells(
        positions,
        in_topics(messages),
        PARTITION_COLUMNS,
        offset_axis(),
        backlog_aggs | end_offset_aggs,
    )
    backlog = with_totals_from_cells(
        positions, cells, PARTITION_COLUMNS, offset_axis(), backlog_aggs
    )
    backlog = backlog.withColumnRenamed("msg_offset", "committed_offset")
    cell_last_offsets = cells.select(
        *PARTITION_COLUMNS, col("last_offset").alias("msg_offset")
    )
    group_partitions = expand_to_partitions(
        commits.select("group_id").distinct(), cell_last_offsets
    )
    offset_lag = col("end_offset") - col("committed_offset")
    return group_partitions.join(backlog, list(GROUP_PARTITION_KEY), "left").select(
        *GROUP_PARTITION_KEY,
        "committed_offset",
        "end_offset",
        when(offset_lag < 0, 0).otherwise(offset_lag).alias("offset_lag"),
        "pending",
        "oldest_pending",
    )


def retention_horizon(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Report how much of each zone-topic partition all groups have consumed, and which group is the slowest.

    In a partition where no group has committed, nothing counts as consumed.
    """
    messages = in_topics(messages)
    slowest = F.min(struct("next_offset", "group_id"))
    horizons = (
        get_latest_commits(commits)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            slowest["group_id"].alias("slowest_group"),
            slowest["next_offset"].alias("horizon"),
        )
    )
    is_consumed = col("msg_offset") < col("horizon")
    return (
        join_lookup(messages, horizons, PARTITION_COLUMNS, "left")
        .groupBy(*PARTITION_COLUMNS, "slowest_group", "horizon")
        .agg(
            count_if(is_consumed).alias("expirable_messages"),
            zero_if_null(F.sum(when(is_consumed, value_bytes()))).alias(
                "expirable_bytes"
            ),
            (count("*") - count_if(is_consumed)).alias("needed_messages"),
        )
    )


def blocking_messages(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Find the first unconsumed poison message (one that is not a JSON object) for each group and partition.

    A consumer that fails on such a message hits it again after every restart. The result also counts the
    pending messages before and after it.
    """
    messages = in_topics(messages)
    positions = checkpoint(in_topics(get_latest_commits(commits)))
    # Skip parsing the messages that every group has already consumed, since they cannot block any group.
    min_offsets = positions.groupBy(*PARTITION_COLUMNS).agg(
        F.min("next_offset").alias("next_offset")
    )
    unconsumed = validate(get_messages_from_offsets(messages, min_offsets), ())
    poison_offset = when(col("reason") != WRONG_TYPE, col("msg_offset"))
    backlog = _with_totals_from_offset(
        positions,
        "next_offset",
        unconsumed,
        pending=sum_of(lit(1)),
        blocking_offset=least_of(poison_offset),
        blocker=least_of(
            when(poison_offset.isNotNull(), struct("msg_offset", "reason"))
        ),
    )
    blocked = backlog.filter(col("blocking_offset").isNotNull())
    blocked_counts = _with_totals_from_offset(
        blocked, "blocking_offset", messages, held_up=sum_of(lit(1))
    )
    return blocked_counts.select(
        *GROUP_PARTITION_KEY,
        "blocking_offset",
        "blocker.reason",
        (col("pending") - col("held_up")).alias("messages_before"),
        (col("held_up") - 1).alias("messages_behind"),
    )


def subscriber_outages(
    commits: DataFrame, messages: DataFrame, max_gap_seconds: int = 1800
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between a group's commits, and count the messages produced in each."""
    # An outage cannot fit inside one period of max_gap_seconds, so only each period's first and last commit are needed.
    periods = commits.groupBy(
        "group_id", period_index(col("committed_at"), max_gap_seconds).alias("period")
    ).agg(
        F.min("committed_at").alias("silent_to"),
        F.max("committed_at").alias("last_commit"),
    )
    previous_commit = lag("last_commit").over(
        Window.partitionBy("group_id").orderBy("period")
    )
    outages = periods.select(
        "group_id", previous_commit.alias("silent_from"), "silent_to"
    ).filter(col("silent_to") - col("silent_from") > seconds(max_gap_seconds))
    bounds = (col("silent_from") + microsecond(), col("silent_to") + microsecond())
    # The count spans all partitions, so a single task computes the running totals, but over only one row per minute.
    return with_count_between(
        outages, in_topics(messages), (), time_axis(), bounds, "backlog"
    )


def commit_rewinds(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Find the commits that rewound a group's offset, and count the messages redelivered as a result."""
    # Commits with the same timestamp are taken in ascending offset order, so only the lowest can be a rewind.
    offset_ranges = commits.groupBy(*GROUP_PARTITION_KEY, "committed_at").agg(
        F.min("next_offset").alias("lowest"), F.max("next_offset").alias("highest")
    )
    pairs = neighbours(
        offset_ranges,
        GROUP_PARTITION_KEY,
        "committed_at",
        period_index(col("committed_at"), 600),
    )
    rewinds = pairs.filter(col("lowest") < col("previous_highest")).select(
        *GROUP_PARTITION_KEY,
        "committed_at",
        col("previous_highest").alias("from_offset"),
        col("lowest").alias("to_offset"),
    )
    bounds = (col("to_offset"), col("from_offset"))
    return with_count_between(
        rewinds, messages, PARTITION_COLUMNS, offset_axis(), bounds, "replayed"
    )
