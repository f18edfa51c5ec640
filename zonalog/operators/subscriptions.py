"""Subscriber offset tracking and selection of unread messages.

A position is a partition and a ``next_offset``: the first unread offset in that partition.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, lower, struct

from zonalog.functions.basics import array_of, zero_if_null
from zonalog.functions.text import strip_whitespace
from zonalog.operators.decoding import in_topics
from zonalog.operators.joining import join_lookup
from zonalog.operators.ordered import (
    least_of,
    offset_axis,
    sum_of,
    time_axis,
    with_totals_from,
)
from zonalog.schema import PARTITION_COLUMNS
from zonalog.vocabulary import ZONE_TOPICS

SUBSCRIBER_KEY = ("demo_id", "subscriber")
GROUP_PARTITION_KEY = ("group_id", *PARTITION_COLUMNS)
DELIVERY_SCHEMA = (
    "demo_id string, subscriber string, topic string, msg_partition int, first_offset bigint, received bigint, "
    "skipped bigint"
)


def distinct_subscribers(start_events: DataFrame) -> DataFrame:
    """Deduplicate archiver start events by label and trimmed, lowercased name, keeping the earliest ``joined_at``."""
    normalized_name = lower(strip_whitespace(col("consumer_name")))
    return start_events.groupBy("demo_id", normalized_name.alias("subscriber")).agg(
        F.min("joined_at").alias("joined_at")
    )


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset: its highest message offset plus one."""
    return messages.groupBy(*PARTITION_COLUMNS).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def expand_to_partitions(consumers: DataFrame, messages: DataFrame) -> DataFrame:
    """Expand each consumer to one row per non-empty zone topic partition, with that partition's ``end_offset``."""
    end_offsets = get_end_offsets(in_topics(messages)).withColumnRenamed(
        "next_offset", "end_offset"
    )
    return consumers.withColumn("topic", explode(array_of(ZONE_TOPICS))).join(
        end_offsets, "topic"
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if it is a rewind. The highest offset breaks ties."""
    latest = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy(*GROUP_PARTITION_KEY).agg(
        latest["next_offset"].alias("next_offset")
    )


def get_starting_offsets(subscribers: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each subscriber's starting offset in every partition.

    This is ``first_offset``, the lowest offset sent at or after ``joined_at``, or the partition's end offset if
    nothing has been sent since.
    """
    join_times = expand_to_partitions(subscribers, messages).withColumnRenamed(
        "joined_at", "msg_time"
    )
    aggregations = {"first_offset": least_of(col("msg_offset"))}
    first_offsets = with_totals_from(
        join_times, in_topics(messages), PARTITION_COLUMNS, time_axis(), aggregations
    )
    next_offset = coalesce("first_offset", "end_offset").alias("next_offset")
    return first_offsets.select(
        *SUBSCRIBER_KEY, *PARTITION_COLUMNS, "first_offset", next_offset
    )


def get_messages_from_offsets(
    messages: DataFrame, positions: DataFrame, others: Literal["drop", "keep"] = "drop"
) -> DataFrame:
    """Return the messages at or after each position. ``others`` keeps or drops partitions without a position."""
    joined = join_lookup(
        messages, positions, PARTITION_COLUMNS, "left" if others == "keep" else "inner"
    )
    next_offset = col("next_offset")
    return joined.filter(
        next_offset.isNull() | (col("msg_offset") >= next_offset)
    ).drop("next_offset")


def delivery_counts(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Count messages received (at or after the starting offset) and skipped, per subscriber and partition.

    Messages are aggregated once per offset range, regardless of the number of subscribers.
    """
    start_offsets = positions.select(
        *SUBSCRIBER_KEY, *PARTITION_COLUMNS, col("next_offset").alias("msg_offset")
    )
    aggregations = {
        "first_offset": least_of(col("msg_offset")),
        "received": sum_of(lit(1)),
    }
    received_counts = with_totals_from(
        start_offsets, messages, PARTITION_COLUMNS, offset_axis(), aggregations
    )
    received = zero_if_null("received")
    skipped = col("count") - zero_if_null("received")
    return join_lookup(
        received_counts, messages.groupBy(*PARTITION_COLUMNS).count(), PARTITION_COLUMNS
    ).select(
        *SUBSCRIBER_KEY,
        *PARTITION_COLUMNS,
        "first_offset",
        received.alias("received"),
        skipped.alias("skipped")
    )


def merge_delivery_counts(counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Combine the ``delivery_counts`` of two parts of a log."""
    return (
        counts.unionByName(new_counts)
        .groupBy(*SUBSCRIBER_KEY, *PARTITION_COLUMNS)
        .agg(
            F.min("first_offset").alias("first_offset"),
            *(F.sum(name).alias(name) for name in ("received", "skipped"))
        )
    )
