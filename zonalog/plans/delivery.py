"""Jobs that audit delivery from producer to subscriber: sends, log offsets and offset commits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from zonalog.functions.times import to_utc_ntz
from zonalog.operators import (
    consumers,
    latency,
    log_health,
    sending,
    subscriptions,
    totals,
)
from zonalog.operators.decoding import in_topics, value_bytes
from zonalog.schema import POSITION_COLUMNS
from zonalog.sources.tables import read_table
from zonalog.workspace import new_shared_path, save_table


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def sent_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's total and failed sends for each of the five zone topics."""
    return sending.sent_by_topic(
        *_read_tables(spark, data_dir, "producer_runs", "send_log")
    )


def sent_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's cumulative sends per zone at every 1,000th id."""
    return sending.running_totals(read_table(spark, data_dir, "send_log"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's completeness, errors, elapsed time and acknowledgement latency."""
    return sending.run_summary(
        *_read_tables(spark, data_dir, "producer_runs", "send_log")
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sends against the log to find messages that were acknowledged but lost."""
    return sending.delivery_audit(
        *_read_tables(spark, data_dir, "send_log", "zone_messages")
    )


def sent_versus_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare send counts with the message counts seen by analytics, per run label and topic."""
    return sending.sent_versus_counted(
        *_read_tables(spark, data_dir, "producer_runs", "send_log", "zone_messages")
    )


def trace_messages_to_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each message to the producer run that sent it, to distinguish reruns that share a label."""
    return sending.trace_to_runs(
        *_read_tables(spark, data_dir, "zone_messages", "send_log", "producer_runs")
    )


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each label's ranges of expected ids that are missing from the log, so they can be resent."""
    runs, messages = _read_tables(spark, data_dir, "producer_runs", "zone_messages")
    return sending.missing_id_ranges(runs, in_topics(messages))


def topic_to_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each topic in the log to its zone, exposing traffic on unmapped topics."""
    return totals.messages_by_topic(read_table(spark, data_dir, "zone_messages"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing offsets that a consumer configured to tolerate data loss would silently skip."""
    return log_health.offset_gaps(read_table(spark, data_dir, "zone_messages"))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-order messages that are more than ten minutes older than a preceding message in their partition."""
    return log_health.late_messages(
        in_topics(read_table(spark, data_dir, "zone_messages"))
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lateness percentiles per zone topic, to help choose a watermark delay."""
    return log_health.lateness_profile(
        in_topics(read_table(spark, data_dir, "zone_messages"))
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message and byte skew across each topic's partitions, along with the hottest key."""
    return log_health.partition_skew(read_table(spark, data_dir, "zone_messages"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys using bounded memory, such as those caused by a producer in a restart loop."""
    return log_health.hot_keys(read_table(spark, data_dir, "zone_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each consumer group's lag per partition."""
    return consumers.consumer_lag(
        *_read_tables(spark, data_dir, "offset_commits", "zone_messages")
    )


def retention_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each partition all groups have consumed and can be expired, and the slowest group."""
    return consumers.retention_horizon(
        *_read_tables(spark, data_dir, "offset_commits", "zone_messages")
    )


def blocking_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the poison message that would block each group's strict consumer after every restart."""
    return consumers.blocking_messages(
        *_read_tables(spark, data_dir, "offset_commits", "zone_messages")
    )


def subscriber_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of over 30 minutes in which a group made no commits, and the backlog that built up."""
    return consumers.subscriber_outages(
        *_read_tables(spark, data_dir, "offset_commits", "zone_messages")
    )


def end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure send-to-commit latency per consumer group and day."""
    return latency.commit_latency(
        *map(
            in_topics, _read_tables(spark, data_dir, "offset_commits", "zone_messages")
        )
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a group's offset, and count the redelivered messages."""
    return consumers.commit_rewinds(
        *_read_tables(spark, data_dir, "offset_commits", "zone_messages")
    )


def resume_from_commits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deliver each group's retained messages since its last commit, and only then save its new offsets.

    Under ``output``, ``pending`` holds the messages with their raw key and value, and ``offset_commits.parquet``
    holds the new commits, ready to be appended to the ``offset_commits`` table.
    """
    output = output or new_shared_path(spark, "resume")
    commits, messages = map(
        in_topics, _read_tables(spark, data_dir, "offset_commits", "zone_messages")
    )
    unread_messages = subscriptions.get_messages_from_offsets(
        messages, subscriptions.get_latest_commits(commits)
    )
    pending = save_table(
        unread_messages.withColumn("value_bytes", value_bytes()), f"{output}/pending"
    )
    pending.groupBy(*subscriptions.GROUP_PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("next_offset"),
        to_utc_ntz(current_timestamp()).alias("committed_at"),
    ).write.parquet(f"{output}/offset_commits.parquet")
    return pending.select("group_id", *POSITION_COLUMNS, "msg_time", "value_bytes")
