"""Streaming jobs that consume the message log and update their results incrementally."""

from pyspark.sql import DataFrame, SparkSession

from zonalog.operators import subscriptions
from zonalog.operators.decoding import decode, in_topics, value_bytes
from zonalog.schema import PERSON_KEY, POSITION_COLUMNS
from zonalog.sources.logs import EARLIEST, FolderLog
from zonalog.sources.tables import read_table, stream_table, table_path
from zonalog.streaming import monitors
from zonalog.streaming.analytics import LiveAnalytics
from zonalog.streaming.live_table import SnapshotTable
from zonalog.streaming.retries import RetryDeduplicator
from zonalog.streaming.running import await_queries
from zonalog.streaming.unmatched import SendMatcher
from zonalog.workspace import checkpoint, new_shared_path


def _read_zone_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_topics(stream_table(spark, data_dir, "zone_messages"))


def live_analytics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain streaming record counts per zone and mean income per state, and return the top rows displayed."""
    log = FolderLog(spark, table_path(data_dir, "zone_messages"))
    analytics = LiveAnalytics.subscribe(
        log, output or new_shared_path(spark, "live"), start=EARLIEST
    )
    await_queries(*analytics.start())
    return analytics.display()


def live_result_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run both live aggregations over the log and return the results displayed after each micro-batch."""
    output = output or new_shared_path(spark, "live-history")
    analytics = LiveAnalytics(
        _read_zone_message_stream(spark, data_dir), output, show=None, keep_history=True
    )
    await_queries(*analytics.start())
    return analytics.display_history()


def subscribe_from_join_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Start each subscriber from the latest offsets at its join time, and count delivered and skipped messages."""
    subscribers = subscriptions.distinct_subscribers(
        read_table(spark, data_dir, "subscribers")
    )
    log = read_table(spark, data_dir, "zone_messages")
    starting_offsets = checkpoint(subscriptions.get_starting_offsets(subscribers, log))

    def update_counts(counts: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        return subscriptions.merge_delivery_counts(
            counts, subscriptions.delivery_counts(batch, starting_offsets)
        )

    messages = _read_zone_message_stream(spark, data_dir).select(*POSITION_COLUMNS)
    output_dir = output or new_shared_path(spark, "subscriptions")
    return SnapshotTable(
        "subscriptions",
        messages,
        output_dir,
        subscriptions.DELIVERY_SCHEMA,
        update_counts,
    ).catch_up()


def ingest_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report ingestion progress per partition: message count, latest offset and the record id at that offset."""
    return monitors.ingest_progress(
        _read_zone_message_stream(spark, data_dir),
        output or new_shared_path(spark, "progress"),
    ).catch_up()


def ingest_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each micro-batch's message count and processing rate, across restarts, to help size a consumer."""
    table = monitors.ingest_progress(
        _read_zone_message_stream(spark, data_dir),
        output or new_shared_path(spark, "progress"),
    )
    await_queries(table.start())
    return table.progress.read().filter("messages > 0")


def stream_zone_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain per-minute message and byte counts for each zone topic."""
    return monitors.zone_throughput(
        _read_zone_message_stream(spark, data_dir),
        output or new_shared_path(spark, "throughput"),
    ).catch_up()


def stream_sliding_income(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain mean income per state over a one-hour window that slides every 15 minutes."""
    return monitors.sliding_income(
        _read_zone_message_stream(spark, data_dir),
        output or new_shared_path(spark, "sliding"),
    ).catch_up()


def stream_current_income(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest record per person, and compute mean income per state over people rather than messages."""
    return monitors.current_income(
        _read_zone_message_stream(spark, data_dir),
        output or new_shared_path(spark, "people"),
    ).catch_up()


def stream_run_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize producer activity for each run label."""
    return monitors.run_sessions(
        _read_zone_message_stream(spark, data_dir),
        output or new_shared_path(spark, "sessions"),
    ).catch_up()


def stream_reject_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the invalid payload rate per topic and alert when it exceeds 5%."""
    return monitors.reject_alerts(
        _read_zone_message_stream(spark, data_dir),
        output or new_shared_path(spark, "alerts"),
    ).catch_up()


def stream_run_completion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track how many of the expected ids have arrived for each run label."""
    runs = read_table(spark, data_dir, "producer_runs")
    output_dir = output or new_shared_path(spark, "completion")
    return monitors.run_completion(
        _read_zone_message_stream(spark, data_dir), output_dir, runs
    ).catch_up()


def approx_distinct_people(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct people per state using bounded memory."""
    return monitors.distinct_people(
        _read_zone_message_stream(spark, data_dir),
        output or new_shared_path(spark, "distinct"),
    ).catch_up()


def approx_income_quantiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the median and tail quantiles of income per state using bounded memory."""
    return monitors.income_quantiles(
        _read_zone_message_stream(spark, data_dir),
        output or new_shared_path(spark, "quantiles"),
    ).catch_up()


def stream_drop_retries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop duplicates caused by producer retries and return the deduplicated messages."""
    deduplicator = RetryDeduplicator(
        _read_zone_message_stream(spark, data_dir),
        output or new_shared_path(spark, "once"),
    )
    await_queries(deduplicator.start())
    deduplicated = decode(deduplicator.read(), PERSON_KEY)
    return deduplicated.select(
        *POSITION_COLUMNS, "msg_time", value_bytes().alias("value_bytes"), *PERSON_KEY
    )


def stream_unmatched_sends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match sends to messages on all topics, and return the sends with no matching message within two minutes."""
    sends, messages = (
        stream_table(spark, data_dir, name) for name in ("send_log", "zone_messages")
    )
    matcher = SendMatcher(
        sends, messages, output or new_shared_path(spark, "unmatched")
    )
    await_queries(matcher.start())
    return matcher.read()
