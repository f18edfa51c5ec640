"""Match the sends stream against the messages stream to find unmatched sends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from zonalog.functions.routing import key_for_id
from zonalog.functions.times import period_index, seconds
from zonalog.sources.folders import Folder
from zonalog.streaming.hourly import HourlyTable, get_hour_buckets
from zonalog.streaming.running import RunningQuery, start_query

_OUTPUTS = ("arrivals", "waiting", "matched_later")
_ARRIVALS_SCHEMA = "topic string, msg_key binary, period bigint, first_time timestamp_ntz, last_time timestamp_ntz"
_SEND_SCHEMA = "run_id bigint, id_persona bigint, topic string, sent_at timestamp_ntz, send_error string"
_SEND_COLUMNS = ("run_id", "id_persona", "topic", "sent_at", "send_error")


class SendMatcher:
    """Tracks sends that have no message with the same topic and key within the delivery timeout.

    Either side may arrive arbitrarily late, which rules out a watermarked stream-stream join. Instead, each
    micro-batch stores the first and last message time per topic, key and period (a tumbling window the length of
    the timeout). A send is matched if and only if the last message in its own period is at or after the send time,
    or the first message in the next period is within the timeout. Sends are therefore never joined to individual
    messages, even for hot keys.

    All tables are append-only. Each micro-batch appends its unmatched sends and any previously pending sends that
    it matches, and reads only the hour buckets near its own sends and messages.
    """

    def __init__(
        self,
        sends: DataFrame,
        messages: DataFrame,
        folder: str,
        timeout_seconds: int = 120,
    ):
        keyed_messages = messages.filter(col("msg_key").isNotNull()).select(
            "topic", "msg_key", "msg_time"
        )
        self._events = sends.select(*_SEND_COLUMNS).unionByName(
            keyed_messages, allowMissingColumns=True
        )
        self._folder = Folder(sends.sparkSession, folder)
        self._timeout = timeout_seconds
        arrivals_dir, waiting_dir, matched_later_dir = (
            self._folder / name for name in _OUTPUTS
        )
        self._arrivals = HourlyTable(arrivals_dir, _ARRIVALS_SCHEMA, "first_time")
        self._waiting = HourlyTable(waiting_dir, _SEND_SCHEMA, "sent_at")
        self._matched_later = HourlyTable(matched_later_dir, _SEND_SCHEMA, "sent_at")

    def start(self, follow: bool = False) -> RunningQuery:
        return start_query(
            self._events,
            "unmatched_sends",
            self._folder,
            _OUTPUTS,
            self._store,
            follow=follow,
        )

    def read(self) -> DataFrame:
        """Return the sends that are unmatched as of the last micro-batch, including the most recent sends."""
        return self._waiting.read().subtract(self._matched_later.read())

    def _period(self, time_col: str) -> Column:
        return period_index(col(time_col), self._timeout)

    def _without_match(self, sends: DataFrame, arrivals: DataFrame) -> DataFrame:
        arrivals = arrivals.withColumnRenamed("topic", "msg_topic")
        sent_at = col("sent_at")
        same_key = (col("topic") == col("msg_topic")) & (
            key_for_id(col("id_persona")) == col("msg_key")
        )
        in_same_period = (self._period("sent_at") == col("period")) & (
            col("last_time") >= sent_at
        )
        in_next_period = (self._period("sent_at") + 1 == col("period")) & (
            col("first_time") - sent_at <= seconds(self._timeout)
        )
        return sends.join(arrivals, same_key & in_same_period, "left_anti").join(
            arrivals, same_key & in_next_period, "left_anti"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        events = batch_df.persist()
        try:
            arrivals = (
                events.filter(col("msg_key").isNotNull())
                .groupBy("topic", "msg_key", self._period("msg_time").alias("period"))
                .agg(
                    F.min("msg_time").alias("first_time"),
                    F.max("msg_time").alias("last_time"),
                )
            )
            self._arrivals.add(arrivals, batch_id)

            # Arrivals are bucketed by first_time, which is at most two timeouts away from any matching send.
            margin = 2 * self._timeout
            if batch_id > 0:
                new_arrivals = self._arrivals.read([batch_id])
                pending = self._waiting.during(
                    get_hour_buckets(new_arrivals, col("first_time"), margin),
                    before=batch_id,
                )
                self._matched_later.add(
                    pending.subtract(self._without_match(pending, new_arrivals)),
                    batch_id,
                )
            sends = events.filter(col("msg_key").isNull()).select(*_SEND_COLUMNS)
            candidates = self._arrivals.during(
                get_hour_buckets(sends, col("sent_at"), margin), before=batch_id + 1
            )
            self._waiting.add(
                self._without_match(sends.distinct(), candidates), batch_id
            )
        finally:
            events.unpersist()
