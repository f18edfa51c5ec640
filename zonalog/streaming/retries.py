"""Remove duplicate messages caused by producer retries from a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from zonalog.functions.basics import DIGEST_COLUMNS, digest
from zonalog.schema import MESSAGE_SCHEMA
from zonalog.sources.folders import Folder
from zonalog.streaming.hourly import HourlyTable, get_hour_buckets
from zonalog.streaming.running import RunningQuery, start_query

_DEDUP_COLUMNS = ("topic", "msg_time", "msg_key", "msg_value")
_MESSAGES_OUTPUT = "messages"


class RetryDeduplicator:
    """Deduplicates messages across batches and restarts, regardless of how late a duplicate arrives.

    Duplicates share a topic, key, value and timestamp. ``dropDuplicates`` would need unbounded state and would
    shuffle all duplicates of a message to a single task. Instead, each batch is partially aggregated before the
    shuffle and anti-joined with earlier output. Duplicates share a timestamp, so only the batch's hours are read.
    """

    def __init__(self, messages: DataFrame, folder: str):
        self._messages = messages
        self._folder = Folder(messages.sparkSession, folder)
        schema = ", ".join(
            [MESSAGE_SCHEMA, *(f"{column} bigint" for column in DIGEST_COLUMNS)]
        )
        self._passed = HourlyTable(self._folder / _MESSAGES_OUTPUT, schema, "msg_time")

    def start(self, follow: bool = False) -> RunningQuery:
        return start_query(
            self._messages,
            "drop_retries",
            self._folder,
            [_MESSAGES_OUTPUT],
            self._store,
            follow=follow,
        )

    def read(self) -> DataFrame:
        """Return the deduplicated messages, each with the partition and offset of one of its occurrences."""
        return self._passed.read().drop(*DIGEST_COLUMNS)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = (
            batch_df.groupBy(*_DEDUP_COLUMNS)
            .agg(
                min_by("msg_partition", "msg_offset").alias("msg_partition"),
                F.min("msg_offset").alias("msg_offset"),
            )
            .select("*", *digest(_DEDUP_COLUMNS))
        )
        if batch_id > 0:
            existing_df = self._passed.during(
                get_hour_buckets(batch_df, col("msg_time")), before=batch_id
            )
            deduped_df = deduped_df.join(
                existing_df, ["msg_time", *DIGEST_COLUMNS], "left_anti"
            )
        self._passed.add(deduped_df, batch_id)
