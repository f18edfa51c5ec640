"""Outbox publisher that isolates failures by topic, so an outage of one topic neither blocks others nor loses data."""

import logging
import time
import zlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from zonalog.operators.encoding import encode, assign_topics
from zonalog.schema import FIELD_NAMES, person_schema
from zonalog.sources.folders import Folder, read_parquet
from zonalog.sources.logs import MessageLog
from zonalog.sources.manifests import ManifestStore, batch_name
from zonalog.streaming.producer import PublishReport
from zonalog.streaming.running import start_query, await_queries
from zonalog.vocabulary import ZONE_TOPICS

logger = logging.getLogger(__name__)

_RECORDS_SCHEMA = person_schema(id_persona="bigint")
_ROUTED = "routed"
_SENT = "sent"
_FAILED = "failed"
_RESENT = "resent"


class OutboxPublisher:
    """Publishes each micro-batch per topic, and persists failed records with their error for retry on the next pass.

    Delivery to an atomic log is exactly-once, even across crashes. Delivery to Kafka is at-least-once, because a
    failed send may have been partially written. ``progress`` counts the records delivered per topic in the current pass.
    """

    def __init__(self, records: DataFrame, log: MessageLog, folder: str):
        self._records = records
        self._log = log
        self._spark = records.sparkSession
        self._folder = Folder(self._spark, folder)
        self._routed, self._failed = ManifestStore(
            self._folder / _ROUTED
        ), ManifestStore(self._folder / _FAILED)
        self.progress = dict.fromkeys(ZONE_TOPICS, 0)
        self._failures = 0

    def run_pass(self) -> PublishReport:
        """Retry failed sends, then publish all new records. Return the sent and failed counts for this pass."""
        start_time = time.monotonic()
        self.progress, self._failures = dict.fromkeys(ZONE_TOPICS, 0), 0
        for send_id in self._pending():
            records = self._read(self._failed, [send_id])
            ((topic, count),) = records.groupBy("topic_destino").count().collect()
            if self._try_to_send(records, topic, count, send_id) is None:
                (self._folder / _RESENT / send_id).create()
        await_queries(
            start_query(self._records, "outbox", self._folder, [_ROUTED], self._publish)
        )
        report = PublishReport(
            dict(self.progress), self._failures, time.monotonic() - start_time
        )
        logger.info("%s", report)
        return report

    def failed(self) -> DataFrame:
        """Return the records pending retry, each with its ``send_error``."""
        return self._read(self._failed, self._pending(), "send_error string")

    def resent(self) -> DataFrame:
        """Return the records that initially failed and were delivered on retry."""
        return self._read(self._failed, (self._folder / _RESENT).names())

    def unroutable(self) -> DataFrame:
        """Return the records that were not published because their id is null."""
        return self._read(self._routed, self._routed.names()).filter(
            isnull("id_persona")
        )

    def _pending(self) -> list[str]:
        return sorted({*self._failed.names()} - {*(self._folder / _RESENT).names()})

    def _read(
        self, store: ManifestStore, names: list[str], *extra_fields: str
    ) -> DataFrame:
        return read_parquet(
            self._spark,
            store.paths_of(names),
            ", ".join([_RECORDS_SCHEMA, *extra_fields]),
        )

    def _try_to_send(
        self, records: DataFrame, topic: str, count: int, send_id: str
    ) -> str | None:
        """Append the records to the log. Return the error message on failure, or None on success."""
        try:
            self._log.append(
                encode(records),
                token=f"{zlib.crc32(self._folder.path.encode()):08x}-{send_id}",
            )
        except Exception as error:
            self._failures += count
            logger.warning("%d sends to %s failed: %s", count, topic, error)
            return f"{type(error).__name__}: {error}"
        self.progress[topic] += count
        logger.info("delivered so far: %s", self.progress)
        return None

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sort by topic so that each send can skip the other topics' data when reading the batch.
        sorted_df = (
            assign_topics(batch_df)
            .select(*FIELD_NAMES)
            .sortWithinPartitions("topic_destino")
        )
        self._routed.add_once(batch_name(batch_id), sorted_df.write.parquet)
        routed_df = self._read(self._routed, [batch_name(batch_id)]).filter(
            isnotnull("id_persona")
        )
        for topic, count in sorted(
            routed_df.groupBy("topic_destino").count().collect()
        ):
            send_id = f"{batch_name(batch_id)}-{topic}"
            records = routed_df.filter(col("topic_destino") == topic)
            if (self._folder / _SENT / send_id).exists() or (
                self._folder / _FAILED / send_id
            ).exists():
                continue
            error = self._try_to_send(records, topic, count, send_id)
            if error is None:
                (self._folder / _SENT / send_id).create()
            else:
                self._failed.add_once(
                    send_id, records.withColumn("send_error", lit(error)).write.parquet
                )
