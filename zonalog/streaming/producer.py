"""Producer that routes person records to topics and publishes them as keyed JSON messages."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from zonalog.operators.encoding import encode, assign_topics
from zonalog.sources.logs import MessageLog
from zonalog.vocabulary import ZONE_TOPICS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Counts of the messages sent to a log. ``failed`` is None when the broker may have accepted a partial write."""

    sent_by_topic: dict[str, int]
    failed: int | None
    elapsed_seconds: float

    def __str__(self) -> str:
        topics = ", ".join(
            f"{topic}: {count}" for topic, count in self.sent_by_topic.items()
        )
        total = sum(self.sent_by_topic.values())
        failed = "an unknown number" if self.failed is None else self.failed
        return f"sent {total} ({topics}); {failed} failed; {self.elapsed_seconds:.2f} s"


class PublishError(RuntimeError):
    """Raised when messages cannot be written to the log."""

    def __init__(self, report: PublishReport):
        super().__init__(f"publishing failed: {report}")
        self.report = report


def publish(records: DataFrame, log: MessageLog, unroutable_path: str) -> PublishReport:
    """Route and publish the records that have an id, and write the rest to a new table at ``unroutable_path``."""
    has_id = col("id_persona").isNotNull()
    records.filter(~has_id).write.parquet(unroutable_path)
    start_time = time.monotonic()
    messages = encode(assign_topics(records.filter(has_id)))
    try:
        written_counts = log.append(messages)
    except Exception as error:
        count_exprs = (
            count_if(col("topic") == topic).alias(topic) for topic in ZONE_TOPICS
        )
        sent_counts = messages.agg(*count_exprs).first().asDict()
        failed_count = sum(sent_counts.values()) if log.is_atomic else None
        raise PublishError(
            PublishReport(sent_counts, failed_count, time.monotonic() - start_time)
        ) from error
    report = PublishReport(
        {topic: written_counts[topic] for topic in ZONE_TOPICS},
        0,
        time.monotonic() - start_time,
    )
    logger.info("%s", report)
    return report
