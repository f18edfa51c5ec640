"""Persist per-batch message counts and throughput from Spark's streaming query progress events."""

import json
import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from zonalog.sources.compaction import TextFiles, compact
from zonalog.sources.folders import Folder, read_parquet
from zonalog.sources.manifests import ManifestStore, batch_name

logger = logging.getLogger(__name__)

PROGRESS_SCHEMA = (
    "batch_id bigint, run_id string, started_at timestamp_ntz, messages bigint, seconds double, "
    "writing_seconds double, messages_per_second double"
)
_METRIC_NAME = "zonalog_progress"
_LAST_REPORT_TIMEOUT_SECONDS = 60


def observe_message_count(messages: DataFrame) -> DataFrame:
    """Attach a row count metric for the progress table. Spark's ``numInputRows`` would include other topics."""
    return messages.observe(_METRIC_NAME, count("*").alias("messages"))


def is_batch_report(progress: StreamingQueryProgress) -> bool:
    """Return whether a progress update describes a completed batch rather than an idle trigger."""
    return "addBatch" in progress.durationMs


class ProgressTable:
    """Stores one row per micro-batch of the query that owns a folder. ``run_id`` distinguishes the query's restarts.

    Spark reports progress after committing a batch, so the table is never ahead of the checkpoint. If the process is
    killed between the commit and the progress event, that batch has no row.
    """

    def __init__(self, folder: Folder):
        self.store = ManifestStore(folder / "progress")
        self._spark = folder.spark

    def add(self, progress: StreamingQueryProgress) -> None:
        metrics = progress.observedMetrics.get(_METRIC_NAME)
        message_count = (
            progress.numInputRows if metrics is None else metrics["messages"]
        )
        seconds = max(progress.durationMs["triggerExecution"], 1) / 1000
        line = (
            json.dumps(
                {
                    "batch_id": progress.batchId,
                    "run_id": str(progress.runId),
                    "started_at": progress.timestamp.removesuffix("Z"),
                    "messages": message_count,
                    "seconds": seconds,
                    "writing_seconds": progress.durationMs["addBatch"] / 1000,
                    "messages_per_second": message_count / seconds,
                }
            )
            + "\n"
        )
        self.store.add_once(
            batch_name(progress.batchId),
            lambda path: Folder(self._spark, path).write_text(line),
        )
        logger.info(
            "%s took %d messages in %.2f s as batch %d",
            progress.name,
            message_count,
            seconds,
            progress.batchId,
        )

    def compact(self) -> None:
        compact(self.store, {"": TextFiles()})

    def read(self) -> DataFrame:
        if paths := self.store.paths():
            return self._spark.read.json(paths, PROGRESS_SCHEMA, mode="FAILFAST")
        return read_parquet(self._spark, [], PROGRESS_SCHEMA)


class ProgressListener(StreamingQueryListener):
    """Records the next run of the named query in a progress table, then unregisters itself from the session."""

    def __init__(self, spark: SparkSession, query_name: str, table: ProgressTable):
        self._streams = spark.streams
        self._query_name = query_name
        self._table = table
        self._run_id = None
        self._ended = threading.Event()
        self._streams.addListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name and self._run_id is None:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if str(event.progress.runId) == str(self._run_id) and is_batch_report(
            event.progress
        ):
            self._table.add(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self.detach()

    def detach(self) -> None:
        self._streams.removeListener(self)
        self._ended.set()

    def wait(self) -> None:
        """Wait for the final event of a terminated query. Spark delivers listener events on a separate thread."""
        if not self._ended.wait(_LAST_REPORT_TIMEOUT_SECONDS):
            logger.warning(
                "the last batches of %s may be missing from its progress table",
                self._query_name,
            )
