"""Fan out archiving to multiple subscribers while reading and parsing each message only once."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from zonalog.sources.folders import Folder
from zonalog.sources.logs import EARLIEST, MessageLog
from zonalog.streaming.archiver import Archive, Subscriber, Upkeep
from zonalog.streaming.ledger import Ledger
from zonalog.streaming.running import RunningQuery, await_queries
from zonalog.workspace import run_concurrently

logger = logging.getLogger(__name__)


class SharedArchiver:
    """Runs one query that writes the ledger in ``<root>/shared``, which each subscriber consumes with its own cursor.

    A failed or paused subscriber lags without affecting the others. When resumed or newly added, it backfills from
    the ledger, even if the log no longer retains those messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        subscribers: Iterable[Subscriber],
        compression: str | None = None,
        upkeep: Upkeep = Upkeep(),
    ):
        self.ledger = Ledger(Folder(spark, root) / "shared")
        self.archives = {
            sub: Archive(spark, root, sub, compression, upkeep, self.ledger)
            for sub in subscribers
        }
        self.failures: dict[Subscriber, Exception] = {}
        self._spark = spark
        self._upkeep = upkeep
        self._paused: set[Subscriber] = set()

    def pause(self, subscriber: Subscriber) -> None:
        """Pause delivery to a subscriber, starting with the next batch."""
        self._paused.add(subscriber)

    def resume(self, subscriber: Subscriber) -> None:
        """Resume a paused or failed subscriber. It catches up on the next batch."""
        self._paused.discard(subscriber)
        self.failures.pop(subscriber, None)

    def subscribe(
        self, log: MessageLog, start: str = EARLIEST, follow: bool = False
    ) -> RunningQuery:
        """Backfill active subscribers from the ledger, then start or resume consuming the log's zone topics."""
        self._deliver()
        messages = log.stream(start=start, reader_folder=self.ledger.folder.path)
        return self.ledger.start(messages, self._deliver, follow)

    def run(self, log: MessageLog, start: str = EARLIEST, follow: bool = False) -> None:
        """Subscribe and wait for the query to terminate, then raise the first subscriber failure, if any."""
        await_queries(self.subscribe(log, start, follow))
        for error in self.failures.values():
            raise error

    def _catch_up(self, subscriber: Subscriber) -> None:
        try:
            self.archives[subscriber].catch_up()
        except Exception as error:
            logger.error(
                "%s has failed and is left behind: %s", subscriber.group_id, error
            )
            self.failures[subscriber] = error

    def _deliver(self) -> None:
        active = [
            sub
            for sub in self.archives
            if sub not in self._paused and sub not in self.failures
        ]
        run_concurrently(
            self._spark, (partial(self._catch_up, subscriber) for subscriber in active)
        )
        if self._upkeep.is_due(self.ledger.store):
            self.ledger.compact(self._upkeep.sizes)
            for store in self.ledger.stores:
                store.sweep()
