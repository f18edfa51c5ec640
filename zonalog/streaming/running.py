"""Start and await streaming queries, and stop them gracefully between micro-batches."""

import logging
import signal
import threading
import time
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonalog.sources.folders import Folder
from zonalog.sources.manifests import parse_batch_ids, batch_name
from zonalog.streaming.progress import ProgressListener, ProgressTable, is_batch_report
from zonalog.workspace import INHERITED_FOLDER_SETTING, shared_folder, temporary_stages

logger = logging.getLogger(__name__)

INTERVAL_SETTING = "spark.zonalog.batchInterval"

_POLL_SECONDS = 0.02
_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)
_SMALL_STATE_PARTITIONS = 8
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def copy_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same configuration and the same shared folder.

    A second ``getOrCreate`` can leave application-level settings, such as executor memory, in a session's
    configuration. They have no effect there and cannot be modified at runtime, so they are skipped.
    """
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            try:
                new_session.conf.set(key, value)
            except AnalysisException as error:
                if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                    raise
    new_session.conf.set(INHERITED_FOLDER_SETTING, shared_folder(spark))
    return new_session


def configure_state_store(stream: DataFrame, large: bool) -> DataFrame:
    """Rebind a stream to a copy of its session tuned for its state size. The caller's configuration is unchanged.

    Large state is kept off-heap in RocksDB, unless the session already sets a provider. Small state uses few shuffle
    partitions: each one costs a commit per batch, and the thousands used on a cluster would nearly all be empty.
    """
    spark = stream.sparkSession
    new_session = copy_session(spark)
    if large:
        new_session.conf.set(
            _STATE_STORE_SETTING,
            spark.conf.get(_STATE_STORE_SETTING, None) or _ROCKSDB_PROVIDER,
        )
    else:
        new_session.conf.set(
            _PARTITIONS_SETTING,
            min(int(spark.conf.get(_PARTITIONS_SETTING)), _SMALL_STATE_PARTITIONS),
        )
    view_name = f"stream_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase', 'global_temp')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _make_interruption_error(spark: SparkSession) -> Py4JJavaError:
    """Build the error that makes Spark treat an aborted batch as a query stop rather than a failure."""
    java_lang = spark._jvm.java.lang
    cause = java_lang.InterruptedException("a stop was requested")
    # Clear the stack trace: Spark matches the error text against a regex that overflows the stack on long traces.
    cause.setStackTrace(
        spark.sparkContext._gateway.new_array(java_lang.StackTraceElement, 0)
    )
    return Py4JJavaError(
        "An error occurred while calling a batch that may not start.\n", cause
    )


class _StoppableBatchWriter:
    """Forwards batches to a write function until closed, and tracks the id of the last batch forwarded."""

    def __init__(self, write_batch: Callable[[DataFrame, int], None]):
        self.last_batch: int | None = None
        self.is_holding = False
        self._write_batch = write_batch
        self._stopping: StreamingQuery | None = None
        self._lock = threading.Lock()

    def close(self, query: StreamingQuery) -> None:
        with self._lock:
            self._stopping = query

    def admit(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._lock:
            if (stopping_query := self._stopping) is None:
                self.last_batch = batch_id
        if stopping_query is not None:
            # Block until the query stops: returning would make Spark commit a batch that was never written.
            self.is_holding = True
            while stopping_query.isActive:
                time.sleep(_POLL_SECONDS)
            raise _make_interruption_error(batch_df.sparkSession)
        with temporary_stages(batch_df.sparkSession):
            self._write_batch(batch_df, batch_id)


class RunningQuery(StreamingQuery):
    """A streaming query that supports graceful shutdown between batches, so a restart has nothing to reprocess."""

    def __init__(
        self,
        query: StreamingQuery,
        batch_writer: _StoppableBatchWriter,
        checkpoint_dir: Folder,
        listener: ProgressListener | None,
    ):
        super().__init__(query._jsq)
        self._gate = batch_writer
        self._position = checkpoint_dir
        self._listener = listener

    @property
    def position_saved(self) -> bool:
        """Whether every batch started by this run has been committed to the checkpoint."""
        return (
            self._gate.last_batch is None
            or (self._position / f"commits/{self._gate.last_batch}").exists()
        )

    def request_stop(self) -> None:
        """Stop the query once the in-flight batch has committed, without starting another. Does not block."""
        self._gate.close(self)
        threading.Thread(target=self._stop_when_drained, daemon=True).start()

    def _is_drained(self) -> bool:
        """Return whether the last batch has completed and Spark is either idle or blocked on the next batch."""
        last_batch_id = self._gate.last_batch
        progress = self.lastProgress
        status = self.status
        is_done = last_batch_id is None or (
            progress is not None
            and (progress.batchId, is_batch_report(progress)) >= (last_batch_id, True)
        )
        return self._gate.is_holding or (
            is_done and not (status["isDataAvailable"] and status["isTriggerActive"])
        )

    def _stop_when_drained(self) -> None:
        while self.isActive and not self._is_drained():
            time.sleep(_POLL_SECONDS)
        self.stop()

    def stop(self) -> None:
        """Stop immediately. An in-flight batch is aborted and will be reprocessed on restart."""
        super().stop()
        if self._listener is not None:
            self._listener.wait()


def start_query(
    stream: DataFrame,
    name: str,
    folder: Folder,
    outputs: Iterable[str],
    write_batch: Callable[[DataFrame, int], None],
    *,
    mode: str = "append",
    follow: bool = False,
    progress: ProgressTable | None = None,
) -> RunningQuery:
    """Start or resume the query that owns ``folder`` and writes batches to the named ``outputs`` in it.

    With ``follow``, the query runs until stopped and triggers at most once per ``spark.zonalog.batchInterval``.
    Otherwise it processes all available data and terminates. Temporary staging data is removed after each batch.
    """
    spark = stream.sparkSession
    checkpoint_dir = folder / "checkpoint"
    existing_names = [
        entry for output in outputs for entry in (folder / output).names()
    ]
    if not set(existing_names).isdisjoint(
        map(batch_name, parse_batch_ids(existing_names))
    ):
        # Readers would silently skip these batches.
        raise FileExistsError(
            f"{folder.path} holds batches without manifests; start in a new folder"
        )
    if parse_batch_ids(existing_names) and not checkpoint_dir.exists():
        # Batch ids would restart at 0, and new batches would be mistaken for those already written.
        raise FileExistsError(
            f"{folder.path} holds output but no checkpoint; start in a new folder"
        )
    name = f"{name}-{zlib.crc32(folder.path.encode()):08x}"
    batch_writer = _StoppableBatchWriter(write_batch)
    trigger = (
        {"processingTime": spark.conf.get(INTERVAL_SETTING, "0 seconds")}
        if follow
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(batch_writer.admit)
    )
    listener = None if progress is None else ProgressListener(spark, name, progress)
    try:
        return RunningQuery(
            writer.start(checkpointLocation=checkpoint_dir.path),
            batch_writer,
            checkpoint_dir,
            listener,
        )
    except Exception:
        if listener is not None:
            listener.detach()
        raise


@contextmanager
def deferred_interrupt(*request_stops: Callable[[], None]) -> Iterator[None]:
    """Call ``request_stops`` on SIGINT or SIGTERM, and defer ``KeyboardInterrupt`` until the context exits.

    A second signal raises immediately. This replaces PySpark's own handler, which would cancel running jobs. Only the
    main thread receives signals, so this is a no-op on other threads.
    """
    interrupted = threading.Event()

    def handle_signal(*_) -> None:
        if interrupted.is_set():
            raise KeyboardInterrupt
        interrupted.set()
        for request_stop in request_stops:
            request_stop()

    is_main_thread = threading.current_thread() is threading.main_thread()
    previous_handlers = {
        signum: signal.signal(signum, handle_signal)
        for signum in _STOP_SIGNALS
        if is_main_thread
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    if interrupted.is_set():
        raise KeyboardInterrupt


def await_queries(*queries: RunningQuery) -> None:
    """Wait for all queries to terminate. If any fails, stop the others and raise immediately.

    On Ctrl-C, ``KeyboardInterrupt`` is raised once the in-flight batches have committed. A second Ctrl-C aborts them.
    """
    try:
        with deferred_interrupt(*(query.request_stop for query in queries)):
            while True:
                terminated = [query for query in queries if not query.isActive]
                for query in terminated:
                    query.awaitTermination()
                if len(terminated) == len(queries):
                    return
                time.sleep(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()
