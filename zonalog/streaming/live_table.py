"""Streaming query results, materialized as tables that survive restarts and can be read at any time.

None of the tables uses a watermark, so late messages are never dropped. They suit different result sizes:
``LiveTable`` writes a full snapshot after every batch, while ``UpsertTable`` writes only the changed rows.
``SnapshotTable`` and ``LatestRecordTable`` need no streaming state.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from zonalog.operators.joining import broadcast_if_small
from zonalog.operators.ordered import get_latest_per_key
from zonalog.sources.folders import Folder, read_parquet
from zonalog.sources.manifests import ManifestStore, parse_batch_ids, batch_name
from zonalog.streaming.progress import ProgressTable
from zonalog.streaming.running import (
    RunningQuery,
    start_query,
    await_queries,
    configure_state_store,
)

_SNAPSHOTS_OUTPUT = "snapshots"
_CHANGES_OUTPUT = "changes"
_NUM_BUCKETS = 64
_MAX_UNCOMPACTED_PROGRESS_ROWS = 100


class LiveTable:
    """A small, checkpointed streaming aggregate, written as a full snapshot after every batch.

    ``view`` transforms the stored rows into the result that readers see. ``after_batch`` is called with this table
    and the batch id once a batch is stored. Set ``large_state`` if the number of groups grows with the data, and
    ``timed`` to also maintain a ``progress`` table. Unless ``keep_history`` is set, the query expires old snapshots
    as it runs, retaining the last few for readers that still have them open.
    """

    _mode = "complete"
    _output = _SNAPSHOTS_OUTPUT
    _snapshots_kept = 20

    def __init__(
        self,
        name: str,
        stream: DataFrame,
        folder: str,
        *,
        view: Callable[[DataFrame], DataFrame] = lambda df: df,
        after_batch: Callable[["LiveTable", int], None] | None = None,
        large_state: bool = False,
        timed: bool = False,
        keep_history: bool = False,
    ):
        self.name = name
        self._spark = stream.sparkSession
        self._stream = stream
        self._folder = Folder(self._spark, folder)
        self._stores = {
            output: ManifestStore(self._folder / output)
            for output in (_SNAPSHOTS_OUTPUT, _CHANGES_OUTPUT)
        }
        self.progress = ProgressTable(self._folder) if timed else None
        self._keep_history = keep_history
        self._view = view
        self._after_batch = after_batch
        self._large_state = large_state
        self._stored_schema = stream.withColumn("batch_id", lit(0).cast("long")).schema

    def start(
        self, follow: bool = False, watch: Callable[[DataFrame], None] | None = None
    ) -> RunningQuery:
        """Start or resume the query, calling ``watch`` with the full result after every batch.

        Unless ``follow`` is set, the query stops once it has caught up with its source.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store(
                batch_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
            )
            if self._after_batch is not None:
                self._after_batch(self, batch_id)
            if watch is not None:
                watch(self.read())
            self._tidy()

        stream = configure_state_store(self._stream, self._large_state)
        options = {"mode": self._mode, "follow": follow, "progress": self.progress}
        return start_query(
            stream, self.name, self._folder, self._stores, process_batch, **options
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        await_queries(self.start())
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last stored batch."""
        return self._view(self._current_rows().drop("batch_id"))

    def history(self) -> DataFrame:
        """Return all retained snapshots, identified by ``batch_id``."""
        return self._stored(self._stores[_SNAPSHOTS_OUTPUT].paths())

    def _stored(self, paths: list[str]) -> DataFrame:
        return read_parquet(self._spark, paths, self._stored_schema)

    def _current_rows(self) -> DataFrame:
        snapshot_store = self._stores[_SNAPSHOTS_OUTPUT]
        return self._stored(snapshot_store.paths_of(snapshot_store.names()[-1:]))

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _tidy(self) -> None:
        if (
            not self._keep_history
            and len(snapshots := self._stores[_SNAPSHOTS_OUTPUT].names())
            >= self._snapshots_kept
        ):
            for store in self._stores.values():
                store.expire(before=snapshots[-self._snapshots_kept])
        if (
            self.progress is not None
            and self.progress.store.unpacked() >= _MAX_UNCOMPACTED_PROGRESS_ROWS
        ):
            self.progress.compact()
            self.progress.store.sweep()

    def _store(self, df: DataFrame, batch_id: int) -> None:
        if not self._stores[self._output].add_once(
            batch_name(batch_id), partial(self._write, df)
        ):
            # A replayed batch is already stored, but must still be executed for Spark to commit its state.
            df.write.format("noop").mode("append").save()


class SnapshotTable(LiveTable):
    """A small result of any batch computation. ``fold(previous_df, batch_df, batch_id)`` returns the next snapshot."""

    _mode = "append"

    def __init__(
        self,
        name: str,
        stream: DataFrame,
        folder: str,
        schema: str,
        fold: Callable[[DataFrame, DataFrame, int], DataFrame],
        **options,
    ):
        super().__init__(name, stream, folder, large_state=True, **options)
        self._stored_schema = f"{schema}, batch_id bigint"
        self._fold = fold

    def _store(self, df: DataFrame, batch_id: int) -> None:
        def write_snapshot(path: str) -> None:
            previous_paths = self._stores[_SNAPSHOTS_OUTPUT].paths_of(
                [batch_name(batch_id - 1)] if batch_id else []
            )
            previous_df = read_parquet(
                df.sparkSession, previous_paths, self._stored_schema
            ).drop("batch_id")
            snapshot_df = self._fold(previous_df, df.drop("batch_id"), batch_id)
            snapshot_df.withColumn(
                "batch_id", lit(batch_id).cast("long")
            ).write.parquet(path)

        self._stores[_SNAPSHOTS_OUTPUT].add_once(batch_name(batch_id), write_snapshot)


class UpsertTable(LiveTable):
    """A potentially large streaming aggregate. Each batch writes only the rows that it changed.

    Changes are merged on read by taking the latest row per ``keys``. Every ``snapshot_every`` batches the merged
    result is written as a snapshot, so reads do not slow down over time.
    """

    _mode = "update"
    _output = _CHANGES_OUTPUT
    _snapshots_kept = 2
    _order: Sequence[str] = ("batch_id",)

    def __init__(
        self,
        name: str,
        stream: DataFrame,
        folder: str,
        keys: Sequence[str],
        *,
        snapshot_every: int = 50,
        **options,
    ):
        super().__init__(name, stream, folder, **options)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._stored(
            self._stores[_CHANGES_OUTPUT].paths_of([batch_name(batch_id)])
        ).drop("batch_id")

    def _paths(self, before: float = math.inf) -> list[str]:
        """Return the paths of the latest snapshot and its subsequent changes, up to but excluding batch ``before``."""
        snapshot_store = self._stores[_SNAPSHOTS_OUTPUT]
        change_store = self._stores[_CHANGES_OUTPUT]
        snapshot_ids = [
            batch_id
            for batch_id in parse_batch_ids(snapshot_store.names())
            if batch_id < before
        ][-1:]
        change_ids = [
            batch_id
            for batch_id in parse_batch_ids(change_store.names())
            if max(snapshot_ids, default=-1) < batch_id < before
        ]
        return snapshot_store.paths_of(
            map(batch_name, snapshot_ids)
        ) + change_store.paths_of(map(batch_name, change_ids))

    def _current_rows(self) -> DataFrame:
        paths = self._paths()
        df = self._stored(paths)
        return (
            df if len(paths) <= 1 else get_latest_per_key(df, self._keys, self._order)
        )

    def _store(self, df: DataFrame, batch_id: int) -> None:
        super()._store(df, batch_id)
        if (batch_id + 1) % self._snapshot_every == 0:
            self._stores[_SNAPSHOTS_OUTPUT].add_once(
                batch_name(batch_id), partial(self._write, self._current_rows())
            )


class LatestRecordTable(UpsertTable):
    """The latest row per key of a stream, ordered by ``order_by``, for more keys than fit in streaming state.

    Each batch is deduplicated on write and batches are merged on read, so the table is the only copy of the data.
    Rows are bucketed by ``cluster_key``, which must be derived from the keys and shared by keys that arrive together.
    """

    _mode = "append"

    def __init__(
        self,
        name: str,
        stream: DataFrame,
        folder: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        cluster_key: Column,
        **options,
    ):
        super().__init__(name, stream, folder, keys, large_state=True, **options)
        self._order = order_by
        self._bucket = pmod(xxhash64(cluster_key), lit(_NUM_BUCKETS))

    def _write(self, df: DataFrame, path: str) -> None:
        # Rebalancing writes a small bucket as one file and splits a large one across many tasks.
        df.withColumn("bucket", self._bucket).hint(
            "rebalance", "bucket"
        ).write.partitionBy("bucket").parquet(path)

    def neighbours(self, batch_id: int) -> DataFrame:
        """Return the rows stored before a batch in the buckets that it wrote to. All other buckets are pruned."""

        def list_buckets(path: str) -> set[str]:
            return set(
                (self._folder / path.removeprefix(f"{self._folder.path}/")).names()
            )

        affected_buckets = list_buckets(
            *self._stores[_CHANGES_OUTPUT].paths_of([batch_name(batch_id)])
        )
        bucket_paths = [
            f"{path}/{name}"
            for path in self._paths(before=batch_id)
            for name in list_buckets(path) & affected_buckets
        ]
        return self._stored(bucket_paths).drop("batch_id")

    def _store(self, df: DataFrame, batch_id: int) -> None:
        super()._store(get_latest_per_key(df, self._keys, self._order), batch_id)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch from another query and return its changelog: the current rows with ``sign`` 1, and the
        rows they replace with ``sign`` -1. Only stored rows whose keys appear in the batch are merged.
        """
        self._store(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
        self._tidy()
        updates_df = self.changes(batch_id)
        if batch_id == 0:
            return updates_df.withColumn("sign", lit(1))
        matched_df = self.neighbours(batch_id).join(
            broadcast_if_small(updates_df.select(*self._keys)), self._keys, "semi"
        )
        before_df = get_latest_per_key(matched_df, self._keys, self._order)
        after_df = get_latest_per_key(
            before_df.unionByName(updates_df), self._keys, self._order
        )
        return after_df.withColumn("sign", lit(1)).unionByName(
            before_df.withColumn("sign", lit(-1))
        )
