"""An append-only table indexed by hour, so the cost of reading specific hours does not grow with its history."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, explode, sequence

from zonalog.functions.times import period_index, seconds
from zonalog.sources.folders import Folder, read_parquet
from zonalog.sources.manifests import Manifest, ManifestStore, batch_name

_HOUR_SECONDS = 3600


def _hour_bucket(timestamp: Column) -> Column:
    return period_index(timestamp, _HOUR_SECONDS)


def get_hour_buckets(
    df: DataFrame, timestamp: Column, margin_seconds: int = 0
) -> list[int]:
    """Return the sorted, distinct hour buckets within ``margin_seconds`` of any row's timestamp."""
    hours = sequence(
        _hour_bucket(timestamp - seconds(margin_seconds)),
        _hour_bucket(timestamp + seconds(margin_seconds)),
    )
    return sorted(hour for (hour,) in df.select(explode(hours)).distinct().collect())


class HourlyTable:
    """A table with one commit per batch, whose manifest lists the hour buckets of its rows.

    The writer caches the manifests. A very late message only reads the batches of its own hour, not all those since.
    """

    def __init__(self, folder: Folder, schema: str, time_column: str):
        self._store = ManifestStore(folder)
        self._schema = f"{schema}, hour bigint"
        self._time = col(time_column)

    @cached_property
    def _batches(self) -> dict[int, Manifest]:
        return {manifest.batch_id: manifest for manifest in self._store.current()}

    def _stored(self, batch_ids: list[int] | None) -> DataFrame:
        manifests = None if batch_ids is None else map(self._batches.get, batch_ids)
        return read_parquet(
            self._store.folder.spark,
            self._store.paths(manifests=manifests),
            self._schema,
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. The write is idempotent, so a replay after a crash creates no duplicates."""
        if batch_id in self._batches:
            return
        manifest = Manifest(batch_name(batch_id))
        observation = Observation()
        with self._store.commit(manifest) as new_path:
            bucketed_df = df.withColumn("hour", _hour_bucket(self._time))
            bucketed_df.observe(
                observation, collect_set("hour").alias("hours")
            ).write.parquet(new_path(""))
            manifest.notes.update(observation.get)
        self._batches[batch_id] = manifest

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        return self._stored(batch_ids).drop("hour")

    def during(self, hours: Sequence[int], before: int) -> DataFrame:
        """Return the rows in the given hour buckets from batches with an id less than ``before``."""
        hour_set = set(hours)
        batch_ids = [
            batch_id
            for batch_id, manifest in self._batches.items()
            if not hour_set.isdisjoint(manifest.notes["hours"])
        ]
        earlier_df = self._stored(
            [batch_id for batch_id in batch_ids if batch_id < before]
        )
        return earlier_df.filter(col("hour").isin(*hours)).drop("hour")
