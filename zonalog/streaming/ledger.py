"""The ledger, a staging table in which each message is parsed once for any number of downstream archives."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from zonalog.operators.decoding import is_key_missing, normalize
from zonalog.schema import MESSAGE_SCHEMA, POSITION_COLUMNS, person_schema
from zonalog.sources.compaction import FileSizeConfig, ParquetFiles, compact
from zonalog.sources.folders import Folder, read_parquet
from zonalog.sources.manifests import Manifest, ManifestStore, batch_name
from zonalog.streaming.progress import ProgressTable, observe_message_count
from zonalog.streaming.running import RunningQuery, start_query

_LEDGER_OUTPUT = "ledger"
_SCHEMA = f"{MESSAGE_SCHEMA}, reason string, {person_schema()}, lacks_label boolean, batch_id bigint"


def _batch_summary_aggregates() -> tuple[Column, Column]:
    """Return the aggregates for a batch's message count and latest message. Ties go to the highest position."""
    latest_message = F.max(
        struct("msg_time", *POSITION_COLUMNS, "id_persona")
    ).dropFields("msg_time")
    return F.count("*").alias("messages"), latest_message.alias("latest")


class Ledger:
    """A Parquet table of message positions, validation results and records, with the checkpoint of its ingest query.

    Each subscriber defaults a missing label to its own, so an entry only flags that its label was missing. A commit's
    ``notes`` hold the ledger's ``origin``, its cumulative ``messages`` count, and the batch's ``latest`` message.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.store = ManifestStore(folder / _LEDGER_OUTPUT)
        self.progress = ProgressTable(folder)
        self.stores = (self.store, self.progress.store)

    def start(
        self,
        messages: DataFrame,
        after_batch: Callable[[], None],
        follow: bool = False,
        outputs: Sequence[str] = (),
    ) -> RunningQuery:
        """Start or resume ingesting a stream. The checkpoint advances only after ``after_batch`` has returned."""
        last_manifest = self.store.last()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal last_manifest
            if last_manifest is None or last_manifest.batch_id < batch_id:
                last_manifest = self._add(batch_df, batch_id, last_manifest)
            after_batch()

        raw_if_rejected = {
            name: when(col("reason").isNotNull(), col(name))
            for name in ("msg_key", "msg_value")
        }
        normalized_df = normalize(observe_message_count(messages), label=None)
        entries_df = normalized_df.withColumns(
            {"lacks_label": is_key_missing("demo_id"), **raw_if_rejected}
        )
        return start_query(
            entries_df,
            "archiver",
            self.folder,
            (_LEDGER_OUTPUT, *outputs),
            process_batch,
            follow=follow,
            progress=self.progress,
        )

    def _add(
        self, batch_df: DataFrame, batch_id: int, previous_manifest: Manifest | None
    ) -> Manifest:
        manifest = Manifest(batch_name(batch_id))
        observation = Observation()
        with self.store.commit(manifest) as new_path:
            entries_df = batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
            entries_df.observe(observation, *_batch_summary_aggregates()).write.parquet(
                new_path("")
            )
            # The path of the first batch uniquely identifies this ledger.
            metadata = (
                previous_manifest.notes
                if previous_manifest
                else {"origin": manifest.paths[""][0], "messages": 0}
            )
            count, latest_message = observation.get.values()
            manifest.notes.update(
                origin=metadata["origin"],
                messages=metadata["messages"] + count,
                latest=latest_message,
            )
        return manifest

    def entries(
        self, label: str, manifests: Iterable[Manifest] | None = None
    ) -> DataFrame:
        """Return the entries of the given commits (all by default), filling missing labels with ``label``."""
        entries_df = read_parquet(
            self.folder.spark, self.store.paths(manifests=manifests), _SCHEMA
        )
        return entries_df.withColumn(
            "demo_id", when(col("lacks_label"), label).otherwise(col("demo_id"))
        )

    def compact(self, sizes: FileSizeConfig, max_batch_id: int | None = None) -> None:
        """Compact the entries and the progress table. Batch ids are preserved so that lagging readers can resume."""
        compact(self.store, {"": ParquetFiles(_SCHEMA)}, sizes, max_batch_id)
        self.progress.compact()
