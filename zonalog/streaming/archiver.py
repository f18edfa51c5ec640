"""Streaming archiver that writes each message as JSON Lines, CSV and SQL, or quarantines it."""

import logging
import re
import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit

from zonalog.functions.basics import zero_if_null
from zonalog.operators.archive_lines import CSV_HEADER, parse_sql
from zonalog.operators.decoding import filter_accepted, filter_rejected
from zonalog.operators.joining import union_by_name
from zonalog.schema import (
    FIELD_NAMES,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    person_schema,
)
from zonalog.sources import formats
from zonalog.sources.compaction import (
    CompactionStats,
    FileSizeConfig,
    ParquetFiles,
    TextFiles,
    compact,
    replace_outputs,
)
from zonalog.sources.folders import Folder, read_parquet
from zonalog.sources.logs import EARLIEST, MessageLog
from zonalog.sources.manifests import Manifest, ManifestStore, batch_name
from zonalog.streaming.ledger import Ledger
from zonalog.streaming.running import RunningQuery
from zonalog.workspace import run_concurrently

logger = logging.getLogger(__name__)

WRITERS = {
    "json": formats.write_jsonl,
    "csv": formats.write_csv,
    "sql": formats.write_inserts,
}

PLAIN_MESSAGES_SETTING = "spark.zonalog.plainMessages"
# A message takes about 1 KB across the three formats, or a seventh of that with gzip.
_DEFAULT_PLAIN_MESSAGES = 50_000

QUARANTINE, _JOURNAL = "quarantine", "journal"
_TABLE_SCHEMAS = {
    QUARANTINE: (
        "topic string, msg_partition int, msg_offset bigint, msg_time timestamp_ntz, reason string, msg_key binary, "
        "msg_value binary"
    ),
    _JOURNAL: (
        "batch_no int, topic string, msg_partition int, session_no int, first_offset bigint, last_offset bigint, "
        "received bigint, archived bigint, rejected bigint, session_received bigint"
    ),
}


@dataclass(frozen=True)
class Subscriber:
    """A named consumer under a run label. Names are normalized to ignore case and surrounding whitespace."""

    label: str
    name: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name.strip().lower())

    @property
    def group_id(self) -> str:
        return f"grupo-{self.label}-{self.name}"

    @property
    def archive_name(self) -> str:
        return f"dataset_demo_{self.label}_{self.name}"


def _escape_path_segment(name: str) -> str:
    """Percent-encode characters that allow path traversal or globbing. Distinct names stay distinct."""
    return re.sub(
        r"[^\w .-]",
        lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()),
        name,
    )


def get_quarantined_messages(entries_df: DataFrame) -> DataFrame:
    """Return the rejected ledger entries in the quarantine table's schema."""
    return filter_rejected(entries_df).select(
        *POSITION_COLUMNS, "msg_time", "reason", "msg_key", "msg_value"
    )


@dataclass(frozen=True)
class Upkeep:
    """Compaction interval in batches, and target file sizes. ``every=None`` disables automatic compaction."""

    every: int | None = 100
    sizes: FileSizeConfig = FileSizeConfig()

    def is_due(self, store: ManifestStore) -> bool:
        return self.every is not None and store.unpacked() >= self.every


class SessionReport(NamedTuple):
    """Status of an archiver session. If its position is not checkpointed, a restart replays the last batch."""

    session_no: int
    received: int
    position_saved: bool

    def __str__(self) -> str:
        position_status = "saved" if self.position_saved else "not saved"
        return f"received {self.received} messages in session {self.session_no}; position {position_status}"


class Archive:
    """One subscriber's archives, quarantine, journal and position, stored in ``<root>/label-<label>/<archive name>``.

    Messages are parsed into a ledger, by default the subscriber's own. Each ledger batch is written to ``json``,
    ``csv``, ``sql``, ``quarantine`` and ``journal``. A single manifest commits all five atomically and serves as the
    subscriber's cursor, so the formats are always consistent with each other and with the journal, even after a crash.

    Files are uncompressed while the archive is small. Once the ledger holds more than ``spark.zonalog.plainMessages``
    messages, new files are written with gzip. An explicit ``compression``, including "none", overrides this.

    Each instance represents one session. Sessions that have committed data are numbered from 1.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        subscriber: Subscriber,
        compression: str | None = None,
        upkeep: Upkeep = Upkeep(),
        ledger: Ledger | None = None,
    ):
        self.subscriber = subscriber
        self.received = 0
        # Each label gets its own folder because different (label, name) pairs can produce the same archive name.
        label_folder = (
            Folder(spark, root) / f"label-{_escape_path_segment(subscriber.label)}"
        )
        self.folder = label_folder / _escape_path_segment(subscriber.archive_name)
        self.store = ManifestStore(self.folder)
        self.ledger = ledger or Ledger(self.folder)
        self.layouts = {
            "json": TextFiles(),
            "csv": TextFiles('"', CSV_HEADER),
            "sql": TextFiles("'"),
            **{name: ParquetFiles(schema) for name, schema in _TABLE_SCHEMAS.items()},
        }
        self._spark = spark
        self._compression = compression
        self._upkeep = upkeep
        self._owns_ledger = ledger is None
        self._compacting = threading.Lock()
        self._query: RunningQuery | None = None
        self._session_no = (
            last_manifest.notes["session_no"] + 1
            if (last_manifest := self.store.last())
            else 1
        )

    def subscribe(
        self, log: MessageLog, start: str = EARLIEST, follow: bool = False
    ) -> RunningQuery:
        """Start or resume archiving the zone topics of a log."""
        return self.start(
            log.stream(start=start, reader_folder=self.ledger.folder.path), follow
        )

    def start(self, messages: DataFrame, follow: bool = False) -> RunningQuery:
        """Start or resume archiving a message stream. The query's ``request_stop`` stops it between batches."""
        formats.write_table_definition(self.folder / "sql")
        self._query = self.ledger.start(
            messages, self.catch_up, follow, list(self.layouts)
        )
        return self._query

    def report(self) -> SessionReport:
        return SessionReport(
            self._session_no,
            self.received,
            self._query is None or self._query.position_saved,
        )

    def cursor(self) -> int:
        """Return the id of the last archived ledger batch, or -1 if there is none."""
        return last_manifest.batch_id if (last_manifest := self.store.last()) else -1

    def _check_origin(self, manifest: Manifest | None) -> None:
        if (
            manifest
            and (ledger_head := self.ledger.store.last())
            and ledger_head.notes["origin"] != manifest.notes["origin"]
        ):
            # A different ledger has different batch boundaries, so the cursor would skip or duplicate messages.
            raise ValueError(
                f"{self.folder.path} was not filled from the ledger in {self.ledger.folder.path}"
            )

    def catch_up(self) -> None:
        """Archive all ledger batches after the cursor."""
        formats.write_table_definition(self.folder / "sql")
        last_manifest = self.store.last()
        self._check_origin(last_manifest)
        for ledger_manifest in self.ledger.store.current(
            since=batch_name(last_manifest.batch_id + 1) if last_manifest else ""
        ):
            last_manifest = self._archive(ledger_manifest, last_manifest)
            if self._upkeep.is_due(self.store):
                self.compact()

    def _codec(self) -> str | None:
        """Return the compression codec for new files."""
        if self._compression is not None:
            return self._compression
        threshold = int(
            self._spark.conf.get(PLAIN_MESSAGES_SETTING, str(_DEFAULT_PLAIN_MESSAGES))
        )
        return (
            "gzip"
            if (ledger_head := self.ledger.store.last())
            and ledger_head.notes["messages"] > threshold
            else None
        )

    def write_format(self, file_format: str, records_df: DataFrame, path: str) -> None:
        WRITERS[file_format](records_df, path, compression=self._codec())

    def _writers(self, entries_df: DataFrame) -> dict[str, Callable[[str], None]]:
        """Map each output derived solely from the ledger to a function that writes it to a given path."""
        writers = {
            name: partial(self.write_format, name, filter_accepted(entries_df))
            for name in WRITERS
        }
        return writers | {
            QUARANTINE: get_quarantined_messages(entries_df).write.parquet
        }

    def _archive(
        self, ledger_manifest: Manifest, previous_manifest: Manifest | None
    ) -> Manifest:
        # A compacted ledger commit may include batches that are already archived.
        is_new = col("batch_id") > (
            previous_manifest.batch_id if previous_manifest else -1
        )
        entries_df = self.ledger.entries(
            self.subscriber.label, [ledger_manifest]
        ).filter(is_new)
        writers = self._writers(entries_df) | {
            _JOURNAL: self._journal_rows(entries_df).write.parquet
        }
        metadata = {
            key: ledger_manifest.notes[key] for key in ("origin", "messages")
        } | {"session_no": self._session_no}
        manifest = Manifest(batch_name(ledger_manifest.batch_id), notes=metadata)
        with self.store.commit(manifest) as new_path:
            run_concurrently(
                self._spark,
                [partial(write, new_path(name)) for name, write in writers.items()],
            )
        self.received += metadata["messages"] - (
            previous_manifest.notes["messages"] if previous_manifest else 0
        )
        if latest_message := ledger_manifest.notes["latest"]:
            logger.info(
                "%s has received %d messages in this session; latest: topic %s, partition %d, offset %d, id %s",
                self.subscriber.group_id,
                self.received,
                *latest_message,
            )
        return manifest

    def _journal_rows(self, entries_df: DataFrame) -> DataFrame:
        stats_df = entries_df.groupBy(
            (col("batch_id") + 1).cast("int").alias("batch_no"), *PARTITION_COLUMNS
        ).agg(
            lit(self._session_no).alias("session_no"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("received"),
            count_if(isnull("reason")).alias("archived"),
            F.count("reason").alias("rejected"),
        )
        # Each batch has only one row per log partition, so a single file is enough.
        running_total = F.sum("received").over(
            Window.partitionBy("session_no").orderBy("batch_no")
        )
        return stats_df.coalesce(1).withColumn(
            "session_received", self.received + running_total
        )

    def compact(self, sweep: bool = True) -> CompactionStats:
        """Compact the archived data into fewer, larger files. Safe to call while the archiver is running.

        The position, quarantined messages and journal rows are unchanged. With ``sweep=False``, the replaced files
        are retained until a later call, for readers that still have them open. Only files written by this process
        are ever deleted; ``obsolete`` lists the others.
        """
        with self._compacting:
            cursor, codec = self.cursor(), self._codec()
            layouts = self.layouts | {
                name: replace(self.layouts[name], compression=codec) for name in WRITERS
            }
            stats = compact(self.store, layouts, self._upkeep.sizes, cursor)
            if self._owns_ledger:
                self.ledger.compact(self._upkeep.sizes, cursor)
            if sweep:
                for store in self._stores():
                    store.sweep()
        return stats

    def entries_behind(self, manifests: list[Manifest]) -> DataFrame:
        """Return the ledger entries that the given commits were built from, or raise if any are missing."""
        last_manifest = manifests[-1] if manifests else None
        self._check_origin(last_manifest)
        cursor, expected_count = (
            (last_manifest.batch_id, last_manifest.notes["messages"])
            if last_manifest
            else (-1, 0)
        )
        entries_df = self.ledger.entries(self.subscriber.label).filter(
            col("batch_id") <= cursor
        )
        if (count := entries_df.count()) != expected_count:
            raise OSError(
                f"the ledger in {self.ledger.folder.path} holds {count} of the {expected_count} archived messages"
            )
        return entries_df

    def rewrite(self, outputs: Iterable[str]) -> None:
        """Rebuild entire formats or the quarantine from the ledger, in one pass each and without a shuffle.

        As in compaction, the new files replace the old ones atomically, even while the archiver is running.
        """
        with self._compacting:
            if manifests := self.store.current():
                writers = self._writers(self.entries_behind(manifests))
                replace_outputs(
                    self.store,
                    manifests,
                    {output: writers[output] for output in outputs},
                )
                formats.write_table_definition(self.folder / "sql")
                self.store.sweep()

    def _stores(self) -> list[ManifestStore]:
        return [self.store, *self.ledger.stores] if self._owns_ledger else [self.store]

    def obsolete(self) -> list[str]:
        """List the files that are no longer referenced and can be deleted."""
        return [path for store in self._stores() for path in store.obsolete()]

    def files(self, file_format: str) -> dict[str, int]:
        """Map the path of each current file of a format to its size in bytes."""
        return self.store.files(file_format)

    def _table(self, name: str) -> DataFrame:
        return read_parquet(self._spark, self.store.paths(name), _TABLE_SCHEMAS[name])

    def records(self) -> DataFrame:
        """Return the archived records with the positions of their messages."""
        is_archived = col("batch_id") <= self.cursor()
        return filter_accepted(
            self.ledger.entries(self.subscriber.label).filter(is_archived)
        ).select(*POSITION_COLUMNS, *FIELD_NAMES)

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their position, timestamp, reason, raw key and raw value."""
        return self._table(QUARANTINE)

    def journal(self) -> DataFrame:
        """Return offsets and counts per batch (numbered from 1) and partition, with the session's running total."""
        return self._table(_JOURNAL)

    def throughput(self) -> DataFrame:
        """Return the start time, message count, duration in ``seconds`` and rate of each non-empty batch.

        Timings are null if the process was killed before Spark reported the batch's progress.
        """
        counts_df = (
            self.journal()
            .groupBy("batch_no", "session_no")
            .agg(F.sum("received").alias("received"))
        )
        timings_df = self.ledger.progress.read().select(
            (col("batch_id") + 1).alias("batch_no"), "started_at", "seconds"
        )
        rate = col("received") / col("seconds")
        return counts_df.join(timings_df, "batch_no", "left").withColumn(
            "messages_per_second", rate
        )

    def tally(self) -> DataFrame:
        """Return one row with the subscriber's identifiers and its archived, rejected and own-label record counts."""
        subscriber = self.subscriber
        return union_by_name(
            self.read_format("json").select("demo_id"),
            self.quarantine().select("reason"),
        ).agg(
            lit(subscriber.label).alias("demo_id"),
            lit(subscriber.name).alias("subscriber"),
            lit(subscriber.group_id).alias("group_id"),
            lit(subscriber.archive_name).alias("archive_name"),
            count_if(isnull("reason")).alias("records"),
            F.count("reason").alias("rejected"),
            count_if(col("demo_id") == subscriber.label).alias("own_label_records"),
        )

    def read_format(self, file_format: str) -> DataFrame:
        """Read the archived records from the files of one format."""
        paths = self.store.paths(file_format)
        if not paths:
            return read_parquet(self._spark, [], person_schema())
        if file_format == "sql":
            return parse_sql(
                formats.read_inserts(self._spark, paths), "sql_text"
            ).select(*FIELD_NAMES)
        reader = {"json": formats.read_jsonl, "csv": formats.read_csv}[file_format]
        return reader(self._spark, paths, person_schema())

    def read_formats(self) -> DataFrame:
        """Return the union of all three formats, with a ``file_format`` column."""
        return union_by_name(
            *(
                self.read_format(name).select(lit(name).alias("file_format"), "*")
                for name in WRITERS
            )
        )

    def format_totals(self) -> DataFrame:
        """Aggregate the records by format and zone. In a consistent archive the three formats have equal totals.

        A null zone is treated as an empty string because CSV cannot distinguish the two.
        """
        return (
            self.read_formats()
            .groupBy("file_format", coalesce("zona", lit("")).alias("zona"))
            .agg(
                F.count("*").alias("records"),
                zero_if_null(F.sum("id_persona")).alias("id_sum"),
                count_if("activo").alias("active_records"),
            )
        )
