"""Message log backends: a Kafka cluster, or a directory of Parquet files when no broker is available.

Both return messages with the same schema (``MESSAGE_SCHEMA``) and accept topic, msg_key, msg_value and
optional headers columns, so every job runs on either backend.
"""

import json
import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    shiftleft,
    spark_partition_id,
)

from zonalog.functions.basics import array_of
from zonalog.functions.times import to_utc_ntz
from zonalog.operators.decoding import in_topics
from zonalog.operators.joining import broadcast_if_small
from zonalog.operators.subscriptions import get_end_offsets, get_messages_from_offsets
from zonalog.schema import HEADERS_SCHEMA, MESSAGE_SCHEMA, PARTITION_COLUMNS
from zonalog.sources.folders import Folder
from zonalog.sources.manifests import Manifest, ManifestStore
from zonalog.sources.tables import RECURSIVE_LOOKUP_OPTIONS, stream_options
from zonalog.vocabulary import PARTITIONS_PER_TOPIC, ZONE_TOPICS
from zonalog.workspace import stage, temporary_stages

logger = logging.getLogger(__name__)

EARLIEST = "earliest"
LATEST = "latest"
_KAFKA_PREFIX = "kafka://"
_APPEND_PREFIX = "append-"
# Each append records the end offsets of all partitions here. Log readers ignore names with a leading underscore.
_END_OFFSETS_FILE = "_ends.json"
# ``monotonically_increasing_id`` stores the row index in this many low bits and the Spark partition ID above them.
_ROW_IN_TASK_BITS = 33


class MessageLog(Protocol):
    # Whether a failed append is guaranteed to have written nothing.
    is_atomic: bool

    def read(self, topics: Sequence[str] = ZONE_TOPICS) -> DataFrame:
        """Return the retained messages for the given topics, including headers."""

    def stream(
        self,
        topics: Sequence[str] = ZONE_TOPICS,
        start: str = EARLIEST,
        reader_folder: str | None = None,
    ) -> DataFrame:
        """Subscribe to the topics. ``start`` only applies to the first run of the reader that owns ``reader_folder``."""

    def append(self, messages: DataFrame, token: str = "") -> Counter[str]:
        """Write each message to its topic, partitioned by key. Raise on failure.

        Return the message count per zone topic. An atomic log treats ``token`` as an idempotency key and skips repeats.
        """


def _row_index_in_task() -> Column:
    return monotonically_increasing_id().bitwiseAND(2**_ROW_IN_TASK_BITS - 1)


def _task_partition_counts(assigned_df: DataFrame) -> DataFrame:
    """Count messages per task and topic partition using only topics and keys, without reading or encoding payloads.

    Also add the number of preceding rows in the task once it is sorted by topic partition (``_before_in_task``)
    and in the topic partition (``_before_in_partition``).
    """
    counts_df = (
        assigned_df.select(*PARTITION_COLUMNS, spark_partition_id().alias("_task"))
        .groupBy(*PARTITION_COLUMNS, "_task")
        .count()
    )
    row_count = col("_rows")
    return counts_df.withColumnRenamed("count", "_rows").withColumns(
        {
            "_before_in_task": F.sum(row_count).over(
                Window.partitionBy("_task").orderBy(*PARTITION_COLUMNS)
            )
            - row_count,
            "_before_in_partition": F.sum(row_count).over(
                Window.partitionBy(*PARTITION_COLUMNS).orderBy("_task")
            )
            - row_count,
        }
    )


class FolderLog:
    """A message log backed by Parquet files. Any table of messages can be read as a log.

    Each append is one directory, renamed into place because Spark's file stream source reads every file it lists.
    Only one producer may write at a time. Offsets are contiguous within each partition and follow the input order.
    ``options`` are passed to the file stream source, e.g. ``maxBytesPerTrigger``.
    """

    is_atomic = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str] | None = None,
        num_partitions: int = PARTITIONS_PER_TOPIC,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partitions = num_partitions
        self._options = stream_options(spark, options)

    def _read(self, folder: Folder) -> DataFrame:
        reader = self._spark.read.schema(f"{MESSAGE_SCHEMA}, {HEADERS_SCHEMA}").options(
            **RECURSIVE_LOOKUP_OPTIONS
        )
        return reader.parquet(folder.path)

    def read(self, topics: Sequence[str] = ZONE_TOPICS) -> DataFrame:
        return in_topics(self._read(self._folder), topics)

    def stream(
        self,
        topics: Sequence[str] = ZONE_TOPICS,
        start: str = EARLIEST,
        reader_folder: str | None = None,
    ) -> DataFrame:
        if start not in (EARLIEST, LATEST):
            raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}, not {start!r}")
        reader = self._spark.readStream.schema(MESSAGE_SCHEMA).options(**self._options)
        messages = in_topics(reader.parquet(self._folder.path), topics)
        if reader_folder is None:
            if start == LATEST:
                raise ValueError(
                    "to start at the end of a folder log, a reader needs a folder to note that end in"
                )
            return messages

        # Persist the initial start position, or restarting from latest would skip messages that arrived during downtime.
        start_store = ManifestStore(Folder(self._spark, reader_folder) / "start")
        if not start_store.names():
            with start_store.commit(Manifest(start)) as new_path:
                if start == LATEST:
                    get_end_offsets(self.read(topics)).write.parquet(new_path(""))
        if not (offset_paths := start_store.paths()):
            return messages
        return get_messages_from_offsets(
            messages, self._spark.read.parquet(*offset_paths), others="keep"
        )

    def _ends(self, append_names: list[str]) -> Counter[tuple[str, int]]:
        """Return each partition's end offset, scanning the log only if the latest append did not record them."""
        if (
            append_names
            and (
                offsets_file := self._folder / append_names[-1] / _END_OFFSETS_FILE
            ).exists()
        ):
            end_offsets = json.loads(offsets_file.read_text())
        else:
            end_offsets = (
                get_end_offsets(self._read(self._folder)).collect()
                if self._folder.names()
                else []
            )
        return Counter(
            {(topic, partition): offset for topic, partition, offset in end_offsets}
        )

    def _write(
        self, assigned_df: DataFrame, end_offsets: Counter[tuple[str, int]], path: str
    ) -> Counter[tuple[str, int]] | None:
        """Assign offset ranges to each task, then encode and write the messages in one pass without a shuffle.

        Return the message count per partition, or None if the rows per task changed between the count and the write.
        """
        ranges_df = broadcast_if_small(_task_partition_counts(assigned_df))
        partition_totals = ranges_df.groupBy(*PARTITION_COLUMNS).sum("_rows").collect()
        appended_counts = Counter(
            {(topic, partition): count for topic, partition, count in partition_totals}
        )
        if not appended_counts:
            return appended_counts
        topics = sorted({topic for topic, _ in appended_counts})
        partition_index = (
            array_position(array_of(topics), col("topic")) - 1
        ) * self._partitions + col("msg_partition")
        base_offsets = array_of(
            end_offsets[topic, partition]
            for topic in topics
            for partition in range(self._partitions)
        )

        # A single numeric sort key is fastest, and its low bits preserve the message order for each key.
        with_sort_key_df = assigned_df.withColumn(
            "_order",
            shiftleft(partition_index, _ROW_IN_TASK_BITS) + _row_index_in_task(),
        )
        sorted_df = with_sort_key_df.sortWithinPartitions("_order")
        indexed_df = sorted_df.withColumns(
            {"_task": spark_partition_id(), "_row": _row_index_in_task()}
        )
        index_in_range = col("_row") - col("_before_in_task")
        observation = Observation()
        in_range_count = count_if(
            (index_in_range >= 0) & (index_in_range < col("_rows"))
        ).alias("fitting")
        indexed_df.join(ranges_df, [*PARTITION_COLUMNS, "_task"], "left").observe(
            observation, F.count("*").alias("all"), in_range_count
        ).select(
            *assigned_df.columns,
            (
                get(base_offsets, partition_index.cast("int"))
                + col("_before_in_partition")
                + index_in_range
            ).alias("msg_offset"),
            to_utc_ntz(current_timestamp()).alias("msg_time"),
        ).write.parquet(
            path
        )
        # If the written and counted totals match and every row is within its range, the offsets have no gaps or overlaps.
        return (
            appended_counts
            if observation.get["all"]
            == observation.get["fitting"]
            == appended_counts.total()
            else None
        )

    def append(self, messages: DataFrame, token: str = "") -> Counter[str]:
        """Append messages using one pass over the keys and one over the full rows.

        This relies on deterministic partitioning, as with scans and hash partitioning. A mismatch caused by other inputs
        or by a retried task receiving different rows is detected before commit; the input is then staged and rewritten.
        """
        append_names = [
            name for name in self._folder.names() if name.startswith(_APPEND_PREFIX)
        ]
        if token and any(name.partition(".")[2] == token for name in append_names):
            return Counter()
        sequence_number = (
            int(append_names[-1].removeprefix(_APPEND_PREFIX).partition(".")[0]) + 1
            if append_names
            else 0
        )
        target_dir = self._folder / (
            f"{_APPEND_PREFIX}{sequence_number:012d}" + (f".{token}" if token else "")
        )
        end_offsets = self._ends(append_names)
        assigned_df = messages.drop("msg_offset", "msg_time").withColumns(
            {
                "topic": coalesce(
                    "topic",
                    raise_error("a message without a topic cannot be published"),
                ),
                "msg_partition": pmod(F.hash("msg_key"), lit(self._partitions)),
            }
        )
        for is_retry in (False, True):
            with temporary_stages(self._spark), self._folder.scratch(
                "_drafts"
            ) as temp_dir:
                appended_counts = self._write(
                    stage(assigned_df) if is_retry else assigned_df,
                    end_offsets,
                    temp_dir.path,
                )
                if appended_counts is not None:
                    (temp_dir / _END_OFFSETS_FILE).write_text(
                        json.dumps(
                            [
                                [*topic_partition, offset]
                                for topic_partition, offset in (
                                    end_offsets + appended_counts
                                ).items()
                            ]
                        )
                    )
                    temp_dir.move_to(target_dir)
                    return sum(
                        (
                            Counter({topic: count})
                            for (topic, _), count in appended_counts.items()
                        ),
                        Counter(),
                    )
            logger.warning(
                "the messages for %s were dealt to other tasks than when they were counted",
                target_dir.path,
            )
        raise OSError(f"could not number the messages for {target_dir.path}")


# Leader-only acks with five retries. A single in-flight request preserves per-key ordering.
_KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.retries": "5",
    "kafka.retry.backoff.ms": "1000",
    "kafka.request.timeout.ms": "60000",
    "kafka.delivery.timeout.ms": "120000",
    "kafka.max.block.ms": "60000",
    "kafka.linger.ms": "5",
    "kafka.max.in.flight.requests.per.connection": "1",
}


def from_kafka_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        to_utc_ntz(col("timestamp")).alias("msg_time"),
        *extra_cols,
    )


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    """Rename columns to match the Kafka sink schema. Without a partition column, the sink partitions by key."""
    return messages.withColumnsRenamed({"msg_key": "key", "msg_value": "value"})


class KafkaLog:
    """A message log backed by a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector and override the defaults, e.g. security settings or
    ``maxOffsetsPerTrigger``. No consumer group is set because each reader tracks its offsets in its checkpoint.
    """

    is_atomic = False

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    def reader_options(self, topics: Sequence[str], start: str) -> dict[str, str]:
        return {
            "subscribe": ",".join(topics),
            "startingOffsets": start,
            "failOnDataLoss": "false",
            # Split a hot partition's backlog across multiple tasks.
            "maxRecordsPerPartition": "500000",
            # Process a backlog in bounded micro-batches so that progress is checkpointed after each one.
            "maxOffsetsPerTrigger": "100000000",
            **self._options,
        }

    def writer_options(self) -> dict[str, str]:
        return {**_KAFKA_PRODUCER_OPTIONS, **self._options}

    def read(self, topics: Sequence[str] = ZONE_TOPICS) -> DataFrame:
        reader = self._spark.read.format("kafka").options(
            **self.reader_options(topics, EARLIEST)
        )
        return from_kafka_columns(
            reader.option("includeHeaders", "true").load(), "headers"
        )

    def stream(
        self,
        topics: Sequence[str] = ZONE_TOPICS,
        start: str = EARLIEST,
        reader_folder: str | None = None,
    ) -> DataFrame:
        reader = self._spark.readStream.format("kafka").options(
            **self.reader_options(topics, start)
        )
        return from_kafka_columns(reader.load())

    def append(self, messages: DataFrame, token: str = "") -> Counter[str]:
        observation = Observation()
        observed_df = messages.observe(
            observation,
            *(count_if(col("topic") == topic).alias(topic) for topic in ZONE_TOPICS),
        )
        to_kafka_columns(observed_df).write.format("kafka").options(
            **self.writer_options()
        ).save()
        return Counter(observation.get)


def open_log(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> MessageLog:
    """Return a ``KafkaLog`` for ``kafka://host:port[,host:port...]`` and a ``FolderLog`` for any other address.

    The directory is created if missing, since subscribers may start before the first producer.
    """
    if address.startswith(_KAFKA_PREFIX):
        return KafkaLog(spark, address.removeprefix(_KAFKA_PREFIX), options)
    if not Folder(spark, address).exists():
        Folder(spark, address).create()
    return FolderLog(spark, address, options)
