"""Parquet tables in a data directory, each stored as ``<name>.parquet`` and read with an explicit schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from zonalog.schema import (
    FIELD_NAMES,
    MESSAGE_SCHEMA,
    STORED_PERSON_SCHEMA,
    person_schema,
)

_UNROUTED_FIELDS = [
    name for name in FIELD_NAMES if name not in ("topic_destino", "zona")
]

SCHEMAS = {
    # The retained message log.
    "zone_messages": MESSAGE_SCHEMA,
    # One row per producer run.
    "producer_runs": "run_id bigint, demo_id string, total_registros bigint, started_at timestamp_ntz",
    # One row per record sent to the broker. Rows with the same run_id and id_persona are duplicates.
    "send_log": (
        "run_id bigint, id_persona bigint, topic string, sent_at timestamp_ntz, answered_at timestamp_ntz, "
        "ack_partition int, ack_offset bigint, send_error string"
    ),
    # Records waiting to be routed and published.
    "person_outbox": person_schema(_UNROUTED_FIELDS, id_persona="bigint"),
    # The relational table loaded from earlier archives. It has no keys or constraints.
    "personas_demo": STORED_PERSON_SCHEMA,
    # One row per archiver run, with the consumer name exactly as entered.
    "subscribers": "subscriber_id bigint, demo_id string, consumer_name string, joined_at timestamp_ntz",
    # Offsets committed by consumer groups.
    "offset_commits": (
        "group_id string, topic string, msg_partition int, next_offset bigint, committed_at timestamp_ntz"
    ),
    # The logical lines of archive files from earlier runs.
    "archive_lines": "archive_label string, subscriber string, file_format string, line_no bigint, line_text string",
}

# Allow a path to be a single file or a directory tree, for both batch and streaming reads.
RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}
# By default, a file stream silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
BATCH_BYTES_SETTING = "spark.zonalog.batchBytes"
_DEFAULT_BATCH_BYTES = 16 * 2**30


def stream_options(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the file stream source options. Unless ``overrides`` sets a per-trigger limit, ``spark.zonalog.batchBytes``
    caps the micro-batch size, so that progress through a backlog is checkpointed incrementally.
    """
    options = {**RECURSIVE_LOOKUP_OPTIONS, **_MAX_FILE_AGE_OPTIONS, **(overrides or {})}
    if not any(
        name.lower() in ("maxfilespertrigger", "maxbytespertrigger") for name in options
    ):
        options["maxBytesPerTrigger"] = spark.conf.get(
            BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)
        )
    return options


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        spark.read.schema(SCHEMAS[name])
        .options(**RECURSIVE_LOOKUP_OPTIONS)
        .parquet(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**stream_options(spark))
        .parquet(table_path(data_dir, name))
    )
