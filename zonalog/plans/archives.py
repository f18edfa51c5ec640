"""Jobs that archive the log, and that load and validate archives from earlier runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from zonalog.operators import archive_lines, erasing
from zonalog.operators.archive_lines import ARCHIVE_KEY
from zonalog.operators.joining import union_by_name
from zonalog.operators.subscriptions import distinct_subscribers
from zonalog.schema import FIELD_NAMES
from zonalog.sources import formats
from zonalog.sources.folders import Folder
from zonalog.sources.logs import FolderLog
from zonalog.sources.tables import RECURSIVE_LOOKUP_OPTIONS, read_table, table_path
from zonalog.streaming.archiver import Archive, Subscriber
from zonalog.streaming.running import await_queries
from zonalog.streaming.subscribers import SharedArchiver
from zonalog.vocabulary import DEFAULT_LABEL
from zonalog.workspace import (
    new_shared_path,
    save_table,
    run_concurrently,
    stage,
    temporary_stages,
)

_SUBSCRIBER_COUNTS_SCHEMA = (
    "demo_id string, subscriber string, group_id string, archive_name string, "
    "records bigint, rejected bigint, own_label_records bigint"
)
_PURGED_TABLES = ("personas_demo", "archive_lines")


def _log(spark: SparkSession, data_dir: str) -> FolderLog:
    return FolderLog(spark, table_path(data_dir, "zone_messages"))


def archive_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the zone topics as JSON Lines, CSV and SQL, quarantining invalid messages, and return the records."""
    archive = Archive(
        spark,
        output or new_shared_path(spark, "archives"),
        Subscriber(DEFAULT_LABEL, "archiver"),
    )
    await_queries(archive.subscribe(_log(spark, data_dir)))
    return archive.records()


def archive_per_subscriber(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the full log for each subscriber, with separate offsets and archives, and return their record counts.

    The log is parsed once for all subscribers. A failing subscriber does not block the others; its error is
    raised at the end.
    """
    subscriber_keys = distinct_subscribers(
        read_table(spark, data_dir, "subscribers")
    ).select("demo_id", "subscriber")
    subscribers = (Subscriber(*row) for row in subscriber_keys.toLocalIterator())
    archiver = SharedArchiver(
        spark, output or new_shared_path(spark, "archives"), subscribers
    )
    archiver.run(_log(spark, data_dir))
    counts_dir = Folder(spark, new_shared_path(spark, "tallies"))
    counts_dir.create()

    def write_counts(index: int, archive: Archive) -> None:
        archive.tally().write.parquet(f"{counts_dir.path}/{index}")

    run_concurrently(
        spark,
        (
            partial(write_counts, *args)
            for args in enumerate(archiver.archives.values())
        ),
    )
    return (
        spark.read.schema(_SUBSCRIBER_COUNTS_SCHEMA)
        .options(**RECURSIVE_LOOKUP_OPTIONS)
        .parquet(counts_dir.path)
    )


def _load_archive(
    spark: SparkSession, data_dir: str, file_format: str, output: str | None
) -> DataFrame:
    """Parse one archive format in a single pass into a table partitioned into ``records`` and ``quarantine``."""
    output = output or new_shared_path(spark, f"{file_format}-archive")
    is_valid = col("is_valid")
    lines = archive_lines.load(
        read_table(spark, data_dir, "archive_lines"), file_format
    ).select(
        *ARCHIVE_KEY,
        "line_no",
        is_valid,
        *FIELD_NAMES,
        when(~is_valid, col("line_text")).alias("line_text"),
        when(is_valid, "records").otherwise("quarantine").alias("table"),
    )
    lines.write.partitionBy("table").parquet(output)
    return spark.read.schema(lines.schema).parquet(output).drop("line_text", "table")


def load_json_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load JSON Lines archives into a typed table, quarantining the raw text of truncated or type-invalid lines."""
    return _load_archive(spark, data_dir, "json", output)


def load_csv_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV archives into a typed table, skipping headers and quarantining truncated or type-invalid lines."""
    return _load_archive(spark, data_dir, "csv", output)


def load_sql_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load SQL archives into a typed table without executing them, quarantining truncated or type-invalid lines."""
    return _load_archive(spark, data_dir, "sql", output)


def reconcile_archive_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids on which a subscriber's JSON, CSV and SQL archives disagree after crashes."""
    return archive_lines.reconcile_formats(read_table(spark, data_dir, "archive_lines"))


def repair_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild each subscriber's three archives after crashes, restoring lost records and deduplicating replays.

    Under ``output``, ``json``, ``csv`` and ``sql`` hold the rebuilt archives, ``records`` shows where each record
    was found, and ``quarantine`` holds the lines that could not be parsed.
    """
    output = output or new_shared_path(spark, "repaired-archives")
    with temporary_stages(spark):
        parsed_lines = stage(
            archive_lines.parse_all_formats(
                read_table(spark, data_dir, "archive_lines")
            )
        )
        records = save_table(
            archive_lines.deduplicate_across_formats(parsed_lines), f"{output}/records"
        )
        invalid_lines = parsed_lines.filter(~col("is_valid")).select(
            *ARCHIVE_KEY, "file_format", "line_no", "line_text"
        )
        invalid_lines.write.parquet(f"{output}/quarantine")
    formats.write_archives(records, output, ARCHIVE_KEY)
    return records


def compare_subscriber_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all subscribers of a label archived the same records, and count replayed and missing records."""
    return archive_lines.compare_subscribers(
        read_table(spark, data_dir, "archive_lines")
    )


def consolidate_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all JSON archives into a deduplicated table partitioned by label.

    Rerunning with the same ``output`` overwrites only the partitions for labels present in the input.
    """
    output = output or new_shared_path(spark, "consolidated")
    records = archive_lines.consolidate(read_table(spark, data_dir, "archive_lines"))
    # Rebalancing writes a small label to a single file and splits a large one across many tasks.
    writer = records.hint("rebalance", "archive_label").write.partitionBy(
        "archive_label"
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(output)
    # An empty-string partition value is read back as null. Labels are never null, so it is safe to restore it.
    return (
        spark.read.schema(records.schema)
        .parquet(output)
        .select(*records.columns)
        .fillna("", ["archive_label"])
    )


def erase_run_label(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Erase a run label's records from the person table and all archives, and return an erasure report.

    The input is not modified. ``output`` becomes a data directory with purged copies of ``personas_demo`` and
    ``archive_lines``, plus ``set_aside``, which holds the corrupt lines that mention the label for manual review.
    The text of an erased line is never written, even to temporary storage.
    """
    output = output or new_shared_path(spark, "purged")
    status = col("fate")
    people, lines = (read_table(spark, data_dir, name) for name in _PURGED_TABLES)
    people_with_status = erasing.with_record_erasure_status(people, label)
    lines_with_status = erasing.with_line_erasure_status(lines, label)
    purged_people, purged_lines = (
        save_table(
            df.filter(status == erasing.KEPT).drop("fate"), table_path(output, name)
        )
        for name, df in zip(_PURGED_TABLES, (people_with_status, lines_with_status))
    )
    with temporary_stages(spark):
        review_text = when(status == erasing.SET_ASIDE, col("line_text"))
        removed_lines = stage(
            lines_with_status.filter(status != erasing.KEPT).withColumn(
                "line_text", review_text
            )
        )
        removed_lines.filter(status == erasing.SET_ASIDE).drop("fate").write.parquet(
            f"{output}/set_aside"
        )
        report = union_by_name(
            erasing.build_erasure_report(
                "archive_lines",
                lines,
                removed_lines,
                purged_lines,
                *erasing.ARCHIVE_FILE_KEY,
            ),
            erasing.build_erasure_report(
                "personas_demo", people, people_with_status, purged_people
            ),
        )
        return save_table(report, f"{output}/receipt")
