"""Jobs that publish person records as messages or export them to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonalog.operators import archive_lines
from zonalog.operators.encoding import encode, decode_encoded_messages
from zonalog.schema import FIELD_NAMES, STORED_PERSON_SCHEMA
from zonalog.sources import formats
from zonalog.sources.logs import FolderLog, open_log
from zonalog.sources.tables import read_table
from zonalog.streaming import producer, runs, system
from zonalog.streaming.archiver import Subscriber
from zonalog.vocabulary import DEFAULT_LABEL
from zonalog.workspace import new_shared_path, stage, temporary_stages


def _run_producer(
    spark: SparkSession, data_dir: str, output: str | None
) -> runs.RunPublisher:
    output = output or new_shared_path(spark, "produce")
    publisher = runs.RunPublisher(spark, open_log(spark, f"{output}/log"), output)
    publisher.plan(read_table(spark, data_dir, "producer_runs"))
    publisher.publish()
    return publisher


def produce_people(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate and publish the records requested by each producer run, and read the messages back.

    Totals are persisted after each step. Rerunning with the same ``output`` sends only the remaining records.
    """
    return decode_encoded_messages(
        _run_producer(spark, data_dir, output).log.read(), runs.extract_run_id()
    )


def producer_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the producer runs in steps, and return the totals per run and topic persisted by each step.

    Given the ``output`` of a completed ``produce_people`` job, this sends nothing and reports that job's progress.
    """
    return _run_producer(spark, data_dir, output).progress()


def publish_people(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route and publish the outbox, quarantining records without an id, and read the messages back."""
    output = output or new_shared_path(spark, "publish")
    log = FolderLog(spark, f"{output}/log")
    producer.publish(
        read_table(spark, data_dir, "person_outbox"), log, f"{output}/unroutable"
    )
    return decode_encoded_messages(log.read())


def republish_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild a lost log by publishing the deduplicated records of the JSON archives, and read the messages back.

    Records are rerouted by id because their archived topic or zone may be a default value.
    """
    output = output or new_shared_path(spark, "republish")
    log = FolderLog(spark, f"{output}/log")
    lines = archive_lines.load(
        read_table(spark, data_dir, "archive_lines"), "json"
    ).filter("is_valid")
    with temporary_stages(spark):
        records = stage(
            lines.select(*FIELD_NAMES).drop("topic_destino", "zona").distinct()
        )
        producer.publish(records, log, f"{output}/unroutable")
    return decode_encoded_messages(log.read())


def publish_archive_analyze(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and archive the outbox, run live analytics on it, and reconcile the three counts per topic."""
    output = output or new_shared_path(spark, "system")
    outbox = read_table(spark, data_dir, "person_outbox")
    log = FolderLog(spark, f"{output}/log")
    return system.publish_archive_analyze(
        outbox, log, output, Subscriber(DEFAULT_LABEL, "archiver")
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the person table as messages, with key and value cast to strings."""
    messages = encode(read_table(spark, data_dir, "personas_demo"))
    return messages.select(
        "topic", col("msg_key").cast("string"), col("msg_value").cast("string")
    )


def export_jsonl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the person table as JSON Lines and read it back."""
    output = output or new_shared_path(spark, "jsonl")
    formats.write_jsonl(read_table(spark, data_dir, "personas_demo"), output)
    return formats.read_jsonl(spark, [output], STORED_PERSON_SCHEMA)


def export_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the person table as CSV and read it back. Null strings are read back as empty strings."""
    output = output or new_shared_path(spark, "csv")
    formats.write_csv(read_table(spark, data_dir, "personas_demo"), output)
    return formats.read_csv(spark, [output], STORED_PERSON_SCHEMA)


def export_sql_script(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the person table as a SQL script and read its INSERT statements back."""
    output = output or new_shared_path(spark, "sql")
    inserts_path = formats.write_sql_script(
        read_table(spark, data_dir, "personas_demo"), output
    )
    return formats.read_inserts(spark, [inserts_path])
