"""Batch jobs that process the payloads of the entire retained log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonalog.operators import history, log_health, merging, repairing, totals
from zonalog.operators.decoding import (
    filter_accepted,
    decode,
    in_topics,
    normalize,
    filter_rejected,
    validate,
    value_bytes,
)
from zonalog.operators.ordered import with_global_row_number
from zonalog.schema import FIELD_NAMES, POSITION_COLUMNS, NON_TEXT_FIELDS
from zonalog.sources.tables import read_table
from zonalog.workspace import new_shared_path, save_table, stage, temporary_stages


def _read_zone_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_topics(read_table(spark, data_dir, "zone_messages"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently decode each zone-topic message into its log position and 16 typed fields."""
    return decode(_read_zone_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, *FIELD_NAMES
    )


def normalize_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archivable records of the retained log with defaults applied, without writing archives."""
    return filter_accepted(normalize(_read_zone_messages(spark, data_dir))).select(
        *POSITION_COLUMNS, *FIELD_NAMES
    )


def reject_invalid_payloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write unarchivable messages to a rejects table with their reason, raw key and raw value, and list them."""
    rejected = filter_rejected(validate(_read_zone_messages(spark, data_dir), ()))
    table = save_table(rejected, output or new_shared_path(spark, "rejects"))
    return table.select(*POSITION_COLUMNS, "reason", value_bytes().alias("value_bytes"))


def repair_rejected_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Coerce mistyped numbers and booleans, writing fixed messages to ``repaired`` and the rest to ``quarantine``."""
    output = output or new_shared_path(spark, "repair")
    with temporary_stages(spark):
        rejected = stage(
            filter_rejected(validate(_read_zone_messages(spark, data_dir), ()))
        )
        attempts = stage(repairing.repair_type_errors(rejected))
        attempts.filter("repaired").select(
            *POSITION_COLUMNS,
            "msg_time",
            "msg_key",
            col("repaired_value").alias("msg_value"),
        ).write.parquet(f"{output}/repaired")
        repairing.get_unrepaired_messages(rejected, attempts).write.parquet(
            f"{output}/quarantine"
        )
        return save_table(
            attempts.select(*POSITION_COLUMNS, "repaired", *NON_TEXT_FIELDS),
            f"{output}/attempts",
        )


def count_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per zone and target topic, ordered by zone."""
    return with_global_row_number(
        totals.count_by_zone(_read_zone_messages(spark, data_dir)), *totals.zone_order()
    )


def income_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by mean monthly income."""
    return with_global_row_number(
        totals.income_by_state(_read_zone_messages(spark, data_dir)),
        *totals.income_order(),
    )


def default_bias_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much archive defaults and rejections bias each state's mean income relative to the live result."""
    return totals.default_bias(_read_zone_messages(spark, data_dir))


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic whose topic, key, target topic or zone violates the routing rule."""
    return log_health.routing_audit(_read_zone_messages(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys that producers send: unknown keys, missing keys and explicit nulls."""
    return log_health.payload_key_profile(_read_zone_messages(spark, data_dir))


def table_fit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived values that do not fit the SQL table's column types."""
    return merging.find_oversized_fields(_read_zone_messages(spark, data_dir))


def upsert_personas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each person's latest record into a new copy of the person table, and quarantine invalid changes."""
    output = output or new_shared_path(spark, "upsert")
    is_valid = col("set_aside").isNull()
    with temporary_stages(spark):
        changes = stage(merging.prepare_upserts(_read_zone_messages(spark, data_dir)))
        changes.filter(~is_valid).drop(*FIELD_NAMES).write.parquet(
            f"{output}/set_aside"
        )
        merged = merging.merge(
            read_table(spark, data_dir, "personas_demo"), changes.filter(is_valid)
        )
        return save_table(merged, f"{output}/personas_demo.parquet")


def person_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a versioned history of each person's state, city, occupation, income and active status."""
    with temporary_stages(spark):
        versions = history.person_history(_read_zone_messages(spark, data_dir))
        return save_table(versions, output or new_shared_path(spark, "history"))
