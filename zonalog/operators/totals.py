"""Aggregations over log messages. ``count_by_zone`` and ``income_by_state`` support both batch and streaming."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    struct,
    when,
)

from zonalog.functions.basics import zero_if_null
from zonalog.functions.money import mean_from_scaled_sum, scale_for_sum
from zonalog.functions.routing import zone_for_topic
from zonalog.operators.decoding import decode, is_key_missing, validate


def mean_income() -> Column:
    income = scale_for_sum(col("ingreso_mensual"))
    return mean_from_scaled_sum(F.sum(income), count(income)).alias("promedio_ingreso")


def count_by_zone(messages: DataFrame) -> DataFrame:
    """Count messages with a non-null id, grouped by the zone and target topic in the payload."""
    records = decode(messages, ("id_persona", "topic_destino", "zona"))
    return records.groupBy("zona", "topic_destino").agg(
        count("id_persona").alias("total_registros")
    )


def zone_order() -> list[Column]:
    return [asc_nulls_first("zona"), asc_nulls_first("topic_destino")]


def income_by_state(messages: DataFrame) -> DataFrame:
    """Return the mean of finite incomes and the count of messages with a non-null id for each state.

    The two aggregates skip nulls independently, so the count may differ from the mean's denominator.
    """
    records = decode(messages, ("id_persona", "estado", "ingreso_mensual"))
    return records.groupBy("estado").agg(
        mean_income(), count("id_persona").alias("total_personas")
    )


def income_order() -> list[Column]:
    return [desc_nulls_last("promedio_ingreso"), asc_nulls_first("estado")]


def messages_by_topic(messages: DataFrame) -> DataFrame:
    """Count messages per topic, along with the total across all topics in the same zone."""
    topic_counts = messages.groupBy("topic").agg(count("*").alias("messages"))
    return topic_counts.select(
        "topic", zone_for_topic(col("topic")).alias("zona"), "messages"
    ).withColumn("zone_total", F.sum("messages").over(Window.partitionBy("zona")))


def default_bias(messages: DataFrame) -> DataFrame:
    """Compare each state's mean income between the live view and the archive.

    They differ because the archive drops rejected messages, and defaults a missing income to 0 and a missing
    state to an empty string. Both parsers agree on valid messages, so only rejected ones are parsed twice.
    """
    fields = ("estado", "ingreso_mensual")
    is_archived = col("reason").isNull()
    validated = validate(messages, fields).select(
        is_archived.alias("is_archived"),
        col("estado").alias("strict_state"),
        col("ingreso_mensual").alias("strict_income"),
        is_key_missing("estado").alias("lacks_state"),
        is_key_missing("ingreso_mensual").alias("lacks_income"),
        when(~is_archived, col("msg_value")).alias("msg_value"),
    )
    income = scale_for_sum(coalesce("strict_income", "ingreso_mensual"))
    partial_totals = (
        decode(validated, fields)
        .groupBy(
            coalesce("strict_state", "estado").alias("estado"),
            "is_archived",
            "lacks_state",
        )
        .agg(
            count(income).alias("incomes"),
            F.sum(income).alias("total"),
            count_if("lacks_income").alias("zeros"),
        )
    )

    archive_state = when(col("lacks_state"), "").otherwise(col("estado"))
    views = array(
        struct(lit(True).alias("is_live"), col("estado").alias("state")),
        struct(lit(False).alias("is_live"), archive_state.alias("state")),
    )
    is_live = col("is_live")
    totals_by_view = partial_totals.select("*", inline(views)).filter(
        is_live | col("is_archived")
    )

    def sum_if(condition: Column, name: str) -> Column:
        return zero_if_null(F.sum(when(condition, col(name))))

    archive_income_count = sum_if(~is_live, "incomes") + sum_if(~is_live, "zeros")
    return totals_by_view.groupBy(col("state").alias("estado")).agg(
        sum_if(is_live, "incomes").alias("live_incomes"),
        mean_from_scaled_sum(
            sum_if(is_live, "total"), sum_if(is_live, "incomes")
        ).alias("live_mean"),
        archive_income_count.alias("archive_incomes"),
        mean_from_scaled_sum(sum_if(~is_live, "total"), archive_income_count).alias(
            "archive_mean"
        ),
        sum_if(~is_live, "zeros").alias("defaulted_incomes"),
    )
