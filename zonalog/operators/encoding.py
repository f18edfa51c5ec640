"""Serialization of person records to and from keyed JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from zonalog.functions import json_text
from zonalog.functions.money import finite_or_null
from zonalog.functions.routing import key_for_id, topic_for_id, zone_for_topic
from zonalog.operators.decoding import payload_text
from zonalog.schema import FIELD_NAMES
from zonalog.vocabulary import ZONE_TOPICS


def assign_topics(records: DataFrame, topics: Sequence[str] = ZONE_TOPICS) -> DataFrame:
    """Set topic_destino and zona by assigning record ids to topics round-robin."""
    topic = topic_for_id(col("id_persona"), topics)
    return records.withColumn("topic_destino", topic).withColumn(
        "zona", zone_for_topic(col("topic_destino"))
    )


def encode(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Serialize routed records into messages with a topic, the id as key, and all 16 fields as a JSON object.

    JSON does not support NaN or infinity, so non-finite incomes are serialized as null.
    """
    return records.withColumn(
        "ingreso_mensual", finite_or_null(col("ingreso_mensual"))
    ).select(
        col("topic_destino").alias("topic"),
        key_for_id(col("id_persona")).alias("msg_key"),
        json_text.record_json().cast("binary").alias("msg_value"),
        *extra_cols,
    )


def decode_encoded_messages(
    messages: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Deserialize the output of ``encode`` into topic, key and fields, keeping ids at their original bigint width."""
    record = json_text.parse_fields(
        payload_text(), FIELD_NAMES, json_text.STRICT_JSON_OPTIONS, id_persona="bigint"
    )
    return messages.withColumn("record", record).select(
        *extra_cols,
        "topic",
        col("msg_key").cast("string"),
        *(f"record.{name}" for name in FIELD_NAMES),
    )
