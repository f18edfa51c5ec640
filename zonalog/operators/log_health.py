"""Health checks for the message log: offset gaps, late messages, partition skew, routing and payload structure."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    call_function,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    is_valid_utf8,
    lit,
    map_keys,
    map_values,
    posexplode,
    reverse,
    spark_partition_id,
    struct,
    transform,
    when,
)

from zonalog.functions import json_text
from zonalog.functions.basics import any_of, array_of, int_div, zero_if_null
from zonalog.functions.routing import key_for_id, topic_for_id, zone_for_topic
from zonalog.functions.times import seconds
from zonalog.operators.decoding import (
    with_columns_evaluated_once,
    decode,
    payload_text,
    value_bytes,
)
from zonalog.operators.ordered import (
    greatest_of,
    neighbours,
    number_chunk,
    with_running_totals,
)
from zonalog.operators.quantiles import exact_quantiles
from zonalog.schema import FIELD_NAMES, PARTITION_COLUMNS, POSITION_COLUMNS
from zonalog.workspace import checkpoint

# At this sketch size, the count error for any key is below 0.03% of the total row count.
_MAX_TRACKED_KEYS = 10_000
_FINAL_MERGE_SKETCHES = 256


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition."""
    offset = col("msg_offset")
    previous_offset = col("previous_msg_offset")
    pairs = neighbours(
        messages.select(*POSITION_COLUMNS, "msg_time"),
        PARTITION_COLUMNS,
        "msg_offset",
        number_chunk(offset),
    )
    return pairs.filter(offset - previous_offset > 1).select(
        *PARTITION_COLUMNS,
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing"),
        col("previous_msg_time").alias("time_before"),
        col("msg_time").alias("time_after"),
    )


def _with_lateness(messages: DataFrame) -> DataFrame:
    """Add the running maximum timestamp per partition and each message's ``lateness`` relative to it."""
    aggregates = {"newest_before": greatest_of(col("msg_time"))}
    chunk = number_chunk(col("msg_offset"))
    max_time_df = with_running_totals(
        messages.select(*POSITION_COLUMNS, "msg_time"),
        PARTITION_COLUMNS,
        ["msg_offset"],
        chunk,
        aggregates,
    )
    lateness = col("newest_before") - col("msg_time")
    return max_time_df.withColumns(
        {"lateness": lateness, "late_seconds": lateness.cast("long")}
    )


def late_messages(messages: DataFrame, tolerance_seconds: int = 600) -> DataFrame:
    """Return messages more than ``tolerance_seconds`` older than a preceding message in the same partition."""
    late_df = _with_lateness(messages).filter(
        col("lateness") > seconds(tolerance_seconds)
    )
    return late_df.select(
        *POSITION_COLUMNS, "msg_time", "newest_before", "late_seconds"
    )


def lateness_profile(messages: DataFrame) -> DataFrame:
    """Return the p90, p99, p99.9 and maximum lateness per topic, in whole seconds."""
    counts = checkpoint(
        _with_lateness(messages).groupBy("topic", "late_seconds").count()
    )
    quantiles = {
        "p90": Fraction(9, 10),
        "p99": Fraction(99, 100),
        "p999": Fraction(999, 1000),
        "worst": Fraction(1),
    }
    hour_bucket = int_div(col("late_seconds"), 3600)
    profile = exact_quantiles(
        counts, ["topic"], "late_seconds", hour_bucket, quantiles, weight=col("count")
    )
    return profile.withColumnRenamed("values", "messages")


def partition_skew(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, byte count, share of its topic and most frequent key (hex-encoded)."""
    key_stats = messages.groupBy(*PARTITION_COLUMNS, "msg_key").agg(
        count("*").alias("messages"), F.sum(value_bytes()).alias("value_bytes")
    )
    key_rank = struct((-col("messages")).alias("rank"), "msg_key")
    partition_stats = key_stats.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("messages").alias("messages"),
        zero_if_null(F.sum("value_bytes")).alias("value_bytes"),
        count("msg_key").alias("distinct_keys"),
        F.min(when(col("msg_key").isNotNull(), key_rank)).alias("top"),
    )
    return partition_stats.select(
        *PARTITION_COLUMNS,
        "messages",
        "value_bytes",
        (col("messages") / F.sum("messages").over(Window.partitionBy("topic"))).alias(
            "topic_share"
        ),
        "distinct_keys",
        F.hex("top.msg_key").alias("top_key"),
        zero_if_null(-col("top.rank")).alias("top_key_messages"),
    )


def hot_keys(messages: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Estimate which keys account for at least ``min_share`` of keyed messages, in one pass with bounded memory.

    Each task builds a frequent-items sketch. The sketches are merged in two stages so that no single task has
    to receive all of them.
    """
    keyed_messages = messages.filter(col("msg_key").isNotNull())
    sketches = keyed_messages.groupBy(spark_partition_id() % _FINAL_MERGE_SKETCHES).agg(
        call_function(
            "approx_top_k_accumulate", F.hex("msg_key"), lit(_MAX_TRACKED_KEYS)
        ).alias("sketch"),
        count("*").alias("messages"),
    )
    # Group by a constant so that an empty log, which has no sketch to estimate from, produces no rows.
    merged_sketch = sketches.groupBy(lit(True)).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(_MAX_TRACKED_KEYS)
        ).alias("sketch"),
        F.sum("messages").alias("keyed_messages"),
    )
    top_keys = call_function(
        "approx_top_k_estimate", col("sketch"), lit(_MAX_TRACKED_KEYS)
    )
    estimates = merged_sketch.select("keyed_messages", inline(top_keys))
    return estimates.filter(col("count") >= min_share * col("keyed_messages")).select(
        col("item").alias("key_hex"),
        col("count").alias("approx_messages"),
        "keyed_messages",
    )


def routing_audit(messages: DataFrame) -> DataFrame:
    """Count routing violations per topic: wrong topic, key, destination topic or zone."""
    person_id = col("id_persona")
    topic = col("topic")
    violations = {
        "wrong_route": topic_for_id(person_id) != topic,
        "wrong_key": person_id.isNotNull()
        & ~col("msg_key").eqNullSafe(key_for_id(person_id)),
        "wrong_destination": col("topic_destino") != topic,
        "wrong_zone": col("zona") != zone_for_topic(topic),
    }
    return (
        decode(messages, ("id_persona", "topic_destino", "zona"))
        .groupBy("topic")
        .agg(
            count("*").alias("messages"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
            count_if(any_of(violations.values())).alias("any_fault"),
        )
    )


def payload_key_profile(messages: DataFrame) -> DataFrame:
    """Count the JSON objects in which each top-level key or schema field is present, absent or explicitly null.

    Messages are first grouped by shape (their keys and null flags), so only the few distinct shapes are exploded.
    """
    members = when(
        is_valid_utf8(payload_text()), json_text.object_members(payload_text())
    )
    shapes = checkpoint(
        with_columns_evaluated_once(messages, {"members": members})
        .filter(col("members").isNotNull())
        .groupBy(
            map_keys("members").alias("keys"),
            transform(map_values("members"), lambda value: value.isNull()).alias(
                "nulls"
            ),
        )
        .agg(
            count("*").alias("present"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    object_count = shapes.agg(zero_if_null(F.sum("present"))).first()[0]

    is_last_occurrence = array_position(reverse("keys"), col("key_name")) == array_size(
        "keys"
    ) - col("place")
    observed_keys = shapes.select(
        "*", posexplode("keys").alias("place", "key_name")
    ).filter(is_last_occurrence)
    schema_keys = messages.sparkSession.range(1).select(
        explode(array_of(FIELD_NAMES)).alias("key_name")
    )
    present_count = zero_if_null(F.sum("present"))
    return (
        observed_keys.unionByName(schema_keys, allowMissingColumns=True)
        .groupBy("key_name")
        .agg(
            col("key_name").isin(*FIELD_NAMES).alias("is_known"),
            present_count.alias("present"),
            (object_count - present_count).alias("absent"),
            zero_if_null(F.sum(when(get("nulls", "place"), col("present")))).alias(
                "explicit_nulls"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
