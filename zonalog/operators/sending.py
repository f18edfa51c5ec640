"""Producer send metrics and delivery reconciliation.

The send log contains duplicates: rows with the same run_id and id_persona are counted once.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from zonalog.functions.basics import array_of, ceil_div, zero_if_null
from zonalog.functions.id_sets import (
    IDS_PER_WORD,
    count_ids,
    id_bitset_agg,
    consecutive_id_ranges,
    id_word_index,
    clip_id_bitset,
)
from zonalog.functions.routing import key_for_id
from zonalog.functions.times import seconds_between
from zonalog.operators.decoding import decode, in_topics
from zonalog.operators.joining import join_lookup, join_salted
from zonalog.operators.ordered import (
    neighbours,
    number_chunk,
    sum_of,
    with_running_totals,
)
from zonalog.operators.quantiles import exact_quantiles
from zonalog.schema import PERSON_KEY, POSITION_COLUMNS
from zonalog.vocabulary import ZONE_BY_TOPIC, ZONE_TOPICS, ZONES
from zonalog.workspace import checkpoint, settled, stage

REPORT_INTERVAL = 1_000


def _failed() -> Column:
    return col("send_error").isNotNull()


def _is_acknowledged() -> Column:
    return ~_failed() & col("ack_partition").isNotNull() & col("ack_offset").isNotNull()


def _count_sends_by_topic(sends: DataFrame) -> DataFrame:
    person_id = col("id_persona")
    bitsets = (
        in_topics(sends)
        .groupBy("run_id", "topic", id_word_index(person_id))
        .agg(
            id_bitset_agg(person_id).alias("sent"),
            id_bitset_agg(person_id, only=_failed()).alias("failed"),
        )
    )
    return bitsets.groupBy("run_id", "topic").agg(
        count_ids("sent").alias("sent"), count_ids("failed").alias("failed")
    )


def sent_by_topic(runs: DataFrame, sends: DataFrame) -> DataFrame:
    """Count total and failed sends for each run and each of the five zone topics, including zero counts."""
    run_topics = runs.select(
        "run_id", explode(array_of(ZONE_TOPICS)).alias("topic"), "demo_id"
    )
    counts = run_topics.join(_count_sends_by_topic(sends), ["run_id", "topic"], "left")
    return counts.fillna(0, subset=["sent", "failed"])


def with_max_sent_id(runs: DataFrame, sends: DataFrame) -> DataFrame:
    """Add ``reached_id``: the highest id a run sent within its requested range, regardless of outcome, or 0 if none."""
    person_id = col("id_persona")
    sends_with_total = join_lookup(
        sends.select("run_id", person_id),
        runs.select("run_id", "total_registros"),
        ["run_id"],
    )
    in_range_sends = sends_with_total.filter(
        person_id.between(1, col("total_registros"))
    )
    max_ids = in_range_sends.groupBy("run_id").agg(F.max(person_id).alias("reached_id"))
    return runs.join(max_ids, "run_id", "left").fillna(0, ["reached_id"])


def running_totals(sends: DataFrame) -> DataFrame:
    """Return each run's cumulative send count per zone at every sent id that is a positive multiple of 1,000."""
    person_id = col("id_persona")
    bitsets = sends.groupBy("run_id", id_word_index(person_id).alias("word")).agg(
        F.max(person_id).alias("id_persona"),
        *(
            id_bitset_agg(person_id, only=col("topic") == topic).alias(zone)
            for topic, zone in ZONE_BY_TOPIC.items()
        ),
    )
    bucket = ceil_div(col("word"), REPORT_INTERVAL // IDS_PER_WORD).alias("thousand")
    bucket_counts = bitsets.groupBy("run_id", bucket).agg(
        F.max(person_id).alias("id_persona"),
        *(count_ids(zone).alias(zone) for zone in ZONES),
    )
    aggregations = {zone: sum_of(col(zone)) for zone in ZONES}
    chunk = number_chunk(col("thousand"))
    cumulative = with_running_totals(
        checkpoint(bucket_counts), ["run_id"], ["thousand"], chunk, aggregations
    )
    return cumulative.filter(
        (person_id > 0) & (person_id % REPORT_INTERVAL == 0)
    ).select("run_id", "id_persona", *ZONES)


def delivery_audit(sends: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each run's sends by outcome: failed, unanswered, lost, delivered or mismatched.

    An acknowledged send is classified by what the log holds at its acknowledged position: no message (lost),
    a message with the same key (delivered) or a message with a different key (mismatched).
    """
    person_id = col("id_persona")
    acked_sends = sends.filter(_is_acknowledged()).select(
        "run_id",
        "id_persona",
        "topic",
        col("ack_partition").alias("msg_partition"),
        col("ack_offset").alias("msg_offset"),
    )
    stored_messages = messages.select(
        *POSITION_COLUMNS, "msg_key", lit(True).alias("is_stored")
    )
    outcome = (
        when(col("is_stored").isNull(), "lost")
        .when(col("msg_key") == key_for_id(person_id), "delivered")
        .otherwise("mismatched")
    )
    # Salt the join: a faulty broker can acknowledge any number of sends at the same position.
    joined = join_salted(
        acked_sends.distinct(),
        stored_messages,
        POSITION_COLUMNS,
        struct("run_id", person_id),
        "left",
        census=acked_sends,
    )
    acked_outcomes = joined.select("run_id", person_id, outcome.alias("outcome"))
    # Unacknowledged sends bypass the join, where their null join keys would all be shuffled to one task.
    unacked_outcomes = sends.filter(~_is_acknowledged()).select(
        "run_id",
        person_id,
        when(_failed(), "failed").otherwise("unanswered").alias("outcome"),
    )
    return (
        acked_outcomes.unionByName(unacked_outcomes.distinct())
        .groupBy("run_id", "outcome")
        .agg(
            count("*").alias("sends"),
            F.min(person_id).alias("lowest_id"),
            F.max(person_id).alias("highest_id"),
        )
    )


def trace_to_runs(messages: DataFrame, sends: DataFrame, runs: DataFrame) -> DataFrame:
    """Match each message to the run that sent it, using the sends with the same topic and key.

    ``basis`` is the match type: acknowledged position, falling back to send time, or none. The ``runs`` column
    counts the matching runs; the run id and label are set only if exactly one matches. Sends are aggregated to
    one row per join key first, so the join does not fan out when many sends share an id.
    """
    keyed_sends = sends.select(
        "run_id",
        "topic",
        key_for_id(col("id_persona")).alias("msg_key"),
        col("sent_at").alias("msg_time"),
        col("ack_partition").alias("msg_partition"),
        col("ack_offset").alias("msg_offset"),
    )

    def aggregate_runs(output_col: str, keys: list[str]) -> DataFrame:
        run_match = struct(
            count_distinct("run_id").alias("runs"), F.min("run_id").alias("run_id")
        )
        return (
            keyed_sends.dropna(subset=keys)
            .groupBy(*keys)
            .agg(run_match.alias(output_col))
        )

    position_keys = [*POSITION_COLUMNS, "msg_key"]
    time_keys = ["topic", "msg_key", "msg_time"]
    with_position_match = messages.select(*position_keys, "msg_time").join(
        aggregate_runs("position", position_keys), position_keys, "left"
    )
    # Salt the join: retries can repeat the same key and timestamp any number of times, causing skew.
    with_time_match = join_salted(
        with_position_match,
        aggregate_runs("time", time_keys),
        time_keys,
        col("msg_offset"),
        "left",
        census=messages,
    )
    best_match = coalesce("position", "time")
    basis = (
        when(col("position").isNotNull(), "position")
        .when(col("time").isNotNull(), "time")
        .otherwise("none")
    )
    traced = with_time_match.select(
        *POSITION_COLUMNS,
        basis.alias("basis"),
        zero_if_null(best_match["runs"]).alias("runs"),
        when(best_match["runs"] == 1, best_match["run_id"]).alias("run_id"),
    )
    return join_lookup(
        traced,
        runs.select("run_id", col("demo_id").alias("run_label")),
        ["run_id"],
        "left",
    )


def sent_versus_counted(
    runs: DataFrame, sends: DataFrame, messages: DataFrame
) -> DataFrame:
    """Compare send counts with the message and distinct id counts seen by analytics, per run label and topic."""
    send_counts = _count_sends_by_topic(sends).join(
        runs.select("run_id", "demo_id"), "run_id", "left"
    )
    person_id = col("id_persona")
    message_bitsets = (
        decode(in_topics(messages), PERSON_KEY)
        .groupBy("demo_id", "topic", id_word_index(person_id).alias("word"))
        .agg(count(person_id).alias("counted"), id_bitset_agg(person_id).alias("ids"))
    )
    combined = send_counts.unionByName(message_bitsets, allowMissingColumns=True)
    return (
        combined.groupBy("demo_id", "topic")
        .agg(
            zero_if_null(F.sum("sent")).alias("sent"),
            zero_if_null(F.sum("counted")).alias("counted"),
            count_ids("ids").alias("distinct_ids"),
        )
        .withColumn("surplus", col("counted") - col("sent"))
    )


@settled
def run_summary(runs: DataFrame, sends: DataFrame) -> DataFrame:
    """Summarize each run's send counts, completeness, elapsed time and exact p95 acknowledgement latency."""
    ack_delay = when(
        _is_acknowledged(), seconds_between(col("sent_at"), col("answered_at"))
    )
    deduplicated = sends.select(
        "run_id",
        "id_persona",
        "sent_at",
        ack_delay.alias("delay"),
        _failed().alias("failed"),
        _is_acknowledged().alias("acknowledged"),
    ).distinct()
    counts_by_delay = stage(
        deduplicated.groupBy("run_id", "delay").agg(
            count("*").alias("sent"),
            count_if("failed").alias("failed"),
            count_if("acknowledged").alias("acknowledged"),
            F.max("sent_at").alias("last_sent"),
        )
    )
    count_cols = ("sent", "failed", "acknowledged")
    run_totals = counts_by_delay.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.max("last_sent").alias("last_sent"),
    )
    delay_bucket = floor(col("delay").cast("double") * 10)
    delay_quantiles = exact_quantiles(
        counts_by_delay,
        ["run_id"],
        "delay",
        delay_bucket,
        {"p95": Fraction(95, 100)},
        weight=col("sent"),
    )
    summary = (
        runs.join(run_totals, "run_id", "left")
        .join(delay_quantiles, "run_id", "left")
        .fillna(0, subset=list(count_cols))
    )
    return summary.select(
        "run_id",
        "demo_id",
        "total_registros",
        *count_cols,
        (col("acknowledged") >= col("total_registros")).alias("is_complete"),
        seconds_between(col("started_at"), col("last_sent"))
        .cast("double")
        .alias("elapsed_seconds"),
        col("p95").cast("double").alias("ack_p95_seconds"),
    )


def expected_ids(runs: DataFrame) -> DataFrame:
    """Return the highest ``expected`` id per run label. Ids restart in each run, so this is the largest run size."""
    return runs.groupBy("demo_id").agg(
        greatest(F.max("total_registros"), lit(0)).alias("expected")
    )


def build_arrived_id_bitsets(messages: DataFrame) -> DataFrame:
    """Aggregate labelled messages, batch or streaming, into ``ids`` bitsets with message counts."""
    person_id = col("id_persona")
    labelled = decode(messages, PERSON_KEY).filter(col("demo_id").isNotNull())
    return labelled.groupBy("demo_id", id_word_index(person_id).alias("word")).agg(
        id_bitset_agg(person_id).alias("ids"), count("*").alias("messages")
    )


def _mask_to_expected_ids(arrived_bitsets: DataFrame, expected: DataFrame) -> DataFrame:
    masked_ids = clip_id_bitset(col("ids"), col("word"), col("expected"))
    return join_lookup(arrived_bitsets, expected, ["demo_id"]).withColumn(
        "ids", masked_ids
    )


def run_completion(arrived_bitsets: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each label's received expected ids and surplus messages from ``build_arrived_id_bitsets`` output."""
    expected = expected_ids(runs)
    counts = (
        _mask_to_expected_ids(arrived_bitsets, expected)
        .groupBy("demo_id")
        .agg(
            count_ids("ids").alias("arrived"),
            (F.sum("messages") - count_ids("ids")).alias("surplus"),
        )
    )
    label_counts = expected.join(counts, "demo_id", "left").fillna(
        0, subset=["arrived", "surplus"]
    )
    return label_counts.withColumn("is_complete", col("arrived") == col("expected"))


def missing_id_ranges(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each label's maximal contiguous ranges of expected ids that appear in no message."""
    expected = expected_ids(runs).filter(col("expected") >= 1)
    present_ranges = _mask_to_expected_ids(
        build_arrived_id_bitsets(messages).drop("messages"), expected
    ).select("demo_id", inline(consecutive_id_ranges(col("ids"), col("word"))))
    # Add sentinel ids just outside both bounds so that every gap lies between two adjacent ranges.
    sentinel_id = explode(array(lit(0), col("expected") + 1)).alias("first_id")
    sentinel_ranges = expected.select("demo_id", sentinel_id).withColumn(
        "last_id", col("first_id")
    )
    ranges = checkpoint(present_ranges.unionByName(sentinel_ranges))
    adjacent_ranges = neighbours(
        ranges, ["demo_id"], "first_id", number_chunk(col("first_id"))
    )
    gap_start = col("previous_last_id") + 1
    gap_end = col("first_id") - 1
    return adjacent_ranges.filter(gap_start <= gap_end).select(
        "demo_id",
        gap_start.alias("first_id"),
        gap_end.alias("last_id"),
        (gap_end - gap_start + 1).alias("missing"),
    )
