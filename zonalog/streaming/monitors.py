"""Live tables that monitor a message stream.

Each function takes the stream and a folder and returns a ``LiveTable``. All state consists of aggregates that are
partially computed before the shuffle and can be merged in any order, so hot keys cause no skew and the results
are independent of arrival order and batch boundaries.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
    window,
    xxhash64,
)

from zonalog.functions.money import (
    split_mantissa_exponent,
    finite_or_null,
    mean_from_scaled_sum,
    scale_for_sum,
)
from zonalog.functions.times import seconds
from zonalog.operators import sending
from zonalog.operators.decoding import WRONG_TYPE, decode, validate, value_bytes
from zonalog.operators.ordered import number_chunk
from zonalog.schema import (
    MESSAGE_ORDER_COLUMNS,
    FIELD_NAMES,
    PARTITION_COLUMNS,
    PERSON_KEY,
)
from zonalog.sources.folders import Folder
from zonalog.sources.manifests import ManifestStore, batch_name
from zonalog.streaming.live_table import (
    SnapshotTable,
    LiveTable,
    LatestRecordTable,
    UpsertTable,
)
from zonalog.streaming.progress import observe_message_count

logger = logging.getLogger(__name__)

_INCOME_TOTALS_SCHEMA = "estado string, exponent bigint, people bigint, active_people bigint, incomes bigint, total decimal(38,0)"
# 2**14 registers give a standard error of 0.8% in 16 KB per state.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def _with_window_start(df: DataFrame, duration: str) -> DataFrame:
    return df.withColumn("window_start", window("msg_time", duration)["start"])


def ingest_progress(messages: DataFrame, folder: str) -> LiveTable:
    """Track each partition's message count and last offset, timestamp and record id, logging them after each batch.

    The table's ``progress`` holds the message count and rate of each batch. The counts sum to ``received``.
    """
    last_message = max_by(struct("msg_time", "msg_value"), "msg_offset")
    partition_stats_df = (
        observe_message_count(messages)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("received"),
            F.max("msg_offset").alias("last_offset"),
            last_message.alias("last"),
        )
    )

    def with_last_id(df: DataFrame) -> DataFrame:
        # Decode after aggregating so that only one payload per partition is parsed.
        return decode(df.select("*", "last.*"), ["id_persona"]).select(
            *PARTITION_COLUMNS,
            "received",
            "last_offset",
            col("msg_time").alias("last_time"),
            col("id_persona").alias("last_id_persona"),
        )

    def log_progress(table: LiveTable, batch_id: int) -> None:
        if logger.isEnabledFor(logging.INFO):
            for row in table.read().toLocalIterator():
                logger.info(
                    "batch %d: %s/%d has %d messages; last offset %d at %s, id %s",
                    batch_id,
                    *row,
                )

    return LiveTable(
        "ingest_progress",
        partition_stats_df,
        folder,
        view=with_last_id,
        after_batch=log_progress,
        timed=True,
    )


def zone_throughput(messages: DataFrame, folder: str) -> LiveTable:
    """Count messages, messages with an id, and payload bytes per topic and minute."""
    keys = ("topic", "window_start")
    per_minute_df = (
        _with_window_start(decode(messages, ["id_persona"]), "1 minute")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("messages"),
            F.count("id_persona").alias("with_id"),
            F.sum(coalesce(value_bytes(), lit(0))).alias("value_bytes"),
        )
    )
    return UpsertTable("zone_throughput", per_minute_df, folder, keys, large_state=True)


def sliding_income(messages: DataFrame, folder: str) -> LiveTable:
    """Average finite incomes and count messages with an id per state, over one-hour windows sliding by 15 minutes.

    Streaming state holds 15-minute tumbling windows, so a message is aggregated once instead of into four windows.
    """
    scaled_income = scale_for_sum(col("ingreso_mensual"))
    records_df = decode(messages, ("id_persona", "estado", "ingreso_mensual"))
    keys = ("window_start", "estado")
    tumbling_df = (
        _with_window_start(records_df, "15 minutes")
        .groupBy(*keys)
        .agg(
            F.sum(scaled_income).alias("total"),
            F.count(scaled_income).alias("incomes"),
            F.count("id_persona").alias("people"),
        )
    )

    def aggregate_sliding_windows(df: DataFrame) -> DataFrame:
        sliding_df = df.groupBy(
            window("window_start", "1 hour", "15 minutes"), "estado"
        ).agg(
            mean_from_scaled_sum(F.sum("total"), F.sum("incomes")).alias(
                "promedio_ingreso"
            ),
            F.sum("people").alias("total_personas"),
        )
        return sliding_df.select(
            col("window.start").alias("window_start"), *sliding_df.columns[1:]
        )

    return UpsertTable(
        "sliding_income",
        tumbling_df,
        folder,
        keys,
        large_state=True,
        view=aggregate_sliding_windows,
    )


def _decode_person_records(messages: DataFrame) -> DataFrame:
    return (
        decode(messages)
        .dropna(subset=list(PERSON_KEY))
        .select(*FIELD_NAMES, *MESSAGE_ORDER_COLUMNS)
    )


def current_people(messages: DataFrame, folder: str, **options) -> LatestRecordTable:
    """Keep the latest record for each person, without merging fields. Older messages that arrive late are ignored.

    A run sends its ids in order, so adjacent ids of a label are bucketed together and a batch writes to few buckets.
    """
    cluster_key = struct("demo_id", number_chunk(col("id_persona")))
    return LatestRecordTable(
        "current_people",
        _decode_person_records(messages),
        folder,
        PERSON_KEY,
        MESSAGE_ORDER_COLUMNS,
        cluster_key,
        **options,
    )


def current_income(messages: DataFrame, folder: str) -> LiveTable:
    """Track the current people count, active count and mean finite income per state, with a snapshot per batch.

    Each batch adds the newly current records and retracts those they replace, so a person who moves is removed from
    their previous state. Incomes are summed exactly, so retracting even a very large one leaves no rounding error.
    The records themselves are stored as a ``current_people`` table in the ``people`` subfolder.
    """
    people_table = current_people(messages, f"{folder}/people")

    def update_totals(
        totals_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        sign, (mantissa, exponent) = col("sign"), split_mantissa_exponent(
            col("ingreso_mensual")
        )
        deltas_df = people_table.absorb(batch_df, batch_id).select(
            "estado",
            exponent,
            sign,
            when(col("activo"), sign).otherwise(0),
            when(mantissa.isNotNull(), sign).otherwise(0),
            when(sign > 0, mantissa).otherwise(-mantissa),
        )
        sums = (F.sum(name).alias(name) for name in totals_df.columns[2:])
        return (
            totals_df.union(deltas_df)
            .groupBy("estado", "exponent")
            .agg(*sums)
            .filter(col("people") > 0)
        )

    def aggregate_by_state(totals_df: DataFrame) -> DataFrame:
        income_count = F.sum("incomes").over(Window.partitionBy("estado"))
        mean_contribution = try_divide(
            col("total").cast("double"), income_count
        ) * F.pow(2, "exponent")
        return (
            totals_df.withColumn("promedio_ingreso", mean_contribution)
            .groupBy("estado")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("people", "active_people", "promedio_ingreso")
                )
            )
        )

    return SnapshotTable(
        "current_income",
        _decode_person_records(messages),
        folder,
        _INCOME_TOTALS_SCHEMA,
        update_totals,
        view=aggregate_by_state,
    )


def run_sessions(messages: DataFrame, folder: str, gap_seconds: int = 600) -> LiveTable:
    """Sessionize each run label's messages, starting a new session after a gap of more than ``gap_seconds``.

    Such a gap cannot fit in a tumbling window of that length, so state holds one summary per window, merged into
    sessions on read. Spark's session windows would shuffle all of a hot label's messages to one task.
    """

    def build_aggregates(
        start_col: str, end_col: str, count: Column, min_id_col: str, max_id_col: str
    ) -> list[Column]:
        return [
            F.min(start_col).alias("first_time"),
            F.max(end_col).alias("last_time"),
            count.alias("messages"),
            F.min(min_id_col).alias("lowest_id"),
            F.max(max_id_col).alias("highest_id"),
        ]

    labelled_df = decode(messages, PERSON_KEY).filter(col("demo_id").isNotNull())
    keys = ("demo_id", "window_start")
    windowed_df = (
        _with_window_start(labelled_df, f"{gap_seconds} seconds")
        .groupBy(*keys)
        .agg(
            *build_aggregates(
                "msg_time", "msg_time", F.count("*"), "id_persona", "id_persona"
            )
        )
    )

    def sessionize(df: DataFrame) -> DataFrame:
        label_window = Window.partitionBy("demo_id").orderBy("window_start")
        gap = col("first_time") - lag("last_time").over(label_window)
        sessionized_df = df.withColumn(
            "session", count_if(gap > seconds(gap_seconds)).over(label_window)
        )
        aggregates = build_aggregates(
            "first_time", "last_time", F.sum("messages"), "lowest_id", "highest_id"
        )
        return (
            sessionized_df.groupBy("demo_id", "session")
            .agg(*aggregates)
            .drop("session")
        )

    return UpsertTable(
        "run_sessions", windowed_df, folder, keys, large_state=True, view=sessionize
    )


def reject_alerts(
    messages: DataFrame, folder: str, percent: int = 5, least_messages: int = 20
) -> LiveTable:
    """Track ten-minute windows with rejected messages per topic, alerting if the rejection rate exceeds ``percent``.

    All alerts for the windows that a batch updated are written to ``alerts/<batch>`` in the folder, and their count
    is logged as a warning. Late messages can clear an alert.
    """
    keys = ("topic", "window_start")
    windowed_df = (
        _with_window_start(validate(messages, ()), "10 minutes")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("messages"),
            F.count("reason").alias("rejected"),
            count_if(col("reason") == WRONG_TYPE).alias("wrong_type"),
        )
    )
    is_alert = (col("messages") >= least_messages) & (
        col("rejected") * 100 > col("messages") * percent
    )
    flagged_df = windowed_df.filter(col("rejected") > 0).withColumn(
        "is_alert", is_alert
    )

    def emit_alerts(table: UpsertTable, batch_id: int) -> None:
        alerts_df = table.changes(batch_id).filter("is_alert")
        commit_name = batch_name(batch_id)
        if count := alerts_df.count():
            alert_store = ManifestStore(
                Folder(alerts_df.sparkSession, folder) / "alerts"
            )
            alert_store.add_once(commit_name, alerts_df.write.parquet)
            (path,) = alert_store.paths_of([commit_name])
            logger.warning(
                "%d windows refused over %d%% of their messages; see %s",
                count,
                percent,
                path,
            )

    return UpsertTable(
        "reject_alerts",
        flagged_df,
        folder,
        keys,
        large_state=True,
        after_batch=emit_alerts,
    )


def run_completion(messages: DataFrame, folder: str, runs_df: DataFrame) -> LiveTable:
    """Count the expected ids that have arrived, and all other messages, for each label in ``runs_df``.

    Streaming state holds the ids as bitsets, 50 per row, and is joined with ``runs_df`` only on read.
    """
    return UpsertTable(
        "run_completion",
        sending.build_arrived_id_bitsets(messages),
        folder,
        ("demo_id", "word"),
        large_state=True,
        view=lambda bitsets_df: sending.run_completion(bitsets_df, runs_df),
    )


def distinct_people(messages: DataFrame, folder: str) -> LiveTable:
    """Count messages with a person key and estimate distinct people with HyperLogLog, per state and in total."""
    people_df = decode(messages, (*PERSON_KEY, "estado")).dropna(
        subset=list(PERSON_KEY)
    )
    sketches_df = people_df.groupBy("estado").agg(
        F.count("*").alias("messages"),
        hll_sketch_agg(xxhash64(*PERSON_KEY), _HLL_PRECISION).alias("sketch"),
    )

    def estimate_distinct_counts(df: DataFrame) -> DataFrame:
        rollup_df = df.rollup("estado").agg(
            (grouping("estado") == 1).alias("is_total"),
            F.sum("messages").alias("messages"),
            hll_union_agg("sketch").alias("sketch"),
        )
        # Union the sketch with itself: an unmerged sketch's estimate depends on update order, a merged one's does not.
        estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
        return rollup_df.select(
            "is_total", "estado", "messages", estimate.alias("approx_people")
        )

    return UpsertTable(
        "distinct_people",
        sketches_df,
        folder,
        ["estado"],
        view=estimate_distinct_counts,
    )


def income_quantiles(messages: DataFrame, folder: str) -> LiveTable:
    """Count finite incomes and approximate their 10th, 50th, 90th and 99th percentiles per state."""
    percentiles = (10, 50, 90, 99)
    incomes_df = decode(messages, ("estado", "ingreso_mensual")).filter(
        finite_or_null(col("ingreso_mensual")).isNotNull()
    )
    estimates = percentile_approx(
        "ingreso_mensual", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    per_state_df = incomes_df.groupBy("estado").agg(
        F.count("*").alias("incomes"), estimates.alias("estimates")
    )
    percentile_cols = [
        col("estimates")[i].alias(f"p{p}") for i, p in enumerate(percentiles)
    ]
    return UpsertTable(
        "income_quantiles",
        per_state_df.select("estado", "incomes", *percentile_cols),
        folder,
        ["estado"],
    )
