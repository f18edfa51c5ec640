"""Person history as a type 2 slowly changing dimension (SCD2), built from the message log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
)

from zonalog.functions.basics import sort_prefix_hash
from zonalog.operators.decoding import filter_accepted, normalize
from zonalog.operators.joining import join_lookup
from zonalog.operators.merging import has_valid_person_key
from zonalog.operators.ordered import with_sorted_slices
from zonalog.schema import MESSAGE_ORDER_COLUMNS, PERSON_KEY
from zonalog.workspace import checkpoint, stage

TRACKED_COLUMNS = ("estado", "ciudad", "ocupacion", "ingreso_mensual", "activo")

_PERSON_BUCKETS = 16_384


def _bucket() -> Column:
    return pmod(F.hash(*PERSON_KEY), lit(_PERSON_BUCKETS))


def _find_skewed_buckets(changes_df: DataFrame, busy_rows: int) -> list[int]:
    """Return the hash buckets that hold hot keys: those above both ``busy_rows`` and eight times the mean size."""
    bucket_sizes = changes_df.groupBy(_bucket()).count().collect()
    threshold = max(
        busy_rows, 8 * sum(size for _, size in bucket_sizes) // _PERSON_BUCKETS
    )
    return [bucket for bucket, size in bucket_sizes if size > threshold]


def _build_versions(changes_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Collapse consecutive rows with equal tracked values into numbered versions, per person and ``partition_cols``."""
    person_window = Window.partitionBy("prefix", *PERSON_KEY, *partition_cols).orderBy(
        *MESSAGE_ORDER_COLUMNS
    )
    tracked_values = struct(*TRACKED_COLUMNS)
    version_starts_df = (
        changes_df.withColumn("prefix", sort_prefix_hash(*PERSON_KEY, *partition_cols))
        .withColumns(
            {
                "opens": ~tracked_values.eqNullSafe(
                    lag(tracked_values).over(person_window)
                ),
                "place": row_number().over(person_window).cast("long"),
                "end": count("*").over(
                    person_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                )
                + 1,
            }
        )
        .filter("opens")
    )
    return version_starts_df.select(
        *PERSON_KEY,
        *partition_cols,
        row_number().over(person_window).cast("long").alias("version_no"),
        *TRACKED_COLUMNS,
        col("msg_time").alias("valid_from"),
        lead("msg_time").over(person_window).alias("valid_to"),
        (coalesce(lead("place").over(person_window), "end") - col("place")).alias(
            "messages"
        ),
    )


def _merge_sliced_versions(sliced_versions_df: DataFrame) -> DataFrame:
    """Merge and renumber per-slice versions across slice boundaries, using one summary row per person and slice."""
    is_first = col("version_no") == 1
    is_last = col("valid_to").isNull()
    version_struct = struct(
        struct(*TRACKED_COLUMNS).alias("values"), "valid_from", "valid_to", "messages"
    )
    summary_df = (
        sliced_versions_df.filter(is_first | is_last)
        .groupBy(*PERSON_KEY, "slice")
        .agg(
            min_by(version_struct, "version_no").alias("head"),
            max_by(struct(*TRACKED_COLUMNS), "version_no").alias("last_values"),
            F.max("version_no").alias("pieces"),
        )
    )

    slice_window = Window.partitionBy(*PERSON_KEY).orderBy("slice")
    is_continuation = col("continues")
    new_version_count = col("pieces") - is_continuation.cast("long")
    summary_df = summary_df.withColumn(
        "continues",
        col("head.values").eqNullSafe(lag("last_values").over(slice_window)),
    )
    summary_df = summary_df.withColumn(
        "versions_before",
        F.sum(new_version_count).over(slice_window) - new_version_count,
    )

    # The slices after the one where a version starts share the same versions_before. Together they contain
    # that version's remaining messages and the start of the next version.
    continuation_window = Window.partitionBy(*PERSON_KEY, "versions_before")
    first_new_version_start = when(is_continuation, col("head.valid_to")).otherwise(
        col("head.valid_from")
    )
    summary_df = summary_df.withColumns(
        {
            "rest": F.sum(
                when(is_continuation, col("head.messages")).otherwise(0)
            ).over(continuation_window),
            "next_opening": F.min(first_new_version_start).over(continuation_window),
        }
    )
    boundaries_df = summary_df.select(
        *PERSON_KEY,
        "slice",
        "continues",
        "versions_before",
        lead("rest", default=0).over(slice_window).alias("later_messages"),
        lead("next_opening").over(slice_window).alias("later_valid_to"),
    )

    versions_df = join_lookup(
        sliced_versions_df, boundaries_df, [*PERSON_KEY, "slice"]
    ).filter(~(is_first & is_continuation))
    return versions_df.select(
        *PERSON_KEY,
        (
            col("versions_before") + col("version_no") - is_continuation.cast("long")
        ).alias("version_no"),
        *TRACKED_COLUMNS,
        "valid_from",
        coalesce("valid_to", "later_valid_to").alias("valid_to"),
        (col("messages") + when(is_last, col("later_messages")).otherwise(0)).alias(
            "messages"
        ),
    )


def person_history(messages: DataFrame, busy_rows: int = 200_000) -> DataFrame:
    """Return one row per person and version: a time-ordered sequence of messages with unchanged tracked values.

    Most people are processed in a single window partition. A producer in a restart loop can make one person a hot
    key, so skewed keys are sorted into slices across the cluster and their versions are merged afterwards.
    """
    records_df = filter_accepted(
        normalize(messages, (*PERSON_KEY, *TRACKED_COLUMNS))
    ).filter(has_valid_person_key())
    changes_df = stage(
        records_df.select(*PERSON_KEY, *MESSAGE_ORDER_COLUMNS, *TRACKED_COLUMNS)
    )
    skewed_buckets = _find_skewed_buckets(changes_df, busy_rows)
    if not skewed_buckets:
        return _build_versions(changes_df)
    is_skewed = _bucket().isin(skewed_buckets)
    sliced_df = with_sorted_slices(
        changes_df.filter(is_skewed), *PERSON_KEY, *MESSAGE_ORDER_COLUMNS
    )
    return _build_versions(changes_df.filter(~is_skewed)).unionByName(
        _merge_sliced_versions(checkpoint(_build_versions(sliced_df, "slice")))
    )
