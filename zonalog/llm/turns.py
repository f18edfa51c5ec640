"""Order the turns of conversations, including conversations too large for a single task.

A turns table has ``conv_id``, a numeric ``turn`` and a ``role``. A null ``conv_id`` is treated as a regular key, and
rows with a null turn number sort first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, floor, isnull, lit, row_number

from zonalog.functions.basics import ceil_div, zero_if_null
from zonalog.operators.joining import join_lookup


def with_turn_range(turns: DataFrame, size: Column, target_size: int) -> DataFrame:
    """Split each conversation into ceil(sum(``size``) / ``target_size``) equal-width ranges of turn numbers.

    Adds ``stretch``, a range index that is non-decreasing in ``turn``, and ``is_whole``, true for unsplit conversations.
    """
    turn_bounds = turns.groupBy("conv_id").agg(
        ceil_div(F.sum(size), target_size).alias("_stretches"),
        F.min("turn").cast("double").alias("_first"),
        F.max("turn").cast("double").alias("_last"),
    )
    relative_position = (col("turn") - col("_first")) / (
        col("_last") - col("_first") + 1
    )
    return join_lookup(
        turns, turn_bounds.filter(col("_stretches") > 1), ["conv_id"], "left"
    ).select(
        *turns.columns,
        zero_if_null(floor(relative_position * col("_stretches"))).alias("stretch"),
        isnull("_stretches").alias("is_whole"),
    )


def with_position(
    turns: DataFrame, *tie_breakers: str, stretch_turns: int = 2**16
) -> DataFrame:
    """Add ``position``, the 1-based row number within each conversation, ordered by turn and then ``tie_breakers``."""
    with_ranges = with_turn_range(turns, lit(1), stretch_turns)
    preceding_ranges = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_sizes = (
        with_ranges.filter(~col("is_whole")).groupBy("conv_id", "stretch").count()
    )
    range_offsets = range_sizes.select(
        "conv_id", "stretch", F.sum("count").over(preceding_ranges).alias("_before")
    )
    range_window = Window.partitionBy("conv_id", "stretch").orderBy(
        asc_nulls_first("turn"), *tie_breakers
    )
    position = zero_if_null("_before") + row_number().over(range_window)
    with_offsets = join_lookup(
        with_ranges, range_offsets, ["conv_id", "stretch"], "left"
    )
    return with_offsets.select(*turns.columns, position.alias("position"))
