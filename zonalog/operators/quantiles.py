"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from zonalog.functions.basics import any_of, ceil_div
from zonalog.operators.joining import join_lookup


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    bucket: Column,
    quantiles: Mapping[str, Fraction],
    weight: Column | None = None,
) -> DataFrame:
    """Return each group's non-null count n (``values``) and, for each quantile q, the value at rank ceil(q * n).

    ``bucket`` must be a coarse, monotonically non-decreasing function of the value. The first pass counts rows
    per bucket to find the bucket containing each target rank. The second pass counts rows per distinct value
    in only those buckets, so no group is ever fully sorted or collected. ``weight`` is the number of
    observations each row represents.
    """
    weight = lit(1) if weight is None else weight
    bucketed_df = df.filter(col(value_column).isNotNull()).select(
        *keys, value_column, bucket.alias("bucket"), weight.alias("weight")
    )
    target_ranks = {
        name: greatest(
            ceil_div(col("values") * quantile.numerator, quantile.denominator), lit(1)
        )
        for name, quantile in quantiles.items()
    }

    group_window = Window.partitionBy(*keys)
    bucket_counts = (
        bucketed_df.groupBy(*keys, "bucket")
        .agg(F.sum("weight").alias("held"))
        .withColumns(
            {
                "values": F.sum("held").over(group_window),
                "below": F.sum("held").over(group_window.orderBy("bucket"))
                - col("held"),
            }
        )
    )
    contains_target_rank = any_of(
        (rank - col("below")).between(1, col("held")) for rank in target_ranks.values()
    )
    target_buckets = bucket_counts.filter(contains_target_rank).drop("held")

    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(value_column)
    cumulative_counts = (
        join_lookup(bucketed_df, target_buckets, [*keys, "bucket"])
        .groupBy(*keys, "bucket", "values", "below", value_column)
        .agg(F.sum("weight").alias("held"))
        .withColumn("reached", col("below") + F.sum("held").over(bucket_window))
    )
    return cumulative_counts.groupBy(*keys, "values").agg(
        *(
            F.min(when(col("reached") >= rank, col(value_column))).alias(name)
            for name, rank in target_ranks.items()
        )
    )
