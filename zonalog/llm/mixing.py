"""Mix sources to target weights, filling each source's token budget as a subset sum over whole documents.

Each source is first repeated for as many full epochs as its target allows. The remaining budget is filled from a
histogram of exact document lengths. Lengths are sampled in proportion to their counts, which preserves the source's
length distribution, and a bounded knapsack over the counts then closes the remaining gap as far as the lengths allow.
A seeded hash selects among documents of the same length. The document text is never sorted or collected.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    get,
    greatest,
    isnan,
    least,
    lit,
    nullif,
    sqrt,
    struct,
    when,
    xxhash64,
)

from zonalog.functions.basics import array_of, zero_if_null
from zonalog.llm.columns import temp_column_name
from zonalog.operators.joining import broadcast_if_small
from zonalog.operators.ordered import (
    sum_of,
    with_global_row_number,
    with_running_totals,
)
from zonalog.workspace import save_table, stage, new_stage_path, temporary_stages

# Tokens of each budget reserved for the knapsack, on top of twice the length of the longest eligible document.
_KNAPSACK_TOKENS = 2**17


def round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return (source, weight), assigning weights round-robin to sources sorted by code point, nulls last."""
    numbered_sources = with_global_row_number(
        documents.select("source").distinct(), asc_nulls_last("source")
    )
    return numbered_sources.select(
        "source",
        get(array_of(weight_cycle), (col("place") - 1) % len(weight_cycle)).alias(
            "weight"
        ),
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the count to select per length so that the total is closest to the budget; ties favor the lower total."""
    # Binary splitting: bundles of 1, 2, 4, ... can be combined into any number up to the count.
    bundles = []
    for length_idx, (length, remaining) in enumerate(
        zip(lengths.tolist(), counts.tolist())
    ):
        remaining = min(remaining, 2 * budget // length)
        bundle_size = 1
        while remaining:
            bundles.append((length_idx, min(bundle_size, remaining)))
            remaining = remaining - min(bundle_size, remaining)
            bundle_size = 2 * bundle_size
    # Shuffle the bundles so that an early exit does not bias the selection toward the shortest documents.
    bundles = [bundles[i] for i in np.random.default_rng(0).permutation(len(bundles))]

    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    for bundle_idx, (length_idx, bundle_size) in enumerate(bundles):
        if reachable[budget]:
            break
        tokens = bundle_size * int(lengths[length_idx])
        new_sums = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_sums], last_bundle[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    total = int(sums[np.argmin(np.abs(sums - budget))])
    selected_counts = np.zeros(len(lengths), np.int64)
    while total:
        length_idx, bundle_size = bundles[last_bundle[total]]
        selected_counts[length_idx] += bundle_size
        total -= bundle_size * int(lengths[length_idx])
    return selected_counts


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the number of documents to select per length. ``lengths`` must be distinct and in descending order."""
    knapsack_reserve = _KNAPSACK_TOKENS + 2 * int(
        lengths[lengths <= 2 * budget].max(initial=0)
    )
    proportional_budget = max(budget - knapsack_reserve, 0)
    total_tokens = int(lengths @ counts)
    selected_counts = np.zeros(len(lengths), np.int64)
    cumulative_tokens = 0
    allocated_tokens = 0
    for length_idx, (length, count) in enumerate(
        zip(lengths.tolist(), counts.tolist())
    ):
        # Carry the rounding remainder over to the next length.
        cumulative_tokens += length * count
        selected_counts[length_idx] = min(
            count,
            (cumulative_tokens * proportional_budget // total_tokens - allocated_tokens)
            // length,
        )
        allocated_tokens += int(selected_counts[length_idx]) * length
    return selected_counts + bounded_knapsack(
        lengths, counts - selected_counts, budget - allocated_tokens
    )


def _with_targets(sources: DataFrame, budget: int | None, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    cap = col("source_size") * max_epochs
    budget = (
        sources.agg(zero_if_null(F.sum("source_size"))).first()[0]
        if budget is None
        else budget
    )
    target = lit(0.0)
    is_capped = lit(False)
    prev_num_capped = -1
    while True:
        num_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            zero_if_null(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(target, cap.cast("double")))
        target = col("weight") * float(budget - capped_tokens) / uncapped_weight
        is_capped = target > cap
        prev_num_capped = num_capped


def _length_quotas(histogram: pa.Table) -> pa.Table:
    """Compute per-length quotas for one source, which has at most sqrt(2 * tokens) distinct lengths."""
    histogram = histogram.sort_by([("size", "descending")])
    lengths, counts = (histogram[name].to_numpy() for name in ("size", "count"))
    quotas = fit_budget(lengths, counts, histogram["rest"][0].as_py())
    return (
        histogram.select(["mix", "size", "count"])
        .append_column("quota", pa.array(quotas))
        .filter(quotas > 0)
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id")


def _plan(
    doc_sizes: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> tuple[DataFrame, DataFrame]:
    """Return each source's size, target and full ``epochs``, and the sampling hash cutoff per source and length."""
    valid_weight = when(
        ~isnan("weight") & (col("weight") > 0), col("weight").cast("double")
    )
    weights = weights.groupBy(_null_safe_source_key().alias("mix")).agg(
        F.max(valid_weight).alias("weight")
    )
    histogram = stage(doc_sizes.groupBy("mix", "size").count())
    sources = histogram.groupBy("mix").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sources = stage(
        sources.join(weights, "mix", "left").withColumn(
            "weight", zero_if_null("weight")
        )
    )

    target_tokens = F.round("target").cast("long")
    epochs = zero_if_null(
        call_function("div", target_tokens, nullif(col("source_size"), lit(0)))
    )
    sources = _with_targets(sources, budget, max_epochs).select(
        "mix",
        "source_size",
        "target",
        epochs.alias("epochs"),
        (target_tokens - epochs * col("source_size")).alias("rest"),
    )
    remainder_histogram = histogram.filter(col("size") > 0).join(
        sources.filter(col("rest") > 0), "mix"
    )
    quotas = remainder_histogram.groupBy("mix").applyInArrow(
        _length_quotas, "mix string, size long, count long, quota long"
    )
    quotas = stage(quotas.withColumnRenamed("count", "alike"))

    hash_counts = stage(
        doc_sizes.groupBy("mix", "size", "draw").count().join(quotas, ["mix", "size"])
    )
    # Rank the N documents of each source and length in about sqrt(N) hash buckets of about sqrt(N) rows each.
    hash_bucket = floor(col("draw") / 2.0**64 * sqrt("alike"))
    ranked = with_running_totals(
        hash_counts,
        ["mix", "size"],
        ["draw"],
        hash_bucket,
        {"rank": sum_of(col("count"))},
    )
    sampled = ranked.filter(col("rank") - col("count") < col("quota"))
    return sources.drop("rest"), sampled.groupBy("mix", "size").agg(
        F.max("draw").alias("last_draw")
    )


def _null_safe_source_key() -> Column:
    """Encode ``source`` as a non-null join key, so that null sources match each other."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mix, given (source, weight) and a token count expression.

    The sources share ``budget`` tokens (default: the total across all documents), and no source is repeated more than
    ``max_epochs`` times. Adds ``size``, the source's ``source_size`` and ``target``, and ``copies`` (0 to
    ``max_epochs``). The result is deterministic for a given seed, regardless of partitioning.

    A null size is treated as 0, and documents of size 0 are included only in their source's full epochs. Null is a
    valid source. Sources without a positive weight get no tokens, and if a source has several weights the highest is
    used. Duplicate rows all count toward sizes. Rows with the same id, source and size share a sampling hash and are
    selected together, which may overshoot the target by those rows. Existing columns with the same names as the output
    columns are overwritten.
    """
    spark = documents.sparkSession
    token_count = greatest(size.cast("long"), lit(0))
    paths = [
        new_stage_path(spark, stage_name) for stage_name in ("mix-sources", "mix-cuts")
    ]
    with temporary_stages(spark):
        doc_sizes = stage(
            documents.select(
                _null_safe_source_key().alias("mix"),
                token_count.alias("size"),
                _sampling_hash(seed).alias("draw"),
            )
        )
        sources, cutoffs = map(
            save_table, _plan(doc_sizes, weights, budget, max_epochs), paths
        )

    source_col = temp_column_name("source")
    cutoff_col = temp_column_name("cut")
    sources = broadcast_if_small(sources.select(struct("*").alias(source_col)))
    cutoffs = broadcast_if_small(cutoffs.select(struct("*").alias(cutoff_col)))
    joined = (
        documents.withColumn("size", token_count)
        .join(sources, _null_safe_source_key() == col(f"{source_col}.mix"), "left")
        .join(
            cutoffs,
            (_null_safe_source_key() == col(f"{cutoff_col}.mix"))
            & (col("size") == col(f"{cutoff_col}.size")),
            "left",
        )
    )
    extra_copy = zero_if_null(
        (_sampling_hash(seed) <= col(f"{cutoff_col}.last_draw")).cast("long")
    )
    return joined.withColumns(
        {
            "source_size": col(f"{source_col}.source_size"),
            "target": col(f"{source_col}.target"),
            "copies": col(f"{source_col}.epochs") + extra_copy,
        }
    ).drop(source_col, cutoff_col)
