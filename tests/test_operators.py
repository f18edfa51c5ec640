"""Tests for operators that split large groups, using chunks small enough to exercise every chunk boundary."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    inline,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from tests import expected
from tests.support import (
    as_dicts,
    assert_same_rows,
    get_executed_plan,
    create_df,
    group_rows,
)
from zonalog.functions import id_sets
from zonalog.operators import ordered
from zonalog.operators.components import connected_components
from zonalog.operators.decoding import in_topics
from zonalog.operators.history import person_history
from zonalog.operators.joining import (
    BROADCAST_LIMIT_SETTING,
    HOT_KEY_SETTING,
    join_lookup,
    join_salted,
)
from zonalog.operators.log_health import hot_keys
from zonalog.operators.quantiles import exact_quantiles
from zonalog.plans import delivery
from zonalog.sources.tables import read_table

SCHEMA = "key string, at bigint, value bigint"
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sizes = {"hot": 300, "few": 5, "one": 1}
    return [
        (key, at, rng.randint(-40, 40))
        for key, size in sizes.items()
        for at in rng.sample(range(-200, 700), size)
    ]


def test_adjacent_rows_are_paired_across_chunks(spark, rows):
    expected_pairs = [
        (*row, *previous[1:])
        for previous, row in pairwise(sorted(rows))
        if previous[0] == row[0]
    ]
    assert (
        sorted(
            ordered.neighbours(
                create_df(spark, rows, SCHEMA), ["key"], "at", shiftright("at", 3)
            ).collect()
        )
        == expected_pairs
    )


def test_running_totals_carry_across_chunks(spark, rows):
    totals = {
        "sum": ordered.sum_of(col("value")),
        "max": ordered.greatest_of(col("value")),
    }
    result_df = ordered.with_running_totals(
        create_df(spark, rows, SCHEMA), ["key"], ["at"], shiftright("at", 4), totals
    )
    prefixes = {
        row: [value for key, at, value in rows if key == row[0] and at <= row[1]]
        for row in rows
    }
    assert sorted(result_df.collect()) == sorted(
        (*row, sum(values), max(values)) for row, values in prefixes.items()
    )


def test_totals_from_lower_bound_include_only_rows_at_or_above_it(spark, rows):
    bounds = [
        (key, at)
        for key in ("hot", "few", "none")
        for at in (-999, -1, 0, rows[0][1], rows[0][1] + 1, 999)
    ]
    totals = {"count": ordered.sum_of(lit(1)), "least": ordered.least_of(col("value"))}
    axis = ordered.OrderAxis("at", shiftright("at", 3), 4)
    result_df = ordered.with_totals_from(
        create_df(spark, bounds, "key string, at bigint"),
        create_df(spark, rows * 2, SCHEMA),
        ["key"],
        axis,
        totals,
    )
    suffixes = {
        bound: [
            value for key, at, value in rows * 2 if key == bound[0] and at >= bound[1]
        ]
        for bound in bounds
    }
    assert set(result_df.collect()) == {
        (*bound, len(values), min(values, default=None))
        for bound, values in suffixes.items()
    }


def test_global_row_numbers_are_contiguous_across_partitions(spark, rows, settings):
    settings(NO_COALESCING)
    numbered_rows = ordered.with_global_row_number(
        create_df(spark, rows, SCHEMA), desc("value"), "key", "at"
    ).collect()
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0], row[1]))
    assert numbered_rows == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    ]


def test_quantiles_are_exact_with_ties_and_null_keys(spark, rows):
    rows = [*rows, (None, 0, 3), (None, 1, None), ("empty", 0, None)]
    fractions = {
        f"q{numerator}": Fraction(numerator, 20) for numerator in (0, 1, 10, 19, 20)
    }
    result_df = exact_quantiles(
        create_df(spark, rows, SCHEMA),
        ["key"],
        "value",
        shiftright("value", 3),
        fractions,
    )
    groups = {
        key: sorted(row[2] for row in rows if row[0] == key and row[2] is not None)
        for key in ("hot", "few", "one", None)
    }
    assert set(result_df.collect()) == {
        (
            key,
            len(values),
            *(
                values[max(math.ceil(fraction * len(values)), 1) - 1]
                for fraction in fractions.values()
            ),
        )
        for key, values in groups.items()
    }


def test_id_bitsets_count_and_list_ids_across_word_boundaries(spark):
    ids = [-(2**63), -50, -49, 0, 1, 1, 2, 49, 50, 51, 53, 100, 2**63 - 1]
    id_col = col("id")
    bitsets_df = (
        create_df(spark, [(person_id,) for person_id in ids], "id bigint")
        .groupBy(id_sets.id_word_index(id_col).alias("word"))
        .agg(id_sets.id_bitset_agg(id_col).alias("ids"))
    )
    assert bitsets_df.agg(id_sets.count_ids("ids")).first()[0] == len(set(ids))
    ranges_df = bitsets_df.filter("word BETWEEN 1 AND 2").select(
        inline(id_sets.consecutive_id_ranges(col("ids"), col("word")))
    )
    assert sorted(ranges_df.collect()) == [
        (1, 2),
        (49, 50),
        (51, 51),
        (53, 53),
        (100, 100),
    ]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = list(pairwise(range(300)))
    star = [(1500, leaf) for leaf in range(1000, 1200)]
    labelled = as_dicts(
        connected_components(
            create_df(spark, [*chain, *star, (7000, 7000)], "one bigint, other bigint")
        )
    )
    components = sorted(
        sorted(row["node"] for row in members)
        for members in group_rows(labelled, "component").values()
    )
    assert components == [list(range(300)), [*range(1000, 1200), 1500]]


@pytest.mark.parametrize("slices", ["8", "150"])
def test_person_history_merges_hot_keys_across_partitions(spark, odd, settings, slices):
    settings({**NO_COALESCING, "spark.sql.shuffle.partitions": slices})
    history_df = person_history(
        in_topics(read_table(spark, odd.path, "zone_messages")), busy_rows=3
    )
    assert_same_rows(history_df, expected.person_history(odd))


def test_hot_key_estimates_are_within_error_bounds(spark, tables):
    counts = Counter(
        row["msg_key"].hex().upper()
        for row in tables.rows("zone_messages")
        if row["msg_key"] is not None
    )
    reported = {
        row["key_hex"]: row
        for row in as_dicts(delivery.approx_hot_keys(spark, tables.path))
    }
    assert {
        key for key, count in counts.items() if count >= 0.002 * counts.total()
    } <= set(reported)
    for key, row in reported.items():
        assert (
            row["keyed_messages"] == counts.total()
            and counts[key] >= 0.001 * counts.total()
        )
        assert abs(row["approx_messages"] - counts[key]) <= 0.001 * counts.total()


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    key = (
        when(id_col % 3 == 0, "loop")
        .when(id_col % 495 == 1, "warm")
        .when(id_col % 1101 == 2, "cool")
    )
    keys_df = spark.range(0, 600_000, numPartitions=5).select(
        coalesce(key, id_col.cast("string")).alias("text")
    )
    counts = dict(keys_df.groupBy("text").count().filter("count > 1").collect())
    estimates = {
        bytes.fromhex(row[0]).decode(): row[1]
        for row in hot_keys(keys_df.selectExpr("binary(text) msg_key")).collect()
    }
    assert set(estimates) == {"loop", "warm"}
    assert all(
        abs(estimate - counts[text]) <= 600 for text, estimate in estimates.items()
    )


def test_lookup_join_broadcasts_within_limit_and_falls_back_to_skew_join(
    spark, settings
):
    facts_df = spark.range(0, 90_000, numPartitions=6).select(
        when(col("id") % 3 > 0, col("id") % 500).otherwise(0).alias("key"), "id"
    )
    lookup_df = spark.range(500).groupBy(col("id").alias("key")).count()
    assert "BroadcastHashJoin" in get_executed_plan(
        join_lookup(facts_df, lookup_df, ["key"])
    )
    settings(
        {
            BROADCAST_LIMIT_SETTING: "1000",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    aggregated_df = join_lookup(facts_df, lookup_df, ["key"]).groupBy("key").sum("id")
    assert "SortMergeJoin(skew=true)" in get_executed_plan(aggregated_df)


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark, settings):
    settings({HOT_KEY_SETTING: "200", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    )
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(0, 30_000, 2).select(
        col("id").alias("key"), lit(True).alias("found")
    )
    joined_rows = (
        join_salted(skewed_df, lookup_df, ["key"], col("id"), "left")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.id, row.found) for row in joined_rows) == [
        (n, n % 3 == 0 or n % 2 == 0 or None) for n in range(30_000)
    ]
    assert max(Counter(row.task for row in joined_rows).values()) < 2_000


@pytest.mark.parametrize("sizes", [None, "count"])
def test_salted_key_spans_multiple_partitions(spark, settings, sizes):
    settings(
        {
            HOT_KEY_SETTING: "100",
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    joined_df = join_salted(
        skewed_df,
        skewed_df.groupBy("key").count(),
        ["key"],
        col("id"),
        sizes=sizes and col(sizes),
    )
    joined_rows = joined_df.select(
        "key", "count", spark_partition_id().alias("task")
    ).collect()
    assert len(joined_rows) == 9000 and all(
        row["count"] == (1 if row.key else 3000) for row in joined_rows
    )
    assert len({row.task for row in joined_rows if row.key == 0}) > 4


def test_salted_join_evaluates_input_once_when_keys_are_counted_separately(
    spark, settings
):
    settings(
        {
            HOT_KEY_SETTING: "100",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    source_df = spark.range(3000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    instrumented_df = source_df.mapInArrow(count_rows, source_df.schema)
    lookup_df = spark.range(3000).toDF("key")
    joined_df = join_salted(
        instrumented_df,
        lookup_df,
        ["key"],
        col("id"),
        census=source_df.union(source_df),
    )
    joined_rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert (
        sorted(row.id for row in joined_rows) == list(range(3000))
        and row_counter.value == 3000
    )
    assert len({row.task for row in joined_rows if row.key == 0}) > 4
