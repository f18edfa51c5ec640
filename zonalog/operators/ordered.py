"""Order-dependent calculations over groups that are too large for one task.

A window partitioned by, for example, topic and partition processes each log partition in a single task. These
operators split each group into ordered chunks, process the chunks in parallel, and combine the results using
one summary row per chunk. ``chunk`` must be monotonically non-decreasing in the sort order, and both it and
the keys must be non-null.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from zonalog.functions.basics import array_of, int_div, zero_if_null, sort_prefix_hash
from zonalog.functions.times import period_index
from zonalog.operators.joining import join_lookup
from zonalog.workspace import checkpoint

# Offsets and ids are unique within their group, so a chunk holds at most 2**_CHUNK_BITS rows.
_CHUNK_BITS = 16
_CELL_BITS = 8
# ``monotonically_increasing_id`` stores the row index within a Spark partition in its lower 33 bits.
_ROW_IN_TASK_MASK = 2**33 - 1


class PartialAggregate(NamedTuple):
    """A mergeable aggregate: an input expression, an aggregate function and a function to combine partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column) -> PartialAggregate:
    return PartialAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def least_of(value: Column) -> PartialAggregate:
    return PartialAggregate(value, F.min, least)


def greatest_of(value: Column) -> PartialAggregate:
    return PartialAggregate(value, F.max, greatest)


class OrderAxis(NamedTuple):
    """An ordering column bucketed into small ranges (cells), which are grouped into chunks."""

    column: str
    cell: Column
    cells_per_chunk: int


def offset_axis() -> OrderAxis:
    return OrderAxis(
        "msg_offset",
        shiftright("msg_offset", _CELL_BITS),
        2 ** (_CHUNK_BITS - _CELL_BITS),
    )


def time_axis() -> OrderAxis:
    return OrderAxis("msg_time", period_index(col("msg_time"), 60), 1)


def number_chunk(number: Column) -> Column:
    """Return the chunk index for an offset, id or other integer that is unique within its group."""
    return shiftright(number, _CHUNK_BITS)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, using partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(struct(*order_by, *value_columns)).alias("_newest")
    return (
        df.groupBy(sort_prefix_hash(*keys), *keys)
        .agg(latest_row)
        .select(*keys, "_newest.*")
        .select(*df.columns)
    )


def neighbours(
    df: DataFrame, keys: Sequence[str], order_by: str, chunk: Column
) -> DataFrame:
    """Add the previous row's values as ``previous_<column>`` and drop the first row of each group.

    ``order_by`` must be unique within a group.
    """
    value_columns = [name for name in df.columns if name not in keys]
    chunked_df = df.withColumn("_chunk", chunk)

    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(order_by)
    within_chunk_pairs = chunked_df.select(
        *keys,
        *value_columns,
        *(
            lag(name).over(chunk_window).alias(f"previous_{name}")
            for name in value_columns
        ),
    )

    chunk_boundaries = chunked_df.groupBy(*keys, "_chunk").agg(
        *(min_by(name, order_by).alias(name) for name in value_columns),
        *(max_by(name, order_by).alias(f"_last_{name}") for name in value_columns),
    )
    group_window = Window.partitionBy(*keys).orderBy("_chunk")
    cross_chunk_pairs = chunk_boundaries.select(
        *keys,
        *value_columns,
        *(
            lag(f"_last_{name}").over(group_window).alias(f"previous_{name}")
            for name in value_columns
        ),
    )
    return within_chunk_pairs.unionByName(cross_chunk_pairs).filter(
        col(f"previous_{order_by}").isNotNull()
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    aggregates: Mapping[str, PartialAggregate],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates per group, up to and including the current row and any ties."""
    direction = desc if descending else asc
    chunked_df = df.withColumn("_chunk", chunk)

    chunk_totals = chunked_df.groupBy(*keys, "_chunk").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = chunk_totals.select(
        *keys,
        "_chunk",
        *(
            agg.aggregate(col(name)).over(preceding_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )

    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(
        *map(direction, order_by)
    )
    local_totals = chunked_df.withColumns(
        {
            name: agg.aggregate(agg.value).over(chunk_window)
            for name, agg in aggregates.items()
        }
    )
    return (
        local_totals.join(preceding_totals, [*keys, "_chunk"])
        .withColumns(
            {
                name: agg.combine(col(name), col(f"_carried_{name}"))
                for name, agg in aggregates.items()
            }
        )
        .drop("_chunk", *(f"_carried_{name}" for name in aggregates))
    )


def aggregate_cells(
    markers: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    axis: OrderAxis,
    aggregates: Mapping[str, PartialAggregate],
) -> DataFrame:
    """Aggregate ``df`` per cell in a single scan. Cells that contain a marker are aggregated per axis value."""
    marked_cells = markers.select(
        *keys, axis.cell.alias("_cell"), lit(True).alias("_marked")
    ).distinct()
    return checkpoint(
        join_lookup(
            df.withColumn("_cell", axis.cell), marked_cells, [*keys, "_cell"], "left"
        )
        .groupBy(
            *keys, "_cell", when(col("_marked"), col(axis.column)).alias(axis.column)
        )
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )


def with_totals_from_cells(
    markers: DataFrame,
    cells: DataFrame,
    keys: Sequence[str],
    axis: OrderAxis,
    aggregates: Mapping[str, PartialAggregate],
) -> DataFrame:
    """Add aggregates at or above each marker, using the output of ``aggregate_cells`` for the same markers."""
    flagged_markers = markers.withColumns({"_cell": axis.cell, "_is_mark": lit(True)})
    combined_df = cells.unionByName(flagged_markers, allowMissingColumns=True)
    cell_aggregates = {
        name: agg._replace(value=col(name)) for name, agg in aggregates.items()
    }
    chunk = int_div(col("_cell"), axis.cells_per_chunk)
    running_totals = with_running_totals(
        combined_df,
        keys,
        ["_cell", axis.column],
        chunk,
        cell_aggregates,
        descending=True,
    )
    return running_totals.filter("_is_mark").select(*markers.columns, *aggregates)


def with_totals_from(
    markers: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    axis: OrderAxis,
    aggregates: Mapping[str, PartialAggregate],
) -> DataFrame:
    """For each marker, aggregate the rows in its group whose axis value is at or above the marker's.

    Equivalent to a range join and aggregation, but avoids the join by pre-aggregating rows per cell before the shuffle.
    """
    markers = checkpoint(markers)
    return with_totals_from_cells(
        markers,
        aggregate_cells(markers, df, keys, axis, aggregates),
        keys,
        axis,
        aggregates,
    )


def with_count_between(
    ranges: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    axis: OrderAxis,
    bounds: tuple[Column, Column],
    output_column: str,
) -> DataFrame:
    """For each distinct range, count the rows in its group within the half-open interval ``[lower, upper)``."""
    lower, upper = bounds
    endpoints = array(
        struct(lower.alias(axis.column), lit(1).alias("_sign")),
        struct(upper.alias(axis.column), lit(-1).alias("_sign")),
    )
    endpoint_counts = with_totals_from(
        ranges.select("*", inline(endpoints)),
        df,
        keys,
        axis,
        {output_column: sum_of(lit(1))},
    )
    return endpoint_counts.groupBy(*ranges.columns).agg(
        F.sum(col("_sign") * col(output_column)).alias(output_column)
    )


def with_sorted_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally and add the Spark partition id (``slice``) and row index (``row_in_slice``), both zero-based.

    Spark samples the rows to choose range boundaries, so partitions are roughly equal in size despite skew. The
    result is checkpointed because recomputing it could produce different boundaries.
    """
    row_in_slice = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
    return checkpoint(
        df.orderBy(*order_by).withColumns(
            {"slice": spark_partition_id(), "row_in_slice": row_in_slice}
        )
    )


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally and add a one-based row number (``place``) without moving all rows to a single partition."""
    sorted_df = with_sorted_slices(df, *order_by)
    slice_sizes = dict(sorted_df.groupBy("slice").count().collect())
    slice_offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=0,
    )
    row_number = get(array_of(slice_offsets), col("slice")) + col("row_in_slice") + 1
    return sorted_df.select(*df.columns, row_number.cast("int").alias("place")).orderBy(
        "place"
    )
