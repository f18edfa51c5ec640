"""K-means segmentation of people by age, tenure and income.

Running many restarts on the full dataset would take hundreds of passes. Instead, one pass aggregates the rows into
a bounded-size grid, the restarts run on that grid, and the best result is refined with Lloyd iterations over all
rows. Sums use integer arithmetic, so the result depends on the seed and the data but not on the partitioning.
"""

import math
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    rint,
    struct,
)

from zonalog.functions.basics import all_of, array_of
from zonalog.operators.quality import in_range

FEATURES = ("edad", "antiguedad_anos", "ingreso_mensual")
Point = tuple[float, ...]

# Incomes are bucketed into bands of a quarter of a standard deviation, up to eight deviations from the mean.
# Given the valid age and tenure ranges, the grid has at most 48 x 15 x 65 cells.
_BANDS_PER_DEVIATION = 4
_OUTERMOST_BAND = 32
_NUM_RESTARTS = 12
# Refinement stops when another iteration would reduce the sum of squared distances by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Segmentation:
    """A fitted k-means model: unscaled centres in segment order, and the scaling divisor for each feature."""

    centres: tuple[Point, ...]
    scales: Point

    def _distances(self) -> Column:
        def squared_distance(centre: Point) -> Column:
            diffs = [
                (col(name).cast("double") - coord) / scale
                for name, coord, scale in zip(FEATURES, centre, self.scales)
            ]
            return sum(diff * diff for diff in diffs)

        return array(*map(squared_distance, self.centres))

    def assign(self, people: DataFrame) -> DataFrame:
        """Add each row's 1-based ``segment`` and its squared ``distance`` from that segment's centre."""
        with_distances = people.withColumn("_distances", self._distances()).withColumn(
            "distance", array_min("_distances")
        )
        segment = array_position("_distances", col("distance")).cast("int")
        return with_distances.withColumn("segment", segment).drop("_distances")

    def save(self, spark: SparkSession, path: str) -> None:
        centres = posexplode(array(*map(array_of, self.centres))).alias(
            "place", "centre"
        )
        model_df = spark.range(1, numPartitions=1).select(
            centres, array_of(self.scales).alias("scales")
        )
        model_df.select(
            (col("place") + 1).alias("segment"), "centre", "scales"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        rows = spark.read.parquet(path).orderBy("segment").collect()
        return cls(tuple(tuple(row.centre) for row in rows), tuple(rows[0].scales))


def filter_plausible(people: DataFrame) -> DataFrame:
    """Keep the rows whose age, tenure and income are all within the ranges a producer can emit."""
    return people.filter(all_of(map(in_range, FEATURES)))


def _to_hundredths(name: str) -> Column:
    return rint(col(name).cast("double") * 100).cast("long")


def _count_and_sums() -> list[Column]:
    return [
        F.count("*"),
        *(F.sum(_to_hundredths(name).cast("decimal(28,0)")) for name in FEATURES),
    ]


def _compute_means(count: int, *sums: Decimal) -> Point:
    return tuple(int(total) / (count * 100) for total in sums)


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_segments: int, seed: int
) -> np.ndarray:
    """Run weighted k-means on the grid with several k-means++ initializations and return the lowest-cost centres."""
    rng = np.random.default_rng(seed)
    squared_norms = (points**2).sum(axis=1, keepdims=True)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.maximum(
            squared_norms - 2 * points @ centres.T + (centres**2).sum(axis=1), 0
        )

    def fit_once() -> tuple[float, np.ndarray]:
        centre_indices, sampling_weights = [], weights
        while len(centre_indices) < num_segments and sampling_weights.any():
            centre_indices.append(
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(points[centre_indices]).min(
                axis=1
            )
            sampling_weights[centre_indices] = 0
        centres, cost = points[centre_indices], math.inf
        while True:
            distances = squared_distances(centres)
            nearest = distances.argmin(axis=1)
            previous_cost = cost
            cost = weights @ distances[np.arange(len(points)), nearest]
            if previous_cost - cost <= cost * _CONVERGENCE_TOLERANCE / 10:
                break
            cluster_weights = np.bincount(nearest, weights)
            sums = np.column_stack(
                [np.bincount(nearest, weights * feature) for feature in points.T]
            )
            centres = (
                sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
            )
        return cost, centres

    return min(
        (fit_once() for _ in range(_NUM_RESTARTS)), key=lambda result: result[0]
    )[1]


class _SegmentStats(NamedTuple):
    centre: Point
    mean: Point
    size: int
    cost: float


def _compute_segment_stats(
    model: Segmentation, people: DataFrame
) -> list[_SegmentStats]:
    """Assign all rows and return statistics for the non-empty segments, sorted by ascending mean income."""
    rows = (
        model.assign(people)
        .groupBy("segment")
        .agg(F.sum("distance"), *_count_and_sums())
        .collect()
    )
    segments = [
        _SegmentStats(
            model.centres[segment_id - 1], _compute_means(size, *sums), size, cost
        )
        for segment_id, cost, size, *sums in rows
    ]
    return sorted(segments, key=lambda segment: segment.mean[::-1])


def _refine_segments(
    model: Segmentation, people: DataFrame, num_segments: int
) -> Segmentation:
    """Run Lloyd iterations over all rows until convergence, reseeding each empty segment with the farthest row.

    Iteration continues only while the cost drops by a fixed fraction, so no iteration limit is needed.
    """
    while True:
        segments = _compute_segment_stats(model, people)
        evaluated_model = replace(
            model, centres=tuple(segment.centre for segment in segments)
        )
        model = replace(model, centres=tuple(segment.mean for segment in segments))
        cost = sum(segment.cost for segment in segments)
        cost_reduction = sum(
            size * ((np.subtract(mean, centre) / model.scales) ** 2).sum()
            for centre, mean, size, _ in segments
        )
        if cost_reduction > cost * _CONVERGENCE_TOLERANCE:
            continue
        if len(segments) == num_segments or cost == 0:
            return evaluated_model
        _, *farthest_point = (
            model.assign(people).agg(F.max(struct("distance", *FEATURES))).first()[0]
        )
        model = replace(
            model, centres=(*model.centres, tuple(map(float, farthest_point)))
        )


def _aggregate_to_grid(
    people: DataFrame, mean: Point, scales: Point
) -> tuple[np.ndarray, np.ndarray]:
    """Return the standardized centroid and the row count of each non-empty grid cell."""
    band = floor(
        (col("ingreso_mensual").cast("double") - mean[-1])
        / scales[-1]
        * _BANDS_PER_DEVIATION
    )
    band = greatest(least(band, lit(_OUTERMOST_BAND)), lit(-_OUTERMOST_BAND))
    cells = sorted(
        people.groupBy("edad", "antiguedad_anos", band)
        .agg(*_count_and_sums())
        .collect()
    )
    points = np.array([_compute_means(*cell[len(FEATURES) :]) for cell in cells])
    return (points - mean) / scales, np.array(
        [cell[len(FEATURES)] for cell in cells], dtype=float
    )


def fit_segments(
    people: DataFrame, num_segments: int = 5, seed: int = 0
) -> Segmentation | None:
    """Fit ``num_segments`` segments to the in-range rows, after scaling each feature by its standard deviation.

    The model has fewer segments only if there are fewer distinct points. Returns None if no rows are in range.
    """
    people = filter_plausible(people).select(*FEATURES)
    sum_of_squares_aggs = [
        F.sum((_to_hundredths(name) * _to_hundredths(name)).cast("decimal(28,0)"))
        for name in FEATURES
    ]
    row_count, *moments = people.agg(*_count_and_sums(), *sum_of_squares_aggs).first()
    if row_count == 0:
        return None
    sums = moments[: len(FEATURES)]
    sums_of_squares = moments[len(FEATURES) :]
    # A constant feature has the same value in every row and centre, so its scale does not affect distances.
    scales = tuple(
        math.sqrt(row_count * int(total_sq) - int(total) ** 2) / row_count / 100 or 1.0
        for total, total_sq in zip(sums, sums_of_squares)
    )
    mean = _compute_means(row_count, *sums)
    centres = (
        _fit_weighted_kmeans(
            *_aggregate_to_grid(people, mean, scales), num_segments, seed
        )
        * scales
        + mean
    )
    return _refine_segments(
        Segmentation(tuple(map(tuple, centres.tolist())), scales), people, num_segments
    )
