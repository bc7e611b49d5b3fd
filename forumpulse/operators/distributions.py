"""Histograms, density curves and exact quantiles, all computed from the counts of distinct values."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.operators.ranking import with_count_below

# Beyond this many bandwidths, a Gaussian kernel is below 1e-17 of its peak, which is negligible in double precision.
_KERNEL_RADIUS = 9


@dataclass(frozen=True)
class Grid:
    """A grid of ``n_points`` evenly spaced points from ``start``, with ``per_unit`` points per unit."""

    start: int
    per_unit: int
    n_points: int

    def x(self, point_no: Column) -> Column:
        return (point_no + self.start * self.per_unit) / self.per_unit

    def points_between(self, low: Column, high: Column) -> Column:
        """Return the indices of the points from ``low`` to ``high`` inclusive, or null if there are none."""
        first = F.greatest(F.ceil((low - self.start) * self.per_unit), F.lit(0))
        last = F.least(
            F.floor((high - self.start) * self.per_unit), F.lit(self.n_points - 1)
        )
        return F.when(first <= last, F.sequence(first.cast("int"), last.cast("int")))


def histogram(df: DataFrame, *, per: str, value: str, bins: int) -> DataFrame:
    """Count each group's values in ``bins`` equal-width bins from its minimum to its maximum, including empty bins.

    ``value`` is a low-cardinality integer column, such as a length. Bins are assigned by integer
    division, so a value on a bin edge is never misplaced.
    """
    if bins < 1:
        raise ValueError(f"a histogram has at least one bin, not {bins}")
    window = Window.partitionBy(per)
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(per, F.col(value).cast("long").alias(value))
        .count()
    )
    counts_with_range = counts.withColumns(
        {
            "low": F.min(value).over(window),
            "span": F.max(value).over(window) - F.min(value).over(window),
        }
    )
    low = F.col("low")
    span = F.col("span")
    bin_no = F.col("bin")
    raw_bin = F.call_function(
        "div", (F.col(value) - low) * bins, F.greatest(span, F.lit(1))
    )
    bin_counts = (
        counts_with_range.groupBy(
            per,
            "low",
            "span",
            F.least(raw_bin, F.lit(bins - 1)).cast("int").alias("bin"),
        )
        .agg(F.sum("count").alias("count"))
        .groupBy(per, "low", "span")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    return bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        per,
        "bin",
        (low + bin_no * span / bins).alias("bin_start"),
        (low + (bin_no + 1) * span / bins).alias("bin_end"),
        F.coalesce(F.try_element_at("counts", bin_no), F.lit(0)).alias("count"),
    )


def kernel_density(
    df: DataFrame, *, per: str, value: str, grid: Grid, bandwidth: float
) -> DataFrame:
    """Return each group's Gaussian kernel ``density`` estimate at the points of ``grid``, with its ``n_values``.

    Each distinct value contributes only to points within the kernel radius. Nulls are ignored.
    """
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(per, F.col(value).cast("double").alias(value))
        .count()
    )
    centre = F.col(value)
    x = grid.x(F.col("point_no"))
    radius = _KERNEL_RADIUS * bandwidth
    distance = (x - centre) / bandwidth
    kernel_sums = (
        counts.withColumn(
            "point_no", F.explode(grid.points_between(centre - radius, centre + radius))
        )
        .groupBy(per, "point_no")
        .agg(F.sum(F.col("count") * F.exp(-distance * distance / 2)).alias("height"))
    )
    points = (
        counts.groupBy(per)
        .agg(F.sum("count").alias("n_values"))
        .withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(grid.n_points - 1)))
        )
    )
    density = F.coalesce("height", F.lit(0.0)) / (
        F.col("n_values") * bandwidth * math.sqrt(2 * math.pi)
    )
    return points.join(kernel_sums, [per, "point_no"], "left").select(
        per, "point_no", x.alias("x"), "n_values", density.alias("density")
    )


def numeric_profile(
    df: DataFrame, value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row with a column's count, mean, sample standard deviation, min, max and exact ``quantiles``.

    Quantiles are linearly interpolated between adjacent values. Spark's built-in ``percentile`` does the same,
    but collects every distinct value in a single task.
    """
    value_col = F.col(value)
    count = F.col("count")
    n_below = F.col("n_below")
    counts = with_count_below(
        df.filter(value_col.isNotNull()).groupBy(value).count(), value
    )
    overall_stats = F.struct(
        F.sum(count).alias("n"), (F.sum(count * value_col) / F.sum(count)).alias("mean")
    )
    counts = counts.withColumn("overall", counts.agg(overall_stats).scalar())
    n = F.col("overall.n")
    mean = F.col("overall.mean")

    def quantile(probability: float) -> Column:
        position = (n - 1) * probability
        lower, upper = (
            F.max(F.when(n_below <= round_fn(position), value_col))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return counts.agg(
        F.coalesce(F.max(n), F.lit(0)).alias("n_values"),
        F.max(mean).alias("mean_value"),
        F.sqrt(
            F.try_divide(
                F.sum(count * (value_col - mean) * (value_col - mean)), F.max(n) - 1
            )
        ).alias("std_value"),
        F.min(value_col).alias("min_value"),
        *(quantile(probability).alias(name) for name, probability in quantiles.items()),
        F.max(value_col).alias("max_value"),
    )


def text_profile(df: DataFrame, value: str) -> DataFrame:
    """Return one row with a column's non-null count, distinct count and mode. Ties go to the smallest value."""
    top = F.min(F.struct(-F.col("count"), value))
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(value)
        .count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_values"),
            F.count("*").alias("n_distinct"),
            top[value].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )
