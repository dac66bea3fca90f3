"""Histograms and Gaussian kernel density estimates, computed from ``value_counts`` rather than raw rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    least,
    lit,
    nullifzero,
    sequence,
    sqrt,
    when,
)

from jobloom.operators.joins import join_group_stats
from jobloom.scratch import checkpoint

# Number of bandwidths a density curve extends beyond each end of the data range.
CURVE_MARGIN = 3


def _with_distribution_stats(
    counts_df: DataFrame, keys: Sequence[str], *, with_bandwidth: bool = True
) -> DataFrame:
    """Add each group's n, low, high and, optionally, its Scott's rule bandwidth (null for constant groups)."""
    counts_df = checkpoint(counts_df)
    value = col("value")
    weight = col("weight")
    n = col("n")
    stats_df = counts_df.groupBy(*keys).agg(
        F.sum(weight).alias("n"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (F.sum(weight * value) / F.sum(weight)).alias("mean"),
    )
    joined_df = join_group_stats(
        counts_df, stats_df, keys, group_size="n", spread_by=["value"]
    )
    if not with_bandwidth:
        return joined_df
    # Subtract the mean first to avoid catastrophic cancellation with large, nearly equal values.
    stddev = sqrt(F.sum(weight * (value - col("mean")) ** 2) / (n - 1))
    bandwidth = when(col("low") < col("high"), nullifzero(stddev) * n**-0.2)
    bandwidths_df = joined_df.groupBy(*keys, "n", "low", "high").agg(
        bandwidth.alias("bandwidth")
    )
    return join_group_stats(
        counts_df, bandwidths_df, keys, group_size="n", spread_by=["value"]
    )


def _density_at(point: Column) -> Column:
    """Return an aggregate expression for a group's kernel density at ``point``."""
    scaled_distance = (point - col("value")) / col("bandwidth")
    coefficient = col("weight") / (col("n") * col("bandwidth") * math.sqrt(2 * math.pi))
    return F.sum(coefficient * exp(scaled_distance * scaled_distance * -0.5))


def _assign_bins(df: DataFrame, num_bins: int, padding: float) -> DataFrame:
    """Add the histogram range (``start`` and ``span``) and each value's bin index (``own_bin``)."""
    margin = when(col("low") == col("high"), padding).otherwise(0.0)
    bin_index = floor((col("value") - col("start")) * num_bins / col("span"))
    with_range_df = df.withColumns(
        {"start": col("low") - margin, "span": col("high") - col("low") + margin * 2}
    )
    return with_range_df.withColumn("own_bin", least(bin_index, lit(num_bins - 1)))


def _aggregate_bins(
    binned_df: DataFrame, keys: Sequence[str], num_bins: int, *extra_aggs: Column
) -> DataFrame:
    def get_bin_edge(index: Column) -> Column:
        return col("start") + col("span") * index / num_bins

    return (
        binned_df.withColumn("bin", explode(sequence(lit(0), lit(num_bins - 1))))
        .withColumns(
            {
                "bin_from": get_bin_edge(col("bin")),
                "bin_to": get_bin_edge(col("bin") + 1),
            }
        )
        .groupBy(*keys, "bin", "bin_from", "bin_to")
        .agg(
            F.sum(when(col("own_bin") == col("bin"), col("weight")).otherwise(0)).alias(
                "row_count"
            ),
            *extra_aggs,
        )
    )


def histogram(
    counts_df: DataFrame, keys: Sequence[str], num_bins: int, padding: float = 0.5
) -> DataFrame:
    """Return equal-width bins over each group's range, including empty bins: bin, bin_from, bin_to, row_count.

    The last bin includes the maximum. The range of a constant group is extended by ``padding`` on each side.
    """
    binned_df = _assign_bins(
        _with_distribution_stats(counts_df, keys, with_bandwidth=False),
        num_bins,
        padding,
    )
    grouped = binned_df.groupBy(*keys, "start", "span", "own_bin")
    return _aggregate_bins(grouped.agg(F.sum("weight").alias("weight")), keys, num_bins)


def histogram_with_density(
    counts_df: DataFrame, keys: Sequence[str], num_bins: int, padding: float = 0.5
) -> DataFrame:
    """Return a ``histogram`` with the kernel ``density`` at each bin's midpoint (null for constant groups)."""
    density = _density_at((col("bin_from") + col("bin_to")) / 2)
    return _aggregate_bins(
        _assign_bins(_with_distribution_stats(counts_df, keys), num_bins, padding),
        keys,
        num_bins,
        density.alias("density"),
    )


def density_curves(
    counts_df: DataFrame, keys: Sequence[str], num_points: int
) -> DataFrame:
    """Evaluate each non-constant group's kernel density on an evenly spaced grid: point, at, bandwidth, density."""
    margin = col("bandwidth") * CURVE_MARGIN
    grid_value = (
        col("low")
        - margin
        + (col("high") - col("low") + margin * 2) * col("point") / (num_points - 1)
    )
    return (
        _with_distribution_stats(counts_df, keys)
        .filter(col("bandwidth").isNotNull())
        .withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("at", grid_value)
        .groupBy(*keys, "point", "at", "bandwidth")
        .agg(_density_at(col("at")).alias("density"))
    )
