"""Exact quantiles per group.

Spark's built-in exact percentile collects all of a group's distinct values in one task. This module counts
each value first, then derives the quantiles from distributed running totals of the counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, greatest, least, when

from jobloom.operators.joins import join_group_stats
from jobloom.operators.ranking import with_running_total

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count each distinct non-null value per group, returning the keys, ``value`` and its count as ``weight``."""
    values = df.select(*keys, value.alias("value")).filter(col("value").isNotNull())
    return values.groupBy(*keys, "value").agg(count("*").alias("weight"))


def _interpolate_quantiles(
    ranked: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    def compute_quantile(probability: float) -> Column:
        position = (col("total") - 1) * probability
        lower, upper = (
            F.min(when(col("running") > round_func(position), col("value")))
            for round_func in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(position % 1)

    aggregates = (
        compute_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return ranked.groupBy(*keys).agg(F.max("total").alias("n"), *aggregates)


def _with_cumulative_weights(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_running_total(counts, keys, ["value"], col("weight"))


def quantiles(
    counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each ``value_counts`` group's size ``n`` and named quantiles, interpolated at position p(n - 1)."""
    return _interpolate_quantiles(
        _with_cumulative_weights(counts, keys), keys, probabilities
    )


def with_outlier_bounds(quartiles: DataFrame) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence``, the IQR-based bounds beyond which a value is an outlier."""
    margin = (col("q3") - col("q1")) * IQR_MULTIPLIER
    return quartiles.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def box_plot_stats(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return n, whisker_low, q1, median, q3, whisker_high and the outlier count for each ``value_counts`` group."""
    ranked = _with_cumulative_weights(counts, keys)
    fences = with_outlier_bounds(_interpolate_quantiles(ranked, keys, QUARTILES))
    is_inlier = col("value").between(col("lower_fence"), col("upper_fence"))
    inlier_value = when(is_inlier, col("value"))
    return (
        join_group_stats(ranked, fences, keys, group_size="n", spread_by=["value"])
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            least(F.min(inlier_value), "q1").alias("whisker_low"),
            greatest(F.max(inlier_value), "q3").alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("weight"))).alias("outliers"),
        )
    )
