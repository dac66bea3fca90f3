"""Feature encoding: null imputation, one-hot encoding and standardisation.

Each row is encoded as a point with two columns: ``labels`` (active indicator names) and ``numbers`` (numeric features).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    desc,
    lit,
    stddev_pop,
    when,
)

from jobloom.operators.quantiles import MEDIAN, quantiles, value_counts
from jobloom.operators.ranking import top_per_group
from jobloom.operators.tallies import count_categories
from jobloom.session import run_concurrently


def compute_fill_values(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> dict[str, str | float]:
    """Return the mode of each categorical column and the exact median of each numeric column.

    Ties for the mode are broken by the smallest value. All-null columns are omitted.
    """

    def compute_modes() -> dict[str, str]:
        counts_df = count_categories(
            df, {name: col(name) for name in categorical_cols}
        ).dropna()
        modes_df = top_per_group(
            counts_df, ["field"], [desc("row_count"), "category"], 1
        )
        return dict(modes_df.select("field", "category").take(len(categorical_cols)))

    def compute_medians() -> dict[str, float]:
        unpivoted_df = df.unpivot([], list(numeric_cols), "field", "number")
        medians_df = quantiles(
            value_counts(unpivoted_df, ["field"], col("number")), ["field"], MEDIAN
        )
        return dict(medians_df.select("field", "median").take(len(numeric_cols)))

    results = run_concurrently(
        df.sparkSession,
        compute_modes if categorical_cols else dict,
        compute_medians if numeric_cols else dict,
    )
    return {**results[0], **results[1]}


def impute_nulls(df: DataFrame, fill_values: Mapping[str, str | float]) -> DataFrame:
    """Replace nulls using the per-column ``fill_values``."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in fill_values.items()}
    )


def indicator_labels(categorical_cols: Sequence[str]) -> Column:
    """Return an array of labels such as 'level=Junior', one per non-null categorical column."""
    return array_compact(
        array(*(concat(lit(f"{name}="), name) for name in categorical_cols)).cast(
            "array<string>"
        )
    )


def scales(df: DataFrame, numeric_cols: Sequence[str]) -> dict[str, list[float | None]]:
    """Return each column's mean and population standard deviation (None for constant columns).

    All-null columns are omitted.
    """
    unpivoted_df = df.unpivot([], list(numeric_cols), "name", "number").dropna()
    stddev = when(F.min("number") < F.max("number"), stddev_pop("number"))
    moments = {
        name: stats
        for name, *stats in unpivoted_df.groupBy("name")
        .agg(avg("number"), stddev)
        .take(len(numeric_cols))
    }
    return {name: moments[name] for name in numeric_cols if name in moments}


def standardize(column_stats: Mapping[str, Sequence[float | None]]) -> Column:
    """Return an array of z-scores using the statistics from ``scales``. Constant columns map to 0."""
    z_scores = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in column_stats.items()
    )
    return array(*z_scores).cast("array<double>")
