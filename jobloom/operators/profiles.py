"""Column-level profiles of any table, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    size,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from jobloom.functions.columns import named, string_array_literal
from jobloom.operators.quantiles import QUARTILES, quantiles, value_counts
from jobloom.operators.tallies import count_categories


def _aggregate_per_column(rows: DataFrame, **aggregates: Sequence[Column]) -> DataFrame:
    """Return one row per column with the table's row_count and ``aggregates``, which list one expression per column."""
    arrays = rows.agg(
        count("*").alias("row_count"),
        string_array_literal(rows.columns).alias("column_name"),
        *(array(*exprs).alias(name) for name, exprs in aggregates.items()),
    )
    return arrays.select("row_count", inline(arrays_zip("column_name", *aggregates)))


def non_null_counts(rows: DataFrame) -> DataFrame:
    """Return column_name, row_count and the non_null count for each column."""
    counts = _aggregate_per_column(
        rows, non_null=[count(named(name)) for name in rows.columns]
    )
    return counts.select("column_name", "row_count", "non_null")


def missing_ratios(rows: DataFrame) -> DataFrame:
    """Return column_name and missing_ratio, the fraction of values that are null, empty strings or empty arrays.

    The ratio is null for an empty table.
    """

    def count_non_missing(name: str, dtype: str) -> Column:
        if dtype == "string":
            return count_if(named(name) != "")
        return (
            count_if(size(named(name)) > 0)
            if dtype.startswith("array")
            else count(named(name))
        )

    counts = _aggregate_per_column(
        rows, present=[count_non_missing(name, dtype) for name, dtype in rows.dtypes]
    )
    return counts.selectExpr(
        "column_name", "try_divide(row_count - present, row_count) AS missing_ratio"
    )


def summarize(rows: DataFrame) -> DataFrame:
    """Return the row and null counts for every column, plus exact summary statistics for numeric columns."""
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    null_double = lit(None).cast("double")
    agg_funcs = {"mean": avg, "std": stddev_samp, "minimum": F.min, "maximum": F.max}
    column_stats = _aggregate_per_column(
        rows,
        non_null=[count(named(name)) for name in rows.columns],
        **{
            stat: [
                (
                    agg_func(named(name).cast("double"))
                    if name in numeric_cols
                    else null_double
                )
                for name in rows.columns
            ]
            for stat, agg_func in agg_funcs.items()
        },
    )
    values = map_from_arrays(
        string_array_literal(numeric_cols),
        array(*map(named, numeric_cols)).cast("array<double>"),
    )
    unpivoted = rows.select(explode(values).alias("column_name", "number"))
    quartiles = quantiles(
        value_counts(unpivoted, ["column_name"], col("number")),
        ["column_name"],
        QUARTILES,
    )
    null_count = (col("row_count") - col("non_null")).alias("missing")
    return column_stats.join(quartiles, "column_name", "left").select(
        "column_name",
        "row_count",
        null_count,
        "mean",
        "std",
        "minimum",
        *QUARTILES,
        "maximum",
    )


def describe_text(rows: DataFrame) -> DataFrame:
    """Return non_null, distinct_values, top_value and top_count for each text column."""
    counts = count_categories(
        rows, {name: named(name) for name in rows.columns}
    ).filter(col("category").isNotNull())
    all_columns = rows.sparkSession.range(1).select(
        explode(string_array_literal(rows.columns)).alias("field")
    )
    sort_key = when(
        col("category").isNotNull(), struct(-col("row_count"), col("category"))
    )
    return (
        counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy(col("field").alias("column_name"))
        .agg(
            coalesce(F.sum("row_count"), lit(0)).alias("non_null"),
            count("category").alias("distinct_values"),
            F.min(sort_key)["category"].alias("top_value"),
            F.max("row_count").alias("top_count"),
        )
    )
