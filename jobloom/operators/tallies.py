"""Count aggregations: single-pass category counts, zero-filled crosstabs and grand total rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    struct,
)

from jobloom.functions.columns import nested_literal, empty_to_null
from jobloom.scratch import checkpoint

MISSING = "Missing"


def fill_missing_label(label: Column) -> Column:
    """Replace null and empty labels with the ``MISSING`` category."""
    return coalesce(empty_to_null(label), lit(MISSING))


def count_categories(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Count the values of several string expressions in one pass, returning field, category and row_count."""
    wide_df = df.select(*(expr.alias(field) for field, expr in fields.items()))
    long_df = wide_df.unpivot([], None, "field", "category")
    return long_df.groupBy("field", "category").agg(count("*").alias("row_count"))


def fill_missing_cells(
    counts: DataFrame, label_col: str, group_col: str, count_col: str
) -> DataFrame:
    """Fill the missing cells of a two-way count table with zeros and add the ``total`` per ``label_col`` value.

    ``label_col`` must be non-null with a small, fixed cardinality (not checked); ``group_col`` may be unbounded.
    """
    counts = checkpoint(counts)
    totals = (
        counts.groupBy(label_col)
        .agg(F.sum(count_col).alias("total"))
        .agg(collect_list(struct(label_col, "total")))
    )
    return (
        counts.groupBy(group_col)
        .agg(
            map_from_entries(collect_list(struct(label_col, count_col))).alias("cells")
        )
        .withColumn("totals", totals.scalar())
        .select(group_col, "cells", inline("totals"))
        .select(
            label_col,
            group_col,
            coalesce(col("cells")[col(label_col)], lit(0)).alias(count_col),
            "total",
        )
    )


def with_total_row(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate pre-aggregated rows by ``key`` and append a grand total row, flagged by ``is_total``.

    Unlike a rollup, this returns the total row even when the input is empty.
    """
    df = checkpoint(df)
    per_key = df.groupBy(lit(False).alias("is_total"), key).agg(*aggregates)
    return per_key.unionByName(
        df.agg(lit(True).alias("is_total"), *aggregates), allowMissingColumns=True
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery, usable in an expression on any DataFrame."""
    return df.agg(count("*")).scalar()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, embedded in the query plan as a literal."""
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )
