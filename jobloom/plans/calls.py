"""Emergency call statistics by time and location. Every log row counts as a call, including duplicates."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    hour,
    inline,
    isnull,
    lit,
    month,
    struct,
    substring_index,
    weekday,
    when,
)

from jobloom.functions.dates import day_name, parse_timestamp
from jobloom.operators.correlation import linear_fit_aggregates
from jobloom.operators.dendrogram import MERGE_SCHEMA, average_linkage
from jobloom.operators.ranking import top_per_group
from jobloom.operators.tallies import (
    create_literal_df,
    count_categories,
    with_total_row,
)
from jobloom.schemas import CALL_COLUMNS

TIME_FEATURES = ("reason", "called_at", "call_date", "hour", "month", "day_of_week")
SERVICES = ("EMS", "Fire", "Traffic")
TOP_PLACES = 5


def with_time_features(call_log: DataFrame) -> DataFrame:
    """Add the ``TIME_FEATURES`` columns, which the other functions in this module require."""
    called_at = col("called_at")
    parsed_columns = {
        "reason": substring_index("title", ":", 1),
        "called_at": parse_timestamp(col("time_stamp")),
    }
    return call_log.withColumns(parsed_columns).withColumns(
        {
            "call_date": called_at.cast("date"),
            "hour": hour(called_at),
            "month": month(called_at),
            "day_of_week": day_name(called_at),
        }
    )


def time_features(calls: DataFrame) -> DataFrame:
    """Select each call's title, timestamp, location and ``TIME_FEATURES``."""
    return calls.select("title", "time_stamp", "twp", "zip", *TIME_FEATURES)


def reason_totals(calls: DataFrame) -> DataFrame:
    """Summarize per reason and overall: calls, distinct titles, calls with no valid timestamp, first and last call."""
    # Each title maps to one reason, so counting these rows gives the distinct title count.
    per_title = calls.groupBy("reason", "title").agg(
        count("*").alias("calls"),
        count_if(isnull("called_at")).alias("untimed"),
        F.min("called_at").alias("first"),
        F.max("called_at").alias("last"),
    )
    return with_total_row(
        per_title,
        "reason",
        coalesce(F.sum("calls"), lit(0)).alias("calls"),
        count("title").alias("distinct_titles"),
        coalesce(F.sum("untimed"), lit(0)).alias("untimed_calls"),
        F.min("first").alias("first_call"),
        F.max("last").alias("last_call"),
    )


def top_places(calls: DataFrame) -> DataFrame:
    """Return the postal codes and townships with the most calls."""
    counts = count_categories(calls, {"zip": col("zip"), "twp": col("twp")}).dropna()
    top_counts = top_per_group(
        counts, ["field"], [desc("row_count"), "category"], TOP_PLACES
    )
    return top_counts.selectExpr(
        "field", "category AS place", "position", "row_count AS calls"
    )


def _filter_timestamped_calls(calls: DataFrame, *required_columns: str) -> DataFrame:
    return calls.dropna(subset=["called_at", *required_columns])


def reason_calendar(calls: DataFrame) -> DataFrame:
    """Count calls per reason by weekday and by month."""
    periods = {
        "day_of_week": (weekday("call_date"), col("day_of_week")),
        "month": (col("month"), col("month").cast("string")),
    }
    period_structs = (
        struct(lit(unit).alias("unit"), number.alias("period_no"), name.alias("period"))
        for unit, (number, name) in periods.items()
    )
    long_df = _filter_timestamped_calls(calls, "reason").select(
        "reason", inline(array(*period_structs))
    )
    return long_df.groupBy("unit", "period_no", "reason", "period").agg(
        count("*").alias("calls")
    )


def monthly_trend(calls: DataFrame) -> DataFrame:
    """Count calls and non-null values per month of the year, and fit a linear trend to the township counts."""
    non_null_counts = (
        count(name).alias(f"n_{name}") for name in CALL_COLUMNS if name != "time_stamp"
    )
    months = (
        _filter_timestamped_calls(calls)
        .groupBy("month")
        .agg(count("*").alias("calls"), *non_null_counts)
    )
    # Collect the monthly rows (at most 12) into an array so the fit is computed in the same scan.
    fit_df = months.agg(
        collect_list(struct("*")).alias("months"),
        *linear_fit_aggregates(col("month"), col("n_twp")),
    )
    fitted = col("intercept") + col("slope") * col("month")
    return fit_df.select(inline("months"), "slope", "intercept").withColumn(
        "fitted", fitted
    )


def daily_counts(calls: DataFrame) -> DataFrame:
    """Count all calls and calls with a township per day, breaking the latter down by service."""
    service_counts = (
        count(when(col("reason") == name, col("twp"))).alias(name.lower())
        for name in SERVICES
    )
    by_date = _filter_timestamped_calls(calls).groupBy("call_date")
    return by_date.agg(
        count("*").alias("calls"), count("twp").alias("with_twp"), *service_counts
    )


def _column_name(unit: str, value: int) -> str:
    return f"{unit[0]}{value:02d}"


def _weekday_matrix(calls: DataFrame, pivot_col: str, values: range) -> DataFrame:
    matrix = (
        _filter_timestamped_calls(calls, "reason")
        .groupBy("day_of_week")
        .pivot(pivot_col, list(values))
        .count()
    )
    return matrix.toDF(
        "day_of_week", *(_column_name(pivot_col, value) for value in values)
    )


def weekday_hour_matrix(calls: DataFrame) -> DataFrame:
    """Pivot call counts per weekday into hour columns h00 to h23. Cells with no calls are null."""
    return _weekday_matrix(calls, "hour", range(24))


def weekday_month_matrix(calls: DataFrame) -> DataFrame:
    """Pivot call counts per weekday into month columns m01 to m12. Cells with no calls are null."""
    return _weekday_matrix(calls, "month", range(1, 13))


def dendrograms(calls: DataFrame) -> DataFrame:
    """Hierarchically cluster the rows and the columns of both weekday matrices, excluding empty columns."""
    cells = (
        _filter_timestamped_calls(calls, "reason")
        .groupBy("day_of_week", "hour", "month")
        .count()
        .take(7 * 24 * 12)
    )
    merges = []
    for matrix in ("hour", "month"):
        counts = Counter()
        for cell in cells:
            counts[cell["day_of_week"], _column_name(matrix, cell[matrix])] += cell[
                "count"
            ]
        days, periods = (sorted({key[axis] for key in counts}) for axis in (0, 1))
        axes = {
            "rows": {day: [counts[day, period] for period in periods] for day in days},
            "columns": {
                period: [counts[day, period] for day in days] for period in periods
            },
        }
        merges += [
            {"matrix": matrix, "axis": axis, **merge}
            for axis in axes
            for merge in average_linkage(axes[axis])
        ]
    return create_literal_df(
        calls.sparkSession, merges, f"matrix string, axis string, {MERGE_SCHEMA}"
    )
