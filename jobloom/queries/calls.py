"""Queries for the emergency call analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs import reports
from jobloom.operators.profiles import non_null_counts
from jobloom.plans import calls
from jobloom.queries.inputs import create_scratch_output
from jobloom.sources.tables import read_table


def _read_calls(spark: SparkSession, folder: str) -> DataFrame:
    return calls.with_time_features(read_table(spark, folder, "emergency_calls"))


def call_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all call report tables and return the totals per reason."""
    return reports.write_call_report(
        read_table(spark, folder, "emergency_calls"),
        create_scratch_output(spark, "calls"),
    ).table


def call_column_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the non-null values in each column of the call log."""
    return non_null_counts(read_table(spark, folder, "emergency_calls"))


def call_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each call with its reason, time, date, hour, month and weekday."""
    return calls.time_features(_read_calls(spark, folder))


def call_top_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five postal codes and top five townships by call count."""
    return calls.top_places(_read_calls(spark, folder))


def call_reason_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls per reason by weekday and by month."""
    return calls.reason_calendar(_read_calls(spark, folder))


def call_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls and non-null values per month and fit a linear trend."""
    return calls.monthly_trend(_read_calls(spark, folder))


def call_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls per day, in total and for each of the three services."""
    return calls.daily_counts(_read_calls(spark, folder))


def call_weekday_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekday-by-hour call matrix for the heat map."""
    return calls.weekday_hour_matrix(_read_calls(spark, folder))


def call_weekday_month_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekday-by-month call matrix for the heat map."""
    return calls.weekday_month_matrix(_read_calls(spark, folder))


def call_dendrograms(spark: SparkSession, folder: str) -> DataFrame:
    """Build dendrograms of weekdays, hours and months by call pattern similarity, for the clustered heat maps."""
    return calls.dendrograms(_read_calls(spark, folder))
