"""Salary distribution reports. Inputs are cleaned postings; those without a salary are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from jobloom.functions.salary import MILLION
from jobloom.operators.correlation import linear_fit_aggregates, spearman_matrix
from jobloom.operators.distributions import histogram_with_density
from jobloom.operators.joins import join_group_stats
from jobloom.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    box_plot_stats,
    quantiles,
    value_counts,
    with_outlier_bounds,
)
from jobloom.operators.ranking import get_most_frequent_values, top_ranked
from jobloom.plans.cleaning import salaried
from jobloom.plans.market import CHARTED_LEVELS, position_in

HISTOGRAM_BINS = 30
NEGLIGIBLE_DENSITY = 1e-12
TOP_LOCATIONS = 5
TOP_ROLES = 10
MIN_POSTINGS_PER_ROLE = 10


def _in_millions(vnd_column: str) -> Column:
    return col(vnd_column) / MILLION


def salary_histogram(postings: DataFrame) -> DataFrame:
    """Return an equal-width salary histogram, in millions of VND, with a density estimate at each bin's midpoint."""
    # Bin in whole VND so that salaries on a bin edge are not affected by rounding errors.
    counts = value_counts(
        postings.unpivot([], "salary_avg", "measure", "vnd"), ["measure"], col("vnd")
    )
    scaled_density = col("density") * MILLION
    return histogram_with_density(
        counts, ["measure"], HISTOGRAM_BINS, padding=MILLION / 2
    ).select(
        "bin",
        _in_millions("bin_from").alias("bin_from"),
        _in_millions("bin_to").alias("bin_to"),
        col("row_count").alias("postings"),
        when(scaled_density < NEGLIGIBLE_DENSITY, 0.0)
        .otherwise(scaled_density)
        .alias("density"),
    )


def salary_boxplots(postings: DataFrame) -> DataFrame:
    """Return box plot statistics, in millions of VND, by level and for the top locations by salaried posting count."""
    categories = {
        "level": CHARTED_LEVELS,
        "location": tuple(
            get_most_frequent_values(salaried(postings), "location", TOP_LOCATIONS)
        ),
    }
    position = coalesce(
        *(
            when(col("field") == field, position_in(categories[field], col("category")))
            for field in categories
        )
    )
    long_df = postings.unpivot("salary_avg", list(categories), "field", "category")
    counts = value_counts(long_df, ["field", "category"], col("salary_avg")).withColumn(
        "position", position
    )
    keys = ["field", "category", "position"]
    stat_columns = (
        _in_millions(name).alias(name)
        for name in ("whisker_low", *QUARTILES, "whisker_high")
    )
    return box_plot_stats(counts.filter(col("position") > 0), keys).select(
        *keys, col("n").alias("postings"), *stat_columns, "outliers"
    )


def find_salary_outliers(postings: DataFrame) -> DataFrame:
    """Return salary outliers within each level, with the outlier bounds and the side (low or high)."""
    salaries = salaried(postings).select("job_id", "level", "salary_avg")
    salary = col("salary_avg")
    bounds = with_outlier_bounds(
        quantiles(value_counts(salaries, ["level"], salary), ["level"], QUARTILES)
    )
    side = when(salary < col("lower_fence"), "low").when(
        salary > col("upper_fence"), "high"
    )
    joined = join_group_stats(
        salaries, bounds, ["level"], group_size="n", spread_by=["job_id"]
    )
    return joined.select(
        *salaries.columns, "lower_fence", "upper_fence", side.alias("side")
    ).dropna(subset="side")


def salary_median_by_role(postings: DataFrame) -> DataFrame:
    """Return the median salary, in millions of VND, of the role families with the most salaried postings."""
    keys = ["job_title_group"]
    medians = quantiles(
        value_counts(postings.dropna(subset=keys), keys, col("salary_avg")),
        keys,
        MEDIAN,
    )
    top_roles = top_ranked(
        medians.filter(col("n") >= MIN_POSTINGS_PER_ROLE),
        "n",
        "job_title_group",
        TOP_ROLES,
    )
    return top_roles.select(
        *keys,
        "position",
        col("n").alias("postings"),
        _in_millions("median").alias("median_salary_million"),
    )


def salary_experience_fit(postings: DataFrame) -> DataFrame:
    """Return one row with the linear fit of salary (millions of VND) on years of experience and Spearman's rho."""
    points = postings.select(
        col("experience_years").alias("years"), _in_millions("salary_avg").alias("pay")
    ).dropna()
    spearman = (
        spearman_matrix(points, points.columns)
        .filter(col("feature_a") < col("feature_b"))
        .select("r")
    )
    fit = points.agg(
        count("*").alias("postings"), *linear_fit_aggregates(col("years"), col("pay"))
    )
    return fit.withColumn("spearman", spearman.scalar())
