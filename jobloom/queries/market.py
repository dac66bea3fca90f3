"""Queries over the archive that produce the data for the market analysis charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs import reports
from jobloom.plans import estimates, market, pay
from jobloom.queries.inputs import (
    read_archive,
    read_archive_with_features,
    raw_records,
    create_scratch_output,
)
from jobloom.sources.rules import RuleBook


def market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all fifteen report tables and return the size of each report and input table."""
    rules = RuleBook.from_folder(spark, folder)
    return reports.write_market_report(
        read_archive(spark, folder, spread=True),
        rules,
        create_scratch_output(spark, "market"),
    ).table


def market_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw records and write a report comparing their demand and salaries with the archive."""
    raw_and_archive = raw_records(spark, folder), read_archive(
        spark, folder, spread=True
    )
    return reports.write_change_report(
        *raw_and_archive,
        RuleBook.from_folder(spark, folder),
        create_scratch_output(spark, "change"),
    ).table


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count postings by source, location, level, role family and company type."""
    return market.category_counts(read_archive(spark, folder))


def remote_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of work modes in the top three cities."""
    return market.remote_by_city(read_archive(spark, folder))


def city_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the top three cities and remote work by posting count, salary, seniority, outsourcing and skills."""
    return market.city_profile(read_archive_with_features(spark, folder))


def role_level_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate role families and levels, grouping rare families into one category."""
    return market.role_level_crosstab(read_archive(spark, folder))


def level_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise posting count, location, experience, skill count and salary per level."""
    return market.level_profile(read_archive_with_features(spark, folder))


def level_skill_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of postings per level that require each skill family and the share that require English."""
    return market.level_skill_matrix(
        read_archive_with_features(spark, folder, market.of_listed_levels)
    )


def role_framework_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flows from the top role families to the top frameworks."""
    return market.role_framework_flows(
        read_archive_with_features(spark, folder, market.with_a_role)
    )


def experience_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate density curves of required experience by level in the two main cities."""
    return market.experience_density(read_archive(spark, folder))


def breadth_fit_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Regress skill count on experience for the top six role families."""
    return market.breadth_fit_by_role(
        read_archive_with_features(spark, folder, market.with_a_role_and_years)
    )


def feature_spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Spearman correlations between experience, skill count, English requirement and skill families."""
    return market.feature_spearman(read_archive_with_features(spark, folder))


def feature_dendrogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a dendrogram of skill families and other features by correlation similarity, for the clustered heat map."""
    return market.feature_dendrogram(read_archive_with_features(spark, folder))


def numeric_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Pearson correlations across all numeric features and salary."""
    return market.numeric_pearson(read_archive_with_features(spark, folder))


def sample_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of 400 postings for plotting."""
    return market.sample_for_plotting(read_archive(spark, folder))


def salary_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 30-bin salary histogram with a smoothed density curve."""
    return pay.salary_histogram(read_archive(spark, folder))


def salary_boxplots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute salary box plot statistics by level and for the top five locations."""
    return pay.salary_boxplots(read_archive(spark, folder))


def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find postings whose salary is an outlier for their level."""
    return pay.find_salary_outliers(read_archive(spark, folder))


def salary_median_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median salary for the ten role families with the most postings that state a salary."""
    return pay.salary_median_by_role(read_archive(spark, folder))


def salary_experience_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of salary on experience and compute their rank correlation."""
    return pay.salary_experience_fit(read_archive(spark, folder))


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate salary quartiles per role family and level."""
    return estimates.estimate_salary_quartiles(read_archive(spark, folder))
