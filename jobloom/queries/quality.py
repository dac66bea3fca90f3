"""Data quality queries for the raw feed and the cleaned output, using exact metrics or low-cost approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators import profiles
from jobloom.plans import cleaning, estimates, normalize, quality
from jobloom.queries.inputs import (
    read_archive,
    cleaned,
    raw_records,
    read_raw_with_origin,
    create_scratch_output,
)
from jobloom.schemas import RAW_COLUMNS
from jobloom.scratch import stage_as_parquet
from jobloom.sources.rules import RuleBook


def _load_parsed_and_cleaned(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    raw = read_raw_with_origin(spark, folder)
    rules = RuleBook.from_folder(spark, folder)
    parsed = stage_as_parquet(cleaning.parse(raw, rules))
    return parsed, cleaning.clean(raw, rules, parsed=parsed)


def _load_raw_and_deduplicated(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load raw and deduplicated records. Avoids rereading text columns for reports that need only source and salary."""
    raw = read_raw_with_origin(spark, folder)
    return raw, cleaning.deduplicate_records(raw, RuleBook.from_folder(spark, folder))


def _publish_report(name: str, report: DataFrame) -> DataFrame:
    return create_scratch_output(report.sparkSession, "quality").write(name, report)


def qa_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaning job's eleven summary metrics."""
    return _publish_report(
        "qa_summary",
        quality.summarise_cleaning(*_load_parsed_and_cleaned(spark, folder)),
    )


def qa_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Write each column's missing value rate before and after cleaning."""
    return _publish_report(
        "qa_missingness",
        quality.compare_missingness(*_load_parsed_and_cleaned(spark, folder)),
    )


def qa_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Write value counts for location, work mode, level and role before and after cleaning."""
    return _publish_report(
        "qa_categories",
        quality.compare_category_counts(*_load_parsed_and_cleaned(spark, folder)),
    )


def qa_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Write examples of cleaned postings with an unexpected location, a missing level or a missing role family."""
    return _publish_report(
        "qa_anomalies", quality.find_anomalies(cleaned(spark, folder))
    )


def qa_salary_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw salaries per source with swapped bounds, a missing bound, no currency or implausible values."""
    return quality.count_salary_repairs(
        normalize.with_salary(read_raw_with_origin(spark, folder))
    )


def role_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records that each role rule matches and classifies, to identify unused and shadowed rules."""
    return quality.role_rule_coverage(
        raw_records(spark, folder), RuleBook.from_folder(spark, folder)
    )


def label_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare location and work mode label variants before and after normalisation."""
    return quality.compare_label_variants(
        raw_records(spark, folder), RuleBook.from_folder(spark, folder)
    )


def source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each source's records before and after cleaning, with a grand total."""
    return quality.source_summary(*_load_raw_and_deduplicated(spark, folder))


def feasibility_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the crawl has the rows and fields required for analysis."""
    return quality.check_feasibility(*_load_raw_and_deduplicated(spark, folder))


def salary_histogram_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the salary distribution before and after conversion, validation and deduplication."""
    return quality.compare_salary_histograms(*_load_raw_and_deduplicated(spark, folder))


def describe_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the non-null, distinct and most frequent values of each raw column."""
    return profiles.describe_text(raw_records(spark, folder).select(*RAW_COLUMNS))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report the archive's size, missing values and exact statistics for its numeric columns."""
    return profiles.summarize(read_archive(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of companies, titles and descriptions per source."""
    return estimates.estimate_distinct_counts(read_raw_with_origin(spark, folder))


def approx_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent titles in the raw feed without counting the long tail."""
    return estimates.estimate_frequent_titles(raw_records(spark, folder))
