"""Queries for deduplication, the cleaned table and the outputs derived directly from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobloom.jobs import archive as archive_job
from jobloom.jobs import clean as clean_job
from jobloom.plans import cleaning, duplicates
from jobloom.queries.inputs import (
    read_archive,
    cleaned,
    raw_records,
    read_raw_with_origin,
    create_scratch_output,
)
from jobloom.scratch import new_scratch_path
from jobloom.sources.csv_tables import describe_export
from jobloom.sources.rules import RuleBook
from jobloom.sources.versioned import VersionedTable


def _read_with_matching_columns(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.with_matching_columns(
        read_raw_with_origin(spark, folder), RuleBook.from_folder(spark, folder)
    )


def _find_duplicate_pairs(
    spark: SparkSession, folder: str, *, exact: bool
) -> DataFrame:
    pairs = duplicates.find_near_duplicate_pairs(
        duplicates.winners(_read_with_matching_columns(spark, folder)), exact=exact
    )
    return pairs.selectExpr(
        "earlier_id AS earlier_row_id", "later_id AS later_row_id", "similarity"
    )


def dedup_best_row(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by board, title, company and city, returning each group's most complete record and row count."""
    return duplicates.select_best_records(_read_with_matching_columns(spark, folder))


def near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find all posting pairs with the same board, company and city, similar titles and compatible dates and salaries."""
    return _find_duplicate_pairs(spark, folder, exact=True)


def approx_near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate pairs using fewer signatures for long titles. May miss a few, but has no false positives."""
    return _find_duplicate_pairs(spark, folder, exact=False)


def near_duplicate_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each posting is kept, and link dropped postings to the earlier near-duplicate that is retained."""
    best_records = duplicates.winners(_read_with_matching_columns(spark, folder))
    return duplicates.with_duplicate_status(best_records).select(
        "row_id", "kept", "duplicate_of"
    )


def clean_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job, including its salary subset and quality reports, and return the cleaned table."""
    rules = RuleBook.from_folder(spark, folder)
    return clean_job.run(
        raw_records(spark, folder), rules, create_scratch_output(spark, "clean")
    ).table


def publish_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job, then read back and summarise its six CSV exports."""
    output = create_scratch_output(spark, "exports")
    clean_job.run(
        raw_records(spark, folder), RuleBook.from_folder(spark, folder), output
    )
    paths = clean_job.CsvPaths().within(output)
    paths["clean_postings"] = paths.pop(clean_job.CLEANED_TABLE)
    summaries = (
        describe_export(spark, path).select(lit(name).alias("dataset"), "*")
        for name, path in paths.items()
    )
    return reduce(DataFrame.union, summaries)


def posting_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw record to its cleaned posting, with the drop reason if it was dropped."""
    return duplicates.build_lineage(_read_with_matching_columns(spark, folder))


def salary_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cleaned postings that have a usable salary."""
    salaried_postings = cleaning.clean(
        read_raw_with_origin(spark, folder),
        RuleBook.from_folder(spark, folder),
        salaried_only=True,
    )
    return clean_job.write_salary_subset(
        salaried_postings, create_scratch_output(spark, "salaries")
    )


def cross_board_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find jobs posted on multiple boards, which would be double-counted in market totals."""
    deduplicated = cleaning.deduplicate_records(
        read_raw_with_origin(spark, folder), RuleBook.from_folder(spark, folder)
    )
    return duplicates.find_cross_board_duplicates(deduplicated)


def merge_into_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the cleaned postings into a copy of the archive and return each row's merge outcome."""
    archive_table = VersionedTable(spark, new_scratch_path(spark, "archive"))
    merged = archive_job.run(
        cleaned(spark, folder), archive_table, initial=read_archive(spark, folder)
    ).table
    descriptive_columns = (
        "source",
        "job_title",
        "job_title_group",
        "company_name",
        "location",
        "company_type",
        "level",
    )
    return merged.select(
        "job_id", "outcome", *descriptive_columns, "salary_avg", "posted_date"
    )


def pay_by_role_and_level(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw records and return the job count and median salary per role family and level."""
    postings = cleaning.clean_with_keys(
        read_raw_with_origin(spark, folder), RuleBook.from_folder(spark, folder)
    )
    return cleaning.pay_by_role_and_level(postings)
