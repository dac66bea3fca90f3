"""Queries over the listing pages and job detail pages stored by the crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs import crawl, features
from jobloom.plans import crawls, job_pages, listings
from jobloom.queries.inputs import create_scratch_output
from jobloom.schemas import ARCHIVE_COLUMNS
from jobloom.sources.rules import RuleBook
from jobloom.sources.tables import read_table


def _read_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages", spread=True)


def _read_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detail_pages", spread=True)


def _run_crawl(spark: SparkSession, folder: str, board: str) -> DataFrame:
    output = create_scratch_output(spark, "crawl")
    return crawl.run(
        board,
        _read_listing_pages(spark, folder),
        _read_detail_pages(spark, folder),
        output,
    ).table


def crawl_board_a(spark: SparkSession, folder: str) -> DataFrame:
    """Write each boarda crawl's 13-column CSV output, and return the records."""
    return _run_crawl(spark, folder, "boarda")


def crawl_board_b(spark: SparkSession, folder: str) -> DataFrame:
    """Write each boardb crawl's 12-column CSV output, and return the records."""
    return _run_crawl(spark, folder, "boardb")


def pages_to_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on both boards' pages and return the cleaned postings with their URLs and skills."""
    pages = _read_listing_pages(spark, folder), _read_detail_pages(spark, folder)
    postings = features.run_from_pages(
        *pages,
        RuleBook.from_folder(spark, folder),
        create_scratch_output(spark, "pages"),
    ).table
    skill_columns = (
        "skills_extracted",
        "main_language",
        "main_framework",
        "requires_english",
        "skill_domain",
    )
    return postings.select(
        "job_id", "crawl_id", "url", *ARCHIVE_COLUMNS[1:], *skill_columns
    )


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listed jobs per crawl that were new, were fetched, produced a record or need a retry."""
    return crawls.coverage(
        _read_listing_pages(spark, folder), _read_detail_pages(spark, folder)
    )


def crawl_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URLs that a restarted crawl must fetch, with their attempt counts and times."""
    return crawls.retry_queue(
        _read_listing_pages(spark, folder), _read_detail_pages(spark, folder)
    )


def listing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each crawl's deduplicated job URLs in first-seen order, with query strings removed."""
    return listings.extract_numbered_links(_read_listing_pages(spark, folder))


def listing_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the relative ages on boardb's listing cards into ages in days and posting dates."""
    return listings.compute_link_ages(_read_listing_pages(spark, folder))


def detail_fields_a(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the text fields from each stored boarda job page."""
    return job_pages.extract_job_fields(_read_detail_pages(spark, folder), "boarda")


def detail_fields_b(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the text fields from each stored boardb job page."""
    return job_pages.extract_job_fields(_read_detail_pages(spark, folder), "boardb")


def page_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the salary range and currency from each job page."""
    return job_pages.terms(
        _read_detail_pages(spark, folder), "salary_min", "salary_max", "currency"
    )


def page_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the required years of experience from each job page."""
    return job_pages.terms(_read_detail_pages(spark, folder), "experience_years")
