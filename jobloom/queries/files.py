"""Queries that ingest a landing folder stored as the crawl_files table, with one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs import features, load
from jobloom.queries.inputs import create_scratch_output
from jobloom.schemas import CLEANED_COLUMNS, FEATURE_COLUMNS, RAW_COLUMNS
from jobloom.sources import csv_records
from jobloom.sources.rules import RuleBook
from jobloom.sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_files", spread=True)


def load_crawl_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge CSV files with differing schemas into one raw table tagged with source and crawl time."""
    load_result = load.load_csv(
        _files(spark, folder), create_scratch_output(spark, "load")
    )
    return load_result.table.select(*load.ORIGIN_COLUMNS, *RAW_COLUMNS)


def crawl_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each CSV file's malformed records and missing or unknown columns, to detect schema drift."""
    return csv_records.audit_files(
        csv_records.split_records(_files(spark, folder), headers=True), RAW_COLUMNS
    )


def load_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load the JSON exports, with their nested skill lists, into one typed table."""
    return load.load_json(
        _files(spark, folder), create_scratch_output(spark, "load")
    ).table


def merge_raw_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the CSV files and JSON exports into one raw table so that both feed the cleaning job."""
    return load.merge_sources(
        _files(spark, folder), create_scratch_output(spark, "merge")
    ).table


def files_to_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full rebuild from the CSV files and return the cleaned postings with their skill features."""
    rules = RuleBook.from_folder(spark, folder)
    rebuild_result = features.rebuild(
        _files(spark, folder), rules, create_scratch_output(spark, "rebuild")
    )
    return rebuild_result.table.select(*CLEANED_COLUMNS, *FEATURE_COLUMNS)


def run_with_starter_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ``files_to_features`` pipeline with the bundled starter rules, so no rule tables are required."""
    rebuild_result = features.rebuild(
        _files(spark, folder),
        RuleBook.starter(spark),
        create_scratch_output(spark, "starter"),
    )
    return rebuild_result.table.select(*CLEANED_COLUMNS, *FEATURE_COLUMNS)
