"""Load the files in a landing folder into tables and quarantine malformed input.

The input is either files in storage or a DataFrame with file_name and content columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_compact,
    arrays_overlap,
    col,
    count,
    count_if,
    substring_index,
    when,
)

from jobloom.functions.columns import string_array_literal
from jobloom.jobs.result import JobResult
from jobloom.plans import normalize
from jobloom.schemas import RAW_COLUMNS
from jobloom.scratch import stage_as_parquet
from jobloom.session import run_concurrently
from jobloom.sources import csv_records, json_records
from jobloom.sources.landing import LandingFiles
from jobloom.sources.tables import OutputFolder

RAW_RECORDS = "raw_records"
MERGED_RECORDS = "merged_records"
QUARANTINED_RECORDS = "quarantined_records"
QUARANTINED_FILES = "quarantined_files"
ORIGIN_COLUMNS = ("file_name", "record_no", "source", "crawl_date")
OTHER_FIELDS = "other_fields"
TOO_MANY_FIELDS = "too many fields"


def _get_first_and_malformed_records(files: DataFrame) -> DataFrame:
    """Return each file's first record, plus records that cannot be mapped to columns, tagged with a ``reason``."""
    has_no_known_columns = ~arrays_overlap(
        array_compact("header"), string_array_literal(RAW_COLUMNS)
    )
    reason = when(csv_records.has_extra_fields(), TOO_MANY_FIELDS).when(
        has_no_known_columns, "no known column"
    )
    return csv_records.select_first_and_malformed_records(
        files, has_no_known_columns
    ).withColumn("reason", reason)


def _load_raw_records(
    files: DataFrame, extra_columns: Mapping[str, str], *trailing_columns: Column
) -> DataFrame:
    column_mapping = {**{name: name for name in RAW_COLUMNS}, **extra_columns}
    loadable_records = normalize.with_origin(csv_records.split_records(files)).filter(
        ~csv_records.has_extra_fields()
    )
    return csv_records.with_named_fields(
        loadable_records, column_mapping, *ORIGIN_COLUMNS, last=trailing_columns
    )


def load_csv(files: LandingFiles | DataFrame, output: OutputFolder) -> JobResult:
    """Load the CSV files in ``files`` into ``raw_records``, with all fields as strings and unknown columns last.

    Records that cannot be mapped to columns go to ``quarantined_records`` with a ``reason``. A record with more
    fields than its header is only quarantined. One whose header has no known column, as in a headerless file,
    also produces an empty raw record.

    The first pass keeps only malformed records and each file's first record, which are used to infer the schema.
    The second pass writes the data.
    """
    chunks = csv_records.read_files(files)
    load_metrics = Observation()
    quarantine_metrics = Observation()
    first_and_malformed = stage_as_parquet(
        _get_first_and_malformed_records(chunks).observe(
            quarantine_metrics, count("reason").alias(QUARANTINED_RECORDS)
        )
    )

    def build_raw_records() -> DataFrame:
        valid_headers = first_and_malformed.filter("record_no = 1").filter(
            arrays_overlap("header", string_array_literal(RAW_COLUMNS))
        )
        extra_columns, has_overflow = csv_records.infer_extra_columns(
            valid_headers, RAW_COLUMNS, (*ORIGIN_COLUMNS, "row_id", OTHER_FIELDS)
        )
        overflow_json = csv_records.extra_fields_as_json(
            [*RAW_COLUMNS, *extra_columns]
        ).alias(OTHER_FIELDS)
        return _load_raw_records(
            chunks, extra_columns, *[overflow_json] * has_overflow
        ).observe(load_metrics, count("*").alias("loaded_records"))

    tables = output.write_all(
        {
            RAW_RECORDS: build_raw_records,
            QUARANTINED_RECORDS: lambda: first_and_malformed.dropna(subset="reason"),
        }
    )
    return JobResult(tables[RAW_RECORDS], load_metrics.get | quarantine_metrics.get)


def audit_csv(files: LandingFiles | DataFrame, output: OutputFolder) -> JobResult:
    """Write ``file_audit``: each CSV file's total and malformed record counts, and its missing and unknown columns."""
    records = csv_records.read_records(files, headers=True)
    audit = output.write("file_audit", csv_records.audit_files(records, RAW_COLUMNS))
    metrics = audit.agg(
        count("*").alias("files"),
        count_if(col("records") == 0).alias("files_without_records"),
    )
    return JobResult(audit, metrics.first().asDict())


def load_json(files: LandingFiles | DataFrame, output: OutputFolder) -> JobResult:
    """Load the JSON exports in ``files`` into ``json_records``. Invalid files go to ``quarantined_files``."""
    exports = json_records.JsonExports(files)
    is_valid = col("valid")
    metrics = exports.verdicts.agg(
        count_if(is_valid).alias("loaded_files"),
        count_if(~is_valid).alias(QUARANTINED_FILES),
    )
    tables = output.write_all(
        {"json_records": exports.records, QUARANTINED_FILES: exports.unreadable_files}
    )
    return JobResult(tables["json_records"], metrics.first().asDict())


def merge_sources(
    files: LandingFiles | DataFrame, output: OutputFolder, csv_path: str | None = None
) -> JobResult:
    """Union the records of CSV files and JSON exports into ``merged_records``, ready for cleaning.

    The table has the origin columns, ``file_format``, the raw columns as strings and job_url, and is exported to
    ``csv_path``. ``records_per_crawl`` holds its row counts by source and crawl time. Malformed input is
    quarantined as in the load jobs.
    """
    exports = json_records.JsonExports(files)
    chunks = csv_records.read_files(files, required=exports.verdicts.isEmpty())

    def build_merged_records() -> DataFrame:
        raw_json_records = normalize.with_origin(
            json_records.as_raw_records(exports.records())
        )
        combined = _load_raw_records(chunks, {}).unionByName(
            raw_json_records, allowMissingColumns=True
        )
        file_format = substring_index("file_name", ".", -1).alias("file_format")
        return combined.select(
            "file_name",
            "record_no",
            file_format,
            "source",
            "crawl_date",
            *RAW_COLUMNS,
            "job_url",
        )

    tables = output.write_all(
        {
            MERGED_RECORDS: build_merged_records,
            QUARANTINED_RECORDS: lambda: _get_first_and_malformed_records(
                chunks
            ).dropna(subset="reason"),
            QUARANTINED_FILES: exports.unreadable_files,
        }
    )
    counts_per_crawl = (
        tables[MERGED_RECORDS]
        .groupBy("source", "crawl_date")
        .agg(count("*").alias("records"))
    )
    *row_counts, _, _ = run_concurrently(
        output.spark,
        *(table.count for table in tables.values()),
        lambda: output.write("records_per_crawl", counts_per_crawl),
        lambda: output.export_csv(
            tables[MERGED_RECORDS], csv_path or output.table_path("jobs_merged_raw.csv")
        ),
    )
    return JobResult(tables[MERGED_RECORDS], dict(zip(tables, row_counts)))
