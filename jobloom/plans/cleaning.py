"""Clean and deduplicate raw records into one row per posting.

Deduplication runs on a narrow projection of keys, dates and amounts. A Bloom filter on the best records' ids
then drops most other records at scan time. The long text columns of the remaining rows are shuffled once, by
row_id, to join with the best record for each posting, and only that record is classified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    lit,
    lpad,
    struct,
)

from jobloom.functions import origin
from jobloom.functions.columns import empty_to_null, flag, named
from jobloom.operators.bloom import possibly_among
from jobloom.operators.quantiles import MEDIAN, quantiles, value_counts
from jobloom.operators.ranking import with_content_key
from jobloom.plans import duplicates, normalize
from jobloom.schemas import CLEANED_COLUMNS, RAW_COLUMNS
from jobloom.scratch import checkpoint, stage_as_parquet
from jobloom.session import run_concurrently
from jobloom.sources.rules import RuleBook

_METADATA_COLUMNS = ("row_id", "file_name", "record_no")
_FREE_TEXT_COLUMNS = (
    "job_title",
    "company_name",
    "tech_stack",
    "company_industry",
    "job_description",
)
_PARSED_COLUMNS = (
    "job_id",
    "posted_date",
    "deadline",
    *normalize.LOCATION_COLUMNS,
    *normalize.SALARY_COLUMNS,
)
_CAREER_COLUMNS = (
    "remote_option",
    "experience_years",
    "experience_band",
    "level",
    "level_inferred",
)


def prepare_raw(records: DataFrame) -> DataFrame:
    """Conform crawled records to the input schema for cleaning.

    The schema is row_id, file_name, source, crawl_date and all raw columns as strings, with nulls for missing
    columns. Other columns are passed through in the ``extras`` struct, unless cleaning derives one of the same name.
    """
    input_columns = {name.lower() for name in records.columns}
    if "row_id" not in input_columns:
        records = _with_row_id(records)

    def cast_to_string(name: str) -> Column:
        return (
            (col(name) if name in input_columns else lit(None))
            .cast("string")
            .alias(name)
        )

    known_columns = {*_METADATA_COLUMNS, *RAW_COLUMNS, *CLEANED_COLUMNS}
    extras = [
        named(name) for name in records.columns if name.lower() not in known_columns
    ]
    conformed = records.select(
        "row_id",
        *map(cast_to_string, ("file_name", "source", "crawl_date", *RAW_COLUMNS)),
        *([struct(*extras).alias("extras")] if extras else []),
    )
    if "file_name" in input_columns:
        return normalize.with_origin(conformed)
    return conformed.withColumns(
        {
            "source": origin.parse_source_name(col("source")),
            "crawl_date": col("crawl_date").try_cast("timestamp_ntz"),
        }
    )


def _with_row_id(records: DataFrame) -> DataFrame:
    """Add a unique row_id that sorts by file name and record number, or a content-based one if either is missing."""
    if {"file_name", "record_no"} <= set(records.columns):
        padded_record_no = lpad(col("record_no").cast("string"), 19, "0")
        return records.withColumn(
            "row_id", concat("file_name", lit("\0"), padded_record_no)
        )
    return stage_as_parquet(with_content_key(records, "row_id"))


def parse(raw: DataFrame, rules: RuleBook) -> DataFrame:
    """Parse each prepared record into a narrow row with the columns needed for deduplication and quality reports.

    ``stated`` is a bitmask with one bit for each of the ``RAW_COLUMNS``, set if that column is non-empty.
    """
    presence_mask = sum(
        flag(col(name) != "") * (1 << bit) for bit, name in enumerate(RAW_COLUMNS)
    )
    dedup_columns = dict.fromkeys(
        ("row_id", "crawl_date", *duplicates.POSTING_KEY, "quality", *_PARSED_COLUMNS)
    )
    parsed = _with_career_columns(
        duplicates.with_matching_columns(
            raw.withColumn("stated", presence_mask), rules
        ),
        rules,
    )
    return parsed.select(
        *dedup_columns,
        *_CAREER_COLUMNS,
        *normalize.SALARY_AUDIT_COLUMNS,
        "job_title",
        "stated",
    )


def _with_career_columns(records: DataFrame, rules: RuleBook) -> DataFrame:
    """Add the work mode, experience and level columns (``_CAREER_COLUMNS``)."""
    return normalize.with_level(
        normalize.with_experience(normalize.with_work_mode(records)), rules
    )


def deduplicate_records(raw: DataFrame, rules: RuleBook) -> DataFrame:
    """Deduplicate prepared records and return their keys, job_id, locations, dates and salary."""
    best_records = duplicates.winners(
        duplicates.with_matching_columns(raw, rules), *_PARSED_COLUMNS
    )
    return best_records.join(
        duplicates.find_redundant_rows(best_records), "row_id", "left_anti"
    )


def clean_with_keys(
    raw: DataFrame,
    rules: RuleBook,
    *,
    parsed: DataFrame | None = None,
    salaried_only: bool = False,
) -> DataFrame:
    """Return the cleaned, deduplicated records, retaining title_key, company_key and intermediate columns."""
    if parsed is None:
        best_records = duplicates.winners(
            duplicates.with_matching_columns(raw, rules), *_PARSED_COLUMNS
        )
    else:
        best_records = duplicates.winners(parsed, *_PARSED_COLUMNS, *_CAREER_COLUMNS)
    selected = salaried(best_records) if salaried_only else best_records
    redundant, postings = run_concurrently(
        raw.sparkSession,
        lambda: duplicates.find_redundant_rows(best_records),
        lambda: _with_text_columns(selected, raw, rules),
    )
    return postings.join(redundant, "row_id", "left_anti")


def _with_text_columns(
    records: DataFrame, raw: DataFrame, rules: RuleBook
) -> DataFrame:
    """Join the raw text columns back onto ``records``, normalize them and add any missing classifications."""
    originals = {
        f"{name}_raw": col(name)
        for name in ("location", "remote_option", "company_type")
    }
    texts = possibly_among(raw, records, "row_id", records.count())
    texts = texts.withColumns({**originals, "experience_raw": col("experience_years")})
    postings = texts.drop(*(name for name in records.columns if name != "row_id")).join(
        records.hint("merge"), "row_id"
    )
    return (
        normalize.with_role(
            (
                postings
                if "level" in records.columns
                else _with_career_columns(postings, rules)
            ),
            rules,
        )
        .transform(normalize.with_company_type, rules)
        .transform(normalize.with_tidied, *_FREE_TEXT_COLUMNS, *originals)
        .withColumns(
            {"job_title_raw": col("job_title"), "location": col("primary_city")}
        )
    )


def clean(
    raw: DataFrame,
    rules: RuleBook,
    *,
    parsed: DataFrame | None = None,
    salaried_only: bool = False,
) -> DataFrame:
    """Clean prepared records and return the ``CLEANED_COLUMNS``, followed by any extra input columns.

    Pass ``parsed`` to reuse a materialized result of ``parse``. With ``salaried_only``, deduplication still
    considers all records, but only those with a salary are classified and returned.
    """
    extras = ["extras.*"] if "extras" in raw.columns else []
    return clean_with_keys(
        raw, rules, parsed=parsed, salaried_only=salaried_only
    ).select(*CLEANED_COLUMNS, *extras)


def salaried(postings: DataFrame) -> DataFrame:
    """Filter to postings with a usable salary."""
    return postings.filter(isnotnull("salary_avg"))


def pay_by_role_and_level(postings: DataFrame) -> DataFrame:
    """Return job, salaried job and company counts and exact median pay per role family and level. Needs company_key."""
    group_key = struct("job_title_group", "level").alias("cell")
    jobs = checkpoint(
        postings.select(
            group_key, "salary_avg", empty_to_null(col("company_key")).alias("company")
        )
    )
    counts = jobs.groupBy("cell").agg(
        count("*").alias("postings"),
        count("salary_avg").alias("salaried"),
        count_distinct("company").alias("companies"),
    )
    medians = quantiles(
        value_counts(jobs, ["cell"], col("salary_avg")), ["cell"], MEDIAN
    )
    return counts.join(medians, "cell", "left").selectExpr(
        "cell.*", "postings", "salaried", "companies", "median AS median_salary"
    )
