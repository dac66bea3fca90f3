"""Schemas of the tables shared between jobs."""

from __future__ import annotations

from collections.abc import Mapping

# String columns of a crawled record.
RAW_COLUMNS = (
    "job_title",
    "tech_stack",
    "experience_years",
    "location",
    "company_name",
    "company_type",
    "company_industry",
    "remote_option",
    "salary_min",
    "salary_max",
    "currency",
    "posted_date",
    "deadline",
    "job_description",
    "level",
)

CLEANED_COLUMNS = {
    "job_id": "string",
    "source": "string",
    "crawl_date": "timestamp_ntz",
    "job_title": "string",
    "job_title_group": "string",
    "company_name": "string",
    "location": "string",
    "primary_city": "string",
    "location_bucket": "string",
    "company_type": "string",
    "level": "string",
    "experience_years": "double",
    "experience_band": "string",
    "salary_min": "double",
    "salary_max": "double",
    "salary_avg": "double",
    "salary_currency": "string",
    "has_salary": "int",
    "location_list": "array<string>",
    "is_multi_location": "int",
    "remote_option": "string",
    "remote_option_raw": "string",
    "tech_stack": "string",
    "company_type_raw": "string",
    "company_type_inferred": "int",
    "company_industry": "string",
    "job_description": "string",
    "posted_date": "date",
    "deadline": "date",
    "salary_band": "string",
    "salary_is_estimated": "int",
    "salary_min_original": "double",
    "salary_max_original": "double",
    "currency_original": "string",
    "location_raw": "string",
    "experience_raw": "string",
    "level_inferred": "int",
    "primary_language_hint": "string",
    "job_title_raw": "string",
    "currency": "string",
}

# Subset of the cleaned columns retained in the long-term archive.
ARCHIVE_COLUMNS = (
    "job_id",
    "source",
    "crawl_date",
    "job_title",
    "job_title_group",
    "company_name",
    "location",
    "company_type",
    "level",
    "experience_years",
    "salary_min",
    "salary_max",
    "salary_avg",
    "remote_option",
    "tech_stack",
    "job_description",
    "posted_date",
    "deadline",
)

SKILL_FAMILIES = (
    "ai",
    "python",
    "java",
    "js_ts",
    "sql",
    "cloud",
    "data",
    "devops",
    "mobile",
    "testing",
    "backend",
    "frontend",
)
FAMILY_FLAGS = tuple(f"has_{family}" for family in SKILL_FAMILIES)

# Columns that the feature job adds to a cleaned posting.
FEATURE_COLUMNS = {
    "skills_extracted": "array<string>",
    "skills_count": "int",
    **dict.fromkeys(FAMILY_FLAGS, "int"),
    "main_language": "string",
    "main_framework": "string",
    "requires_english": "int",
    "skill_domain": "string",
}

# Fields of a record in a job board's JSON export.
JSON_RECORD_COLUMNS = {
    "job_id": "string",
    "source": "string",
    "job_title": "string",
    "company_name": "string",
    "location": "string",
    "company_type": "string",
    "level": "string",
    "experience_years": "bigint",
    "salary_min": "bigint",
    "salary_max": "bigint",
    "salary_avg": "bigint",
    "salary_currency": "string",
    "job_description": "string",
    "skills_extracted": "array<string>",
    "posted_date": "string",
    "job_url": "string",
}

# String columns of the emergency-call log.
CALL_COLUMNS = (
    "lat",
    "lng",
    "description",
    "zip",
    "title",
    "time_stamp",
    "twp",
    "addr",
    "e",
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


TABLE_SCHEMAS = {
    "raw_postings": to_ddl(
        {
            "row_id": "bigint",
            "file_name": "string",
            **dict.fromkeys(RAW_COLUMNS, "string"),
        }
    ),
    "crawl_files": "file_name string, landed_at timestamp_ntz, content string",
    "listing_pages": (
        "listing_id bigint, crawl_id bigint, board string, crawl_started timestamp_ntz, "
        "page_no int, fetched_at timestamp_ntz, html string"
    ),
    "detail_pages": "fetch_id bigint, crawl_id bigint, board string, url string, fetched_at timestamp_ntz, html string",
    "posting_archive": to_ddl(
        {name: CLEANED_COLUMNS[name] for name in ARCHIVE_COLUMNS}
    ),
    "emergency_calls": to_ddl(dict.fromkeys(CALL_COLUMNS, "string")),
    "place_aliases": "spelling string, city string",
    "level_rules": "priority bigint, keyword string, label string",
    "role_rules": "priority bigint, label string, any_of array<string>, none_of array<string>",
    "company_rules": "priority bigint, label string, searched array<string>, any_of array<string>, min_hits int",
    "skill_terms": "skill string, families array<string>, language_rank int, framework_rank int",
    "skill_aliases": "spelling string, skill string",
}
