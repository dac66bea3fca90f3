"""Jobs for curating reference data and labels: employers, skills and role families."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from jobloom.jobs.result import JobResult
from jobloom.plans import employers, role_review, skills
from jobloom.sources.rules import RuleBook
from jobloom.sources.tables import OutputFolder


def link_employers(
    records: DataFrame, postings: DataFrame, output: OutputFolder
) -> JobResult:
    """Write ``employer_directory`` from cleaned postings, and ``employer_links`` mapping raw records to its entries."""
    directory = output.write(
        "employer_directory", employers.build_employer_directory(postings)
    )
    links = output.write("employer_links", employers.link(records, directory))
    metrics = links.agg(
        count("*").alias("records"), count("employer_key").alias("linked_records")
    )
    return JobResult(links, metrics.first().asDict())


def review_roles(postings: DataFrame, output: OutputFolder) -> JobResult:
    """Write ``role_suggestions`` for all cleaned postings and ``roles_to_review`` for those flagged for review.

    The review table includes each posting's title and tech stack.
    """
    suggestions = output.write(
        "role_suggestions", role_review.suggest_role_labels(postings)
    )
    flagged = suggestions.filter("needs_review").select(
        "job_id", "job_title_group", "suggested_group"
    )
    posting_details = postings.select("job_id", "job_title", "tech_stack")
    review_table = output.write(
        "roles_to_review", flagged.join(posting_details, "job_id")
    )
    return JobResult(suggestions, {"postings_to_review": review_table.count()})


def audit_skills(
    postings: DataFrame, rules: RuleBook, output: OutputFolder
) -> JobResult:
    """Write ``skill_terms``, ``skill_aliases`` and ``skill_coverage``, which reports posting coverage per skill."""
    tables = output.write_all(
        {
            "skill_terms": lambda: rules.table("skill_terms"),
            "skill_aliases": lambda: rules.table("skill_aliases"),
            "skill_coverage": lambda: skills.compute_skill_coverage(postings, rules),
        }
    )
    metric_exprs = count("*").alias("skills"), count_if(col("postings") == 0).alias(
        "unused_skills"
    )
    return JobResult(
        tables["skill_coverage"],
        tables["skill_coverage"].agg(*metric_exprs).first().asDict(),
    )


def mine_tags(postings: DataFrame, rules: RuleBook, output: OutputFolder) -> JobResult:
    """Write ``tag_mentions``, counting how often each tech stack tag is listed and how often it is only mentioned."""
    tag_counts = output.write("tag_mentions", skills.tag_mentions(postings, rules))
    metrics = tag_counts.agg(
        count("*").alias("tags"), count_if(~col("is_known")).alias("unknown_tags")
    )
    return JobResult(tag_counts, metrics.first().asDict())
