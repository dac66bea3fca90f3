"""Queries for skill demand in the archived postings and for text features used by models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.functions.text import slug
from jobloom.jobs import curate, features
from jobloom.operators.terms import tf_idf
from jobloom.plans import demand, skills
from jobloom.plans.cleaning import salaried
from jobloom.queries.inputs import (
    read_archive,
    read_archive_with_skills,
    create_scratch_output,
    vocabulary,
)
from jobloom.schemas import FEATURE_COLUMNS
from jobloom.sources.rules import RuleBook


def skill_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature job and return each posting's skills, family flags, main tools, English requirement and domain."""
    rules = RuleBook.from_folder(spark, folder)
    job_result = features.run(
        read_archive(spark, folder, spread=True),
        rules,
        create_scratch_output(spark, "features"),
    )
    return job_result.table.select("job_id", *FEATURE_COLUMNS)


def skill_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vocabulary skills matched in each posting, in free text or as list items."""
    return skills.skill_matches(
        read_archive(spark, folder, spread=True), vocabulary(spark, folder)
    )


def unknown_skill_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-vocabulary tech stack tags as candidates for new skills or aliases."""
    return skills.find_unknown_tokens(
        read_archive(spark, folder, spread=True), vocabulary(spark, folder)
    )


def tag_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count postings that mention each tech stack tag in their title or description, including those lacking the tag."""
    return skills.tag_mentions(
        read_archive(spark, folder, spread=True), RuleBook.from_folder(spark, folder)
    )


def starter_skill_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the bundled skill dictionary and return each entry's coverage of the archive."""
    output = create_scratch_output(spark, "starter-skills")
    return curate.audit_skills(
        read_archive(spark, folder, spread=True), RuleBook.starter(spark), output
    ).table


def dummy_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build binary features for each skill, remote work and the two main cities."""
    rules = RuleBook.from_folder(spark, folder)
    return skills.build_dummy_features(
        read_archive(spark, folder, spread=True), rules.constant_vocabulary
    )


def description_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the TF-IDF weight of each word in each job description."""
    return tf_idf(
        read_archive(spark, folder, spread=True), "job_id", slug(col("job_description"))
    )


def top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top fifteen skills by demand."""
    return demand.top_skills(read_archive_with_skills(spark, folder))


def skill_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurring skill pairs and their lift."""
    return demand.skill_pairs(read_archive_with_skills(spark, folder))


def skill_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of skills, with no limit on set size."""
    return demand.frequent_skill_sets(read_archive_with_skills(spark, folder))


def skill_hotness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top skills' frequency, mean required experience and growth from February to March 2026."""
    return demand.skill_hotness(read_archive_with_skills(spark, folder))


def skill_monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each skill's monthly posting count, market share and month-over-month change."""
    return demand.monthly_demand(read_archive_with_skills(spark, folder, demand.dated))


def skill_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each skill's market share for the next month by extrapolating its trend."""
    return demand.demand_forecast(read_archive_with_skills(spark, folder, demand.dated))


def skill_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Compare salaries by skill, overall and relative to postings of the same level."""
    salaried_postings = salaried(read_archive(spark, folder, spread=True))
    return demand.skill_pay(
        skills.with_skills(salaried_postings, vocabulary(spark, folder))
    )
