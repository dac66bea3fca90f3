"""Input helpers shared by the query modules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobloom.functions.skills import Vocabulary
from jobloom.plans import cleaning, normalize
from jobloom.plans.skills import with_skill_features, with_skills
from jobloom.scratch import new_scratch_path
from jobloom.sources.rules import RuleBook
from jobloom.sources.tables import OutputFolder, read_table

Filter = Callable[[DataFrame], DataFrame]


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records as stored."""
    return read_table(spark, folder, "raw_postings", spread=True)


def read_raw_with_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records and add source and crawl_date."""
    return normalize.with_origin(raw_records(spark, folder))


def read_archive(
    spark: SparkSession, folder: str, *, spread: bool = False
) -> DataFrame:
    """Read the archive of cleaned postings."""
    return read_table(spark, folder, "posting_archive", spread=spread)


def vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Load the skill vocabulary."""
    return RuleBook.from_folder(spark, folder).vocabulary


def read_archive_with_skills(
    spark: SparkSession, folder: str, pre_filter: Filter = _no_filter
) -> DataFrame:
    """Read the archive and add skills_extracted. Extraction blocks predicate pushdown, so ``pre_filter`` runs first."""
    return with_skills(
        pre_filter(read_archive(spark, folder, spread=True)), vocabulary(spark, folder)
    )


def read_archive_with_features(
    spark: SparkSession, folder: str, pre_filter: Filter = _no_filter
) -> DataFrame:
    """Read the archive, apply ``pre_filter`` and add all skill features."""
    return with_skill_features(
        pre_filter(read_archive(spark, folder, spread=True)), vocabulary(spark, folder)
    )


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the raw records."""
    return cleaning.clean(
        read_raw_with_origin(spark, folder), RuleBook.from_folder(spark, folder)
    )


def create_scratch_output(spark: SparkSession, job_name: str) -> OutputFolder:
    """Create a scratch output folder for a single job run."""
    return OutputFolder(spark, new_scratch_path(spark, job_name))
