"""Build the feature table, either standalone or as the last stage of a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import avg, count

from jobloom.functions.columns import named
from jobloom.jobs import clean
from jobloom.jobs.result import JobResult
from jobloom.plans import crawls
from jobloom.plans.skills import with_skill_features
from jobloom.sources.landing import LandingFiles
from jobloom.sources.rules import RuleBook
from jobloom.sources.tables import OutputFolder

FEATURES_TABLE = "features"


def run(
    postings: DataFrame, rules: RuleBook, output: OutputFolder, last: Sequence[str] = ()
) -> JobResult:
    """Add skill features to cleaned postings and write ``features``, moving the columns in ``last`` to the end."""
    observation = Observation()
    metric_exprs = count("*").alias("feature_rows"), avg("skills_count").alias(
        "mean_skills"
    )
    enriched = with_skill_features(postings, rules.vocabulary).observe(
        observation, *metric_exprs
    )
    features = output.write(
        FEATURES_TABLE,
        enriched.select(*map(named, enriched.drop(*last).columns), *last),
    )
    output.export_csv(features, output.table_path(f"{FEATURES_TABLE}.csv"))
    return JobResult(features, observation.get)


def rebuild(
    files: LandingFiles | DataFrame,
    rules: RuleBook,
    output: OutputFolder,
    csv_paths: clean.CsvPaths = clean.CsvPaths(),
) -> JobResult:
    """Load, clean and add features in one run.

    Each stage reads the previous stage's output, so ``run`` can resume from the cleaned table after an interruption.
    """
    clean_result = clean.run_on_files(files, rules, output, csv_paths)
    feature_result = run(clean_result.table, rules, output)
    return JobResult(
        feature_result.table, {**clean_result.figures, **feature_result.figures}
    )


def run_from_pages(
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    rules: RuleBook,
    output: OutputFolder,
    csv_paths: clean.CsvPaths = clean.CsvPaths(),
) -> JobResult:
    """Parse each board's stored pages into ``<board>_raw``, then clean their union and add features.

    Each posting retains the crawl_id and url of its representative record.
    """
    pages = (listing_pages, detail_pages)
    boards = crawls.BOARD_COLUMNS
    raw_tables = output.write_all(
        {f"{board}_raw": partial(crawls.raw_records, board, *pages) for board in boards}
    )
    clean_result = clean.run(
        reduce(DataFrame.union, raw_tables.values()), rules, output, csv_paths
    )
    feature_result = run(clean_result.table, rules, output, last=("crawl_id", "url"))
    return JobResult(
        feature_result.table, {**clean_result.figures, **feature_result.figures}
    )
