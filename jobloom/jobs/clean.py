"""Clean raw records and write the cleaned table, its salary subset and the data quality reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobloom.jobs import load
from jobloom.jobs.result import JobResult
from jobloom.plans import cleaning, quality
from jobloom.scratch import stage_as_parquet
from jobloom.session import run_concurrently
from jobloom.sources.landing import LandingFiles
from jobloom.sources.rules import RuleBook
from jobloom.sources.tables import OutputFolder, read_parquet

CLEANED_TABLE = "cleaned"


@dataclass(frozen=True)
class CsvPaths:
    """CSV export paths, defaulting to the output folder. The other QA reports are written next to the summary."""

    cleaned: str | None = None
    salary_subset: str | None = None
    qa_summary: str | None = None

    def within(self, output: OutputFolder) -> dict[str, str]:
        """Return the export paths keyed by table name."""
        summary_path = self.qa_summary or output.table_path("jobs_cleaned_qa.csv")
        stem = summary_path.removesuffix(".csv")
        return {
            CLEANED_TABLE: self.cleaned or output.table_path("jobs_cleaned.csv"),
            "salary_subset": self.salary_subset
            or output.table_path("jobs_salary_subset.csv"),
            "qa_summary": summary_path,
            **{
                f"qa_{report}": f"{stem}_{report}.csv"
                for report in ("missingness", "categories", "anomalies")
            },
        }


def run(
    records: DataFrame,
    rules: RuleBook,
    output: OutputFolder,
    csv_paths: CsvPaths = CsvPaths(),
) -> JobResult:
    """Clean a table of raw records, which may have missing or extra columns.

    The input is scanned twice: once to stage a narrow table for deduplication and raw data quality metrics,
    and once for the text columns of the retained records. All later steps read the written cleaned table.
    """
    raw = cleaning.prepare_raw(records)
    export_paths = csv_paths.within(output)
    parsed = stage_as_parquet(cleaning.parse(raw, rules))
    cleaned, repair_counts = output.write_all(
        {
            CLEANED_TABLE: lambda: cleaning.clean(raw, rules, parsed=parsed),
            "qa_salary_repairs": lambda: quality.count_salary_repairs(parsed),
        }
    ).values()

    def write_report(name: str, build_report: Callable[[], DataFrame]) -> DataFrame:
        report = output.write(name, build_report())
        output.export_report(report, export_paths[name])
        return report

    summary, *_ = run_concurrently(
        output.spark,
        partial(
            write_report,
            "qa_summary",
            lambda: quality.summarise_cleaning(parsed, cleaned),
        ),
        partial(
            write_report,
            "qa_missingness",
            lambda: quality.compare_missingness(parsed, cleaned),
        ),
        partial(
            write_report,
            "qa_categories",
            lambda: quality.compare_category_counts(parsed, cleaned),
        ),
        partial(write_report, "qa_anomalies", lambda: quality.find_anomalies(cleaned)),
        lambda: output.export_csv(cleaned, export_paths[CLEANED_TABLE]),
        lambda: write_salary_subset(cleaned, output, csv_paths),
    )
    row_counts = summary.filter(
        col("metric").isin("raw_rows", "clean_rows", "dropped_rows")
    ).take(3)
    swapped_count, invalid_count = repair_counts.agg(
        F.sum("swapped"), F.sum("invalid")
    ).first()
    metrics = {metric: int(value) for metric, value in row_counts}
    return JobResult(
        cleaned,
        {
            **metrics,
            "swapped_salaries": swapped_count or 0,
            "invalid_salaries": invalid_count or 0,
        },
    )


def run_on_files(
    files: LandingFiles | DataFrame,
    rules: RuleBook,
    output: OutputFolder,
    csv_paths: CsvPaths = CsvPaths(),
) -> JobResult:
    """Load crawl CSV files and clean their records, deduplicating across all files."""
    load_result = load.load_csv(files, output)
    clean_result = run(
        read_parquet(output.spark, output.table_path(load.RAW_RECORDS)),
        rules,
        output,
        csv_paths,
    )
    return JobResult(
        clean_result.table, {**load_result.figures, **clean_result.figures}
    )


def write_salary_subset(
    cleaned: DataFrame, output: OutputFolder, csv_paths: CsvPaths = CsvPaths()
) -> DataFrame:
    """Write the cleaned postings with a usable salary to ``salary_subset`` and export them as CSV."""
    subset = output.write("salary_subset", cleaning.salaried(cleaned))
    output.export_csv(subset, csv_paths.within(output)["salary_subset"])
    return subset
