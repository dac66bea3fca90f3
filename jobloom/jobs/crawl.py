"""Parse a job board's stored pages into CSV output partitioned by crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from jobloom.jobs.result import JobResult
from jobloom.plans import crawls, job_pages
from jobloom.scratch import checkpoint_with_metrics, stage_as_parquet
from jobloom.sources import storage
from jobloom.sources.tables import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, OutputFolder
from jobloom.sources.versioned import VersionedTable

# Publish files on task commit. The default publishes on job commit, which would include leftovers from a killed run.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": 2}


def run(
    board: str, listing_pages: DataFrame, detail_pages: DataFrame, output: OutputFolder
) -> JobResult:
    """Append each crawl's records to ``<board>/crawl=<board>_jobs_YYYYMMDD_HHMMSS``, ready for the load job.

    The CSV has no url column, so records are first committed with their url to ``<board>_records``. Writes
    are idempotent: existing postings are skipped, and a rerun appends only what each output is missing.
    Returns the stored records of the given crawls.
    """
    parsed_pages, metrics = checkpoint_with_metrics(
        job_pages.parse_pages(detail_pages, board),
        skipped_pages=count_if(~col("is_job_page")),
    )
    records = stage_as_parquet(
        crawls.records(board, listing_pages, parsed_pages.filter("is_job_page"))
    )
    crawl_records = crawls.with_crawl_name(records, board, listing_pages)
    records_table = VersionedTable(output.spark, output.table_path(f"{board}_records"))
    if records_table.parts():
        records_table.append(
            crawl_records.join(records_table.read(), ["crawl_id", "url"], "left_anti")
        )
        stored_records = records_table.read().join(
            listing_pages.select("crawl_id").distinct(), "crawl_id", "left_semi"
        )
    else:
        stored_records = records_table.append(crawl_records)
    _append_missing(stored_records.drop("crawl_id", "url"), output.table_path(board))
    return JobResult(
        stored_records.drop("crawl"), {"records": stored_records.count(), **metrics}
    )


def _append_missing(records: DataFrame, path: str) -> None:
    """Append the records that are not yet in ``path``.

    Spark commits only complete files, so the existing output reliably shows what has been written.
    """
    spark = records.sparkSession
    if storage.exists(spark, path):
        existing_records = (
            spark.read.schema(records.schema).options(**CSV_READ_OPTIONS).csv(path)
        )
        existing_crawl_records = existing_records.join(
            records.select("crawl").distinct(), "crawl", "left_semi"
        )
        records = records.exceptAll(existing_crawl_records.select(*records.columns))
    # Rebalance so that a small crawl is written as one file and a large one is split across tasks.
    writer = (
        records.hint("rebalance", "crawl").write.mode("append").partitionBy("crawl")
    )
    writer.options(**CSV_WRITE_OPTIONS, **_TASK_COMMIT_OPTIONS).csv(path)
