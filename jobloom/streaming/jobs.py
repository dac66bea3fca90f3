"""Streaming jobs, each storing its output table and checkpoint in one directory.

No job sets a watermark, so late records are never dropped. When restarted on the same directory,
a job resumes where it stopped and processes each record exactly once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobloom.functions.dates import month_label
from jobloom.operators.dedup import deduplicate_by_key
from jobloom.plans import calls, demand, duplicates, listings, normalize
from jobloom.plans.skills import with_skills
from jobloom.schemas import RAW_COLUMNS
from jobloom.sources import csv_records
from jobloom.sources.landing import LandingFiles, WatchedFolder
from jobloom.sources.rules import RuleBook
from jobloom.sources.versioned import VersionedTable
from jobloom.streaming.ledger import FileLedger
from jobloom.streaming.upsert import UpsertTable

_TABLE_DIR = "table"


class StreamJob(ABC):
    """Base class for streaming jobs that write to ``<folder>/table`` and checkpoint to ``<folder>/progress``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table_path = f"{folder}/{_TABLE_DIR}"

    @abstractmethod
    def _writer(self, source: DataFrame) -> DataStreamWriter:
        """Transform the input stream and return a writer configured with the job's sink."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def start(
        self, source: DataFrame | WatchedFolder, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute'. Without one, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._writer(source)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame | WatchedFolder) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(source).awaitTermination()
        return self.table()


def _append_only_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        VersionedTable(spark, f"{folder}/{_TABLE_DIR}"), merge=lambda df: df
    )


def get_file_backlog(landing: LandingFiles, folder: str) -> DataFrame:
    """Return per-file progress of the ``FileIngest`` in ``folder``, running or not; see ``FileLedger.backlog``."""
    return FileLedger(_append_only_table(landing.spark, folder)).backlog(
        landing.listing(csv_records.CSV.suffix)
    )


class FileIngest(StreamJob):
    """Appends normalised records from incoming crawl files, and quarantines those with too many fields.

    The source is a stream of file_name and content, or the result of ``LandingFiles.watch``. A watched folder yields
    the same files and records as the batch loader, including records appended to a file later.
    """

    COLUMNS = (
        "file_name",
        "record_no",
        "source",
        "crawl_date",
        "job_title",
        "company_name",
        "primary_city",
        "level",
        "salary_avg",
        "posted_date",
    )

    def __init__(self, spark: SparkSession, folder: str, rules: RuleBook):
        super().__init__(spark, folder)
        self.rules = rules

    def _store(self) -> UpsertTable:
        return _append_only_table(self.spark, self.folder)

    def _writer(self, source: DataFrame | WatchedFolder) -> DataStreamWriter:
        def append_batch(files: DataFrame, batch_id: int) -> None:
            self._store().upsert(self._normalized(files), batch_id)

        def poll_folder(*_) -> None:
            FileLedger(self._store()).catch_up(
                source, csv_records.CSV, self._normalized
            )

        if isinstance(source, WatchedFolder):
            # The rate stream only triggers polling. Progress is tracked in the ledger.
            return self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            ).writeStream.foreachBatch(poll_folder)
        return source.writeStream.foreachBatch(append_batch)

    def _normalized(self, chunks: DataFrame) -> DataFrame:
        records = csv_records.split_records(chunks)
        rejected_fields = when(csv_records.has_extra_fields(), col("fields")).alias(
            "rejected_fields"
        )
        column_mapping = {name: name for name in RAW_COLUMNS}
        # Valid and rejected records are stored together, so that one commit covers both.
        return (
            csv_records.with_named_fields(
                records, column_mapping, "file_name", "record_no", rejected_fields
            )
            .transform(normalize.with_origin)
            .transform(normalize.with_salary)
            .transform(normalize.with_dates)
            .transform(normalize.with_locations, self.rules)
            .transform(normalize.with_experience)
            .transform(normalize.with_level, self.rules)
            .transform(normalize.with_tidied, "job_title", "company_name")
            .select(*self.COLUMNS, "rejected_fields")
        )

    def table(self) -> DataFrame:
        return (
            self._store().read().filter(isnull("rejected_fields")).select(*self.COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return file_name, record_no and rejected_fields for the quarantined records."""
        return (
            self._store()
            .read()
            .select("file_name", "record_no", "rejected_fields")
            .dropna()
        )

    def ledger(self) -> DataFrame:
        """Return file_name, size and records for every file ingested from the watched folder."""
        return (
            FileLedger(self._store()).entries().select("file_name", "size", "records")
        )


class UrlQueue(StreamJob):
    """Appends job URLs from incoming listing pages to a fetch queue, deduplicated per crawl."""

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        unique_links = (
            listings.extract_cards(source).select(*listings.LINK_KEY).dropDuplicates()
        )
        return unique_links.writeStream.format("parquet").option(
            "path", self.table_path
        )

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)


class _UpsertJob(StreamJob):
    """Base class for streaming jobs that write to an ``UpsertTable``."""

    @abstractmethod
    def _changes(self, source: DataFrame) -> DataFrame:
        """Return the rows to upsert."""

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Reduce ``df`` to one row per key."""

    def _upserts(self) -> UpsertTable:
        return UpsertTable(VersionedTable(self.spark, self.table_path), self._merge)

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            self._changes(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._upserts().upsert)
        )

    def table(self) -> DataFrame:
        return self._upserts().read()


class BestRecords(_UpsertJob):
    """Deduplicates postings, keeping the best raw record of each along with its number of copies.

    The state spans every posting on the market, so it is kept in the output table rather than a state store.
    """

    _COLUMNS = (
        *duplicates.POSTING_KEY,
        "row_id",
        "job_title",
        "quality",
        "salary_avg",
        "copies",
    )

    def __init__(self, spark: SparkSession, folder: str, rules: RuleBook):
        super().__init__(spark, folder)
        self.rules = rules

    def _changes(self, source: DataFrame) -> DataFrame:
        keyed_df = duplicates.with_matching_columns(
            normalize.with_origin(source), self.rules
        )
        return (
            normalize.with_tidied(keyed_df, "job_title")
            .withColumn("copies", lit(1))
            .select(*self._COLUMNS)
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return duplicates.select_best_records(df, "job_title", "copies").select(
            *self._COLUMNS
        )


def _get_latest_totals(
    totals: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the latest row per key. Running totals only increase, so this is the row with the highest count."""
    return deduplicate_by_key(totals, keys, -col(count_col)).drop("copies")


class DailyCalls(_UpsertJob):
    """Maintains emergency call counts per day and reason."""

    _KEY = ("call_date", "reason")

    def _changes(self, source: DataFrame) -> DataFrame:
        dated_calls = calls.with_time_features(source).filter(isnotnull("call_date"))
        return dated_calls.groupBy(*self._KEY).agg(
            count("*").alias("calls"), count("twp").alias("with_twp")
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return _get_latest_totals(df, self._KEY, "calls")


class SkillDemand(_UpsertJob):
    """Maintains posting counts and mean experience per skill and month from a stream of cleaned postings."""

    _KEY = ("skill", "month")

    def __init__(self, spark: SparkSession, folder: str, rules: RuleBook):
        super().__init__(spark, folder)
        self.rules = rules

    def _changes(self, source: DataFrame) -> DataFrame:
        month = month_label(col("posted_date")).alias("month")
        mentions = demand.explode_skills(
            with_skills(source, self.rules.vocabulary), month, "experience_years"
        )
        return mentions.groupBy(*self._KEY).agg(
            count("*").alias("postings"),
            avg("experience_years").alias("avg_experience"),
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return _get_latest_totals(df, self._KEY, "postings")
