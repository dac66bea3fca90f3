"""Track ingested files in a ledger that is committed atomically with the table's rows.

Spark's file source lists and tracks files on the driver, skips hidden files, and never rereads a file.
Here the listing and the ingestion state are both tables, and new files are found by anti-joining them.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from jobloom.operators.joins import look_up
from jobloom.scratch import checkpoint_with_metrics, stage_as_parquet
from jobloom.sources.landing import WatchedFolder
from jobloom.sources.pieces import FileFormat, with_checksum
from jobloom.streaming.upsert import UpsertTable

_LEDGER_TABLE = "ledger"
_NUMERIC_COLUMNS = ("size", "records", "modified", "start", "skipped", "checksum")
_SCHEMA = ", ".join(
    ["file_name string", *(f"{name} long" for name in (*_NUMERIC_COLUMNS, "version"))]
)

STATES = NEW, GROWN, TAKEN, SHRUNK, REWRITTEN, GONE = (
    "new",
    "grown",
    "taken",
    "shrunk",
    "rewritten",
    "gone",
)


def _is_unmodified() -> Column:
    return equal_null("size", "taken_size") & equal_null("modified", "taken_modified")


def _is_outdated() -> Column:
    """Return whether a file has been truncated or rewritten since it was ingested."""
    return col("state").isin(SHRUNK, REWRITTEN)


def _with_state(files: DataFrame) -> DataFrame:
    """Add each file's ``state``. Only known files with a changed size or mtime are opened to verify the checksum."""
    size_delta = col("size") - col("taken_size")
    needs_checksum = ~_is_unmodified() & (size_delta >= 0) & isnotnull("checksum")
    state = (
        when(isnull("taken_size"), NEW)
        .when(isnull("size"), GONE)
        .when(size_delta < 0, SHRUNK)
    )
    state = (
        state.when(col("checksum") != col("found"), REWRITTEN)
        .when(size_delta > 0, GROWN)
        .otherwise(TAKEN)
    )
    return with_checksum(
        files, "found", when(needs_checksum, col("taken_size"))
    ).withColumn("state", state)


@dataclass(frozen=True)
class FileLedger:
    """Appends records from landing files to ``table`` exactly once, even if a run is interrupted.

    Complete records may be appended to a file, for example by a running crawler. Only the header and last chunk
    are then reread, regardless of file size. A checksum of the last ingested bytes distinguishes an appended file
    from a replacement with the same name. Edits before those bytes go undetected unless they shift them.
    """

    table: UpsertTable

    def entries(self) -> DataFrame:
        """Return each ingested file_name with its size, records, ``modified`` and ``checksum`` at last ingestion.

        Reading resumes at byte offset ``start``, which follows ``skipped`` records, including the header.
        """
        store = self.table.store
        if not store.has_beside(_LEDGER_TABLE):
            raise FileExistsError(
                f"{store.path} holds rows of which no ledger tells the files."
            )
        entries = (
            store.read_beside(_LEDGER_TABLE)
            if store.parts()
            else store.spark.createDataFrame([], _SCHEMA)
        )
        latest = max_by(struct(*_NUMERIC_COLUMNS), "version").alias("latest")
        return entries.groupBy("file_name").agg(latest).select("file_name", "latest.*")

    def _compared(self, listing: DataFrame, how: str) -> DataFrame:
        renames = {
            "size": "taken_size",
            "modified": "taken_modified",
            "records": "taken",
        }
        return listing.join(
            self.entries().withColumnsRenamed(renames).hint("merge"), "file_name", how
        )

    def pending(self, listing: DataFrame, replace_changed: bool = False) -> DataFrame:
        """Return the listed files to read, with their ``state``, ingested record count (``taken``) and resume offsets.

        Files with only a new mtime are included, so that it is recorded and they are not reopened on every poll.
        """
        changed_files = _with_state(
            self._compared(listing, "left").filter(~_is_unmodified())
        )
        progress_cols = (
            when(~_is_outdated(), col(name)).alias(name)
            for name in ("taken", "start", "skipped")
        )
        pending_files = (
            changed_files if replace_changed else changed_files.filter(~_is_outdated())
        )
        return pending_files.select(*listing.columns, "state", *progress_cols).fillna(
            0, ["start", "skipped"]
        )

    def backlog(self, listing: DataFrame) -> DataFrame:
        """Return ``state``, size, taken_records and waiting_bytes for every listed or previously ingested file.

        Truncated or rewritten files report zero waiting_bytes: they are only read when ``replace_changed`` is set.
        """
        size_delta = col("size") - coalesce("taken_size", lit(0))
        waiting = (
            when(col("state").isin(NEW, GROWN), size_delta)
            .otherwise(0)
            .alias("waiting_bytes")
        )
        ingested = coalesce("taken", lit(0)).alias("taken_records")
        return _with_state(self._compared(listing, "full")).select(
            "file_name", "state", "size", ingested, waiting
        )

    def catch_up(
        self,
        source: WatchedFolder,
        file_format: FileFormat,
        parse: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Parse and append pending chunks. ``parse`` must return one row per record, with file_name and record_no."""
        listing = source.landing.listing(source.suffix)
        if source.quiet_seconds:
            listing = listing.filter(
                col("modified") < time.time() - source.quiet_seconds
            )
        metric_exprs = {
            "files": count("*"),
            "resumed": count("taken"),
            "outdated": count_if(_is_outdated()),
        }
        pending_files, metrics = checkpoint_with_metrics(
            self.pending(listing, source.replace_changed), **metric_exprs
        )
        num_batches = -(-metrics["files"] // source.files_per_batch)
        for batch_index in range(num_batches):
            files = pending_files.filter(
                pmod(xxhash64("file_name"), lit(num_batches)) == batch_index
            )
            chunks, updated_files = source.landing.resume(files, file_format)
            rows = parse(chunks)
            if metrics["resumed"]:
                rows = look_up(
                    rows,
                    files.select("file_name", "taken").dropna(),
                    "file_name",
                    "left",
                )
                rows = rows.filter(col("record_no") > coalesce("taken", lit(0))).drop(
                    "taken"
                )
            replaced_files = (
                files.filter(_is_outdated()).select("file_name")
                if metrics["outdated"]
                else None
            )
            self._commit(updated_files, stage_as_parquet(rows), replaced_files)

    def _commit(
        self, files: DataFrame, rows: DataFrame, replaced_files: DataFrame | None
    ) -> None:
        version = self.table.store.latest_version() + 1
        file_stats = files.join(
            rows.groupBy("file_name").agg(F.max("record_no").alias("last")),
            "file_name",
            "left",
        )
        file_stats = file_stats.withColumn("records", coalesce("last", "taken", lit(0)))
        entries = file_stats.select(
            "file_name", *_NUMERIC_COLUMNS, lit(version).cast("long").alias("version")
        )
        self.table.upsert(rows, version, replaced_files, **{_LEDGER_TABLE: entries})
