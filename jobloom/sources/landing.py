"""List the files in a landing folder and read their content in task-sized chunks."""

from __future__ import annotations

import os.path
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    make_valid_utf8,
    substr,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobloom.operators.joins import look_up
from jobloom.scratch import checkpoint, checkpoint_with_metrics
from jobloom.sources import direct, pieces, storage
from jobloom.sources.pieces import FileFormat

FILES_PER_BATCH = 100_000

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _list_entries(
    suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the files ending in ``suffix`` and the non-hidden folders at, or directly under, the given paths."""
    entries = (
        (path, entry.is_file, entry.size, (entry.mtime_ns or 0) // 10**9)
        for batch in batches
        for parent in batch["path"].to_pylist()
        for path, entry in direct.entries(parent)
        if (
            path.endswith(suffix)
            if entry.is_file
            else not entry.base_name.startswith((".", "_"))
        )
    )
    for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*entry_batch)), _ENTRY_SCHEMA)


def _decode_content(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.select(
        "file_name",
        "skipped",
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


@dataclass(frozen=True)
class LandingFiles:
    """Input files in storage, each uniquely named by its path relative to ``root``.

    Files are included regardless of their name prefix, but folders starting with a dot or an underscore hold
    in-progress writes and are skipped. Listing and reading run on the executors. If Arrow cannot access the file
    system, Spark's built-in reader is the fallback: it reads each file in one task, and any file name that it would
    skip raises an error.
    """

    spark: SparkSession
    paths: Sequence[str]
    root: str

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        *,
        files: Sequence[str] = (),
        folder: str | None = None,
    ) -> LandingFiles:
        """Create a source from ``files`` or, if none are given, everything under ``folder``. Globs are not expanded."""
        if files:
            paths = sorted({storage.qualify_path(spark, path) for path in files})
            if missing := [path for path in paths if not storage.exists(spark, path)]:
                raise FileNotFoundError(f"There is no input file {missing[0]}.")
            return cls(spark, paths, os.path.commonprefix(paths).rpartition("/")[0])
        if not folder or not storage.exists(spark, folder):
            raise FileNotFoundError(
                f"No input files are listed, and there is no input folder {folder}."
            )
        root = storage.qualify_path(spark, folder)
        return cls(spark, [root], root)

    @cached_property
    def _is_direct(self) -> bool:
        return direct.can_reach(self.paths[0])

    def listing(self, suffix: str) -> DataFrame:
        """Return a snapshot of the files ending in ``suffix``: file_name, path, size and ``modified`` (Unix time)."""
        files_df = (
            self._walked(suffix)
            if self._is_direct
            else checkpoint(self._scanned(suffix).drop("content"))
        )
        file_name = substr("path", lit(len(self.root.rstrip("/")) + 2)).alias(
            "file_name"
        )
        return files_df.select(file_name, "path", "size", "modified")

    def _walked(self, suffix: str) -> DataFrame:
        """List files breadth-first, running one Spark job per level with its folders distributed across tasks."""
        parents_df = self.spark.createDataFrame(pa.table({"path": self.paths}))
        parent_count = len(self.paths)
        level_dfs = []
        while parent_count:
            repartitioned_df = parents_df.repartition(
                min(parent_count, self.spark.sparkContext.defaultParallelism)
            )
            entries_df = repartitioned_df.mapInArrow(
                partial(_list_entries, suffix), from_arrow_schema(_ENTRY_SCHEMA)
            )
            level_df, metrics = checkpoint_with_metrics(
                entries_df, folders=count_if(~col("is_file"))
            )
            parents_df = level_df.where("NOT is_file").select("path")
            parent_count = metrics["folders"]
            level_dfs.append(level_df.where("is_file"))
        return reduce(DataFrame.union, level_dfs)

    def _scanned(self, suffix: str) -> DataFrame:
        """Scan the non-empty files with Spark's binaryFile reader."""
        if self.paths == [self.root]:
            hidden_files = storage.list_hidden_files(self.spark, self.root, suffix)
        else:
            hidden_files = [
                path
                for path in self.paths
                if path.endswith(suffix) and path.rpartition("/")[2][0] in "._"
            ]
        if hidden_files:
            raise OSError(
                f"Spark skips a name like that of {hidden_files[0]}, and Arrow cannot open its store. Rename it."
            )
        patterns = list(map(storage.literal, self.paths))
        scan_df = self.spark.read.load(
            patterns,
            "binaryFile",
            pathGlobFilter=f"*{suffix}",
            recursiveFileLookup=True,
        )
        return scan_df.withColumns(
            {"size": col("length"), "modified": unix_seconds("modificationTime")}
        )

    def pieces(self, files: DataFrame, file_format: FileFormat) -> DataFrame:
        """Read files from a ``listing`` as chunks with file_name, ``skipped`` and ``content``; see ``FileFormat``."""
        if self._is_direct:
            chunks_df = pieces.read_ranges(
                pieces.compute_record_ranges(files, file_format), file_format
            )
        else:
            min_modified = timestamp_seconds(
                lit(files.agg(F.min("modified")).first()[0]).cast("long")
            )
            recent_files_df = self._scanned(file_format.suffix).where(
                col("modificationTime") >= min_modified
            )
            chunks_df = look_up(
                recent_files_df,
                files.selectExpr("path", "file_name", "0L AS skipped"),
                "path",
            )
        return _decode_content(chunks_df)

    def resume(
        self, files: DataFrame, file_format: FileFormat
    ) -> tuple[DataFrame, DataFrame]:
        """Read files from their ``start`` offsets, returning the chunks and the state for resuming after an append.

        The state holds the ``start`` and ``skipped`` of each file's last chunk, which always begins at a record
        boundary, and the ``checksum`` of its end. The checksum is computed before the content is read, so a file
        replaced during the read fails the next comparison.
        """
        if not self._is_direct:
            return self.pieces(files, file_format), files.withColumn(
                "checksum", lit(None).cast("long")
            )
        ranges_df = pieces.compute_record_ranges(files, file_format)
        size = col("size")
        last_ranges_df = ranges_df.where(col("end") == size).select(
            "file_name", "start", "skipped"
        )
        resume_state_df = pieces.with_checksum(
            files.drop("start", "skipped").join(last_ranges_df, "file_name"),
            "checksum",
            size,
        )
        return _decode_content(pieces.read_ranges(ranges_df, file_format)), checkpoint(
            resume_state_df
        )

    def watch(
        self,
        suffix: str,
        files_per_batch: int = FILES_PER_BATCH,
        quiet_seconds: int = 0,
        replace_changed: bool = False,
    ) -> WatchedFolder:
        """Return a streaming source that ingests every file landing here, regardless of its age."""
        return WatchedFolder(
            self, suffix, files_per_batch, quiet_seconds, replace_changed
        )


@dataclass(frozen=True)
class WatchedFolder:
    """Streaming source settings for a landing folder. About ``files_per_batch`` files are committed per batch.

    A file modified within the last ``quiet_seconds`` may be partially written, and is deferred to a later poll.
    With ``replace_changed``, a truncated or rewritten file is re-ingested, replacing its earlier rows.
    """

    landing: LandingFiles
    suffix: str
    files_per_batch: int
    quiet_seconds: int
    replace_changed: bool


def filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    """Keep chunks whose file name ends in ``suffix`` and strip any leading BOM. A whole file counts as one chunk."""
    content = col("content")
    skipped = col("skipped") if "skipped" in files.columns else lit(0).cast("long")
    without_bom = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    matching_df = files.where(col("file_name").endswith(suffix))
    return matching_df.select(
        "file_name", skipped.alias("skipped"), without_bom.alias("content")
    )
