"""A Parquet table with atomic commits, for jobs that update data while others read it."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from jobloom.sources import storage

_PART_NAME_PATTERN = re.compile(r"versions-(\d+)-(\d+)-[0-9a-f]+")


class TablePart(NamedTuple):
    """A directory holding the data for versions ``first`` through ``last``."""

    last: int
    first: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored as a directory of immutable parts.

    A part is committed once Spark writes its ``_SUCCESS`` marker, and then supersedes older parts in its
    version range. Nothing is modified in place or deleted, so an interrupted write leaves the table unchanged.
    """

    spark: SparkSession
    path: str

    def parts(self) -> list[TablePart]:
        """Return the active parts, newest first. Other parts and their side tables can safely be expired."""
        matches = filter(
            None,
            map(
                _PART_NAME_PATTERN.fullmatch,
                storage.glob_names(self.spark, f"{self.path}/versions-*"),
            ),
        )
        all_parts = (
            TablePart(int(match[2]), int(match[1]), f"{self.path}/{match[0]}")
            for match in matches
        )
        active: list[TablePart] = []
        for part in sorted(all_parts, reverse=True):
            if (not active or part.last < active[-1].first) and storage.exists(
                self.spark, f"{part.path}/_SUCCESS"
            ):
                active.append(part)
        return active

    def latest_version(self) -> int:
        """Return the latest committed version (zero-based), or -1 if the table has never been written."""
        return max((part.last for part in self.parts()), default=-1)

    def read(self, parts: Sequence[TablePart] = ()) -> DataFrame:
        """Read the given active ``parts`` (default: all), excluding rows deleted by a later part."""
        return self._current([part.path for part in parts or self.parts()])

    def has_beside(self, name: str, parts: Sequence[TablePart] = ()) -> bool:
        """Return whether each of ``parts`` (default: all active parts) has the side table ``name``."""
        parts = parts or self.parts()
        return len(self._beside(name, parts)) == len(parts)

    def read_beside(self, name: str, parts: Sequence[TablePart] = ()) -> DataFrame:
        """Like ``read``, but read the side table ``name`` of ``parts`` (default: all active parts)."""
        return self._current(self._beside(name, parts))

    def _beside(self, name: str, parts: Sequence[TablePart] = ()) -> list[str]:
        paths = (
            f"{self.path}/_{name}/{part.path.rpartition('/')[2]}"
            for part in parts or self.parts()
        )
        return [path for path in paths if storage.exists(self.spark, path)]

    def _current(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        rows = self.spark.read.parquet(*paths)
        tombstone_paths = self._beside("removed")
        if not tombstone_paths:
            return rows
        version = regexp_extract(
            "_metadata.file_path", f"{_PART_NAME_PATTERN.pattern}/[^/]*$", 2
        ).cast("long")
        tombstones = self.spark.read.parquet(*tombstone_paths)
        (key,) = tombstones.columns
        is_deleted = (col(key) == col("_key")) & (col("_version") < col("_removed_in"))
        tombstones = tombstones.select(key, version).toDF("_key", "_removed_in")
        return (
            rows.withColumn("_version", version)
            .join(tombstones, is_deleted, "left_anti")
            .drop("_version")
        )

    def write_part(
        self, rows: DataFrame, first: int, last: int, **side_tables: DataFrame
    ) -> DataFrame:
        """Write ``rows`` as the part for versions ``first`` through ``last``, and read them back.

        Side tables are written first, so they commit atomically with the part. The side table ``removed``
        holds tombstones: a single key column identifying the rows to delete from all earlier parts.
        """
        part_name = f"versions-{first:010d}-{last:010d}-{uuid.uuid4().hex}"
        for side_name, side_df in side_tables.items():
            side_df.write.parquet(f"{self.path}/_{side_name}/{part_name}")
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(f"{self.path}/{part_name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/{part_name}")

    def append(self, rows: DataFrame, **side_tables: DataFrame) -> DataFrame:
        """Append ``rows`` as the next version."""
        version = self.latest_version() + 1
        return self.write_part(rows, version, version, **side_tables)

    def replace(self, rows: DataFrame, **side_tables: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` as the next version. They may be derived from the table itself."""
        return self.write_part(rows, 0, self.latest_version() + 1, **side_tables)
