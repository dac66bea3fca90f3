"""Read Parquet tables and write job outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array_join

from jobloom.functions.columns import named
from jobloom.schemas import TABLE_SCHEMAS
from jobloom.scratch import new_scratch_path
from jobloom.session import run_concurrently
from jobloom.sources import storage
from jobloom.sources.versioned import VersionedTable

# Below this many bytes per core, a scan has too few splits to keep the cores busy.
SMALL_INPUT_BYTES_PER_CORE = 8 << 20
# Repartitioning by a unique key avoids a sort, and a later join on that key avoids a second shuffle.
_UNIQUE_KEYS = {"raw_postings": ("row_id",), "posting_archive": ("job_id",)}

# Quotes are doubled and a backslash is an ordinary character, as in RFC 4180.
CSV_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True}
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default a file stream skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Matches non-hidden names that do not start with "part-".
_NON_SPARK_FILES_GLOB = "{[^._p],p[^a],pa[^r],par[^t],part[^-]}*"

# Separators used to join each array column into a single CSV field.
LIST_SEPARATORS = {"location_list": " | ", "skills_extracted": ", "}


def read_table(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its predefined schema.

    Set ``spread`` before expensive per-row work to repartition a small table across all cores.
    Large tables are never repartitioned.
    """
    path = f"{folder}/{name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_if_small(df, path, *_UNIQUE_KEYS.get(name, ())) if spread else df


def read_table_stream(
    spark: SparkSession, folder: str, name: str, *, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of table ``name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(folder)


def repartition_if_small(df: DataFrame, path: str, *unique_key: str) -> DataFrame:
    """Repartition ``df`` across all cores if its source files at ``path`` are too small to keep them busy."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        storage.size_in_bytes(df.sparkSession, path)
        < num_cores * SMALL_INPUT_BYTES_PER_CORE
    )
    return df.repartition(num_cores, *unique_key) if is_small else df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain Parquet table or the current version of a versioned table, repartitioning it if small."""
    table = VersionedTable(spark, path)
    return repartition_if_small(
        table.read() if table.parts() else spark.read.parquet(path), path
    )


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory, with one subdirectory per table. Writing an existing table overwrites it."""

    spark: SparkSession
    path: str
    csv_exports: bool = True

    def table_path(self, name: str) -> str:
        """Return the output path of table ``name``."""
        return f"{self.path}/{name}"

    def _replaceable(self, path: str) -> str:
        """Return ``path`` after checking that it holds nothing but previous output and is safe to overwrite."""
        unexpected_files = storage.glob_names(
            self.spark, f"{storage.literal(path)}/{_NON_SPARK_FILES_GLOB}"
        )
        if unexpected_files or storage.is_file(self.spark, path):
            raise FileExistsError(
                f"{path} is in the way and is not the output of an earlier run."
            )
        return path

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        df.write.mode("overwrite").parquet(self._replaceable(self.table_path(name)))
        return self.spark.read.schema(df.schema).parquet(self.table_path(name))

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, *(partial(build_and_write, name) for name in builders)
                ),
            )
        )

    def export_csv(self, df: DataFrame, path: str) -> None:
        """If exports are enabled, write CSV part files with headers, nulls as empty fields and arrays joined."""
        if self.csv_exports:
            _csv_writer(df).mode("overwrite").csv(self._replaceable(path))

    def export_report(self, report: DataFrame, path: str) -> None:
        """Like ``export_csv``, but write a single file. Intended for small reports, not for tables of postings."""
        if self.csv_exports:
            temp_dir = new_scratch_path(self.spark, "report")
            _csv_writer(report.coalesce(1)).option("maxRecordsPerFile", 0).csv(temp_dir)
            storage.remove_at_exit(self.spark, temp_dir)
            (part_file,) = storage.glob_names(self.spark, f"{temp_dir}/part-*")
            storage.copy_file(self.spark, f"{temp_dir}/{part_file}", path)


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.select(
        *(_to_csv_field(name, dtype) for name, dtype in df.dtypes)
    ).write.options(**CSV_WRITE_OPTIONS)


def _to_csv_field(name: str, dtype: str) -> Column:
    if dtype.startswith("array"):
        return array_join(named(name), LIST_SEPARATORS.get(name, ", ")).alias(name)
    return named(name).cast("string") if dtype.startswith("timestamp") else named(name)
