"""Read job inputs from Parquet or CSV. CSV is parsed once, in parallel even within a single large file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, split

from jobloom.schemas import CALL_COLUMNS, CLEANED_COLUMNS, FEATURE_COLUMNS
from jobloom.scratch import stage_as_parquet
from jobloom.sources import csv_records, storage
from jobloom.sources.landing import LandingFiles
from jobloom.sources.tables import LIST_SEPARATORS, read_parquet, repartition_if_small


def is_csv(path: str) -> bool:
    """Return whether ``path`` names a CSV file or an export folder of CSV part files."""
    return path.rstrip("/").endswith(".csv")


def _files(spark: SparkSession, path: str) -> LandingFiles:
    return LandingFiles.of(
        spark, files=[path] if storage.is_file(spark, path) else (), folder=path
    )


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned postings, with or without features, from a Parquet table or a CSV export."""
    if not is_csv(path):
        return read_parquet(spark, path)
    records_df = stage_as_parquet(
        csv_records.read_records(_files(spark, path), headers=True)
    )
    columns = {name: name for name in csv_records.get_header_names(records_df)}
    raw_df = csv_records.with_named_fields(
        records_df.filter(col("record_no") > 0), columns
    )
    types = {**CLEANED_COLUMNS, **FEATURE_COLUMNS}
    typed_df = raw_df.withColumns(
        {name: _from_csv_field(name, types[name]) for name in columns if name in types}
    )
    return repartition_if_small(typed_df, path)


def _from_csv_field(name: str, data_type: str) -> Column:
    if name in LIST_SEPARATORS:
        return coalesce(split(name, rf"\Q{LIST_SEPARATORS[name]}\E"), array())
    return col(name).try_cast(data_type)


def read_call_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the emergency-call log as string columns. CSV columns are mapped by position, ignoring header names."""
    if not is_csv(path):
        return spark.read.parquet(path).select(
            *(col(name).cast("string") for name in CALL_COLUMNS)
        )
    columns = (
        get("fields", index).alias(name) for index, name in enumerate(CALL_COLUMNS)
    )
    return stage_as_parquet(
        csv_records.read_records(_files(spark, path)).select(*columns)
    )


def describe_export(spark: SparkSession, path: str) -> DataFrame:
    """Read back a CSV export and return a one-row summary: file_name, header, row_count and empty_fields."""
    return csv_records.count_records(csv_records.read_files(_files(spark, path))).agg(
        lit(path.rstrip("/").rpartition("/")[2]).alias("file_name"),
        F.max("header").alias("header"),
        coalesce(F.sum("records"), lit(0)).alias("row_count"),
        F.sum("empty_fields").alias("empty_fields"),
    )
