"""Strictly parse job board JSON exports: invalid files are rejected whole, and fields of the wrong type become null."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    every,
    forall,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    when,
)

from jobloom.functions.columns import empty_to_null, let
from jobloom.schemas import JSON_RECORD_COLUMNS, RAW_COLUMNS, to_ddl
from jobloom.scratch import checkpoint
from jobloom.sources.landing import LandingFiles, filter_by_suffix
from jobloom.sources.pieces import SplitSummary, FileFormat

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ESCAPE = re.compile(rb"\\.", re.DOTALL)


def _summarise_split(text: bytes, quoted: bool) -> SplitSummary:
    data = np.frombuffer(_ESCAPE.sub(b"  ", text), np.uint8)
    quote_offsets = np.flatnonzero(data == ord('"'))
    brace_offsets = np.flatnonzero((data == ord("{")) | (data == ord("}")))
    brace_offsets = brace_offsets[
        np.searchsorted(quote_offsets, brace_offsets) % 2 == quoted
    ]
    is_closing = data[brace_offsets] == ord("}")
    depths = np.where(is_closing, -1, 1).cumsum()
    min_depth = depths[is_closing].min(initial=len(brace_offsets))
    record_ends = brace_offsets[is_closing & (depths == min_depth)] + 1
    return SplitSummary(
        (len(quote_offsets) + quoted) % 2,
        len(record_ends),
        record_ends.max(initial=0),
        min_depth,
        len(brace_offsets) - 2 * is_closing.sum(),
    )


JSON_FORMAT = FileFormat(
    ".json",
    b"}",
    _summarise_split,
    opening=lambda _: b"[{}",
    closing=b"]",
    must_balance=True,
)


def _parse_objects(content: Column) -> Column:
    """Parse ``content`` as a single JSON array of objects, returning null if it is anything else."""
    # Read fields as variants, since Spark would otherwise silently coerce numbers and arrays to strings.
    fields_ddl = to_ddl(dict.fromkeys(JSON_RECORD_COLUMNS, "variant"))
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the content in an array followed
    # by a random sentinel that no file can predict, and accept the content only if the sentinel is parsed too.
    sentinel = uuid.uuid4().hex
    wrapped = concat(lit("["), content, lit(f',[{{"job_id":"{sentinel}"}}]]'))

    def validate_objects(entries: Column) -> Column:
        objects = get(entries, 0)
        parsed_sentinel = get(get(entries, 1), 0)["job_id"].try_cast("string")
        return when(
            (parsed_sentinel == sentinel)
            & forall(objects, lambda entry: entry.isNotNull()),
            objects,
        )

    return let(
        from_json(wrapped, f"array<array<struct<{fields_ddl}>>>", _STRICT_JSON_OPTIONS),
        validate_objects,
    )


def _parse_chunks(chunks_df: DataFrame) -> DataFrame:
    return filter_by_suffix(chunks_df, JSON_FORMAT.suffix).select(
        "file_name", "skipped", _parse_objects(col("content")).alias("objects")
    )


def _typed_field(name: str, data_type: str) -> Column:
    field = col(f"object.{name}")
    has_expected_type = schema_of_variant(field) == data_type.upper()
    value = field.try_cast(data_type)
    if data_type.startswith("array"):
        has_expected_type = (has_expected_type | (size(value) == 0)) & forall(
            value, lambda entry: entry.isNotNull()
        )
    return when(has_expected_type, value).alias(name)


class JsonExports:
    """Reader for .json files in storage or in a DataFrame of file_name and content.

    A file produces records only if it is entirely valid. Files are read twice, to validate and then to extract
    records, rather than persisted between the two passes.
    """

    def __init__(self, source: LandingFiles | DataFrame):
        self._source = source
        self._listing = (
            source.listing(JSON_FORMAT.suffix)
            if isinstance(source, LandingFiles)
            else None
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """Validation results per file: file_name and a ``valid`` flag."""
        chunks_df = (
            self._source
            if self._listing is None
            else self._source.pieces(self._listing, JSON_FORMAT)
        )
        return checkpoint(
            _parse_chunks(chunks_df)
            .groupBy("file_name")
            .agg(every(isnotnull("objects")).alias("valid"))
        )

    def unreadable_files(self) -> DataFrame:
        """Return the file_name of every invalid file."""
        return self.verdicts.filter("NOT valid").select("file_name")

    def records(self) -> DataFrame:
        """Return one row per object in the valid files: file_name, record_no and the known fields."""
        chunks_df = self._source
        skipped = col("skipped")
        if self._listing is not None:
            valid_files_df = self._listing.join(
                self.unreadable_files().hint("merge"), "file_name", "left_anti"
            )
            chunks_df = self._source.pieces(checkpoint(valid_files_df), JSON_FORMAT)
        objects_df = _parse_chunks(chunks_df).select(
            "file_name", skipped, posexplode_outer("objects").alias("place", "object")
        )
        record_no = (greatest(skipped, lit(1)) + col("place")).alias("record_no")
        fields = (
            _typed_field(name, data_type)
            for name, data_type in JSON_RECORD_COLUMNS.items()
        )
        return objects_df.filter(col("place") >= least(skipped, lit(1))).select(
            "file_name", record_no, *fields
        )


def as_raw_records(records_df: DataFrame) -> DataFrame:
    """Convert JSON records to the crawled record schema: file_name, record_no, the raw string columns and job_url."""
    has_salary_range = isnotnull("salary_min") | isnotnull("salary_max")
    columns = {
        **{
            name: col(name) if name in JSON_RECORD_COLUMNS else lit(None)
            for name in (*RAW_COLUMNS, "job_url")
        },
        **{
            bound: when(has_salary_range, col(bound)).otherwise(col("salary_avg"))
            for bound in ("salary_min", "salary_max")
        },
        "tech_stack": array_join("skills_extracted", ", "),
        "currency": col("salary_currency"),
    }
    string_columns = (
        empty_to_null(value.cast("string")).alias(name)
        for name, value in columns.items()
    )
    return records_df.select("file_name", "record_no", *string_columns)
