"""Read CSV files with differing schemas.

Spark's CSV source applies one header to all files, provides no record numbers, and cannot distinguish
records with too many fields from those with too few. This module instead parses records and fields with
regular expressions inside the JVM, and maps fields to columns using each file's own header.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    get,
    greatest,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    to_json,
    transform,
    when,
)

from jobloom.functions.columns import empty_to_null, let, string_array_literal
from jobloom.operators.bounded import collect_at_most, get_max_extra_csv_columns
from jobloom.sources.landing import LandingFiles, filter_by_suffix
from jobloom.sources.pieces import SplitSummary, FileFormat

MAX_DISTINCT_HEADERS = 1_000

# Possessive quantifiers keep matching linear in time and avoid stack growth on long fields.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# The same grammar, for finding record boundaries only: a quote opens at the start of a field and is literal elsewhere.
_UP_TO_LINE_END = re.compile(rf'(?:[^"\n]++|(?<=[^,\n])"|"{_QUOTED}")*+'.encode())
_HEADER_BYTES = 4096


def _iter_record_ends(text: bytes) -> Iterator[tuple[int, bool]]:
    """Yield the offset after each newline-terminated record, and whether the record is non-empty."""
    start = 0
    while text.startswith(b"\n", end := _UP_TO_LINE_END.match(text, start).end()):
        yield end + 1, not text.startswith((b"\n", b"\r\n"), start)
        start = end + 1


def _summarise_split(text: bytes, quoted: bool) -> SplitSummary:
    record_count = end = 0
    for end, is_non_empty in _iter_record_ends(b'"' * quoted + text):
        record_count += is_non_empty
    return SplitSummary(int(end - quoted < len(text)), record_count, end - quoted)


def _read_header(file: pa.NativeFile) -> bytes:
    """Read a file up to the end of its first non-empty record."""
    read_size = _HEADER_BYTES
    while True:
        text = file.read_at(read_size, 0).removeprefix(BOM_UTF8)
        end = next(
            (end for end, is_non_empty in _iter_record_ends(text) if is_non_empty), None
        )
        if end or read_size >= file.size():
            return text[:end]
        read_size *= 4


CSV = FileFormat(".csv", b"\n", _summarise_split, _read_header)


def _fields(record: Column) -> Column:
    """Parse a record into an array of unquoted fields, converting empty fields to null."""

    def unquote(field: Column) -> Column:
        quoted_text = replace(
            regexp_extract(field, f'^"({_QUOTED})', 1), lit('""'), lit('"')
        )
        trailing_text = regexp_replace(field, f'^"{_QUOTED}"?', "")
        without_quotes = replace(field, lit('"'))
        has_only_outer_quotes = field.endswith('"') & (
            octet_length(field) - octet_length(without_quotes) == 2
        )
        return (
            when(~field.startswith('"'), field)
            .when(has_only_outer_quotes, without_quotes)
            .otherwise(concat(quoted_text, trailing_text))
        )

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(transform(raw_fields, unquote), lambda field: empty_to_null(field))


def _split_raw_records(files_df: DataFrame, headers: bool) -> DataFrame:
    """Split files into rows of file_name, record_no, ``header`` and the unparsed ``record``."""
    records = array_remove(regexp_extract_all("content", lit(_RECORD), 1), "")
    skipped = col("skipped")
    record_no = (coalesce("place", lit(0)) + greatest(skipped - 1, lit(0))).alias(
        "record_no"
    )
    return (
        filter_by_suffix(files_df, CSV.suffix)
        .select("file_name", skipped, records.alias("records"))
        .withColumn("header", coalesce(_fields(get("records", 0)), array()))
        # posexplode_outer stops the optimizer from adding an emptiness filter that would split each file twice.
        .select(
            "file_name",
            skipped,
            "header",
            posexplode_outer("records").alias("place", "record"),
        )
        .filter((col("place") > 0) | lit(headers) & (skipped == 0))
        .select("file_name", record_no, "header", "record")
    )


def _with_fields(raw_records_df: DataFrame) -> DataFrame:
    return raw_records_df.withColumn("fields", _fields(col("record"))).drop("record")


def split_records(files_df: DataFrame, *, headers: bool = False) -> DataFrame:
    """Parse .csv files or chunks into one row per data record: file_name, record_no, ``header`` and ``fields``.

    With ``headers``, each file's header is also included as record 0, even if the file is empty.
    """
    return _with_fields(_split_raw_records(files_df, headers))


def select_first_and_malformed_records(
    files_df: DataFrame, has_unexpected_header: Column
) -> DataFrame:
    """Parse only the records that are first in their file, have extra fields, or match ``has_unexpected_header``.

    The schema matches ``split_records``. Other records' fields are only counted, which is much cheaper than parsing.
    """
    record = regexp_replace("record", f'"(?<![^,]"){_QUOTED}"?+', "")
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    should_parse = (
        (comma_count >= size("header"))
        | (col("record_no") == 1)
        | has_unexpected_header
    )
    return _with_fields(
        _split_raw_records(files_df, headers=False).filter(should_parse)
    )


def count_records(files_df: DataFrame) -> DataFrame:
    """Return the ``header`` and the counts of data ``records`` and ``empty_fields`` for each .csv file or chunk.

    Quoted text is masked with a placeholder instead of being unquoted, so all remaining commas and newlines are delimiters.
    """

    def add_empty_field_count(acc: Column, record: Column) -> Column:
        return acc + size(
            F.filter(split(record, ","), lambda field: lit('""').startswith(field))
        )

    header_record = empty_to_null(
        regexp_extract("content", rf"\A(?:\r?\n)*+{_RECORD}", 1)
    )
    masked = regexp_replace("content", r'"(?<![^,\n]")(?:[^"]+|"")++"?+', "x")
    lines = array_remove(split(replace(masked, lit("\r\n"), lit("\n")), "\n"), "")
    data_lines = coalesce(F.filter(lines, lambda _, index: index > 0), array())
    return (
        filter_by_suffix(files_df, CSV.suffix)
        .select(
            coalesce(_fields(header_record), array()).alias("header"),
            data_lines.alias("data"),
        )
        .select(
            "header",
            size("data").alias("records"),
            aggregate("data", lit(0).cast("long"), add_empty_field_count).alias(
                "empty_fields"
            ),
        )
    )


def read_files(source: LandingFiles | DataFrame, *, required: bool = True) -> DataFrame:
    """Read CSV files from storage in chunks, or return a DataFrame of file_name and content unchanged.

    If ``required`` is set, raise FileNotFoundError when there is no CSV file.
    """
    if isinstance(source, DataFrame):
        if required and filter_by_suffix(source, CSV.suffix).isEmpty():
            raise FileNotFoundError("There is no .csv file in the table of files.")
        return source
    files_df = source.listing(CSV.suffix)
    if required and files_df.isEmpty():
        raise FileNotFoundError(
            f"There is no .csv file among the inputs in {source.root}."
        )
    return source.pieces(files_df, CSV)


def read_records(
    source: LandingFiles | DataFrame, *, headers: bool = False
) -> DataFrame:
    """Apply ``split_records`` to stored files or a DataFrame of file_name and content. Raise if there is no CSV file."""
    return split_records(read_files(source), headers=headers)


def get_header_names(records_df: DataFrame) -> list[str]:
    """Return the ordered, distinct column names across a table's part files. The input must include header records."""
    headers = (
        records_df.filter(col("record_no") == 0)
        .select(array_compact("header"))
        .distinct()
    )
    distinct_headers = sorted(
        collect_at_most(
            headers, MAX_DISTINCT_HEADERS, "list of this table's different headers"
        )
    )
    return list(
        dict.fromkeys(name for (header,) in distinct_headers for name in header)
    )


def has_extra_fields() -> Column:
    """Return whether a record has more fields than its header, and so cannot be safely mapped to columns."""
    return size("fields") > size("header")


def with_named_fields(
    records_df: DataFrame,
    column_mapping: dict[str, str],
    *leading_columns: str | Column,
    last: Sequence[Column] = (),
) -> DataFrame:
    """Select ``leading_columns``, a string column per ``column_mapping`` entry (header to column name), then ``last``."""

    def reorder_fields(fields: Column) -> Column:
        return transform(
            string_array_literal(column_mapping),
            lambda name: get(fields, array_position("header", name).cast("int") - 1),
        )

    ordered_df = records_df.withColumn("ordered", let(col("fields"), reorder_fields))
    named_columns = (
        get("ordered", index).alias(name)
        for index, name in enumerate(column_mapping.values())
    )
    return ordered_df.select(*leading_columns, *named_columns, *last)


def infer_extra_columns(
    records_df: DataFrame, known_names: Sequence[str], reserved_names: Iterable[str]
) -> tuple[dict[str, str], bool]:
    """Return a mapping of unknown header names to column names, and whether the extra-column limit was exceeded.

    The names present in the most records are kept, sorted by name, and prefixed as needed to avoid collisions.
    """
    names_df = records_df.select(
        explode(array_except("header", string_array_literal(known_names))).alias("name")
    ).dropna()
    limit = get_max_extra_csv_columns(records_df.sparkSession)
    most_common = (
        names_df.groupBy("name").count().orderBy(desc("count"), "name").take(limit + 1)
    )
    used_names = {name.lower() for name in (*known_names, *reserved_names)}
    extra_columns = {}
    for name, _ in sorted(most_common[:limit]):
        column = name
        while column.lower() in used_names:
            column = f"extra_{column}"
        used_names.add(column.lower())
        extra_columns[name] = column
    return extra_columns, len(most_common) > limit


def extra_fields_as_json(known_names: Iterable[str]) -> Column:
    """Serialize the non-null fields outside ``known_names`` as a JSON object, or return null if there are none."""
    extra_names = array_except(
        array_compact("header"), string_array_literal(known_names)
    )
    values = transform(
        extra_names,
        lambda name: get("fields", array_position("header", name).cast("int") - 1),
    )
    non_null_fields = map_filter(
        map_from_arrays(extra_names, values), lambda _, value: value.isNotNull()
    )
    return nullif(to_json(non_null_fields), lit("{}"))


def audit_files(records_df: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Report each file's total, overlong and short records, and missing and unknown columns. Requires header records."""
    return (
        records_df.groupBy("file_name", "header")
        .agg(
            F.max("record_no").alias("records"),
            count_if(has_extra_fields()).alias("overlong_records"),
            count_if(array_size("fields") < size("header")).alias("short_records"),
            array_except(string_array_literal(expected_columns), "header").alias(
                "missing_columns"
            ),
            array_except(
                array_compact("header"), string_array_literal(expected_columns)
            ).alias("unknown_columns"),
        )
        .drop("header")
    )
