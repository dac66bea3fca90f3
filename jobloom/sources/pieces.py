"""Split text files into record-aligned chunks that tasks read directly from storage.

Whether a byte ends a record depends on all preceding quotes, but a split has only two possible initial states:
inside or outside quotes. Tasks summarise each split for both states, a prefix scan over these small summaries
resolves each split's actual state and record boundary, and tasks then read the ranges between those boundaries
(Ge et al., "Speculative distributed CSV data parsing for big data analytics", 2019). No text is shuffled or stored.
"""

from __future__ import annotations

import zlib
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, least, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from jobloom.operators.bounded import whole_file_bytes
from jobloom.scratch import checkpoint
from jobloom.sources import direct

# Target bytes per task, and the estimated cost in bytes of opening a file.
_TASK_BYTES, _OPEN_BYTES = 128 << 20, 256 << 10
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 10_000
_LOOK_AHEAD_BYTES = _CHECKSUM_BYTES = 64 << 10

_FILE_FIELDS = {"file_name": pa.string(), "path": pa.string(), "size": pa.int64()}
# The portion of a file to read: everything from byte offset ``origin``, which follows ``skipped`` records.
_TAIL_FIELDS = {**_FILE_FIELDS, "origin": pa.int64(), "skipped": pa.int64()}
_SUMMARY_SCHEMA = pa.schema(
    {**_TAIL_FIELDS, "start": pa.int64(), "summaries": pa.list_(pa.list_(pa.int64()))}
)
_RANGE_SCHEMA = pa.schema(
    {**_FILE_FIELDS, "start": pa.int64(), "end": pa.int64(), "skipped": pa.int64()}
)
_CHUNK_SCHEMA = pa.schema(
    {"file_name": pa.string(), "skipped": pa.int64(), "content": pa.binary()}
)


class SplitSummary(NamedTuple):
    """The result of scanning a split from a given initial quote state.

    Records end at the ``lowest`` nesting depth within the split, provided that this is the file's top level.
    """

    ends_quoted: int
    records: int
    last_record_end: int
    lowest: int = 0
    nesting_change: int = 0


@dataclass(frozen=True)
class FileFormat:
    """Format-specific rules for splitting files into chunks."""

    suffix: str
    # The byte that ends every record. A split starts immediately after one.
    terminator: bytes
    summarise: Callable[[bytes, bool], SplitSummary]
    # Make each chunk a standalone file: a leading record for all but the first, a suffix for all but the last.
    opening: Callable[[pa.NativeFile], bytes]
    closing: bytes = b""
    # Whether unclosed quotes or braces make a file invalid, so that its last chunk can be skipped.
    must_balance: bool = False


def _map_rows(
    rows: DataFrame,
    step: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``step`` to each partition, limiting output batch sizes since a row can represent megabytes of data."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in step(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            buffer.append(result)
            buffer_bytes += sum(
                len(value) for value in result if isinstance(value, bytes)
            )
            if buffer_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.record_batch(list(zip(*buffer)), schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema)

    return rows.mapInArrow(map_batches, from_arrow_schema(schema))


def _read_aligned_range(
    file: pa.NativeFile, start: int, end: int, size: int, terminator: bytes
) -> tuple[int, bytes]:
    """Return the start offset and bytes of a range, with both bounds advanced to just after a terminator."""
    file.seek(max(start - 1, 0))
    data = file.read(end - file.tell())
    if not start:
        skip_bytes = len(BOM_UTF8) * data.startswith(BOM_UTF8)
    elif not (skip_bytes := data.find(terminator, 0, -1) + 1):
        return start, b""
    parts = [data[skip_bytes:]]
    while not parts[-1].endswith(terminator) and (
        lookahead := file.read(min(_LOOK_AHEAD_BYTES, size - file.tell()))
    ):
        parts.append(b"".join(lookahead.partition(terminator)[:2]))
    return max(start - 1, 0) + skip_bytes, b"".join(parts)


def _summarise_splits(syntax: FileFormat, splits: Iterator[tuple]) -> Iterator[tuple]:
    for file_name, path, size, origin, skipped, start, end in splits:
        with direct.open_file(path) as file:
            start, data = _read_aligned_range(file, start, end, size, syntax.terminator)
        if data:
            summaries = [
                list(syntax.summarise(data, in_quotes)) for in_quotes in (False, True)
            ]
            yield file_name, path, size, origin, skipped, start, summaries


def _scanned(syntax: FileFormat, summarised: Iterator[tuple]) -> Iterator[tuple]:
    """Yield record-aligned ranges using a prefix scan, holding one split's summaries in memory at a time."""
    for (file_name, path, size, offset, records), splits in groupby(
        summarised, key=lambda split: split[: len(_TAIL_FIELDS)]
    ):
        in_quotes = depth = 0
        for *_, start, summaries in splits:
            summary = SplitSummary(*summaries[in_quotes])
            if (
                summary.records
                and depth + summary.lowest == 0
                and start + summary.last_record_end < size
            ):
                yield file_name, path, size, offset, start + summary.last_record_end, records
                offset = start + summary.last_record_end
                records = records + summary.records
            in_quotes = summary.ends_quoted
            depth = depth + summary.nesting_change
        yield file_name, path, size, (
            size if syntax.must_balance and (in_quotes or depth) else offset
        ), size, records


def _read_ranges(syntax: FileFormat, ranges: Iterator[tuple]) -> Iterator[tuple]:
    for file_name, path, size, start, end, skipped in ranges:
        with direct.open_file(path) as file:
            data = file.read_at(end - start, start)
            if len(data) < end - start:
                raise OSError(f"{path} has shrunk since it was listed.")
            prefix = syntax.opening(file) if skipped else b""
        yield file_name, skipped, prefix + data + syntax.closing * (end < size)


def compute_record_ranges(files: DataFrame, syntax: FileFormat) -> DataFrame:
    """Return record-aligned byte ranges covering the listed files, evenly distributed across partitions.

    A file of up to ``whole_file_bytes`` is one range. ``skipped`` counts the file's records before a range.
    If ``files`` includes the ``start`` and ``skipped`` of an earlier range, reading resumes from that offset.
    """
    spark = files.sparkSession
    limit = max(whole_file_bytes(files.sparkSession), 2 * len(BOM_UTF8))
    if "start" not in files.columns:
        files = files.selectExpr(*_FILE_FIELDS, "0L AS start", "0L AS skipped")
    tails = files.withColumnRenamed("start", "origin")
    size = col("size")
    length = size - col("origin")
    total_cost, max_length = tails.agg(
        F.sum(length + _OPEN_BYTES), F.max(length)
    ).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism, (total_cost or 0) // _TASK_BYTES
    )
    ranges = (
        tails.where(length <= limit)
        .select(*_FILE_FIELDS, "origin", size, "skipped")
        .toDF(*_RANGE_SCHEMA.names)
    )
    if (max_length or 0) > limit:
        large_files = tails.where(length > limit).withColumn(
            "step", ceil(length / ceil(length / limit))
        )
        splits = large_files.withColumn(
            "start", explode(sequence("origin", size - 1, "step"))
        )
        splits = splits.select(
            *_TAIL_FIELDS, "start", least(col("start") + col("step"), size).alias("end")
        )
        summaries = _map_rows(
            splits.repartition(num_tasks),
            partial(_summarise_splits, syntax),
            _SUMMARY_SCHEMA,
        )
        sorted_summaries = summaries.repartition("file_name").sortWithinPartitions(
            "file_name", "start"
        )
        ranges = ranges.union(
            checkpoint(
                _map_rows(sorted_summaries, partial(_scanned, syntax), _RANGE_SCHEMA)
            )
        )
    return ranges.repartition(num_tasks)


def read_ranges(ranges: DataFrame, syntax: FileFormat) -> DataFrame:
    """Read each range from ``compute_record_ranges`` as a standalone file: file_name, skipped and binary content."""
    return _map_rows(ranges, partial(_read_ranges, syntax), _CHUNK_SCHEMA)


def _checksum(path: str, start: int, end: int | None) -> int | None:
    if end is None:
        return None
    start = max(start, end - _CHECKSUM_BYTES)
    with direct.open_file(path) as file:
        return zlib.crc32(file.read_at(end - start, start))


def with_checksum(files: DataFrame, name: str, end: Column) -> DataFrame:
    """Add the CRC-32 of each ``path`` from ``start`` to ``end``, limited to the last 64 KB of that range.

    If ``end`` is null, the file is not opened and its checksum is null.
    """

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = map(
                _checksum,
                *(batch[column].to_pylist() for column in ("path", "start", name)),
            )
            yield batch.set_column(
                batch.schema.get_field_index(name),
                name,
                pa.array(checksums, pa.int64()),
            )

    df = files.withColumn(name, end.cast("long"))
    return df.repartition(
        files.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(compute_checksums, df.schema)
