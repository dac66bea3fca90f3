"""Helpers for applying vectorized Arrow functions to text columns in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def release_memory() -> None:
    """Release unused memory from Arrow's pool, which an idle worker would otherwise hold until it exits."""
    pa.default_memory_pool().release_unused()


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array, each at most ``limit`` bytes or elements plus one value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]


def map_slices[Tool](
    column: Column,
    get_tool: Callable[[], Tool],
    func: Callable[[Tool, pa.Array], pa.Array],
    result_type: pa.DataType,
) -> Column:
    """Apply ``func(get_tool(), slice)`` to each slice of a string or list column using an Arrow UDF."""

    @arrow_udf(from_arrow_type(result_type))
    def map_batch(batch: pa.Array) -> pa.Array:
        release_memory()
        results = [
            func(get_tool(), chunk).cast(result_type) for chunk in iter_slices(batch)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    # Mark as nondeterministic, or Spark pushes filters on the result below the projection and runs the UDF twice.
    return map_batch.asNondeterministic()(column)


def add_columns_by_slice(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], pa.RecordBatch],
    added_schema: pa.Schema,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of ``input_col`` and add the ``added_schema`` columns, replacing any of the same name.

    Unlike ``map_slices``, this streams results to Spark slice by slice, so they can be much larger than the input.
    """
    nested_df = df.drop(*added_schema.names).select(struct("*").alias("row"))

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in iter_slices(batch["row"].field(input_col), limit):
                results = func(chunk).select(added_schema.names).cast(added_schema)
                yield pa.record_batch(
                    [batch["row"].slice(offset, len(chunk)), *results.columns],
                    ["row", *added_schema.names],
                )
                offset += len(chunk)
        release_memory()

    schema = StructType([*nested_df.schema, *from_arrow_schema(added_schema)])
    return nested_df.mapInArrow(append_columns, schema).select(
        "row.*", *added_schema.names
    )


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets delimiting each list in ``lists.flatten()``. Nulls are treated as empty lists."""
    return np.append(0, pc.list_value_length(lists).fill_null(0).to_numpy().cumsum())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
