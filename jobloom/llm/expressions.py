"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    reverse,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from jobloom.functions.columns import let


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8, which Python cannot decode, replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields as columns, overwriting any of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: df[temp_col][field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def build_struct(**fields: Column) -> Column:
    """Build a struct from the named fields, in argument order."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _powers_of_two(limit: Column) -> Column:
    """Return the array 1, 2, 4, ..., ending at the first power of two that is at least ``limit``."""
    exponents = sequence(lit(0), ceil(log2(greatest(limit, lit(1)))).cast("int"))
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search.

    Both arguments are evaluated at every step, so they should be column references, literals or bound by ``let``.
    """
    return aggregate(
        reverse(_powers_of_two(size(sorted_array))),
        lit(0),
        lambda acc, step: when(
            get(sorted_array, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, in O(n log n) steps."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(x, get(acc, i - stride))).otherwise(
                x
            ),
        )

    return let(
        values, lambda array: aggregate(_powers_of_two(size(array)), array, scan_step)
    )


def shingle_hashes(tokens: Column, shingle_size: int) -> Column:
    """Return the 64-bit hash of each shingle, in order. An array shorter than ``shingle_size`` is a single shingle."""

    def hash_shingles(array: Column) -> Column:
        starts = sequence(lit(0), greatest(size(array) - shingle_size, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(array, start + i) for i in range(shingle_size))
            ),
        )

    return let(tokens, hash_shingles)
