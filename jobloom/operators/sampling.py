"""Deterministic sampling. Rows are ordered by a seeded hash of their key, so results do not depend on storage order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from jobloom.operators.bounded import rows_per_task

_BITS_PER_STEP = 12


def _draw(key: str, seed: int) -> Column:
    return xxhash64(key, lit(seed))


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or return all rows if there are fewer. ``key`` must be unique."""
    return df.orderBy(_draw(key, seed), key).limit(size)


def holdout_condition(df: DataFrame, key: str, fraction: Fraction, seed: int) -> Column:
    """Return a predicate matching exactly ceil(``fraction`` * n) of the n rows in ``df``. ``key`` must be unique.

    The rows with the lowest hashes are selected. The cutoff is found without a global sort by building
    a histogram of hash prefixes and refining only the bucket that contains the cutoff.
    """
    key_hash = _draw(key, seed)
    candidates = df.select(key_hash.alias("draw"), key)
    remaining = None
    for shift in range(64 - _BITS_PER_STEP, -1, -_BITS_PER_STEP):
        leading_bits = shiftright("draw", shift)
        buckets = sorted(
            candidates.groupBy(leading_bits).count().take(1 << _BITS_PER_STEP)
        )
        if remaining is None:
            remaining = math.ceil(fraction * sum(size for _, size in buckets))
        if not remaining:
            return lit(False)
        for bucket, size in buckets:
            if remaining <= size:
                break
            remaining -= size
        candidates = candidates.filter(leading_bits == bucket)
        if size <= rows_per_task(df.sparkSession):
            break
    cutoff_hash, cutoff_key = (
        candidates.orderBy("draw", key).offset(remaining - 1).first()
    )
    return (key_hash < cutoff_hash) | (
        (key_hash == cutoff_hash) & (col(key) <= cutoff_key)
    )
