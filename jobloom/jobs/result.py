"""The return type of batch jobs."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame


class JobResult(NamedTuple):
    """A job's main output table, as stored, and its run metrics for logging."""

    table: DataFrame
    figures: dict[str, Any]
