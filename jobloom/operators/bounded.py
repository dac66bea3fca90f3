"""Size limits for every broadcast, single-task step and collect in the library."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

ROWS_PER_TASK = "spark.jobloom.rowsPerTask"
BROADCAST_BYTES = "spark.jobloom.broadcastBytes"
MODEL_CATEGORIES = "spark.jobloom.modelCategories"
WHOLE_FILE_BYTES = "spark.jobloom.wholeFileBytes"
EXTRA_CSV_COLUMNS = "spark.jobloom.extraCsvColumns"
INLINE_RULES = "spark.jobloom.inlineRules"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may process. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a table's measured size. Larger tables use a shuffle join."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


def whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a CSV or JSON file read by a single task. Larger files are split across tasks."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(8 << 20)))


def get_max_extra_csv_columns(spark: SparkSession) -> int:
    """Return the maximum number of unknown CSV headers that get their own columns. The rest share one column."""
    return int(spark.conf.get(EXTRA_CSV_COLUMNS, "500"))


def get_max_inline_rules(spark: SparkSession) -> int:
    """Return the maximum number of rule phrases to inline as a query plan literal. Larger rule tables use an index."""
    return int(spark.conf.get(INLINE_RULES, "1000"))


def get_max_model_categories(spark: SparkSession) -> int:
    """Return the maximum number of category values in a model. Every process holds the model, so this bounds memory use."""
    return int(spark.conf.get(MODEL_CATEGORIES, "250000"))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with a minimum of one."""
    return max(1, -(-row_count // rows_per_task(spark)))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"The {description} has more than {limit:,} rows.")
    return rows
