"""Running totals, row numbering and top-k selection that never sort an entire large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from jobloom.functions.columns import named
from jobloom.operators.bounded import compute_task_count
from jobloom.scratch import checkpoint, checkpoint_with_count

Order = Sequence[Column | str]


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Order, weight: Column
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` per group sorted by ``order_by``, and the group's ``total``.

    Input too large to sort in one task is range-partitioned. Each partition sums its own rows, and a
    group that spans several partitions is offset by its subtotals from the earlier ones.
    """

    def build_window_sums(
        amount: Column | str, partition_cols: Sequence[str], sort_cols: Order
    ) -> dict[str, Column]:
        group_window = Window.partitionBy(*partition_cols)
        running_window = group_window.orderBy(*sort_cols).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            "running": F.sum(amount).over(running_window),
            "total": F.sum(amount).over(group_window),
        }

    df, row_count = checkpoint_with_count(df)
    num_partitions = compute_task_count(df.sparkSession, row_count)
    if num_partitions == 1:
        return df.withColumns(build_window_sums(weight, keys, order_by))

    # Range boundaries are sampled, so checkpoint to ensure that both consumers below see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(num_partitions, *keys, *order_by).withColumns(
            {"_range": spark_partition_id(), "_group": struct(*keys)}
        )
    )
    # Only a partition's first and last groups can cross its boundaries, so this has at most two rows per partition.
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(weight).alias("own"))
        .withColumns(build_window_sums("own", ["_group"], ["_range"]))
        .filter(col("total") != col("own"))
        .selectExpr(
            "_group", "_range", "running - own AS _before", "total - own AS _elsewhere"
        )
    )
    local_sums = build_window_sums(weight, ["_group", "_range"], order_by)
    return (
        partitioned.join(broadcast(offsets), ["_group", "_range"], "left")
        .withColumns(
            {
                "running": local_sums["running"] + coalesce("_before", lit(0)),
                "total": local_sums["total"] + coalesce("_elsewhere", lit(0)),
            }
        )
        .drop("_group", "_range", "_before", "_elsewhere")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a one-based row number within each group. Scales to groups of any size."""
    return (
        with_running_total(df, keys, order_by, lit(1))
        .withColumnRenamed("running", output_col)
        .drop("total")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their ``position``.

    Spark also applies this limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def top_ranked(df: DataFrame, size: str, label: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``size`` with their ``position``, breaking ties by ascending ``label``."""
    top_rows = df.orderBy(desc(size), label).limit(k)
    entry = struct(-col(size), col(label), struct(*df.columns).alias("row"))
    ranked = top_rows.agg(sort_array(collect_list(entry)).alias("ranked"))
    return ranked.select(posexplode("ranked.row")).select(
        "col.*", (col("pos") + 1).alias("position")
    )


def get_most_frequent_values(
    df: DataFrame, column: str, k: int, weight: Column | None = None
) -> list:
    """Return a column's top ``k`` non-null values by descending frequency, breaking ties by ascending value."""
    frequency = count("*") if weight is None else F.sum(weight)
    frequencies = (
        df.filter(col(column).isNotNull()).groupBy(column).agg(frequency.alias("_size"))
    )
    return [row[column] for row in frequencies.orderBy(desc("_size"), column).take(k)]


def collapse_rare_categories(
    df: DataFrame, column: str, k: int, other_label: str, weight: Column | None = None
) -> Column:
    """Keep the ``k`` most frequent values of ``column`` and replace the rest, including nulls, with ``other_label``."""
    return when(
        col(column).isin(get_most_frequent_values(df, column, k, weight)), col(column)
    ).otherwise(other_label)


def with_content_key(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique, deterministic string key made of the row's content hash and its number among identical rows.

    Results based on this key are independent of storage layout, partitioning and row order.
    """
    content_hash = md5(to_json(struct(*map(named, sorted(df.columns)))))
    hashed = df.select(struct("*"), content_hash, monotonically_increasing_id()).toDF(
        "row", "content", "place"
    )
    numbered = with_row_number(hashed, ["content"], ["place"], "copy")
    return numbered.select("row.*", concat_ws("-", "content", "copy").alias(output_col))
