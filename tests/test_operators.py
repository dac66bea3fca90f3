"""Test generic operators against pandas and NumPy on skewed data, covering single-task and partitioned execution."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from jobloom.operators import (
    correlation,
    distributions,
    profiles,
    quantiles,
    ranking,
    sampling,
    tallies,
    terms,
)
from jobloom.operators.bounded import collect_at_most
from jobloom.operators.joins import join_group_stats
from tests.support import assert_same_rows, collect_column, records


@pytest.fixture(scope="module")
def local():
    """Return a pandas DataFrame with a hot key (half the rows), a null key, a single-row group, ties and NaNs."""
    rng = np.random.default_rng(1)
    x = rng.integers(0, 90, 300).astype(float)
    return pd.DataFrame(
        {
            "id": range(300),
            "key": ["hot"] * 150
            + [None] * 40
            + ["lone"]
            + [f"k{i % 9}" for i in range(109)],
            "x": np.where(rng.random(300) < 0.02, x * 40, x),
            "y": np.where(
                rng.random(300) < 0.3, np.nan, np.rint(x + rng.normal(0, 20, 300))
            ),
            "constant": 0.1,
            "absent": np.nan,
        }
    )


@pytest.fixture(scope="module")
def rows(spark, local):
    data = local.astype(object).where(local.notna(), None).to_dict("records")
    schema = "id int, key string, x double, y double, constant double, absent double"
    return spark.createDataFrame(data, schema).checkpoint()


def groups(local):
    return {
        None if pd.isna(key) else key: group
        for key, group in local.groupby("key", dropna=False)
    }


def test_running_totals_match_pandas(rows, local, limits):
    totals_df = ranking.with_running_total(rows, ["key"], [desc("x"), "id"], col("id"))
    by_key = local.sort_values(["x", "id"], ascending=[False, True]).groupby(
        "key", dropna=False
    )["id"]
    assert totals_df.columns == [*rows.columns, "running", "total"]
    assert (
        collect_column(totals_df, "running", "id")
        == by_key.cumsum().sort_index().tolist()
    )
    assert (
        collect_column(totals_df, "total", "id")
        == by_key.transform("sum").sort_index().tolist()
    )


def test_join_group_stats_returns_each_row_once(rows, local, limits):
    counts_df = rows.groupBy("key").count().where("count > 1")
    joined_df = join_group_stats(
        rows, counts_df, ["key"], group_size="count", spread_by=["id"], how="left"
    )
    expected = local.groupby("key", dropna=False)["id"].transform("size")
    assert collect_column(joined_df, "count", "id") == [
        size if size > 1 else None for size in expected
    ]


def test_hot_key_is_split_across_partitions_when_stats_exceed_broadcast_threshold(
    rows, configure
):
    configure(
        {
            "spark.jobloom.rowsPerTask": 16,
            "spark.jobloom.broadcastBytes": 0,
            "spark.sql.adaptive.enabled": False,
        }
    )
    joined_df = join_group_stats(
        rows, rows.groupBy("key").count(), ["key"], group_size="count", spread_by=["id"]
    )
    assert (
        joined_df.select("key", spark_partition_id())
        .distinct()
        .where("key = 'hot'")
        .count()
        > 3
    )


def test_box_plot_stats_match_pandas(rows, local, limits):
    expected = []
    for key, group in groups(local).items():
        q1, median, q3 = group["x"].quantile([0.25, 0.5, 0.75])
        inliers = group["x"][
            group["x"].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        ]
        whiskers = {
            "whisker_low": min(inliers.min(), q1),
            "whisker_high": max(inliers.max(), q3),
        }
        expected.append(
            {
                "key": key,
                "n": len(group),
                "q1": q1,
                "median": median,
                "q3": q3,
                **whiskers,
                "outliers": len(group) - len(inliers),
            }
        )
    assert_same_rows(
        quantiles.box_plot_stats(
            quantiles.value_counts(rows, ["key"], col("x")), ["key"]
        ),
        expected,
    )


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_correlations_use_pairwise_complete_rows(rows, local, limits, method):
    columns = ["x", "y", "constant", "absent"]
    matrix = local[["x", "y"]].corr(method)
    expected = [
        {
            "feature_a": a,
            "feature_b": b,
            "n": int((local[a].notna() & local[b].notna()).sum()),
            "r": matrix.get(a, {}).get(b),
        }
        for a in columns
        for b in columns
    ]
    assert_same_rows(getattr(correlation, f"{method}_matrix")(rows, columns), expected)


def test_linear_fit_handles_constant_columns(rows):
    assert tuple(
        rows.agg(*correlation.linear_fit_aggregates(col("constant"), col("x"))).first()
    ) == (None, None, None)
    slope, intercept, r2 = rows.agg(
        *correlation.linear_fit_aggregates(col("x"), col("constant"))
    ).first()
    assert (slope, intercept, r2) == (pytest.approx(0), pytest.approx(0.1), None)


def test_histograms_match_numpy(rows, local):
    actual = records(
        distributions.histogram(
            quantiles.value_counts(rows, ["key"], col("x")), ["key"], 8
        )
    )
    expected = []
    for key, group in groups(local).items():
        counts, edges = np.histogram(group["x"], 8)
        expected += [
            {
                "key": key,
                "bin": i,
                "bin_from": edges[i],
                "bin_to": edges[i + 1],
                "row_count": int(count),
            }
            for i, count in enumerate(counts)
        ]
    assert_same_rows(actual, expected)


def test_density_curves_integrate_to_one_and_require_two_values(rows, local):
    curves = pd.DataFrame(
        records(
            distributions.density_curves(
                quantiles.value_counts(rows, ["key"], col("x")), ["key"], 200
            )
        )
    )
    assert set(groups(curves)) == set(groups(local)) - {"lone"}
    for curve in groups(curves.sort_values("point")).values():
        assert np.trapezoid(curve["density"], curve["at"]) == pytest.approx(1, abs=0.01)


def test_holdout_has_exact_size_and_is_independent_of_partitioning(spark, configure):
    ids_df = spark.range(20_001).select(col("id").cast("string"))

    def collect_holdout(df):
        return sorted(
            df.where(sampling.holdout_condition(df, "id", Fraction(1, 5), 42)).collect()
        )

    baseline_holdout = collect_holdout(ids_df)
    configure({"spark.jobloom.rowsPerTask": 1})
    assert len(baseline_holdout) == math.ceil(20_001 / 5)
    assert collect_holdout(ids_df.repartition(3)) == baseline_holdout


def test_top_n_breaks_ties_by_label(spark):
    counts_df = spark.createDataFrame(
        [("b", 2), ("a", 2), ("Z", 2), ("c", 5), (None, 9)], "label string, size int"
    )
    assert collect_column(
        ranking.top_ranked(counts_df.dropna(), "size", "label", 3), "label", "position"
    ) == ["c", "Z", "a"]
    assert ranking.get_most_frequent_values(counts_df, "label", 3, col("size")) == [
        "c",
        "Z",
        "a",
    ]


def test_profiles_and_totals_handle_empty_input(rows):
    empty_df = rows.limit(0)
    assert (
        collect_column(
            profiles.missing_ratios(empty_df), "missing_ratio", "column_name"
        )
        == [None] * 6
    )
    assert (
        collect_column(profiles.summarize(empty_df), "row_count", "column_name")
        == [0] * 6
    )
    assert [
        tuple(row) for row in profiles.describe_text(empty_df.select("key")).collect()
    ] == [("key", 0, 0, None, None)]
    assert [
        tuple(row)
        for row in tallies.with_total_row(empty_df, "key", F.count("*")).collect()
    ] == [(True, None, 0)]


def test_frequent_itemsets_min_support_is_inclusive(spark):
    baskets = [["a", "b", "c"]] * 7 + [["a", "d"]] * 6 + [["e", "a"]] * 7 + [[]] * 680
    itemsets_df = terms.find_frequent_itemsets(
        spark.createDataFrame([(items,) for items in baskets], "items array<string>"),
        "items",
        5,
        100,
    )
    assert {
        "".join(row["items"]): row["is_maximal"] for row in records(itemsets_df)
    } == {
        "ab": False,
        "ac": False,
        "bc": False,
        "abc": True,
        "ae": True,
    }


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "list")) == 5
    with pytest.raises(ValueError, match="more than 4 rows"):
        collect_at_most(spark.range(5), 4, "list")
