"""Skill demand metrics: rankings, combinations, trends and pay. Inputs are postings with skills_extracted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_join,
    avg,
    col,
    count_if,
    create_map,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    months_between,
    size,
    trunc,
    when,
)

from jobloom.functions.dates import month_label
from jobloom.operators.correlation import linear_fit_aggregates
from jobloom.operators.joins import join_group_stats, look_up
from jobloom.operators.quantiles import MEDIAN, quantiles, value_counts
from jobloom.operators.ranking import top_ranked
from jobloom.operators.tallies import row_count, fill_missing_cells
from jobloom.operators.terms import co_occurrences, find_frequent_itemsets
from jobloom.scratch import checkpoint

TOP_SKILLS = 15
MIN_BUNDLE_POSTINGS = 5
BUNDLE_SUPPORT_DENOMINATOR = 100
MIN_SALARIED_POSTINGS = 10
EARLIER_MONTH, LATER_MONTH = "2026-02", "2026-03"


def explode_skills(postings: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per posting and ``skill``, with the given columns."""
    return postings.select("skills_extracted", *columns).withColumn(
        "skill", explode("skills_extracted")
    )


def top_skills(postings: DataFrame, count: int = TOP_SKILLS) -> DataFrame:
    """Return the most in-demand skills with their rank, posting count and share of all postings."""
    skill_counts = (
        explode_skills(postings).groupBy("skill").agg(F.count("*").alias("postings"))
    )
    share = (col("postings") / row_count(postings)).alias("share")
    return top_ranked(skill_counts, "postings", "skill", count).select(
        "skill", "position", "postings", share
    )


def skill_pairs(postings: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift of each skill pair."""
    counts = checkpoint(
        co_occurrences(postings, "skills_extracted").toDF(
            "skill_a", "skill_b", "postings"
        )
    )
    is_self_pair = col("skill_a") == col("skill_b")
    pairs = counts.filter(~is_self_pair)
    skill_counts = counts.filter(is_self_pair).drop("skill_b")
    for suffix in "ab":
        pairs = look_up(
            pairs,
            skill_counts.toDF(f"skill_{suffix}", f"postings_{suffix}"),
            f"skill_{suffix}",
        )
    lift = col("postings") / col("postings_a") / col("postings_b") * row_count(postings)
    return pairs.select(*counts.columns, "postings_a", "postings_b", lift.alias("lift"))


def frequent_skill_sets(postings: DataFrame) -> DataFrame:
    """Find sets of two or more skills with at least 1% support and at least ``MIN_BUNDLE_POSTINGS`` postings."""
    return find_frequent_itemsets(
        postings, "skills_extracted", MIN_BUNDLE_POSTINGS, BUNDLE_SUPPORT_DENOMINATOR
    ).select(
        array_join("items", ", ").alias("skills"),
        size("items").alias("set_size"),
        col("count").alias("postings"),
        "support",
        "is_maximal",
    )


def skill_hotness(
    postings: DataFrame,
    earlier_month: str = EARLIER_MONTH,
    later_month: str = LATER_MONTH,
) -> DataFrame:
    """Return the top skills' frequency, mean experience, growth between two months and bubble size for plotting."""
    month = col("month")
    return (
        explode_skills(
            postings, "experience_years", month_label(col("posted_date")).alias("month")
        )
        .groupBy("skill")
        .agg(
            F.count("*").alias("frequency"),
            avg("experience_years").alias("avg_experience"),
            (count_if(month == later_month) - count_if(month == earlier_month)).alias(
                "growth"
            ),
        )
        .withColumn("bubble_size", F.abs("growth") * 8 + 80)
        .orderBy(desc("frequency"), "skill")
        .limit(TOP_SKILLS)
    )


def dated(postings: DataFrame) -> DataFrame:
    """Filter to postings with a posted_date. Only these count towards the monthly metrics."""
    return postings.filter(isnotnull("posted_date"))


def _monthly_shares(postings: DataFrame) -> DataFrame:
    """Return skill, month (its first day), postings and share for every skill in every month that has postings."""
    monthly = dated(postings).select(
        trunc("posted_date", "month").alias("month"), "skills_extracted"
    )
    # Append a null sentinel skill to every posting to get the monthly totals in the same pass.
    with_sentinel = array_append("skills_extracted", lit(None).cast("string"))
    counts = (
        monthly.select("month", explode(with_sentinel).alias("skill"))
        .groupBy("month", "skill")
        .count()
    )
    # Month has low cardinality, and the skill vocabulary bounds the number of rows per month.
    dense_counts = fill_missing_cells(counts, "month", "skill", "count")
    total = F.max(when(isnull("skill"), col("count"))).over(Window.partitionBy("month"))
    shares = dense_counts.select(
        "skill",
        "month",
        col("count").alias("postings"),
        (col("count") / total).alias("share"),
    )
    return shares.dropna(subset="skill")


def monthly_demand(postings: DataFrame) -> DataFrame:
    """Return each skill's monthly posting count, market share and month-over-month change in postings."""
    skill_window = Window.partitionBy("skill").orderBy("month")
    is_consecutive_month = lag("month").over(skill_window) == add_months("month", -1)
    change = when(
        is_consecutive_month, col("postings") - lag("postings").over(skill_window)
    )
    return (
        _monthly_shares(postings)
        .withColumn("change", change)
        .withColumn("month", month_label(col("month")))
    )


def demand_forecast(postings: DataFrame) -> DataFrame:
    """Fit a linear trend to each skill's monthly shares and forecast its share for the next month."""
    elapsed_months = months_between(
        "month", F.min("month").over(Window.partitionBy("skill"))
    )
    fit_df = (
        _monthly_shares(postings)
        .withColumn("elapsed", elapsed_months)
        .groupBy("skill")
        .agg(
            F.count("*").cast("int").alias("months"),
            *linear_fit_aggregates(col("elapsed"), col("share")),
            month_label(add_months(F.max("month"), 1)).alias("next_month"),
            (F.max("elapsed") + 1).alias("next_elapsed"),
        )
    )
    trend = col("intercept") + col("slope") * col("next_elapsed")
    forecast = when(trend < 0, 0.0).when(trend > 1, 1.0).otherwise(trend)
    return fit_df.select(
        "skill",
        "months",
        "slope",
        "intercept",
        "next_month",
        forecast.alias("forecast_share"),
    )


def skill_pay(postings: DataFrame) -> DataFrame:
    """Compute each skill's median salary and the median ratio of its salaries to the median for the same level."""
    salaried = postings.filter(isnotnull("salary_avg"))
    level_medians = quantiles(
        value_counts(salaried, ["level"], col("salary_avg")), ["level"], MEDIAN
    )
    salary_counts = (
        explode_skills(salaried, "level", "salary_avg")
        .groupBy("skill", "level", "salary_avg")
        .count()
    )
    measures = create_map(
        lit("salary"), "salary_avg", lit("ratio"), col("salary_avg") / col("median")
    )
    measure_counts = (
        join_group_stats(
            salary_counts,
            level_medians,
            ["level"],
            group_size="n",
            spread_by=["skill", "salary_avg"],
        )
        .select("skill", "count", explode(measures).alias("measure", "value"))
        .groupBy("skill", "measure", "value")
        .agg(F.sum("count").alias("weight"))
    )
    medians = (
        F.max(when(col("measure") == name, col("median"))).alias(f"median_{name}")
        for name in ("salary", "ratio")
    )
    return (
        quantiles(measure_counts, ["skill", "measure"], MEDIAN)
        .filter(col("n") >= MIN_SALARIED_POSTINGS)
        .groupBy("skill", col("n").alias("salaried"))
        .agg(*medians)
    )
