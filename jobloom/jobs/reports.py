"""Run the job market and emergency-call analyses end to end, writing the source table for each chart."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, isnull, lit

from jobloom.functions.columns import nested_literal
from jobloom.jobs.result import JobResult
from jobloom.operators.profiles import non_null_counts
from jobloom.plans import calls, cleaning, demand, market, pay
from jobloom.plans.segments import Segmentation
from jobloom.plans.skills import SEARCHED_COLUMNS, with_skill_features, with_skills
from jobloom.schemas import CALL_COLUMNS
from jobloom.scratch import stage_as_parquet
from jobloom.session import run_concurrently
from jobloom.sources.rules import RuleBook
from jobloom.sources.tables import OutputFolder

MARKET_TABLES = {
    "feature_spearman": market.feature_spearman,
    "salary_experience_fit": pay.salary_experience_fit,
    "salary_boxplots": pay.salary_boxplots,
    "salary_histogram": pay.salary_histogram,
    "salary_median_by_role": pay.salary_median_by_role,
    "experience_density": market.experience_density,
    "role_framework_flows": market.role_framework_flows,
    "category_counts": market.category_counts,
    "remote_by_city": market.remote_by_city,
    "breadth_fit_by_role": market.breadth_fit_by_role,
    "level_skill_matrix": market.level_skill_matrix,
    "top_skills": demand.top_skills,
    "skill_hotness": demand.skill_hotness,
}

CALL_TABLES = {
    "call_totals": calls.reason_totals,
    "call_time_features": calls.time_features,
    "call_top_places": calls.top_places,
    "call_reason_calendar": calls.reason_calendar,
    "call_monthly_trend": calls.monthly_trend,
    "call_daily_counts": calls.daily_counts,
    "call_weekday_hour_matrix": calls.weekday_hour_matrix,
    "call_weekday_month_matrix": calls.weekday_month_matrix,
}


def write_market_report(
    postings: DataFrame,
    rules: RuleBook,
    output: OutputFolder,
    months: tuple[str, str] = (demand.EARLIER_MONTH, demand.LATER_MONTH),
) -> JobResult:
    """Write the market tables for cleaned postings and return the size of each input and output table.

    Skills are extracted once, and both cluster tables use the same fitted model. Skill growth is
    measured from the first to the second of ``months``, each formatted as YYYY-MM.
    """
    plans = {
        **MARKET_TABLES,
        "skill_hotness": lambda df: demand.skill_hotness(df, *months),
    }
    full_features = with_skill_features(postings, rules.vocabulary)
    features = stage_as_parquet(full_features.drop(*SEARCHED_COLUMNS))

    def write_cluster_tables() -> dict[str, DataFrame]:
        segmentation = Segmentation(features)
        segmentation.fit()
        return output.write_all(
            {
                "cluster_profiles": segmentation.profiles,
                "cluster_map": segmentation.cluster_map,
            }
        )

    def write_chart_tables() -> dict[str, DataFrame]:
        return output.write_all(
            {name: partial(plan, features) for name, plan in plans.items()}
        )

    cluster_tables, chart_tables = run_concurrently(
        output.spark, write_cluster_tables, write_chart_tables
    )
    inputs = {
        "cleaned": postings,
        "features": full_features,
        "salaried": cleaning.salaried(postings),
    }
    table_sizes = _summarize_table_sizes(
        output.spark, {**inputs, **chart_tables, **cluster_tables}
    )
    return JobResult(table_sizes, {"tables": len(chart_tables) + len(cluster_tables)})


def _summarize_table_sizes(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each table's row and column counts in a single Spark job.

    Each table contributes a metadata row with its column count, so empty tables are still listed.
    """
    column_counts = nested_literal(
        {name: len(df.columns) for name, df in tables.items()}, "map<string,int>"
    )
    metadata = spark.range(0, 1, 1, 1).select(
        explode(column_counts).alias("dataset", "width")
    )
    tagged_rows = reduce(
        DataFrame.union,
        (df.select(lit(name), lit(None)) for name, df in tables.items()),
        metadata,
    )
    row_count = count_if(isnull("width")).alias("row_count")
    return tagged_rows.groupBy("dataset").agg(
        row_count, F.max("width").alias("column_count")
    )


def write_change_report(
    records: DataFrame, baseline: DataFrame, rules: RuleBook, output: OutputFolder
) -> JobResult:
    """Clean a new crawl's raw records and write ``market_change``, comparing them with cleaned baseline postings."""
    current = cleaning.clean(cleaning.prepare_raw(records), rules)
    snapshots = (
        with_skills(snapshot, rules.vocabulary) for snapshot in (baseline, current)
    )
    report = output.write("market_change", market.market_change(*snapshots))
    return JobResult(report, {"categories": report.count()})


def write_call_report(call_log: DataFrame, output: OutputFolder) -> JobResult:
    """Write the emergency-call analysis tables and return the totals per reason.

    The job metrics are the non-null counts of each column.
    """
    enriched_calls = calls.with_time_features(call_log)
    builders = {
        name: partial(plan, enriched_calls) for name, plan in CALL_TABLES.items()
    }
    tables = output.write_all(
        {**builders, "call_column_counts": partial(non_null_counts, call_log)}
    )
    counts = (
        tables["call_column_counts"]
        .select("column_name", "non_null")
        .take(len(CALL_COLUMNS))
    )
    return JobResult(tables["call_totals"], dict(counts))
