"""Job market breakdowns by company type, location, level, role and skill. Inputs are cleaned postings.

Functions that read skill columns expect postings with their feature columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    inline,
    inline_outer,
    isnotnull,
    lit,
    mode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from jobloom.functions import experience
from jobloom.functions.classify import UNKNOWN_LEVEL
from jobloom.functions.columns import flag, string_array_literal
from jobloom.functions.places import OTHER_CITIES
from jobloom.operators.correlation import (
    linear_fit_aggregates,
    pearson_matrix,
    spearman_matrix,
)
from jobloom.operators.dendrogram import MERGE_SCHEMA, average_linkage
from jobloom.operators.distributions import density_curves
from jobloom.operators.quantiles import MEDIAN, quantiles, value_counts
from jobloom.operators.ranking import (
    collapse_rare_categories,
    get_most_frequent_values,
    with_row_number,
)
from jobloom.operators.sampling import sample_rows
from jobloom.operators.tallies import (
    MISSING,
    create_literal_df,
    count_categories,
    fill_missing_cells,
)
from jobloom.schemas import FAMILY_FLAGS
from jobloom.scratch import checkpoint

# The largest hubs, largest first.
MAIN_CITIES = ("Ho Chi Minh", "Ha Noi", "Da Nang")
# The levels shown in charts, in career order.
CHARTED_LEVELS = (*experience.SENIORITY_LEVELS, "Manager")
NUMERIC_FEATURES = (
    "experience_years",
    "skills_count",
    "requires_english",
    *FAMILY_FLAGS,
)

CATEGORY_LIMITS = {"location": 10, "job_title_group": 12}
MAX_NAMED_ROLES = 8
OTHER_ROLE = "Other"
TOP_ROLES = 6
TOP_FRAMEWORKS = 8
CURVE_POINTS = 200
MIN_SHOWN_CORRELATION = 0.10


def position_in(labels: tuple[str, ...], label: Column) -> Column:
    """Return the 1-based position of ``label`` in ``labels``, or 0 if it is absent."""
    return array_position(string_array_literal(labels), label).cast("int")


def category_counts(postings: DataFrame) -> DataFrame:
    """Count postings by source, location, level, role family and company type, ranked by count within each field."""
    category_columns = {
        name: coalesce(name, lit(MISSING))
        for name in ("location", "level", "job_title_group", "company_type")
    }
    counts_df = count_categories(
        postings, {"source": col("source"), **category_columns}
    ).dropna()
    ranked_df = with_row_number(
        counts_df, ["field"], [desc("row_count"), "category"], "position"
    )
    for field, limit in CATEGORY_LIMITS.items():
        ranked_df = ranked_df.filter(
            (col("field") != field) | (col("position") <= limit)
        )
    return ranked_df.select(
        "field",
        "category",
        col("row_count").alias("postings"),
        col("position").cast("int"),
    )


def remote_by_city(postings: DataFrame) -> DataFrame:
    """Compute the distribution of work modes in each of the main cities."""
    counts_df = (
        postings.filter(col("location").isin(*MAIN_CITIES))
        .groupBy("location", "remote_option")
        .count()
    )
    return fill_missing_cells(
        counts_df, "location", "remote_option", "count"
    ).selectExpr(
        "location",
        "remote_option",
        "count AS postings",
        "count / total AS ratio",
        "count / total * 100 AS ratio_pct",
    )


def role_level_crosstab(postings: DataFrame) -> DataFrame:
    """Count postings by role family and level, collapsing rare families into one category."""
    counts_df = checkpoint(postings.groupBy("job_title_group", "level").count())
    role_view = collapse_rare_categories(
        counts_df, "job_title_group", MAX_NAMED_ROLES, OTHER_ROLE, col("count")
    ).alias("role_view")
    collapsed_df = counts_df.groupBy(role_view, "level").agg(
        F.sum("count").alias("postings")
    )
    return fill_missing_cells(
        collapsed_df, "role_view", "level", "postings"
    ).selectExpr("role_view", "level", "postings", "postings / total AS share_of_role")


def sample_for_plotting(
    postings: DataFrame, size: int = 400, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample, collapsing role families that are rare in the sample into one category."""
    sample_df = checkpoint(
        sample_rows(
            postings.select("job_id", "level", "job_title_group"), "job_id", size, seed
        )
    )
    return sample_df.withColumn(
        "role_view",
        collapse_rare_categories(
            sample_df, "job_title_group", MAX_NAMED_ROLES, OTHER_ROLE
        ),
    )


def city_profile(features: DataFrame) -> DataFrame:
    """Summarize volume, salary, seniority, outsourcing and skills for each main city, remote jobs and all others."""
    segment = (
        when(col("remote_option") == "remote", "Remote")
        .when(col("location").isin(*MAIN_CITIES), col("location"))
        .otherwise(OTHER_CITIES)
    )
    jobs_df = checkpoint(
        features.select(
            segment.alias("segment"),
            "salary_avg",
            "level",
            "company_type",
            "has_ai",
            "skill_domain",
        )
    )
    segment_stats_df = jobs_df.groupBy("segment").agg(
        count("*").alias("postings"),
        avg(flag(col("level") == "Senior")).alias("senior_share"),
        avg(flag(col("company_type") == "Outsource")).alias("outsource_share"),
        avg("has_ai").alias("ai_share"),
        mode("skill_domain", deterministic=True).alias("top_domain"),
    )
    median_salary_df = quantiles(
        value_counts(jobs_df, ["segment"], col("salary_avg")), ["segment"], MEDIAN
    )
    return segment_stats_df.join(median_salary_df, "segment", "left").selectExpr(
        "segment",
        "postings",
        "median AS median_salary",
        "senior_share",
        "outsource_share",
        "ai_share",
        "top_domain",
    )


def level_profile(features: DataFrame) -> DataFrame:
    """Compute posting counts, mean experience, mean skill count and median salary for each level.

    Postings are counted overall and for each of the two largest cities.
    """
    jobs_df = checkpoint(
        features.select(
            "level", "location", "experience_years", "skills_count", "salary_avg"
        )
    )
    level_stats_df = jobs_df.groupBy("level").agg(
        count("*").alias("postings"),
        count_if(col("location") == "Ho Chi Minh").alias("in_ho_chi_minh"),
        count_if(col("location") == "Ha Noi").alias("in_ha_noi"),
        avg("experience_years").alias("avg_experience"),
        avg("skills_count").alias("avg_skills"),
    )
    median_salary_df = quantiles(
        value_counts(jobs_df, ["level"], col("salary_avg")),
        ["level"],
        {"median_salary": 0.5},
    )
    return level_stats_df.join(median_salary_df.drop("n"), "level", "left")


def of_listed_levels(postings: DataFrame) -> DataFrame:
    """Filter to postings with a level included in ``level_skill_matrix``."""
    return postings.filter(col("level").isin(*CHARTED_LEVELS, UNKNOWN_LEVEL))


def with_a_role(postings: DataFrame) -> DataFrame:
    """Filter to postings with a role family, which are eligible for ``role_framework_flows``."""
    return postings.filter(isnotnull("job_title_group"))


def with_a_role_and_years(postings: DataFrame) -> DataFrame:
    """Filter to postings with a role family and experience_years, as used by ``breadth_fit_by_role``."""
    return with_a_role(postings).filter(isnotnull("experience_years"))


def level_skill_matrix(features: DataFrame) -> DataFrame:
    """Compute the share of postings that require each technical skill family and English, per level."""
    flag_columns = [
        name
        for name in (*FAMILY_FLAGS, "requires_english")
        if name not in ("has_backend", "has_frontend")
    ]
    level_order = position_in((*CHARTED_LEVELS, UNKNOWN_LEVEL), col("level")).alias(
        "level_order"
    )
    aggregates = count("*").alias("postings"), *(
        avg(name).alias(name) for name in flag_columns
    )
    return (
        of_listed_levels(features)
        .groupBy("level")
        .agg(*aggregates)
        .select("level", level_order, "postings", *flag_columns)
    )


def role_framework_flows(features: DataFrame) -> DataFrame:
    """Count postings per pair of top role family and top framework, with node indices for a Sankey diagram."""
    node_columns = ("job_title_group", "main_framework")
    flows_df = checkpoint(
        features.select(*node_columns)
        .dropna()
        .groupBy(*node_columns)
        .agg(count("*").alias("postings"))
    )
    roles = get_most_frequent_values(
        flows_df, "job_title_group", TOP_ROLES, col("postings")
    )
    frameworks = get_most_frequent_values(
        flows_df, "main_framework", TOP_FRAMEWORKS, col("postings")
    )
    top_flows_df = flows_df.filter(
        col("job_title_group").isin(roles) & col("main_framework").isin(frameworks)
    )
    sorted_flows_df = top_flows_df.agg(
        sort_array(
            collect_list(struct(-col("postings"), *node_columns, "postings"))
        ).alias("flows")
    )
    sources, targets = (array_distinct(f"flows.{column}") for column in node_columns)
    return sorted_flows_df.select("flows", inline("flows")).select(
        *node_columns,
        "postings",
        (array_position(sources, col("job_title_group")) - 1)
        .cast("int")
        .alias("source_node"),
        (array_position(targets, col("main_framework")) - 1 + F.size(sources))
        .cast("int")
        .alias("target_node"),
    )


def experience_density(postings: DataFrame) -> DataFrame:
    """Estimate density curves of required experience by level in the two largest cities."""
    keys = ["location", "level"]
    filtered_df = postings.filter(
        col("location").isin(*MAIN_CITIES[:2])
        & col("level").isin(*experience.SENIORITY_LEVELS)
    )
    curves_df = density_curves(
        value_counts(filtered_df, keys, col("experience_years")), keys, CURVE_POINTS
    )
    return curves_df.select(
        *keys, "point", col("at").alias("years"), "density", "bandwidth"
    )


def breadth_fit_by_role(features: DataFrame) -> DataFrame:
    """Fit a linear regression of skills_count on experience_years for each of the top role families."""
    return (
        with_a_role_and_years(features)
        .groupBy("job_title_group")
        .agg(
            count("*").alias("postings"),
            *linear_fit_aggregates(col("experience_years"), col("skills_count")),
        )
        .orderBy(desc("postings"), "job_title_group")
        .limit(TOP_ROLES)
    )


def feature_spearman(features: DataFrame) -> DataFrame:
    """Compute Spearman correlations of the numeric features. shown_rho is null for weak correlations."""
    matrix_df = spearman_matrix(features, NUMERIC_FEATURES).withColumnsRenamed(
        {"n": "postings", "r": "rho"}
    )
    return matrix_df.withColumn(
        "shown_rho", when(F.abs("rho") >= MIN_SHOWN_CORRELATION, col("rho"))
    )


def feature_dendrogram(features: DataFrame) -> DataFrame:
    """Cluster features hierarchically by their Spearman correlation vectors, excluding constant features."""
    correlation_rows = (
        feature_spearman(features)
        .select("feature_a", "feature_b", "rho")
        .take(len(NUMERIC_FEATURES) ** 2)
    )
    rho = {
        (feature_a, feature_b): value
        for feature_a, feature_b, value in correlation_rows
    }
    names = [name for name in NUMERIC_FEATURES if rho[name, name] is not None]
    merges = average_linkage(
        {
            feature_a: [rho[feature_a, feature_b] or 0 for feature_b in names]
            for feature_a in names
        }
    )
    return create_literal_df(features.sparkSession, merges, MERGE_SCHEMA)


def numeric_pearson(features: DataFrame) -> DataFrame:
    """Compute Pearson correlations of the numeric features and the three salary columns."""
    columns = (*NUMERIC_FEATURES, "salary_min", "salary_max", "salary_avg")
    return pearson_matrix(features, columns).withColumnRenamed("n", "postings")


def market_change(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two snapshots' posting counts, shares and median salaries per skill, level, location and company type.

    Requires skills_extracted. Null is treated as its own category. A category missing from a snapshot has a count
    of zero there, and an empty snapshot has null shares.
    """
    fields = ("level", "location", "company_type")
    old_df, new_df = (
        df.select(lit(name).alias("side"), "skills_extracted", *fields, "salary_avg")
        for name, df in (("old", old_df), ("new", new_df))
    )

    def build_entry(field: str, category: Column) -> Column:
        return struct(lit(field).alias("field"), category.alias("category"))

    skills = transform("skills_extracted", lambda skill: build_entry("skill", skill))
    entries = inline_outer(
        concat(skills, array(*(build_entry(field, col(field)) for field in fields)))
    )
    keys = ["side", "field", "category"]
    counts_df = checkpoint(
        old_df.union(new_df)
        .select("side", entries, col("salary_avg").alias("value"))
        .groupBy(*keys, "value")
        .agg(count("*").alias("weight"))
    )
    totals = dict(
        counts_df.filter(col("field") == "level").groupBy("side").sum("weight").take(2)
    )
    counts_and_medians_df = counts_df.unionByName(
        quantiles(counts_df.dropna(subset="value"), keys, MEDIAN),
        allowMissingColumns=True,
    )

    def count_postings(side: str) -> Column:
        return coalesce(F.sum(when(col("side") == side, col("weight"))), lit(0))

    def compute_share(side: str) -> Column:
        return try_divide(count_postings(side), lit(totals.get(side, 0)))

    sides = ("old", "new")
    return counts_and_medians_df.groupBy("field", "category").agg(
        *(count_postings(side).alias(f"{side}_postings") for side in sides),
        *(compute_share(side).alias(f"{side}_share") for side in sides),
        (compute_share("new") - compute_share("old")).alias("share_change"),
        *(
            F.max(when(col("side") == side, col("median"))).alias(
                f"{side}_median_salary"
            )
            for side in sides
        ),
    )
