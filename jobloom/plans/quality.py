"""Data quality reports that compare prepared raw records with the cleaned table.

Some reports take the output of ``cleaning.parse`` so that a job need not read and normalise the records again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_count,
    bit_or,
    broadcast,
    bround,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    getbit,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    struct,
    substring_index,
    try_divide,
    when,
)

from jobloom.functions import classify, dates
from jobloom.functions.columns import flag
from jobloom.functions.text import is_not_blank, slug
from jobloom.operators.distributions import histogram
from jobloom.operators.profiles import missing_ratios
from jobloom.operators.quantiles import value_counts
from jobloom.operators.ranking import top_per_group
from jobloom.operators.rule_index import with_matching_rules
from jobloom.operators.tallies import (
    fill_missing_label,
    row_count,
    count_categories,
    with_total_row,
)
from jobloom.plans import normalize
from jobloom.schemas import RAW_COLUMNS
from jobloom.scratch import checkpoint
from jobloom.sources.rules import RuleBook

TOP_RAW_TITLES = 25
TOP_LOCATION_LABELS = 8
LONG_LOCATION_LABEL = 25
HISTOGRAM_BINS = 30

# To be usable for analysis, a crawl needs more than MIN_ROWS rows and at least MIN_FIELDS populated fields.
MIN_ROWS = 1_000
MIN_FIELDS = 5


def summarise_cleaning(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return the eleven summary metrics of a cleaning run as (metric, value) rows."""
    label_columns = ("location", "location_bucket", "job_title_group", "level")
    totals = cleaned.agg(
        count("*").alias("clean_rows"),
        count_if(col("has_salary") == 1).alias("rows_with_salary"),
        *(count_distinct(name).alias(f"unique_{name}s") for name in label_columns),
        count_if(col("is_multi_location") == 1).alias("multi_location_rows"),
        count_if(col("company_type_inferred") == 1).alias("company_type_inferred_rows"),
    )
    metrics = totals.select(row_count(raw).alias("raw_rows"), "*").withColumns(
        {
            "dropped_rows": col("raw_rows") - col("clean_rows"),
            "salary_coverage": bround(try_divide("rows_with_salary", "clean_rows"), 4),
        }
    )
    return metrics.unpivot([], None, "metric", "value")


def count_salary_repairs(parsed: DataFrame) -> DataFrame:
    """Count records with a salary per source, and those whose bounds were swapped, imputed or nulled as invalid."""
    has_amount = isnotnull("amount_min") | isnotnull("amount_max")
    return parsed.groupBy("source").agg(
        count("*").alias("raw_rows"),
        count_if(has_amount).alias("quoted"),
        count_if(has_amount & isnull("amount_currency")).alias("without_currency"),
        count_if("salary_swapped").alias("swapped"),
        F.sum("salary_is_estimated").alias("one_sided"),
        count_if("salary_invalid").alias("invalid"),
        F.sum("has_salary").alias("usable"),
    )


def compare_missingness(parsed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return each column's missing value ratio before and after cleaning."""
    flags = (
        when(getbit("stated", lit(bit)) == 1, True).alias(name)
        for bit, name in enumerate(RAW_COLUMNS)
    )
    before = missing_ratios(parsed.select(*flags, "source", "crawl_date")).toDF(
        "column_name", "missing_ratio_raw"
    )
    after = missing_ratios(cleaned).toDF("column_name", "missing_ratio_clean")
    return before.join(after, "column_name", "full")


def compare_category_counts(parsed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count records by location, work mode, level and role before and after deduplication."""
    before = count_categories(
        parsed,
        {
            "location": fill_missing_label(array_join("location_list", " | ")),
            "remote_option": col("remote_option"),
            "level": fill_missing_label(col("level")),
        },
    )
    clean_fields = {
        "location": "location_bucket",
        **{name: name for name in ("remote_option", "level", "job_title_group")},
    }
    after = count_categories(
        cleaned,
        {
            field: fill_missing_label(col(column))
            for field, column in clean_fields.items()
        },
    )
    titles = count_categories(
        parsed, {"job_title_group": fill_missing_label(col("job_title"))}
    )
    stages = {
        "raw": before,
        "clean": after,
        f"raw_title_top{TOP_RAW_TITLES}": titles.orderBy(
            desc("row_count"), "category"
        ).limit(TOP_RAW_TITLES),
    }
    stage_counts = (
        counts.select("field", lit(stage).alias("stage"), "category", "row_count")
        for stage, counts in stages.items()
    )
    return reduce(DataFrame.union, stage_counts)


def find_anomalies(cleaned: DataFrame) -> DataFrame:
    """Return postings that the rules handled poorly, capped per anomaly type, for manual review."""
    checks = (
        (
            "long_location_label",
            length("location") > LONG_LOCATION_LABEL,
            concat("location_raw", lit(" -> "), "location"),
            20,
        ),
        (
            "unknown_level",
            col("level") == classify.UNKNOWN_LEVEL,
            col("experience_raw"),
            20,
        ),
        (
            "other_it_role",
            col("job_title_group") == classify.OTHER_ROLES,
            lit("Review title taxonomy"),
            30,
        ),
    )
    check_results = (
        when(
            failed,
            struct(
                lit(name).alias("anomaly_type"),
                detail.alias("detail"),
                lit(limit).alias("list_size"),
            ),
        )
        for name, failed, detail, limit in checks
    )
    anomalies = cleaned.select(
        "job_id", "job_title", inline(array_compact(array(*check_results)))
    )
    ranked = top_per_group(
        anomalies, ["anomaly_type"], ["job_id"], max(limit for *_, limit in checks)
    )
    return ranked.filter(col("position") <= col("list_size")).select(
        "anomaly_type", "job_id", "job_title", "detail"
    )


def role_rule_coverage(raw: DataFrame, rules: RuleBook) -> DataFrame:
    """Count each role rule's matches (``matched``) and first matches (``decided``) among records with a title."""
    search_text = classify.build_role_search_text(
        *(slug(col(name)) for name in normalize.ROLE_TEXT_COLUMNS)
    )
    with_title = raw.filter(is_not_blank(col("job_title")))
    rules_df = rules.table("role_rules")
    if rules.is_large("role_rules"):
        matches = with_matching_rules(
            with_title, search_text, rules_df.withColumn("min_hits", lit(1)), "fired"
        )
        matched_priorities = matches.select(col("fired.priority").alias("firing"))
    else:
        matched_priorities = with_title.select(
            classify.get_matching_role_priorities(search_text, rules.roles).alias(
                "firing"
            )
        )
    all_rules = rules_df.select("priority", "label")
    return (
        matched_priorities.select(posexplode("firing").alias("place", "priority"))
        .unionByName(all_rules, allowMissingColumns=True)
        .groupBy("priority")
        .agg(
            F.max("label").alias("label"),
            count("place").alias("matched"),
            count_if(col("place") == 0).alias("decided"),
        )
    )


def compare_label_variants(raw: DataFrame, rules: RuleBook) -> DataFrame:
    """Return distinct label counts and top labels for location and work mode, before and after normalisation."""
    labels = {
        "location/before": col("location"),
        "location/after": array_join("location_list", " | "),
        "remote_option/before": col("remote_option"),
        "remote_option/after": classify.classify_work_mode(col("remote_option")),
    }
    counts = checkpoint(
        count_categories(
            normalize.with_locations(raw, rules),
            {name: fill_missing_label(label) for name, label in labels.items()},
        )
    )
    is_location = col("field").startswith("location/")
    top_locations = top_per_group(
        counts.filter(is_location),
        ["field"],
        [desc("row_count"), "category"],
        TOP_LOCATION_LABELS,
    )
    cardinality = counts.groupBy("field").agg(count("*").alias("distinct_labels"))
    # Safe to broadcast: one row for each of the four field/stage combinations.
    report = (
        top_locations.drop("position")
        .union(counts.filter(~is_location))
        .join(broadcast(cardinality), "field")
    )
    return report.select(
        substring_index("field", "/", 1).alias("field"),
        substring_index("field", "/", -1).alias("stage"),
        col("category").alias("label"),
        "row_count",
        "distinct_labels",
    )


def _populated_columns_bitmask() -> Column:
    """Return an aggregate bitmask with a bit set for each raw column that is populated in at least one row."""
    bits = (
        when(col(name) != "", 1 << index).otherwise(0)
        for index, name in enumerate(RAW_COLUMNS)
    )
    return bit_or(sum(bits)).alias("used")


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0)).alias(column)


def _count_cleaned_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("source").agg(
        count("*").alias("clean_rows"), F.sum("has_salary").alias("salaried_rows")
    )


def source_summary(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Summarise each source's raw data and its row counts after cleaning, with a grand total row."""
    # Each file belongs to one source, so counting these rows gives the distinct file count.
    file_stats = (
        raw.withColumn("posted", dates.parse_date(col("posted_date"), day_first=False))
        .groupBy("source", "file_name")
        .agg(
            count("*").alias("raw_rows"),
            _populated_columns_bitmask(),
            F.min("posted").alias("first"),
            F.max("posted").alias("last"),
        )
    )
    return with_total_row(
        file_stats.unionByName(_count_cleaned_rows(cleaned), allowMissingColumns=True),
        "source",
        count("file_name").alias("files"),
        _sum_or_zero("raw_rows"),
        coalesce(bit_count(bit_or("used")), lit(0)).alias("columns_used"),
        F.min("first").alias("first_posted"),
        F.max("last").alias("last_posted"),
        _sum_or_zero("clean_rows"),
        _sum_or_zero("salaried_rows"),
    )


def check_feasibility(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Check that a crawl has enough rows and populated fields to analyse; return criterion, observed and passed."""
    field_count = sum(flag(is_not_blank(col(name))) for name in RAW_COLUMNS)
    source_stats = raw.groupBy("source").agg(
        count("*").alias("raw_rows"),
        _populated_columns_bitmask(),
        count_if(field_count < MIN_FIELDS).alias("thin_rows"),
    )
    totals = source_stats.unionByName(
        _count_cleaned_rows(cleaned), allowMissingColumns=True
    ).agg(
        _sum_or_zero("raw_rows"),
        F.min(bit_count("used")).alias("source_columns"),
        *map(_sum_or_zero, ("thin_rows", "clean_rows", "salaried_rows")),
    )
    criterion = col("criterion")
    observed = col("observed")
    passed = (
        when(criterion.isin("raw_rows", "clean_rows"), observed > MIN_ROWS)
        .when(criterion == "source_columns", observed >= MIN_FIELDS)
        .when(criterion == "thin_rows", observed == 0)
    )
    return totals.unpivot([], None, "criterion", "observed").withColumn(
        "passed", passed
    )


def compare_salary_histograms(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return histograms of raw salaries, in their original currencies, and of cleaned salaries, in VND."""
    low = least("amount_min", "amount_max")
    high = greatest("amount_min", "amount_max")
    raw_amounts = normalize.with_salary_amounts(raw)
    before = raw_amounts.select(
        lit("before").alias("stage"), (low / 2 + high / 2).alias("pay")
    )
    after = cleaned.select(lit("after"), "salary_avg")
    return histogram(
        value_counts(before.union(after), ["stage"], col("pay")),
        ["stage"],
        HISTOGRAM_BINS,
    )
