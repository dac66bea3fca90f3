"""Tests for the demand, market, pay, quality and call reports, using small inputs and hand-computed results."""

import math
from datetime import date, datetime

import pytest

from jobloom.jobs import reports
from jobloom.operators.dendrogram import average_linkage
from jobloom.plans import calls, cleaning, demand, market, normalize, pay, quality
from jobloom.schemas import FAMILY_FLAGS, FEATURE_COLUMNS, TABLE_SCHEMAS, to_ddl
from jobloom.sources.rules import RuleBook
from jobloom.sources.tables import OutputFolder
from tests.support import (
    create_cleaned_postings_df,
    assert_same_rows,
    raw_postings,
    table,
)

M = 1e6


def create_postings_df(spark, *rows):
    """Create postings with feature columns. ``skills`` sets skills_extracted; ``pay`` sets salary_avg, in millions."""
    defaults = {
        "level": "Junior",
        "remote_option": "onsite",
        **dict.fromkeys((*FAMILY_FLAGS, "requires_english"), 0),
    }
    records = [
        {
            "job_id": str(i),
            "skills_extracted": list(row.get("skills", "")),
            "salary_avg": row["pay"] * M if "pay" in row else None,
            "experience_years": float(row["years"]) if "years" in row else None,
            **defaults,
            **row,
        }
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        records, f"{TABLE_SCHEMAS['posting_archive']}, {to_ddl(FEATURE_COLUMNS)}"
    ).coalesce(2)


def assert_rows(df, columns, *expected):
    column_names = columns.split()
    assert_same_rows(
        df.select(*column_names),
        [dict(zip(column_names, row, strict=True)) for row in expected],
    )


def test_top_skills_break_ties_at_limit_by_name(spark):
    df = create_postings_df(spark, {"skills": "cb"}, {"skills": "ca"}, {}, {})
    assert_rows(
        demand.top_skills(df, 2),
        "skill position postings share",
        ("c", 1, 2, 0.5),
        ("a", 2, 1, 0.25),
    )


def test_skill_pairs(spark):
    df = create_postings_df(
        spark,
        {"skills": "ba"},
        {"skills": "abc"},
        {"skills": "a"},
        {"skills": "d"},
        {},
        {},
    )
    expected = (
        ("a", "b", 2, 3, 2, 2.0),
        ("a", "c", 1, 3, 1, 2.0),
        ("b", "c", 1, 2, 1, 3.0),
    )
    assert_rows(
        demand.skill_pairs(df),
        "skill_a skill_b postings postings_a postings_b lift",
        *expected,
    )


def test_frequent_skill_sets_require_five_postings(spark):
    df = create_postings_df(
        spark, *[{"skills": "cba"}] * 5, {"skills": "ab"}, *[{"skills": "ad"}] * 4
    )
    expected = [
        ("a, b", 2, 6, 0.6, False),
        ("a, c", 2, 5, 0.5, False),
        ("b, c", 2, 5, 0.5, False),
    ]
    expected += [("a, b, c", 3, 5, 0.5, True)]
    assert_rows(
        demand.frequent_skill_sets(df),
        "skills set_size postings support is_maximal",
        *expected,
    )


@pytest.fixture(scope="module")
def dated(spark):
    """Postings with skill a in both January rows and one of two February rows; b only in April and an undated row."""
    month_skills = [(1, "a"), (1, "a"), (2, "a"), (2, ""), (4, "b")]
    rows = (
        {"posted_date": date(2026, month, 28), "skills": skills, "years": month}
        for month, skills in month_skills
    )
    return create_postings_df(spark, *rows, {"skills": "bc"})


def test_skill_hotness_counts_missing_month_as_zero(dated):
    expected = ("a", 3, 4 / 3, -1, 88), ("b", 2, 4.0, 0, 80), ("c", 1, None, 0, 80)
    assert_rows(
        demand.skill_hotness(dated),
        "skill frequency avg_experience growth bubble_size",
        *expected,
    )


def test_monthly_demand_change_is_null_after_missing_month(dated):
    expected = [
        ("a", "2026-01", 2, 1.0, None),
        ("a", "2026-02", 1, 0.5, -1),
        ("a", "2026-04", 0, 0.0, None),
    ]
    expected += [
        ("b", "2026-01", 0, 0.0, None),
        ("b", "2026-02", 0, 0.0, 0),
        ("b", "2026-04", 1, 1.0, None),
    ]
    assert_rows(
        demand.monthly_demand(dated), "skill month postings share change", *expected
    )


def test_demand_forecast_handles_missing_month_and_clamps_share(dated):
    expected = ("a", 3, -9 / 28, 13 / 14, "2026-05", 0.0), (
        "b",
        3,
        5 / 14,
        -1 / 7,
        "2026-05",
        1.0,
    )
    assert_rows(
        demand.demand_forecast(dated),
        "skill months slope intercept next_month forecast_share",
        *expected,
    )


def test_skill_pay_requires_ten_salaries_and_compares_within_level(spark):
    junior_rows = *[{"skills": "a", "pay": 20}] * 5, *[{"skills": "b", "pay": 10}] * 9
    df = create_postings_df(
        spark,
        *junior_rows,
        *[{"skills": "a", "pay": 50, "level": "Lead"}] * 5,
        {"skills": "b"},
    )
    assert_rows(
        demand.skill_pay(df),
        "skill salaried median_salary median_ratio",
        ("a", 10, 35 * M, 1.5),
    )


def test_category_counts_break_ties_by_name_and_rank_missing_as_category(spark):
    df = create_postings_df(
        spark, *({"location": name} for name in "KJIHGFEDCBA"), {"source": "x"}, {}
    )
    counts_df = market.category_counts(df)
    expected_locations = ("Missing", 2, 1), *(
        (name, 1, position) for position, name in enumerate("ABCDEFGHI", 2)
    )
    assert_rows(
        counts_df.filter("field = 'location'"),
        "category postings position",
        *expected_locations,
    )
    assert_rows(
        counts_df.filter("field = 'source'"), "category postings position", ("x", 1, 1)
    )


def test_remote_by_city_includes_zero_counts(spark):
    hanoi_rows = *[{"location": "Ha Noi"}] * 3, {
        "location": "Ha Noi",
        "remote_option": "remote",
    }
    df = create_postings_df(
        spark,
        *hanoi_rows,
        {"location": "Da Nang"},
        {"location": "Hue", "remote_option": "hybrid"},
    )
    expected = [
        ("Ha Noi", "onsite", 3, 0.75, 75.0),
        ("Ha Noi", "remote", 1, 0.25, 25.0),
    ]
    expected += [
        ("Da Nang", "onsite", 1, 1.0, 100.0),
        ("Da Nang", "remote", 0, 0.0, 0.0),
    ]
    assert_rows(
        market.remote_by_city(df),
        "location remote_option postings ratio ratio_pct",
        *expected,
    )


def test_city_and_level_profiles(spark):
    hanoi_row = {"location": "Ha Noi", "skill_domain": "Mobile", "skills_count": 1}
    df = create_postings_df(
        spark,
        {**hanoi_row, "pay": 10, "level": "Senior", "has_ai": 1, "years": 6},
        {
            **hanoi_row,
            "pay": 15,
            "company_type": "Outsource",
            "skill_domain": "Backend",
        },
        {**hanoi_row, "remote_option": "remote", "skills_count": 4},
        {**hanoi_row, "location": None, "pay": 8, "years": 2},
    )
    expected = [
        ("Ha Noi", 2, 12.5 * M, 0.5, 0.5, 0.5, "Backend"),
        ("Remote", 1, None, 0.0, 0.0, 0.0, "Mobile"),
    ]
    expected += [("Others", 1, 8 * M, 0.0, 0.0, 0.0, "Mobile")]
    columns = "segment postings median_salary senior_share outsource_share ai_share top_domain"
    assert_rows(market.city_profile(df), columns, *expected)
    columns = "level postings in_ha_noi avg_experience avg_skills median_salary"
    expected = ("Senior", 1, 1, 6.0, 1.0, 10 * M), ("Junior", 3, 2, 2.0, 2.0, 11.5 * M)
    assert_rows(market.level_profile(df), columns, *expected)


def test_crosstab_groups_ninth_role_and_null_as_other(spark):
    df = create_postings_df(
        spark, *({"job_title_group": name} for name in "IHGFEDCBA"), {"level": "Lead"}
    )
    expected = [
        (name, *cell)
        for name in "ABCDEFGH"
        for cell in (("Junior", 1, 1.0), ("Lead", 0, 0.0))
    ]
    expected += [("Other", "Junior", 1, 0.5), ("Other", "Lead", 1, 0.5)]
    assert_rows(
        market.role_level_crosstab(df),
        "role_view level postings share_of_role",
        *expected,
    )


def test_level_skill_matrix_excludes_directors(spark):
    df = create_postings_df(
        spark, {"has_sql": 1}, {}, {"level": "Unknown"}, {"level": "Director/C-level"}
    )
    expected = ("Junior", 2, 2, 0.5), ("Unknown", 7, 1, 0.0)
    assert_rows(
        market.level_skill_matrix(df), "level level_order postings has_sql", *expected
    )


def test_flow_nodes_are_numbered_by_first_appearance(spark):
    flows = [*[("B", "y")] * 2, ("A", "y"), ("A", "x"), (None, "z"), ("C", None)]
    df = create_postings_df(
        spark,
        *(
            {"job_title_group": role, "main_framework": framework}
            for role, framework in flows
        ),
    )
    columns = "job_title_group main_framework postings source_node target_node"
    expected = ("B", "y", 2, 0, 2), ("A", "x", 1, 1, 3), ("A", "y", 1, 1, 2)
    assert_rows(market.role_framework_flows(df), columns, *expected)


def test_experience_density_with_two_values(spark):
    city_years = [
        ("Ha Noi", 1),
        ("Ha Noi", 3),
        ("Ho Chi Minh", 2),
        ("Ho Chi Minh", 2),
        ("Hue", 1),
        ("Hue", 9),
    ]
    density_df = market.experience_density(
        create_postings_df(
            spark, *({"location": city, "years": years} for city, years in city_years)
        )
    )
    bandwidth = 2**0.5 * 2**-0.2
    edge_density = (math.exp(-4.5) + math.exp(-((3 + 2 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    expected = ("Ha Noi", 0, 1 - 3 * bandwidth, edge_density, bandwidth), (
        "Ha Noi",
        199,
        3 + 3 * bandwidth,
        edge_density,
        bandwidth,
    )
    assert_rows(
        density_df.filter("point IN (0, 199, 200)"),
        "location point years density bandwidth",
        *expected,
    )


def test_breadth_fit_returns_nulls_for_zero_variance(spark):
    points = [
        ("A", 0, 0),
        ("A", 1, 2),
        ("A", 2, 1),
        ("B", 1, 3),
        ("B", 2, 3),
        ("C", 1, 1),
        (None, 5, 5),
    ]
    df = create_postings_df(
        spark,
        *(
            {"job_title_group": role, "years": x, "skills_count": y}
            for role, x, y in points
        ),
    )
    expected = (
        ("A", 3, 0.5, 0.5, 0.25),
        ("B", 2, 0.0, 3.0, None),
        ("C", 1, None, None, None),
    )
    assert_rows(
        market.breadth_fit_by_role(df),
        "job_title_group postings slope intercept r2",
        *expected,
    )


def test_feature_correlations_and_dendrogram(spark):
    points = [
        {"years": x, "skills_count": y, "has_ai": z}
        for x, y, z in [(0, 0, 1), (1, 1, 0), (5, 2, 0)]
    ]
    df = create_postings_df(spark, *points, {})
    predicate = "feature_a = 'experience_years' AND feature_b RLIKE 'count|sql'"
    expected_pearson = ("skills_count", 3, 5 / 28**0.5), ("has_sql", 3, None)
    assert_rows(
        market.numeric_pearson(df).filter(predicate),
        "feature_b postings r",
        *expected_pearson,
    )
    assert_rows(
        market.feature_spearman(df).filter(predicate),
        "feature_b rho",
        ("skills_count", 1.0),
        ("has_sql", None),
    )
    expected_merges = [(1, ["experience_years"], ["skills_count"], 0.0)]
    expected_merges += [
        (2, ["experience_years", "skills_count"], ["has_ai"], 3**0.5 * (1 + 0.75**0.5))
    ]
    assert_rows(
        market.feature_dendrogram(df),
        "step left_members right_members height",
        *expected_merges,
    )


def test_average_linkage_breaks_ties_by_name():
    merges = [
        tuple(merge.values())
        for merge in average_linkage({"c": [2], "b": [1], "a": [0], "d": [10]})
    ]
    assert merges == [
        (1, ("a",), ("b",), 1),
        (2, ("a", "b"), ("c",), 1.5),
        (3, ("a", "b", "c"), ("d",), 9),
    ]
    assert not list(average_linkage({"a": [0]}))


def test_market_change_handles_null_categories_and_empty_snapshot(spark):
    old_df = create_postings_df(
        spark,
        {"skills": "a", "pay": 10},
        {"skills": "ab", "pay": 20},
        {"location": "Hue"},
        {},
    )
    change_df = market.market_change(
        old_df, create_postings_df(spark, {"skills": "ac", "pay": 30}, {"skills": "a"})
    )
    expected = [
        ("skill", "a", 2, 2, 0.5, 1.0, 0.5, 15 * M, 30 * M),
        ("skill", "b", 1, 0, 0.25, 0.0, -0.25, 20 * M, None),
        ("skill", "c", 0, 1, 0.0, 0.5, 0.5, None, 30 * M),
        ("location", None, 3, 2, 0.75, 1.0, 0.25, 15 * M, 30 * M),
        ("location", "Hue", 1, 0, 0.25, 0.0, -0.25, None, None),
    ]
    assert_rows(
        change_df.filter("field IN ('skill', 'location')"),
        " ".join(change_df.columns),
        *expected,
    )
    old_only_df = market.market_change(old_df, create_postings_df(spark)).filter(
        "field = 'level'"
    )
    assert_rows(
        old_only_df,
        "old_postings new_postings old_share new_share share_change",
        (4, 0, 1.0, None, None),
    )


def test_change_report_cleans_new_postings(spark, tmp_path):
    raw_df = raw_postings(
        spark,
        *[{"job_title": "Rust Developer", "salary_min": "30M", "currency": "VND"}] * 2,
    )
    old_df = create_cleaned_postings_df(spark, {"tech_stack": "Java"})
    output = OutputFolder(spark, str(tmp_path))
    report_df = reports.write_change_report(
        raw_df, old_df, RuleBook.starter(spark), output
    ).table.filter("field = 'skill'")
    assert_rows(
        report_df,
        "category new_postings new_median_salary",
        ("rust", 1, 30 * M),
        ("java", 0, None),
    )


def test_salary_histogram_handles_bin_edges_and_maximum(spark):
    histogram_df = pay.salary_histogram(
        create_postings_df(
            spark, *({"pay": salary} for salary in (10, 11, 11.5, 40)), {}
        )
    )
    expected = (0, 10.0, 11.0, 1), (1, 11.0, 12.0, 2), (29, 39.0, 40.0, 1)
    assert_rows(
        histogram_df.filter("postings > 0"), "bin bin_from bin_to postings", *expected
    )


def test_density_is_numerically_stable_for_large_nearly_equal_salaries(spark):
    histogram_df = pay.salary_histogram(
        create_postings_df(
            spark, *({"salary_avg": 4e8 + offset} for offset in range(3))
        )
    )
    bandwidth = 3**-0.2
    kernel_values = (
        math.exp(-(((1 / 30 - offset) / bandwidth) ** 2) / 2) for offset in range(3)
    )
    expected = M * sum(kernel_values) / (3 * bandwidth * math.sqrt(2 * math.pi))
    assert histogram_df.filter("bin = 0").first().density == pytest.approx(
        expected, rel=1e-6
    )


def test_salary_equal_to_iqr_fence_is_not_an_outlier(spark):
    # The quartiles are 20 and 30, so the 1.5 * IQR fences are 5 and 45.
    junior_rows = ({"pay": salary} for salary in (4, 5, 20, 22, 25, 27, 30, 45, 46))
    df = create_postings_df(spark, *junior_rows, {"pay": 9, "level": "Unknown"})
    columns = "field category position postings whisker_low q1 median q3 whisker_high outliers"
    assert_rows(
        pay.salary_boxplots(df),
        columns,
        ("level", "Junior", 2, 9, 5.0, 20.0, 25.0, 30.0, 45.0, 2),
    )
    expected = ("0", 5 * M, 45 * M, "low"), ("8", 5 * M, 45 * M, "high")
    assert_rows(
        pay.find_salary_outliers(df), "job_id lower_fence upper_fence side", *expected
    )


def test_salary_median_by_role_requires_ten_salaries(spark):
    role_counts = {"B": 10, "A": 10, "C": 9, None: 12}
    df = create_postings_df(
        spark,
        *(
            {"job_title_group": role, "pay": n + 1}
            for role in role_counts
            for n in range(role_counts[role])
        ),
    )
    columns = "job_title_group position postings median_salary_million"
    assert_rows(
        pay.salary_median_by_role(df), columns, ("A", 1, 10, 5.5), ("B", 2, 10, 5.5)
    )


def test_salary_experience_fit_uses_average_rank_for_ties(spark):
    df = create_postings_df(
        spark,
        *({"years": x, "pay": y} for x, y in [(0, 10), (0, 20), (3, 45)]),
        {"years": 9},
    )
    expected = 3, 10.0, 15.0, 12 / 13, 0.75**0.5
    assert_rows(
        pay.salary_experience_fit(df), "postings slope intercept r2 spearman", expected
    )


@pytest.fixture(scope="module")
def crawl(spark):
    """Raw, parsed and cleaned DataFrames for four records; the second is a less complete duplicate of the first."""
    tester_row = {
        "job_title": "Senior Tester",
        "location": "Hanoi, Hue",
        "remote_option": "Hybrid",
    }
    source_df = raw_postings(
        spark,
        {
            **tester_row,
            "salary_min": "2000",
            "salary_max": "1000",
            "posted_date": "2026-03-02",
        },
        {**tester_row, "location": "ha noi", "posted_date": "2026-03-01"},
        {
            "job_title": "Cook",
            "location": "",
            "experience_years": "some",
            "company_name": "A Bank",
            "salary_min": "1",
        },
        {"file_name": "boardb.csv", "level": " "},
    )
    raw_df = normalize.with_origin(source_df).checkpoint()
    starter_rules = RuleBook.starter(spark)
    return (
        raw_df,
        cleaning.parse(raw_df, starter_rules).checkpoint(),
        cleaning.clean(raw_df, starter_rules).checkpoint(),
    )


def test_quality_summary_and_salary_repairs(crawl):
    _, parsed_df, cleaned_df = crawl
    expected = {
        "raw_rows": 4,
        "clean_rows": 3,
        "dropped_rows": 1,
        "rows_with_salary": 1,
        "salary_coverage": 0.3333,
    }
    expected |= {
        "unique_locations": 1,
        "unique_location_buckets": 1,
        "unique_job_title_groups": 2,
        "unique_levels": 2,
    }
    expected |= {"multi_location_rows": 1, "company_type_inferred_rows": 1}
    assert dict(quality.summarise_cleaning(parsed_df, cleaned_df).collect()) == expected
    expected_repairs = ("boarda", 3, 2, 1, 1, 1), ("boardb", 1, 0, 0, 0, 0)
    assert_rows(
        quality.count_salary_repairs(parsed_df),
        "source raw_rows quoted swapped invalid usable",
        *expected_repairs,
    )


def test_missingness_counts_empty_strings_but_not_whitespace(crawl):
    missingness_df = quality.compare_missingness(*crawl[1:]).filter(
        "column_name IN ('level', 'location', 'location_list', 'crawl_date')"
    )
    expected = [("level", 0.75, 0.0), ("location", 0.5, 2 / 3)]
    expected += [("location_list", None, 2 / 3), ("crawl_date", 0.25, 1 / 3)]
    assert_rows(
        missingness_df, "column_name missing_ratio_raw missing_ratio_clean", *expected
    )


def test_category_counts_and_anomalies(crawl):
    _, parsed_df, cleaned_df = crawl
    counts_df = quality.compare_category_counts(parsed_df, cleaned_df).filter(
        "field = 'location' OR stage = 'raw_title_top25'"
    )
    expected = [("raw", "Ha Noi | Hue", 1), ("raw", "Ha Noi", 1), ("raw", "Missing", 2)]
    expected += [("clean", "Ha Noi", 1), ("clean", "Missing", 2)]
    expected += [
        ("raw_title_top25", *title_count)
        for title_count in (("Senior Tester", 2), ("Cook", 1), ("Missing", 1))
    ]
    assert_rows(counts_df, "stage category row_count", *expected)
    expected = [("unknown_level", "Cook", "some"), ("unknown_level", None, None)]
    expected += [("other_it_role", "Cook", "Review title taxonomy")]
    assert_rows(
        quality.find_anomalies(cleaned_df), "anomaly_type job_title detail", *expected
    )


def test_label_variants_and_rule_coverage(spark, crawl):
    raw_df = crawl[0]
    starter_rules = RuleBook.starter(spark)
    expected = [
        ("before", label, count, 3)
        for label, count in (("Hanoi, Hue", 1), ("ha noi", 1), ("Missing", 2))
    ]
    expected += [
        ("after", label, count, 3)
        for label, count in (("Ha Noi | Hue", 1), ("Ha Noi", 1), ("Missing", 2))
    ]
    variants_df = quality.compare_label_variants(raw_df, starter_rules).filter(
        "field = 'location'"
    )
    assert_rows(variants_df, "stage label row_count distinct_labels", *expected)
    matched_rules_df = quality.role_rule_coverage(raw_df, starter_rules).filter(
        "matched > 0"
    )
    assert_rows(matched_rules_df, "label matched decided", ("Testing", 2, 2))


def test_source_summary_and_feasibility(crawl):
    raw_df, _, cleaned_df = crawl
    date_range = (date(2026, 3, 1), date(2026, 3, 2))
    summary_df = quality.source_summary(raw_df, cleaned_df)
    expected = [
        (False, "boarda", 1, 3, 8, *date_range, 2, 1),
        (False, "boardb", 1, 1, 1, None, None, 1, 0),
    ]
    assert_rows(
        summary_df,
        " ".join(summary_df.columns),
        *expected,
        (True, None, 2, 4, 9, *date_range, 3, 1),
    )
    expected = [
        ("raw_rows", 4, False),
        ("source_columns", 1, False),
        ("thin_rows", 3, False),
    ]
    expected += [("clean_rows", 3, False), ("salaried_rows", 1, None)]
    assert_rows(
        quality.check_feasibility(raw_df, cleaned_df),
        "criterion observed passed",
        *expected,
    )


def test_single_cleaned_salary_falls_in_middle_bin(crawl):
    raw_df, _, cleaned_df = crawl
    expected = (
        ("before", 0, 1.0, 1),
        ("before", 29, 1 + 1499 * 29 / 30, 1),
        ("after", 15, 37.5 * M, 1),
    )
    non_empty_bins_df = quality.compare_salary_histograms(raw_df, cleaned_df).filter(
        "row_count > 0"
    )
    assert_rows(non_empty_bins_df, "stage bin bin_from row_count", *expected)


@pytest.fixture(scope="module")
def log(spark):
    """Three calls on Monday, 5 January, two on Tuesday, 3 March, and two with invalid or null timestamps."""
    rows = [
        *[("EMS: FALL", "2026-01-05 07:10:00", "F")] * 2,
        ("Fire: ALARM", "2026-01-05 23:59:59", "E"),
        ("EMS: CUT", "2026-03-03 07:00:00", None),
        (None, "2026-03-03 08:00:00", "D"),
        ("EMS: CUT", "2026-02-30 08:00:00", "C"),
        ("ems", None, "B"),
    ]
    records = [
        dict(zip(("title", "time_stamp", "twp"), row), zip=f"0{7 - i}")
        for i, row in enumerate(rows)
    ]
    return calls.with_time_features(table(spark, "emergency_calls", records))


def test_call_totals_and_top_places(log):
    totals_df = calls.reason_totals(log)
    expected = [
        (False, "EMS", 4, 2, 1),
        (False, "Fire", 1, 1, 0),
        (False, "ems", 1, 1, 1),
        (False, None, 1, 0, 0),
    ]
    assert_rows(
        totals_df,
        "is_total reason calls distinct_titles untimed_calls",
        *expected,
        (True, None, 7, 4, 2),
    )
    time_range = datetime(2026, 1, 5, 7, 10), datetime(2026, 3, 3, 8)
    assert_rows(totals_df.filter("is_total"), "first_call last_call", time_range)
    expected = [
        ("twp", "F", 1, 2),
        *(("twp", name, position, 1) for position, name in enumerate("BCDE", 2)),
    ]
    expected += [("zip", f"0{position}", position, 1) for position in range(1, 6)]
    assert_rows(calls.top_places(log), "field place position calls", *expected)


def test_call_time_series_skip_missing_months_and_days(log):
    counts = [
        (0, "Mon", 1, "EMS", 2),
        (0, "Mon", 1, "Fire", 1),
        (1, "Tue", 3, "EMS", 1),
    ]
    expected = [
        ("day_of_week", day_index, day, *rest) for day_index, day, _, *rest in counts
    ]
    expected += [("month", month, str(month), *rest) for _, _, month, *rest in counts]
    assert_rows(
        calls.reason_calendar(log), "unit period_no period reason calls", *expected
    )
    expected = (1, 3, 3, 3, -1.0, 4.0, 3.0), (3, 2, 1, 1, -1.0, 4.0, 1.0)
    assert_rows(
        calls.monthly_trend(log),
        "month calls n_title n_twp slope intercept fitted",
        *expected,
    )
    expected = (date(2026, 1, 5), 3, 3, 2, 1, 0), (date(2026, 3, 3), 2, 1, 0, 0, 0)
    assert_rows(
        calls.daily_counts(log), "call_date calls with_twp ems fire traffic", *expected
    )


def test_call_matrices_and_dendrograms(log):
    assert_rows(
        calls.weekday_hour_matrix(log),
        "day_of_week h07 h08 h23",
        ("Mon", 2, None, 1),
        ("Tue", 1, None, None),
    )
    expected_by_month = ("Mon", 3, None, None), ("Tue", None, None, 1)
    assert_rows(
        calls.weekday_month_matrix(log), "day_of_week m01 m02 m03", *expected_by_month
    )
    expected = [
        ("hour", "rows", ["Mon"], ["Tue"], 2**0.5),
        ("hour", "columns", ["h07"], ["h23"], 2**0.5),
    ]
    expected += [
        ("month", "rows", ["Mon"], ["Tue"], 10**0.5),
        ("month", "columns", ["m01"], ["m03"], 10**0.5),
    ]
    assert_rows(
        calls.dendrograms(log),
        "matrix axis left_members right_members height",
        *expected,
    )
    assert calls.dendrograms(log.limit(0)).isEmpty()
