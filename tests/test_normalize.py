"""Test row-level normalization with boundary values and malformed input."""

from datetime import date, datetime
from functools import partial

from jobloom.functions import classify, dates, experience, places, salary
from jobloom.plans import normalize
from jobloom.sources.rules import RuleBook
from tests.support import assert_maps, collect_column, raw_postings, records, table


def collect_tuples(df, *columns):
    return [
        tuple(row[column] for column in columns)
        for row in sorted(records(df), key=lambda row: row["row_id"])
    ]


def test_parses_source_and_crawl_date_from_file_stem(spark):
    expected = {
        "Copy-of-BOARDB_boarda_20260308_023000.csv": (
            "boarda",
            datetime(2026, 3, 8, 2, 30),
        ),
        "Hội chợ.2026.csv": ("hoi cho 2026", None),
        "notes.boarda": ("notes", None),
        "boardc_20260230_101010_20260301_101010": ("boardc", None),
        "boardc_20260301_235960.csv": ("boardc", None),
        "boardb_00000101_000000.csv": ("boardb", None),
        "boardb_120260401_0800009.csv": ("boardb", datetime(2026, 4, 1, 8)),
        ".csv": (None, None),
    }
    raw_df = raw_postings(spark, *({"file_name": name} for name in expected))
    assert collect_tuples(
        normalize.with_origin(raw_df), "source", "crawl_date"
    ) == list(expected.values())


def test_parses_city_lists(spark, rules):
    expected = {
        "Ho Chi Minh - Da Nang (new)": ["Ho Chi Minh", "Da Nang"],
        "TP. HCM & Sài Gòn": ["Ho Chi Minh"],
        "Biên Hòa|Đồng Nai, 3 nơi khác": ["Dong Nai", "Others"],
        "Ba Ria-Vung Tau": ["Ba Ria Vung Tau"],
        "Quận 1 mới / khu 3a": ["Quan 1", "Khu 3a"],
        "Hue (north, south)": ["Hue North", "South"],
        "Work remotely": ["Others"],
        "Thành phố , ()": [],
        None: [],
    }
    assert_maps(spark, partial(places.city_list, aliases=rules.places), expected)


def test_primary_city_prefers_first_hub(spark, rules):
    raw_df = raw_postings(
        spark, {"location": "Di An, Can Tho, Hanoi"}, {"location": "Di An"}, {}
    )
    assert collect_tuples(
        normalize.with_locations(raw_df, rules),
        "primary_city",
        "location_bucket",
        "is_multi_location",
    ) == [
        ("Can Tho", "Can Tho", 1),
        ("Binh Duong", "Others", 0),
        (None, None, 0),
    ]


def test_parses_salary_amounts(spark):
    standard_cases = {
        "15M": 15e6,
        "20 triệu": 20e6,
        "1,500": 1500,
        "1000 usd": 1000,
        "2.5k": 2500,
        "15M-20M": 15,
        "1.7E+07": 17e6,
    }
    edge_cases = {
        "-1": -1,
        "49.000.000": 49,
        "$700": 700,
        "5D": 5,
        "1e999": None,
        "NaN": None,
        "Infinity": None,
        "": None,
        None: None,
    }
    assert_maps(spark, salary.parse_amount, {**standard_cases, **edge_cases})


def test_currency_is_explicit_or_inferred_from_amount_or_source(spark):
    cases = [
        ({"salary_min": "10000"}, (10_000, "USD")),
        ({"salary_min": "1000000"}, (1e6, "VND")),
        ({"salary_min": "50000"}, (50_000, "USD")),
        ({"salary_min": "50000", "file_name": "boardb.csv"}, (50_000, "VND")),
        (
            {"salary_min": "50000", "file_name": "fair.csv", "currency": "EUR"},
            (50_000, None),
        ),
        ({"salary_min": "2e9", "currency": " usd "}, (2e9, "USD")),
        ({"salary_min": "999999999"}, (999_999_999, "VND")),
        ({"salary_min": "1e9"}, (1_000, "VND")),
        ({"salary_min": "15e18"}, (15e6, "VND")),
        ({"currency": "VND"}, (None, "VND")),
        ({}, (None, None)),
    ]
    raw_df = normalize.with_origin(
        raw_postings(spark, *(record for record, _ in cases))
    )
    parsed_df = normalize.with_salary_amounts(raw_df)
    assert collect_tuples(parsed_df, "amount_min", "amount_currency") == [
        expected for _, expected in cases
    ]


def test_salary_ranges_are_reordered_imputed_or_nulled(spark):
    cases = [
        (
            {"salary_min": "40M", "salary_max": "20M", "currency": "vnd"},
            (20e6, 30e6, "30M-50M", 0, 20e6, "vnd"),
        ),
        ({"salary_max": "600"}, (15e6, 15e6, "15M-30M", 1, 600, None)),
        ({"salary_min": "1M"}, (1e6, 1e6, "<15M", 1, 1e6, None)),
        ({"salary_min": "500M"}, (5e8, 5e8, ">=50M", 1, 5e8, None)),
        ({"salary_min": "501M", "currency": "VND"}, (None, None, None, 0, None, None)),
        (
            {"salary_min": "10", "salary_max": "20", "currency": "USD"},
            (None, None, None, 0, None, None),
        ),
        (
            {"salary_min": "-1e308", "salary_max": "1e308", "currency": "USD"},
            (None, None, None, 0, None, None),
        ),
        (
            {
                "salary_min": "90000",
                "salary_max": "20000",
                "currency": "EUR",
                "file_name": "x",
            },
            (None, None, None, 0, 9e4, "EUR"),
        ),
    ]
    parsed_df = normalize.with_salary(
        normalize.with_origin(raw_postings(spark, *(record for record, _ in cases)))
    )
    columns = (
        "salary_min",
        "salary_avg",
        "salary_band",
        "salary_is_estimated",
        "salary_min_original",
        "currency_original",
    )
    assert collect_tuples(parsed_df, *columns) == [expected for _, expected in cases]


def test_parses_and_buckets_experience_years(spark):
    expected_years = {
        "2-3 years": 2.5,
        "0 - 0.5": 0.2,
        "1 - 2.5": 1.8,
        "1.25": 1.25,
        "1,5": 3,
        "9, 2 or 4": 5.5,
        "none": None,
        None: None,
    }
    assert_maps(spark, experience.parse_years, expected_years)
    expected_bands = {
        "0.9": "<1 year",
        "1": "1-2 years",
        "3": "3-4 years",
        "5": "5-8 years",
        "8": "5-8 years",
        "8.1": ">8 years",
        "": None,
    }
    assert_maps(
        spark,
        lambda text: experience.bucket_experience(
            experience.parse_years(text), experience.EXPERIENCE_BANDS
        ),
        expected_bands,
    )


def test_parse_date_uses_preferred_day_month_order_with_fallback(spark):
    invalid_cases = dict.fromkeys(
        [
            "2026-02-30",
            "2026-13-01",
            "0000-01-01",
            "1/1/0000",
            "13/13/2026",
            "2026-03-04x",
            "1/2/26",
            "",
            None,
        ]
    )
    common_cases = {
        "2026-3-4": date(2026, 3, 4),
        " 2026-03-04T25:99 ": date(2026, 3, 4),
        "25-3-2026": date(2026, 3, 25),
    }
    common_cases |= {
        "3/25/2026": date(2026, 3, 25),
        "0001-01-01": date(1, 1, 1),
        **invalid_cases,
    }
    assert_maps(
        spark,
        partial(dates.parse_date, day_first=False),
        {"03/04/2026": date(2026, 3, 4), **common_cases},
    )
    assert_maps(
        spark,
        partial(dates.parse_date, day_first=True),
        {"03/04/2026": date(2026, 4, 3), **common_cases},
    )


def test_parse_timestamp_is_independent_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    invalid_cases = dict.fromkeys(
        [
            "2026-03-08",
            "2026-03-08 24:00:00",
            "2026-03-08 02:30:00\n",
            "2026-3-8 02:30:00",
            None,
        ]
    )
    assert_maps(
        spark,
        dates.parse_timestamp,
        {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30), **invalid_cases},
    )


def test_explicit_work_mode_takes_precedence_over_posting_text(spark):
    raw_df = raw_postings(
        spark,
        {"remote_option": "On-site", "job_title": "Remote dev"},
        {"remote_option": "Remote or hybrid"},
        {"remote_option": "work from home on request"},
        {
            "remote_option": "flexible",
            "job_title": "Dev: work",
            "job_description": "from home",
        },
        {"job_description": "Remote first, HYBRID too"},
        {"location": "Remote"},
    )
    assert collect_column(normalize.with_work_mode(raw_df), "remote_option") == [
        "onsite",
        "hybrid",
        "unknown",
        "remote",
        "hybrid",
        "unknown",
    ]


def test_level_is_explicit_or_inferred_from_title_or_experience(spark, rules):
    cases = [
        ({"level": "Fresher", "job_title": "Head of Data"}, ("Intern/Fresher", 0)),
        ({"level": "L5", "job_title": "Trưởng phòng, junior team"}, ("Manager", 0)),
        ({"level": " \n", "job_title": "Sr. Dev"}, ("Senior", 1)),
        ({"job_title": "Dev Sr"}, ("Unknown", 1)),
        ({"job_title": "Internal Tools Dev"}, ("Intern/Fresher", 1)),
        ({"job_title": "Junior Specialist"}, ("Senior", 1)),
        ({"job_title": "Junior Specialist", "experience_years": "9"}, ("Junior", 1)),
        ({"experience_years": "8"}, ("Senior", 1)),
        ({"experience_years": "8.5"}, ("Lead", 1)),
    ]
    raw_df = normalize.with_experience(
        raw_postings(spark, *(record for record, _ in cases))
    )
    assert collect_tuples(
        normalize.with_level(raw_df, rules), "level", "level_inferred"
    ) == [expected for _, expected in cases]


def test_role_rules_apply_by_priority_unless_excluded(spark, rules):
    raw_df = raw_postings(
        spark,
        {"job_title": "Backend Dev", "job_description": "A full-stack team"},
        {"job_title": "Python Software Engineer"},
        {"job_title": "Software Engineer", "tech_stack": "Vue"},
        {"job_title": "JavaScript QA"},
        {"job_title": "Data", "tech_stack": "Engineer"},
        {"job_title": " ", "tech_stack": "Android"},
    )
    assert collect_tuples(
        normalize.with_role(raw_df, rules), "job_title_group", "primary_language_hint"
    ) == [
        ("Full-stack Developer", None),
        ("Back-end Developer", "python"),
        ("Front-end Developer", None),
        ("QA-QC", "java"),
        (classify.OTHER_ROLES, None),
        (None, None),
    ]


def test_company_rules_count_each_phrase_once(spark, rules):
    raw_df = raw_postings(
        spark,
        {"company_type": "Sản phẩm", "company_name": "Offshore Ltd"},
        {"company_type": "Other", "company_name": "Offshore Ltd"},
        {"job_description": "Our services"},
        {"job_description": "Service after service"},
    )
    classified_df = normalize.with_company_type(raw_df, rules)
    assert collect_tuples(classified_df, "company_type", "company_type_inferred") == [
        ("Product", 0),
        ("Outsource", 0),
        ("Service/Consulting", 1),
        (None, 0),
    ]


def test_empty_rule_tables_fall_back_to_defaults(spark):
    empty_rules = RuleBook(lambda name: table(spark, name, []))
    df = normalize.with_experience(
        raw_postings(spark, {"job_title": "Senior Backend Dev", "location": "hanoi"})
    )
    for transform in (
        normalize.with_locations,
        normalize.with_level,
        normalize.with_role,
        normalize.with_company_type,
    ):
        df = transform(df, empty_rules)
    assert collect_tuples(
        df, "primary_city", "level", "job_title_group", "company_type"
    ) == [("Hanoi", "Unknown", classify.OTHER_ROLES, None)]
