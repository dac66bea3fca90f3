"""Row-level cleaning transformations shared by batch and streaming jobs.

Each step reads raw columns and adds or replaces the cleaned columns listed in its docstring. A step only shuffles
if its rule table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    size,
    when,
)

from jobloom.functions import classify, dates, experience, origin, places, salary
from jobloom.functions.columns import flag, string_array_literal
from jobloom.functions.text import is_not_blank, slug, tidy, title_key
from jobloom.operators.bounded import collect_at_most
from jobloom.operators.phrase_search import with_lookup_map
from jobloom.operators.rule_index import with_first_label
from jobloom.sources.rules import RuleBook

# Maximum number of distinct column lists that company rules may search.
MAX_SEARCHES = 100

ROLE_TEXT_COLUMNS = ("job_title", "tech_stack", "job_description")
LOCATION_COLUMNS = (
    "location_list",
    "primary_city",
    "location_bucket",
    "is_multi_location",
)
SALARY_COLUMNS = (
    "salary_min",
    "salary_max",
    "salary_avg",
    "salary_currency",
    "has_salary",
    "salary_band",
    "salary_is_estimated",
    "salary_min_original",
    "salary_max_original",
    "currency_original",
)
SALARY_AUDIT_COLUMNS = (
    "amount_min",
    "amount_max",
    "amount_currency",
    "salary_swapped",
    "salary_invalid",
)


def _slug_column(column: str) -> Column:
    return col(f"_{column}_slug")


def _with_slugs(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any missing slug columns, so that each slug is computed once and reused by later steps."""
    missing = [name for name in columns if f"_{name}_slug" not in records.columns]
    return records.withColumns({f"_{name}_slug": slug(col(name)) for name in missing})


def with_tidied(records: DataFrame, *columns: str) -> DataFrame:
    """Replace the given text columns with their cleaned values."""
    return records.withColumns({name: tidy(col(name)) for name in columns})


def with_origin(records: DataFrame) -> DataFrame:
    """Parse source and crawl_date from file_name."""
    stem = col("_stem")
    with_stem_df = records.withColumn("_stem", origin.file_stem(col("file_name")))
    return with_stem_df.withColumns(
        {
            "source": origin.parse_source_name(stem),
            "crawl_date": origin.parse_crawl_time(stem),
        }
    ).drop("_stem")


def with_text_keys(records: DataFrame) -> DataFrame:
    """Add title_key and company_key. Raw and cleaned text produce the same keys."""
    return records.withColumns(
        {
            "title_key": title_key(col("job_title")),
            "company_key": slug(col("company_name")),
        }
    )


def _with_city_list(records: DataFrame, rules: RuleBook, output_col: str) -> DataFrame:
    if not rules.is_large("place_aliases"):
        return records.withColumn(
            output_col, places.city_list(col("location"), rules.places)
        )
    with_slugs_df = records.withColumn(
        output_col, places.extract_location_slugs(col("location"))
    )
    with_lookup_df = with_lookup_map(
        with_slugs_df, col(output_col), rules.table("place_aliases"), "_cities"
    )
    return with_lookup_df.withColumn(
        output_col, places.resolve_cities(col(output_col), col("_cities"))
    ).drop("_cities")


def with_locations(records: DataFrame, rules: RuleBook) -> DataFrame:
    """Add the ``LOCATION_COLUMNS``."""
    return (
        _with_city_list(records, rules, "location_list")
        .withColumn("primary_city", places.primary_city(col("location_list")))
        .withColumns(
            {
                "location_bucket": places.bucket_city(col("primary_city")),
                "is_multi_location": flag(size("location_list") > 1),
            }
        )
    )


def with_dates(records: DataFrame) -> DataFrame:
    """Parse posted_date (month first) and deadline (day first)."""
    return records.withColumns(
        {
            "posted_date": dates.parse_date(col("posted_date"), day_first=False),
            "deadline": dates.parse_date(col("deadline"), day_first=True),
        }
    )


def with_salary_amounts(records: DataFrame) -> DataFrame:
    """Add amount_min, amount_max, their amount_currency, and currency_original. Requires source.

    The amounts are not reordered, so amount_min may exceed amount_max.
    """
    amount_min = col("amount_min")
    amount_max = col("amount_max")
    currency = col("amount_currency")
    parsed_columns = {
        "amount_min": salary.parse_amount(col("salary_min")),
        "amount_max": salary.parse_amount(col("salary_max")),
        "currency_original": tidy(col("currency")),
    }
    return (
        records.withColumns(parsed_columns)
        .withColumn(
            "amount_currency",
            salary.infer_currency(
                col("currency_original"), col("source"), amount_min, amount_max
            ),
        )
        .withColumns(
            {
                "amount_min": salary.repair_scale(amount_min, currency),
                "amount_max": salary.repair_scale(amount_max, currency),
            }
        )
    )


def with_salary(records: DataFrame) -> DataFrame:
    """Add the ``SALARY_COLUMNS`` and the ``SALARY_AUDIT_COLUMNS`` that record their derivation. Requires source."""
    amount_min = col("amount_min")
    amount_max = col("amount_max")
    rate = col("_rate")
    # least and greatest skip nulls, so a single amount is used for both bounds.
    low = least(amount_min, amount_max)
    high = greatest(amount_min, amount_max)
    mean = (low * rate + high * rate) / 2
    # True for a usable salary, false for an implausible one, null if both amounts or the currency are missing.
    is_plausible = col("_plausible")
    is_unvalidated = is_plausible.isNull()
    return (
        with_salary_amounts(records)
        .withColumn("_rate", salary.vnd_rate(col("amount_currency")))
        .withColumn("_plausible", mean.between(*salary.VALID_VND_RANGE))
        .withColumns(
            {
                "salary_min": when(is_plausible, low * rate),
                "salary_max": when(is_plausible, high * rate),
                "salary_avg": when(is_plausible, mean),
                "salary_currency": when(is_plausible, "VND"),
                "has_salary": flag(is_plausible),
                "salary_is_estimated": flag(
                    is_plausible & (amount_min.isNull() | amount_max.isNull())
                ),
                "salary_min_original": when(is_plausible, low).when(
                    is_unvalidated, amount_min
                ),
                "salary_max_original": when(is_plausible, high).when(
                    is_unvalidated, amount_max
                ),
                "currency_original": when(
                    is_unvalidated | is_plausible, col("currency_original")
                ),
                "salary_swapped": rate.isNotNull() & (amount_min > amount_max),
                "salary_invalid": ~is_plausible,
            }
        )
        .withColumn("salary_band", salary.salary_band(col("salary_avg")))
        .drop("_rate", "_plausible")
    )


def with_experience(records: DataFrame) -> DataFrame:
    """Parse experience_years as a number and add experience_band."""
    years = col("experience_years")
    parsed_df = records.withColumn("experience_years", experience.parse_years(years))
    return parsed_df.withColumn(
        "experience_band",
        experience.bucket_experience(years, experience.EXPERIENCE_BANDS),
    )


def _with_keyword_level(
    records: DataFrame, text: Column, rules: RuleBook, output_col: str
) -> DataFrame:
    if not rules.is_large("level_rules"):
        return records.withColumn(
            output_col, classify.match_level_keyword(text, rules.levels)
        )
    # An empty keyword matches any text, so its rule has min_hits = 0.
    rule_columns = {
        "any_of": array("keyword"),
        "none_of": string_array_literal([]),
        "min_hits": (col("keyword") != "").cast("int"),
    }
    return with_first_label(
        records,
        [(text, rules.table("level_rules").withColumns(rule_columns))],
        output_col,
    )


def with_level(records: DataFrame, rules: RuleBook) -> DataFrame:
    """Classify level and add level_inferred. Requires numeric experience_years."""
    searches = {
        "_stated_level": _slug_column("level"),
        "_title_level": classify.build_level_search_text(_slug_column("job_title")),
    }
    records = _with_slugs(records, ["level", "job_title"])
    for name, text in searches.items():
        records = _with_keyword_level(records, text, rules, name)
    level = classify.classify_seniority(
        *map(col, searches), _slug_column("job_title"), col("experience_years")
    )
    return records.withColumns(
        {"level": level, "level_inferred": flag(~is_not_blank(col("level")))}
    ).drop(*searches)


def with_work_mode(records: DataFrame) -> DataFrame:
    """Normalize remote_option to onsite, hybrid, remote or unknown."""
    text = concat_ws(" ", "job_title", "job_description")
    return records.withColumn(
        "remote_option", classify.classify_work_mode(col("remote_option"), text)
    )


def with_role(records: DataFrame, rules: RuleBook) -> DataFrame:
    """Add job_title_group (null only if the title is missing or blank) and primary_language_hint."""
    records = _with_slugs(records, ROLE_TEXT_COLUMNS)
    search_text = classify.build_role_search_text(*map(_slug_column, ROLE_TEXT_COLUMNS))
    if rules.is_large("role_rules"):
        rules_df = rules.table("role_rules").withColumn("min_hits", lit(1))
        records = with_first_label(
            records, [(search_text, rules_df)], "job_title_group"
        )
        family = coalesce("job_title_group", lit(classify.OTHER_ROLES))
    else:
        family = classify.classify_role_family(search_text, rules.roles)
    return records.withColumns(
        {
            "job_title_group": when(is_not_blank(col("job_title")), family),
            "primary_language_hint": classify.extract_language_hint(
                _slug_column("job_title")
            ),
        }
    )


def _with_company_label(
    records: DataFrame, rules: RuleBook, output_col: str
) -> DataFrame:
    if not rules.is_large("company_rules"):
        with_slugs_df = _with_slugs(
            records,
            sorted({column for rule in rules.companies for column in rule["searched"]}),
        )
        return with_slugs_df.withColumn(
            output_col, classify.company_type(_slug_column, rules.companies)
        )
    rules_df = rules.table("company_rules").withColumn(
        "none_of", string_array_literal([])
    )
    searches = []
    for (columns,) in sorted(
        collect_at_most(
            rules_df.select("searched").distinct(), MAX_SEARCHES, "list of searches"
        )
    ):
        records = _with_slugs(records, columns)
        search_rules_df = rules_df.filter(
            col("searched") == string_array_literal(columns)
        )
        searches.append((concat_ws(" ", *map(_slug_column, columns)), search_rules_df))
    return with_first_label(records, searches, output_col)


def with_company_type(records: DataFrame, rules: RuleBook) -> DataFrame:
    """Classify company_type, setting company_type_inferred when a type is assigned to a record that stated none."""
    company_type = col("_company_type")
    is_inferred = flag(company_type.isNotNull() & ~is_not_blank(col("company_type")))
    labelled_df = _with_company_label(records, rules, "_company_type")
    return labelled_df.withColumns(
        {"company_type": company_type, "company_type_inferred": is_inferred}
    )
