"""Parse salary, experience, posting age and work mode from free text on job board pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    trim,
    when,
)

from jobloom.functions.columns import contains_any, let
from jobloom.functions.salary import MILLION
from jobloom.functions.text import NUMBER_PATTERN

# Posting ages above this many days, weeks or months are treated as invalid.
MAX_AGE = 9999

_DIGITS = "[0-9]+"
_YEARS = " *(?:year|năm)"


def pay_range(text: Column, *, decimals: bool, teaser: str | None = None) -> Column:
    """Parse text like '$1,000 - 2,000' or '15 - 20 triệu' into a struct of salary_min, salary_max and currency.

    Amounts without '$' or 'USD' are in millions of VND. Text containing the board's ``teaser`` keyword means the
    salary is undisclosed and yields null fields.
    """
    normalised_text = replace(lower(text), lit(","))
    if teaser:
        normalised_text = when(~normalised_text.contains(teaser), normalised_text)
    is_usd = contains_any(normalised_text, "usd", "$")
    multiplier = when(is_usd, 1).otherwise(MILLION)

    def build_salary_range(numbers: Column) -> Column:
        first_amount = get(numbers, 0)
        return struct(
            (first_amount * multiplier).alias("salary_min"),
            (coalesce(get(numbers, 1), first_amount) * multiplier).alias("salary_max"),
            when(first_amount.isNotNull(), when(is_usd, "USD").otherwise("VND")).alias(
                "currency"
            ),
        )

    return let(
        regexp_extract_all(
            normalised_text, lit(NUMBER_PATTERN if decimals else _DIGITS), 0
        ).cast("array<double>"),
        build_salary_range,
    )


def experience_phrase(text: Column) -> Column:
    """Extract the first experience requirement, preferring 'A-B years', then 'A+ years', then 'A years'."""

    def extract_first_match(lowercase_text: Column) -> Column:
        year_range, min_years, exact_years = (
            regexp_substr(lowercase_text, lit(pattern))
            for pattern in (
                rf"{_DIGITS} *- *{_DIGITS}(?=\+?{_YEARS})",
                rf"{_DIGITS}\+(?={_YEARS})",
                rf"{_DIGITS}(?={_YEARS})",
            )
        )
        return concat(
            coalesce(replace(year_range, lit(" ")), min_years, exact_years),
            lit(" years"),
        )

    return let(lower(text), extract_first_match)


def first_integer(text: Column) -> Column:
    """Extract the first sequence of digits as a string without leading zeros."""
    return regexp_replace(regexp_substr(text, lit(_DIGITS)), "^0+(?=[0-9])", "")


def english_age_in_days(text: Column) -> Column:
    """Extract N from 'Posted N days ago'. Null or unrecognised text returns 0 (today)."""
    digits = coalesce(regexp_substr(lower(text), lit(f"{_DIGITS}(?= *day)")), lit("0"))
    return let(
        digits.cast("double"), lambda days: when(days <= MAX_AGE, days.cast("int"))
    )


def vietnamese_age_in_days(text: Column) -> Column:
    """Convert a cleaned label like 'Cập nhật 2 tuần trước' to days. A label without a number returns 0 (today)."""

    def convert_to_days(age_text: Column) -> Column:
        count = regexp_substr(age_text, lit(_DIGITS)).cast("double")
        days_per_unit = (
            when(age_text.contains("ngày"), 1)
            .when(age_text.contains("tuần"), 7)
            .when(age_text.contains("tháng"), 30)
        )
        is_today = count.isNull() | contains_any(age_text, "phút", "giờ")
        return when(
            age_text != "",
            when(is_today, 0).when(count <= MAX_AGE, count.cast("int") * days_per_unit),
        )

    return let(trim(regexp_replace(lower(text), "đăng|cập nhật", "")), convert_to_days)


def extract_work_mode(text: Column) -> Column:
    """Return remote or hybrid if the text mentions it (remote takes precedence), otherwise onsite."""
    lowercase_text = lower(text)
    return (
        when(lowercase_text.contains("remote"), "remote")
        .when(lowercase_text.contains("hybrid"), "hybrid")
        .otherwise("onsite")
    )
