"""Parse, correct and bucket monthly salaries."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    greatest,
    lit,
    regexp_substr,
    replace,
    upper,
    when,
)

from jobloom.functions.columns import nested_literal, let, string_map_literal
from jobloom.functions.origin import BOARD_CURRENCIES
from jobloom.functions.text import NUMBER_PATTERN, tidy

MILLION = 1_000_000

# VND per unit of each supported currency.
VND_RATES = {"VND": 1, "USD": 25_000}
# A mean monthly salary outside this VND range is treated as a parsing error.
VALID_VND_RANGE = (1 * MILLION, 500 * MILLION)

# Currency inference thresholds: amounts at or below the first are USD; amounts at or above the second are VND.
_SURELY_USD, _SURELY_VND = 10_000, MILLION
# VND amounts at or above this threshold were scaled by an extra factor of a million.
_OVERSCALED_VND_THRESHOLD = 1_000 * MILLION
# Enough divisions by a million to bring the largest double below that threshold.
_MAX_RESCALE_STEPS = 50

_PLAIN_AMOUNT_PATTERN = r"\A[0-9]{1,15}(?:\.[0-9]+)?\z"
_DECIMAL_LITERAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:E[+-]?[0-9]+)?\z"


def parse_amount(text: Column) -> Column:
    """Parse a salary amount such as '15M', '20 triệu', '1,500 USD' or '1.7E+07'; return null if there is none."""
    normalised_text = upper(tidy(text))
    for token in (",", " ", "VND", "USD"):
        normalised_text = replace(normalised_text, lit(token))

    def parse_number(amount_text: Column) -> Column:
        multiplier = (
            when(amount_text.rlike(rf"\A{NUMBER_PATTERN}(?:M|TRIEU|TRIỆU)\z"), MILLION)
            .when(amount_text.rlike(rf"\A{NUMBER_PATTERN}K\z"), 1_000)
            .otherwise(1)
        )
        first_number = regexp_substr(amount_text, lit(NUMBER_PATTERN)).cast("double")
        return when(
            amount_text.rlike(_DECIMAL_LITERAL), amount_text.cast("double")
        ).otherwise(first_number * multiplier)

    finite_amount = let(
        let(normalised_text, parse_number),
        lambda amount: when(F.abs(amount) < math.inf, amount),
    )
    return when(text.rlike(_PLAIN_AMOUNT_PATTERN), text.cast("double")).when(
        text.isNotNull(), finite_amount
    )


def infer_currency(
    stated_currency: Column, source: Column, salary_min: Column, salary_max: Column
) -> Column:
    """Use the pre-cleaned ``stated_currency`` if supported, otherwise infer it from the amounts or the job board."""
    max_magnitude = greatest(F.abs(salary_min), F.abs(salary_max))
    currency_code = upper(stated_currency)
    return (
        when(currency_code.isin(*VND_RATES), currency_code)
        .when(max_magnitude <= _SURELY_USD, "USD")
        .when(max_magnitude >= _SURELY_VND, "VND")
        .when(max_magnitude.isNotNull(), string_map_literal(BOARD_CURRENCIES)[source])
    )


def repair_scale(amount: Column, currency: Column) -> Column:
    """Divide an overscaled VND amount by a million until it is below ``_OVERSCALED_VND_THRESHOLD``."""
    rescaled_amount = aggregate(
        array_repeat(lit(MILLION), _MAX_RESCALE_STEPS),
        amount,
        lambda acc, divisor: when(
            acc >= _OVERSCALED_VND_THRESHOLD, acc / divisor
        ).otherwise(acc),
    )
    return when(
        (currency == "VND") & (amount >= _OVERSCALED_VND_THRESHOLD), rescaled_amount
    ).otherwise(amount)


def vnd_rate(currency: Column) -> Column:
    """Return the exchange rate in VND per unit of ``currency``, or null if the currency is unsupported."""
    return nested_literal(VND_RATES, "map<string,double>")[currency]


def salary_band(salary_vnd: Column) -> Column:
    """Bucket a monthly VND salary into a reporting band. Lower bounds are inclusive."""
    return (
        when(salary_vnd >= 50 * MILLION, ">=50M")
        .when(salary_vnd >= 30 * MILLION, "30M-50M")
        .when(salary_vnd >= 15 * MILLION, "15M-30M")
        .when(salary_vnd.isNotNull(), "<15M")
    )
