"""Extract fields from stored job pages using each board's HTML layout."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    size,
    substring_index,
    transform,
    try_element_at,
    when,
)

from jobloom.functions import phrases
from jobloom.functions.columns import empty_to_null
from jobloom.functions.markup import ExtractionSpec, extract_fields
from jobloom.functions.text import tidy

# The element that distinguishes a job page from other responses, such as an access-denied page.
JOB_PAGE_SELECTORS = {"boarda": ".job-header h1", "boardb": ".job-body"}

_FETCH_COLUMNS = ("fetch_id", "crawl_id", "url", "fetched_at")

_LAYOUT_A = {
    "titles": ExtractionSpec(JOB_PAGE_SELECTORS["boarda"]),
    "employers": ExtractionSpec(".employer-name"),
    "facts": ExtractionSpec(
        ".employer-info .fact", parts={"cells": ExtractionSpec(".col")}
    ),
    "salaries": ExtractionSpec(".salary .amount"),
    "notes": ExtractionSpec(".header-item span"),
    "addresses": ExtractionSpec(".address span"),
    "tag_rows": ExtractionSpec(
        ".tag-row",
        parts={"labels": ExtractionSpec(".label"), "tags": ExtractionSpec("a.tag")},
    ),
    "sections": ExtractionSpec(
        ".job-content h2",
        parts={
            "headings": ExtractionSpec(""),
            "texts": ExtractionSpec("", nearest_ancestor="div"),
        },
    ),
}

_LAYOUT_B = {
    "logos": ExtractionSpec(".company-name img", attribute="alt"),
    "bodies": ExtractionSpec(
        JOB_PAGE_SELECTORS["boardb"],
        parts={
            "titles": ExtractionSpec("h1.job-title"),
            "salaries": ExtractionSpec(".section-salary .value"),
            "place_links": ExtractionSpec(".section-location .value a"),
            "places": ExtractionSpec(".section-location .value"),
            "experiences": ExtractionSpec(".section-experience .value"),
            "deadlines": ExtractionSpec(".deadline-date"),
            "sections": ExtractionSpec(
                ".desc-item",
                parts={
                    "headings": ExtractionSpec("h3"),
                    "texts": ExtractionSpec(".content", separate_nodes=True),
                },
            ),
            "tag_groups": ExtractionSpec(
                ".tag-group",
                parts={
                    "labels": ExtractionSpec(".group-name"),
                    "tags": ExtractionSpec("a.item"),
                },
            ),
        },
    ),
}


def _first_text(texts: Column) -> Column:
    return tidy(get(texts, 0))


def _last_item(items: Column) -> Column:
    return try_element_at(items, lit(-1))


def _contains_phrase(text: Column, phrase: str) -> Column:
    return lower(tidy(text)).contains(phrase).eqNullSafe(True)


def _filter_by_label(items: Column, label_field: str, phrase: str) -> Column:
    """Keep the items whose first ``label_field`` value contains ``phrase``."""
    return F.filter(
        items, lambda item: _contains_phrase(get(item[label_field], 0), phrase)
    )


def _joined(texts: Column, separator: str) -> Column:
    """Clean and join the non-blank texts, returning null if there are none."""
    return empty_to_null(
        array_join(transform(texts, lambda text: tidy(text)), separator)
    )


def _extract_fields_a(page: Column) -> dict[str, Column]:
    def get_employer_info(label: str) -> Column:
        return tidy(
            get(_last_item(_filter_by_label(page["facts"], "cells", label))["cells"], 1)
        )

    def get_header_text(*, is_posted_text: bool) -> Column:
        return tidy(
            _last_item(
                F.filter(
                    page["notes"],
                    lambda text: _contains_phrase(text, "posted") == is_posted_text,
                )
            )
        )

    def get_section_text(heading: str) -> Column:
        return _first_text(
            _last_item(_filter_by_label(page["sections"], "headings", heading))["texts"]
        )

    return {
        "is_job_page": size(page["titles"]) > 0,
        "job_title": _first_text(page["titles"]),
        "company_name": _first_text(page["employers"]),
        "company_type": get_employer_info("company type"),
        "company_industry": get_employer_info("company industry"),
        "salary_text": _first_text(page["salaries"]),
        "posted_text": get_header_text(is_posted_text=True),
        "mode_text": get_header_text(is_posted_text=False),
        "location": tidy(substring_index(get(page["addresses"], 0), ",", -1)),
        "tech_stack": _joined(
            get(_filter_by_label(page["tag_rows"], "labels", "skills"), 0)["tags"], ", "
        ),
        "job_description": get_section_text("job description"),
        "experience_text": get_section_text("experience"),
    }


def _extract_fields_b(page: Column) -> dict[str, Column]:
    body = get(page["bodies"], 0)
    description = get(
        flatten(_filter_by_label(body["sections"], "headings", "mô tả")["texts"]), 0
    )
    skill_tags = flatten(
        _filter_by_label(body["tag_groups"], "labels", "chuyên môn")["tags"]
    )
    return {
        "is_job_page": body.isNotNull(),
        "job_title": _first_text(body["titles"]),
        "company_name": _first_text(page["logos"]),
        "salary_text": _first_text(body["salaries"]),
        "location": _first_text(concat(body["place_links"], body["places"])),
        "experience_text": _first_text(body["experiences"]),
        "deadline": _first_text(body["deadlines"]),
        "job_description": _joined(description, "\n"),
        # The board truncates long tags with an ellipsis, which makes them unusable as skill names.
        "tech_stack": _joined(
            F.filter(skill_tags, lambda tag: ~tag.contains("...")), ", "
        ),
    }


class _BoardParser(NamedTuple):
    """The HTML layout and field parsers for one board's job pages."""

    layout: Mapping[str, ExtractionSpec]
    fields: Callable[[Column], dict[str, Column]]
    pay: Callable[[Column], Column]
    experience: Callable[[Column], Column]


_BOARD_PARSERS = {
    "boarda": _BoardParser(
        _LAYOUT_A,
        _extract_fields_a,
        partial(phrases.pay_range, decimals=False, teaser="love"),
        phrases.experience_phrase,
    ),
    "boardb": _BoardParser(
        _LAYOUT_B,
        _extract_fields_b,
        partial(phrases.pay_range, decimals=True),
        phrases.first_integer,
    ),
}


def parse_pages(pages: DataFrame, board: str) -> DataFrame:
    """Return the fetch columns, is_job_page and the parsed text fields for every stored row of a board."""
    board_pages_df = pages.filter(col("board") == board)
    parsed_df = board_pages_df.select(
        *_FETCH_COLUMNS,
        extract_fields(col("html"), _BOARD_PARSERS[board].layout).alias("page"),
    )
    return parsed_df.withColumns(_BOARD_PARSERS[board].fields(col("page"))).drop("page")


def extract_job_fields(pages: DataFrame, board: str) -> DataFrame:
    """Return fetch_id, crawl_id, url and the text fields for each distinct job page fetch of a board."""
    return (
        parse_pages(pages, board)
        .filter("is_job_page")
        .drop("is_job_page", "fetched_at")
        .distinct()
    )


def with_salary_and_experience(fields_df: DataFrame, board: str) -> DataFrame:
    """Add salary_min, salary_max, currency and experience_years using the board's parsers."""
    parser = _BOARD_PARSERS[board]
    parsed_columns = {
        "pay": parser.pay(col("salary_text")),
        "experience_years": parser.experience(col("experience_text")),
    }
    return fields_df.withColumns(parsed_columns).select("*", "pay.*").drop("pay")


def terms(pages: DataFrame, *columns: str) -> DataFrame:
    """Return fetch_id, board and the given ``with_salary_and_experience`` columns, once per job page of any board."""

    def parse_board(board: str) -> DataFrame:
        parsed_df = with_salary_and_experience(
            parse_pages(pages, board).filter("is_job_page"), board
        )
        return parsed_df.select("fetch_id", lit(board).alias("board"), *columns)

    return reduce(DataFrame.union, map(parse_board, _BOARD_PARSERS)).distinct()


def with_is_job_page(pages: DataFrame) -> DataFrame:
    """Replace html with is_job_page, which indicates whether the fetch yields a job record."""
    matches = extract_fields(
        col("html"),
        {
            board: ExtractionSpec(selector, attribute="class")
            for board, selector in JOB_PAGE_SELECTORS.items()
        },
    )
    board_checks = (
        when(col("board") == board, size(f"found.{board}") > 0)
        for board in JOB_PAGE_SELECTORS
    )
    flagged_df = pages.withColumn("found", matches).withColumn(
        "is_job_page", coalesce(*board_checks, lit(False))
    )
    return flagged_df.drop("html", "found")
