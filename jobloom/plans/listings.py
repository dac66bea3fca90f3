"""Extract job links from a crawl's stored listing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
)

from jobloom.functions.markup import ExtractionSpec, extract_fields
from jobloom.functions.phrases import vietnamese_age_in_days
from jobloom.functions.text import is_not_blank, tidy
from jobloom.operators.dedup import deduplicate_by_key
from jobloom.operators.ranking import with_row_number

LINK_KEY = ("crawl_id", "board", "url")
_CARD_ORDER = ("page_no", "listing_id", "place")

# Extraction specs for each board's job cards.
_CARD_SELECTORS = {
    "boarda": ExtractionSpec("div.job-card h3[data-url]", attribute="data-url"),
    "boardb": ExtractionSpec(
        ".result-item",
        parts={
            "ids": ExtractionSpec("", attribute="data-job-id"),
            "title_links": ExtractionSpec("h3.title a", attribute="href"),
            "links": ExtractionSpec("a", attribute="href"),
            "ages": ExtractionSpec(".label-update"),
        },
    ),
}


def _build_card(link: Column, age: Column) -> Column:
    return struct(
        substring_index(link, "?", 1).alias("url"), age.cast("string").alias("age_text")
    )


def _parse_board_b_card(item: Column) -> Column:
    job_id = get(item["ids"], 0)
    job_path = concat(
        lit("/"), regexp_replace(job_id, r"(?U)\A\s+|\s+\z", ""), lit(".html")
    )
    fallback_link = get(
        F.filter(item["links"], lambda href: href.contains(job_path)), 0
    )
    link = when(
        is_not_blank(job_id), coalesce(get(item["title_links"], 0), fallback_link)
    )
    return _build_card(link, get(item["ages"], 0))


def _with_card_list(pages: DataFrame) -> DataFrame:
    """Replace each page's html with a ``cards`` array."""
    board_a_cards = transform("found.boarda", lambda link: _build_card(link, lit(None)))
    board_b_cards = transform("found.boardb", _parse_board_b_card)
    return (
        pages.filter(col("board").isin(*_CARD_SELECTORS) & isnotnull("html"))
        .withColumn("found", extract_fields(col("html"), _CARD_SELECTORS))
        .withColumn(
            "cards",
            when(col("board") == "boarda", board_a_cards).otherwise(board_b_cards),
        )
        .select("listing_id", "crawl_id", "board", "crawl_started", "page_no", "cards")
    )


def _explode_cards(pages: DataFrame) -> DataFrame:
    exploded_df = pages.select("*", posexplode("cards").alias("place", "card"))
    return (
        exploded_df.select("*", "card.*").drop("cards", "card").filter(col("url") != "")
    )


def extract_cards(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per card with a URL. Requires no shuffle, so it also works on streams."""
    return _explode_cards(_with_card_list(pages))


def extract_links(pages: DataFrame) -> DataFrame:
    """Return each crawl's distinct URLs, each with its first card and its occurrence count as ``sightings``."""
    # Deduplicate page rows after parsing, when they are much smaller than the raw HTML.
    cards_df = _explode_cards(_with_card_list(pages).distinct())
    return deduplicate_by_key(
        cards_df, LINK_KEY, struct(*_CARD_ORDER)
    ).withColumnRenamed("copies", "sightings")


def extract_numbered_links(pages: DataFrame) -> DataFrame:
    """Return the links from ``extract_links`` with link_no, their first-seen order within each crawl and board."""
    first_cards_df = extract_links(pages).select(*LINK_KEY, *_CARD_ORDER, "sightings")
    numbered_df = with_row_number(
        first_cards_df, ["crawl_id", "board"], _CARD_ORDER, "link_no"
    )
    return numbered_df.select(*LINK_KEY, "link_no", "listing_id", "sightings")


def compute_link_ages(pages: DataFrame) -> DataFrame:
    """Compute each boardb link's age in days at crawl time and its posting date."""
    days_ago = vietnamese_age_in_days(tidy(col("age_text")))
    link_ages_df = extract_links(pages.filter(col("board") == "boardb")).withColumn(
        "days_ago", days_ago
    )
    posted_date = date_sub(col("crawl_started").cast("date"), col("days_ago"))
    return link_ages_df.select(
        "crawl_id", "url", "days_ago", posted_date.alias("posted_date")
    )
