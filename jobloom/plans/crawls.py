"""Build a crawl's raw records and audit reports from its stored listing pages and job pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_sub,
    format_string,
    isnotnull,
    left,
    lit,
    lpad,
    min_by,
    regexp_replace,
    struct,
    when,
)

from jobloom.functions import phrases
from jobloom.functions.origin import build_crawl_name
from jobloom.operators.dedup import deduplicate_by_key
from jobloom.operators.joins import join_group_stats
from jobloom.plans import job_pages, listings
from jobloom.schemas import RAW_COLUMNS
from jobloom.scratch import checkpoint, stage_as_parquet

_CRAWL_KEY = ("crawl_id", "board")

# The raw columns that each board can populate.
BOARD_COLUMNS = {
    "boarda": tuple(name for name in RAW_COLUMNS if name not in ("deadline", "level")),
    "boardb": tuple(
        name
        for name in RAW_COLUMNS
        if name not in ("company_type", "company_industry", "level")
    ),
}


def _with_boarda_listing_fields(
    fetched: DataFrame, listing_pages: DataFrame
) -> DataFrame:
    """Add the work mode and posted date to listed boarda jobs. Both come from the job page itself."""
    listed = (
        listings.extract_cards(listing_pages.filter(col("board") == "boarda"))
        .select("crawl_id", "url")
        .distinct()
    )
    age_days = phrases.english_age_in_days(col("posted_text"))
    return fetched.join(listed, ["crawl_id", "url"]).withColumns(
        {
            "remote_option": phrases.extract_work_mode(col("mode_text")),
            "posted_date": date_sub(col("fetched_at").cast("date"), age_days),
        }
    )


def _with_boardb_listing_fields(
    fetched: DataFrame, listing_pages: DataFrame
) -> DataFrame:
    """Join the posting age, which boardb shows only on listings. Work mode is unavailable and defaults to onsite."""
    with_dates = fetched.join(
        listings.compute_link_ages(listing_pages), ["crawl_id", "url"]
    )
    return with_dates.withColumn("remote_option", lit("onsite"))


def records(board: str, listing_pages: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Return crawl_id, url and the raw columns for each job listed in a crawl, using its earliest successful fetch.

    ``parsed_pages`` holds the board's job pages, as returned by ``job_pages.parse_pages``.
    """
    earliest = deduplicate_by_key(
        parsed_pages, ["crawl_id", "url"], struct("fetched_at", "fetch_id")
    )
    listed = {
        "boarda": _with_boarda_listing_fields,
        "boardb": _with_boardb_listing_fields,
    }[board](earliest, listing_pages)
    return job_pages.with_salary_and_experience(listed, board).select(
        "crawl_id", "url", *BOARD_COLUMNS[board]
    )


def _crawl_starts(listing_pages: DataFrame) -> DataFrame:
    page_count = count_distinct("listing_id").alias("pages")
    return listing_pages.groupBy(*_CRAWL_KEY).agg(
        page_count, F.min("crawl_started").alias("started")
    )


def _with_crawl_start(df: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Add ``started``. ``df`` should be materialized: it is read twice, as large crawls are split by row count."""
    crawl_stats = _crawl_starts(listing_pages).join(
        df.groupBy(*_CRAWL_KEY).count(), list(_CRAWL_KEY)
    )
    return join_group_stats(
        df, crawl_stats, _CRAWL_KEY, group_size="count", spread_by=["url"]
    )


def with_crawl_name(df: DataFrame, board: str, listing_pages: DataFrame) -> DataFrame:
    """Add ``crawl``, the name under which a crawl's records are published."""
    with_start = _with_crawl_start(df.withColumn("board", lit(board)), listing_pages)
    return with_start.select(
        *df.columns, build_crawl_name(col("board"), col("started")).alias("crawl")
    )


def raw_records(
    board: str, listing_pages: DataFrame, detail_pages: DataFrame
) -> DataFrame:
    """Return a board's ``records`` for cleaning: row_id, source, crawl_date, all raw columns as strings, crawl_id, url.

    The row_id sorts by crawl start time, then by crawl, then by the order in which the links were discovered.
    """
    parsed_pages = job_pages.parse_pages(detail_pages, board).filter("is_job_page")
    links = listings.extract_numbered_links(
        listing_pages.filter(col("board") == board)
    ).select(*listings.LINK_KEY, "link_no")
    staged = stage_as_parquet(
        records(board, listing_pages, parsed_pages).join(links, ["crawl_id", "url"])
    )
    dtypes = dict(staged.dtypes)

    def cast_to_string(name: str) -> Column:
        if dtypes.get(name) == "double":
            return when(
                isnotnull(name),
                regexp_replace(format_string("%.20f", name), r"\.?0+$", ""),
            )
        return (col(name) if name in dtypes else lit(None)).cast("string")

    start_time = left(col("started").cast("string"), lit(len("YYYY-MM-DD HH:MM:SS")))
    sortable_ids = (
        lpad(F.hex(col(name).bitwiseXOR(-(1 << 63))), 16, "0")
        for name in ("crawl_id", "link_no")
    )
    return _with_crawl_start(staged, listing_pages).select(
        concat_ws(" ", start_time, *sortable_ids, "board").alias("row_id"),
        col("board").alias("source"),
        start_time.cast("timestamp_ntz").alias("crawl_date"),
        *(cast_to_string(name).alias(name) for name in RAW_COLUMNS),
        "crawl_id",
        "url",
    )


def _links_with_attempts(
    listing_pages: DataFrame, detail_pages: DataFrame
) -> DataFrame:
    """Return each listed URL with attempts, last_attempt and ``good`` (any fetch succeeded); null if never fetched."""
    listed = listings.extract_cards(listing_pages).select(*listings.LINK_KEY).distinct()
    fetch_stats = (
        job_pages.with_is_job_page(detail_pages)
        .groupBy(*listings.LINK_KEY)
        .agg(
            count_distinct("fetch_id").alias("attempts"),
            F.max("fetched_at").alias("last_attempt"),
            F.max("is_job_page").alias("good"),
        )
    )
    return listed.join(fetch_stats, list(listings.LINK_KEY), "left")


def retry_queue(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Return the listed URLs that have not yet produced a record, with their attempt count and last attempt time."""
    links = _links_with_attempts(listing_pages, detail_pages)
    return (
        links.filter(~col("good").eqNullSafe(True)).drop("good").fillna({"attempts": 0})
    )


def coverage(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Count each crawl's pages and its total, new (not in an earlier crawl), fetched, parsed and pending links."""
    links = checkpoint(
        _links_with_attempts(listing_pages, detail_pages).select(
            *listings.LINK_KEY, "good"
        )
    )
    progress = links.groupBy(*_CRAWL_KEY).agg(
        count("*").alias("links"),
        count("good").alias("fetched"),
        count_if("good").alias("parsed"),
    )
    new_links = (
        _with_crawl_start(links, listing_pages)
        .groupBy("board", "url")
        .agg(min_by("crawl_id", struct("started", "crawl_id")).alias("crawl_id"))
        .groupBy(*_CRAWL_KEY)
        .agg(count("*").alias("new_links"))
    )
    audit = (
        _crawl_starts(listing_pages)
        .join(progress, list(_CRAWL_KEY), "left")
        .join(new_links, list(_CRAWL_KEY), "left")
    )
    return audit.fillna(0).selectExpr(
        *_CRAWL_KEY,
        "pages",
        "links",
        "new_links",
        "fetched",
        "parsed",
        "links - parsed AS pending",
    )
