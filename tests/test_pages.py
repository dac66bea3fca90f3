"""Tests for parsing stored pages, checked against a reference built on the standard library's HTML parser."""

import re
from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest

from jobloom.functions import phrases
from jobloom.functions.markup import ExtractionSpec, extract_from_page
from jobloom.plans import job_pages, listings
from jobloom.plans.crawls import BOARD_COLUMNS
from jobloom.queries import pages as queries
from tests import plain
from tests.support import assert_maps, assert_same_rows, read_sample_table, table


def contains_phrase(text, phrase):
    return phrase in (text or "").lower()


def last(items):
    return next(reversed(list(items)), None)


def fields_on_a(page):
    def get_employer_field(label):
        row = last(
            row
            for row in page.select(".employer-info .fact")
            if contains_phrase(row.text_of(".col"), label)
        )
        return row and next((cell.text for cell in row.select(".col")[1:]), None)

    def get_section_text(title):
        node = last(
            heading
            for heading in page.select(".job-content h2")
            if contains_phrase(heading.text, title)
        )
        while node and node.tag != "div":
            node = node.parent
        return node and node.text

    header_texts = [span.text for span in page.select(".header-item span")]
    skill_rows = [
        row
        for row in page.select(".tag-row")
        if contains_phrase(row.text_of(".label"), "skills")
    ]
    return {
        "job_title": page.text_of(".job-header h1"),
        "company_name": page.text_of(".employer-name"),
        "company_type": get_employer_field("company type"),
        "company_industry": get_employer_field("company industry"),
        "salary_text": page.text_of(".salary .amount"),
        "posted_text": last(
            text for text in header_texts if contains_phrase(text, "posted")
        ),
        "mode_text": last(
            text for text in header_texts if not contains_phrase(text, "posted")
        ),
        "location": plain.tidy((page.text_of(".address span") or "").split(",")[-1]),
        "tech_stack": ", ".join(
            tag.text
            for row in skill_rows[:1]
            for tag in row.select("a.tag")
            if tag.text
        )
        or None,
        "job_description": get_section_text("job description"),
        "experience_text": get_section_text("experience"),
    }


def fields_on_b(page):
    body = page.select(".job-body")[0]
    sections = [
        item
        for item in body.select(".desc-item")
        if contains_phrase(item.text_of("h3"), "mô tả")
    ]
    lines = next(
        (content.texts() for item in sections for content in item.select(".content")),
        [],
    )
    groups = [
        group
        for group in body.select(".tag-group")
        if contains_phrase(group.text_of(".group-name"), "chuyên môn")
    ]
    tags = [tag.text for group in groups for tag in group.select("a.item")]
    return {
        "job_title": body.text_of("h1.job-title"),
        "company_name": next(
            (
                plain.tidy(logo.attributes.get("alt"))
                for logo in page.select(".company-name img")
            ),
            None,
        ),
        "salary_text": body.text_of(".section-salary .value"),
        "location": body.text_of(
            ".section-location .value"
            + (" a" if body.select(".section-location .value a") else "")
        ),
        "experience_text": body.text_of(".section-experience .value"),
        "deadline": body.text_of(".deadline-date"),
        "job_description": "\n".join(filter(None, map(plain.tidy, lines))) or None,
        "tech_stack": ", ".join(tag for tag in tags if tag and "..." not in tag)
        or None,
    }


def parse_salary_and_experience(board, fields):
    salary_text = (fields["salary_text"] or "").lower().replace(",", "")
    experience_text = (fields["experience_text"] or "").lower()
    if board == "boarda":
        numbers = [] if "love" in salary_text else re.findall(r"\d+", salary_text)
        templates = {
            r"(\d+) *- *(\d+)\+?": r"\1-\2 years",
            r"(\d+)\+": r"\1+ years",
            r"(\d+)": r"\1 years",
        }
        years = [
            match.expand(template)
            for pattern, template in templates.items()
            for match in re.finditer(pattern + " *(?:year|năm)", experience_text)
        ]
    else:
        numbers, years = re.findall(r"\d+(?:\.\d+)?", salary_text), [
            str(int(digits)) for digits in re.findall(r"\d+", experience_text)
        ]
    currency, multiplier = (
        ("USD", 1) if "usd" in salary_text or "$" in salary_text else ("VND", 1e6)
    )
    amounts = [float(number) * multiplier for number in numbers[:2]] or [None]
    return {
        "salary_min": amounts[0],
        "salary_max": amounts[-1],
        "currency": currency if numbers else None,
        "experience_years": next(iter(years), None),
    }


def parse_job_fetches(rows):
    """Deduplicate by fetch_id and yield (row, parsed fields) for each job page, earliest first."""
    for row in sorted(
        {row["fetch_id"]: row for row in rows}.values(),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    ):
        page = plain.parse_page(row["html"])
        if row["board"] in job_pages.JOB_PAGE_SELECTORS and page.select(
            job_pages.JOB_PAGE_SELECTORS[row["board"]]
        ):
            yield row, (fields_on_a if row["board"] == "boarda" else fields_on_b)(page)


def extract_job_cards(board, page):
    if board == "boarda":
        yield from (
            (title.attributes.get("data-url", ""), None)
            for title in page.select("div.job-card h3")
        )
    for item in page.select(".result-item") if board == "boardb" else []:
        if job_id := item.attributes.get("data-job-id", "").strip():
            job_id_links = [
                link
                for link in item.select("a")
                if f"/{job_id}.html" in link.attributes.get("href", "")
            ]
            for link in (item.select("h3.title a") + job_id_links)[:1]:
                yield link.attributes.get("href", ""), item.text_of(".label-update")


def parse_age_days(label):
    age = re.sub("đăng|cập nhật", "", (label or "").lower()).strip()
    if not re.search(r"\d", age) or "phút" in age or "giờ" in age:
        return 0 if age else None
    count = int(re.search(r"\d+", age)[0])
    return next(
        (
            count * days
            for unit, days in (("ngày", 1), ("tuần", 7), ("tháng", 30))
            if unit in age and count <= 9999
        ),
        None,
    )


def extract_links(rows):
    links, link_counts = {}, Counter()
    for row in sorted(
        {row["listing_id"]: row for row in rows}.values(),
        key=lambda row: (row["page_no"], row["listing_id"]),
    ):
        crawl_key = row["crawl_id"], row["board"]
        for link, label in extract_job_cards(
            row["board"], plain.parse_page(row["html"])
        ):
            if url := link.split("?")[0]:
                if (*crawl_key, url) not in links:
                    link_counts[crawl_key] += 1
                    days_ago = parse_age_days(label)
                    posted_date = (
                        None
                        if days_ago is None
                        else row["crawl_started"].date() - timedelta(days_ago)
                    )
                    link_fields = {
                        "url": url,
                        "link_no": link_counts[crawl_key],
                        "sightings": 0,
                        "days_ago": days_ago,
                        "posted_date": posted_date,
                    }
                    links[*crawl_key, url] = row | link_fields
                links[*crawl_key, url]["sightings"] += 1
    return links


def key_of(row):
    return row["crawl_id"], row["board"], row["url"]


def assert_same_rows_on_df_columns(df, expected):
    """Assert that ``df`` matches the expected rows, comparing only the columns in ``df``."""
    assert_same_rows(df, [{name: row[name] for name in df.columns} for row in expected])


@pytest.fixture(scope="module")
def fetches(samples):
    return list(parse_job_fetches(read_sample_table(samples, "detail_pages")))


@pytest.fixture(scope="module")
def links(samples):
    return extract_links(read_sample_table(samples, "listing_pages"))


def test_listing_links_and_ages_match_reference(spark, samples, links):
    assert_same_rows_on_df_columns(
        queries.listing_links(spark, samples), links.values()
    )
    assert_same_rows_on_df_columns(
        queries.listing_ages(spark, samples),
        [link for link in links.values() if link["board"] == "boardb"],
    )


@pytest.mark.parametrize("board", ["boarda", "boardb"])
def test_detail_fields_match_reference(spark, samples, fetches, board):
    actual_df = getattr(queries, f"detail_fields_{board[-1]}")(spark, samples)
    assert_same_rows_on_df_columns(
        actual_df, [row | fields for row, fields in fetches if row["board"] == board]
    )


def test_salary_and_experience_match_reference(spark, samples, fetches):
    expected = [
        row | parse_salary_and_experience(row["board"], fields)
        for row, fields in fetches
    ]
    assert_same_rows_on_df_columns(queries.page_salaries(spark, samples), expected)
    assert_same_rows_on_df_columns(queries.page_experience(spark, samples), expected)


@pytest.mark.parametrize("board", ["boarda", "boardb"])
def test_crawl_records_match_reference(spark, samples, fetches, links, board):
    expected = {}
    for row, fields in fetches:
        if row["board"] == board and key_of(row) in links:
            days_ago = (
                re.search(r"(\d+) *day|$", (fields.get("posted_text") or "").lower())[1]
                or 0
            )
            detail_page_date = row["fetched_at"].date() - timedelta(int(days_ago))
            posted_date = (
                detail_page_date
                if board == "boarda"
                else links[key_of(row)]["posted_date"]
            )
            mode = next(
                (
                    mode
                    for mode in ("remote", "hybrid")
                    if contains_phrase(fields.get("mode_text"), mode)
                ),
                "onsite",
            )
            expected.setdefault(
                key_of(row),
                row
                | fields
                | parse_salary_and_experience(board, fields)
                | {"posted_date": posted_date, "remote_option": mode},
            )
    actual_df = getattr(queries, f"crawl_board_{board[-1]}")(spark, samples)
    assert actual_df.columns == ["crawl_id", "url", *BOARD_COLUMNS[board]]
    assert_same_rows_on_df_columns(actual_df, expected.values())


def test_crawl_coverage_matches_reference(spark, samples, fetches, links):
    pages = read_sample_table(samples, "listing_pages")
    fetched_keys = set(map(key_of, read_sample_table(samples, "detail_pages")))
    parsed_keys = {key_of(row) for row, _ in fetches}
    seen_links = set()
    expected = []
    sorted_pages = sorted(
        pages, key=lambda page: (page["crawl_started"], page["crawl_id"])
    )
    for crawl_key in dict.fromkeys(
        (page["crawl_id"], page["board"]) for page in sorted_pages
    ):
        link_keys = {key for key in links if key[:2] == crawl_key}
        new_links = {key[1:] for key in link_keys} - seen_links
        seen_links |= new_links
        page_ids = {
            page["listing_id"]
            for page in pages
            if (page["crawl_id"], page["board"]) == crawl_key
        }
        keys_by_metric = {
            "pages": page_ids,
            "links": link_keys,
            "new_links": new_links,
            "fetched": link_keys & fetched_keys,
            "parsed": link_keys & parsed_keys,
            "pending": link_keys - parsed_keys,
        }
        expected.append(
            {
                "crawl_id": crawl_key[0],
                "board": crawl_key[1],
                **{metric: len(keys) for metric, keys in keys_by_metric.items()},
            }
        )
    assert_same_rows(queries.crawl_coverage(spark, samples), expected)


def test_retry_queue_matches_reference(spark, samples, fetches, links):
    attempts = {key: {} for key in links.keys() - {key_of(row) for row, _ in fetches}}
    for row in read_sample_table(samples, "detail_pages"):
        attempts.get(key_of(row), {})[row["fetch_id"]] = row["fetched_at"]
    expected = [
        links[key]
        | {
            "attempts": len(fetch_times),
            "last_attempt": max(fetch_times.values(), default=None),
        }
        for key, fetch_times in attempts.items()
    ]
    assert_same_rows_on_df_columns(queries.crawl_retry_queue(spark, samples), expected)


def test_selectors_ignore_comments_scripts_and_partial_class_matches():
    markup = """<!DOCTYPE html><!-- <p class="x">comment</p> --><script>'<p class="x">script</p>'</script>
        <p class="xx" title="a > b">other</p>
        <div><div><p class="y x x" title="&quot;q&quot;">1 &lt; 2<br>ok<style>p {}</style></p></div></div>"""
    specs = {
        "texts": ExtractionSpec("div p.x"),
        "titles": ExtractionSpec("p[title]", attribute="title"),
        "inside_void": ExtractionSpec("br p"),
    }
    assert extract_from_page(markup, specs) == {
        "texts": ["1 < 2 ok"],
        "titles": ["a > b", '"q"'],
        "inside_void": [],
    }


def test_job_field_extraction_handles_malformed_pages(spark):
    fetched_at = datetime(2026, 4, 1)
    html_by_board = {
        "boarda": [
            '<div class="job-header"><h1></h1></div><p class="header-item"><span>Remote</span><span> </span></p>',
            '<p class="job-header"><h1>A</h1></p><section class="job-content"><h2>JOB\nDescription</h2></section>'
            '<p class="address"><span>Ward 1, </span></p>'
            '<p class="employer-info"><b class="fact"><i class="col">Company type</i></b></p>',
        ],
        "boardb": [
            '<p class="company-name"><img><img alt="Second"></p>'
            '<div class="job-body"></div><h1 class="job-title">Outside</h1>',
            '<div class="job-body"><div class="desc-item"><h3>Mô tả</h3></div>'
            '<div class="desc-item"><h3>MÔ TẢ</h3><p class="content">a<!-- -->b<br>&nbsp;</p></div>'
            '<p class="section-location"><b class="value">Hue <a></a></b></p></div>',
        ],
    }
    pages = [
        (board, html)
        for board, board_pages in html_by_board.items()
        for html in (*board_pages, None, "", "<h1>Blocked</h1>")
    ]
    rows = [
        {
            "fetch_id": fetch_id,
            "crawl_id": 1,
            "board": board,
            "url": "u",
            "fetched_at": fetched_at,
            "html": html,
        }
        for fetch_id, (board, html) in enumerate(pages)
    ]
    for board in html_by_board:
        expected = [
            row | fields
            for row, fields in parse_job_fetches(rows)
            if row["board"] == board
        ]
        assert len(expected) == 2
        assert_same_rows_on_df_columns(
            job_pages.extract_job_fields(table(spark, "detail_pages", rows * 2), board),
            expected,
        )


def test_large_crawl_links_are_numbered_across_partitions(spark, limits):
    titles = "".join(
        f'<h3 data-url="{url}"></h3>' for url in ("job/{}?from=list", "?x", "ad")
    )
    card_template = f'<div class="job-card">{titles}</div>'
    crawl = {"crawl_id": 1, "board": "boarda", "crawl_started": datetime(2026, 4, 1)}
    rows = [
        crawl
        | {"listing_id": i, "page_no": i % 7, "html": card_template.format(i % 50)}
        for i in range(80)
    ]
    assert_same_rows_on_df_columns(
        listings.extract_numbered_links(table(spark, "listing_pages", rows + rows[:9])),
        extract_links(rows).values(),
    )


def test_parses_age_experience_and_salary_phrases(spark):
    age_cases = {
        "Đăng 3 ngày trước": 3,
        "CẬP NHẬT 2 TUẦN": 14,
        "1 tháng": 30,
        "99999 giờ": 0,
        "hôm qua": 0,
        "2 năm": None,
    }
    assert_maps(
        spark,
        phrases.vietnamese_age_in_days,
        {**age_cases, "9" * 30 + " ngày": None, "Đăng": None, None: None},
    )
    assert_maps(
        spark,
        phrases.english_age_in_days,
        {"Posted 2 hours, 3 Days ago": 3, "10000 days": None, "now": 0, None: 0},
    )
    experience_cases = {
        "5 years or 2 - 03+ Years": "2-03 years",
        "1 year, 4+năm": "4+ years",
        "7years": "7 years",
        "12 months": None,
    }
    assert_maps(spark, phrases.experience_phrase, experience_cases)
    assert_maps(
        spark,
        phrases.first_integer,
        {"Dưới 01 năm": "1", "00": "0", "9" * 30: "9" * 30, "Không": None},
    )
    parse_board_b_salary = partial(phrases.pay_range, decimals=True)
    assert_maps(
        spark,
        lambda text: parse_board_b_salary(text)["salary_max"],
        {"7.5 - 9.5 - 12 triệu": 9.5e6, "Tới 1,500 USD": 1500, "Thoả thuận": None},
    )
