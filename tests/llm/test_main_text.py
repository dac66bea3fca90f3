"""Tests for main-text extraction on sample pages, held-out labelled pages and hand-written synthetic pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobloom.llm import queries
from jobloom.llm.decision_tree import DecisionTree
from jobloom.llm.html_blocks import extract_text_blocks
from jobloom.llm.main_text import MainTextExtractor, build_labelled_blocks
from jobloom.llm.page_examples import generate_labelled_pages
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, collect_column, read_sample_table

FIRST_PARAGRAPH = "The harbour was closed on Monday after a storm had torn several boats from their moorings and flooded the quay."
SECOND_PARAGRAPH = "Repairs are expected to take until spring, the council said, and the ferry will leave from the old pier."
READER_COMMENT = "I have lived here for forty years and never seen anything like it, and nobody in charge seems to care."
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>Local news</a><li><a href=/sport>Sport</a></ul>"
ARTICLE_HTML = f"<h1>Storm hits harbour</h1><p>{FIRST_PARAGRAPH}<p>Nobody was hurt.<p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "html5": f"<header><h1>Daily Tide</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{READER_COMMENT}</article></section></main><aside>{READER_COMMENT}</aside><footer>{FIRST_PARAGRAPH}",
    "class names": f'<div class="cookieBar">{READER_COMMENT}</div><div id="top-menu">{MENU_HTML}</div><div class="entry">{ARTICLE_HTML}'
    f'<div class="comment"><div class="comment-content">{READER_COMMENT * 9}</div></div></div><div>All rights reserved</div>',
    "tables": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><h3>More</h3>{MENU_HTML}</table><center>Copyright 1999</center>",
    "wrapped in a form": f'<form><div class="layout sidebar-left">{MENU_HTML}<div id=content>{ARTICLE_HTML}</div></div></form>',
    "interrupted": f"<article><header><h1>Storm hits harbour</h1><p class=byline>By A. Writer</header><p>{FIRST_PARAGRAPH}</p>"
    f"<div class='ad-slot'>{READER_COMMENT}</div><p>Nobody was hurt.</p><aside>{READER_COMMENT}</aside><p hidden>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
    f"<form><p>{READER_COMMENT}</p><button>Send</button></form>{MENU_HTML}<footer>Filed under weather</footer></article>",
    "line breaks": f"{MENU_HTML}<div><h1>Storm hits harbour</h1>{FIRST_PARAGRAPH}<br><br>Nobody was<br>hurt.<br> <br>{SECOND_PARAGRAPH}</div>",
    "teasers": f"{ARTICLE_HTML}{f'<h3><a href=/x>What else happened</a></h3><p>{READER_COMMENT}</p>' * 3}{MENU_HTML}",
    "anchored heading": f'{MENU_HTML}<h1><a href="#storm">Storm hits harbour</a></h1><p>{FIRST_PARAGRAPH}<p>Nobody was hurt.<p>{SECOND_PARAGRAPH}',
    "links in between": f"<main><h1>Storm hits harbour</h1><p><a href=/map>See where the storm went</a><p>{FIRST_PARAGRAPH}"
    f"<p>Nobody was hurt.<p><a href=/x>Read what else happened today</a><p>{SECOND_PARAGRAPH}</main>",
    "names run together": f"<div id=cookiebanner>{READER_COMMENT}</div><div id=topnav>{READER_COMMENT}</div>{ARTICLE_HTML}"
    f"<div class=commentbox>{READER_COMMENT}</div><div id=rightsidebar>{READER_COMMENT}</div><div id=sitefooter>{READER_COMMENT}</div>",
    "unmarked comments": f"{MENU_HTML}<div>{ARTICLE_HTML}</div><div><h3>Comments</h3>{f'<div>{READER_COMMENT * 4}</div>' * 3}</div>",
    "comments in the article": f"<main>{ARTICLE_HTML}<h2>Kommentare (2)</h2><p>{READER_COMMENT}<h3>Re: storm</h3><p>{READER_COMMENT}</main>",
    "the article alone": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.starter(spark)


def extract_main_texts(spark, extractor, pages):
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    ).selectExpr("*", "1 AS text")
    return collect_column(
        extractor.extract(with_clashing_columns(pages_df.coalesce(2))),
        "text",
        "page_id",
    )


def get_block_texts(page):
    return [text for text, _ in extract_text_blocks(page)]


def test_extracts_article_element_from_sample_pages(spark, samples):
    def extract_article_text(page):
        inner_html = "".join(re.findall(r"(?s)<article>(.*)</article>", page or ""))
        blocks = (
            re.sub("</?b>", "", block).replace("<br>", " ")
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        {
            "page_id": row["page_id"],
            "url": row["url"],
            "text": (text := extract_article_text(row["html"])),
            "n_chars": len(text),
        }
        for row in read_sample_table(samples, "pages")
    ]
    assert_same_rows(queries.main_texts(spark, samples), expected)


def test_extracts_same_article_from_all_layouts(spark, extractor):
    expected_text = f"Storm hits harbour\n\n{FIRST_PARAGRAPH}\n\nNobody was hurt.\n\n{SECOND_PARAGRAPH}"
    assert dict(
        zip(LAYOUTS, extract_main_texts(spark, extractor, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, expected_text)


def test_keeps_main_text_that_resembles_comments(spark, extractor):
    pages = [
        f"<article>{ARTICLE_HTML}<h2>Comments</h2><p>{READER_COMMENT}</article>",
        f"<div class=commentary>{ARTICLE_HTML}<p>{READER_COMMENT}</div>",
        f"<h1>Storm hits harbour</h1><h4>3 comments</h4><p>{FIRST_PARAGRAPH}<p>{READER_COMMENT}",
        f"<main>{ARTICLE_HTML}<h3>2 replies</h3><p>So sad.<h1>Voices from the quay</h1><p>{READER_COMMENT}</main>",
    ]
    assert all(
        text.endswith(READER_COMMENT) and "So sad" not in text
        for text in extract_main_texts(spark, extractor, pages)
    )


def test_classifies_held_out_blocks_and_uses_neighbour_features(spark, extractor):
    *features, labels = (
        build_labelled_blocks(
            spark.createDataFrame(generate_labelled_pages(range(1000, 1300)))
        )
        .toArrow()
        .columns
    )
    assert (
        np.mean(extractor.tree.predict(np.column_stack(features)) == labels.to_numpy())
        > 0.98
    )
    assert (
        re.search("(previous|next)_link_density", extractor.describe())
        and "words" in extractor.describe()
    )


def test_fit_learns_from_custom_labels(spark):
    pages = [
        {"html": f"<p>{FIRST_PARAGRAPH}</p><nav>{n}</nav>", "main_text": str(n)}
        for n in range(20)
    ]
    custom_extractor = MainTextExtractor.fit(
        spark.createDataFrame([*pages, {"html": None, "main_text": None}])
    )
    assert extract_main_texts(
        spark, custom_extractor, [f"<p>{SECOND_PARAGRAPH}</p><nav>menu</nav>"]
    ) == ["menu"]
    assert MainTextExtractor.fit(
        spark.createDataFrame([], "html string, main_text string")
    ).tree == DecisionTree(False)


def test_handles_null_empty_duplicate_long_and_deeply_nested_pages(spark, extractor):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 30_000}"
    nested_page = f"<article>{'<div><b>' * 20_000}{FIRST_PARAGRAPH}{'</i>' * 20_000}"
    pages = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        long_page,
        nested_page,
    ]
    assert extract_main_texts(spark, extractor, pages) == [
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "\n\n".join([FIRST_PARAGRAPH] * 30_000),
        FIRST_PARAGRAPH,
    ]
    assert extract_main_texts(spark, extractor, []) == []


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a&nbsp;\n b&amp;lt;&#x1F35C;&#233; &am &lt;p&gt;</p>",
            ["a b&lt;🍜é &am <p>"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><STYLE>p{}</Style ><!-- <p>c -->a',
            ["a"],
        ),
        (
            'un<b>bro</b>ken <a title="1>0" href=x>link</a> 1 < 2<hr>next',
            ["unbroken link 1 < 2", "next"],
        ),
        (
            "a<svg><text>b</text></svg><svg/><span style='display: none'>c</span>d<script>never closed",
            ["ad"],
        ),
        ("a<!-- never closed <p>b", ["a"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["references", "code", "inline", "unseen", "open comment", "huge references"],
)
def test_extracts_text_blocks(page, blocks):
    assert get_block_texts(page) == blocks


def test_computes_block_and_neighbour_features():
    (_, first), (_, second), (_, third) = extract_text_blocks(
        "<a href=x>ab</a><h1>cd <a href=x>ef</a></h1>g h i"
    )
    assert (first[:6], second[:7], third[:6]) == (
        (1, 1, 0, 0, 2, 0.5),
        (2, 0.5, 1, 1, 3, 0, 2),
        (3, 0, 2, 0.5, 0, 0),
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'=&#; a1",
                "<p",
                "</p>",
                "<a href",
                "<script",
                "<!--",
                "<br>",
                "<form>",
            ]
        )
    )
)
def test_malformed_html_yields_non_empty_normalized_blocks(parts):
    assert all(
        text and text == " ".join(text.split())
        for text in get_block_texts("".join(parts))
    )


def test_tree_fit_is_order_independent_and_predicts_false_on_ties():
    features = np.random.default_rng(0).integers(0, 6, (500, 3)).astype(float)
    labels = (features[:, 0] > 2) & (features[:, 2] < 4)
    tree = DecisionTree.fit(features, labels, 4, 1)
    assert (tree.predict(features) == labels).all() and tree == DecisionTree.fit(
        features[::-1], labels[::-1], 4, 1
    )
    assert DecisionTree.fit(
        np.zeros((2, 1)), np.array([True, False]), 4, 1
    ) == DecisionTree(False)
