"""All pages here are synthetic, including their user comments and malformed markup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_executed_plan
from tests.llm.corpus import collect_records, with_conflicting_columns
from tripflow.llm.html_extraction import extract_main_text, extract_page_text

PARAGRAPH_1 = "The ferry left at dawn, as it always did, and the gulls followed it out past the pier."
PARAGRAPH_2 = "By noon the wind had turned, the sky had cleared, and the harbour lay quiet, almost empty."
PARAGRAPH_3 = "Nobody, not even the pilot, could say when it would be back, or what it would bring."
BODY_HTML = f"<p>{PARAGRAPH_1}</p><p>{PARAGRAPH_2}</p><p>{PARAGRAPH_3}</p>"
ARTICLE_TEXT = f"{PARAGRAPH_1} {PARAGRAPH_2} {PARAGRAPH_3}"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, which is also long, to read</a>" * 9
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>Great post, thanks, I agree, mostly, but, well, see my own, better, blog.</p>"
    * 6
)


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{LINKS_HTML}</nav>",
        f"<div>{LINKS_HTML}</div>",
        "<header><p>The Daily Tide, since 1901, by the sea</p></header>",
        "<footer><p>All rights reserved, here, there, everywhere.</p></footer>",
        f"<aside>{COMMENTS_HTML}</aside>",
        f"<div class='right Sidebar'>{COMMENTS_HTML}</div>",
        f"<section id=userComments><article>{COMMENTS_HTML}</article></section>",
        "<div class='cookie-notice'>We use cookies, crumbs, and more.</div>",
        "<div class=ad>Buy now, pay later, regret soon.</div>",
        "<form><label>Your name, please</label><textarea><p>Type here</textarea></form>",
        "<script>let end = '</p><p>not text';</script><style>p > a {}</style>",
        "<!-- <p>old, unused, text</p> --><![if old]><?php echo 1 ?>",
        "<p hidden>Hidden, secret, text.</p><p style='display: none'>Also hidden.</p>",
    ],
)
@pytest.mark.parametrize(
    "layout", ["{0}<article>{1}</article>{0}", "<div>{1}{0}</div>{0}"]
)
def test_removes_boilerplate_around_and_inside_article(layout, furniture):
    page = f"<html><head><title>Tide</title></head><body>{layout.format(furniture, BODY_HTML)}"
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"<div><div><p>Weather: mild</p></div><div>{BODY_HTML}</div></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<td>Contact us</table>",
            ARTICLE_TEXT,
        ),
        (
            f"<h1>Ferry</h1><div>{BODY_HTML}</div><p>The end.</p>",
            f"Ferry {ARTICLE_TEXT} The end.",
        ),
        (
            f"<div class=a>{BODY_HTML}</div><div class=a>Menu</div><div class=a><p>So.",
            f"{ARTICLE_TEXT} So.",
        ),
        (
            f"<article><h1>Ferry</h1><div>{BODY_HTML}</div>So.</article>",
            f"Ferry {ARTICLE_TEXT} So.",
        ),
        (
            f"<article><header><h1>Ferry</h1>Share</header>{BODY_HTML}</article>",
            f"Ferry {ARTICLE_TEXT}",
        ),
        (
            f"<form><div class='has-sidebar'><h1>Ferry</h1>{BODY_HTML}</div></form>",
            f"Ferry {ARTICLE_TEXT}",
        ),
        ("<div><p>One half</p></div><div><p>Its twin</p></div>", "One half Its twin"),
        (
            f"<div>{BODY_HTML}</div><div>{f'<div><p>{PARAGRAPH_2}</div>' * 5}</div><p>© Tide.",
            ARTICLE_TEXT,
        ),
        (
            f"<div><h1>Ferry</h1><p>{PARAGRAPH_1}<p>{PARAGRAPH_2}</div><div><p>{PARAGRAPH_2}<p>{PARAGRAPH_3}",
            f"Ferry {PARAGRAPH_1} {PARAGRAPH_2}",
        ),
        ("<nav><a href=/>Home</a></nav><article>Hi</article>", "Hi"),
        (
            "<p>a&amp;amp;b &lt;i&gt; &#x1F695;&nbsp;&eacute; 1 < 2",
            "a&amp;b <i> 🚕 é 1 < 2",
        ),
        (
            "<P>un<B>broken\n\t word<br>next<p title='a>b'>last</i></div>",
            "unbroken word next last",
        ),
        (f"<p>{PARAGRAPH_1} <a href=x>More</a>.</p>", f"{PARAGRAPH_1} More."),
        (f"<nav>Home</nav>{LINKS_HTML}", ""),
    ],
)
def test_extracts_clean_text_from_best_container_and_siblings(page, expected):
    assert extract_page_text(page) == expected


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_page_text("<div><b>" * 20_000 + PARAGRAPH_1) == PARAGRAPH_1
    assert extract_page_text("<ul><li>x" * 20_000) == " ".join("x" * 20_000)
    assert extract_page_text(f"<p><b>{PARAGRAPH_1}<br>" * 20_000) == " ".join(
        [PARAGRAPH_1] * 20_000
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- <p> </p> <div> </div> <li> <td> <tr> <h1> <article> <header> <b> </b> "
            '</a> <a\thref=x> <span\tclass=ad> <script> <form> <svg/> =" &# 9 text,'.split(
                " "
            )
        )
    )
)
def test_malformed_markup_does_not_raise(parts):
    text = extract_page_text("".join(parts))
    assert text == " ".join(text.split())


def test_extracts_text_for_every_row_without_shuffle(spark):
    rows = [(1, BODY_HTML), (1, BODY_HTML), (None, "<p>x"), (2, None), (3, "")]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    extracted_df = extract_main_text(pages.withColumn("text", pages.page_id))
    assert [row["text"] for row in collect_records(extracted_df)] == [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "x",
        "",
        "",
    ]
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert extract_main_text(pages.limit(0)).collect() == []
