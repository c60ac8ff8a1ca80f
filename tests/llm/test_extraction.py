"""Tests for main text extraction from handwritten, malformed and sample HTML pages."""

import html
import re
import time

import pytest

from logwarden.llm import queries
from logwarden.llm.extraction import extract_main_text

FIRST_PARAGRAPH = (
    "The river rose in the night, and by morning it was over the road to the mill. " * 3
    + "So."
)
SECOND_PARAGRAPH = (
    "It is not the first time that the town has had to wait for a dry way out. " * 3
    + "End."
)
LINKS = '<ul><li><a href="/a">Home</a><li><a href="/b">World news</a></ul>'
KEYWORDS = "cheap flights hotels insurance loans casino bonus tickets deals offers coupons vouchers"


def blocks(page):
    return extract_main_text(page).split("\n\n")


def test_two_pass_extraction_finds_article_without_markup_hints():
    page = (
        f"<div>{LINKS}Sign in</div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Short.<p>{SECOND_PARAGRAPH}<p>Last.</div>"
        f"<div>Buy now</div><div>{KEYWORDS}</div><h3>More</h3>{LINKS}<p>&copy; The Paper</p>"
    )
    assert blocks(page) == [
        "Flood",
        FIRST_PARAGRAPH,
        "Short.",
        SECOND_PARAGRAPH,
        "Last.",
    ]


def test_short_block_is_classified_by_adjacent_blocks():
    assert blocks(f"<p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}") == [
        FIRST_PARAGRAPH,
        "Yes.",
        SECOND_PARAGRAPH,
    ]
    assert blocks(f"<p>{FIRST_PARAGRAPH}</p>{LINKS}<p>Yes.</p>{LINKS}") == [
        FIRST_PARAGRAPH
    ]


def test_block_between_link_lists_is_classified_by_stop_words():
    page = f"<article><p>{FIRST_PARAGRAPH}</p>{LINKS}<p>{{}}</p>{LINKS}</article>"
    assert blocks(page.format(SECOND_PARAGRAPH)) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]
    assert blocks(page.format(f"{KEYWORDS} {KEYWORDS}")) == [FIRST_PARAGRAPH]


def test_drops_boilerplate_elements_even_if_they_contain_prose():
    page = f"""<html><head><title>T</title><script>x = "</p><p>{SECOND_PARAGRAPH}"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>{SECOND_PARAGRAPH}</nav>
        <div id="cookieNotice">{SECOND_PARAGRAPH}</div><main><article><header><h1>Flood</h1></header>
        <p>{FIRST_PARAGRAPH}<div class="ad-slot">{SECOND_PARAGRAPH}</div><p>Short.<p class=promo>{SECOND_PARAGRAPH}<p>Back.
        <p hidden>{SECOND_PARAGRAPH}</p><form><p>{SECOND_PARAGRAPH}</form><h2>See also</h2>{LINKS}</article>
        <section id="comments"><article>{SECOND_PARAGRAPH}</article></section></main>
        <aside>{SECOND_PARAGRAPH}</aside><footer>{SECOND_PARAGRAPH}<!-- {SECOND_PARAGRAPH} -->"""
    assert blocks(page) == ["Flood", FIRST_PARAGRAPH, "Short.", "Back."]


def test_teaser_is_not_mistaken_for_main_article():
    page = f"<form><main><p>{FIRST_PARAGRAPH}</p></main></form><div><article><p>Teaser.</article></div>"
    assert FIRST_PARAGRAPH in blocks(page)


def test_handles_html_entities_whitespace_and_line_breaks():
    page = '<article><p title="a>b"> 1 &lt; 2\n&amp;amp; caf&#233;<b>s</b><br>x < y<br> <br>z'
    assert blocks(page) == ["1 < 2 &amp; cafés x < y", "z"]


@pytest.mark.parametrize(
    "page", ["", " ", LINKS, "<div>Menu</div>", "<script>a", "<![x y", "<p"]
)
def test_page_without_article_returns_empty_string(page):
    assert extract_main_text(page) == ""


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", '<a b="', "</b>", "<div>", "9", "<b>x", "<"]
)
def test_pathological_markup_takes_linear_time(piece):
    start_time = time.process_time()
    assert blocks(f"<p>{FIRST_PARAGRAPH}</p>&#" + piece * 50_000)[0] == FIRST_PARAGRAPH
    assert time.process_time() - start_time < 5


def test_extracts_articles_from_sample_pages(spark, sample):
    def parse_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", part)).split() for part in parts
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    pages = queries.read_table(spark, sample, "pages").orderBy("page_id").collect()
    expected = [
        (p.page_id, p.url, parse_article(p.html), len(parse_article(p.html)))
        for p in pages
    ]
    assert sorted(queries.page_texts(spark, sample).collect()) == expected
