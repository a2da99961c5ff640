"""Test main text extraction on pages outside the labeller's training data. All pages are synthetic."""

import html
import re

import pytest

from coachline.llm import jobs
from coachline.llm.extraction import (
    extract_text,
    fit_block_labeller,
    extract_main_texts,
)
from coachline.llm.html_blocks import parse_blocks
from tests.llm.support import make_dataframe, generate_text
from tests.support import read_rows

ARTICLE_LINES = [
    "A title",
    generate_text(1, 54),
    generate_text(2, 27),
    "A heading",
    "first point",
    "second point",
    generate_text(3, 45),
    "The end.",
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><ul><li>{}<li>{}</ul><p>{}</p><p>{}</p>".format(
    *ARTICLE_LINES
)
ARTICLE_WITH_AD = ARTICLE.replace("<h2>", "<div class=ad>Buy</div><h2>")
LINKS = "<ul>" + "<li><a href='/'>Some page</a></li>" * 5 + "</ul>"
COMMENT_HTML = f"<p>{generate_text(4, 45)}</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><div id=cookie-notice>We use cookies.</div><main>"
    f"<article>{ARTICLE}</article><section id=comments><h3>Comments</h3><article>{COMMENT_HTML}</article></section></main>"
    f"<aside>{COMMENT_HTML}{LINKS}</aside><form><label>Mail</label></form><footer>{COMMENT_HTML}</footer>",
    "named": f"<div class=top>{LINKS}</div><div class=postContent>{ARTICLE_WITH_AD}</div>"
    f"<div class=user_comments>{COMMENT_HTML * 9}</div><div class=sidebar>{COMMENT_HTML}</div><div id=footer>(c) Site</div>",
    "unnamed": f"<div class=x1>{LINKS}</div><div class=x2>{ARTICLE}</div><div class=x3><h3>More</h3>{LINKS}</div>"
    "<div class=x4>All rights reserved.</div>",
    "table": f"<table><tr><td>Our site<tr><td>{LINKS}</td><td>{ARTICLE}</td></tr><tr><td>Copyright</table>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(ARTICLE_LINES)}</div><div>All rights reserved.</div>",
    "all in a form": f"<form><div id=nav>{LINKS}</div><div id=content>{ARTICLE}</div><div id=footer>Us</div></form>",
    "no wrapper": f"<nav>{LINKS}</nav>{ARTICLE}<footer>About us</footer>",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_block_labeller(jobs.read(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy &nope;",
            ["<p> &amp; é😀 © &nope;"],
        ),
        (
            "<title>t</title><script>x = '</p><p>y'</script><style>p {}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<div title='a > b'>1 < 2</div></div></table>3", ["1 < 2", "3"]),
        ("a<script>never closed", ["a"]),
        ("a<div class='never closed", ["a"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=range(7),
)
def test_parses_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert extract_main_texts(labeller, [f"<html><body>{LAYOUTS[layout]}"]) == [
        "\n".join(ARTICLE_LINES)
    ]


def test_extracts_exact_article_text_from_realistic_pages(spark, larger_dir):
    def extract_expected_text(page):
        parts = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page, re.S)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = read_rows(larger_dir, "pages")
    expected = [
        (
            row["page_id"],
            row["url"],
            text := extract_expected_text(row["html"]),
            len(text),
        )
        for row in pages
    ]
    assert sorted(
        jobs.page_texts(spark, larger_dir, sample_size=50).collect()
    ) == sorted(expected)


def test_handles_edge_case_pages(spark, labeller):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{COMMENT_HTML}</footer>", ""),
        *[("Just text 😀.", "Just text 😀.")] * 2,
        (
            f"<nav>{LINKS}</nav><article>{COMMENT_HTML * 5000}</article><footer>x</footer>",
            "\n".join([generate_text(4, 45)] * 5000),
        ),
        (f"{'<div>' * 20_000}<article>{ARTICLE}", "\n".join(ARTICLE_LINES)),
    ]
    pages = make_dataframe(
        spark, "pages", [(None, None, page) for page, _ in cases]
    ).selectExpr("*", "1 AS text", "'x' AS n_chars")
    assert extract_text(pages, labeller).select("text", "n_chars").collect() == [
        (text, len(text)) for _, text in cases
    ]
    assert extract_main_texts(labeller, [""]) == [""]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    pages = jobs.read(spark, empty_corpus, "pages")
    assert (
        extract_text(pages, fit_block_labeller(pages, layouts=20, steps=2)).collect()
        == []
    )
