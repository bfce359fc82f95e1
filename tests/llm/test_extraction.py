"""Test the min-cut solver against brute force, and main text extraction on synthetic page layouts."""

import html
import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm import extraction, queries
from feedgauge.llm.min_cut import solve_min_cut
from tests.llm.corpus import random_text, sample_rows, make_corpus_df
from tests.tables import assert_same_rows, get_sample_dir

ONE, TWO, OTHER = (random_text(seed, 40).capitalize() + "." for seed in range(3))
ARTICLE_HTML = (
    f"<h1>The headline</h1><p>{ONE}</p><p>Yes</p><h2>Part two</h2><p>{TWO}</p>"
)
ARTICLE_TEXT = f"The headline\n{ONE}\nYes\nPart two\n{TWO}"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
MENU = f"<div><ul>{LINKS}</ul></div>"
BODY = ARTICLE_HTML.removeprefix("<h1>The headline</h1>")

LAYOUTS = {
    "semantic tags": f"""<!DOCTYPE html><html><head><title>Site</title><script>var end = "</p>";</script></head><body>
        <header><h1>Site name</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE_HTML}</article>
        <aside><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>""",
    "class names": f"""<body class="has-sidebar"><div id="cookie-notice"><p>{OTHER}</p><button>OK</button></div>
        <div class="siteHeader">Welcome</div><div class="entry-content">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{OTHER}</p></div><div id="footer">{OTHER}</div>""",
    "comments longer than the article": f"""<main><article>{ARTICLE_HTML}</article><section id="comments"><h2>Comments</h2>
        {f"<article><p>{OTHER}</p></article>" * 9}<form><label>Your name</label><input></form></section></main>""",
    "furniture inside the article": f"""<article><header><h1>The headline</h1><div>By someone</div></header><p>{ONE}</p>
        <div class="ad-slot">{OTHER}</div><p>Yes</p><p hidden>{OTHER}</p><h2>Part two</h2><p>{TWO}</p><ul>{LINKS}</ul>
        <div class="comment">{OTHER}</div><footer>Filed under news</footer></article>""",
    "teasers": f"<main><article>{ARTICLE_HTML}</article>{f'<article><h3>More</h3><p>{OTHER}</p></article>' * 4}</main>",
    "a wrapper with a misleading name": f"""<form><div class="page ads-enabled"><div><ul>{LINKS}</ul></div>
        <div class="post">{ARTICLE_HTML}</div></div></form>""",
    "nameless divisions": f"""<div><div><ul>{LINKS}</ul></div><div>We use biscuits.</div><div><div>{ARTICLE_HTML}</div>
        <div><h3>About</h3><p>{OTHER}</p></div></div><div>&copy; Someone. All rights reserved.</div></div>""",
    "nameless comments": f"""<div><div>{ARTICLE_HTML}</div><div><h3>Replies</h3>
        {f'<div><a href="/u">someone</a><p>{OTHER}</p></div>' * 6}</div></div>""",
    "a layout table": f"""<table><tr><td colspan=2><a href="/">Home</a> | <a href="/a">About</a><tr><td><ul>{LINKS}</ul>
        <td>{ARTICLE_HTML}<tr><td colspan=2>&copy; Someone</table>""",
    "a headline above the body": f"""<div><ul>{LINKS}</ul></div><h1>The headline</h1>
        <div itemprop="articleBody"><p>{ONE}<p>Yes<h2>Part two</h2><p>{TWO}</div>""",
    "lines instead of paragraphs": f"""<div><ul>{LINKS}</ul></div>
        <div><h1>The headline</h1>{ONE}<br><br>Yes<h2>Part two</h2>{TWO}</div><div>&copy; Someone</div>""",
    "an article in parts": f"""<div><ul>{LINKS}</ul></div><div><h1>The headline</h1>
        <div class="story-part"><p>{ONE}</p><p>Yes</p></div><div class="promo">{OTHER}</div>
        <div class="story-part"><h2>Part two</h2><p>{TWO}</p></div></div><div>&copy; Someone</div>""",
    "meaningless names": f"""<title>The headline | Site</title><div class="k1"><h1>Site</h1><p>A motto.</p></div>
        <div class="k2"><div class="k3">{ARTICLE_HTML.replace("h1", "h2").replace("<p>Y", '<div class="k4">Buy now</div><p>Y')}
        </div><div class="k5">{f"<p>{OTHER}</p>" * 6}</div></div><div class="k6"><p>{OTHER}</p></div>""",
    "divisions as paragraphs": f"""<div class="k1"><ul>{LINKS}</ul></div><div class="k2">{OTHER}</div><div class="k3">
        {ARTICLE_HTML.replace("<p>", '<div class="k4">').replace("</p>", "</div>")}</div>
        <div class="k5">{f'<div class="k6">{OTHER}</div>' * 5}</div>""",
    "nameless comments in the main part": f"""<main><div class="k1">{ARTICLE_HTML}</div>
        <div class="k2"><h3>Replies</h3>{f'<div class="k3"><b>someone</b><p>{OTHER}</p></div>' * 3}</div></main>""",
    "nameless sections": f"""<div><ul>{LINKS}</ul></div><div><div><h1>The headline</h1><p>{ONE}</p><p>Yes</p></div>
        <div><h2>Part two</h2><p>{TWO}</p></div></div><div>&copy; Someone</div>""",
    "a named header beside the body": f"""{MENU}<div class="post-header"><h1>The headline</h1><p>By someone</p></div>
        <div class="post-body">{BODY}</div>""",
    "a header among the paragraphs": f"{MENU}<div><header><h1>The headline</h1></header>{BODY}</div>",
    "the site's header and a section's": f"""<header><h1>A long name of the site</h1>{MENU}</header>
        <section><header><h1>The headline</h1></header><div>{BODY}</div></section>""",
    "headings that are called headers": f"""{MENU}<div><h1 class="page-header">The headline</h1><p>{ONE}</p>
        <table><tr class="header"><th>Yes</table><h2 class="section-header">Part two</h2><p>{TWO}</p></div>""",
    "inline adverts, tags and decoration": f"""<article>{ARTICLE_HTML}<ins class="adsbygoogle">{OTHER}</ins>
        <span class="ad">Buy now.</span><p class="tags">Tags: news</p><p aria-hidden="true">{OTHER}</p></article>""",
    "comments as articles in the article": f"""<article>{ARTICLE_HTML}
        <div>{f"<article><p>{OTHER}</article>" * 3}</div></article>""",
    "nameless comments in the article": f"""<article>{ARTICLE_HTML}
        <div><h3>3 comments</h3>{f"<div><b>someone</b><p>{OTHER}</p></div>" * 3}</div></article>""",
    "comments after the last paragraph": f"""{MENU}
        <div>{ARTICLE_HTML}<h3>Kommentare (9)</h3><ol>{f"<li>{OTHER}" * 9}</ol></div>""",
    "other articles between two parts": f"""<article>
        {ARTICLE_HTML.replace("<h2>", f"<h3>Read also:</h3><h4>Another story</h4><p>{OTHER}</p><h2>")}</article>""",
    "a box of links in the article": f"<article>{ARTICLE_HTML}<div><h3>Worth a look</h3><ul>{LINKS}</ul></div></article>",
    "a wrapper around a lesser headline": f"""<title>The headline</title>{MENU}<div class="content-sidebar-wrap">
        <article>{ARTICLE_HTML.replace("h1", "h2")}</article><div class="sidebar">{OTHER}</div></div>""",
    "an article that is open for comments": f"""<article class="post comments-open">{ARTICLE_HTML}</article>
        <div id="comments">{f"<p>{OTHER}</p>" * 9}</div>""",
    "paragraphs directly in the body": f"<body>{MENU}{ARTICLE_HTML}<div>{OTHER}</div><div>&copy; Someone</div></body>",
    "a lead and a quotation in divisions": f"""{MENU}<div><h1>The headline</h1><div class="lead">{ONE}</div>
        <div class="text"><div class="pull-quote">Yes</div><h2>Part two</h2><p>{TWO}</p></div></div>""",
    "a linked headline and a linked logo": f"""<h1><a href="/">A long name of the site</a></h1>{MENU}
        <div class="k1"><h1><a href="/story">The headline</a></h1>{BODY}</div>
        <div class="k2">{f"<p>{OTHER}</p>" * 5}</div>""",
}


@pytest.fixture(scope="module", params=["prior", "learned"])
def weights(request, spark):
    if request.param == "prior":
        return extraction.PRIOR_WEIGHTS
    return extraction.fit_block_classifier(
        queries.read_table(spark, get_sample_dir("sf0.01"), "pages")
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert extraction.extract_page_text(LAYOUTS[layout], weights) == ARTICLE_TEXT


def test_decodes_entities_and_normalizes_whitespace_without_losing_text():
    page = "<article><p> a&amp;b &lt;p&gt;\n\t&#233;&nbsp;<b>bo</b>ld<!-- x --> <a href=x>link</a> 1 < 2<p><i>x<br>y"
    assert extraction.extract_page_text(page) == "a&b <p> é bold link 1 < 2\nx\ny"


def test_drops_only_elements_with_boilerplate_class_names():
    is_content_by_class = {
        "c4ad21": True,
        "tag-cookies": True,
        "reading": True,
        "ad1": False,
        "x topAd": False,
        "side_bar": False,
    }
    page = "".join(f'<p class="{name}">{name}</p>' for name in is_content_by_class)
    assert extraction.extract_page_text(f"<article>{page}").splitlines() == [
        name for name, is_content in is_content_by_class.items() if is_content
    ]


def test_keeps_link_between_paragraphs_and_drops_link_only_block():
    link = '<p><a href="/source">The source</a></p>'
    assert (
        extraction.extract_page_text(
            f"<article><p>{ONE}</p>{link}<p>{TWO}</p></article>"
        )
        == f"{ONE}\nThe source\n{TWO}"
    )
    assert (
        extraction.extract_page_text(
            f"<article><p>{ONE}</p><div>{link * 3}</div></article>"
        )
        == ONE
    )


@given(data=st.data(), preferences=st.lists(st.integers(-9, 9), max_size=7))
def test_min_cut_matches_brute_force_labelling(data, preferences):
    nodes = range(len(preferences))
    edges = [
        (u, v, data.draw(st.integers(0, 5))) for u in nodes for v in nodes if u != v
    ][::3]

    def compute_cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        unary = sum(
            abs(preference)
            for preference, label in zip(preferences, labels)
            if (preference > 0) != label
        )
        return unary + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        ), sum(labels)

    assert tuple(solve_min_cut(preferences, edges)) == min(
        product([False, True], repeat=len(nodes)), key=compute_cost
    )


TAGS = "a b p li td tr div article nav script br body head h1 svg".split()
# Intentionally malformed HTML.
HTML_FRAGMENTS = [
    *"text < <! <![if <!-- --> &#x110000; </ <? \x00".split(),
    " ",
    "<a href",
    "&#" + "9" * 5000,
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *(
                    template.format(tag)
                    for tag in TAGS
                    for template in ("<{}>", "</{}>", "<{}/>")
                ),
                *HTML_FRAGMENTS,
            ]
        )
    )
)
def test_malformed_html_yields_non_empty_normalized_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extraction.extract_page_text("".join(fragments)).splitlines()
    )


def test_handles_null_empty_deeply_nested_and_long_pages(spark):
    paragraphs = [f"Paragraph {n}." for n in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (ONE, ONE),
        (ONE, ONE),
        ("<div>" * 20_000 + ARTICLE_HTML, ARTICLE_TEXT),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    rows = [(n or None, page) for n, (page, _) in enumerate(cases)]
    pages_df = make_corpus_df(spark, rows, page_id=pa.int64(), html=pa.string())
    result_df = pages_df.select(
        "page_id",
        extraction.extract_main_text("html", extraction.fit_block_classifier(pages_df)),
    )
    assert_same_rows(
        result_df, [(n or None, text) for n, (_, text) in enumerate(cases)]
    )


def test_extracted_text_matches_article_element_on_sample_pages(spark):
    expected = []
    for page_id, url, page in sample_rows("sf0.1", "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, get_sample_dir("sf0.1")), expected)
