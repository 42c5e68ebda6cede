"""Tests for main text extraction on synthetic HTML pages with known article content."""

import html
import math
import random
import re
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, table
from tests.support import collect_sorted_tuples
from trendmill.llm import queries
from trendmill.llm.html_tree import Page
from trendmill.llm.main_text import DensityStats, main_text, with_main_text
from trendmill.llm.tables import read_corpus_table

LAYOUTS = {
    "semantic": """<header><h1>{short}</h1><nav>{links}</nav></header><div role="alert">{long}</div>
        <main><article><header>{title}</header>{first}<aside>{long}</aside>{rest}
        <footer>{short}</footer></article><section id="comments">{comments}</section></main>
        <form><p>{long}</p><button>{short}</button></form><footer>{long}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{links}</div>
        <div class="cookie-notice"><p>{long}</p></div><div class="post tag-social">
        <div class="post-header">{title}</div><div class="body">{first}<div class=ad>{long}</div>
        {rest}</div></div><div class='sidebar'><p>{long}</p>{links}</div>
        <div class="comments">{comments}</div><div class="site_footer">{long}</div></div>""",
    "anonymous": """<div>{links}</div><div><div>{title}{first}<div>{links}</div>{rest}</div>
        <div><h3>{short}</h3>{links}</div></div><div>{short}</div>""",
    "table": """<table><tr><td>{links}<td>{title}{first}{rest}<tr><td>{short}</table>""",
    "within a form": """<form><div>{links}</div><div>{title}{first}{rest}</div></form>""",
}


def make_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def menu(seed):
    return f"<ul>{''.join(f'<li><a href=/{n}/>{generate_text(seed + n, 2)}</a>' for n in range(8))}</ul>"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    for seed in range(100):
        rng = random.Random(seed)
        title, *blocks = (
            generate_text(rng.random(), rng.randint(15, 90))
            for _ in range(seed % 7 + 3)
        )
        page = LAYOUTS[layout].format(
            title=f"<h1>{title}</h1>",
            first=make_paragraphs(blocks[:1]),
            rest=make_paragraphs([*blocks[1:], "End."]),
            links=menu(seed),
            short=generate_text(seed, 4),
            long=generate_text(seed, 120),
            comments=f"<article>{make_paragraphs([generate_text(seed, 300)] * 3)}</article>"
            * 2,
        )
        assert main_text(page) == "\n\n".join([title, *blocks, "End."])


def test_keeps_article_sections_that_meet_threshold():
    blocks = [generate_text(i, 70) for i in range(7)]
    first, second = (
        f"<div>{make_paragraphs(section)}</div>" for section in (blocks[:4], blocks[4:])
    )
    article = f"<div><h1>Title</h1>{first}<h2>Next</h2>{second}</div>"
    page = f"<div>{menu(0)}</div>{article}<div>{menu(9)}<p>Fine print</div>"
    assert main_text(page) == "\n\n".join(["Title", *blocks[:4], "Next", *blocks[4:]])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  text\n", "just text"),
        ("<nav>only a menu</nav>", ""),
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x1D4B3; &lt;i&gt; 1 < 2",
            "a &amp; b é𝒳 <i> 1 < 2",
        ),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
        (
            "<P>un<B>broken</b> <a href='x>y'>link</a><br>on<br> <br>new",
            "unbroken link on\n\nnew",
        ),
        (
            "<div><p><b>one<br><p>two</i></span><p>three</b></div>",
            "one\n\ntwo\n\nthree",
        ),
        (
            "<title>t</title><script>a='</p>x'</SCRIPT ><!-- <p>c --><style>p{}</style>b",
            "b",
        ),
        (
            "<p>a<span hidden>x</span><i style='display: none'>y</i><i title='is hidden '>b",
            "ab",
        ),
        ("<div>before<p>within</p>after</div>", "before\n\nwithin\n\nafter"),
        (
            "<ul><li>one<ul><li>inner</ul><li>two and more</ul>",
            "one\n\ninner\n\ntwo and more",
        ),
        ("<p>kept<script>never closed<p>lost", "kept"),
        ('<p>kept<a href="never closed<p>lost', "kept"),
    ],
    ids=lambda value: value[:30],
)
def test_parses_markup_like_a_browser(page, text):
    assert main_text(page) == text


def test_densities_match_per_element_reference_formula():
    rng = random.Random(13)

    def generate_markup(depth):
        if not depth or rng.random() < 0.2:
            words = "x" * rng.randint(0, 99)
            return f"<p>{words}{f'<a>{words[:9]}link</a>' * rng.randint(0, 2)}</p>"
        return f"<div>{''.join(generate_markup(depth - 1) for _ in range(rng.randint(1, 4)))}</div>"

    def count_chars(elements):
        return sum(len(text) for element in elements for text in element.itertext())

    def compute_density(element):
        total = count_chars([element])
        linked = count_chars(element.iter("a"))
        n_tags = len(list(element.iter()))
        n_links = len(list(element.iter("a")))
        link_ratio = count_chars(body.iter("a")) / count_chars([body])
        base = math.log(
            total / (total - linked or 1) * linked + link_ratio * total + math.e
        )
        return total and total / n_tags * math.log(
            total / (linked or 1) * n_tags / (n_links or 1), base
        )

    source = (
        f"<body>{generate_markup(4)}{generate_markup(4)}{generate_markup(4)}</body>"
    )
    body = ElementTree.fromstring(source)
    stats = DensityStats(Page(source))
    sums = [
        sum(compute_density(child) for child in parent if child.tag != "a")
        for parent in body.iter()
    ]
    assert stats.density == pytest.approx(list(map(compute_density, body.iter())))
    assert stats.density_sum == pytest.approx(sums) and len(sums) > 50


HTML_FRAGMENTS = "< > </ <!-- --> = \" ' & &# ; x <p> </p> <a> </a> <li> <td> <h1> <nav> <article> <main>"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS.split(), " ", "\n", "<br>", "<script>", "</div>"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</i>", "<ul><li>", "<a <", "<!---->", "<i a=>"]
)
def test_fully_parses_deeply_nested_or_malformed_pages(piece):
    assert main_text(piece * 50_000 + "<hr>the end") == "the end"


def test_returns_one_row_per_edge_case_page(spark):
    blocks = [generate_text(i, 400) for i in range(1000)]
    pages = [None, "", "<p>é𝒳", "<p>é𝒳", f"{menu(0)}<div>{make_paragraphs(blocks)}"]
    rows = [(None, page) for page in pages]
    result_df = with_main_text(table(spark, rows, "url string, html string"))
    texts = sorted(["", "", "é𝒳", "é𝒳", "\n\n".join(blocks)])
    assert collect_sorted_tuples(result_df, "text", "n_chars") == [
        (text, len(text)) for text in texts
    ]


def test_page_texts_query_extracts_every_sample_article(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        words_by_block = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in words_by_block if words)

    pages = collect_sorted_tuples(
        read_corpus_table(spark, sample_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_tuples(queries.page_texts(spark, sample_dir)) == expected
