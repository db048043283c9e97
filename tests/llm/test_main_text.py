"""Tests that main text extraction returns the full article without boilerplate."""

from __future__ import annotations

import html
import math
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftlens.llm import main_text as extraction
from shiftlens.llm.dom import parse_html
from shiftlens.llm.main_text import (
    composite_density,
    extract_main_text,
    main_text,
    measure,
    compute_density_threshold,
)
from shiftlens.llm.queries import read_corpus_table, run_main_texts
from shiftlens.sources.tables import table_path
from tests.llm.corpus import pages, make_prose
from tests.support.compare import assert_same_rows

BLOCKS = [make_prose(random.Random(n), 45) for n in range(3)] + ["Short."]
ARTICLE_HTML = "<h1>Title</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS)
NAV_LINKS_HTML = "<ul>" + '<li><a href="/">Section</a>' * 8 + "</ul>"
FILLER_HTML = f"<p>{make_prose(random.Random(9), 49)}</p>" * 6

LAYOUTS = {
    "unmarked": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Call us<br>{NAV_LINKS_HTML}</div><div>2020</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Imprint</a></table>",
    "title apart": f"{NAV_LINKS_HTML}<div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div>",
    "marked": (
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div id=cookieNotice>{FILLER_HTML}</div>"
        f"<main><article>{ARTICLE_HTML}<div class='inline-ad'>Buy it.</div>{NAV_LINKS_HTML}</article>"
        f"<section class=comments><article>{FILLER_HTML}</article></section></main>"
        f"<aside>{FILLER_HTML}</aside><form>{FILLER_HTML}</form><footer>{FILLER_HTML}</footer>"
    ),
    "wrapped": f"<form><div class=has-sidebar><div>{ARTICLE_HTML}</div><nav>{NAV_LINKS_HTML}</nav></div></form>",
    "own header": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1><p>By us</p></header>')}",
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><div>{FILLER_HTML}</div>",
    "replies as articles": f"<article>{ARTICLE_HTML}</article><article><p>{BLOCKS[0]}<p>Yes.</article>",
    "unmarked replies": f"<div>{ARTICLE_HTML}</div><div>{FILLER_HTML}</div>{NAV_LINKS_HTML}",
    "sections": "<div>"
    + ARTICLE_HTML.replace("<p>", "<section><p>").replace("</p>", "</p></section>"),
    "named": f"<div class='post comments-open'>{ARTICLE_HTML}</div><div class=comment>{FILLER_HTML}</div>",
    "unclosed menu": f"<nav>{NAV_LINKS_HTML}<article>{ARTICLE_HTML}</article>",
    "boxed parts": (
        "<main><h1>Title</h1><div><p>{}</div><div><p>{}<p>{}</div><div><p>{}</div>".format(
            *BLOCKS
        )
    ),
    "hidden": f"<div>{ARTICLE_HTML}<p hidden>No<p style='display: none'>No</div><template>{FILLER_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><head><title>No</title><style>p{}</style><script>"</p>"</script></head>'
    assert main_text(f"{head}<body>{LAYOUTS[layout]}") == "\n".join(["Title", *BLOCKS])


HEADLINE = "Rain on the coast"
PARAGRAPHS = ARTICLE_HTML.removeprefix("<h1>Title</h1>")
COMMENT_THREAD_HTML = (
    "<div>" + f"<div><a href=/u>ann</a> at 10:30<p>{BLOCKS[0]}</p></div>" * 6 + "</div>"
)

# No tag or class name identifies the article in these layouts. Only the page title locates its start.
TITLED_LAYOUTS = {
    "lower heading": f"<div><h2>{HEADLINE}</h2>{PARAGRAPHS}</div><div>{FILLER_HTML}</div>",
    "boxed heading": f"<div><div><h1>{HEADLINE}</h1></div>{PARAGRAPHS}</div><div>{FILLER_HTML}</div>",
    "named header": f"<div><div class=top-header><h1>{HEADLINE}</h1>By us</div>{PARAGRAPHS}</div>",
    "uneven parts": (
        f"<div><h1>{HEADLINE}</h1><div class=a><p>{BLOCKS[0]}</div>{NAV_LINKS_HTML}"
        f"<div class=b><blockquote><p>{BLOCKS[1]}<p>{BLOCKS[2]}</blockquote></div>"
        f"<table><tr><td>{BLOCKS[3]}</table></div>"
    ),
    "advert": f"<div><h1>{HEADLINE}</h1><div><a href=/buy>Buy it now.</a></div>{PARAGRAPHS}</div>",
    "comments inside": f"<div><h1>{HEADLINE}</h1>{PARAGRAPHS}{COMMENT_THREAD_HTML}</div>",
}


@pytest.mark.parametrize("layout", TITLED_LAYOUTS)
def test_page_title_locates_exact_article(layout):
    page = f"<title>{HEADLINE} | Herald</title>{NAV_LINKS_HTML}{TITLED_LAYOUTS[layout]}"
    assert main_text(page) == "\n".join([HEADLINE, *BLOCKS])


@pytest.mark.parametrize("title", ["The Evening Herald", "Title | The Evening Herald"])
def test_site_name_is_not_treated_as_headline(title):
    header = f"<title>{title}</title><div><header><h1>The Evening Herald</h1></header>"
    page = f"{header}<div>{ARTICLE_HTML}</div><div>{BLOCKS[0][:100]}</div></div>"
    assert main_text(page) == "\n".join(["Title", *BLOCKS])


def test_items_with_linked_headings_are_not_treated_as_comments():
    items = "".join(
        f"<div><h2><a href=/>Item</a></h2><p>{block}</div>" for block in BLOCKS[1:3]
    )
    actual = main_text(f"<div><h1>Title</h1><p>{BLOCKS[0]}</p><div>{items}</div></div>")
    assert actual.split("\n") == [
        "Title",
        BLOCKS[0],
        "Item",
        BLOCKS[1],
        "Item",
        BLOCKS[2],
    ]


def test_split_content_passes_density_threshold():
    first, second = (f"<div><p>{a}<p>{b}</div>" for a, b in (BLOCKS[:2], BLOCKS[2:]))
    assert main_text(
        f"{NAV_LINKS_HTML}{first}{NAV_LINKS_HTML}{second}<div>Fine print</div>"
    ) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    "part",
    [
        '<section id="related-work"><p>{}</p></section>',
        '<section id="market-share"><p>{}</p></section>',
        '<section id="cookie-recipes"><p>{}</p></section>',
        '<div class="entry-content share-enabled"><p>{}</p></div>',
        '<div class="article-body has-ads"><p>{}</p></div>',
        '<h2 id="social-impact">{}</h2>',
        '<h2 class="section-header">{}</h2>',
        "<section><header><h2>{}</h2></header></section>",
        '<table><tr class="header"><th>{}</table>',
        '<pre><span class="comment">{}</span></pre>',
    ],
)
@pytest.mark.parametrize(
    "text", ["Aims", make_prose(random.Random(5), 49)], ids=["short", "long"]
)
def test_keeps_content_with_boilerplate_like_names(part, text):
    page = f"{NAV_LINKS_HTML}<article>{ARTICLE_HTML}{part.format(text)}</article>"
    assert main_text(page) == "\n".join(["Title", *BLOCKS, text])


@pytest.mark.parametrize(
    "part",
    [
        '<p><span class="advert">Buy <b>it</b>.</span></p>',
        f'<div class="comment content">{FILLER_HTML}</div>',
        f'<div class="sidebar main">{FILLER_HTML}</div>',
        f'<div class="cookie-law-info">{FILLER_HTML}</div>',
        '<div class="share-this">Tell them on <a href=/>some network</a></div>',
    ],
    ids=range(5),
)
def test_removes_boilerplate_inside_article(part):
    assert main_text(f"<article>{ARTICLE_HTML}{part}</article>") == "\n".join(
        ["Title", *BLOCKS]
    )


@pytest.mark.parametrize(
    "wrapper", ["form", 'div class="page has-sidebar"', 'div id="sidebar"']
)
def test_keeps_sole_content_block_inside_boilerplate_wrapper(wrapper):
    article = f"<div><h2>Title</h2>{PARAGRAPHS}<div class=ad>Buy it.</div></div>"
    page = (
        f"<{wrapper}><nav>{NAV_LINKS_HTML}</nav>{article}<footer>{FILLER_HTML}</footer>"
    )
    assert main_text(page) == "\n".join(["Title", *BLOCKS])


def test_density_sum_tie_selects_first_element():
    first, second = (
        f"<article><p>{letter * 90}<p>{letter * 90}</article>" for letter in "ab"
    )
    padding = "<div>" + "<div></div>" * 200
    assert main_text(f"{padding}{first}</div>{padding}{padding}{second}").startswith(
        "a" * 90
    )


def test_densities_sums_and_thresholds_match_recursive_definition():
    rng = random.Random(6)

    def build_tree(depth: int) -> tuple[str, list]:
        """Return random HTML and (counts, child counts, ancestor counts) for each block element."""
        if not depth or rng.random() < 0.3:
            plain_chars = rng.randint(1, 200)
            n_links = rng.randint(0, 3)
            counts = (plain_chars + 7 * n_links, 1 + n_links, 7 * n_links, n_links)
            text = "x" * plain_chars + "<a href=/>another</a>" * n_links
            return f"<p>{text}</p>", [(counts, [counts], [])]
        markup, subtrees = zip(
            *(build_tree(depth - 1) for _ in range(rng.randint(1, 4)))
        )
        child_counts = [subtree[0][0] for subtree in subtrees]
        counts = tuple(map(sum, zip((0, 1, 0, 0), *child_counts)))
        descendants = [
            (stats, children, [*ancestors, counts])
            for subtree in subtrees
            for stats, children, ancestors in subtree
        ]
        return f"<div>{''.join(markup)}</div>", [
            (counts, child_counts, []),
            *descendants,
        ]

    def density(counts: tuple) -> float:
        chars, tags, link_chars, link_tags = counts
        base = math.log(
            chars / (chars - link_chars) * (link_chars or 1) + 0.2 * chars + math.e
        )
        return (
            chars
            / tags
            * math.log(chars / (link_chars or 1) * tags / (link_tags or 1), base)
        )

    for markup, expected in (build_tree(4) for _ in range(20)):
        body = parse_html(markup)
        measure(body, 0.2)
        elements = [node for node in body.walk()[1:] if not node.text]
        for node, (stats, children, ancestors) in zip(elements, expected, strict=True):
            assert node.density == pytest.approx(density(stats))
            assert node.density_sum == pytest.approx(sum(map(density, children)))
            assert compute_density_threshold(node) == pytest.approx(
                min(body.density, *map(density, [stats, *ancestors]))
            )


def test_links_reduce_density_of_identical_text():
    plain, linked = (
        parse_html(f"<p>some <{tag} href=/>words</{tag}> here") for tag in "ba"
    )
    assert composite_density(plain, 0.3) > composite_density(linked, 0.3) > 0


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> a &amp;amp;\n\tb&#233;<!-- no -->c<b>d<i>e</b> &lt;p&gt;<br>f<p><b>g<br>"
    assert main_text(page) == "a &amp; bécde <p>\nf\ng"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a\thref=x> <a> </a> <b> </b> <li> <td> <tr> <br/> <h1> <nav> "
            "<main> <article> <p\thidden> <img\thidden> <svg> </svg> <![x <!-- --> < & &#x; text "
            "<div\tclass> </body>".split(" ")
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extract_main_text_handles_edge_cases(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>Buy it.</div><article><h1></h1></article>": "",
        "bare 😀": "bare 😀",
        f"&#{'0' * 5000}65;": "A",
        f"<![what]>&#{'9' * 5000};": "\ufffd",
        "<div>" * 20_000 + "deep": "deep",
        "<article>" + "<p>Line." * 50_000: "\n".join(["Line."] * 50_000),
    }
    rows = extract_main_text(
        pages(spark, [(None, None, page) for page in expected] * 2)
    ).collect()
    assert rows == [(None, None, text, len(text)) for text in expected.values()] * 2
    assert extract_main_text(pages(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="Rename text"):
        extract_main_text(pages(spark, []), keep=("page_id", "text"))


def test_extracts_exact_article_from_sample_pages(spark, sample_dir):
    def build_expected_row(row) -> dict:
        inner_html = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        text = "\n".join(filter(None, blocks))
        return {
            "page_id": row.page_id,
            "url": row.url,
            "text": text,
            "n_chars": len(text),
        }

    rows = read_corpus_table(spark, sample_dir, "pages").collect()
    assert_same_rows(run_main_texts(spark, sample_dir), map(build_expected_row, rows))


def test_density_alone_finds_sample_articles(sample_dir):
    originals = pq.read_table(table_path(sample_dir, "pages"))["html"].to_pylist()
    semantic_tags = r'\b(article|nav|footer|h1|div class="ad")>'
    pairs = [
        (main_text(page), main_text(re.sub(semantic_tags, "div>", page)))
        for page in originals
    ]
    assert all(article in actual for article, actual in pairs)
    assert sum(article == actual for article, actual in pairs) >= 0.9 * len(pairs)


def test_sample_extraction_degrades_without_density(sample_dir, monkeypatch):
    originals = pq.read_table(table_path(sample_dir, "pages"))["html"].to_pylist()
    articles = list(map(main_text, originals))
    monkeypatch.setattr(extraction, "composite_density", lambda *_: 1.0)
    unchanged = sum(
        main_text(page) == article for page, article in zip(originals, articles)
    )
    assert unchanged < 0.8 * len(originals)
