"""Tests for main text extraction. All pages are synthetic, and none reuses a starter page layout."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.cluster.workspace import create_small_dataframe
from duebook.llm.queries import read_corpus_table, page_texts
from duebook.llm.web.blocks import Page
from duebook.llm.web.main_text import (
    extract_main_text,
    fit_block_tree,
    extract_page_texts,
    train_block_tree,
)
from duebook.llm.web.starter_pages import generate_starter_pages
from tests.llm.corpus import collect_by_id, generate_text

NAV_LINKS_HTML = (
    '<a href="/a">Home</a> <a href="/b">World news</a> <a href="/c">Sport</a>'
)
LINK_LIST_HTML = '<ul><li><a href="/1">One more story to read</a><li><a href="/2">And another one</a></ul>'
LAYOUTS = {
    "semantic": "<header>{links}</header><main><article><h1>{title}</h1>{body}</article><aside><p>{a}</p></aside>"
    '</main><section class="comments"><article><p>{b}</p></article><article><p>{c}</p></article></section>'
    "<footer>{d}</footer>",
    "main only": "<nav>{list}</nav><div><p>{a}</p></div><main><h1>{title}</h1>{body}</main><div><p>{b}</p></div>",
    "named": '<body class="has-sidebar"><div id="topNav">{links}</div><div class="cookieBar"><p>{a}</p></div>'
    '<div id="content"><h1>{title}</h1><div class="entry-content">{body}</div><div id="comments"><p>{b}</p><p>{c}</p>'
    '</div></div><div class="site-footer">{d}</div>',
    "unnamed": '<div class="x1">{links}</div><div class="x2"><div class="x3"><p>{a}</p>{list}</div><div class="x4">'
    '<h1>{title}</h1>{body}</div></div><div class="x5"><div><p>{b}</p></div><div><p>{c}</p></div></div><div>{d}</div>',
    "unnamed, title apart": "<div>{list}</div><div><div><h1>{title}</h1></div><div>{body}</div></div>"
    "<div><h3>Readers say</h3><p>{a}</p><p>{b}</p><p>{c}</p></div><div>{d}</div>",
    "table": "<table><tr><td colspan=2>{links}<tr><td>{list}<p>{a}<td><h1>{title}</h1>{body}<tr><td>{d}</table>",
    "one form": "<form><div class=menu>{links}</div><main><h1>{title}</h1>{body}</main><div class=ad>{a}</div></form>",
    "teasers": "<article><h2><a href=x>Other story</a></h2><p>{a}</p></article><article><header><h1>{title}</h1>"
    "</header><div>{body}</div><div class=advert><p>{b}</p></div><form><p>{c}</p></form></article><footer>{d}</footer>",
    "in pieces": "<div>{links}</div><div><h1>{title}</h1>{wrapped}</div><div>{list}<p>{a}</p></div><div>{d}</div>",
    "no title": "<div>{links}</div><div class=sidebar><p>{a}</p></div><div>{body}</div><div class=footer>{d}</div>",
}
TAGS = re.findall("<[^>]*>", "".join(LAYOUTS.values()))


@pytest.fixture(scope="module")
def tree():
    return fit_block_tree(generate_starter_pages())


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e&nbsp;</p><P>f<br> <br/>g", ["a bc d e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy &nope; 1 < 2",
            ["<p> &amp; é😀 © &nope; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><!--"</SCRIPT >a<style>p{}</style><!-- <p>b --><?x?>c',
            ["ac"],
        ),
        (
            "<a title='1 > 0' href=x>a</a><div hidden><p>b</div><span style='display: none'>c</span>d",
            ["a", "d"],
        ),
        (
            '<p title="is hidden here" aria-hidden=false>a<svg><g/><text>b</text></svg><svg/>c',
            ["ac"],
        ),
        ("<ul><li>a<li>b</ul></div></p>c<script>never closed", ["a", "b", "c"]),
        ("a &#" + "9" * 5000 + "; <p b='", ["a �"]),
    ],
)
def test_parses_html_into_text_blocks(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_link_density_counts_characters_and_unclosed_link_ends_at_block_boundary():
    blocks = Page(
        "<p><a href=x>ab c</a> d</p><li><a href=x>e</li><p><a name=x>f</a>"
    ).blocks
    assert [(block.words, block.link_density) for block in blocks] == [
        (3, 0.75),
        (1, 1.0),
        (1, 0.0),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_held_out_layouts(tree, layout):
    rng = random.Random(layout)
    sources = []
    expected = []
    for seed in range(0, 3000, 100):
        title = generate_text(seed, rng.randint(1, 9))
        paragraphs = [
            generate_text(seed + i, rng.randint(1, 70))
            for i in range(1, rng.randint(2, 12))
        ]
        boilerplate = {
            name: generate_text(seed + 50 + i, rng.randint(3, 60))
            for i, name in enumerate("abcd")
        }
        body, wrapped = (
            "".join(map(template.format, paragraphs))
            for template in ("<p>{}</p>", "<div><p>{}</p></div>")
        )
        fields = {
            "title": title,
            "body": body,
            "wrapped": wrapped,
            "links": NAV_LINKS_HTML,
            "list": LINK_LIST_HTML,
            **boilerplate,
        }
        sources.append(LAYOUTS[layout].format_map(fields))
        expected.append(
            "\n\n".join([title] * ("{title}" in LAYOUTS[layout]) + paragraphs)
        )
    assert sum(
        map(str.__eq__, extract_page_texts(sources, tree), expected)
    ) >= 0.9 * len(sources)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([*TAGS, "x y", "<", '="', "<br>", "<svg>", "</body>"])))
def test_extractor_handles_malformed_html(tree, fragments):
    (text,) = extract_page_texts(["".join(fragments)], tree)
    assert text == text.strip()


def test_extractor_handles_edge_case_pages(spark, tree):
    paragraphs = [generate_text(seed, 20) for seed in range(3000)]
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        "just text": "just text",
        "<div>" * 5000 + "<p>deep down": "deep down",
        "<article><p><b>" + "<p><b>".join(paragraphs): "\n\n".join(paragraphs),
    }
    df = create_small_dataframe(
        spark,
        [(source, 7) for source in [*expected_by_html, ""]],
        "html string, text int",
    )
    rows = extract_main_text(df, tree).collect()
    assert len(rows) == len(expected_by_html) + 1
    assert dict(rows) == expected_by_html


def test_training_on_custom_labels_changes_extracted_content(spark):
    rows = [
        (
            f"<p>{generate_text(seed, 30)}</p><p><a href=x>link {seed}</a></p>",
            f"link {seed}",
        )
        for seed in range(30)
    ]
    labelled_df = create_small_dataframe(
        spark, [*rows[1:], (None, "x"), ("x", None)], "html string, main_text string"
    )
    assert extract_page_texts(
        [rows[0][0]], train_block_tree(labelled_df, max_pages=20)
    ) == ["link 0"]


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    actual = collect_by_id(page_texts(spark, sample_dir), "page_id")
    for page in read_corpus_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in article.split("<p>")
        ]
        text = "\n\n".join(filter(None, blocks))
        assert tuple(actual[page.page_id]) == (page.page_id, page.url, text, len(text))
