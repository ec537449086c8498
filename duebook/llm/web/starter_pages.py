"""A small synthetic training set for bootstrapping an extractor when a crawl has no labelled pages yet.

The pages are common layouts filled with dummy words, since the tree uses counts rather than the words themselves.
In a layout, ``{3-9}`` expands to three to nine article words and ``[3-9]`` to three to nine boilerplate words.
"""

from __future__ import annotations

import random
import re

from duebook.llm.web.blocks import Page

_MENU = "<ul>" + '<li><a href="/">[1-3]</a></li>' * 4 + "</ul>"
_LINK_ROW = '<a href="/">[1-2]</a> | <a href="/">[1-2]</a> | <a href="/">[1-3]</a>'
_TEASERS = "<ul>" + '<li><a href="/">[4-12]</a></li>' * 3 + "</ul>"
_COMMENT = (
    '<div class="comment"><div><a href="/">[1-2]</a> [1-4]</div><p>[3-90]</p></div>'
)
_BARE_COMMENT = "<div><div>[2-5]</div><p>[3-70]</p></div>"
_FORM = "<form><p>[4-30]</p><label>[1-3]</label><input></form>"

_ARTICLE_PARTS = (
    "<p>{15-120}</p>",
    "<p>{15-120}</p>",
    "<p>{1-15}</p>",
    '<p>{5-40} <a href="/">{1-5}</a> {3-40}</p>',
    '<p>{2-6} <a href="/">{1-5}</a> {1-3}</p>',
    "<h2>{1-8}</h2><p>{10-80}</p>",
    "<ul><li>{1-12}</li><li>{1-25}</li></ul>",
    "<blockquote>{4-40}</blockquote>",
)

_LAYOUTS = (
    f"""<header><h1><a href="/">[1-3]</a></h1><p>[3-12]</p><nav>{_MENU}</nav></header><div class="cookie">[10-60]</div>
    <main><article><h1>{{1-14}}</h1>STORY<div class="ad">[2-50]</div>STORY<footer><p>[3-30]</p></footer></article>
    <section id="comments"><h2>[1-3]</h2>{_COMMENT * 3}{_FORM}</section></main>
    <aside><h3>[1-3]</h3><p>[10-70]</p>{_TEASERS}</aside><footer><p>[4-50]</p></footer>""",
    f"""<nav>{_MENU}</nav><div>[2-40]</div><article><header><h1>{{2-14}}</h1><p class="byline">[2-9]</p></header>STORY
    <table><tr><td>{{1-4}}</td><td>{{1-9}}</td></tr></table><div>{{3-60}}</div><aside><p>[5-50]</p></aside>STORY
    <div class="share">{_LINK_ROW}</div>{_TEASERS}</article>{_BARE_COMMENT * 2}<footer>[4-40]</footer>""",
    f"""<div id="header"><div>[1-6]</div>{_LINK_ROW}</div><div class="page with-sidebar"><div class="post">
    <h1>{{1-12}}</h1><div class="text">STORY STORY</div><div class="related"><h3>[1-3]</h3>{_TEASERS}</div>
    <div class="comments">{_COMMENT * 2}</div></div><div class="sidebar"><p>[10-80]</p>{_MENU}</div></div>
    <div id="footer">[5-50] {_LINK_ROW}</div>""",
    f"""<div><div>[1-5]</div>{_MENU}</div><div><p>[10-45] <a href="/">[1-3]</a></p></div>
    <div><div><h1>{{1-12}}</h1><p>{{30-90}}</p>STORY<div><a href="/">[2-14]</a></div>STORY</div>
    <div><h3>[1-3]</h3>{_TEASERS}<p>[5-40]</p></div></div><div>{_BARE_COMMENT * 3}</div><div><p>[4-40]</p></div>""",
    f"""<div><h1>[1-4]</h1></div><div>{_LINK_ROW}</div><div><h1>{{2-12}}</h1><div><p>{{60-120}}</p>STORY STORY</div>
    </div><div>{_TEASERS}</div>{_FORM}<div>[4-30]</div>""",
    f"""<table><tr><td>[1-6]</td></tr><tr><td>{_MENU}</td><td><h2>{{2-10}}</h2><p>{{50-120}}</p>STORY</td>
    <td>[3-35]<br><a href="/">[1-4]</a></td></tr><tr><td>[3-25] {_LINK_ROW}</td></tr></table>""",
    f"""<div>{_LINK_ROW}</div><div><h1>{{2-12}}</h1><div>{{15-120}}</div><div>{{3-120}}</div><div>{{15-90}}</div>
    <div>{{1-60}}</div></div><div>{_TEASERS}</div><div>[3-25]</div>""",
    f"""<div>[1-5]</div><div>{_LINK_ROW}</div><h1>{{2-12}}</h1>STORY STORY<p>{_LINK_ROW}</p><div>[3-20]</div>""",
    f"""<p>[1-5]</p><p>{_LINK_ROW}</p><h1>{{2-12}}</h1><p>{{20-120}}</p>STORY<p>{{20-120}}</p><p>{_LINK_ROW}</p>
    <h3>[1-3]</h3>{_TEASERS}<p>[3-12]</p>""",
    f"""<div>[1-5]</div><div>{_LINK_ROW}</div><div>{{20-120}}</div><div>{{3-90}}</div><div>{{20-120}}</div>
    <div>[1-4]</div>{_TEASERS}<div>[3-14]</div>""",
    f"""<div>{_LINK_ROW}</div><div>{{20-120}}<br><br>{{1-90}}<br><br>{{1-90}}</div>{_TEASERS}<div>[3-15]</div>""",
    "<h1>{1-12}</h1>STORY",
    "STORY",
    "{1-60}",
    "<div>{1-4}</div>",
)

_ARTICLE_WORD, _OTHER_WORD = "story", "extra"
_PLACEHOLDER = re.compile(r"([{\[])(\d+)-(\d+)[}\]]")


def generate_starter_pages(
    pages_per_layout: int = 12, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs with random text lengths, ``pages_per_layout`` for each layout."""
    rng = random.Random(seed)

    def generate_article(_: re.Match) -> str:
        return "".join(rng.choices(_ARTICLE_PARTS, k=rng.randint(1, 4)))

    def expand_placeholder(placeholder: re.Match) -> str:
        word = _ARTICLE_WORD if placeholder[1] == "{" else _OTHER_WORD
        return " ".join([word] * rng.randint(int(placeholder[2]), int(placeholder[3])))

    pages = [
        _PLACEHOLDER.sub(expand_placeholder, re.sub("STORY", generate_article, layout))
        for layout in _LAYOUTS * pages_per_layout
    ]
    return [(page, _extract_article_text(page)) for page in pages]


def _extract_article_text(html: str) -> str:
    return "\n\n".join(
        block.text for block in Page(html).blocks if _ARTICLE_WORD in block.text
    )
