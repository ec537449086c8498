"""Features for the block classifier: word count and link density of a block and its neighbours, plus DOM context."""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Callable, Iterable

from duebook.llm.web.blocks import PARAGRAPH_TAGS, Block, Element, Page

BASE_FEATURES = (
    "words",
    "link_density",
    "in_core",
    "in_furniture",
    "in_article",
    "is_paragraph",
    "is_title",
)
# Number of leading base features also included from the previous and next blocks.
_N_NEIGHBOUR_FEATURES = 3
FEATURES = (
    *BASE_FEATURES,
    *[
        f"{side}_{name}"
        for side in ("previous", "next")
        for name in BASE_FEATURES[:_N_NEIGHBOUR_FEATURES]
    ],
    "core_share",
)

# Tags and id/class/role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies "
    "reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:id|class|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Score multipliers for elements that contain the title or are marked as an article.
_TITLE_BONUS = 10
_ARTICLE_BONUS = 4
_LINK_DENSITY_THRESHOLD = 0.5


@functools.lru_cache(4096)
def _classify_element(tag: str, attributes: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_article)`` based on an element's tag and attributes."""
    words = {
        word.lower()
        for name in _NAME_ATTRIBUTES.findall(attributes)
        for word in _NAME_WORD.findall(name)
    }
    is_boilerplate = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    is_article = tag == "article" or not words.isdisjoint(_ARTICLE_WORDS)
    return is_boilerplate and tag not in ("body", "main"), is_article and tag != "body"


def _descendants_or_self(
    page: Page, predicate: Callable[[Element], bool]
) -> set[Element]:
    descendants: set[Element] = set()
    for element in page.elements:
        if element.parent in descendants or predicate(element):
            descendants.add(element)
    return descendants


def _ancestors_or_self(page: Page, tag: str) -> set[Element]:
    ancestors: set[Element] = set()
    for element in (element for element in page.elements if element.tag == tag):
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _count_non_link_words(
    page: Page, blocks: Iterable[Block]
) -> Counter[Element | None]:
    """Count the non-link words of ``blocks`` in each element's subtree. The ``None`` key holds the total."""
    word_counts: Counter[Element | None] = Counter()
    for block in blocks:
        word_counts[block.element] += block.words * (1 - block.link_density)
    for element in reversed(page.elements):
        word_counts[element.parent] += word_counts[element]
    return word_counts


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements in boilerplate such as menus and ads. Markers on article wrappers are ignored."""
    word_counts = _count_non_link_words(page, page.blocks)
    title_ancestors = _ancestors_or_self(page, "h1")
    main_ancestors = _ancestors_or_self(page, "main")

    def is_wrapper(element: Element) -> bool:
        contains_article = element in title_ancestors and (
            element.tag == "article" or word_counts[element] > word_counts[None] / 2
        )
        return element in main_ancestors or (
            contains_article and element.tag != "header"
        )

    return _descendants_or_self(
        page,
        lambda element: _classify_element(element.tag, element.attributes)[0]
        and not is_wrapper(element),
    )


def _find_main_content(
    page: Page, boilerplate: set[Element], articles: set[Element]
) -> set[Element]:
    """Return the elements in the container most likely to be the article.

    Candidates are the direct containers of paragraphs and, with a higher score, the lowest common ancestor of a title
    and the first non-boilerplate block after it, unless that block is link-heavy (such as a menu).
    """
    containers: dict[Element, Element] = {}
    for element in page.elements:
        inherits_container = element.tag in PARAGRAPH_TAGS or (
            element.parent in articles and element.tag != "article"
        )
        containers[element] = (
            containers[element.parent] if inherits_container else element
        )
    paragraphs = [
        block
        for block in page.blocks
        if block.element not in boilerplate and block.element.tag != "h1"
    ]
    scores: Counter[Element] = Counter()
    for block in paragraphs:
        scores[containers[block.element]] += block.words * (1 - block.link_density)

    word_counts = _count_non_link_words(page, paragraphs)
    title = None
    for block in page.blocks:
        if block.element.tag == "h1":
            title = (
                block.element
                if block.element not in boilerplate or block.element in articles
                else None
            )
        elif title and block.element not in boilerplate:
            if block.link_density < _LINK_DENSITY_THRESHOLD:
                candidate = containers[_common_ancestor(title, block.element)]
                if candidate.parent or containers[title] is candidate:
                    scores[candidate] = _TITLE_BONUS * (
                        word_counts[candidate] + _TITLE_BONUS
                    )
            title = None
    best = max(
        scores,
        key=lambda element: scores[element]
        * (_ARTICLE_BONUS if element in articles else 1),
        default=None,
    )
    return _descendants_or_self(page, lambda element: element is best or not scores)


def _common_ancestor(first: Element, second: Element) -> Element:
    while first is not second:
        first, second = (
            (first.parent, second)
            if first.depth > second.depth
            else (first, second.parent)
        )
    return first


def extract_block_features(page: Page) -> list[tuple[float, ...]]:
    """Return a feature vector for each block of ``page``, with values in ``FEATURES`` order."""
    boilerplate = _find_boilerplate(page)
    articles = _descendants_or_self(
        page,
        lambda element: element not in boilerplate
        and _classify_element(element.tag, element.attributes)[1],
    )
    main_content = _find_main_content(page, boilerplate, articles)
    base_features = [
        (
            n_words,
            link_density,
            element in main_content,
            element in boilerplate,
            element in articles,
            element.tag in PARAGRAPH_TAGS,
            element.tag == "h1",
        )
        for _, n_words, link_density, element in page.blocks
    ]
    padding = (0,) * _N_NEIGHBOUR_FEATURES
    neighbours = [
        padding,
        *[features[:_N_NEIGHBOUR_FEATURES] for features in base_features],
        padding,
    ]
    main_content_ratio = sum(
        block.element in main_content for block in page.blocks
    ) / max(len(base_features), 1)
    return [
        (*features, *neighbours[i], *neighbours[i + 2], main_content_ratio)
        for i, features in enumerate(base_features)
    ]
