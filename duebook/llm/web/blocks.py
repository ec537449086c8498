"""Parse HTML, including malformed markup, into a flat list of text blocks in document order."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
# Matches one markup token. Splitting on it interleaves the capture groups with the text. The first three alternatives
# (comments, declarations and raw text elements) are not rendered, and extend to the end of the input if unclosed.
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        | [!?][^>]*>?
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\b[^>]*>?|\Z))
        | (/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_MARKUP_SPLIT_STRIDE = _MARKUP.groups + 1
_LINE_BREAK = "\N{LINE SEPARATOR}"
_HIDDEN_ATTRIBUTES = re.compile(
    r"""(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|.*?(?:display:\s*none|visibility:\s*hidden)""",
    re.DOTALL,
)

# Block-level elements, void elements, and elements whose text is ignored because it is not prose.
PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside body center details dialog div fieldset footer form header hgroup hr legend main menu nav "
    "section summary table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_CELLS, _TERMS = ("td", "th"), ("dd", "dt")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: str
    parent: Element | None
    depth: int
    is_unread: bool


class Block(NamedTuple):
    """A text block with its word count, link density (fraction of characters in links) and containing element."""

    text: str
    words: int
    link_density: float
    element: Element


class Page:
    """A page parsed into text ``blocks`` and block ``elements`` (parents first), in linear time and memory."""

    def __init__(self, source: str) -> None:
        self._current = Element("body", "", None, 0, False)
        self.elements, self.blocks = [self._current], []
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_characters = 0
        # The element containing the currently open <a> tag, or None outside a link.
        self._link_holder: Element | None = None

        parts = _MARKUP.split(source)
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            *(
                parts[i::_MARKUP_SPLIT_STRIDE]
                for i in range(2, _MARKUP_SPLIT_STRIDE + 1)
            ),
            strict=True,
        ):
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._current.is_unread:
            self._texts.append(_decode_references(text) if "&" in text else text)
            if self._link_holder:
                self._link_characters += len("".join(self._texts[-1].split()))

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as a space and two consecutive ones as a block boundary."""
        if (
            next(
                (
                    text
                    for text in reversed(self._texts)
                    if text == _LINE_BREAK or text.strip()
                ),
                "",
            )
            == _LINE_BREAK
        ):
            self._end_block()
        self._texts.append(_LINE_BREAK)

    def _end_block(self) -> None:
        if self._texts and (words := "".join(self._texts).split()):
            text = " ".join(words)
            n_chars = len(text) - len(words) + 1
            self.blocks.append(
                Block(text, len(words), self._link_characters / n_chars, self._current)
            )
        self._texts, self._link_characters = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            if not self._current.is_unread:
                self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
        elif tag == "br" and not self._current.is_unread:
            self._break_line()
        elif tag == "a":
            self._link_holder = self._current if "href" in attributes.lower() else None
        is_hidden = tag in _IGNORED_TAGS or (
            ("hidden" in attributes or "none" in attributes)
            and _HIDDEN_ATTRIBUTES.match(attributes)
        )
        has_content = tag not in _VOID_TAGS and not (
            attributes.endswith("/") and not is_block
        )
        if has_content and (is_block or is_hidden or self._current.is_unread):
            parent = self._current
            self._current = Element(
                tag,
                attributes,
                parent,
                parent.depth + 1,
                bool(is_hidden) or parent.is_unread,
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag == "a":
            self._link_holder = None
        if self._open.get(tag):
            while self._leave() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _leave(self) -> str:
        element = self._current
        if element.tag in _BLOCK_TAGS and not element.is_unread:
            self._end_block()
        if self._link_holder is element:
            self._link_holder = None
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag


def _decode_references(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's int parsing limit and are invalid anyway.
        return html.unescape(re.sub("&#[0-9]{100,};?", "�", text))
