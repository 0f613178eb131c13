"""Segment an HTML page into leaf blocks: runs of text uninterrupted by block-level elements.

An inline element with boilerplate hints, such as an ad, splits its line into fragments. Fragments
are labelled separately, and the retained ones are rejoined.

Malformed markup is handled as in browsers, and parsing time is linear in the page length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import groupby

from touchmark.llm.extraction.names import BoilerplateSignal, ElementHints, parse_hints

BLOCK_SEPARATOR = "\n\n"

# HTML tag categories: block-level elements, void elements and elements that render no body text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset({"script", "style"})
_NESTING_TAGS = frozenset({"object", "svg", "template"})
_NON_TEXT_TAGS = (
    _RAW_TEXT_TAGS
    | _NESTING_TAGS
    | frozenset(
        "audio button canvas datalist iframe noembed noscript select textarea title video".split()
    )
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes. Every block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_RE = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL,
)
_HINT_ATTRIBUTE_RE = re.compile("class|id|role|itemprop|style", re.IGNORECASE)
_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?![^\s/>])[^<>]*+>?", re.IGNORECASE)
    for tag in _NON_TEXT_TAGS
}
# Python rejects integer strings with thousands of digits, and much shorter ones already exceed the Unicode range.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element. ``line`` is the element itself, or its nearest block-level ancestor if it is inline.

    ``table`` is the element itself if it is a table, otherwise its nearest enclosing table.
    """

    __slots__ = "tag", "hints", "parent", "line", "table"

    def __init__(self, tag: str, hints: ElementHints, parent: Element | None) -> None:
        self.tag = tag
        self.hints = hints
        self.parent = parent
        self.line = parent.line if parent and tag not in BLOCK_TAGS else self
        self.table = self if tag == "table" else parent and parent.table


@dataclass
class Block:
    """A block's text, with character references decoded and whitespace collapsed, and its link density.

    Fragments of the same line share a ``line_number``. ``spaced`` is the text with its surrounding whitespace.
    """

    text: str
    link_share: float
    element: Element
    line_number: int
    spaced: str
    is_piece: bool = False


def join_blocks(blocks: Iterable[Block]) -> str:
    """Concatenate the text of blocks given in document order, separating lines with a blank line."""
    lines = (
        list(fragments)
        for _, fragments in groupby(blocks, lambda block: block.line_number)
    )
    return BLOCK_SEPARATOR.join(
        (
            " ".join("".join(fragment.spaced for fragment in line).split())
            if len(line) > 1
            else line[0].text
        )
        for line in lines
    )


class Page:
    """A parsed HTML page.

    ``elements`` holds block-level elements and inline elements with boilerplate hints, parents first.
    ``blocks`` holds the non-empty text blocks in document order.
    """

    def __init__(self, html: str) -> None:
        self._current = Element("html", ElementHints(), None)
        self.elements = [self._current]
        self.blocks: list[Block] = []
        self._open: defaultdict[str, list[Element]] = defaultdict(list)
        self._texts: list[str] = []
        self._line_number = 0
        self._linked = 0
        self._in_link = False
        self._in_code = False
        # Track non-text tags whose end-tag search reached the end of the page, to avoid repeating the scan.
        self._unbalanced: set[str] = set()
        self._never_closed: set[str] = set()
        self._read(_OVERLONG_CHAR_REF_RE.sub("\ufffd", html.removeprefix("\ufeff")))

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP_RE.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag == "a":
                self._in_link = (
                    not markup["closing"] and "href" in markup["attributes"].lower()
                )
            if tag == "br":
                self._add_text(" ")
            elif tag == "code":
                self._in_code = not markup["closing"]
            elif tag in BLOCK_TAGS:
                self._end_block()
                self._line_number, self._in_code, block_element = (
                    self._line_number + 1,
                    False,
                    self._current.line,
                )
                if markup["closing"]:
                    self._close(
                        block_element.tag
                        if tag in HEADING_TAGS and block_element.tag in HEADING_TAGS
                        else tag
                    )
                else:
                    self._start(tag, markup["attributes"])
            elif (
                tag in _NON_TEXT_TAGS
                and tag not in self._never_closed
                and not markup["closing"]
            ):
                if not (tag == "svg" and markup["attributes"].endswith("/")):
                    position = self._skip(tag, html, position)
            elif (
                self._open[tag]
                or "-" in tag
                or _HINT_ATTRIBUTE_RE.search(markup["attributes"] or "")
            ):
                self._pass_inline(tag, markup["attributes"], bool(markup["closing"]))
        self._add_text(html[position:])
        self._end_block()

    def _skip(self, tag: str, html: str, start: int) -> int:
        """Return the offset after a non-text element's matching end tag, or its first end tag if unbalanced."""
        depth = 1
        first_end = None
        track_nesting = tag in _NESTING_TAGS and tag not in self._unbalanced
        for tag_match in _TAG_PATTERNS[tag].finditer(html, start):
            if tag_match[1]:
                depth = depth - 1
                first_end = first_end or tag_match.end()
            elif track_nesting and not tag_match[0].endswith("/>"):
                depth += 1
            if not depth:
                return tag_match.end()
        (self._unbalanced if first_end else self._never_closed).add(tag)
        return first_end or (len(html) if tag in _RAW_TEXT_TAGS else start)

    def _add_text(self, escaped_text: str) -> None:
        self._texts.append(text := unescape(escaped_text))
        if self._in_link:
            self._linked += len(text.strip())

    def _end_block(self) -> None:
        raw_text = "".join(self._texts)
        prev_fragment = (
            self.blocks[-1]
            if self.blocks and self.blocks[-1].line_number == self._line_number
            else None
        )
        if text := " ".join(raw_text.split()):
            self.blocks.append(
                Block(
                    text,
                    min(self._linked / len(text), 1),
                    self._current,
                    self._line_number,
                    raw_text,
                )
            )
            if prev_fragment:
                prev_fragment.is_piece = self.blocks[-1].is_piece = True
        # Whitespace between two fragments is carried over to the second.
        self._texts, self._linked = [] if text else [raw_text[:1]], 0

    def _start(self, tag: str, attributes: str) -> None:
        while (
            current_tag := self._current.line.tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(current_tag)
        if tag == "footer" and current_tag in ("blockquote", "figure"):
            # A footer inside a blockquote or figure is an attribution, not page boilerplate.
            self._enter(tag, ElementHints())
        elif tag not in _VOID_TAGS:
            self._enter(tag, parse_hints(tag, attributes))

    def _pass_inline(self, tag: str, attributes: str, is_closing: bool) -> None:
        """Track inline elements with boilerplate hints, plus nested ones with the same tag so end tags match up.

        Hints are ignored in source code, where names such as ``comment`` come from syntax highlighting.
        """
        if is_closing and self._open[tag]:
            self._end_block()
            self._close(tag)
        elif not (
            is_closing or tag in _VOID_TAGS or attributes.endswith((" /", '"/', "'/"))
        ):
            hints = (
                ElementHints()
                if self._in_code or self._open["pre"]
                else parse_hints(tag, attributes)
            )
            if hints.frame > BoilerplateSignal.STATE or self._open[tag]:
                self._end_block()
                self._enter(tag, hints)

    def _enter(self, tag: str, hints: ElementHints) -> None:
        self._current = Element(tag, hints, self._current)
        self.elements.append(self._current)
        self._open[tag].append(self._current)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all of its open descendants.

        Unmatched end tags are ignored, as are end tags inside a table that refer to an element outside it.
        """
        if (
            not self._open[tag]
            or (target := self._open[tag][-1]).table is not self._current.table
        ):
            return
        while self._current is not target.parent:
            self._open[self._current.tag].pop()
            self._line_number += self._current.line is self._current
            self._current = self._current.parent
