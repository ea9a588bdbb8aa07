"""A lenient HTML scanner that parses a page into block elements, text blocks and a single token sequence.

A token represents the start or end of a block element, or a text block. It is a hash that includes the element's
*role*, so the same tag in two locations yields different tokens. An element's *kind* is its path of tags and classes
from the root; its role also encodes each container's position among matching siblings along that path.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Set
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

# Block-level tags: containers of other blocks, and elements that hold a text block.
CONTAINER_TAGS = frozenset("html body main article section div center td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form header hgroup "
    "legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split(),
)
# Elements without content. <head> is treated as void because everything in it is skipped anyway.
VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *HEADING_TAGS], HEADING_TAGS),
}
# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)

# Matching siblings with these tags get a distinct role per position. Those from MAX_POSITIONS onward share one.
POSITIONAL_TAGS = CONTAINER_TAGS | {"table", "tr"}
MAX_POSITIONS = 8

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?:svg|iframe)\b[^<>]*/>"
    r"|(script|style|title|textarea|noscript|template|svg|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integers with thousands of digits. Eight significant digits already exceed the largest code point.
_LONG_DECIMAL = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Modifier classes, such as "has-sidebar", that describe an element's state or topic rather than its type.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning the page's text blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    kind: int
    role: int
    slot: int
    """The role of the nearest container, which may be the element itself."""
    first: int
    end: int = 0
    article: Element | None = None
    """The nearest ``article`` ancestor."""


class Block(NamedTuple):
    text: str
    token: int
    element: Element
    link_chars: int


class Token(NamedTuple):
    token: int
    slot: int | None = None
    """The enclosing element's slot for a text token; None for markup."""
    prose: int = 0
    """The number of characters outside links."""
    kind: int | None = None
    """The container's kind, if this token opens a container."""


class Page(NamedTuple):
    """A parsed page, excluding text marked as boilerplate."""

    elements: list[Element]
    blocks: list[Block]
    tokens: list[Token]

    @property
    def prose(self) -> int:
        return sum(token.prose for token in self.tokens)


def parse_html(html: str) -> Page:
    """Parse any string as HTML in linear time. Unclosed elements are closed with their parent.

    An element that contains the only headline and most of the non-link text, such as a form wrapping the whole page,
    is not treated as boilerplate, regardless of its tag or attributes.
    """
    scanner = _run_scanner(html, frozenset())
    if not scanner.around_headline or any(
        block.element.tag == "h1" for block in scanner.page.blocks
    ):
        return scanner.page
    wrappers, marker = set(), scanner.around_headline
    while marker:
        wrappers.add(marker.number)
        marker = marker.outer
    unwrapped = _run_scanner(html, wrappers).page
    return unwrapped if unwrapped.prose > 2 * scanner.page.prose else scanner.page


def _run_scanner(html: str, wrappers: Set[int]) -> _Scanner:
    scanner, position = _Scanner(wrappers), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            scanner.text(html[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            scanner.end(tag.lower())
        elif tag:
            scanner.start(tag.lower(), attributes)
    scanner.text(html[position:])
    scanner.close_from(0)
    return scanner


class _BoilerplateMarker(NamedTuple):
    """An open boilerplate element's start tag number, linked to the marker of its nearest boilerplate ancestor."""

    number: int
    outer: _BoilerplateMarker | None


class _OpenElement(NamedTuple):
    tag: str
    block: Element
    block_depth: int
    is_furniture: bool
    is_link: bool
    mark: _BoilerplateMarker | None = None


class _Scanner:
    def __init__(self, wrappers: Set[int]) -> None:
        self.around_headline: _BoilerplateMarker | None = None
        self._wrappers, self._number = wrappers, 0
        root = Element("html", 0, 0, 0, 0)
        self.page = Page([root], [], [Token(root.role, kind=root.kind)])
        self._stack = [_OpenElement("", root, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._opened: dict[tuple[Element, str], int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars = 0

    def text(self, raw: str) -> None:
        current = self._stack[-1]
        if not current.is_furniture:
            self._pieces.append(
                unescape(_LONG_DECIMAL.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._link_chars += len(self._pieces[-1].strip()) if current.is_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                parent_tag := self._stack[-1].block.tag
            ) == "p" or parent_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close_from(self._stack[-1].block_depth)
        _, block, depth, is_boilerplate, is_link, marker = self._stack[-1]
        name, is_marked, is_header = _classify_element(tag, attributes)
        self._number += 1
        if is_marked := is_marked and self._number not in self._wrappers:
            marker = _BoilerplateMarker(self._number, marker)
        if tag == "h1":
            self.around_headline = marker
        # A header inside an article contains its title; any other header is site boilerplate.
        is_boilerplate = tag != "main" and (
            is_boilerplate or is_marked or is_header and not self._depths["article"]
        )
        if tag in BLOCK_TAGS:
            block = self._open_block(tag, name, block)
            depth = len(self._stack)
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, block, depth, is_boilerplate, is_link or tag == "a", marker
            )
        )

    def end(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (tag in BLOCK_TAGS or depths[-1] > self._stack[-1].block_depth):
            self.close_from(depths[-1])
        elif tag in BLOCK_TAGS or tag == "br":
            self._pieces.append(" ")

    def close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            current = self._stack[-1]
            if current.block_depth == len(self._stack) - 1:
                self._end_block()
                current.block.end = len(self.page.blocks)
                self.page.tokens.append(Token(~current.block.role))
            self._depths[self._stack.pop().tag].pop()

    def _open_block(self, tag: str, name: str, parent: Element) -> Element:
        kind = _hash(name, parent.kind)
        if tag in POSITIONAL_TAGS:
            self._opened[parent, name] += 1
            name = f"{name}#{min(self._opened[parent, name], MAX_POSITIONS)}"
        role = _hash(name, parent.role)
        slot = role if tag in CONTAINER_TAGS else parent.slot
        article = parent if parent.tag == "article" else parent.article
        self.page.elements.append(
            Element(tag, kind, role, slot, len(self.page.blocks), article=article)
        )
        self.page.tokens.append(
            Token(role, kind=kind if tag in CONTAINER_TAGS else None)
        )
        return self.page.elements[-1]

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1].block
            token = _hash(">" + text, element.role)
            self.page.blocks.append(Block(text, token, element, self._link_chars))
            self.page.tokens.append(
                Token(token, element.slot, max(len(text) - self._link_chars, 0))
            )
        self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return the name used in the element's role hash, and whether it is marked as boilerplate and as a header."""
    if tag in ("html", "body"):
        return tag, False, False
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    # Heading ids are usually generated from the heading text, so they carry no layout information.
    label_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    labels = _MODIFIER.sub(
        "", " ".join(values.get(name, "") for name in label_attributes)
    )
    words = set(re.findall("[a-z]+", labels))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS or is_hidden or not BOILERPLATE_WORDS.isdisjoint(words)
    )
    name = " ".join([tag, *re.sub("[0-9]+", "", labels).split()[:1]])
    return name, is_boilerplate, tag not in HEADING_TAGS and "header" in {tag, *words}


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
