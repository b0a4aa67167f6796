"""Parse HTML into text blocks and their enclosing elements, skipping content that is never article text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

from starloom.llm.html.labels import (
    ADVERT_WORDS,
    BOILERPLATE_WORDS,
    get_element_label,
    label_words,
)

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dd dt caption figcaption summary address".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BLOCK_TAGS = (PARAGRAPH_TAGS | BOILERPLATE_TAGS).union(
    "article blockquote center details div dl fieldset figure hgroup hr main ol section table tbody td tfoot th thead "
    "tr ul".split()
)
_IGNORED_TAGS = frozenset(
    "script style title noscript template iframe object svg canvas audio video select textarea button".split()
)
# Handles omitted end tags. Maps a start tag to (tags it implicitly closes, ancestor tags that limit the scope).
_IMPLICIT_CLOSE_RULES = {
    "li": (["li"], ["ul", "ol", "menu"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
    "tr": (["tr"], ["table"]),
    "a": (["a"], []),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
# HTMLParser raises on unknown marked sections and on character references with thousands of digits.
_MARKED_SECTION_PATTERN = re.compile(r"<!\[")
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning blocks ``[first, stop)``. ``label`` holds its class, id, role and other names."""

    tag: str
    label: str
    parent: Element | None
    first: int
    stop: int = 0
    unread: bool = False
    in_link: bool = False
    box: Element | None = None
    id: str = ""
    label_without_id: str = ""


@dataclass(frozen=True)
class Block:
    """The text between block-level tags. ``owner`` is the innermost enclosing block-level element."""

    text: str
    link_chars: int
    owner: Element


class PageTree(HTMLParser):
    """Parses ``html`` into ``elements`` (parents first) and ``blocks`` (in document order), repairing unclosed tags."""

    def __init__(self, html: str) -> None:
        super().__init__()
        root = Element("body", "", None, 0)
        root.box = root
        self.elements = [root]
        self.blocks = []
        self._stack = [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run, self._link_chars = [], 0
        self.feed(
            _NUMERIC_CHAR_REF_PATTERN.sub(
                r"&#\1", _MARKED_SECTION_PATTERN.sub("<! [", html)
            )
        )
        if not _INCOMPLETE_MARKUP_PATTERN.match(self.rawdata):
            self.close()
        self._close_from(0)

    def _innermost(self, tags: list[str] | frozenset[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._stack[-1].box)
            )
        self._run, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].box is self._stack[-1]:
                self._end_block()
            element = self._stack.pop()
            element.stop = len(self.blocks)
            del self._depths[element.tag][-1:]

    def _stands_alone(self, tag: str) -> bool:
        """Whether a span or custom element that opens here lies between paragraphs instead of running on with text."""
        if tag != "span":
            return "-" in tag and not self._depths["p"]
        is_mid_text = self._run and not self._run[-1].isspace()
        return (
            self._stack[-1].tag in ("body", "main", "article", "section")
            and not is_mid_text
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLICIT_CLOSE_RULES:
            previous_depth, scope_depth = map(
                self._innermost, _IMPLICIT_CLOSE_RULES[tag]
            )
            if previous_depth > scope_depth:
                self._close_from(previous_depth)
        attributes = dict(attrs)
        label = get_element_label(tag, attributes)
        is_block = tag in _BLOCK_TAGS or (
            label_words(label) & BOILERPLATE_WORDS and self._stands_alone(tag)
        )
        if is_block:
            if self._depths["p"] and self._depths["p"][-1] > self._innermost(
                _IGNORED_TAGS
            ):
                self._close_from(self._depths["p"][-1])
            if not self._stack[-1].unread:
                self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._stack[-1]
        element = Element(
            tag,
            label,
            parent,
            len(self.blocks),
            in_link=parent.in_link or "href" in attributes,
        )
        element.id = attributes.pop("id", None) or ""
        element.label_without_id = (
            get_element_label(tag, attributes) if element.id else label
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_inline_advert = not is_block and label_words(label) & ADVERT_WORDS
        element.unread = (
            parent.unread or tag in _IGNORED_TAGS or bool(is_hidden or is_inline_advert)
        )
        element.box = element if is_block and not element.unread else parent.box
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag]):
            self._close_from(depth)
        elif tag == "p" and not self._stack[-1].unread:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._run.append(data)
            self._link_chars += len(data.strip()) * self._stack[-1].in_link
