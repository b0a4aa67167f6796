"""A page's block-level elements and their text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

from starloom.llm.html.labels import CONTENT_WORDS, label_words, is_heading_slug
from starloom.llm.html.tree import HEADING_TAGS, Element, PageTree

PROSE_CHARS = 80
# Text above this link density is treated as a list of links.
MAX_LINK_DENSITY = 0.6


def get_container(element: Element) -> Element | None:
    """Return the nearest block-level ancestor, or None for the root."""
    return element.parent and element.parent.box


def iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element and its block-level ancestors, innermost first."""
    while element:
        yield element
        element = get_container(element)


class Outline:
    """Text statistics for the block-level elements of a page.

    ``elements`` lists parents first. Statistics use prefix sums over ``blocks`` to avoid subtree traversals.
    """

    def __init__(self, html: str) -> None:
        tree = PageTree(html)
        self.blocks = tree.blocks
        self.elements = [element for element in tree.elements if element.box is element]
        self.words = {element: label_words(element.label) for element in self.elements}
        self._chars = list(
            accumulate((len(block.text) for block in self.blocks), initial=0)
        )
        self._link_chars = list(
            accumulate((block.link_chars for block in self.blocks), initial=0)
        )
        self._headlines = list(
            accumulate((block.owner.tag == "h1" for block in self.blocks), initial=0)
        )
        is_prose = (
            block.owner.tag != "h1" and len(block.text) >= PROSE_CHARS
            for block in self.blocks
        )
        self._prose = list(accumulate(is_prose, initial=0))

    def chars(self, element: Element) -> int:
        """Return the length of an element's text."""
        return self._chars[element.stop] - self._chars[element.first]

    def link_density(self, element: Element) -> float:
        """Return the fraction of an element's text that is inside links."""
        return (self._link_chars[element.stop] - self._link_chars[element.first]) / max(
            self.chars(element), 1
        )

    def prose_between(self, start: int, stop: int) -> int:
        """Count the blocks in ``[start, stop)`` that are long enough to be prose, excluding headlines."""
        return self._prose[stop] - self._prose[start]

    def holds_article(self, element: Element) -> bool:
        """Return whether an element contains both a headline and prose."""
        return all(
            counts[element.stop] > counts[element.first]
            for counts in (self._headlines, self._prose)
        )

    def is_named_after_heading(self, element: Element) -> bool:
        """Return whether an element's id is a slug of the heading it starts with.

        The element must be the heading itself, or continue with text that is not just a list of links.
        """
        if not element.id or element.first == element.stop:
            return False
        first_block = self.blocks[element.first]
        if first_block.owner.tag not in HEADING_TAGS or not is_heading_slug(
            element.id, first_block.text
        ):
            return False
        chars, link_chars = (
            sums[element.stop] - sums[element.first + 1]
            for sums in (self._chars, self._link_chars)
        )
        return element is first_block.owner or (
            chars > 0 and link_chars <= MAX_LINK_DENSITY * chars
        )

    def ignore_id(self, element: Element) -> None:
        """Drop the id from an element's label so it cannot flag boilerplate or distinguish siblings."""
        element.label = element.label_without_id
        self.words[element] = label_words(element.label) | (
            self.words[element] & CONTENT_WORDS
        )

    def is_content(self, element: Element) -> bool:
        """Return whether an element's tag or label marks it as main content."""
        return element.tag in ("article", "main") or bool(
            self.words[element] & CONTENT_WORDS
        )
