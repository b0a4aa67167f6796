"""Detect page boilerplate by tag, by label and, for unlabelled elements, by structure and text patterns."""

from __future__ import annotations

import re
from collections.abc import Iterator

from starloom.llm.html.labels import BOILERPLATE_WORDS
from starloom.llm.html.outline import Outline, iter_self_and_ancestors, get_container
from starloom.llm.html.tree import BOILERPLATE_TAGS, HEADING_TAGS, Element

# Matches a comment section heading in English, German, French or Spanish, with an optional comment count.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader|user)s?'? )?(?:comments|kommentare|commentaires|comentarios)(?: ?\(\d+\))?:?"
    r"|\d+ (?:comment|responses?|reply|replies)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Matches the full text of an ad caption, cookie notice or copyright line.
_NOTICE_PATTERN = re.compile(
    r"advertisement|sponsored|anzeige|publicité|publicidad"
    r"|(?:we use|this (?:web)?site uses) cookies\b.{0,300}|(?:©|copyright(?: ©)?) ?\d{4}\b.{0,100}",
    re.IGNORECASE,
)


def _is_comment_heading(page: Outline, element: Element) -> bool:
    is_heading = element.tag in HEADING_TAGS and element.first < element.stop
    return is_heading and bool(
        _COMMENT_HEADING_PATTERN.fullmatch(page.blocks[element.first].text)
    )


def _find_comment_containers(page: Outline) -> Iterator[Element]:
    """Yield containers that start with a comment heading.

    A container followed by one with the same label and heading level is treated as an article section and skipped.
    """
    for element in page.elements[1:]:
        if (
            _is_comment_heading(page, element)
            and (container := get_container(element)).first == element.first
        ):
            next_element = (
                page.blocks[container.stop].owner
                if container.stop < len(page.blocks)
                else None
            )
            if not (
                next_element
                and next_element.tag == element.tag
                and get_container(next_element).label == container.label
            ):
                yield container


def _find_trailing_comments(page: Outline) -> Iterator[Element]:
    """Yield comment headings and their following siblings when they share a container with the article.

    They are treated as an article section about comments if another section follows, or if a one-word heading is
    followed by plain paragraphs.
    """
    threads_by_container: dict[Element, list[Element]] = {}
    for element in page.elements[1:]:
        container = get_container(element)
        if thread := threads_by_container.get(container):
            is_next_section = (
                element.tag in HEADING_TAGS and element.tag <= thread[0].tag
            )
            is_article_text = (
                len(thread) == 1
                and element.tag in ("p", "pre")
                and page.blocks[thread[0].first].text.isalpha()
            )
            thread.append(element)
            if (is_next_section or is_article_text) and not _is_comment_heading(
                page, element
            ):
                del threads_by_container[container]
        elif _is_comment_heading(page, element) and page.prose_between(
            container.first, element.first
        ):
            threads_by_container[container] = [element]
    return (element for thread in threads_by_container.values() for element in thread)


def _find_nested_replies(page: Outline, articles: list[Element]) -> Iterator[Element]:
    """Yield nested articles whose parent article has more than one prose block before its first nested article."""
    ancestors: list[Element] = []
    first_nested: dict[Element, int] = {}
    for article in articles:
        while ancestors and ancestors[-1].stop <= article.first:
            ancestors.pop()
        if (
            ancestors
            and page.prose_between(
                ancestors[-1].first,
                first_nested.setdefault(ancestors[-1], article.first),
            )
            > 1
        ):
            yield article
        ancestors.append(article)


def _find_teasers(page: Outline, articles: list[Element]) -> Iterator[Element]:
    """Yield articles outside the main article that start with a linked heading."""
    if main_article := next(filter(page.holds_article, articles), None):
        for article in articles:
            first_element = page.blocks[article.first].owner
            is_outside = not main_article.first <= article.first < main_article.stop
            if (
                is_outside
                and first_element.tag in HEADING_TAGS
                and page.link_density(first_element) > 0.9
            ):
                yield article


def _find_notices(page: Outline) -> Iterator[Element]:
    """Yield divs that contain only an ad caption, cookie notice or copyright line."""
    single_block_divs = (
        element
        for element in page.elements
        if element.tag == "div" and element.stop == element.first + 1
    )
    return (
        element
        for element in single_block_divs
        if _NOTICE_PATTERN.fullmatch(page.blocks[element.first].text)
    )


def compute_boilerplate_depths(page: Outline) -> dict[Element, int]:
    """Count the boilerplate elements (menus, ads, comment threads, etc.) among each element and its ancestors.

    A wrapper with a label like "sidebar-layout" is not treated as a sidebar if it contains the page's main element,
    or both the headline and a paragraph.
    """
    articles = [
        element
        for element in page.elements
        if element.tag == "article" and element.first < element.stop
    ]
    comment_elements = {
        *_find_comment_containers(page),
        *_find_trailing_comments(page),
        *_find_nested_replies(page, articles),
    }
    heuristic_matches = comment_elements.union(
        _find_teasers(page, articles), _find_notices(page)
    )
    main_and_ancestors = set(
        iter_self_and_ancestors(
            next((e for e in page.elements if e.tag == "main"), None)
        )
    )
    depths = {page.elements[0]: 0}
    for element in page.elements[1:]:
        is_always_boilerplate = (
            element.tag in BOILERPLATE_TAGS and element.tag != "form"
        )
        is_candidate = (
            element.tag == "form"
            or element in heuristic_matches
            or bool(page.words[element] & BOILERPLATE_WORDS)
        )
        is_boilerplate = is_always_boilerplate or (
            is_candidate
            and element not in main_and_ancestors
            and not page.holds_article(element)
        )
        depths[element] = depths[get_container(element)] + is_boilerplate
    return depths
