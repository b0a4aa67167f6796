"""Extract main content by propagating paragraph scores up the DOM and selecting the best container and its siblings."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame

from starloom.llm.columns import sanitize_text, with_computed
from starloom.llm.html.furniture import compute_boilerplate_depths
from starloom.llm.html.labels import BOILERPLATE_WORDS
from starloom.llm.html.outline import (
    MAX_LINK_DENSITY,
    PROSE_CHARS,
    Outline,
    iter_self_and_ancestors,
    get_container,
)
from starloom.llm.html.tree import HEADING_TAGS, PARAGRAPH_TAGS, Element

_NON_ARTICLE_ROOT_TAGS = frozenset(
    "blockquote dl li ol table tbody tfoot thead tr ul".split()
)
_CELLS_AND_PARAGRAPHS = PARAGRAPH_TAGS | {"td", "th", "tr"}

# Fraction of a paragraph's score propagated to each ancestor container, nearest first.
_ANCESTOR_SCORE_WEIGHTS = (1.0, 0.5, 1 / 6, 1 / 9)
_BOILERPLATE_WEIGHT = 0.05
# Sibling score thresholds: a fraction of the best score, and an absolute minimum relaxed when the best score is low.
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 5


class _ScoredPage(Outline):
    def __init__(self, html: str) -> None:
        super().__init__(html)
        self._score()
        if sections := self._named_chapters():
            for section in sections:
                self.ignore_id(section)
            self._score()

    def _score(self) -> None:
        self._layers = compute_boilerplate_depths(self)
        self._wrapper = self._wrappers()
        self.scores = self._scores()

    def _wrappers(self) -> dict[Element, Element]:
        """Map each element to its outermost wrapper with the same text. Nested wrappers count as one tree level."""
        wrappers = {self.elements[0]: self.elements[0]}
        for element in self.elements[1:]:
            container = get_container(element)
            is_wrapper = (container.first, container.stop, self._layers[container]) == (
                element.first,
                element.stop,
                self._layers[element],
            )
            wrappers[element] = wrappers[container] if is_wrapper else element
        return wrappers

    def _scores(self) -> dict[Element, float]:
        """Score containers: up to 1 per paragraph, 1 per comma and 1 per 100 characters, discounted by link density."""
        raw_scores = Counter()
        for block in self.blocks:
            char_count = len(block.text)
            comma_count = sum(map(block.text.count, ",，、،"))
            boilerplate_depth = self._layers[block.owner]
            block_score = (min(char_count / 25, 1) + comma_count + char_count / 100) * (
                1 - block.link_chars / char_count
            )
            container = (
                get_container(block.owner)
                if block.owner.tag in PARAGRAPH_TAGS
                else block.owner
            )
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                if not container or self._layers[container] != boilerplate_depth:
                    break
                raw_scores[self._wrapper[container]] += (
                    weight * block_score * _BOILERPLATE_WEIGHT**boilerplate_depth
                )
                container = get_container(self._wrapper[container])
        return {
            element: raw_scores[wrapper]
            * (1 - self.link_density(element))
            * (1 + self.is_content(element))
            for element, wrapper in reversed(self._wrapper.items())
            if wrapper in raw_scores
            and (element is wrapper or element.tag not in PARAGRAPH_TAGS)
        }

    def _top(self, containers: Sequence[Element]) -> Element | None:
        """Return the top-scoring container. Ties go to the earliest, then the innermost (first in ``scores``)."""
        return max(
            containers,
            key=lambda element: (self.scores[element], -element.first),
            default=None,
        )

    def _best_container(self) -> Element | None:
        """Return the top-scoring container, expanded to its enclosing article. Boilerplate is only a fallback."""
        candidates = [
            e for e, score in self.scores.items() if score > 0 and not self._layers[e]
        ]
        fallback_candidates = [
            e
            for e in self.scores
            if self.is_content(e) and not self.words[e] & BOILERPLATE_WORDS
        ]
        has_strong_candidate = any(
            self.is_content(e) or self.scores[e] >= 2 for e in candidates
        )
        best = self._top(
            candidates if has_strong_candidate else candidates + fallback_candidates
        )
        if best is None:
            return None
        if not best.parent:
            # The root accumulates its children's scores, so select it only if it directly contains much of the text.
            children = [
                e for e in candidates if get_container(self._wrapper[e]) is best
            ]
            best = (
                self._top(
                    [e for e in children if self.scores[e] >= self.scores[best] / 2]
                )
                or best
            )
        ancestors = [
            e
            for e in iter_self_and_ancestors(best)
            if self._layers[e] == self._layers[best]
        ]
        articles = (e for e in ancestors if e.tag == "article")
        return next(articles, None) or next(
            (e for e in ancestors if e.tag not in _NON_ARTICLE_ROOT_TAGS), best
        )

    def _belongs(self, sibling: Element, best: Element) -> bool:
        """Check whether a sibling is part of the article: a similar container, a lead paragraph or the headline."""
        if (
            self._layers[sibling] > self._layers[best]
            or self.link_density(sibling) > 0.25
        ):
            return False
        if sibling.tag in HEADING_TAGS:
            return sibling.tag == "h1" and sibling.stop == best.first
        sibling_score = self.scores.get(sibling, 0)
        best_score = self.scores.get(best, math.inf)
        if best.tag in ("article", "main"):
            return (
                sibling.tag == best.tag and sibling_score >= _SIBLING_SHARE * best_score
            )
        is_direct_sibling = get_container(sibling) is get_container(best)
        if sibling.tag == "p":
            return is_direct_sibling and self.chars(sibling) >= PROSE_CHARS
        has_same_markup = (sibling.tag, sibling.label) == (best.tag, best.label) and (
            best.label or best.tag == "section"
        )
        if has_same_markup and (is_direct_sibling or self.is_content(best)):
            return True
        return sibling_score >= max(
            min(_SIBLING_POINTS, 0.8 * best_score), _SIBLING_SHARE * best_score
        )

    def _parts(self, best: Element) -> list[Element]:
        """Return the outermost wrappers of the siblings that make up the article, in document order."""
        parent = get_container(self._wrapper[best])
        siblings = (
            e
            for e, wrapper in self._wrapper.items()
            if get_container(wrapper) is parent
        )
        return [
            self._wrapper[e] for e in siblings if e is best or self._belongs(e, best)
        ]

    def _named_chapters(self) -> list[Element]:
        """Find article sections whose id repeats their heading, and so describes a topic rather than a page role.

        The initial selection considers all ids, so a container outside the article remains boilerplate regardless of
        its heading. That selection may cover just one section, or miss an ``<article>`` made entirely of such sections.
        """
        candidates = list(filter(self.is_named_after_heading, self.elements))
        if not candidates:
            return []

        def get_signature(section: Element) -> tuple:
            return (
                get_container(section),
                section.tag,
                section.label_without_id,
                self.blocks[section.first].owner.tag,
            )

        best = self._best_container()
        non_boilerplate = (e for e in self.elements if not self._layers[e])
        article_elements = {
            e
            for e in non_boilerplate
            if (e.tag == "article" if best else self.is_content(e))
        }
        if best:
            article_parts = self._parts(best)
            ancestors = takewhile(
                lambda e: e.tag not in ("article", "main"),
                iter_self_and_ancestors(best),
            )
            signatures = {
                get_signature(e)
                for e in ancestors
                if (e.tag == "section" and not e.id) or self.is_named_after_heading(e)
            }
            article_elements.update(
                e
                for e in candidates
                if get_signature(e) in signatures
                or article_parts[0].first <= e.first < article_parts[-1].stop
            )
        for element in self.elements[1:]:
            if get_container(element) in article_elements:
                article_elements.add(element)
        return [e for e in candidates if e in article_elements]

    def _headline_in_header(self, best: Element) -> Element | None:
        """Find the headline in the article's header, so it is kept when the header is dropped as boilerplate."""
        headline = next(
            (
                b.owner
                for b in self.blocks[best.first : best.stop]
                if b.owner.tag == "h1"
            ),
            None,
        )
        if (
            best.tag != "article"
            or not headline
            or self._layers[headline] != self._layers[best] + 1
        ):
            return None
        ancestors = takewhile(
            lambda e: e is not best, iter_self_and_ancestors(headline)
        )
        return (
            headline
            if any(e.tag == "header" or "header" in self.words[e] for e in ancestors)
            else None
        )

    def main_text(self) -> str:
        """Join the text blocks from the first to the last selected sibling, excluding boilerplate and link lists."""
        best = self._best_container()
        if best is None:
            return ""
        article_parts = self._parts(best)
        content_elements = {best, self._headline_in_header(best)}
        parent = get_container(article_parts[0])
        for element in self.elements[1:]:
            container = get_container(element)
            is_in_article = container in content_elements or (
                container is parent
                and article_parts[0].first <= element.first < article_parts[-1].stop
            )
            if is_in_article and self._layers[element] <= self._layers[best]:
                if (
                    element.tag in _CELLS_AND_PARAGRAPHS
                    or self.link_density(element) <= MAX_LINK_DENSITY
                ):
                    content_elements.add(element)
        return " ".join(
            block.text for block in self.blocks if block.owner in content_elements
        )


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page; see :func:`extract_main_text`."""
    return _ScoredPage(html).main_text()


def extract_main_text(
    pages_df: DataFrame, html_column: str = "html", keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``text`` column with each page's article, including headings, stripped of markup and boilerplate.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements, link lists and
    reader comments. Character references are decoded, whitespace within each block is collapsed, and blocks are joined
    with a single space in document order. There is no minimum block length.

    No shuffle is required. Each input row, including duplicates, yields one row with the ``keep`` columns (default:
    all). Null or empty pages and pages without an article yield an empty string. There is no limit on page length or
    nesting depth, malformed HTML is repaired, ties go to the earlier container, and empty input yields empty output.
    """
    return with_computed(
        pages_df,
        sanitize_text(html_column),
        lambda html: [list(map(main_text, html.to_pylist()))],
        "text string",
        keep,
    )
