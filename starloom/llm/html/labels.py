"""Infer an element's purpose from its class, id, role and similar attributes."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping
from functools import lru_cache

# Keywords in a class, id or role that indicate an element's purpose.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert adverts advertisement advertising sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice overlay pager pagination popup promo promotion recommended related replies reply "
    "respond responses share sharing sidebar signup social sponsor subscribe teaser toolbar topbar trending "
    "widget".split()
)

# Names such as "has-comments" or "tag-social" describe an element's context or topic, so they are not captured.
_WORD_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without|tag|category)[-_]|content-sidebar-wrap)\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
# Keywords that also match inside compound names, such as "commentlist" or "mainmenu".
_BOILERPLATE_SUBSTRING_PATTERN = re.compile(
    r"comment(?!a[rt][iyo]|ed|able)|sidebar|footer|cookie|advert|newsletter|menu$"
)
# Title prefixes in slugs and headings, as in "sec-results", "IV. Results" or "Chapter 4: Results".
_TITLE_PREFIX_PATTERN = re.compile(
    r"^(?:user-content|section|sec|chapter|[a-z]|[ivx]+)[\W_]+", re.IGNORECASE
)


def get_element_label(tag: str, attributes: Mapping[str, str | None]) -> str:
    """Join an element's class, id, role, itemprop, ARIA label and custom tag name into one label.

    The ARIA label is included only if it is a single word, since longer ones describe a topic.
    """
    aria_label = attributes.get("aria-label") or ""
    names = [
        *map(attributes.get, ("class", "id", "role", "itemprop")),
        aria_label.isalpha() and aria_label,
        "-" in tag and tag,
    ]
    return " ".join(filter(None, names))


def _get_title_variants(title: str) -> set[str]:
    """Normalise a title to unaccented lowercase letters, both with and without its prefix."""
    normalized = unicodedata.normalize("NFKD", title).casefold()
    return {
        "".join(filter(str.isalpha, variant))
        for variant in (normalized, _TITLE_PREFIX_PATTERN.sub("", normalized))
    } - {""}


def is_heading_slug(name: str, heading: str) -> bool:
    """Whether a name was made from a heading, as "related-work" is from "2. Related Work"."""
    return bool(_get_title_variants(name) & _get_title_variants(heading))


@lru_cache(4096)
def label_words(label: str) -> frozenset[str]:
    """Split a label into lowercase words, including boilerplate keywords found inside compound names."""
    words = [word.lower() for word in _WORD_PATTERN.findall(label)]
    return frozenset(words).union(*map(_BOILERPLATE_SUBSTRING_PATTERN.findall, words))
