"""Text normalization expressions for matching inconsistently formatted strings."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

UNKNOWN = "Unknown"

# Maps accented letters in the Latin-1 and Latin Extended-A blocks to their base letters.
_BASE_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, range(0xC0, 0x180))
    if len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null text with ``Unknown``."""
    return coalesce(text, lit(UNKNOWN))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse repeated spaces and trim surrounding spaces. Other whitespace is preserved."""
    single_spaced = when(contains(text, lit("  ")), regexp_replace(text, " +", " "))
    return trim(lower(coalesce(single_spaced, text)))


def strip_accents(text: Column | str) -> Column:
    """Remove both precomposed and combining accents from Latin letters."""
    without_combining_marks = regexp_replace(text, r"[\u0300-\u036f]", "")
    return translate(
        without_combining_marks, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )


def words(text: Column | str) -> Column:
    """Tokenize text in any script into words, in order. Skip standalone numbers, but keep "3D", "C#" and "C++"."""
    return regexp_extract_all(
        text, lit(r"(?<!\p{N})\p{N}*+[\p{L}\p{M}][\p{L}\p{M}\p{N}]*+[+#]*+"), 0
    )
