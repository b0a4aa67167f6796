"""Lexicon and regex labeling functions. Each emits one label or abstains; none is assumed accurate or independent."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.toxicity.terms import split_words

# Common abusive words, used to bootstrap the labeling functions before any document is labeled.
SEED_LEXICONS = {
    "insults": "abruti cretin cretins dimwit dumbass dummkopf estúpido idiot idiota idiote idiotic idiots imbecile "
    "imbécil imbécile jackass lowlife moron moronic morons scumbag stupid trottel".split(),
    "profanity": "arschloch asshole assholes bastard bitch bitches bullshit cabrón connard dickhead fuck* gilipollas "
    "merde mierda motherfucker putain salope scheiße shit shitty wanker wichser".split(),
    "dehumanising": "abschaum degenerates escoria racaille subhuman subhumans untermensch vermin vermine".split(),
}
# RE2 patterns that match personal attacks.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re)?(?: such)?(?: an?)? (?:\w+ )?(?:idiot|moron|loser|fool|failure|disgrace)\b",
    "threat": r"(?i)\b(?:i|we)(?: will|'ll| am going to| are going to) (?:kill|hurt|destroy|beat) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|nobody (?:likes|wants) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}[A-Z ]*!!",
}

TOXIC, CLEAN = 1, -1
# Matches are dense at one or more per this many words, and sparse at half that rate or less.
_DENSE_WORDS_PER_HIT = 200


class MatchCounts(NamedTuple):
    """Per-text word counts and match counts for each lexicon and pattern."""

    n_words: np.ndarray
    counts: dict[str, np.ndarray]


class LabelingFunctionSet:
    """Labeling functions built from lexicons and :data:`PATTERNS`. Lexicons named ``likely_...`` are low-confidence."""

    def __init__(self, lexicons: Mapping[str, Sequence[str]]) -> None:
        combined_lexicons = {
            "any_term": [term for terms in lexicons.values() for term in terms],
            "trusted_term": [
                term
                for name in lexicons
                if not name.startswith("likely_")
                for term in lexicons[name]
            ],
        }
        self._lexicons = [*lexicons, *combined_lexicons]
        term_masks = defaultdict(int)
        for bit, terms in enumerate([*lexicons.values(), *combined_lexicons.values()]):
            for term in terms:
                term_masks[term] |= 1 << bit
        self._terms = pa.array(list(term_masks), pa.string())
        self._membership = np.array([*term_masks.values(), 0])
        self.polarities = {
            **dict.fromkeys(
                [*lexicons, *PATTERNS, "dense_terms", "dense_trusted_terms"], TOXIC
            ),
            **dict.fromkeys(["no_trusted_term", "sparse_terms"], CLEAN),
        }

    def hits(self, texts: pa.Array) -> MatchCounts:
        """Count matches in each full text. A word that matches a lexicon in several forms counts once."""
        words = split_words(texts)
        term_indices = (
            pc.index_in(form, self._terms).fill_null(-1).to_numpy()
            for form in words.forms
        )
        masks = np.bitwise_or.reduce(
            [self._membership[indices] for indices in term_indices]
        )[words.word]
        rows, masks = words.row[masks != 0], masks[masks != 0]
        counts = {
            name: np.bincount(rows, masks >> bit & 1, len(texts))
            for bit, name in enumerate(self._lexicons)
        }
        counts |= {
            name: pc.count_substring_regex(texts, pattern).to_numpy()
            for name, pattern in PATTERNS.items()
        }
        return MatchCounts(np.bincount(words.row, minlength=len(texts)), counts)

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a per-text bitmask of the labeling functions that did not abstain, in ``polarities`` order."""
        n_words, counts = self.hits(texts)
        term_hits = counts["any_term"]
        trusted_hits = counts["trusted_term"]
        votes = {name: count > 0 for name, count in counts.items()} | {
            "dense_terms": (term_hits >= 2)
            & (term_hits * _DENSE_WORDS_PER_HIT >= n_words),
            "dense_trusted_terms": (trusted_hits >= 2)
            & (trusted_hits * _DENSE_WORDS_PER_HIT >= n_words),
            "no_trusted_term": trusted_hits + sum(counts[name] for name in PATTERNS)
            == 0,
            "sparse_terms": term_hits * 2 * _DENSE_WORDS_PER_HIT <= n_words,
        }
        return sum(
            votes[name].astype(np.int64) << bit
            for bit, name in enumerate(self.polarities)
        )

    def features(self, texts: pa.Array) -> np.ndarray:
        """Build classifier features for each text: its length, and the count and rate of each match type."""
        n_words, counts = self.hits(texts)
        hits = np.column_stack(list(counts.values()))
        hits_per_100_words = np.minimum(100 * hits / np.maximum(n_words, 1)[:, None], 2)
        return np.column_stack(
            [
                np.log1p(n_words),
                np.log1p(hits),
                np.log(np.maximum(hits, 1)),
                hits_per_100_words,
            ]
        )
