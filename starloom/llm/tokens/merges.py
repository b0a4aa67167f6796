"""Token pair compatibility: check whether byte-pair encoding (BPE) can produce two given tokens in sequence.

A token sequence is the encoding of its text if and only if all adjacent pairs are compatible. To check a pair, undo
the merges that built the two tokens in reverse order, tracking the symbol on each side of the token boundary. The
pair is incompatible if those symbols could have merged before either was consumed by a merge within its own token.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from starloom.llm.tokens.automaton import IntegerMap

NO_MERGE_RANK = 1 << 40


class MergeRules:
    """BPE merge rules. ``merges`` maps a token pair to ``(rank, merged token)``.

    Lower ranks merge first, and ties merge left to right. As in SentencePiece models, ranks may tie and a token may
    have a lower rank than its own parts, so merge order is tracked by the highest rank applied so far.
    """

    def __init__(
        self,
        merges: Mapping[tuple[int, int], tuple[int, int]],
        token_symbols: Sequence[Sequence[int]],
    ) -> None:
        self._rank = IntegerMap(
            {a << 32 | b: rank for (a, b), (rank, _) in merges.items()}, NO_MERGE_RANK
        )
        # Per token: completion rank (-1 for a single symbol), left and right child, and the rank each is consumed at.
        self._finished, self._left, self._right, self._left_free, self._right_free = (
            np.full((5, len(token_symbols)), -1)
        )
        self.producible = [
            token
            for token, symbols in enumerate(token_symbols)
            if self._replay(token, symbols, merges)
        ]

    def _replay(self, token: int, base_symbols: Sequence[int], merges: Mapping) -> bool:
        """Run BPE on a token's base symbols, record its merge history, and return whether the result is ``token``."""
        symbols = list(base_symbols)
        created_at_step = [0] * len(base_symbols)
        ranks = []
        while candidates := [
            (merges[pair][0], pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in merges
        ]:
            rank, pos = min(candidates)
            ranks.append(rank)
            if len(symbols) == 2:
                self._finished[token] = max(ranks)
                self._left[token], self._right[token] = symbols
                self._left_free[token], self._right_free[token] = (
                    max(ranks[step:]) for step in created_at_step
                )
            symbols[pos : pos + 2] = [merges[symbols[pos], symbols[pos + 1]][1]]
            created_at_step[pos : pos + 2] = [len(ranks)]
        return symbols == [token]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the pairs in which token ``b`` can follow token ``a``."""
        is_compatible = np.ones(len(a), dtype=bool)
        pair_indices = np.arange(len(a))
        a_rank_limit = b_rank_limit = np.full(len(a), NO_MERGE_RANK)
        while len(pair_indices):
            rank = self._rank[a << 32 | b]
            would_merge = (rank < a_rank_limit) & (rank <= b_rank_limit)
            is_compatible[pair_indices[would_merge]] = False
            a_completed_at = self._finished[a]
            b_completed_at = self._finished[b]
            pending = np.flatnonzero(
                ~would_merge & (np.maximum(a_completed_at, b_completed_at) >= 0)
            )
            undo_a = (a_completed_at > b_completed_at)[pending]
            pair_indices = pair_indices[pending]
            a = a[pending]
            b = b[pending]
            a_rank_limit = np.where(undo_a, self._right_free[a], a_rank_limit[pending])
            b_rank_limit = np.where(undo_a, b_rank_limit[pending], self._left_free[b])
            a = np.where(undo_a, self._right[a], a)
            b = np.where(undo_a, b, self._left[b])
        return is_compatible

    def compatible_one(self, a: int, b: int) -> bool:
        """Return whether token ``b`` can follow token ``a``. Scalar version of :meth:`compatible`."""
        a_rank_limit = b_rank_limit = NO_MERGE_RANK
        while (
            rank := self._rank.entries.get(a << 32 | b, NO_MERGE_RANK)
        ) >= a_rank_limit or rank > b_rank_limit:
            if self._finished.item(a) > self._finished.item(b):
                a, a_rank_limit = self._right.item(a), self._right_free.item(a)
            elif self._finished.item(b) >= 0:
                b, b_rank_limit = self._left.item(b), self._left_free.item(b)
            else:
                return True
        return False
