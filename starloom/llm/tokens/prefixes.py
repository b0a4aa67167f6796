"""Dynamic programming solver for the last token and token count of every prefix in a batch of words.

Dropping the last token from a prefix's encoding gives the encoding of a shorter prefix. So among the tokens ending
at a position, exactly one is compatible with the last token of the prefix preceding it. That token is also the
back-pointer: subtracting its length gives the shorter prefix, whose token count is one lower.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm import ragged
from starloom.llm.tokens.automaton import SuffixAutomaton
from starloom.llm.tokens.merges import MergeRules

# Below this many remaining words, a scalar loop over bytes is faster than a vectorized step.
_SMALL_BATCH_WORDS = 48


class PrefixTable(NamedTuple):
    """The ``last`` token and token ``count`` of each word's first n bytes, indexed by ``starts[word] + n - 1``."""

    starts: np.ndarray
    lengths: np.ndarray
    last: np.ndarray
    count: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the token count of each full word."""
        return self.count[self.starts + self.lengths - 1]


class PrefixSolver:
    """Builds prefix tables from token bytes (``texts``) and unmerged ``token_symbols``; see :class:`MergeRules`."""

    def __init__(
        self,
        texts: Sequence[bytes],
        token_symbols: Sequence[Sequence[int]],
        merges: Mapping,
    ) -> None:
        self._rules = MergeRules(merges, token_symbols)
        self._automaton = SuffixAutomaton(
            {texts[token]: token for token in self._rules.producible}, len(texts)
        )
        self._length = np.array([len(text) for text in texts])

    def solve(self, words: pa.Array) -> tuple[PrefixTable, np.ndarray]:
        """Return the prefix table of the deduplicated ``words`` (each must be non-empty) and each word's index in it.

        All words advance together, one byte per step. They are sorted so that shared prefixes are computed once.
        """
        encoded = words.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        data, offsets = ragged.to_flat_bytes(encoded.dictionary.take(order))
        table = PrefixTable(
            offsets[:-1],
            np.diff(offsets),
            np.empty(len(data), np.int64),
            np.empty(len(data), np.int32),
        )

        positions = offsets[:-1]
        ends = offsets[1:]
        depth = 1
        states = prefix_ids = np.zeros(len(positions), dtype=np.int64)
        while len(positions) >= _SMALL_BATCH_WORDS:
            is_run_start = ragged.run_start_mask(prefix_ids << 8 | data[positions])
            run_starts = np.flatnonzero(is_run_start)
            prefix_ids = np.cumsum(is_run_start) - 1
            next_states = self._automaton.advance(
                states[run_starts], data[positions[run_starts]]
            )
            last_tokens, counts = self._extend(
                table, positions[run_starts], depth, next_states
            )
            table.last[positions], table.count[positions] = (
                last_tokens[prefix_ids],
                counts[prefix_ids],
            )
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            prefix_ids = prefix_ids[active]
            depth = depth + 1
            states = next_states[prefix_ids]
        for pos, end, state in zip(positions.tolist(), ends.tolist(), states.tolist()):
            self._finish_word(table, data, pos - depth + 1, range(pos, end), state)
        return table, np.argsort(order)[encoded.indices.to_numpy()]

    def _extend(
        self, table: PrefixTable, positions: np.ndarray, depth: int, states: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the last token and token count of each ``depth``-byte prefix ending at ``positions``."""
        last_tokens = self._automaton.longest[states]
        pending = np.flatnonzero(self._length[last_tokens] < depth)
        while len(pending):
            candidates = last_tokens[pending]
            pending = pending[
                ~self._rules.compatible(
                    table.last[positions[pending] - self._length[candidates]],
                    candidates,
                )
            ]
            last_tokens[pending] = self._automaton.shorter[last_tokens[pending]]
        lengths = self._length[last_tokens]
        return (
            last_tokens,
            np.where(lengths < depth, table.count[positions - lengths], 0) + 1,
        )

    def _finish_word(
        self,
        table: PrefixTable,
        data: np.ndarray,
        start: int,
        positions: range,
        state: int,
    ) -> None:
        """Fill the remaining ``positions`` of one long word using the scalar form of the recurrence."""
        is_compatible = lru_cache(1 << 16)(self._rules.compatible_one)
        arrays = (
            data,
            table.last,
            table.count,
            self._length,
            self._automaton.longest,
            self._automaton.shorter,
        )
        data_view, last_tokens, counts, lengths, longest, shorter = map(
            memoryview, arrays
        )
        for pos in positions:
            state = self._automaton.advance_one(state, data_view[pos])
            token = longest[state]
            while (prev_end := pos - lengths[token]) >= start and not is_compatible(
                last_tokens[prev_end], token
            ):
                token = shorter[token]
            last_tokens[pos], counts[pos] = token, (
                counts[prev_end] + 1 if prev_end >= start else 1
            )

    def backtrack(self, table: PrefixTable) -> tuple[np.ndarray, np.ndarray]:
        """Follow back-pointers from the end of each word and return the flattened token ids and per-word offsets."""
        offsets = ragged.lengths_to_offsets(table.totals())
        ids = np.empty(offsets[-1], dtype=np.int32)
        word_indices = np.arange(len(table.starts))
        positions = table.starts + table.lengths - 1
        while len(word_indices):
            tokens = table.last[positions]
            token_indices = table.count[positions] - 1
            ids[offsets[word_indices] + token_indices] = tokens
            word_indices = word_indices[token_indices > 0]
            positions = (positions - self._length[tokens])[token_indices > 0]
        return ids, offsets
