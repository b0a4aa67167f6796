"""Aho-Corasick automaton that finds the tokens ending at each byte of the input."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

NO_TOKEN = -1


class IntegerMap:
    """A static integer-to-integer map with vectorized lookups."""

    def __init__(self, entries: dict[int, int], default: int) -> None:
        self.entries = entries
        self._keys = pd.Index(np.fromiter(entries, dtype=np.int64, count=len(entries)))
        self._values = np.array([*entries.values(), default], dtype=np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


class SuffixAutomaton:
    """Aho-Corasick automaton over a token vocabulary. State 0 is the root (the empty prefix).

    To list a state's matches, start at ``longest[state]`` and follow the ``shorter[token]`` links.
    """

    def __init__(self, tokens: Mapping[bytes, int], n_tokens: int) -> None:
        prefixes = sorted(
            {token[:end] for token in tokens for end in range(len(token) + 1)},
            key=lambda p: (len(p), p),
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._moves = IntegerMap(
            {
                states[prefix[:-1]] << 8 | prefix[-1]: states[prefix]
                for prefix in prefixes[1:]
            },
            0,
        )
        self._fallback = np.zeros(len(prefixes), dtype=np.int64)
        self.longest = np.full(len(prefixes), NO_TOKEN)
        self.shorter = np.full(n_tokens, NO_TOKEN)
        for state, prefix in enumerate(prefixes[1:], 1):
            failure_link = next(
                states[prefix[start:]]
                for start in range(1, len(prefix) + 1)
                if prefix[start:] in states
            )
            self._fallback[state] = failure_link
            self.longest[state] = tokens.get(prefix, self.longest[failure_link])
            if prefix in tokens:
                self.shorter[tokens[prefix]] = self.longest[failure_link]

    def advance(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one input byte, following failure links as needed."""
        next_states = self._moves[states << 8 | input_bytes]
        unmatched = np.flatnonzero((next_states == 0) & (states != 0))
        if len(unmatched):
            next_states[unmatched] = self.advance(
                self._fallback[states[unmatched]], input_bytes[unmatched]
            )
        return next_states

    def advance_one(self, state: int, byte: int) -> int:
        """Advance a single state by one byte. Scalar version of :meth:`advance`."""
        while (
            not (next_state := self._moves.entries.get(state << 8 | byte, 0)) and state
        ):
            state = self._fallback.item(state)
        return next_state
