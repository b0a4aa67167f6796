"""Batch tokenizer operations run by each task: encode texts, count tokens for every prefix, and decode ids."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm import ragged
from starloom.llm.tokens.prefixes import PrefixSolver
from starloom.llm.tokens.words import ByteLevelPreTokenizer, SentencePiecePreTokenizer


class Codec:
    """A vocabulary compiled for the prefix solver. Its size (a few megabytes) depends only on the tokenizer file."""

    def __init__(
        self,
        texts: Sequence[bytes],
        solver: PrefixSolver,
        pre_tokenizer: ByteLevelPreTokenizer | SentencePiecePreTokenizer,
        special_tokens: Mapping[bytes, int],
    ) -> None:
        self._texts = pa.array([*texts, b""], pa.large_binary())
        self._solver = solver
        self._words = pre_tokenizer
        self._specials = dict(special_tokens)
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )

    def _find_specials(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset, end offset and id of every special token occurrence."""
        matches = [
            (*match.span(), self._specials[bytes(match[0])])
            for start, end in (
                zip(offsets[:-1].tolist(), offsets[1:].tolist())
                if self._specials
                else ()
            )
            for match in self._special_pattern.finditer(data.data, start, end)
        ]
        return np.array(matches, dtype=np.int64).reshape(-1, 3).T

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        data, offsets = ragged.to_flat_bytes(self._words.normalize(texts))
        starts, ends, special_ids = self._find_specials(data, offsets)
        is_boundary = self._words.split(
            data, np.concatenate([offsets, starts, ends])
        ).is_bound
        is_boundary[ragged.spans(starts + 1, ends - starts - 1)] = False
        boundaries = np.flatnonzero(is_boundary)

        table, word_indices = self._solver.solve(
            ragged.from_flat_bytes(data, boundaries)
        )
        word_tokens, word_offsets = self._solver.backtrack(table)
        counts = table.totals()[word_indices]
        special_indices = np.searchsorted(boundaries, starts)
        counts[special_indices] = 1
        ids = word_tokens[ragged.spans(word_offsets[word_indices], counts)]
        id_offsets = ragged.lengths_to_offsets(counts)
        ids[id_offsets[special_indices]] = special_ids
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def _running_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cumulative token count at each byte position, as if its text were truncated there."""
        is_boundary, stub_starts, stub_ends = self._words.split(data, offsets)
        boundaries = np.flatnonzero(is_boundary)
        table, word_indices = self._solver.solve(
            ragged.from_flat_bytes(data, boundaries)
        )
        lengths = np.diff(boundaries)
        token_offsets = ragged.lengths_to_offsets(table.totals()[word_indices])[
            :-1
        ].astype(np.int32)
        cum_counts = np.zeros(len(data) + 1, dtype=np.int32)
        cum_counts[1:] = (
            np.repeat(token_offsets, lengths)
            + table.count[ragged.spans(table.starts[word_indices], lengths)]
        )

        stub_lengths = stub_ends - stub_starts
        stubs = ragged.from_flat_bytes(
            data[ragged.spans(stub_starts, stub_lengths)],
            ragged.lengths_to_offsets(stub_lengths),
        )
        table, word_indices = self._solver.solve(stubs)
        cum_counts[stub_ends] = cum_counts[stub_starts] + table.totals()[word_indices]
        return cum_counts

    def prefix_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token counts for the first 1, 2, ... code points of each text, and per-text offsets."""
        data, offsets = ragged.to_flat_bytes(self._words.normalize(texts))
        starts, ends, _ = self._find_specials(data, offsets)
        cum_counts = self._running_counts(data, np.concatenate([offsets, ends]))
        if len(ends):
            # A special token counts as ordinary text until its last byte, where it collapses to a single token.
            corrections = np.zeros_like(cum_counts)
            corrections[ends] = cum_counts[ends] - cum_counts[starts] - 1
            cum_counts -= np.cumsum(corrections, dtype=np.int32)

        is_char_end = np.append(data >> 6 != 0b10, True)
        is_char_end[0] = False
        if self._words.lead:
            is_char_end[offsets[:-1][np.diff(offsets) > 0] + self._words.lead] = False
        n_chars = pc.utf8_length(texts).to_numpy()
        return cum_counts[is_char_end] - np.repeat(
            cum_counts[offsets[:-1]], n_chars
        ), ragged.lengths_to_offsets(n_chars)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each id list to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._texts) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = ragged.to_flat_bytes(
            self._texts.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        rows = ragged.from_flat_bytes(
            data,
            offsets[
                ragged.lengths_to_offsets(
                    id_lists.value_lengths().fill_null(0).to_numpy()
                )
            ],
        )
        return [
            row.decode(errors="replace").removeprefix(" " * self._words.lead)
            for row in rows.to_pylist()
        ]
