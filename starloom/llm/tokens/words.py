"""Pre-tokenization: split the bytes of a batch of texts into words, the spans that are encoded independently."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm import ragged

_SPACE, _APOSTROPHE = b" '"
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _DIGIT, _SYMBOL, _WHITE = range(4)


class WordBoundaries(NamedTuple):
    """Pre-tokenization result. ``is_bound`` is a mask of the byte positions where words start or end.

    A text truncated at ``stub_ends[i]`` splits differently from the full text: its last word starts at
    ``stub_starts[i]``.
    """

    is_bound: np.ndarray
    stub_starts: np.ndarray
    stub_ends: np.ndarray


def _positions_to_mask(size: int, positions: np.ndarray) -> np.ndarray:
    mask = np.zeros(size + 1, dtype=bool)
    mask[positions] = True
    return mask


class SentencePiecePreTokenizer:
    """SentencePiece pre-tokenizer: prepends a space, then splits wherever a space follows a non-space character."""

    lead = 1

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Replace the space marker (U+2581) with a space and prepend a space to each non-empty text."""
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, "▁", " "), 0, 0, " "
        )
        return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)

    def split(self, data: np.ndarray, offsets: np.ndarray) -> WordBoundaries:
        """Find the word boundaries in the texts delimited by ``offsets``."""
        is_boundary = _positions_to_mask(len(data), offsets)
        is_space = data == _SPACE
        is_boundary[1:-1] |= is_space[1:] & ~is_space[:-1]
        return WordBoundaries(is_boundary, offsets[:0], offsets[:0])


class ByteLevelPreTokenizer:
    """Byte-level pre-tokenizer: splits text into English contractions, runs of letters, digits or symbols with an
    optional leading space, and runs of whitespace excluding the last character before a word.
    """

    lead = 0

    def __init__(self) -> None:
        self._known: dict[str, int] = {}
        self._kind_of_byte = np.array(
            [self._kind(chr(byte)) for byte in range(128)] + [_SYMBOL] * 128, np.uint8
        )

    def _kind(self, char: str) -> int:
        """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
        if char not in self._known:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            samples = {_LETTER: "a", _DIGIT: "1", _SYMBOL: "!"}
            matches = (
                char_class
                for char_class, sample in samples.items()
                if len(pre_tokenize(sample + char)) == 1
            )
            self._known[char] = next(matches, _WHITE)
        return self._known[char]

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        byte_classes = self._kind_of_byte[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        char_offsets = np.append(
            np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii)
        )
        chars = ragged.from_flat_bytes(
            data[non_ascii], char_offsets
        ).dictionary_encode()
        char_classes = np.array(
            [self._kind(char.decode()) for char in chars.dictionary.to_pylist()],
            np.uint8,
        )
        byte_classes[non_ascii] = np.repeat(
            char_classes[chars.indices.to_numpy()], np.diff(char_offsets)
        )
        return byte_classes

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Return ``texts`` unchanged, since byte-level models apply no normalization."""
        return texts

    def split(self, data: np.ndarray, offsets: np.ndarray) -> WordBoundaries:
        """Find the word boundaries in the texts delimited by ``offsets``."""
        byte_classes = self._kinds(data)
        is_text_boundary = _positions_to_mask(len(data), offsets)
        is_whitespace = byte_classes == _WHITE
        is_boundary = is_text_boundary.copy()
        is_boundary[1:-1] |= (byte_classes[1:] != byte_classes[:-1]) & (
            data[:-1] != _SPACE
        )

        whitespace_starts = np.flatnonzero(is_whitespace & is_boundary[:-1])
        whitespace_ends = (
            np.flatnonzero(
                is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
            )
            + 1
        )
        last_whitespace = whitespace_ends - 1
        while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation_byte
        stub_ends = [whitespace_ends[~is_boundary[last_whitespace]]]
        stub_starts = [
            whitespace_starts[np.searchsorted(whitespace_starts, stub_ends[0]) - 1]
        ]
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == _APOSTROPHE) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, byte in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + i]]
                matches = matches[data[matches + i] == byte]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
            if len(suffix) == 2:
                stub_starts.append(matches + 1)
                stub_ends.append(matches + 2)
        return WordBoundaries(
            is_boundary, np.concatenate(stub_starts), np.concatenate(stub_ends)
        )
