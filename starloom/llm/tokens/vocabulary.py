"""Compile a tokenizer file into a :class:`Codec`. The file is only needed on the driver."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from starloom.llm.tokens.codec import Codec
from starloom.llm.tokens.prefixes import PrefixSolver
from starloom.llm.tokens.words import ByteLevelPreTokenizer, SentencePiecePreTokenizer

# Detects normalizing or unigram SentencePiece models, which encode this text differently from plain BPE.
_VALIDATION_TEXT = "  The ﬁrst Ａ\tunquestionably   reorganised 12345 strawberries,\nnaïvely: 日本語 \U0001f9ea zxqvjk "


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@lru_cache(maxsize=4)
def load_codec(path: str) -> Codec:
    """Load a byte-level BPE (``.json``, tokenizers) or a BPE with byte fallback (``.model``, SentencePiece).

    Unsupported tokenizers raise :class:`ValueError` to avoid producing ids that differ from their own library's.
    """
    return (
        _load_sentencepiece_codec(path)
        if path.endswith(".model")
        else _load_byte_level_codec(path)
    )


def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes represent themselves; others start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _load_byte_level_codec(path: str) -> Codec:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    alphabet = _build_byte_alphabet()
    vocabulary = model["vocab"]
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        ),
        *(
            token.get(name)
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = (
        model.get("type") == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
    )
    if (
        not is_byte_level
        or any(unsupported_options)
        or not alphabet.keys() <= vocabulary.keys()
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    special_tokens = {token["content"].encode(): token["id"] for token in added_tokens}
    vocab_size = max([*vocabulary.values(), *special_tokens.values()]) + 1
    texts = [b""] * vocab_size
    token_symbols = [()] * vocab_size
    for piece, token in vocabulary.items():
        if piece.encode() not in special_tokens:
            texts[token], token_symbols[token] = bytes(map(alphabet.get, piece)), [
                vocabulary[char] for char in piece
            ]
    for text, token in special_tokens.items():
        texts[token] = text
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = {
        (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
        for rank, (a, b) in enumerate(pairs)
    }
    return Codec(
        texts,
        PrefixSolver(texts, token_symbols, merges),
        ByteLevelPreTokenizer(),
        special_tokens,
    )


def _load_sentencepiece_codec(path: str) -> Codec:
    model = SentencePieceProcessor(model_file=path)
    tokens = range(model.get_piece_size())
    reserved_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = {
        model.id_to_piece(t).replace("▁", " "): t
        for t in tokens
        if not any(check(t) for check in reserved_checks)
    }
    byte_fallback = {
        bytes([int(model.id_to_piece(t)[1:-1], 16)]): t
        for t in tokens
        if model.is_byte(t)
    }
    unsupported_error = ValueError(
        f"{path} is not a SentencePiece BPE model with byte fallback and without normalisation"
    )
    if len(byte_fallback) < 256 or any(
        " " in piece.lstrip(" ") or not set(piece) <= pieces.keys() for piece in pieces
    ):
        raise unsupported_error

    texts = [b""] * len(tokens)
    token_symbols = [()] * len(tokens)
    for piece, token in pieces.items():
        texts[token], token_symbols[token] = piece.encode(), [
            pieces[char] for char in piece
        ]
    # A fallback byte never merges and is the shortest match, so it is only chosen when no piece fits.
    piece_texts = set(texts)
    for byte, token in byte_fallback.items():
        texts[token], token_symbols[token] = byte, (
            () if byte in piece_texts else [token]
        )
    ranks = {
        score: rank
        for rank, score in enumerate(
            sorted(set(map(model.get_score, tokens)), reverse=True)
        )
    }
    merges = {
        (pieces[piece[:split_pos]], pieces[piece[split_pos:]]): (
            ranks[model.get_score(token)],
            token,
        )
        for piece, token in pieces.items()
        for split_pos in range(1, len(piece))
        if piece[:split_pos] in pieces and piece[split_pos:] in pieces
    }
    codec = Codec(
        texts,
        PrefixSolver(texts, token_symbols, merges),
        SentencePiecePreTokenizer(),
        {},
    )
    if codec.encode(pa.array([_VALIDATION_TEXT]))[0].tolist() != model.encode(
        _VALIDATION_TEXT
    ):
        raise unsupported_error
    return codec
