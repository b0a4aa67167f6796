"""Byte-pair encoding and decoding of DataFrame columns. Neither shuffles, so hot keys and duplicates cause no skew."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm import ragged
from starloom.llm.columns import named, sanitize_text, with_computed
from starloom.llm.tokens.vocabulary import load_codec


def encode_texts(
    docs: DataFrame,
    tokenizer: str,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, matching the output of the ``tokenizer`` file's library.

    Each task finds the unique last token of every prefix (:mod:`starloom.llm.tokens.prefixes`) and follows the
    back-pointers. No BOS or EOS token is added, and there is no truncation or padding. Special tokens in the text
    follow that library's default handling.

    Returns one row per input row, including duplicates, with the ``keep`` columns (all by default). Null or empty
    texts have no ids, texts of any length are encoded in full, and empty input produces empty output.
    """
    codec = load_codec(tokenizer)
    return with_computed(
        docs,
        sanitize_text(text_column),
        lambda texts: [ragged.build_list_array(*codec.encode(texts))],
        "ids array<int>",
        keep,
    )


def decode_ids(
    df: DataFrame,
    tokenizer: str,
    ids_column: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column, including the special tokens of byte-level tokenizers.

    Returns one row per input row, with the ``keep`` columns (all by default). A null or empty list decodes to an
    empty string. Null and unknown ids are skipped, and incomplete UTF-8 sequences decode to U+FFFD.
    """
    codec = load_codec(tokenizer)
    return with_computed(
        df,
        named(ids_column),
        lambda ids: [codec.decode(ids)],
        "decoded string",
        keep,
        1 << 20,
    )


def encode_and_decode(
    docs: DataFrame,
    tokenizer: str,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids`, using one Python process per task instead of two."""
    codec = load_codec(tokenizer)

    def round_trip(texts: pa.Array) -> list:
        ids = ragged.build_list_array(*codec.encode(texts))
        return [ids, codec.decode(ids)]

    return with_computed(
        docs,
        sanitize_text(text_column),
        round_trip,
        "ids array<int>, decoded string",
        keep,
    )
