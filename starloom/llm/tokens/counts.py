"""Exact token counts for texts and all their prefixes, for truncating to a token budget without re-encoding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from starloom.llm import ragged
from starloom.llm.columns import sanitize_text, with_computed
from starloom.llm.tokens.vocabulary import load_codec


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    budgets: Sequence[int] = (),
    store_prefixes: bool = False,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Count tokens exactly as the tokenizer's own library does, excluding BOS and EOS tokens. Adds:

    * ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text;
    * ``chars_within``: for each of ``budgets``, the length in code points of the longest prefix that fits;
    * ``prefix_tokens``, if ``store_prefixes`` is set: token counts for the first 1, 2, ... code points, which the
      other functions in this module query with SQL expressions.

    All columns are computed in one pass of the prefix solver, without materializing token ids. Each prefix is
    counted as if it were encoded on its own, so the count can decrease when a word is completed.

    Requires no shuffle. Returns one row per input row, including duplicates, with the ``keep`` columns (all by
    default). Null and empty texts have zero tokens, long texts are never truncated, and an empty input produces an
    empty output.
    """
    codec = load_codec(tokenizer_path)

    def count_batch(texts: pa.Array) -> list:
        counts, offsets = codec.prefix_counts(texts)
        n_chars = np.diff(offsets)
        totals = np.zeros(len(texts), dtype=np.int64)
        totals[n_chars > 0] = counts[offsets[1:][n_chars > 0] - 1]
        max_chars = np.repeat(n_chars[:, None], len(budgets), axis=1)
        for row, budget_idx in np.argwhere(totals[:, None] > np.array(budgets)):
            within_budget = np.flatnonzero(
                counts[offsets[row] : offsets[row + 1]] <= budgets[budget_idx]
            )
            max_chars[row, budget_idx] = within_budget.max(initial=-1) + 1
        prefix_columns = (
            [ragged.build_list_array(counts, offsets)] if store_prefixes else []
        )
        return [
            pc.binary_length(texts),
            totals,
            ragged.matrix_to_list_array(max_chars),
            *prefix_columns,
        ]

    added_schema = "n_bytes long, n_tokens long, chars_within array<long>"
    added_schema += ", prefix_tokens array<int>" if store_prefixes else ""
    return with_computed(
        docs, sanitize_text(text_column), count_batch, added_schema, keep
    )


def tokens_of_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the full text if it is shorter."""
    return coalesce(
        get(prefix_tokens, least(lit(n_chars), size(prefix_tokens)).cast("int") - 1),
        lit(0),
    )


def chars_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = transform(
        prefix_tokens, lambda count, i: when(count <= budget, i + 1)
    )
    return coalesce(array_max(valid_lengths), lit(0))


def truncated(text: Column, prefix_tokens: Column, budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens."""
    return left(text, chars_within(prefix_tokens, budget))
