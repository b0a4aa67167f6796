"""Extract terms from texts and mine lexicons of the terms associated with toxicity.

A term is a lowercase word, or a stem such as ``idio*`` that matches every word with that prefix. Stems pool the
inflections of a word, which helps when there are few examples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, ln, when

from starloom.llm import ragged
from starloom.llm.columns import slices_by_size

# Splitting texts into words uses about 20x their size in memory, and larger slices are no faster.
SLICE_BYTES = 1 << 20
STEM_LENGTHS = (4, 5, 7)
# Per-term minimums: log-likelihood gain over the base rate (evidence) and log odds ratio against it (lift).
LIKELY_TERM_THRESHOLDS = {"evidence": 8.0, "lift": 2.0}
SURE_TERM_THRESHOLDS = {"evidence": 12.0, "lift": 3.5}

_ASCII_SEPARATORS_AS_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)], np.uint8
)
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—·•。、，！？"


class WordOccurrences(NamedTuple):
    """``forms`` holds the distinct words, then their stems by length. Occurrence i is ``word[i]`` in ``row[i]``."""

    forms: list[pa.Array]
    word: np.ndarray
    row: np.ndarray


def split_words(texts: pa.Array) -> WordOccurrences:
    """Split each full text into lowercase words and compute their stems."""
    data, offsets = ragged.to_flat_bytes(texts)
    word_lists = pc.utf8_split_whitespace(
        ragged.from_flat_bytes(_ASCII_SEPARATORS_AS_SPACE[data], offsets).cast(
            pa.large_string()
        )
    )
    encoded = word_lists.flatten().dictionary_encode()
    words = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION)).cast(
        pa.string()
    )
    lengths = pc.utf8_length(words).to_numpy()
    stems = [
        pc.if_else(lengths >= n, pc.utf8_replace_slice(words, n, 1 << 30, "*"), None)
        for n in STEM_LENGTHS
    ]
    word_indices = encoded.indices.to_numpy()
    is_word = (lengths > 0)[word_indices]
    return WordOccurrences(
        [words, *stems],
        word_indices[is_word],
        word_lists.value_parent_indices().to_numpy()[is_word],
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency and label sum for every slice of the ``text, label`` batches."""
    for batch_slice in (
        batch[rows]
        for batch in batches
        for rows in slices_by_size(batch["text"], SLICE_BYTES)
    ):
        words, labels = (
            split_words(batch_slice["text"]),
            batch_slice["label"].to_numpy(),
        )
        for form in words.forms:
            encoded = form.dictionary_encode(null_encoding="encode")
            term_row_keys = np.sort(
                encoded.indices.to_numpy().astype(np.int64)[words.word] * len(labels)
                + words.row
            )
            term_ids, row_ids = np.divmod(
                term_row_keys[ragged.run_start_mask(term_row_keys)], len(labels)
            )
            doc_freqs, label_sums = (
                np.bincount(term_ids, weights, len(encoded.dictionary))
                for weights in (None, labels[row_ids])
            )
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "texts": doc_freqs,
                    "toxic": label_sums.astype(float),
                }
            )


def mine_lexicons(examples: DataFrame) -> dict[str, list[str]]:
    """Mine toxic words and stems from ``text, label`` rows, grouped into ``sure`` and ``likely`` confidence tiers.

    Labels may be probabilities. Every term that meets the thresholds is returned, so the result size is bounded
    only by the examples' vocabulary.
    """
    lexicons = {
        f"{tier}_{term_type}": []
        for tier in ("sure", "likely")
        for term_type in ("words", "stems")
    }
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    if not 0 < base_rate < 1:
        return lexicons

    def log_likelihood_gain(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * ln(observed / col("texts") / rate)
        ).otherwise(0.0)

    def meets_thresholds(thresholds: dict[str, float]) -> Column:
        return (evidence >= thresholds["evidence"]) & (lift >= thresholds["lift"])

    n_toxic = col("toxic")
    n_clean = col("texts") - col("toxic")
    evidence = log_likelihood_gain(n_toxic, base_rate) + log_likelihood_gain(
        n_clean, 1 - base_rate
    )
    lift = ln((n_toxic / base_rate + 1) / (n_clean / (1 - base_rate) + 1))
    partial_counts = examples.select("text", "label").mapInArrow(
        _count_terms, "term string, texts long, toxic double"
    )
    totals = (
        partial_counts.filter("term != ''")
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in ("texts", "toxic")])
    )
    for term, is_sure in sorted(
        totals.filter(meets_thresholds(LIKELY_TERM_THRESHOLDS))
        .select("term", meets_thresholds(SURE_TERM_THRESHOLDS))
        .collect()
    ):
        lexicons[
            f"{'sure' if is_sure else 'likely'}_{'stems' if term.endswith('*') else 'words'}"
        ].append(term)
    return lexicons
