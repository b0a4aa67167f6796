"""Tests that sequence packing places each token once, respects capacity limits and wastes little space."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from starloom.llm.queries import BYTE_TOKENIZER, packed_sequences
from starloom.llm.tokens.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    read_parquet_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import nulls_last, collect_sorted_rows


def validate_packed_sequences(placements) -> list[list[int]]:
    """Assert that ``sequence_id, offset, length`` rows are contiguous and return the chunk lengths per sequence."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    return list(lengths_by_sequence.values())


def test_generated_and_edge_case_documents_are_chunked_correctly_and_packed_efficiently(
    spark, data_dir, tmp_path
):
    rows = [
        *read_parquet_rows(data_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCUMENTS,
        (-1, " a" * 1023),
        (-2, " a" * 2047),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            dtype="<u4",
        )
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *sorted(range(len(token_ids), 0, -1024))])
        ):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    packed = collect_sorted_rows(
        packed_sequences(spark, write_corpus(tmp_path, documents=rows))
    )
    assert [row[:5] for row in packed] == sorted(expected, key=nulls_last)
    sizes = list(
        map(sum, validate_packed_sequences((*row[5:], row[3]) for row in packed))
    )
    assert max(sizes) == 1024 and len(sizes) <= 1.02 * math.ceil(sum(sizes) / 1024)


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_packing_approaches_but_never_exceeds_each_capacity(rule):
    config = PackingConfig(
        tokens=100, documents=5, attention=4000, weights=(1, 1, 1), rule=rule
    )
    lengths = np.sort(
        np.random.default_rng(1).geometric(0.05, 800).clip(max=config.longest_piece)
    )[::-1]
    sequences = validate_packed_sequences(zip(*pack_best_fit(lengths, config), lengths))
    loads = np.array(
        [
            (sum(sequence), len(sequence), sum(length**2 for length in sequence))
            for sequence in sequences
        ]
    )
    assert (loads.max(axis=0) <= config.capacities).all() and (
        loads.max(axis=0) >= 0.99 * config.capacities
    ).all()


def test_weights_determine_best_fit_sequence():
    lengths = np.array([8, 3, 3, 1])
    by_tokens, by_documents = (
        PackingConfig(10, 3, weights=weights) for weights in [(1, 0, 0), (0, 1, 0)]
    )
    assert pack_best_fit(lengths, by_tokens)[0].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(lengths, by_documents)[0].tolist() == [0, 1, 1, 1]


def test_duplicate_rows_are_distributed_across_shards(spark):
    chunks = with_conflicting_columns(
        spark.range(3000).select(lit(7).alias("doc_id"), lit(25).alias("length"))
    )
    packed = pack_chunks(
        chunks.withColumn("offset", lit("old")), PackingConfig(100), shard_pieces=500
    )
    placements = collect_sorted_rows(packed, "sequence_id", "offset", "length")
    shard_sizes = np.bincount([sequence_id >> 32 for sequence_id, _, _ in placements])
    assert shard_sizes.sum() == 3000 and shard_sizes.max() <= 500
    assert len(validate_packed_sequences(placements)) <= 750 + len(shard_sizes)
    with pytest.raises(ValueError, match="3000 pieces"):
        pack_chunks(chunks, PackingConfig(24))


def test_assembled_sequences_preserve_chunk_token_ids(spark):
    docs = with_conflicting_columns(
        make_df(spark, "documents", [(n, "some words " * n) for n in range(12)])
    )
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2, longest=16
    )
    unpacked_chunks = [
        token_ids[4 * start : 4 * end]
        for _, token_ids, lengths in collect_sorted_rows(
            assemble_sequences(pack_chunks(chunks, PackingConfig(16)))
        )
        for start, end in pairwise(accumulate(lengths, initial=0))
    ]
    assert sorted(unpacked_chunks) == [
        token_ids for (token_ids,) in collect_sorted_rows(chunks, "ids")
    ]
