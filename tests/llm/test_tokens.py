"""Test token ids and prefix counts against the reference tokenizer libraries and a naive BPE implementation."""

from __future__ import annotations

import random
from functools import cache
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import ragged
from starloom.llm.queries import (
    BYTE_TOKENIZER,
    SENTENCEPIECE_TOKENIZER,
    bpe_round_trip,
    token_counts,
)
from starloom.llm.tokens.bpe import decode_ids, encode_texts
from starloom.llm.tokens.counts import count_tokens, tokens_of_prefix, truncated
from starloom.llm.tokens.prefixes import PrefixSolver
from starloom.llm.tokens.vocabulary import load_codec, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    read_parquet_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import nulls_last, collect_sorted_rows

TOKENIZERS = [BYTE_TOKENIZER, SENTENCEPIECE_TOKENIZER]
FRAGMENTS = [
    *[
        " ",
        "  ",
        " " * 15,
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "　",
        "▁",
    ],
    *[
        "'",
        "s",
        "re",
        "ll",
        "'ve",
        "a",
        "aa",
        "the",
        "ing",
        "é",
        "́",
        "日本",
        "\U0001f9ea",
        "\U00016100",
    ],
    *["1", "23", "½", "!", "==", "----", "<|", "<|endoftext|>", "<s>", "<0x41>"],
]


@cache
def library(name: str):
    """Return the reference library's encode function for the given tokenizer file."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "",
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)),
        "",
    ]


@pytest.mark.parametrize("count", [0, 5, 2000])
@pytest.mark.parametrize("name", TOKENIZERS)
def test_ids_and_prefix_counts_match_reference(name, count):
    codec = load_codec(resolve_tokenizer_path(name))
    encode = library(name)
    texts = make_edge_case_texts(count)
    assert ragged.build_list_array(*codec.encode(pa.array(texts))).to_pylist() == list(
        map(encode, texts)
    )
    expected = [
        [len(encode(text[: end + 1])) for end in range(len(text))] for text in texts
    ]
    assert (
        ragged.build_list_array(*codec.prefix_counts(pa.array(texts))).to_pylist()
        == expected
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encodes_very_long_words(name):
    texts = [
        "a" * 30_001,
        " " * 10_003,
        "=" * 9_999,
        "日本語" * 3000,
        *make_edge_case_texts(100),
    ]
    ids = ragged.build_list_array(
        *load_codec(resolve_tokenizer_path(name)).encode(pa.array(texts))
    )
    assert ids.to_pylist() == list(map(library(name), texts))


@pytest.mark.parametrize("seed", range(30))
def test_solver_matches_naive_bpe_with_tied_and_out_of_order_merge_ranks(seed):
    rng, vocab = random.Random(seed), ["a", "b"]
    while len(vocab) < 25:
        vocab = list(dict.fromkeys([*vocab, "".join(rng.choices(vocab[:12], k=2))]))
    ranks = [rng.randrange(8) for _ in vocab]
    merges = {
        (left_id, right_id): (
            ranks[vocab.index(left + right)],
            vocab.index(left + right),
        )
        for left_id, left in enumerate(vocab)
        for right_id, right in enumerate(vocab)
        if left + right in vocab
    }

    def encode_naive_bpe(word: str) -> list[int]:
        tokens = list(map(vocab.index, word))
        while candidates := [
            (merges[pair][0], i)
            for i, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]:
            _, i = min(candidates)
            tokens[i : i + 2] = [merges[tokens[i], tokens[i + 1]][1]]
        return tokens

    solver = PrefixSolver(
        [token.encode() for token in vocab],
        [list(map(vocab.index, token)) for token in vocab],
        merges,
    )
    words = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200)]
    table, word_indices = solver.solve(pa.array(words))
    assert ragged.build_list_array(*solver.backtrack(table)).take(
        word_indices
    ).to_pylist() == list(map(encode_naive_bpe, words))


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_codec(resolve_tokenizer_path("word_bpe_49k.json"))


def test_reports_match_reference_on_generated_and_edge_case_documents(
    spark, data_dir, tmp_path
):
    rows = [
        *read_parquet_rows(data_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCUMENTS,
    ]
    corpus = write_corpus(tmp_path, documents=rows)
    expected_counts = []
    expected_digests = []
    for doc_id, text in ((doc_id, text or "") for doc_id, text in rows):
        n_tokens, ids = len(library(SENTENCEPIECE_TOKENIZER)(text)), library(
            BYTE_TOKENIZER
        )(text)
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 4096))
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *(
                    sha256(s.encode()).hexdigest()
                    for s in (",".join(map(str, ids)), text)
                ),
            )
        )
    assert collect_sorted_rows(
        token_counts(spark, corpus).drop("chars_within_limit")
    ) == sorted(expected_counts, key=nulls_last)
    assert collect_sorted_rows(bpe_round_trip(spark, corpus)) == sorted(
        expected_digests, key=nulls_last
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_stored_prefix_counts_support_token_budget_queries(spark, name):
    texts = make_edge_case_texts(60)
    encode = library(name)
    docs = with_conflicting_columns(
        make_df(spark, "documents", enumerate(texts))
    ).withColumn("N_TOKENS", lit("old"))
    counts_df = count_tokens(
        docs, resolve_tokenizer_path(name), budgets=[0, 5], store_prefixes=True
    )
    prefix_counts = col("prefix_tokens")
    derived_columns = [
        tokens_of_prefix(prefix_counts, 7),
        truncated(col("text"), prefix_counts, 5),
    ]

    def truncate_to_budget(text: str) -> str:
        return max(
            (
                text[:end]
                for end in range(len(text) + 1)
                if len(encode(text[:end])) <= 5
            ),
            key=len,
        )

    assert collect_sorted_rows(
        counts_df.select(
            "doc_id", "`a.b`", "n_tokens", "chars_within", *derived_columns
        )
    ) == [
        (
            doc_id,
            "mine",
            len(encode(text)),
            [0, len(truncate_to_budget(text))],
            len(encode(text[:7])),
            truncate_to_budget(text),
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_round_trip_keeps_other_columns(spark, name):
    docs = with_conflicting_columns(make_df(spark, "documents", EDGE_CASE_DOCUMENTS))
    decoded_df = decode_ids(
        encode_texts(docs, resolve_tokenizer_path(name)), resolve_tokenizer_path(name)
    )
    assert collect_sorted_rows(
        decoded_df.selectExpr("decoded = coalesce(text, '')", "key")
    ) == [(True, "mine")] * len(EDGE_CASE_DOCUMENTS)


def test_decodes_edge_case_ids(spark):
    partial_char_ids = library(BYTE_TOKENIZER)("\U0001f9ea")[:1]
    id_lists = [None, [], [64, None, -1, 99_999, 50_256], partial_char_ids]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "place int, ids array<long>"
    )
    decoded = collect_sorted_rows(
        decode_ids(ids_df, resolve_tokenizer_path(BYTE_TOKENIZER)), "place", "decoded"
    )
    assert decoded == list(enumerate(["", "", "a<|endoftext|>", "�"]))
