"""Queries that run each operator with its production parameters over a full table in a corpus directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``. When an
operator's full output is as large as the corpus, the query reports a digest instead so that runs can be compared.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starloom.llm.html.extraction import extract_main_text
from starloom.llm.packing import PackingConfig, tokenize_and_chunk, pack_chunks
from starloom.llm.search.approximate import build_graph_index, search_graph_index
from starloom.llm.search.exact import exact_top_k, quantize_vector
from starloom.llm.secrets import BASE_DETECTORS, find_secrets
from starloom.llm.simhash import simhash_components
from starloom.llm.tokens.bpe import encode_and_decode
from starloom.llm.tokens.counts import count_tokens
from starloom.llm.tokens.vocabulary import resolve_tokenizer_path
from starloom.llm.toxicity.classifier import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from starloom.llm.warc.archive import archive_pages, base32_sha1, restore_pages
from starloom.sources.scratch import new_scratch_location

BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 2
NEIGHBOURS = 20

# Equivalent DuckDB SQL for two of the queries, over the same tables.
EXACT_NEIGHBOURS_SQL = (files(__package__) / "exact_neighbours.sql").read_text(
    encoding="utf-8"
)
WARC_ROUND_TRIP_SQL = (files(__package__) / "warc_round_trip.sql").read_text(
    encoding="utf-8"
)


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def _select_query_vectors(embeddings: DataFrame) -> DataFrame:
    """Select every twentieth vector by id as the query set for both searches."""
    return embeddings.filter(col("vec_id") % 20 == 0)


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count tokens per document, flag documents over the context length, and report how many characters fit."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    counts = count_tokens(
        docs,
        resolve_tokenizer_path(SENTENCEPIECE_TOKENIZER),
        budgets=[CONTEXT_TOKENS],
        keep=["doc_id"],
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        col("chars_within")[0].alias("chars_within_limit"),
    )


def graph_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build a graph index over all embeddings and find approximate nearest neighbours for every twentieth vector."""
    embeddings = read_corpus_table(spark, corpus_dir, "embeddings")
    return search_graph_index(
        build_graph_index(embeddings), _select_query_vectors(embeddings), NEIGHBOURS
    )


def exact_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quantise all embeddings in steps of 1/64 and find exact nearest neighbours for every twentieth vector."""
    embeddings = read_corpus_table(spark, corpus_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", quantize_vector(col("embedding"), 64).alias("embedding")
    )
    return exact_top_k(quantized, _select_query_vectors(quantized), NEIGHBOURS)


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    grouped = simhash_components(
        read_corpus_table(spark, corpus_dir, "documents"),
        shingle_words=4,
        max_distance=4,
    )
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _is_held_out() -> Column:
    """Return a predicate for the test split: the third of documents whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_corpus_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the documents, excluding held-out labels."""
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those whose labels were held out from training."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    model = train_corpus_toxicity_model(
        docs, read_corpus_table(spark, corpus_dir, "labels")
    )
    scored = score_toxicity(docs, model, keep=["doc_id"])
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return encode_and_decode(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), keep=["doc_id"]
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the base detectors' matches."""
    scanned = find_secrets(read_corpus_table(spark, corpus_dir, "documents"))
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(_format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with duplicate payloads as revisit records, then read them back and report digests."""
    location = archive_dir or new_scratch_location(spark, "archive")
    archive_pages(
        read_corpus_table(spark, corpus_dir, "pages"), location, min_revisit_bytes=0
    )

    def summarize_payload(payload: Column) -> dict[str, Column]:
        return {
            "payload_bytes": length(payload).cast("long"),
            "payload_digest": base32_sha1(payload),
        }

    restored = restore_pages(spark, location, summarize_payload)
    return restored.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def compute_sequence_layout(
    docs: DataFrame, config: PackingConfig = PackingConfig(tokens=1024)
) -> DataFrame:
    """Assign each document chunk to a training sequence and offset, replacing its token ids with a checksum."""
    chunks = tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_OF_DOCUMENT,
        config.longest_piece,
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), config)


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return compute_sequence_layout(read_corpus_table(spark, corpus_dir, "documents"))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(
        read_corpus_table(spark, corpus_dir, "pages"), keep=["page_id", "url"]
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
