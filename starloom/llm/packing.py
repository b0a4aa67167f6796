"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which under per-document masking is the sum
of its chunks' squared lengths. Chunks are placed longest first, each into the best-fitting open sequence that has
enough remaining capacity in all three dimensions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    inline,
    lit,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.llm import ragged
from starloom.llm.columns import (
    rename_columns_by_position,
    named,
    sanitize_text,
    with_computed,
)
from starloom.llm.tokens.vocabulary import load_codec
from starloom.sources.scratch import materialize


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the rule for choosing among the sequences that can fit a chunk.

    ``attention`` defaults to the cost of one full-length chunk. Residuals and demands are divided by their capacities
    and multiplied by ``weights``. ``residual_norm`` then picks the sequence left with the smallest residual norm,
    and ``dot_product`` picks the one whose load is most aligned with the chunk's demand.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if self.capacities.min() < 1 or self.rule not in (
            "residual_norm",
            "dot_product",
        ):
            raise ValueError(f"no piece can be placed under {self}")

    @property
    def capacities(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length that fits in an empty sequence."""
        return min(self.tokens, int(self.capacities[2] ** 0.5))


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order and return their zero-based sequence ids and offsets.

    Ties go to the sequence that was opened first.
    """
    capacities = config.capacities
    scale = (np.array(config.weights) / capacities) ** 2
    residuals = np.repeat(capacities[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), dtype=np.int64)
    first_open = n_sequences = 0
    for chunk_index, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length * length]])
        candidates = first_open + np.flatnonzero(
            residuals[0, first_open:n_sequences] >= length
        )
        feasible = candidates[(residuals[:, candidates] >= demand).all(axis=0)]
        if not len(feasible):
            chosen, n_sequences = n_sequences, n_sequences + 1
        elif config.rule == "residual_norm":
            chosen = feasible[
                (scale @ (residuals[:, feasible] - demand) ** 2.0).argmin()
            ]
        else:
            chosen = feasible[
                (
                    scale
                    * demand[:, 0]
                    @ (capacities[:, None] - residuals[:, feasible])
                ).argmax()
            ]
        sequence_ids[chunk_index], offsets[chunk_index] = (
            chosen,
            config.tokens - residuals[0, chosen],
        )
        residuals[:, chosen] -= demand[:, 0]
        first_open += chosen == first_open and not residuals[0, chosen]
    return sequence_ids, offsets


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    longest: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into chunks of at most ``longest`` tokens, remainder first.

    Returns the id column, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (little-endian 32-bit
    integers). A null or empty text produces one chunk containing only the end id. Duplicate rows and rows with null
    ids each produce their own chunks.
    """
    codec = load_codec(tokenizer)

    def encode_chunks(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = codec.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        n_chunks = -(-doc_lengths // longest)
        chunk_index = ragged.spans(np.zeros_like(doc_lengths), n_chunks)
        end = (
            np.repeat(doc_lengths - (n_chunks - 1) * longest, n_chunks)
            + chunk_index * longest
        )
        start = np.maximum(end - longest, 0)
        token_bytes = ragged.from_flat_bytes(
            ids, 4 * ragged.lengths_to_offsets(end - start)
        )
        chunks = pa.StructArray.from_arrays(
            [chunk_index, start, end - start, token_bytes],
            ["piece", "start", "length", "ids"],
        )
        return [ragged.build_list_array(chunks, ragged.lengths_to_offsets(n_chunks))]

    texts = docs.select(
        named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    chunks_schema = (
        "pieces array<struct<piece int, start long, length long, ids binary>>"
    )
    chunked = with_computed(
        texts,
        col("text"),
        encode_chunks,
        chunks_schema,
        keep=["id"],
        slice_size=2 << 20,
    )
    return chunked.select(col("id").alias(id_column), inline("pieces"))


def pack_chunks(
    chunks: DataFrame,
    config: PackingConfig = PackingConfig(),
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk. ``length`` must not exceed ``config.longest_piece``.

    Chunks are partitioned round-robin into shards of about ``shard_pieces`` rows, and each task packs one shard.
    With no partition key, a large source or group of duplicates cannot cause skew, and every shard follows the
    corpus's length distribution. Sharding costs about one partially filled sequence per shard. Only the columns of
    ``chunks`` are shuffled, so drop ``ids`` to plan a layout cheaply.

    Every row is placed once, including duplicates, and offsets within a sequence are contiguous from 0. Chunks of
    equal length are ordered deterministically, so task retries give the same result. Empty input gives empty output.
    """
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    n_chunks, n_valid = materialized.agg(
        count("*"), count_if(col("length").between(0, config.longest_piece))
    ).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces have no length between 0 and {config.longest_piece}"
        )

    def pack_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            shard = pa.Table.from_batches(batch_list)
            *input_columns, base_ids, lengths = shard.columns
            sequence_ids, offsets = pack_best_fit(lengths.to_numpy(), config)
            yield from pa.table(
                [*input_columns, base_ids.to_numpy() + sequence_ids, offsets],
                shard.column_names,
            ).to_batches()

    sort_keys = desc("length"), xxhash64(*map(named, materialized.columns))
    shards = materialized.repartition(
        n_chunks // shard_pieces + 1
    ).sortWithinPartitions(*sort_keys)
    base_id = shiftleft(spark_partition_id().cast("long"), 32)
    schema = (
        StructType(list(materialized.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return rename_columns_by_position(shards.select("*", base_id, "length")).mapInArrow(
        pack_shard, schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the chunk ``lengths`` that define the attention mask.

    Each group is a single sequence, so its size is bounded by the sequence capacities.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "members.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("members"))
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("members.length").alias("lengths"),
    )
