"""Exact top-k search by integer inner product, using one KD-tree per shard."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    format_string,
    lit,
    raise_error,
    transform,
    when,
)

from starloom.llm import ragged
from starloom.llm.search.kd_tree import NO_SCORE, UNDERFLOW_SCORE, KdTree
from starloom.llm.search.shards import (
    select_top_k_matches,
    select_valid_vectors,
    shard_vectors,
    is_finite,
    search_shards,
)
from starloom.sources.scratch import materialize

_QUERY_BATCH_SIZE = 4096
_WAVE_GROWTH = 8


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if it is not finite.

    Evaluation fails if a scaled component of a finite vector overflows 64 bits.
    """
    doubles = vector.cast("array<double>")
    error_or_null = when(
        is_finite(doubles),
        raise_error(f"a vector's component times {scale} overflows 64 bits"),
    )

    def quantize_component(x: Column) -> Column:
        return when(
            (scale * x >= -(2.0**63)) & (scale * x < 2.0**63), floor(scale * x)
        ).otherwise(error_or_null)

    return transform(doubles, quantize_component)


def _prepare_integer_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = select_valid_vectors(df, id_column, vector_column)
    if dict(vectors.dtypes)["vector"] not in [
        f"array<{dtype}>" for dtype in ("tinyint", "smallint", "int", "bigint")
    ]:
        raise TypeError(f"{vector_column} must hold integers; see quantized()")
    return materialize(vectors.withColumn("vector", col("vector").cast("array<long>")))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, leaf_rows: int
) -> tuple[np.ndarray, ...]:
    tree = KdTree(
        shard["id"].to_numpy(), ragged.list_array_to_matrix(shard["vector"]), leaf_rows
    )
    batches = (
        block.slice(start, _QUERY_BATCH_SIZE)
        for start in range(0, block.num_rows, _QUERY_BATCH_SIZE)
    )
    matches = [
        tree.search(
            b["id"].to_numpy(),
            ragged.list_array_to_matrix(b["vector"]),
            b["floor"].to_numpy(),
            k,
        )
        for b in batches
    ]
    return tuple(map(np.concatenate, zip(*matches)))


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    shard_rows: int = 16_384,
    leaf_rows: int = 256,
    block_rows: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's exact top ``k`` matches by inner product as ``query_id, rank, vec_id, score``.

    Shards are searched in waves of 1, 7, 56, ... Each query's kth-best score from earlier waves is a lower bound for
    the next, used to prune bounding boxes from the start and to drop rows that cannot reach the top ``k``. Pruning
    works well on vectors with low intrinsic dimensionality; on isotropic vectors most leaves are still scanned.

    Ties go to the smaller id. Self-matches and vectors of a different dimension are excluded, and a query with fewer
    than ``k`` candidates returns fewer rows. In both inputs, rows with a null id are dropped, as are vectors that are
    null, empty or contain a null. Vectors of any magnitude are supported: the search fails only if one of a query's
    top ``k`` scores overflows 64 bits (the three lowest values are reserved). Rows are deduplicated by id and vector,
    and different vectors with the same query id share one ranking. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    corpus_vectors, query_vectors = (
        _prepare_integer_vectors(df, id_column, vector_column)
        for df in (vectors, queries)
    )
    candidates, n_shards = shard_vectors(
        corpus_vectors, corpus_vectors.count(), shard_rows
    )
    search = partial(_search_shard, k=k, leaf_rows=leaf_rows)

    wave = range(1)
    matches = search_shards(
        candidates,
        wave,
        query_vectors.withColumn("floor", lit(NO_SCORE)),
        block_rows,
        search,
        "long",
    )
    while wave.stop < n_shards:
        wave = range(wave.stop, min(n_shards, wave.stop * _WAVE_GROWTH))
        top_k = materialize(select_top_k_matches(matches, k))
        kth_scores = top_k.filter(col("rank") == k).select(
            col("query_id").alias("id"), col("score").alias("floor")
        )
        bounded_queries = query_vectors.join(kth_scores, "id", "left").withColumn(
            "floor", coalesce("floor", lit(NO_SCORE))
        )
        matches = top_k.drop("rank").union(
            search_shards(candidates, wave, bounded_queries, block_rows, search, "long")
        )
    overflow_message = format_string(
        "the score of query %d and vector %d overflows 64 bits", "query_id", "vec_id"
    )
    score = when(col("score") > UNDERFLOW_SCORE, col("score")).otherwise(
        raise_error(overflow_message)
    )
    return select_top_k_matches(matches, k).withColumn("score", score)
