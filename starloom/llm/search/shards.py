"""Hash-partition vectors into bounded shards, search every shard with every query block, and merge the results."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.columns import named
from starloom.operators.ranking import top_n_per_group


class ShardedVectors(NamedTuple):
    """Vector rows with ``dimensions`` and ``shard`` columns, where ``shard`` is less than ``count``."""

    rows: DataFrame
    count: int


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and all its components are non-null and finite."""
    return (size(vector) > 0) & forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return the distinct ``id, vector`` pairs with a non-null id and a finite vector."""
    vectors = df.select(
        named(id_column).cast("long").alias("id"), named(vector_column).alias("vector")
    )
    return vectors.where(col("id").isNotNull() & is_finite(col("vector"))).distinct()


def _assign_hash_buckets(
    df: DataFrame, bucket_column: str, n_buckets: int
) -> DataFrame:
    """Add ``dimensions`` and a hash bucket. The hash includes the id so that duplicate vectors do not cause skew."""
    return df.withColumns(
        {
            "dimensions": size("vector"),
            bucket_column: pmod(xxhash64("id", "vector"), n_buckets),
        }
    )


def shard_vectors(vectors: DataFrame, n_rows: int, shard_rows: int) -> ShardedVectors:
    """Partition up to ``n_rows`` vectors into shards of at most roughly ``shard_rows`` rows."""
    n_shards = n_rows // shard_rows + 1
    return ShardedVectors(_assign_hash_buckets(vectors, "shard", n_shards), n_shards)


def search_shards(
    index: DataFrame,
    shards: range,
    queries: DataFrame,
    block_rows: int,
    search_fn: Callable[[pa.Table, pa.Table], tuple],
    score_type: str,
) -> DataFrame:
    """Apply ``search_fn`` to each of ``shards`` for each query block and return ``query_id, vec_id, score``.

    A task holds one shard and one block of about ``block_rows`` queries. Neither side is broadcast or collected, so
    both can be any size. Only vectors with the same number of dimensions are compared.
    """
    blocks = range(queries.count() // block_rows + 1)
    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def replicate_and_group(
        df: DataFrame, bucket_column: str, buckets: range
    ) -> GroupedData:
        replicated = df.withColumn(
            bucket_column,
            explode(sequence(lit(buckets[0]).cast("long"), lit(buckets[-1]))),
        )
        keys = "dimensions", "shard", "block"
        return replicated.repartition(
            choose_partition_count(df, len(shards) * len(blocks)), *keys
        ).groupBy(*keys)

    def search_pair(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return arrow_schema.empty_table()
        return pa.table(list(search_fn(shard, block)), schema=arrow_schema)

    query_groups = replicate_and_group(
        _assign_hash_buckets(queries, "block", len(blocks)), "shard", shards
    )
    index_groups = replicate_and_group(
        index.where(col("shard").between(shards[0], shards[-1])), "block", blocks
    )
    return index_groups.cogroup(query_groups).applyInArrow(search_pair, schema)


def choose_partition_count(df: DataFrame, n_groups: int) -> int:
    """Return an explicit partition count so that small but compute-heavy groups are not coalesced."""
    return min(
        4 * n_groups, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches by score, ranked from 1, with ties broken by the smaller id.

    Each task discards the remaining matches early.
    """
    ranked = top_n_per_group(
        matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
