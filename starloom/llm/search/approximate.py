"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from starloom.llm import ragged
from starloom.llm.search.proximity_graph import (
    NO_NODE,
    GraphConfig,
    beam_search,
    build_graph,
    get_entry_nodes,
)
from starloom.llm.search.shards import (
    ShardedVectors,
    select_top_k_matches,
    select_valid_vectors,
    shard_vectors,
    search_shards,
    choose_partition_count,
)
from starloom.sources.scratch import materialize

_QUERY_BATCH_SIZE = 256


def _select_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = select_valid_vectors(df, id_column, vector_column).filter(
        exists("vector", lambda x: x != 0)
    )
    is_float32 = dict(vectors.dtypes)["vector"] == "array<float>"
    return (
        vectors
        if is_float32
        else vectors.withColumn("vector", col("vector").cast("array<double>"))
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _index_shard(rows: pa.Table, config: GraphConfig) -> pa.Table:
    """Build a graph with one node per distinct vector, listing all its ids. The result is independent of row order."""
    rows = rows.sort_by("id")
    unique_vectors, row_to_vector = np.unique(
        ragged.list_array_to_matrix(rows["vector"]), axis=0, return_inverse=True
    )
    vector_to_node = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[np.argsort(vector_to_node)]
    row_to_node = vector_to_node[row_to_vector]
    ids = rows["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    return pa.table(
        {
            **{name: rows[name][: len(vectors)] for name in ("dimensions", "shard")},
            "node": np.arange(len(vectors), dtype=np.int32),
            "ids": ragged.build_list_array(
                ids, ragged.lengths_to_offsets(np.bincount(row_to_node))
            ),
            "vector": ragged.matrix_to_list_array(vectors),
            "neighbours": ragged.matrix_to_list_array(
                build_graph(_normalize_rows(vectors), config)
            ),
        }
    )


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, beam: int
) -> tuple[np.ndarray, ...]:
    """Run beam search in single precision, then rerank the final beam exactly and keep each query's top ``k``."""
    nodes = nodes.sort_by("node")
    vectors = ragged.list_array_to_matrix(nodes["vector"]).astype(float)
    graph = ragged.list_array_to_matrix(nodes["neighbours"])
    id_lists = nodes["ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    id_offsets = ragged.lengths_to_offsets(id_lists.value_lengths().to_numpy())
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    default_entries = get_entry_nodes(len(points))
    entry_nodes = np.union1d(
        default_entries,
        np.argsort(-np.linalg.norm(points, axis=1), kind="stable")[
            : len(default_entries)
        ],
    )

    matches = []
    for start in range(0, block.num_rows, _QUERY_BATCH_SIZE):
        batch = block.slice(start, _QUERY_BATCH_SIZE)
        query_ids = batch["id"].to_numpy()
        queries = ragged.list_array_to_matrix(batch["vector"]).astype(float)
        candidates, _ = beam_search(
            graph, points, _normalize_rows(queries), beam, entry_nodes
        )
        query_index = np.nonzero(candidates != NO_NODE)[0]
        node = candidates[candidates != NO_NODE]
        # A node's ids are sorted and share a score, so only the first k can rank, plus one to allow for a self-match.
        id_counts = np.minimum(np.diff(id_offsets)[node], k + 1)
        score = np.repeat(
            np.einsum("pd,pd->p", queries[query_index], vectors[node]), id_counts
        )
        query_index = np.repeat(query_index, id_counts)
        vec_id = ids[ragged.spans(id_offsets[node], id_counts)]
        order = np.lexsort((vec_id, -score, query_index))
        order = order[vec_id[order] != query_ids[query_index[order]]]
        order = order[ragged.positions_in_runs(query_index[order]) < k]
        matches.append((query_ids[query_index[order]], vec_id[order], score[order]))
    return tuple(map(np.concatenate, zip(*matches)))


def build_graph_index(
    vectors: DataFrame,
    config: GraphConfig = GraphConfig(),
    shard_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ShardedVectors:
    """Build a sharded graph index with one row per node, containing its ``ids``, ``vector`` and ``neighbours``.

    Write the rows to Parquet to persist the index. Edges are built from normalised vectors, while searches traverse
    them by the unnormalised inner product. Identical vectors within a shard share a node.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    component. Rows are deduplicated by id and vector. Other columns are ignored.
    """
    rows, n_shards = shard_vectors(
        _select_nonzero_vectors(vectors, id_column, vector_column),
        vectors.count(),
        shard_rows,
    )
    vector_type = dict(rows.dtypes)["vector"]
    schema = f"dimensions int, shard long, node int, ids array<long>, vector {vector_type}, neighbours array<int>"
    shards = rows.repartition(
        choose_partition_count(rows, n_shards), "dimensions", "shard"
    ).groupBy("dimensions", "shard")
    return ShardedVectors(
        materialize(
            shards.applyInArrow(lambda shard: _index_shard(shard, config), schema)
        ),
        n_shards,
    )


def search_graph_index(
    index: ShardedVectors,
    queries: DataFrame,
    k: int = 20,
    beam: int = 80,
    block_rows: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` matches by inner product as ``query_id, rank, vec_id, score``.

    Scores are exact, in double precision, and ties go to the smaller id. A wider ``beam`` improves recall.
    Self-matches and vectors of a different dimension are excluded, and a query with fewer than ``k`` candidates
    returns fewer rows. Queries are filtered like indexed vectors; different vectors with the same query id share
    one ranking. The result is empty if either input is empty.
    """
    query_vectors = materialize(
        _select_nonzero_vectors(queries, id_column, vector_column)
    )
    search = partial(_search_shard, k=k, beam=max(beam, k + 1))
    return select_top_k_matches(
        search_shards(
            index.rows, range(index.count), query_vectors, block_rows, search, "double"
        ),
        k,
    )
