"""Test exact and approximate nearest-neighbour search against a brute-force inner product baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.llm.queries import exact_neighbours, graph_neighbours
from starloom.llm.search.approximate import build_graph_index, search_graph_index
from starloom.llm.search.exact import exact_top_k, quantize_vector
from starloom.llm.search.kd_tree import NO_SCORE, KdTree
from starloom.llm.search.proximity_graph import GraphConfig, robust_prune
from tests.llm.support import (
    make_df,
    read_parquet_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

INVALID_VECTORS = [
    (20_020, None),
    (20_040, []),
    (20_060, [1.0, None]),
    (20_080, [math.nan, 1]),
    (20_100, [1, -math.inf]),
]
# Vectors with a different dimension from the rest, including ties, a duplicate row and a null id.
SHORT_VECTORS = [
    (-20, [1.0, 2.0]),
    (-3, [0.5, 0.25]),
    (-2, [0.5, 0.25]),
    (-2, [0.5, 0.25]),
    (-1, [-4.0, 0]),
    (None, [9, 9]),
]
ZERO_VECTORS = [(-40, [0.0, 0.0])]


def brute_force_knn(vectors: dict[int, np.ndarray], k: int = 20) -> list[tuple]:
    rows = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 20 == 0):
        query = vectors[query_id]
        candidates = [
            (-(query @ v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id and len(v) == len(query)
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return rows


def to_float_vectors(rows) -> dict[int, np.ndarray]:
    return {
        vec_id: np.array(vector, np.float32).astype(float)
        for vec_id, vector in rows
        if vec_id is not None
    }


def quantize_vectors(rows) -> dict[int, np.ndarray]:
    return {
        vec_id: np.floor(64 * vector).astype(np.int64)
        for vec_id, vector in to_float_vectors(rows).items()
    }


def make_skewed_vectors(count: int) -> list[tuple]:
    """Generate vectors with widely varying norms and a tight cluster. About a third are duplicates of one vector."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(count, 24)) * rng.lognormal(0, 0.6, (count, 1))
    vectors[::3] = vectors[0]
    vectors[1::7] = vectors[1] + rng.normal(0, 0.02, vectors[1::7].shape)
    return list(enumerate(vectors.tolist()))


def assert_high_recall(results: list[tuple], vectors: dict[int, np.ndarray]) -> None:
    expected = brute_force_knn(vectors)
    assert [row[:2] for row in results] == [row[:2] for row in expected]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in results] == pytest.approx(
        [vectors[q] @ vectors[v] for q, _, v, _ in results], rel=1e-12
    )
    assert len(
        {row[::2] for row in results} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


def test_exact_and_graph_search_on_generated_and_edge_case_vectors(
    spark, data_dir, tmp_path
):
    rows = [
        *read_parquet_rows(data_dir, "embeddings", "vec_id", "embedding"),
        *SHORT_VECTORS,
    ]
    corpus_dir = write_corpus(
        tmp_path, embeddings=[*rows, *ZERO_VECTORS, *INVALID_VECTORS]
    )
    assert collect_sorted_rows(exact_neighbours(spark, corpus_dir)) == brute_force_knn(
        quantize_vectors(rows + ZERO_VECTORS)
    )
    assert_high_recall(
        collect_sorted_rows(graph_neighbours(spark, corpus_dir)), to_float_vectors(rows)
    )


def test_sharded_graph_search_maintains_recall_with_duplicates_and_skewed_norms(spark):
    rows = make_skewed_vectors(4000)
    vectors = with_conflicting_columns(make_df(spark, "embeddings", rows))
    index = build_graph_index(vectors, shard_rows=1500)
    shard_sizes = [
        size
        for _, size in collect_sorted_rows(
            index.rows.groupBy("shard").agg(F.sum(F.size("ids")))
        )
    ]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) <= 1500
    results = search_graph_index(
        index, vectors.filter("vec_id % 20 = 0"), block_rows=150
    )
    assert_high_recall(collect_sorted_rows(results), to_float_vectors(rows))


def test_kth_score_pruning_across_rounds_preserves_ties(spark):
    rows = make_skewed_vectors(1200)
    vectors = with_conflicting_columns(make_df(spark, "embeddings", rows)).withColumn(
        "embedding", quantize_vector(col("embedding"), 64)
    )
    results = exact_top_k(
        vectors,
        vectors.filter("vec_id % 20 = 0"),
        shard_rows=120,
        leaf_rows=7,
        block_rows=40,
    )
    assert collect_sorted_rows(results) == brute_force_knn(quantize_vectors(rows))
    with pytest.raises(TypeError, match="must hold integers"):
        exact_top_k(make_df(spark, "embeddings", rows), vectors)


def test_large_magnitude_vectors_work_as_neighbours_and_queries(spark, tmp_path):
    base_rows = list(enumerate(np.random.default_rng(6).normal(size=(60, 3)).tolist()))
    rows = [*base_rows, (61, [1e9, 0, 0]), (80, [0, -1e12, 1])]
    results = collect_sorted_rows(
        exact_neighbours(
            spark, write_corpus(tmp_path, embeddings=[*rows, (81, [1e30, math.nan, 0])])
        )
    )
    assert results == brute_force_knn(quantize_vectors(rows))
    assert 80 in {row[0] for row in results} and {(1, 61), (1, 80)} <= {
        row[1:3] for row in results
    }


def test_score_overflow_raises_only_within_top_k(spark):
    def search_top_k(k: int, *candidates: list[int]) -> list[tuple]:
        vectors = spark.createDataFrame(
            list(enumerate([[4, 4], *candidates])), "vec_id long, embedding array<long>"
        )
        return collect_sorted_rows(
            exact_top_k(vectors, vectors.filter("vec_id = 0"), k, leaf_rows=2)
        )

    cancelling = [2**62 + 1, -(2**62)]
    too_low = [-(2**62), 0]
    too_high = [2**61, 0]
    assert search_top_k(2, cancelling, too_low, [2**61 - 1, 0]) == [
        (0, 1, 3, 2**63 - 4),
        (0, 2, 1, 4),
    ]
    for overflowing_vectors in ([too_low] * 3, [too_high]):
        with pytest.raises(Exception, match="query 0 and vector 2 overflows 64 bits"):
            search_top_k(2, cancelling, *overflowing_vectors)
    with pytest.raises(Exception, match="component times 64 overflows 64 bits"):
        make_df(spark, "embeddings", [(1, [1e30])]).select(
            quantize_vector(col("embedding"), 64)
        ).collect()


@pytest.mark.parametrize("magnitude", [3, 1000, 1_500_000_000])
def test_bounding_boxes_prune_most_leaves_and_large_scores_stay_exact(magnitude):
    ids = np.arange(2000)
    points = np.random.default_rng(2).integers(-magnitude, magnitude, (2000, 3))
    tree = KdTree(ids, points, leaf_rows=16)
    results = tree.search(ids[::20], points[::20], np.full(100, NO_SCORE), k=5)
    assert list(zip(*results)) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(dict(zip(ids, points)), 5)
    ]
    assert tree.leaves_scanned < 0.25 * 100 * 128


@pytest.mark.parametrize("copied", [[200, 200, 200], [0, 0, 0]])
def test_tie_breaking_among_duplicate_vectors_scans_few_leaves(copied):
    ids = np.arange(3000)
    points = np.random.default_rng(3).integers(-100, 100, (3000, 3))
    points[::3] = copied
    tree = KdTree(ids, points, leaf_rows=12)
    results = tree.search(ids[::60], points[::60], np.full(50, NO_SCORE), k=5)
    expected = brute_force_knn(dict(zip(ids, points)), 5)
    assert list(zip(*results)) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in expected
        if query_id % 60 == 0
    ]
    tied_leaves = 256 / 3 if any(copied) else 256
    assert tree.leaves_scanned < 0.25 * 50 * tied_leaves


def test_higher_alpha_keeps_edge_dropped_by_strict_pruning():
    points = np.array([[0, 0], [1, 0], [2, 0], [0.6, 1.5], [-3, 0]], dtype=np.float32)
    candidates = np.array([[4, 3, 2, 1, 1, 0, -1]])
    strict, relaxed = (
        robust_prune(points, np.array([0]), candidates, GraphConfig(4, alpha=a))
        for a in (1.0, 1.2)
    )
    assert (strict.tolist(), relaxed.tolist()) == ([[1, 4, -1, -1]], [[1, 4, 3, -1]])
