"""KD-tree over one shard of integer vectors, with best-first maximum inner product search."""

from __future__ import annotations

import numpy as np

from starloom.llm import ragged

NO_SCORE = -np.iinfo(np.int64).max
# Lower scores are clamped to this value. They only matter when a query has too few better candidates.
UNDERFLOW_SCORE = NO_SCORE + 1


class KdTree:
    """KD-tree built by median splits on the widest dimension, down to ``leaf_rows`` points per leaf.

    Each node stores the minimum bounding box of its points. Node i has children 2i + 1 and 2i + 2, and all leaves
    are on the last level.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> None:
        members = [np.argsort(ids, kind="stable")]
        self._first_leaf = (1 << ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()) - 1
        for node in range(self._first_leaf):
            node_points = points[members[node]]
            split_order = np.argsort(
                node_points[:, np.ptp(node_points.astype(float), axis=0).argmax()],
                kind="stable",
            )
            members += np.array_split(members[node][split_order], 2)
        self._boxes = np.array(
            [
                np.hstack([points[m].max(axis=0), points[m].min(axis=0)])
                for m in members
            ],
            float,
        )
        self._smallest_ids = np.array([ids[m].min() for m in members])
        self._leaves = [(ids[m], points[m].T) for m in members[self._first_leaf :]]
        self.leaves_scanned = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return ``query_id, id, score`` for each query's top ``k`` matches.

        Self-matches and scores below the query's entry in ``min_scores`` are excluded.

        Each query has its own frontier of nodes, prioritized by the score upper bound of their bounding boxes. At
        each step, every query expands its highest-priority node, stopping once that bound is below its kth score.
        A node whose bound ties the kth score is expanded only if it contains a smaller id than the kth match, so a
        large group of identical vectors costs about as much as one leaf.

        Scores that overflow 64 bits raise ``OverflowError``. Scores that underflow are clamped to ``UNDERFLOW_SCORE``.
        """
        box_weights = np.hstack(
            [np.maximum(queries, 0), np.minimum(queries, 0)]
        ).astype(float)
        # Sums below 2^53 are exact in float64. Above that, widen the bounds by the rounding error.
        max_abs_sums = np.abs(box_weights) @ np.tile(
            np.abs(self._boxes[0]).reshape(2, -1).max(axis=0), 2
        )
        is_exact = max_abs_sums < 2**52
        tolerance = np.where(
            is_exact, 0.0, max_abs_sums * box_weights.shape[1] * np.finfo(float).eps
        )
        typed_queries = queries.astype(float) if is_exact.all() else queries

        frontier = np.full((len(queries), len(self._boxes)), -np.inf)
        frontier[:, 0] = np.maximum(
            box_weights @ self._boxes[0] + tolerance, UNDERFLOW_SCORE
        )
        scores, ids = np.full((2, len(queries), k), NO_SCORE)
        active = np.arange(len(queries))
        while len(active):
            thresholds, nodes = np.maximum(scores[:, -1], min_scores), frontier[
                active
            ].argmax(axis=1)
            meets_threshold = frontier[active, nodes] >= thresholds[active]
            active, nodes = active[meets_threshold], nodes[meets_threshold]
            is_tie = is_exact[active] & (frontier[active, nodes] == scores[active, -1])
            can_improve = ~is_tie | (self._smallest_ids[nodes] < ids[active, -1])
            frontier[active, nodes] = -np.inf
            query_idx, nodes = active[can_improve], nodes[can_improve]
            is_internal = nodes < self._first_leaf
            for children in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                bounds = np.einsum(
                    "qd,qd->q",
                    box_weights[query_idx[is_internal]],
                    self._boxes[children],
                )
                frontier[query_idx[is_internal], children] = np.maximum(
                    bounds + tolerance[query_idx[is_internal]], UNDERFLOW_SCORE
                )
            leaves = np.unique(nodes[~is_internal])
            if hits := [
                self._scan(
                    leaf, query_idx[nodes == leaf], query_ids, typed_queries, thresholds
                )
                for leaf in leaves
            ]:
                _merge_top_k(scores, ids, *map(np.concatenate, zip(*hits)))
        has_match = scores > NO_SCORE
        return query_ids[np.nonzero(has_match)[0]], ids[has_match], scores[has_match]

    def _scan(
        self,
        leaf: int,
        query_idx: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return ``query_idx, id, score`` for leaf points that meet a query's threshold, excluding self-matches."""
        self.leaves_scanned += len(query_idx)
        ids, points = self._leaves[leaf - self._first_leaf]
        scores = (queries[query_idx] @ points.astype(queries.dtype, copy=False)).astype(
            np.int64
        )
        if queries.dtype != float:
            _recompute_overflowed_scores(
                scores, query_ids[query_idx], queries[query_idx], ids, points
            )
        rows, columns = np.nonzero(scores >= thresholds[query_idx, None])
        not_self = ids[columns] != query_ids[query_idx[rows]]
        return (
            query_idx[rows[not_self]],
            ids[columns[not_self]],
            scores[rows, columns][not_self],
        )


def _recompute_overflowed_scores(
    scores: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
) -> None:
    """Recompute ``scores`` that may have overflowed using arbitrary-precision integers, skipping self-matches."""
    may_overflow = (
        np.abs(queries.astype(float)) @ np.abs(points.astype(float)) >= 2.0**62
    )
    for row, column in np.argwhere(may_overflow & (query_ids[:, None] != ids)):
        score = queries[row].astype(object) @ points[:, column].astype(object)
        if score >= 2**63:
            raise OverflowError(
                f"the score of query {query_ids[row]} and vector {ids[column]} overflows 64 bits"
            )
        scores[row, column] = max(score, UNDERFLOW_SCORE)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge new hits in place into each query's row of ``scores`` and ``ids``, preserving rank order."""
    updated_rows = np.unique(query_idx)
    k = scores.shape[1]
    all_query_idx = np.concatenate([np.repeat(updated_rows, k), query_idx])
    all_scores = np.append(scores[updated_rows], new_scores)
    all_ids = np.append(ids[updated_rows], new_ids)
    order = np.lexsort((all_ids, -all_scores, all_query_idx))
    top_k_idx = order[ragged.positions_in_runs(all_query_idx[order]) < k].reshape(-1, k)
    scores[updated_rows], ids[updated_rows] = all_scores[top_k_idx], all_ids[top_k_idx]
