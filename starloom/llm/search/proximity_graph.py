"""Directed proximity graph for one shard, built by greedy search and robust pruning and queried by beam search.

Follows the construction of Subramanya et al. (NeurIPS 2019). Nodes are inserted in batches of increasing size, with
search and pruning vectorized over each batch. A graph is stored as a matrix of out-neighbours padded with -1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starloom.llm import ragged

NO_NODE = -1
_ENTRY_NODES = 32
_INSERT_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphConfig:
    """Build parameters: edges kept by pruning (``degree``), beam width (``build_beam``), pruning factor (``alpha``)."""

    degree: int = 32
    build_beam: int = 48
    alpha: float = 1.2


def beam_search(
    graph: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    width: int,
    entry_nodes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per query, the top ``width`` nodes found by inner product and all expanded nodes.

    Each step expands the best unexpanded node in the beam, until none remain.
    """
    seen = np.zeros((len(queries), len(graph) + 1), dtype=bool)
    seen[:, NO_NODE] = True
    beam = np.full((len(queries), width), NO_NODE)
    scores = np.full((len(queries), width), -np.inf, np.float32)
    is_pending = np.zeros(beam.shape, dtype=bool)
    expanded = []
    active = np.arange(len(queries))
    candidates = np.tile(entry_nodes, (len(queries), 1))
    while len(active):
        is_new = ~seen[active[:, None], candidates]
        seen[active[:, None], candidates] = True
        candidate_scores = np.where(
            is_new, (points[candidates] @ queries[active, :, None])[..., 0], -np.inf
        )
        merged = np.hstack([scores[active], candidate_scores])
        top_idx = (
            np.argsort(-merged, axis=1)[:, :width]
            + np.arange(0, merged.size, merged.shape[1])[:, None]
        )
        scores[active] = merged.take(top_idx)
        beam[active] = np.hstack(
            [beam[active], np.where(is_new, candidates, NO_NODE)]
        ).take(top_idx)
        is_pending[active] = np.hstack([is_pending[active], is_new]).take(top_idx)

        active = active[is_pending[active].any(axis=1)]
        next_slot = is_pending[active].argmax(axis=1)
        is_pending[active, next_slot] = False
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][active] = beam[active, next_slot]
        candidates = graph[beam[active, next_slot]]
    return beam, np.stack(expanded, axis=1)


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's out-edges from its candidate neighbours, nearest first.

    A candidate is skipped if a selected neighbour is ``alpha`` times closer to it than the node is. A strict pass
    (alpha = 1) runs first so that a dense cluster cannot crowd out long-range edges; a relaxed pass fills the rest.
    """
    candidates = np.sort(candidates, axis=1)
    available = (
        (candidates != NO_NODE)
        & (candidates != nodes[:, None])
        & (np.diff(candidates, prepend=NO_NODE) != 0)
    )
    offsets = points[candidates] - points[nodes, None]
    sq_dist = np.einsum("ncd,ncd->nc", offsets, offsets)
    pairwise_sq_dist = (
        sq_dist[:, :, None]
        + sq_dist[:, None]
        - 2 * offsets @ offsets.transpose(0, 2, 1)
    )

    edges = np.full((len(nodes), config.degree), NO_NODE)
    n_edges = np.zeros(len(nodes), dtype=int)
    sq_dist_to_selected = np.full_like(sq_dist, np.inf)
    for alpha_sq in (1.0, config.alpha**2):
        while True:
            eligible = available & (alpha_sq * sq_dist_to_selected > sq_dist)
            rows = np.flatnonzero(eligible.any(axis=1) & (n_edges < config.degree))
            if not len(rows):
                break
            nearest = np.where(eligible[rows], sq_dist[rows], np.inf).argmin(axis=1)
            edges[rows, n_edges[rows]], available[rows, nearest] = (
                candidates[rows, nearest],
                False,
            )
            n_edges[rows] += 1
            sq_dist_to_selected[rows] = np.minimum(
                sq_dist_to_selected[rows], pairwise_sq_dist[rows, nearest]
            )
    return edges


def _add_reverse_edges(
    graph: np.ndarray, points: np.ndarray, nodes: np.ndarray, config: GraphConfig
) -> None:
    """Add edges back to the new ``nodes`` from their neighbours, pruning any adjacency list that overflows."""
    rows, slots = np.nonzero(graph[nodes] != NO_NODE)
    order = np.argsort(graph[nodes[rows], slots], kind="stable")
    src = graph[nodes[rows], slots][order]
    dst = nodes[rows][order]
    while len(src):
        slots = (graph[src] != NO_NODE).sum(axis=1) + ragged.positions_in_runs(src)
        fits = slots < graph.shape[1]
        graph[src[fits], slots[fits]] = dst[fits]
        src, dst = src[~fits], dst[~fits]
        full_nodes = np.unique(src)
        for start in range(0, len(full_nodes), _INSERT_BATCH_SIZE):
            batch = full_nodes[start : start + _INSERT_BATCH_SIZE]
            retained_edges = robust_prune(points, batch, graph[batch], config)
            graph[batch, : config.degree], graph[batch, config.degree :] = (
                retained_edges,
                NO_NODE,
            )


def get_entry_nodes(n_nodes: int) -> np.ndarray:
    """Return the search entry points: the earliest nodes, which got long-range edges while the graph was sparse."""
    return np.arange(min(n_nodes, _ENTRY_NODES))


def build_graph(points: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build a Euclidean proximity graph by inserting ``points`` in order.

    Each adjacency list reserves an extra half of ``degree`` for reverse edges.
    """
    graph = np.full(
        (len(points), config.degree + config.degree // 2 + 1), NO_NODE, dtype=np.int32
    )
    # Append a component so that maximizing the inner product minimizes the Euclidean distance.
    augmented_points = np.column_stack([points, -0.5 * (points**2).sum(axis=1)])
    queries = np.column_stack([points, np.ones(len(points), dtype=points.dtype)])
    n_nodes = 1
    while n_nodes < len(points):
        nodes = np.arange(
            n_nodes,
            min(len(points), n_nodes + min(n_nodes // 4 + 1, _INSERT_BATCH_SIZE)),
        )
        _, expanded = beam_search(
            graph[:n_nodes],
            augmented_points,
            queries[nodes],
            config.build_beam,
            get_entry_nodes(n_nodes),
        )
        graph[nodes, : config.degree] = robust_prune(points, nodes, expanded, config)
        _add_reverse_edges(graph, points, nodes, config)
        n_nodes += len(nodes)
    return graph
