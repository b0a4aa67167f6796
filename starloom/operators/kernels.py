"""NumPy kernels that run on executors, each over bounded chunks of a partition's Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]


def coalesce_batches(batches: Batches, target_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into chunks of about ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list column and the source row index of each."""
    return lists.flatten().to_numpy(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().to_numpy()
    )


def _union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over nodes ``0 .. num_nodes - 1`` and return the minimum node in each node's component."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return parent


def find_component_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges ``a, b`` and the minimum node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    return nodes, nodes[_union_find(len(nodes), *np.split(endpoints, 2))]


def local_roots(batches: Batches) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges ``a, b, rank_a, rank_b``, map each node to the lowest-ranked node in its component."""
    for chunk in coalesce_batches(batches, 2_000_000):
        a, b, rank_a, rank_b = (column.to_numpy() for column in chunk.columns)
        nodes, first_idx, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.concatenate([rank_a, rank_b])[first_idx], kind="stable"
        )
        nodes, (left, right) = nodes[rank_order], np.split(
            np.argsort(rank_order)[endpoints], 2
        )
        yield pa.record_batch(
            {"node": nodes, "root": nodes[_union_find(len(nodes), left, right)]}
        )


def co_occurrences(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count the baskets in each chunk that contain each item pair ``a <= b``. Items must be sorted ascending."""
    for chunk in coalesce_batches(batches, 200_000):
        values, row_idx = flatten_list_array(chunk.column(0))
        if not len(values):
            continue
        items, codes, item_counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        suffix_lengths = np.cumsum(np.bincount(row_idx))[row_idx] - np.arange(
            len(row_idx)
        )
        pair_counts = []
        for item, positions in zip(
            items, np.split(np.argsort(codes), np.cumsum(item_counts)[:-1])
        ):
            lengths = suffix_lengths[positions]
            suffix_idx = np.repeat(
                positions - (np.cumsum(lengths) - lengths), lengths
            ) + np.arange(lengths.sum())
            paired_codes, counts = np.unique(codes[suffix_idx], return_counts=True)
            pair_counts.append(
                np.stack(
                    [np.full(len(paired_codes), item), items[paired_codes], counts]
                )
            )
        yield pa.record_batch(
            list(np.concatenate(pair_counts, axis=1)), names=["a", "b", "baskets"]
        )


def count_extensions(
    batches: Batches, families: Sequence[tuple[list, list]]
) -> Iterator[pa.RecordBatch]:
    """Count the baskets in each chunk that contain each candidate itemset.

    ``families`` holds ``(prefix, suffixes)`` groups, with the suffix items sorted ascending. A candidate is a
    prefix extended with two of its suffix items.
    """
    items = np.unique(
        [item for prefix, suffixes in families for item in (*prefix, *suffixes)]
    )
    for chunk in coalesce_batches(batches, 131_072):
        values, row_idx = flatten_list_array(chunk.column(0))
        is_candidate_item = np.isin(values, items)
        codes = np.searchsorted(items, values[is_candidate_item])
        row_idx = row_idx[is_candidate_item].astype(np.uint64)
        item_bitmaps = np.zeros((len(items), chunk.num_rows // 64 + 1), dtype=np.uint64)
        np.bitwise_or.at(
            item_bitmaps, (codes, row_idx // 64), np.uint64(1) << row_idx % 64
        )
        for prefix, suffixes in families:
            prefix_bitmap = np.bitwise_and.reduce(
                item_bitmaps[np.searchsorted(items, prefix)]
            )
            extension_bitmaps = (
                item_bitmaps[np.searchsorted(items, suffixes)] & prefix_bitmap
            )
            itemsets, basket_counts = [], []
            for i, suffix in enumerate(suffixes[:-1]):
                counts = np.bitwise_count(
                    extension_bitmaps[i] & extension_bitmaps[i + 1 :]
                ).sum(axis=1)
                itemsets += [[*prefix, suffix, other] for other in suffixes[i + 1 :]]
                basket_counts += counts.tolist()
            yield pa.record_batch({"items": itemsets, "baskets": basket_counts})


def top_n_unseen_candidates(
    baskets: pa.Table, weights: pa.Table, n: int, max_cells: int = 1 << 22
) -> pa.Table:
    """Return the top ``n`` candidates not already in each ``id, items`` basket, ranked by summed ``weight``.

    ``weights`` has columns ``item, candidate, weight``. The result holds the id, negated score and candidate; ties
    go to the lower candidate id. Baskets are batched so that no matrix greatly exceeds ``max_cells`` cells.
    """
    results = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    if baskets.num_rows and weights.num_rows:
        item, candidate, weight = (
            weights[name].to_numpy() for name in ("item", "candidate", "weight")
        )
        candidates, col_idx = np.unique(candidate, return_inverse=True)
        ids = baskets["id"].to_numpy()
        item_lists = baskets["items"].combine_chunks()
        items_per_batch = max(1, min(max_cells // len(candidates), int(max_cells**0.5)))
        batch_ids = np.cumsum(item_lists.value_lengths().to_numpy()) // items_per_batch
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(ids)]
        ):
            values, row_idx = flatten_list_array(item_lists[start:stop])
            item_ids, codes = np.unique(values, return_inverse=True)
            multi_hot = np.zeros((stop - start, len(item_ids)))
            affinity = np.zeros((len(item_ids), len(candidates)))
            multi_hot[row_idx, codes] = 1
            in_batch = np.isin(item, item_ids)
            is_seen = np.isin(values, candidates)
            # Quantize weights to integers so that sums are exact and scores do not depend on batching or partitioning.
            affinity[np.searchsorted(item_ids, item[in_batch]), col_idx[in_batch]] = (
                np.ceil(weight[in_batch] * 2**30)
            )
            scores = multi_hot @ affinity
            basket_idx = np.arange(stop - start)
            scores[row_idx[is_seen], np.searchsorted(candidates, values[is_seen])] = 0
            for _ in range(n):
                top_idx = scores.argmax(axis=1)
                top_scores = scores[basket_idx, top_idx]
                results.append(
                    (
                        ids[start:stop][top_scores > 0],
                        -top_scores[top_scores > 0],
                        candidates[top_idx[top_scores > 0]],
                    )
                )
                scores[basket_idx, top_idx] = 0
    return pa.table(
        [np.concatenate(arrays) for arrays in zip(*results)],
        names=["id", "loss", "candidate"],
    )
