"""Near-duplicate document detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints differ in at most r bits if and only if some *variant* lies within half that distance of both. Each
fingerprint therefore emits all variants in its half-radius Hamming ball. The variants are shuffled, and fingerprints
that collide on a variant are verified and linked.

A ball of radius 2 contains 2,081 variants, so one row per variant would be larger than the documents themselves.
Instead, variants are partitioned by their bit prefix, or *cell*. All variants of one fingerprint in one cell are
shuffled as a single row, which the receiving task expands. Oversized cells are split using a longer prefix. No
variant is lost, and task memory stays bounded however skewed the fingerprints are.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, lit, struct
from xxhash import xxh64_intdigest

from starloom.llm import ragged
from starloom.llm.columns import (
    document_join_key,
    unique_column_name,
    sanitize_text,
    with_computed,
)
from starloom.operators import kernels
from starloom.operators.graph import connected_components
from starloom.operators.joins import lookup, semi_join, anti_join
from starloom.sources.scratch import materialize

BITS = 64
_SEED = 42
_WORD_BATCH_SIZE = 1 << 16
_FINGERPRINTS_PER_TASK = 100_000


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash as eight little-endian bytes. Lowercasing and splitting are intentionally ASCII-only."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n_shingles, _WORD_BATCH_SIZE):
        shingles = map(
            b" ".join,
            zip(
                *(words[start + i : start + i + _WORD_BATCH_SIZE] for i in range(width))
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), dtype="<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def _generate_flip_masks(positions: range, max_flips: int) -> np.ndarray:
    """Return all masks with up to ``max_flips`` of the bit ``positions`` set, in ascending order of bit count."""
    bit_combinations = (
        bits for n in range(max_flips + 1) for bits in combinations(positions, n)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], dtype=np.uint64
    )


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n_flips) for n_flips in range(radius + 1))


def _split_cells(
    routed: DataFrame, depth: int, new_depth: int, radius: int
) -> DataFrame:
    """Extend cell prefixes from ``depth`` to ``new_depth`` bits, emitting each one a row's remaining flips allow."""
    masks = _generate_flip_masks(range(BITS - new_depth, BITS - depth), radius).view(
        np.int64
    )
    mask_counts_sql = ", ".join(
        str(_hamming_ball_size(new_depth - depth, radius - n_flips))
        for n_flips in range(radius + 1)
    )
    masks_sql = ", ".join(f"{mask}L" for mask in masks)
    flips_sql = (
        f"slice(array({masks_sql}), 1, array({mask_counts_sql})[bit_count(flipped)])"
    )
    exploded = routed.selectExpr(
        "fingerprint", "flipped", f"explode({flips_sql}) AS flip"
    )
    cell_sql = f"shiftrightunsigned(fingerprint ^ flipped ^ flip, {BITS - new_depth})"
    return exploded.selectExpr(
        "fingerprint", "flipped ^ flip AS flipped", f"{cell_sql} AS cell"
    )


def route_variants(
    distinct_fingerprints: DataFrame, radius: int, cell_variants: int
) -> DataFrame:
    """Return ``depth, cell, fingerprint`` rows covering each variant once, with at most ``cell_variants`` per cell.

    A cell with a full 64-bit prefix is a single variant, so its fingerprint count is bounded by the ball size.
    """
    n_fingerprints = distinct_fingerprints.count()
    # Each eight-byte fingerprint expands to hundreds of rows, so Spark's default splits would be far too large.
    repartitioned = distinct_fingerprints.select("fingerprint").repartition(
        n_fingerprints // _FINGERPRINTS_PER_TASK + 1, "fingerprint"
    )
    pending = repartitioned.withColumn("flipped", lit(0).cast("long"))
    results, depth, max_load = [], 0, n_fingerprints * _hamming_ball_size(BITS, radius)
    while True:
        new_depth = min(
            BITS, depth + (max_load // cell_variants).bit_length() + (4 if depth else 1)
        )
        routed, depth = _split_cells(pending, depth, new_depth, radius), new_depth
        ball_sizes = lit(
            [
                _hamming_ball_size(BITS - depth, radius - n_flips)
                for n_flips in range(radius + 1)
            ]
        )
        loads = routed.groupBy("cell").agg(
            F.sum(ball_sizes[bit_count("flipped")]).alias("load")
        )
        overloaded = materialize(
            loads.filter((col("load") > cell_variants) & lit(depth < BITS))
        )
        max_load = overloaded.agg(F.max("load")).first()[0]
        within_limit = (
            anti_join(routed, overloaded.select("cell")) if max_load else routed
        )
        results.append(
            within_limit.select(lit(depth).alias("depth"), "cell", "fingerprint")
        )
        if not max_load:
            return reduce(DataFrame.union, results)
        pending = materialize(semi_join(routed, overloaded.select("cell")))


def _find_cell_edges(
    key: tuple[pa.Scalar, ...], table: pa.Table, max_distance: int
) -> pa.Table:
    """Expand the variants of one cell and return a spanning forest of the verified collisions.

    Fingerprints that collide on a variant are paired only with the fingerprint nearest to it. This is sufficient:
    every true pair shares a variant within half the distance (rounded down) of one of the two, and the fingerprint
    nearest to that variant is close enough to both.
    """
    depth, cell = (scalar.as_py() for scalar in key)
    radius = (max_distance + 1) // 2
    suffix_bits = BITS - depth
    fingerprints = np.sort(table["fingerprint"].to_numpy()).view(np.uint64)
    centres = fingerprints & np.uint64((1 << suffix_bits) - 1) | np.uint64(
        (cell << suffix_bits) % (1 << BITS)
    )
    ball_sizes = np.array(
        [
            _hamming_ball_size(suffix_bits, radius - n_flips)
            for n_flips in range(radius + 1)
        ]
    )
    ball_sizes = ball_sizes[np.bitwise_count(fingerprints ^ centres)]
    source_idx = np.repeat(np.arange(len(fingerprints)), ball_sizes)
    variants = (
        centres[source_idx]
        ^ _generate_flip_masks(range(suffix_bits), radius)[
            ragged.spans(np.zeros_like(ball_sizes), ball_sizes)
        ]
    )

    order = np.argsort(variants)
    is_run_start = ragged.run_start_mask(variants[order])
    colliding = order[~(is_run_start & np.append(is_run_start[1:], True))]
    variants = variants[colliding]
    source_idx = source_idx[colliding]
    order = np.lexsort(
        (source_idx, np.bitwise_count(variants ^ fingerprints[source_idx]), variants)
    )
    members = source_idx[order]
    nearest = members[
        np.arange(len(members)) - ragged.positions_in_runs(variants[order])
    ]
    a, b = (
        fingerprints[idx]
        for idx in np.divmod(
            np.unique(nearest * len(fingerprints) + members), len(fingerprints)
        )
    )
    verified = (a != b) & (np.bitwise_count(a ^ b) <= max_distance)
    nodes, roots = kernels.find_component_roots(
        a[verified].view(np.int64), b[verified].view(np.int64)
    )
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_variants: int = 1 << 21
) -> DataFrame:
    """Return each distinct ``fingerprint`` with a ``group`` identifying its connected component.

    Fingerprints are deduplicated before variants are generated, so exact duplicates cost the same as one document.
    """
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    cells = route_variants(
        distinct_fingerprints, (max_distance + 1) // 2, cell_variants
    ).groupBy("depth", "cell")
    edges = cells.applyInArrow(
        lambda key, table: _find_cell_edges(key, table, max_distance), "a long, b long"
    ).distinct()
    return connected_components(distinct_fingerprints, edges, "group", "size").drop(
        "size"
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return ``key, fingerprint`` per document, and the component's smallest key (``first``) per fingerprint."""
    if shingle_words < 1 or not 0 <= max_distance <= 8:
        raise ValueError(
            "a shingle needs a word, and balls are too large for distances over 8"
        )

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return [np.frombuffer(packed, dtype="<i8")]

    keyed_docs = docs.select(
        document_join_key(id_column, text_column).alias("key"),
        sanitize_text(text_column).alias("text"),
    )
    fingerprints = materialize(
        with_computed(
            keyed_docs,
            col("text"),
            compute_fingerprints,
            "fingerprint long",
            keep=["key"],
        )
    )
    nulls_last_key = struct(col("key.id").isNull().alias("unnamed"), "key")
    min_keys = fingerprints.groupBy("fingerprint").agg(
        F.min(nulls_last_key).alias("first")
    )
    members = materialize(
        min_keys.join(cluster_fingerprints(fingerprints, max_distance), "fingerprint")
    )
    canonical_keys = members.groupBy("group").agg(F.min("first")["key"].alias("first"))
    return fingerprints, lookup(members.drop("first"), canonical_keys, ["group"]).drop(
        "group"
    )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of ``shingle_words`` words, or the
    whole text if shorter, is hashed with XXH64 (seed 42). A fingerprint bit is set if it is set in more than half
    of the hashes; ties give 0. Fingerprints are linked if their Hamming distance is at most ``max_distance``.

    Null, empty and blank texts have fingerprint 0 and are linked like any other, and long texts are not truncated.
    Returns one row per input row, including duplicates. Rows with a null id are assigned to a component, but
    ``component_id`` is null only if all its ids are null. Other columns are ignored, and empty input produces
    empty output.
    """
    fingerprints, canonical_keys = _cluster_documents(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return lookup(fingerprints, canonical_keys, ["fingerprint"]).select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`simhash_components` component, with all its columns.

    Ties on id are broken by the text hash, then arbitrarily. The documents are joined only to the keys of rows to
    drop, so they are not shuffled if Spark finds that list small enough to broadcast.
    """
    fingerprints, canonical_keys = _cluster_documents(
        docs, shingle_words, max_distance, id_column, text_column
    )
    key_counts = lookup(
        fingerprints.groupBy("key", "fingerprint").count(),
        canonical_keys,
        ["fingerprint"],
    )
    key_column = unique_column_name(docs, "key")
    is_canonical = col("key") == col("first")
    duplicate_keys = materialize(
        key_counts.filter(~is_canonical | (col("count") > 1))
        .select("key", is_canonical)
        .toDF(key_column, "one_stays")
    )

    keyed_docs = docs.withColumn(key_column, document_join_key(id_column, text_column))
    repeated_canonical_keys = duplicate_keys.filter("one_stays")
    deduplicated = keyed_docs.join(duplicate_keys, key_column, "left_anti")
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                repeated_canonical_keys, key_column, "left_semi"
            ).dropDuplicates([key_column])
        )
    return deduplicated.drop(key_column)
