"""Test SimHash fingerprints and their connected components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from starloom.llm.queries import simhash_groups
from starloom.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    route_variants,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    read_parquet_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import nulls_last, collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *[f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def reference_groups(fingerprints: set[int], distance: int) -> list[set[int]]:
    groups = []
    for fingerprint in fingerprints:
        connected = [
            group
            for group in groups
            if any(
                ((fingerprint ^ member) % 2**64).bit_count() <= distance
                for member in group
            )
        ]
        groups = [group for group in groups if group not in connected] + [
            {fingerprint}.union(*connected)
        ]
    return groups


def test_groups_match_reference_on_generated_and_edge_case_documents(
    spark, data_dir, tmp_path
):
    normalization_docs = [
        (-3, "ÉCOLE Normale\x0bSUP"),
        (-2, "École normale sup"),
        (-1, "école normale sup"),
        (7000, "a\xa0b"),
    ]
    rows = [
        *read_parquet_rows(data_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCUMENTS,
        *normalization_docs,
        (None, "said twice"),
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    min_doc_ids = {}
    for group in reference_groups({value for _, value in fingerprints}, 4):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        min_doc_ids |= dict.fromkeys(group, min(ids, default=None))
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[value]) for doc_id, value in fingerprints
    ]
    assert collect_sorted_rows(
        simhash_groups(spark, write_corpus(tmp_path, documents=rows))
    ) == sorted(expected, key=nulls_last)


def make_clustered_fingerprints(distance: int) -> set[int]:
    """Generate one dense cluster, plus chains whose steps are at or just above the Hamming distance threshold."""
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = {flip_random_bits(2**63 + 5, rng.randint(0, 5)) for _ in range(300)}
    for _ in range(60):
        value = rng.getrandbits(64)
        values |= {
            value := flip_random_bits(value, distance + rng.randint(0, 1))
            for _ in range(6)
        }
    return {value - 2**63 for value in values}


@pytest.mark.parametrize(
    "distance, cell_variants", [(0, 100), (3, 1 << 21), (4, 30_000)]
)
def test_splitting_skewed_cells_preserves_connected_components(
    spark, distance, cell_variants
):
    fingerprints = make_clustered_fingerprints(distance)
    clusters_df = cluster_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        distance,
        cell_variants,
    )
    assert dict(collect_sorted_rows(clusters_df)) == {
        value: min(group)
        for group in reference_groups(fingerprints, distance)
        for value in group
    }


def test_routes_each_variant_once_within_cell_limit(spark):
    fingerprints = make_clustered_fingerprints(4)
    routed_df = route_variants(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        radius=2,
        cell_variants=30_000,
    )
    prefix_distance = "bit_count(shiftrightunsigned(fingerprint, 64 - depth) ^ cell)"
    suffix_bits = "(64 - depth)"
    variant_count = expr(
        f"1 + IF({prefix_distance} < 2, {suffix_bits}, 0) + IF({prefix_distance} < 1, {suffix_bits} * ({suffix_bits} - 1) div 2, 0)"
    )
    cell_sizes = collect_sorted_rows(
        routed_df.groupBy("depth", "cell").agg(F.sum(variant_count))
    )
    assert sum(size for *_, size in cell_sizes) == 2081 * len(fingerprints)
    assert (
        max(size for *_, size in cell_sizes) <= 30_000
        and len({depth for depth, *_ in cell_sizes}) > 1
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        make_df(
            spark,
            "documents",
            [*EDGE_CASE_DOCUMENTS, (9, "SAID  twice"), (None, "nameless")],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "key") == [
        (doc_id, "mine") for doc_id in (1, 4, 5, 6, 6, None)
    ]
