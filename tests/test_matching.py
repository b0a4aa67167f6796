"""Tests for clustering, similarity matching and canonical titles, checked against brute-force references."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, sort_array

from starloom.operators import similarity
from starloom.operators.graph import connected_components
from starloom.operators.similarity import find_lower_id_matches
from starloom.plans.matching.identity import (
    company_identity_clusters,
    similar_posting_matches,
    vacancy_families,
)
from starloom.plans.matching.titles import title_canonical_forms
from tests.support import (
    make_company,
    make_posting,
    query,
    collect_sorted_rows,
    settings,
    write_sources,
)


def reference_connected_components(
    nodes: Iterable[int], groups: Iterable[Iterable[int]]
) -> list[tuple]:
    """Return (node, minimum node in its component, component size) for each node, computed by merging sets."""
    component_by_node = {node: {node} for node in nodes}
    for first, *others in groups:
        for other in others:
            smaller, larger = sorted(
                (component_by_node[first], component_by_node[other]), key=len
            )
            if smaller is not larger:
                larger |= smaller
                component_by_node |= dict.fromkeys(smaller, larger)
    min_nodes = {
        id(members): min(members)
        for members in {
            id(members): members for members in component_by_node.values()
        }.values()
    }
    return sorted(
        (node, min_nodes[id(members)], len(members))
        for node, members in component_by_node.items()
    )


def reference_similar_pairs(
    blocks: Iterable[Iterable[int]], item_sets: dict[int, set], threshold: Fraction
) -> dict[tuple, float]:
    pairs = (
        (job_id, other_id)
        for block in blocks
        for job_id in block
        for other_id in block
        if other_id < job_id
    )
    overlap_sizes = {
        (a, b): (len(item_sets[a] & item_sets[b]), len(item_sets[a] | item_sets[b]))
        for a, b in pairs
    }
    return {
        pair: intersection / union
        for pair, (intersection, union) in overlap_sizes.items()
        if intersection >= threshold * union
    }


def assert_one_valid_match_per_job(
    matches: list[tuple], valid_pairs: dict[tuple, float]
) -> None:
    assert [job_id for job_id, _, _ in matches] == sorted(
        {job_id for job_id, _ in valid_pairs}
    )
    assert all(
        valid_pairs[job_id, match_id] == score for job_id, match_id, score in matches
    )


def test_company_clusters(spark, data_dir):
    rows = query(data_dir, "SELECT company_id, name, link FROM companies")
    ids_by_match_key = defaultdict(list)
    for company_id, name, link in rows:
        normalized_name = re.sub(" +", " ", (name or "").lower()).strip(" ")
        if normalized_name not in ("", "unknown", "undisclosed employer"):
            ids_by_match_key["name", normalized_name].append(company_id)
        if link not in (None, "", "Unknown"):
            ids_by_match_key["link", link].append(company_id)
    assert collect_sorted_rows(
        company_identity_clusters(spark, data_dir)
    ) == reference_connected_components(
        [row[0] for row in rows], ids_by_match_key.values()
    )


def test_placeholders_and_non_breaking_spaces_do_not_create_matches(spark, tmp_path):
    companies = [
        make_company(1, " ÉCOLE  Ltd ", "a.example"),
        make_company(2, "école ltd", "b.example"),
        make_company(3, None, "b.example"),
        make_company(4, "école\u00a0ltd", "Unknown"),
        make_company(5, "Undisclosed  Employer", "Unknown"),
        make_company(6, "undisclosed employer", ""),
        make_company(7, "a.example", ""),
    ]
    result_df = company_identity_clusters(
        spark, write_sources(tmp_path, companies=companies)
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]


def test_vacancy_families(spark, data_dir):
    groups = query(
        data_dir,
        """SELECT list(job_id) FROM loaded GROUP BY advert
           UNION ALL SELECT list(job_id) FROM loaded WHERE company_id NOTNULL AND job_title <> 'Unknown'
           GROUP BY date_posted, company_id, job_location, job_title""",
    )
    expected = reference_connected_components(
        {job_id for (job_ids,) in groups for job_id in job_ids},
        [job_ids for (job_ids,) in groups],
    )
    assert collect_sorted_rows(vacancy_families(spark, data_dir)) == expected


def test_components_that_span_many_partitions(spark):
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(-1000, 1000)]
    hub_edges = [(2000, node) for node in range(2001, 3000)]
    random_edges = [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(600)
    ]
    edges = [*chain_edges, *hub_edges, *random_edges, *random_edges]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = connected_components(
            spark.range(-1000, 5000), edges_df, "lowest", "size"
        )
        assert collect_sorted_rows(components_df) == reference_connected_components(
            range(-1000, 5000), edges
        )


def test_similar_postings(spark, data_dir):
    skill_lists = query(
        data_dir,
        "SELECT job_id, list(skill_id) FROM links GROUP BY ALL HAVING count(*) >= 3",
    )
    skills_by_job = {job_id: set(skill_ids) for job_id, skill_ids in skill_lists}
    blocks = query(
        data_dir,
        """SELECT list(DISTINCT job_id) FROM job_postings
           WHERE company_id NOTNULL AND job_location NOTNULL AND job_title_short NOTNULL
           GROUP BY company_id, job_location, job_title_short""",
    )
    valid_pairs = reference_similar_pairs(
        [skills_by_job.keys() & job_ids for (job_ids,) in blocks],
        skills_by_job,
        Fraction(4, 5),
    )
    assert_one_valid_match_per_job(
        collect_sorted_rows(similar_posting_matches(spark, data_dir)), valid_pairs
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_no_false_negatives_across_set_sizes(spark, threshold):
    rng = random.Random(2)
    templates = [rng.sample(range(150), size) for size in [*range(3, 30), 45, 60, 90]]
    item_sets = {}
    for job_id in rng.sample(range(-400, 400), 500):
        template = rng.choice(templates)
        edit_counts = range(len(template) // 4 + 1)
        retained_items = rng.sample(template, len(template) - rng.choice(edit_counts))
        item_sets[job_id] = {
            *retained_items,
            *rng.sample(range(150), rng.choice(edit_counts)),
        }
    blocks = [
        [job_id for job_id in item_sets if job_id % 3 != block_id]
        for block_id in range(2)
    ]
    block_members_df = spark.createDataFrame(
        [
            (job_id, block_id)
            for block_id, block in enumerate(blocks)
            for job_id in block
        ]
    )
    item_sets_df = spark.createDataFrame(
        [(job_id, sorted(items)) for job_id, items in item_sets.items()]
    )
    matches = collect_sorted_rows(
        find_lower_id_matches(block_members_df, item_sets_df, threshold)
    )
    assert_one_valid_match_per_job(
        matches, reference_similar_pairs(blocks, item_sets, threshold)
    )


def test_large_sets_match_at_threshold_and_unrelated_pairs_are_pruned(spark):
    rng = random.Random(6)
    rows = []
    for overlap in range(16, 124):
        items = rng.sample(range(280), overlap + overlap // 4)
        split_index = rng.randint(overlap, len(items))
        rows += [
            (2 * overlap, sorted(items[:split_index])),
            (2 * overlap + 1, sorted(items[:overlap] + items[split_index:])),
        ]
    item_sets_df = spark.createDataFrame(rows, "id long, items array<long>")
    matches_df = find_lower_id_matches(
        item_sets_df.selectExpr("id", "0 AS block"), item_sets_df
    )
    assert collect_sorted_rows(matches_df, "id", "match_id") == [
        (job_id, job_id - 1) for job_id, _ in rows[1::2]
    ]

    unrelated_df = item_sets_df.filter("id % 2 = 0").withColumns(
        {"block_high": lit(0), "block_low": lit(0)}
    )
    signatures_df = similarity._partition_signatures(unrelated_df, Fraction(4, 5))
    ids_by_signature_df = signatures_df.groupBy("signature").agg(
        sort_array(collect_set("id")).alias("ids")
    )
    assert (
        ids_by_signature_df.filter("size(ids) > 1").select("ids").distinct().count()
        < 20
    )


@pytest.mark.parametrize("standing, own, needed", [(16, 8, 6), (20, 4, 2)])
def test_items_common_to_all_sets_do_not_inflate_candidate_count(
    spark, standing, own, needed
):
    rng = random.Random(7)
    item_lists = [sorted(rng.sample(range(standing, 280), own)) for _ in range(4000)]
    rows = [
        (job_id, 0, 0, [*range(standing), *items])
        for job_id, items in enumerate(item_lists)
    ]
    item_sets_df = spark.createDataFrame(
        rows, "id long, block_high long, block_low long, items array<long>"
    )
    candidates_df, _ = similarity._long_set_candidates(item_sets_df, Fraction(4, 5))
    subset_counts = Counter(
        subset for items in item_lists for subset in combinations(items, needed)
    )
    match_count = sum(math.comb(job_count, 2) for job_count in subset_counts.values())
    assert (
        candidates_df.agg(F.sum("members")).first()[0] or 0
    ) < 3 * match_count + len(item_lists) / 4


# Synthetic titles with deliberate noise and misspellings, keyed by expected canonical title.
TITLE_GROUPS = {
    "Warehouse Engineer": [
        "Warehouse Engineer",
        "WAREHOUSE  ENGINEER (hybrid)",
        "Engineer, Warehouse",
        "Ingénieur Entrepôt",
        "Inge\u0301nieur Entrepo\u0302t [Ref 1234]",
        "Warehouse\u00a0Engineer\u00a0in\u00a0Harbour Town",
        "Urgent: Warehouse Engineer II",
        "Warehouse Engineer\nApply today",
        "Warehouse Engineer great pay",
        *[f"Warehouse Engineer #{number}" for number in range(20)],
        "Warehouse Engineer" + " | work with a senior team" * 200,
    ],
    "Senior Warehouse Engineer": [
        "Sr. Warehouse Eng - Billing",
        "Warehouse Engineer (Senior)",
    ],
    "Engineer": ["Engineer, Billing", "engineer"],
    "Survey Researcher": ["Survey Researcher", "調査 Researcher"],
    "Data Engineer": [
        "Data Engineer",
        "Acme: Data Engineer",
        "Berlin - Data Engineer",
        "Data Engineer R12345",
    ],
    "Senior Data Engineer": ["Acme: Sr Data Engineer (Berlin)"],
    "Nurse": ["Nurse", "Acme: Nurse"],
    "Berlin Cook": ["Berlin - Cook"],
    "Data Analyst": ["Hiring now! Data Analyst"],
    "Cloud Architect": [
        "Hiring now! Cloud Architect",
        "Acme | Berlin | Apply today | Cloud Architect",
    ],
    **{
        f"{language} Developer": [f"{language} Developer"]
        for language in ("C", "C#", "C++")
    },
    **{f"{dimensions}d Artist": [f"{dimensions}D Artist"] for dimensions in (2, 3)},
    "Deep Sea Cable Repair Diver": [
        "Deep Sea Cable Repair Diver",
        "Deep Sea Cable Repair Diver wanted today",
        *[f"Deep Sea Cable Repair Diver #{number}" for number in range(20)],
    ],
    "12345": ["12345"],
    "": [""],
    "Unknown": ["Unknown"],
}


def test_title_variants_map_to_same_canonical_title(spark, tmp_path):
    expected = {
        title: canonical
        for canonical, titles in TITLE_GROUPS.items()
        for title in titles
    }
    postings = [
        make_posting(job_id, job_title=title)
        for job_id, title in enumerate([*expected, None])
    ]
    result_df = title_canonical_forms(
        spark, write_sources(tmp_path, job_postings=postings)
    )
    assert (
        dict(collect_sorted_rows(result_df, "job_title", "canonical_title")) == expected
    )
    groups = collect_sorted_rows(
        result_df.select("canonical_key", "canonical_title", "group_titles").distinct()
    )
    assert groups == [
        (key, canonical, len(TITLE_GROUPS[canonical]))
        for key, canonical in enumerate(sorted(TITLE_GROUPS), 1)
    ]


def test_canonical_titles_reduce_cardinality_without_mixing_roles(spark, data_dir):
    result_df = title_canonical_forms(spark, data_dir)
    key_by_title = dict(collect_sorted_rows(result_df, "job_title", "canonical_key"))
    postings = query(data_dir, "SELECT job_title, job_title_short FROM filled")
    assert result_df.agg(F.sum("postings")).first()[0] == len(postings)
    assert len(set(key_by_title.values())) < len(key_by_title) / 10

    role_counts = defaultdict(Counter)
    for title, role in postings:
        role_counts[key_by_title[title]][role] += 1
    assert sum(max(counts.values()) for counts in role_counts.values()) > 0.85 * len(
        postings
    )
