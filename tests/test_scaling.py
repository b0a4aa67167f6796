"""Tests that shuffle volume and task size stay bounded on large tables, using row counts from Spark task metrics."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from starloom import sizing
from starloom.operators import integrity, joins, profiling
from starloom.plans.exploration import profile
from starloom.plans.incremental.links import SKILL_LINKS, store_links, sync_links
from starloom.plans.learning import segments
from starloom.plans.loading.facts import write_postings
from starloom.plans.loading.populate import postings_with_skills
from starloom.plans.maintenance.consolidation import _rekey_bridge
from starloom.plans.masters import SKILL_MASTERS
from starloom.plans.repair.duplicates import DELETED_LINKS, repair_duplicates
from starloom.plans.schema import BRIDGE, COMPANY_DIM
from starloom.sources.raw import FEED_SKILLS, JOB_POSTINGS, JOB_SKILLS, POSTING_FEED
from tests.support import (
    make_delivery,
    make_df,
    links,
    make_posting,
    rows_moved,
    collect_sorted_rows,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_dense_links(spark, num_jobs: int, num_skills: int):
    return spark.range(0, num_jobs * num_skills, 1, 8).selectExpr(
        f"id div {num_skills} AS job_id", f"id % {num_skills} AS skill_id"
    )


@pytest.mark.parametrize("columns", [["key"], ["key", "tag"], ["tag", "key"]])
def test_bitmap_joins_match_standard_joins(spark, columns):
    values = [None, -(2**63), 2**63 - 1, *range(-300, 300)]
    pairs = [(value, tag) for value in values for tag in (None, "a")]
    df, keys_df = (
        spark.createDataFrame(data * 2, "key bigint, tag string")
        for data in (pairs, pairs[::5])
    )
    keys_df = keys_df.select(*columns)
    assert collect_sorted_rows(
        joins.bitmap_semi_join(df, keys_df)
    ) == collect_sorted_rows(joins.semi_join(df, keys_df))
    assert collect_sorted_rows(
        joins.bitmap_anti_join(df, keys_df)
    ) == collect_sorted_rows(joins.anti_join(df, keys_df))


def test_sync_does_not_shuffle_links_of_unaffected_jobs(spark, warehouse, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    feed_df = make_df(
        spark, POSTING_FEED, [make_delivery(1, "2023-04-01", make_posting(3))]
    )
    skills_df = make_df(spark, FEED_SKILLS, links({1: [5, 777]}, owner="delivery_id"))
    with settings(spark, NO_BROADCAST_CONF), rows_moved(
        spark
    ) as metrics, warehouse.transaction() as txn:
        store_links(txn, make_dense_links(spark, 600, 100))
        sync_links(txn, feed_df, skills_df)
    assert metrics["shuffled"] < 6000
    unchanged_links = [
        (i + 1, i // 100, i % 100) for i in range(60_000) if i // 100 != 3 or i == 305
    ]
    assert collect_sorted_rows(warehouse.read(SKILL_LINKS)) == [
        *unchanged_links,
        (60_001, 3, 777),
    ]


def load_dense_star(spark, warehouse) -> None:
    """Load 200 postings with 100 skills each. The first posting is a same-day duplicate of the last."""
    postings_df = make_df(
        spark,
        JOB_POSTINGS,
        [
            make_posting(job_id, job_title=f"Title {job_id % 199}")
            for job_id in range(200)
        ],
    )
    with warehouse.transaction() as txn:
        write_postings(txn, postings_df, make_dense_links(spark, 200, 100))


def test_load_does_not_reshuffle_after_assigning_surrogate_keys(spark, warehouse):
    with rows_moved(spark) as metrics:
        load_dense_star(spark, warehouse)
    assert metrics["shuffled"] < 5000
    assert collect_sorted_rows(warehouse.read(BRIDGE)) == [
        (i + 1, i // 100 + 1, i % 100) for i in range(20_000)
    ]


def test_rekey_bridge_deduplicates_links_with_bounded_partition_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    bridge_df = spark.range(20_000).selectExpr(
        "id AS skills_job_key", "id div 10 AS job_key", "id % 10 AS skill_key"
    )
    with warehouse.transaction() as txn:
        txn.write(BRIDGE, bridge_df)
        txn.write(SKILL_MASTERS, spark.createDataFrame([(9, 0)], SKILL_MASTERS.ddl))
    rekeyed_df = _rekey_bridge(warehouse.latest(), spark.range(1, 2000).toDF("job_key"))
    assert collect_sorted_rows(rekeyed_df) == [
        (i // 10, i % 10, i) for i in range(10, 20_000) if i % 10 != 9
    ]
    partition_sizes_df = (
        rekeyed_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in collect_sorted_rows(partition_sizes_df)) < 2000


def test_job_clustering_has_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(segments, "JOBS_PER_TASK", 100)
    jobs_df = spark.range(0, 1200, 1, 1).selectExpr(
        "id AS job_id", "array(id % 2, 2L) AS skills"
    )
    clustered_df = segments.cluster_jobs_by_skills(jobs_df, segments=2)
    partition_sizes_df = (
        clustered_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert collect_sorted_rows(partition_sizes_df, "count") == [(100,)] * 12
    assert collect_sorted_rows(clustered_df, "job_id", "squared_distance") == [
        (job_id, 0) for job_id in range(1200)
    ]


@pytest.mark.parametrize("repeats", [1, 10_000])
def test_duplicate_key_counts_are_exact_with_bounded_task_size(
    spark, monkeypatch, repeats
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4000)
    ids_df = spark.range(0, 40_001 + repeats, 1, 16).selectExpr(
        "IF(id > 40000, 77, id % 40000) AS id"
    )
    links_df = ids_df.selectExpr("id div 10 AS job_id", "id % 10 AS skill_id")
    with rows_moved(spark) as metrics:
        violations = collect_sorted_rows(
            integrity.find_primary_key_violations(
                {JOB_SKILLS: links_df}, {JOB_SKILLS: links_df.columns}
            )
        )
    assert violations == [("job_skills", "0/0", 2), ("job_skills", "7/7", repeats + 1)]
    assert metrics["busiest"] < 8000


def test_bridge_storage_is_under_three_bytes_per_row(spark, warehouse):
    bridge_df = spark.range(100_000).selectExpr(
        "id AS skills_job_key", "id div 10 AS job_key", "id % 10 AS skill_key"
    )
    with warehouse.transaction() as txn:
        paths = txn.write(BRIDGE, bridge_df).inputFiles()
    assert (
        sum(Path(path.removeprefix("file://")).stat().st_size for path in paths)
        < 300_000
    )


def make_incompressible_text(seed: int, length: int) -> str:
    """Generate seeded random hex text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(length // 2).hex()


def test_reading_postings_does_not_shuffle_small_dimension_text(spark, warehouse):
    location = make_incompressible_text(0, 40_000)
    postings = [
        make_posting(
            job_id,
            job_title=make_incompressible_text(job_id, 4000),
            job_location=location,
        )
        for job_id in range(1, 201)
    ]
    with warehouse.transaction() as txn:
        write_postings(
            txn, make_df(spark, JOB_POSTINGS, postings), make_dense_links(spark, 201, 2)
        )
        txn.create(COMPANY_DIM)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}), rows_moved(
        spark
    ) as metrics:
        actual_rows = collect_sorted_rows(
            postings_with_skills(warehouse.latest()),
            "job_id",
            "job_title",
            "job_location",
            "skill_keys",
        )
    assert actual_rows == [
        (row["job_id"], row["job_title"], location, [0, 1]) for row in postings
    ]
    assert metrics["shuffled_bytes"] < len(postings) * len(location) / 3


def test_profile_shuffles_text_only_for_candidate_duplicates(spark):
    rows = [
        make_posting(job_id, job_title=make_incompressible_text(job_id % 199, 4000))
        for job_id in range(200)
    ]
    postings_df = make_df(spark, JOB_POSTINGS, rows)
    with rows_moved(spark) as metrics:
        duplicates = collect_sorted_rows(profile._duplicate_rows(postings_df))
    assert len(duplicates) == 1 and duplicates == collect_sorted_rows(
        profiling.duplicate_rows(postings_df, ["job_id"])
    )
    assert metrics["shuffled_bytes"] < len(rows) * 4000 / 10


def test_repair_does_not_shuffle_retained_links(spark, warehouse):
    load_dense_star(spark, warehouse)
    original_links = collect_sorted_rows(warehouse.read(BRIDGE))
    with rows_moved(spark) as metrics, warehouse.transaction() as txn:
        repair_duplicates(txn)
    assert metrics["shuffled"] < 5000
    assert (
        collect_sorted_rows(warehouse.read(DELETED_LINKS)),
        collect_sorted_rows(warehouse.read(BRIDGE)),
    ) == (original_links[:100], original_links[100:])
