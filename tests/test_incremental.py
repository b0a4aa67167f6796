"""Test that applying changes in shuffled, overlapping batches produces the same tables as a single batch."""

from __future__ import annotations

from shutil import copytree, ignore_patterns

import pytest
from pyspark.sql.functions import month

from starloom.jobs import JOBS
from starloom.operators.constraints import enforce_constraints
from starloom.operators.ranking import get_latest_rows
from starloom.plans.incremental import companies, merge, summary
from starloom.plans.incremental.links import SKILL_LINKS, store_links, sync_links
from starloom.plans.loading.dimensions import company_dimension
from starloom.plans.loading.populate import (
    QUARANTINED_LINKS,
    QUARANTINED_POSTINGS,
    populate,
    postings_with_skills,
)
from starloom.plans.postings import read_raw_postings, read_sources
from starloom.plans.repair.duplicates import repair_duplicates
from starloom.plans.schema import COMPANY_DIM, FACT, JOB_TITLE_DIM, STAR_TABLES
from starloom.sources.parquet import read_table
from starloom.sources.raw import (
    COMPANIES,
    COMPANY_CHANGES,
    FEED_SKILLS,
    JOB_POSTINGS,
    JOB_SKILLS,
    POSTING_FEED,
)
from starloom.sources.warehouse import Warehouse
from tests.support import (
    add_source_file,
    assert_matches_sql,
    make_change,
    make_company,
    make_delivery,
    make_df,
    links,
    make_posting,
    query,
    collect_sorted_rows,
    make_shuffled_batches,
    make_withdrawal,
)


def apply_in_batches(warehouse, source_dir, table, apply_batch) -> None:
    """Apply the table in two batches, then assert that a full replay publishes no new release."""
    for rows in make_shuffled_batches(source_dir, table, 2):
        with warehouse.transaction() as txn:
            apply_batch(txn, make_df(warehouse.spark, table, rows))
    release_before_replay = warehouse.latest()
    with warehouse.transaction() as txn:
        apply_batch(txn, read_table(warehouse.spark, source_dir, table))
    assert warehouse.latest() == release_before_replay


def test_feed_merge_updates_star_schema_and_preserves_constraints(
    spark, awkward, warehouse
):
    populate(warehouse, read_sources(spark, awkward))
    with warehouse.transaction() as txn:
        repair_duplicates(txn)
    skills = read_table(spark, awkward, FEED_SKILLS)
    apply_in_batches(
        warehouse,
        awkward,
        POSTING_FEED,
        lambda txn, feed: merge.merge_feed(txn, feed, skills),
    )
    release = warehouse.latest()
    assert_matches_sql(
        postings_with_skills(release, "original_posting"),
        merge.warehouse_feed_refresh,
        awkward,
    )
    enforce_constraints(release.read_all(STAR_TABLES))

    latest_df = get_latest_rows(
        read_table(spark, awkward, POSTING_FEED),
        ["job_id"],
        ["received_at", "delivery_id"],
    )
    active_df = latest_df.filter("NOT withdrawn")
    sources = read_sources(spark, awkward)
    postings, job_skills = (
        base_df.join(latest_df, "job_id", "left_anti").unionByName(
            updates_df.select(*base_df.columns)
        )
        for base_df, updates_df in [
            (sources.postings, active_df),
            (sources.links, active_df.join(skills, "delivery_id")),
        ]
    )
    rebuilt_warehouse = Warehouse(spark)
    populate(rebuilt_warehouse, sources._replace(postings=postings, links=job_skills))
    for quarantine in (QUARANTINED_POSTINGS, QUARANTINED_LINKS):
        assert (
            collect_sorted_rows(release.read(quarantine))
            == collect_sorted_rows(rebuilt_warehouse.read(quarantine))
            != []
        )
    with pytest.raises(
        ValueError, match="needs the skills"
    ), warehouse.transaction() as txn:
        merge.merge_feed(txn, make_df(spark, POSTING_FEED, []))


@pytest.mark.parametrize(
    "name, changes",
    [
        ("bridge_incremental_sync", POSTING_FEED),
        ("repost_flag_refresh", POSTING_FEED),
        ("monthly_summary_refresh", POSTING_FEED),
        ("company_overwrite_upsert", COMPANY_CHANGES),
    ],
)
def test_incremental_runs_match_single_full_run(
    spark, awkward, tmp_path, warehouse, name, changes
):
    source_dir = copytree(
        awkward,
        str(tmp_path / "arriving"),
        ignore=ignore_patterns(f"{changes.name}.parquet"),
    )
    for rows in make_shuffled_batches(awkward, changes, 3):
        add_source_file(source_dir, changes, rows)
        result = JOBS[name](spark, source_dir, warehouse.location)
    assert_matches_sql(result, JOBS[name], awkward)


def test_reinserted_link_keeps_its_surrogate_key(spark, example, warehouse):
    def sync_deliveries(*deliveries: dict) -> list[tuple]:
        add_source_file(example, POSTING_FEED, deliveries)
        return collect_sorted_rows(
            JOBS["bridge_incremental_sync"](spark, example, warehouse.location)
        )

    add_source_file(example, FEED_SKILLS, links({1: [9], 2: [1]}, owner="delivery_id"))
    assert sync_deliveries(make_delivery(1, "2023-04-01", make_posting(1))) == [
        (1, 1, "delete"),
        (1, 2, "delete"),
        (1, 9, "insert"),
    ]
    assert sync_deliveries(make_delivery(2, "2023-04-02", make_posting(1))) == [
        (1, 1, "keep"),
        (1, 2, "delete"),
    ]
    assert collect_sorted_rows(warehouse.read(SKILL_LINKS).filter("job_id = 1")) == [
        (1, 1, 1)
    ]


def test_merge_rewrites_only_affected_partitions_and_never_reuses_keys(
    spark, example, warehouse
):
    def merge_deliveries(*deliveries: dict) -> list[tuple]:
        add_source_file(example, POSTING_FEED, deliveries)
        return collect_sorted_rows(
            merge.fact_incremental_merge(spark, example, warehouse.location),
            "job_key",
            "job_id",
        )

    keys = merge_deliveries()
    initial_release = warehouse.latest()
    assert keys[-1] == (8, 8)
    assert merge_deliveries(make_withdrawal(2, "2024-01-05", 8)) == keys[:-1]
    stale_delivery = make_delivery(9, "2024-01-04", make_posting(8))
    new_delivery = make_delivery(
        3, "2024-01-04", make_posting(30, "2023-05-01", job_title="New")
    )
    assert merge_deliveries(stale_delivery, new_delivery) == [*keys[:-1], (9, 30)]

    release = warehouse.latest()
    assert release.paths(FACT, [202301, 202303, 202312]) == initial_release.paths(
        FACT, [202301, 202303]
    )
    assert collect_sorted_rows(release.read(JOB_TITLE_DIM)) == [
        *collect_sorted_rows(initial_release.read(JOB_TITLE_DIM)),
        (5, "New", "Engineer"),
    ]


def test_withdrawal_restores_duplicate_and_late_posting_is_flagged_original(
    spark, example, warehouse
):
    late_delivery = make_delivery(2, "2023-04-01", make_posting(30, "2023-02-01"))
    add_source_file(
        example, POSTING_FEED, [make_withdrawal(1, "2023-04-01", 3), late_delivery]
    )
    changes = merge.repost_flag_refresh(spark, example, warehouse.location)
    assert collect_sorted_rows(changes, "job_id", "status_before", "status_after") == [
        (2, "copy", "repost")
    ]
    fact_df = warehouse.read(FACT).filter("company_key = 1")
    assert collect_sorted_rows(fact_df, "job_id", "job_key", "original_posting") == [
        (2, 3, False),
        (4, 7, False),
        (30, 9, True),
    ]


def test_title_dimension_append_is_idempotent(spark, awkward, warehouse):
    merge.dimension_incremental_append(spark, awkward, warehouse.location)
    release_before_replay = warehouse.latest()
    assert (
        merge.dimension_incremental_append(spark, awkward, warehouse.location)
        .filter("is_new")
        .isEmpty()
    )
    assert warehouse.latest() == release_before_replay


def test_link_sync_applies_feed_changes(spark, awkward, warehouse):
    with warehouse.transaction() as txn:
        store_links(txn, read_table(spark, awkward, JOB_SKILLS))
    initial_release = warehouse.latest()
    skills = read_table(spark, awkward, FEED_SKILLS)
    expected = query(
        awkward,
        """SELECT job_id, skill_id FROM links ANTI JOIN posting_feed USING (job_id) UNION
           SELECT job_id, skill_id FROM latest_deliveries JOIN feed_skills USING (delivery_id) WHERE NOT withdrawn""",
    )
    apply_in_batches(
        warehouse,
        awkward,
        POSTING_FEED,
        lambda txn, feed: sync_links(txn, feed, skills),
    )
    assert collect_sorted_rows(
        warehouse.read(SKILL_LINKS), "job_id", "skill_id"
    ) == sorted(expected)

    warehouse.restore(initial_release)
    with warehouse.transaction() as txn:
        sync_links(txn, read_table(spark, awkward, POSTING_FEED), skills)
    before, after = (
        {row[1:]: row[0] for row in collect_sorted_rows(source.read(SKILL_LINKS))}
        for source in (initial_release, warehouse)
    )
    assert after.keys() == set(expected) and len(set(after.values())) == len(after)
    assert all(
        key == before[pair] if pair in before else key > len(before)
        for pair, key in after.items()
    )


def test_incremental_summary_matches_full_recompute(spark, awkward, warehouse):
    with warehouse.transaction() as txn:
        summary.store_summary(txn, read_raw_postings(spark, awkward))
    apply_in_batches(warehouse, awkward, POSTING_FEED, summary.refresh_summary)
    expected = query(
        awkward,
        """SELECT strftime(date_posted, '%Y/%m'), job_country, job_title_short,
                  count(*), count(salary_year_avg), coalesce(sum(salary_year_avg), 0)
           FROM merged GROUP BY ALL""",
    )
    assert collect_sorted_rows(warehouse.read(summary.MONTHLY_SUMMARY)) == sorted(
        expected
    )


def test_stale_company_change_does_not_overwrite_newer_change(
    spark, awkward, warehouse
):
    with warehouse.transaction() as txn:
        txn.write(COMPANY_DIM, company_dimension(spark, awkward))
    apply_in_batches(warehouse, awkward, COMPANY_CHANGES, companies.overwrite_companies)
    single_batch_df = companies.company_overwrite_upsert(spark, awkward).drop("action")
    assert collect_sorted_rows(warehouse.read(COMPANY_DIM)) == collect_sorted_rows(
        single_batch_df
    )


def test_company_history_is_independent_of_batching(spark, awkward, warehouse):
    with warehouse.transaction() as txn:
        companies.initialize_history(txn, read_table(spark, awkward, COMPANIES))
    apply_in_batches(warehouse, awkward, COMPANY_CHANGES, companies.extend_history)
    assert_matches_sql(
        warehouse.read(companies.COMPANY_HISTORY),
        companies.company_history_versions,
        awkward,
    )


def test_late_change_splits_history_and_turns_noop_change_into_version(
    spark, example, warehouse
):
    def apply_changes(*changes: dict) -> list[tuple]:
        add_source_file(example, COMPANY_CHANGES, changes)
        versions = companies.company_history_versions(
            spark, example, warehouse.location
        ).filter("company_id = 1")
        return collect_sorted_rows(
            versions.select(
                "version", "company_name", month("valid_to"), "company_version_key"
            )
        )

    first, last = apply_changes(
        make_change(1, "2023-05-01", make_company(1)),
        make_change(2, "2023-08-01", make_company(1, "Final")),
    )
    assert (first[:3], last[:3]) == ((1, "Example Ltd", 8), (2, "Final", None))
    updated_history = apply_changes(
        make_change(3, "2023-02-01", make_company(1, "Interim"))
    )
    assert [row[1:3] for row in updated_history] == [
        ("Example Ltd", 2),
        ("Interim", 5),
        ("Example Ltd", 8),
        ("Final", None),
    ]
    assert (updated_history[0][3], updated_history[-1][3]) == (first[3], last[3])


def test_late_arriving_company_resolves_placeholder_with_same_key(
    spark, example, warehouse
):
    def load_late_members() -> list[tuple]:
        members_df = companies.late_company_members(spark, example, warehouse.location)
        return collect_sorted_rows(
            members_df, "company_key", "resolved", "company_name"
        )

    add_source_file(
        example,
        JOB_POSTINGS,
        [make_posting(40, company_id=9), make_posting(41, company_id=None)],
    )
    assert load_late_members() == [(9, False, "Unknown")]
    assert collect_sorted_rows(warehouse.read(COMPANY_DIM))[2:] == [
        (9, *["Unknown"] * 4)
    ]
    add_source_file(
        example,
        COMPANY_CHANGES,
        [make_change(1, "2023-06-01", make_company(9, "Latecomer"))],
    )
    assert load_late_members() == [(9, True, "Latecomer")]
    assert warehouse.read(COMPANY_DIM).count() == 3
