"""Tests for persisted audit findings, dimension member lookups and the open jobs snapshot."""

from __future__ import annotations

from datetime import date

from starloom.cli import main
from starloom.plans.auditing import findings
from starloom.plans.incremental.merge import merge_feed
from starloom.plans.loading.facts import write_postings
from starloom.plans.postings import read_sources
from starloom.plans.reporting import lookups
from starloom.plans.reporting.open_jobs import (
    OPEN_JOBS,
    daily_open_jobs,
    open_jobs_daily_snapshot,
)
from starloom.plans.schema import BRIDGE, DATE_DIM, FACT
from starloom.sources.raw import FEED_SKILLS, JOB_POSTINGS, JOB_SKILLS, POSTING_FEED
from starloom.sources.warehouse import Warehouse
from tests.support import (
    make_delivery,
    make_df,
    links,
    make_posting,
    rows_moved,
    collect_sorted_rows,
    make_withdrawal,
)


def test_findings_reflect_current_star_schema_without_modifying_it(
    spark, example, warehouse
):
    assert collect_sorted_rows(
        findings.warehouse_findings_review(spark, example, warehouse.location)
    ) == [
        (1, "Arcadia", "Example Ltd", 4, 4, 1, 2, 1, 1, 21, 21.0),
        (2, "Arcadia", "Unknown", 3, 4, 0, 0, 0, 0, None, None),
        (2, "Unknown", "Unknown", 1, 4, 0, 0, 0, 0, None, None),
    ]
    release = warehouse.latest()
    assert collect_sorted_rows(
        release.read(findings.DELETE_LIST), "job_id", "kept_job_id"
    ) == [(1, 3), (2, 3)]
    assert collect_sorted_rows(
        release.read(findings.SAME_DAY_GROUPS), "date_key", "occurrences"
    ) == [(20230301, 3)]
    assert collect_sorted_rows(release.read(findings.DENSEST_POSTINGS), "job_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(release.read(findings.SPAN_SUMMARY)) == [
        (21, 21, 21, 21.0, 21.0)
    ]
    assert release.read(findings.REPEATED_JOB_IDS).isEmpty()

    with warehouse.transaction() as txn:
        merge_feed(
            txn, make_df(spark, POSTING_FEED, [make_withdrawal(1, "2023-06-01", 3)])
        )
    merged_release = warehouse.latest()
    findings.warehouse_findings_review(spark, example, warehouse.location)
    release = warehouse.latest()
    assert collect_sorted_rows(
        release.read(findings.DELETE_LIST), "job_id", "kept_job_id"
    ) == [(1, 2)]
    assert collect_sorted_rows(release.read(findings.DENSEST_COUNTRIES)) == [
        (2, "Arcadia", 3),
        (2, "Unknown", 1),
    ]
    assert all(
        name.startswith("findings_")
        for name in release.tables
        if release.tables[name] != merged_release.tables[name]
    )


def test_lookups_accept_any_member_and_reflect_merged_feed(
    spark, example, warehouse, capsys
):
    def find_job_ids(dimension: str, *member: object) -> list[int]:
        return [
            job_id
            for (job_id,) in collect_sorted_rows(
                lookups.find_member_rows(warehouse.latest(), dimension, member),
                "job_id",
            )
        ]

    sources = read_sources(spark, example)
    with warehouse.transaction() as txn:
        write_postings(txn, sources.postings, sources.links)
    main(["sort", "--warehouse", warehouse.location])
    assert find_job_ids("skill", 2) == [1, 4] and find_job_ids(
        "channel", "Unknown"
    ) == [5, 6]
    assert find_job_ids("location", "Unknown", "Harbour Town", "North") == [11]
    assert (
        find_job_ids("skill", 77)
        == find_job_ids("channel", "via Nowhere")
        == find_job_ids("title", "Scientist", "Engineer")
        == []
    )
    main(
        [
            "find",
            "profile",
            "year",
            "false",
            "false",
            "false",
            "Permanent",
            "--warehouse",
            warehouse.location,
        ]
    )
    assert "Analyst" in capsys.readouterr().out

    feed = [
        make_withdrawal(1, "2023-06-01", 4),
        make_delivery(2, "2023-06-01", make_posting(30, job_via=None)),
    ]
    with warehouse.transaction() as txn:
        merge_feed(
            txn,
            make_df(spark, POSTING_FEED, feed),
            make_df(spark, FEED_SKILLS, links({2: [2]}, "delivery_id")),
        )
    assert find_job_ids("skill", 2) == [1, 30] and find_job_ids(
        "channel", "Unknown"
    ) == [5, 6, 30]


def test_rare_member_lookup_skips_most_rows(spark, warehouse):
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", "500")
    rare_values = {
        "job_title": "Diver",
        "job_location": "Reef",
        "job_via": "via Bottle",
        "salary_rate": "week",
    }
    # Each rare value recurs every 400 postings, so it appears in every Parquet page when rows are sorted by time.
    postings = [
        make_posting(job_id, **dict(list(rare_values.items())[job_id % 400 :][:1]))
        for job_id in range(20_000)
    ]
    skill_links = links(
        {job_id: [1, 3, 5] if job_id % 10_000 else [2] for job_id in range(20_000)}
    )
    with Warehouse(session, warehouse.location).transaction() as txn:
        write_postings(
            txn,
            make_df(session, JOB_POSTINGS, postings),
            make_df(session, JOB_SKILLS, skill_links),
        )
        lookups.write_lookup_copies(txn)
    release = warehouse.latest()
    for dimension in lookups.MEMBER_COLUMNS:
        member = lookups.most_and_least_common_members(release, dimension)["rarest"]
        with rows_moved(spark) as metrics:
            assert len(
                lookups.find_member_rows(release, dimension, member).collect()
            ) == (2 if dimension == "skill" else 50)
        assert (
            0
            < metrics["read"]
            < release.read(BRIDGE if dimension == "skill" else FACT).count() / 10
        ), dimension


def test_daily_open_jobs_tracks_group_changes_closures_and_reopenings(spark):
    postings = [
        make_posting(1, "2022-05-01"),
        make_posting(1, "2023-01-02"),
        make_posting(1, "2023-01-02", job_country=None),
        make_posting(2, None),
    ]
    feed = [
        # The job stays in one of its two groups, is withdrawn by the later of two deliveries, then reopens with a future posting date.
        make_delivery(1, "2023-01-03 10:00", make_posting(1, "2023-01-01")),
        make_delivery(2, "2023-01-04 10:00", make_posting(1, "2023-01-01")),
        make_withdrawal(3, "2023-01-04 10:00", 1),
        make_delivery(4, "2023-01-05 10:00", make_posting(1, "2023-01-06")),
        make_withdrawal(5, "2023-01-08", 1),
    ]
    input_dfs = make_df(spark, JOB_POSTINGS, postings), make_df(
        spark, POSTING_FEED, feed * 2
    )
    snapshot_df = daily_open_jobs(*input_dfs, date(2023, 1, 1), date(2023, 1, 7)).drop(
        "job_title_short"
    )
    assert [
        (day.day, *values) for day, *values in collect_sorted_rows(snapshot_df)
    ] == [
        (1, "Arcadia", 1, 1, 0),
        (2, "Arcadia", 1, 0, 0),
        (2, "Unknown", 1, 1, 0),
        (3, "Arcadia", 1, 0, 0),
        (3, "Unknown", 0, 0, 1),
        (4, "Arcadia", 0, 0, 1),
        (6, "Arcadia", 1, 1, 0),
        (7, "Arcadia", 1, 0, 0),
    ]


def test_snapshot_is_idempotent_and_stays_within_date_dimension(
    spark, example, warehouse
):
    first_run, second_run = (
        collect_sorted_rows(
            open_jobs_daily_snapshot(spark, example, warehouse.location)
        )
        for _ in range(2)
    )
    assert first_run == second_run
    date_keys = collect_sorted_rows(warehouse.read(DATE_DIM), DATE_DIM.primary_key)
    assert len(date_keys) == 366 and set(
        collect_sorted_rows(warehouse.read(OPEN_JOBS), "date_key")
    ) == set(date_keys[1:])
