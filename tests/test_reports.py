"""Tests for report output against hand-calculated values and guaranteed sort orders."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from starloom.concurrency import run_concurrently
from starloom.jobs import JOBS
from starloom.model import Table
from starloom.operators.integrity import row_counts
from starloom.sources.raw import COMPANY_CHANGES, JOB_SKILLS, POSTING_FEED
from tests.support import (
    add_source_file,
    make_change,
    make_company,
    make_delivery,
    links,
    parse_timestamp,
    make_posting,
    collect_sorted_rows,
    make_withdrawal,
    write_sources,
)

EXPECTED_ROWS = {
    "duplicate_span_summary": [(21, 21, 21, 21.0, 21.0)],
    "delete_reconciliation": [(8, 1, 3, 2, 6, 6, 1)],
    "same_day_delete_list": [
        (1, 1, date(2023, 3, 1), 3, 3),
        (2, 1, date(2023, 3, 1), 3, 3),
    ],
    "repost_intervals": [(4, date(2023, 3, 22), 1, 3, 3, 21, 21)],
    "salary_completeness": [(6, 2, Decimal("33.33"), 0, Decimal("0.00"))],
    "salary_ranges_by_country": [
        ("Arcadia", 100001, 100005, 100002, None, None, 5, 4, 4)
    ],
    "weekly_posting_counts": [(9, 3), (12, 1), (52, 2)],
    "channel_dimension": [(1, "Unknown"), (2, "via Board")],
    "densest_company_countries": [(1, "Arcadia", 4)],
    "bridge_orphans": [(7, 1, 0, 0, 7)],
}

SORT_KEYS = {
    "company_density": lambda row: -row.job_count,
    "densest_company_countries": lambda row: -row.job_count,
    "salary_completeness_by_country": lambda row: -row.pct_jobs_with_year_salary,
    "salary_ranges_by_country": lambda row: -row.range_year_salary_05_95_pct,
    "monthly_posting_counts": lambda row: row.month,
    "weekly_posting_counts": lambda row: row.week,
    "daily_volume": lambda row: row.date_posted,
    "source_duplicate_rows": lambda row: datetime.max
    - (row.job_posted_date or datetime.max),
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(spark, example, name):
    assert collect_sorted_rows(JOBS[name](spark, example)) == EXPECTED_ROWS[name]


def test_cube_subtotals_match_expected_values(spark, example):
    cube_df = JOBS["postings_cube"](spark, example)
    assert cube_df.count() == 16
    assert collect_sorted_rows(
        cube_df.filter(
            "job_title_short IS NULL AND year_quartal IS DISTINCT FROM '2023/Q4'"
        )
    ) == [
        ("Arcadia", None, "2023/Q1", 4, 0, 2, 100002.5),
        ("Arcadia", None, None, 5, 0, 2, 100002.5),
        ("Unknown", None, "2023/Q1", 1, 0, 1, None),
        ("Unknown", None, None, 1, 0, 1, None),
        (None, None, "2023/Q1", 5, 0, 2, 100002.5),
        (None, None, None, 6, 0, 2, 100002.5),
    ]


def test_skill_reports_match_expected_values(spark, example):
    # The original postings are 3, 5 and 6 (posted in March), plus 8 and 11 (no skills).
    add_source_file(example, JOB_SKILLS, links({5: [1, 2], 6: [1, 77]}))
    assert collect_sorted_rows(JOBS["top_skills_by_role"](spark, example)) == [
        ("Engineer", 1, 1, "skill 1", 3, 3 / 5),
        ("Engineer", 2, 2, "skill 2", 1, 1 / 5),
    ]
    assert collect_sorted_rows(JOBS["skill_salary_stats"](spark, example)) == [
        (1, "skill 1", 3, 2, 100002.5, 100002.5),
        (2, "skill 2", 1, 1, 100000.5, 100000.5),
    ]
    assert collect_sorted_rows(
        JOBS["skill_monthly_demand"](spark, example).filter("month IN (1, 3, 4)")
    ) == [
        (1, 1, 0, 0, 0, None),
        (1, 3, 3, 2.5, 1, 0),
        (1, 4, 0, 0, 0, 1),
        (2, 1, 0, 0, 0, None),
        (2, 3, 1, 0.5, 1 / 3, 0),
        (2, 4, 0, 0, 0, 1 / 3),
    ]


def test_feed_reports_match_expected_values(spark, example):
    reinstatement = make_delivery(2, "2023-04-02", make_posting(3))
    feed = [
        make_withdrawal(1, "2023-03-05", 3),
        reinstatement,
        reinstatement,
        make_withdrawal(3, "2023-04-01", 4),
    ]
    add_source_file(example, POSTING_FEED, feed)
    add_source_file(
        example,
        COMPANY_CHANGES,
        [
            make_change(1, "2023-03-09", make_company(2)),
            make_change(2, "2023-05-01", make_company(9)),
        ],
    )
    assert collect_sorted_rows(JOBS["company_month_drill_across"](spark, example)) == [
        (1, "2023/03", "Example Ltd", 4, 0, 0),
        (1, "2023/04", "Example Ltd", 0, 1, 0),
        (2, "2023/01", "Unknown", 1, 0, 0),
        (2, "2023/03", "Unknown", 2, 0, 1),
        (2, "2023/12", "Unknown", 1, 0, 0),
        (9, "2023/05", "Unknown", 0, 0, 1),
    ]
    assert collect_sorted_rows(
        JOBS["posting_lifecycle_snapshot"](spark, example).filter(
            "job_id IN (3, 4, 10)"
        )
    ) == [
        (
            3,
            parse_timestamp("2023-03-01 08:00"),
            1,
            parse_timestamp("2023-04-02"),
            True,
            None,
            None,
        ),
        (
            4,
            parse_timestamp("2023-03-22 09:00"),
            0,
            None,
            False,
            parse_timestamp("2023-04-01"),
            10,
        ),
        (10, None, 0, None, False, None, None),
    ]


def test_volume_drop_is_attributed_to_channels(spark, tmp_path):
    channels_by_day = {"2023-06-01": "AAAAAABBBC", "2023-06-02": "BCC"}
    postings = [
        make_posting(i, day, company_id=i, job_via=channel)
        for day, channels in channels_by_day.items()
        for i, channel in enumerate(channels)
    ]
    assert collect_sorted_rows(
        JOBS["volume_drop_channels"](
            spark, write_sources(tmp_path, job_postings=postings)
        )
    ) == [
        (date(2023, 6, 2), 1, "A", 6, 0, 6 / 8),
        (date(2023, 6, 2), 2, "B", 3, 1, 2 / 8),
        (date(2023, 6, 3), 1, "C", 2, 0, 2 / 3),
        (date(2023, 6, 3), 2, "B", 1, 0, 1 / 3),
    ]


@pytest.mark.parametrize("name", SORT_KEYS)
def test_report_rows_are_sorted(spark, awkward, name):
    sort_values = [SORT_KEYS[name](row) for row in JOBS[name](spark, awkward).collect()]
    assert len(set(sort_values)) > 1 and sort_values == sorted(sort_values)


def test_flat_table_is_published_as_view_and_refreshed_on_rebuild(
    spark, example, warehouse
):
    def publish_and_query_view() -> list[tuple]:
        JOBS["bi_postings_view"](spark, example, warehouse.location, view="flat")
        return collect_sorted_rows(
            spark.newSession().sql(
                "SELECT job_id, skill_names FROM flat WHERE size(skill_names) > 0"
            )
        )

    assert publish_and_query_view() == [(3, ["skill 1"]), (4, ["skill 2"])]
    add_source_file(example, JOB_SKILLS, links({4: [1]}))
    assert publish_and_query_view() == [(3, ["skill 1"]), (4, ["skill 1", "skill 2"])]


def test_concurrent_runs_can_publish_same_view(spark, example):
    run_concurrently(
        spark, *[lambda: JOBS["bi_postings_view"](spark, example, view="contested")] * 4
    )
    assert spark.table("contested").count() == 6


def test_profile_report_persists_detail_tables(spark, example, warehouse):
    JOBS["source_profile_report"](spark, example, warehouse.location)
    release = warehouse.latest()
    assert dict(
        collect_sorted_rows(row_counts(release.read_all(map(Table, release.tables))))
    ) == {
        "profile_report": 25,
        "profile_preview": 14,
        "profile_short_titles": 1,
        "profile_combinations": 2,
        "profile_duplicate_ids": 0,
        "profile_duplicate_rows": 1,
    }
