"""Tests for window rolls, member consolidation and salary type migration, using synthetic postings and hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from starloom.cli import main
from starloom.errors import (
    ConstraintViolationError,
    ReconciliationError,
    SchemaMismatchError,
    InvalidWarehouseStateError,
)
from starloom.plans.incremental.merge import merge_feed, warehouse_feed_refresh
from starloom.plans.loading.populate import QUARANTINED_LINKS, QUARANTINED_POSTINGS
from starloom.plans.maintenance import window
from starloom.plans.maintenance.consolidation import (
    consolidated_postings,
    warehouse_member_consolidation,
)
from starloom.plans.maintenance.migration import merge_wider_export, migrate_salaries
from starloom.plans.masters import COMPANY_MASTERS, SKILL_MASTERS
from starloom.plans.postings import SALARY_COLUMNS
from starloom.plans.repair.duplicates import (
    DELETED_LINKS,
    DELETED_POSTINGS,
    warehouse_duplicate_repair,
)
from starloom.plans.schema import (
    BRIDGE,
    COMPANY_DIM,
    DATE_DIM,
    FACT,
    JOB_TITLE_DIM,
    LOAD_YEAR,
    SKILLS_DIM,
)
from starloom.sources.parquet import salary_type
from starloom.sources.raw import FEED_SKILLS, JOB_POSTINGS, POSTING_FEED
from starloom.sources.warehouse import Draft
from tests.support import (
    add_source_file,
    make_company,
    make_delivery,
    make_df,
    links,
    make_posting,
    collect_sorted_rows,
    skill,
    make_withdrawal,
    write_sources,
)

WIDE_DECIMAL_TYPE = "decimal(38,18)"


def test_window_roll_archives_promotes_deduplicates_and_loads_only_new_days(
    spark, tmp_path, warehouse, monkeypatch
):
    postings = [
        # The original and its duplicate expire, so the first repost becomes the original.
        *[make_posting(job_id, "2023-01-10") for job_id in (1, 2)],
        make_posting(3, "2023-02-01"),
        make_posting(4, "2024-01-31"),
        make_posting(5, "2024-01-31 00:01"),
        # The rest of the old window's last day has a higher-ID duplicate of one stored row and a same-ID duplicate of another.
        make_posting(6, "2023-12-31", job_title="Cook"),
        make_posting(7, "2023-12-31 09:00", job_title="Cook"),
        *[
            make_posting(8, posted_at, job_title="Nurse")
            for posted_at in ("2023-12-31", "2023-12-31 09:00")
        ],
        make_posting(9, "2023-06-01", job_title="Pilot"),
    ]
    skills = links({1: [1], 2: [1, 2], 3: [1], 6: [3]})
    source_dir = write_sources(
        tmp_path / "raw", job_postings=postings, job_skills=skills
    )
    job_keys = dict(
        collect_sorted_rows(
            warehouse_duplicate_repair(spark, source_dir, warehouse.location),
            "job_id",
            "job_key",
        )
    )
    before = warehouse.latest()
    add_source_file(
        source_dir,
        JOB_POSTINGS,
        [
            make_posting(10, "2023-06-02"),
            make_posting(3, "2024-01-05", job_title="Diver"),
        ],
    )

    with monkeypatch.context() as patch, pytest.raises(
        ConstraintViolationError, match=DATE_DIM.name
    ):
        patch.setattr(
            window, "extend_calendar", lambda draft, days: draft.create(DATE_DIM)
        )
        window.warehouse_window_roll(spark, source_dir, warehouse.location)
    assert warehouse.latest() == before

    rolled_df = window.warehouse_window_roll(spark, source_dir, warehouse.location)
    assert collect_sorted_rows(
        rolled_df, "job_id", "state", "original_posting", "skill_count"
    ) == [
        (2, "archived", True, 2),
        (3, "added", True, 1),
        (3, "kept", True, 1),
        (4, "added", False, 0),
        (7, "added", True, 0),
        (8, "kept", True, 0),
        (9, "kept", True, 0),
    ]
    after = warehouse.latest()
    assert set(
        collect_sorted_rows(rolled_df.filter("state != 'added'"), "job_id", "job_key")
    ) < set(job_keys.items())
    assert collect_sorted_rows(after.read(DELETED_POSTINGS), "job_id") == [(6,)]
    assert collect_sorted_rows(after.read(DELETED_LINKS), "job_key", "skill_key") == [
        (job_keys[6], 3)
    ]
    assert after.read(DATE_DIM).count() == 365 + 31 + 1
    assert set(collect_sorted_rows(before.read(JOB_TITLE_DIM))) < set(
        collect_sorted_rows(after.read(JOB_TITLE_DIM))
    )
    assert after.paths(FACT, [202306]) == before.paths(FACT, [202306])

    same_window_args = ["--first-day", "2023-02-01", "--last-day", "2024-01-31"]
    main(
        [
            "roll",
            "--source",
            source_dir,
            "--warehouse",
            warehouse.location,
            *same_window_args,
        ]
    )
    assert warehouse.latest() == after
    with pytest.raises(InvalidWarehouseStateError, match="only move forward"):
        window.warehouse_window_roll(spark, source_dir, warehouse.location, LOAD_YEAR)


def test_window_roll_respects_earlier_merges_and_quarantines_invalid_rows(
    spark, tmp_path, warehouse
):
    source_dir = write_sources(
        tmp_path / "raw",
        job_postings=[
            make_posting(1),
            make_posting(2, "2024-01-02"),
            make_posting(3, "2024-01-03", company_id=9),
            make_posting(4),
        ],
        job_skills=links({1: [1], 2: [1]}),
        companies=[make_company(1)],
        skill_catalog=[skill(1), skill(2), skill(3)],
        posting_feed=[
            make_delivery(1, "2024-01-20", make_posting(1, "2024-01-09")),
            make_withdrawal(2, "2024-01-20", 2),
        ]
        * 2,
        feed_skills=links({1: [2, 3, 99]}, owner="delivery_id"),
    )
    warehouse_feed_refresh(spark, source_dir, warehouse.location)
    rolled_df = window.warehouse_window_roll(spark, source_dir, warehouse.location)
    assert collect_sorted_rows(
        rolled_df, "job_id", "date_posted", "original_posting", "skill_count"
    ) == [
        (1, date(2024, 1, 9), False, 2),
        (4, date(2023, 3, 1), True, 0),
    ]
    assert collect_sorted_rows(
        warehouse.read(QUARANTINED_POSTINGS), "job_id", "reason"
    ) == [(3, "unknown_company")]
    assert collect_sorted_rows(
        warehouse.read(QUARANTINED_LINKS), "job_id", "skill_id"
    ) == [(1, 99)]


def test_member_consolidation_is_transitive_and_later_merges_use_master_keys(
    spark, tmp_path, warehouse
):
    skill_names = {1: "SQL", 2: " sql ", 3: None, 4: "Unknown"}
    source_dir = write_sources(
        tmp_path / "raw",
        companies=[
            make_company(1, "Acme"),
            make_company(2, "ACME", "site"),
            make_company(3, "Other", "site"),
            make_company(4, None),
        ],
        skill_catalog=[
            {**skill(skill_id), "skills": name}
            for skill_id, name in skill_names.items()
        ],
        job_postings=[
            make_posting(1),
            *[make_posting(2, company_id=company_id) for company_id in (3, 2)],
            make_posting(3, "2023-04-01", company_id=3),
            make_posting(4, company_id=4),
        ],
        job_skills=links({1: [3], 2: [1, 2], 3: [2, 3, 4]}),
    )
    columns = (
        "job_id",
        "source_company_id",
        "company_key",
        "company_name",
        "original_posting",
        "skill_keys",
    )
    assert collect_sorted_rows(
        warehouse_member_consolidation(spark, source_dir, warehouse.location), *columns
    ) == [
        (2, 2, 1, "Acme", True, [1]),
        (3, 3, 1, "Acme", False, [1, 3, 4]),
        (4, 4, 4, "Unknown", True, []),
    ]
    release = warehouse.latest()
    assert collect_sorted_rows(release.read(COMPANY_MASTERS)) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
    ]
    assert collect_sorted_rows(release.read(SKILL_MASTERS)) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]
    assert collect_sorted_rows(release.read(COMPANY_DIM), "company_key") == [(1,), (4,)]
    assert collect_sorted_rows(release.read(SKILLS_DIM), "skill_key") == [
        (1,),
        (3,),
        (4,),
    ]
    main(["consolidate", "--warehouse", warehouse.location])
    assert warehouse.latest() == release

    feed = [
        make_withdrawal(1, "2023-06-01", 2),
        make_delivery(2, "2023-06-01", make_posting(5, "2023-05-01", company_id=3)),
    ]
    with warehouse.transaction() as draft:
        feed_skills_df = make_df(
            spark, FEED_SKILLS, links({2: [1, 2]}, owner="delivery_id")
        )
        merge_feed(draft, make_df(spark, POSTING_FEED, feed), feed_skills_df)
    merged_df = consolidated_postings(warehouse.latest()).filter("company_key = 1")
    assert collect_sorted_rows(merged_df, "job_id", *columns[-2:]) == [
        (1, True, [3]),
        (3, False, [1, 3, 4]),
        (5, False, [1]),
    ]


def test_salary_migration_is_lossless_and_atomic(
    spark, example, warehouse, monkeypatch
):
    warehouse_duplicate_repair(spark, example, warehouse.location)
    before = warehouse.latest()
    exact_salary = Decimal("100.000000000000000001")
    narrow_df = make_df(
        spark,
        POSTING_FEED,
        [make_delivery(1, "2023-06-01", make_posting(20, salary="5.25"))],
    )
    wide_df = narrow_df.withColumns(
        {
            "job_id": lit(21),
            **dict.fromkeys(SALARY_COLUMNS, lit(exact_salary).cast(WIDE_DECIMAL_TYPE)),
        }
    )
    empty_skills_df = make_df(spark, FEED_SKILLS, [])

    with pytest.raises(
        SchemaMismatchError, match="migrate the warehouse"
    ), warehouse.transaction() as draft:
        merge_feed(draft, wide_df, empty_skills_df)
    with pytest.raises(SchemaMismatchError, match="of the feed should be"):
        merge_wider_export(warehouse, narrow_df, WIDE_DECIMAL_TYPE, empty_skills_df)
    for lossy_type in ("decimal(38,0)", "decimal(38,33)"):
        with pytest.raises(SystemExit, match="cannot hold the salaries of 2 rows"):
            main(["migrate", lossy_type, "--warehouse", warehouse.location])
    with monkeypatch.context() as patch, pytest.raises(
        ReconciliationError
    ), warehouse.transaction() as draft:
        patch.setattr(
            draft, "write", lambda table, df: Draft.write(draft, table, df.fillna(0))
        )
        migrate_salaries(draft, WIDE_DECIMAL_TYPE)
    assert warehouse.latest() == before

    main(["migrate", "DECIMAL(38, 18)", "--warehouse", warehouse.location])
    migrated = warehouse.latest()
    assert migrated.number == before.number + 1 and migrated.paths(
        BRIDGE
    ) == before.paths(BRIDGE)
    for table in (FACT, DELETED_POSTINGS):
        assert migrated.types(table) == {
            **before.types(table),
            **dict.fromkeys(SALARY_COLUMNS, WIDE_DECIMAL_TYPE),
        }
        assert collect_sorted_rows(migrated.read(table)) == collect_sorted_rows(
            before.read(table)
        )

    with warehouse.transaction() as draft:
        merge_feed(draft, narrow_df, empty_skills_df)
    merged_df = merge_wider_export(
        warehouse, wide_df, WIDE_DECIMAL_TYPE, empty_skills_df
    ).filter("delivery_id = 1")
    assert collect_sorted_rows(merged_df, "job_id", "salary_year_avg") == [
        (20, Decimal("5.25")),
        (21, exact_salary),
    ]
    assert warehouse.latest().number == migrated.number + 2


@pytest.mark.parametrize(
    "unfit", ["double", "decimal(39,2)", "decimal(2,3)", "decimal(0,0)"]
)
def test_salary_type_must_be_valid_decimal(spark, unfit):
    with pytest.raises(SchemaMismatchError):
        salary_type(spark, unfit)
