"""Tests for duplicate repair and data quality audits on a persisted warehouse."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import expr, lit

from starloom.concurrency import run_concurrently
from starloom.errors import ReconciliationError
from starloom.jobs import JOBS
from starloom.operators import duplicates, joins, mutations
from starloom.operators.constraints import enforce_constraints
from starloom.plans.auditing import audit
from starloom.plans.auditing.reconciliation import warehouse_source_reconciliation
from starloom.plans.auditing.salaries import (
    salary_completeness_by_country,
    salary_ranges_by_country,
)
from starloom.plans.auditing.volume import (
    daily_volume,
    monthly_posting_counts,
    weekly_posting_counts,
)
from starloom.plans.incremental.merge import merge_feed
from starloom.plans.loading.facts import build_warehouse
from starloom.plans.postings import CONTENT_COLUMNS, read_sources
from starloom.plans.repair.duplicates import (
    DELETED_LINKS,
    DELETED_POSTINGS,
    deleted_link_report,
    repair_duplicates,
)
from starloom.plans.repair.relocation import repost_flag_relocation
from starloom.plans.reporting.flat_view import bi_postings_view, publish_flat_star
from starloom.plans.schema import (
    BRIDGE,
    FACT,
    JOB_PROFILE_DIM,
    JOB_TITLE_DIM,
    SKILLS_DIM,
    STAR_TABLES,
)
from starloom.plans.stored import read_stored_postings
from starloom.sources.raw import FEED_SKILLS, JOB_POSTINGS, POSTING_FEED
from starloom.sources.warehouse import Warehouse
from tests.support import (
    add_source_file,
    assert_matches_sql,
    make_company,
    make_delivery,
    make_df,
    make_posting,
    collect_sorted_rows,
    make_withdrawal,
    write_sources,
)
from tests.worked_example import POSTINGS, write_worked_example


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> str:
    return write_worked_example(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="module")
def as_loaded(spark, sources):
    warehouse = Warehouse(spark)
    with warehouse.transaction() as txn:
        build_warehouse(txn, read_sources(spark, sources))
    return warehouse.latest()


@pytest.fixture
def warehouse(spark, as_loaded) -> Warehouse:
    """Return the worked example warehouse, restored to its state after the initial load."""
    restored = Warehouse(spark, as_loaded.location)
    restored.restore(as_loaded)
    return restored


def repair(warehouse: Warehouse) -> dict:
    with warehouse.transaction() as txn:
        repair_duplicates(txn)
    return {
        table: collect_sorted_rows(warehouse.read(table))
        for table in (FACT, BRIDGE, DELETED_POSTINGS, DELETED_LINKS)
    }


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_repair_preserves_surrogate_keys_and_is_idempotent(
    warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    fact_rows = collect_sorted_rows(warehouse.read(FACT))
    bridge_rows = collect_sorted_rows(warehouse.read(BRIDGE))
    repaired = repair(warehouse)
    assert repaired[FACT] == [(*row, row[1] != 4) for row in fact_rows if row[1] > 2]
    assert (repaired[DELETED_LINKS], repaired[BRIDGE]) == (
        bridge_rows[:2],
        bridge_rows[2:],
    )
    assert collect_sorted_rows(deleted_link_report(warehouse.latest())) == [
        (1, 2, 1, 1, 0),
        (2, 2, 1, 1, 1),
    ]
    enforce_constraints(warehouse.latest().read_all(STAR_TABLES))
    assert repair(warehouse) == repaired


def test_repair_rolls_back_on_reconciliation_failure(warehouse, monkeypatch):
    before = warehouse.latest()
    monkeypatch.setattr(
        mutations,
        "delete_keys",
        lambda rows, keys: joins.anti_join(rows, keys.limit(1)),
    )
    with pytest.raises(
        ReconciliationError, match="remaining fact rows: expected 6, found 7"
    ):
        repair(warehouse)
    assert warehouse.latest() == before


def test_repost_flag_relocation_preserves_postings(spark, sources, warehouse):
    columns = ["job_key", "job_id", "date_posted", *CONTENT_COLUMNS]
    expected_rows = collect_sorted_rows(
        read_stored_postings(warehouse.latest(), columns).filter("job_id > 2")
    )
    initial_release_number = warehouse.latest().number
    for _ in range(2):
        members_df = repost_flag_relocation(spark, sources, warehouse.location)
        assert collect_sorted_rows(
            members_df, "job_profile_key", "original_posting", "postings"
        ) == [(1, False, 1), (2, True, 5)]
    release = warehouse.latest()
    assert release.number == initial_release_number + 1 and release.columns(
        FACT
    ) == list(FACT.columns)
    assert collect_sorted_rows(read_stored_postings(release, columns)) == expected_rows
    with pytest.raises(ValueError, match="junk dimension"):
        repair(warehouse)


def test_warehouse_audit_matches_raw_table_reports(spark, sources, warehouse):
    audit.warehouse_quality_audit(spark, sources, warehouse.location)
    reports = {
        audit.SALARY_COMPLETENESS: salary_completeness_by_country,
        audit.SALARY_RANGES: salary_ranges_by_country,
        audit.MONTHLY_COUNTS: monthly_posting_counts,
        audit.WEEKLY_COUNTS: weekly_posting_counts,
        audit.DAILY_COUNTS: daily_volume,
    }
    for table, job in reports.items():
        assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
            job(spark, sources)
        )


def test_audit_reports_all_violations_in_one_run(spark, sources, warehouse):
    with warehouse.transaction() as txn:
        fact_df = txn.read(FACT).filter("job_id != 4")
        invalid_keys_df = fact_df.filter("job_id = 8").withColumns(
            {"date_key": lit(19000101), "company_key": lit(None)}
        )
        txn.write(FACT, fact_df.union(invalid_keys_df))
        txn.append(JOB_PROFILE_DIM, txn.read(JOB_PROFILE_DIM))
        txn.write(
            JOB_TITLE_DIM, txn.read(JOB_TITLE_DIM).filter("job_title != 'Analyst'")
        )
        txn.write(SKILLS_DIM, txn.read(SKILLS_DIM).filter("skill_key != 1"))
    report_df = audit.warehouse_quality_audit(spark, sources, warehouse.location)
    assert report_df.count() == 35
    assert collect_sorted_rows(
        report_df.filter(
            "value > 0 AND check_name != 'row_count' AND subject NOT LIKE 'salary%'"
        )
    ) == [
        ("density", "company_key", 4),
        ("duplicate_groups", "any_day", 1),
        ("duplicate_groups", "job_id", 1),
        ("duplicate_groups", "same_day", 1),
        ("missing", "date_key", 1),
        ("orphans", "company_key", 1),
        ("orphans", "job_key", 1),
        ("orphans", "job_title_key", 2),
        ("orphans", "skill_key", 2),
        ("outlier_days", "-", 1),
        ("repeated_keys", "job_postings_fact", 1),
        ("repeated_keys", "job_profile_dim", 1),
    ]


def test_reconciliation_detects_missing_duplicate_and_misattributed_postings(
    spark, sources, warehouse
):
    repair(warehouse)
    with warehouse.transaction() as txn:
        merge_feed(
            txn,
            make_df(spark, POSTING_FEED, [make_withdrawal(1, "2024-01-01", 6)]),
            make_df(spark, FEED_SKILLS, []),
        )
        fact_df = txn.read(FACT).filter("job_id != 11")
        misattributed_df = fact_df.withColumn(
            "location_key", expr("IF(job_id = 4, 2, location_key)")
        )
        txn.write(FACT, misattributed_df.union(fact_df.filter("job_id = 8")))
    assert collect_sorted_rows(
        warehouse_source_reconciliation(spark, sources, warehouse.location)
    ) == [
        ("2023/01", 1, 0, 0, 0, 1, 0),
        ("2023/03", 5, 3, 2, 0, 1, 1),
        ("2023/12", 1, 2, 0, 0, 0, 1),
    ]


def test_flat_table_builds_from_repaired_warehouse_without_sources(sources, warehouse):
    repair(warehouse)
    assert_matches_sql(publish_flat_star(warehouse), bi_postings_view, sources)


def test_reporting_view_includes_all_source_postings_regardless_of_warehouse_state(
    spark, example, warehouse
):
    repair(warehouse)
    add_source_file(example, JOB_POSTINGS, [make_posting(50, company_id=77)])
    flat_df = bi_postings_view(spark, example, warehouse.location)
    assert collect_sorted_rows(flat_df.filter("job_id = 50"), "company_name") == [
        ("Unknown",)
    ]
    assert_matches_sql(flat_df, bi_postings_view, example)


@pytest.mark.parametrize(
    "module, name, broken, figures",
    [
        (
            duplicates,
            "repeated_groups",
            lambda original: lambda rows, key_columns: original(
                rows.limit(0), key_columns
            ),
            (6, 8),
        ),
        (
            mutations,
            "delete_keys",
            lambda original: lambda rows, keys: original(rows, keys.limit(1)),
            (6, 7),
        ),
        (
            duplicates,
            "duplicate_totals",
            lambda original: lambda rows, key_columns: original(
                rows.limit(0), key_columns
            ),
            (8, 6),
        ),
    ],
)
def test_delete_reconciliation_detects_wrong_expected_or_actual_count(
    spark, sources, monkeypatch, module, name, broken, figures
):
    monkeypatch.setattr(module, name, broken(getattr(module, name)))
    assert collect_sorted_rows(
        JOBS["delete_reconciliation"](spark, sources), "expected_rows", "actual_rows"
    ) == [figures]


SINGLE_CHECKS = """company_density densest_company_postings densest_company_countries duplicate_business_keys
    same_day_duplicate_groups duplicate_spans duplicate_span_summary same_day_delete_list delete_reconciliation"""


def test_individual_warehouse_checks_reflect_merged_feed(spark, warehouse, tmp_path):
    new_postings = [
        make_posting(job_id, "2023-06-01", company_id=2, job_country="Lemuria")
        for job_id in (30, 31)
    ]
    feed = [
        make_withdrawal(1, "2024-01-01", 1),
        *(make_delivery(row["job_id"], "2024-01-01", row) for row in new_postings),
    ]
    with warehouse.transaction() as txn:
        merge_feed(
            txn, make_df(spark, POSTING_FEED, feed), make_df(spark, FEED_SKILLS, [])
        )
    merged_sources = write_sources(
        tmp_path,
        job_postings=[*POSTINGS[1:], *new_postings],
        companies=[make_company(1), make_company(2, None)],
    )

    def assert_job_matches_sql(job) -> None:
        assert_matches_sql(
            job(spark, "no sources", warehouse.location), job, merged_sources
        )

    run_concurrently(
        spark,
        *[
            partial(assert_job_matches_sql, JOBS[name])
            for name in SINGLE_CHECKS.split()
        ],
    )
