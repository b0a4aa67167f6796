"""Tests for load job output and behavior on reruns, validation failures and interruptions."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from starloom.cli import main
from starloom.errors import ConstraintViolationError, SchemaMismatchError
from starloom.operators import joins
from starloom.operators.integrity import row_counts
from starloom.operators.star import drill_through
from starloom.operators.temporal import count_unknown_member_rows
from starloom.plans.auditing.audit import AUDIT_REPORT
from starloom.plans.exploration.profile import PROFILE_REPORT
from starloom.plans.loading.end_to_end import STAGES, build_summary, run_build
from starloom.plans.loading.facts import warehouse_clustered_write, write_postings
from starloom.plans.loading.gate import VIOLATIONS, get_staging_warehouse, strict_load
from starloom.plans.loading.populate import (
    QUARANTINED_LINKS,
    QUARANTINED_POSTINGS,
    populate,
)
from starloom.plans.loading.rejects import (
    REJECTED_LINKS,
    REJECTED_POSTINGS,
    warehouse_load_rejects,
)
from starloom.plans.postings import SALARY_COLUMNS, read_raw_postings, read_sources
from starloom.plans.repair.duplicates import repair_duplicates
from starloom.plans.schema import BRIDGE, FACT, LOAD_YEAR, STAR_TABLES
from starloom.plans.stored import read_star, read_load_window
from starloom.sources.raw import COMPANIES, JOB_POSTINGS, JOB_SKILLS
from starloom.sources.warehouse import Warehouse
from tests.support import (
    add_source_file,
    make_company,
    make_df,
    links,
    nulls_last,
    make_posting,
    collect_sorted_rows,
    settings,
    arrow_to_tuples,
)

INVALID_POSTINGS = {
    "missing_company": make_posting(20, company_id=None),
    "unknown_company": make_posting(21, company_id=77, job_title_short="x" * 256),
    "long_title": make_posting(22, job_title_short="x" * 256),
}


def add_invalid_records(source_dir: str) -> None:
    add_source_file(source_dir, JOB_POSTINGS, INVALID_POSTINGS.values())
    add_source_file(source_dir, JOB_SKILLS, links({4: [55], 20: [55]}))


def collect_star_tables(release) -> dict:
    return {
        table.name: collect_sorted_rows(release.read(table)) for table in STAR_TABLES
    }


def test_rerun_quarantines_invalid_rows_and_produces_same_tables(
    spark, example, warehouse
):
    populate(warehouse, read_sources(spark, example))
    baseline = collect_star_tables(warehouse.latest())
    assert [len(rows) for rows in baseline.values()] == [366, 2, 2, 4, 2, 1, 2, 8, 4]

    add_invalid_records(example)
    populate(warehouse, read_sources(spark, example))
    assert collect_star_tables(warehouse.latest()) == baseline
    assert collect_sorted_rows(
        warehouse.read(QUARANTINED_POSTINGS), "job_id", "reason"
    ) == list(enumerate(INVALID_POSTINGS, 20))
    assert collect_sorted_rows(warehouse.read(QUARANTINED_LINKS)) == [
        (4, 55, "unknown_skill")
    ]


def test_primary_key_violation_publishes_nothing(spark, example, warehouse):
    add_source_file(example, COMPANIES, [make_company(1, "Twin")])
    with pytest.raises(ConstraintViolationError, match="company_dim.company_key"):
        populate(warehouse, read_sources(spark, example))
    assert warehouse.latest().tables == {}


def test_strict_load_publishes_valid_data_and_keeps_last_release_on_violations(
    spark, example, warehouse
):
    assert strict_load(warehouse, read_sources(spark, example))
    published = warehouse.latest()
    add_invalid_records(example)
    assert not strict_load(warehouse, read_sources(spark, example))
    assert warehouse.latest() == published and warehouse.read(FACT).count() == 8
    assert collect_sorted_rows(
        get_staging_warehouse(warehouse).read(VIOLATIONS), "rule", "column_name"
    ) == [
        *[("bridge_foreign_key", "skill_key")] * 2,
        ("fact_foreign_key", "company_key"),
        ("not_null", "company_key"),
        ("title_length", "job_title_short"),
    ]


def test_rejected_rows_keep_all_source_columns(spark, example, warehouse):
    add_invalid_records(example)
    warehouse_load_rejects(spark, example, warehouse.location)
    expected = [
        (*row, reason)
        for row, reason in zip(
            collect_sorted_rows(
                make_df(spark, JOB_POSTINGS, INVALID_POSTINGS.values())
            ),
            INVALID_POSTINGS,
        )
    ]
    assert (
        collect_sorted_rows(warehouse.read(REJECTED_POSTINGS).filter("job_id >= 20"))
        == expected
    )
    assert collect_sorted_rows(warehouse.read(REJECTED_LINKS)) == [
        (4, 55, "unknown_skill"),
        (7, 1, "job_not_loaded"),
        (20, 55, "job_not_loaded"),
        (99, 1, "unknown_job"),
    ]


def assert_disjoint_sorted_files(release) -> None:
    for table in (FACT, BRIDGE):
        arrow_tables = [
            pq.ParquetFile(path.removeprefix("file://")).read()
            for path in release.read(table).inputFiles()
        ]
        keys_per_file = sorted(
            [
                nulls_last(row)
                for row in arrow_to_tuples(arrow_table.select(table.layout.sort_by))
            ]
            for arrow_table in arrow_tables
        )
        assert len(keys_per_file) > 16
        assert [
            (a, b)
            for a, b in pairwise(key for keys in keys_per_file for key in keys)
            if a >= b
        ] == []


def test_files_have_disjoint_sorted_ranges_and_month_filter_prunes_partitions(
    spark, data_dir, warehouse, monkeypatch, capsys
):
    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, many_partitions_conf):
        warehouse_clustered_write(spark, data_dir, warehouse.location)
        release = warehouse.latest()
        assert_disjoint_sorted_files(release)
        for broadcast_limit in (0, 1_000_000):
            monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
            with warehouse.transaction() as draft:
                repair_duplicates(draft)
            assert_disjoint_sorted_files(warehouse.latest())
            warehouse.restore(release)

    february_df = release.read(FACT, folders=[202302])
    assert all("/month=202302/" in path for path in february_df.inputFiles())
    assert collect_sorted_rows(february_df) == collect_sorted_rows(
        release.read(FACT).filter("date_key BETWEEN 20230201 AND 20230228")
    )
    # Corrupt the other months' files so the queries below fail unless those partitions are pruned.
    for path in set(release.read(FACT).inputFiles()) - set(february_df.inputFiles()):
        Path(path.removeprefix("file://")).write_bytes(b"not Parquet")
    drill_through_df = drill_through(
        read_star(release), ["job_key"], col("month") == 202302
    )
    assert collect_sorted_rows(drill_through_df) == collect_sorted_rows(
        february_df, "job_key"
    )
    main(
        [
            "sql",
            f"SELECT count(job_id) FROM {FACT.name} WHERE month = 202302",
            "--warehouse",
            warehouse.location,
        ]
    )
    assert str(february_df.count()) in capsys.readouterr().out


def test_stopped_build_restarts_on_request_or_source_change(spark, example, warehouse):
    assert run_build(warehouse, example, stop_after="profile") == ["profile"]
    assert (
        run_build(warehouse, example, stop_after="dimensions", restart=True)
        == list(STAGES)[:3]
    )
    add_source_file(
        example, JOB_POSTINGS, [make_posting(50, job_title="Never seen before")]
    )
    assert run_build(warehouse, example) == list(STAGES)
    assert {(FACT.name, 9, 7, 1), ("job_title_dim", 5, 5, 0)} <= set(
        collect_sorted_rows(build_summary(warehouse.latest()))
    )


def test_wider_decimal_salaries_load_when_type_is_configured(
    spark, example, warehouse, tmp_path
):
    exact_salary = Decimal("12345678901234567890.123456")
    wide_df = read_raw_postings(spark, example).withColumns(
        dict.fromkeys(SALARY_COLUMNS, lit(exact_salary).cast("decimal(30,6)"))
    )
    wide_df.write.parquet(str(tmp_path / "job_postings.parquet"))
    with pytest.raises(SchemaMismatchError, match="salary_year_avg"):
        read_raw_postings(spark, str(tmp_path))
    session = spark.newSession()
    session.conf.set("spark.starloom.salaryType", "DECIMAL(30, 6)")
    with Warehouse(session, warehouse.location).transaction() as draft:
        write_postings(draft, read_raw_postings(session, str(tmp_path)))
    assert (
        collect_sorted_rows(warehouse.read(FACT), *SALARY_COLUMNS)
        == [(exact_salary, exact_salary)] * 8
    )


def test_build_resumes_from_failed_stage_and_publishes_atomically(
    spark, example, warehouse, monkeypatch
):
    def fail_after_write(draft, sources, window):
        draft.append(FACT, draft.read(FACT))
        raise InterruptedError

    populate(warehouse, read_sources(spark, example))
    previous = warehouse.latest()
    inclusive_window = replace(LOAD_YEAR, whole_last_day=True, keep_undated=True)
    assert run_build(warehouse, example, inclusive_window, stop_after="schema") == [
        "profile",
        "schema",
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(STAGES, "bridge", fail_after_write)
        run_build(warehouse, example, inclusive_window)
    assert warehouse.latest() == previous

    assert run_build(warehouse, example, inclusive_window) == [
        "bridge",
        "repair",
        "audit",
    ]
    release = warehouse.latest()
    summary = {
        name: counts for name, *counts in collect_sorted_rows(build_summary(release))
    }
    assert (summary[FACT.name], summary[BRIDGE.name]) == ([10, 8, 1], [4, 2, 0])
    assert collect_sorted_rows(
        count_unknown_member_rows(release.read(FACT), "date_key")
    ) == [(1,)]
    assert read_load_window(release) == inclusive_window
    assert release.notes["stages"]["fact"] == {
        FACT.name: 10,
        QUARANTINED_POSTINGS.name: 0,
    }
    report_counts_df = row_counts(release.read_all([PROFILE_REPORT, AUDIT_REPORT]))
    assert collect_sorted_rows(report_counts_df) == [
        ("audit_report", 35),
        ("profile_report", 25),
    ]
