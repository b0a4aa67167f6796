"""Run all data quality checks on a stored warehouse and write one report. Findings never fail the audit."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.model import Table
from starloom.operators import integrity, temporal
from starloom.operators.duplicates import duplicate_groups
from starloom.operators.joins import anti_join
from starloom.operators.profiling import duplicate_keys, null_counts, value_counts
from starloom.operators.reshape import literal_rows
from starloom.plans.auditing.salaries import salary_coverage, salary_ranges
from starloom.plans.auditing.volume import outlier_days
from starloom.plans.loading.facts import build_warehouse
from starloom.plans.postings import SALARY_COLUMNS, read_sources
from starloom.plans.schema import FACT, FACT_DEDUP_SPEC, STAR_TABLES
from starloom.plans.stored import read_star, read_load_window
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Warehouse

AUDIT_REPORT = Table(
    "audit_report",
    {"check_name": "string", "subject": "string", "value": "bigint"},
    belongs_to=FACT,
)
SALARY_COMPLETENESS = Table("audit_salary_completeness", belongs_to=FACT)
SALARY_RANGES = Table("audit_salary_ranges", belongs_to=FACT)
MONTHLY_COUNTS = Table("audit_monthly_counts", belongs_to=FACT)
WEEKLY_COUNTS = Table("audit_weekly_counts", belongs_to=FACT)
DAILY_COUNTS = Table("audit_daily_counts", belongs_to=FACT)

# One row of the audit report: (check_name, subject, value).
Finding = tuple[str, str, int]


def _run_checks(
    spark: SparkSession, *checks: Callable[[], list[Finding]]
) -> list[Finding]:
    return [
        finding for findings in run_concurrently(spark, *checks) for finding in findings
    ]


def _check_structure(draft: Draft) -> list[Finding]:
    """Report row counts, duplicate primary keys and orphaned foreign keys.

    Violations are only counted for keys that the integrity stats flag as invalid.
    """
    tables = draft.read_all(STAR_TABLES)
    key_stats = integrity.compute_key_integrity_stats(tables)
    findings = []
    for table, df in tables.items():
        duplicate_count = (
            duplicate_keys(df, [table.primary_key]).count()
            if key_stats[table.name].has_repeats
            else 0
        )
        findings += [
            ("row_count", table.name, key_stats[table.name].rows),
            ("repeated_keys", table.name, duplicate_count),
        ]
        for column, parent in table.foreign_keys.items():
            orphan_count = 0
            if key_stats[parent.name].has_orphans:
                parent_keys = tables[parent].select(parent.primary_key).toDF(column)
                orphan_count = anti_join(df, parent_keys.dropna()).count()
            findings.append(("orphans", column, orphan_count))
    return findings


def _check_grain(fact: DataFrame) -> list[Finding]:
    top_company = integrity.count_rows_per_foreign_key(fact, "company_key").first()
    return [
        ("density", "company_key", top_company.job_count if top_company else 0),
        ("duplicate_groups", "job_id", duplicate_groups(fact, ["job_id"]).count()),
    ]


def _check_duplicates(adverts: DataFrame) -> list[Finding]:
    content_counts = adverts.groupBy(*FACT_DEDUP_SPEC.content).agg(
        F.sum("row_count").alias("row_count")
    )
    return [
        ("duplicate_groups", "same_day", adverts.filter("row_count > 1").count()),
        ("duplicate_groups", "any_day", content_counts.filter("row_count > 1").count()),
    ]


def _check_salaries(draft: Draft, adverts: DataFrame) -> list[Finding]:
    with_country = read_star(draft).describe(adverts, ["job_country"])
    salary_null_counts, *_ = run_concurrently(
        draft.spark,
        null_counts(adverts, SALARY_COLUMNS).first,
        lambda: draft.write(
            SALARY_COMPLETENESS, salary_coverage(with_country, by=["job_country"])
        ),
        lambda: draft.write(SALARY_RANGES, salary_ranges(with_country)),
    )
    return [
        ("missing", column, salary_null_counts[f"null_{column}"])
        for column in SALARY_COLUMNS
    ]


def _check_volume(draft: Draft, adverts: DataFrame) -> list[Finding]:
    period_aliases = {"date_posted_month": "month", "date_posted_calendar_week": "week"}
    calendar = (
        read_star(draft).dimensions["date_key"].withColumnsRenamed(period_aliases)
    )
    daily_counts = draft.write(
        DAILY_COUNTS,
        temporal.daily_volume(adverts, calendar, "date_key", "date_posted"),
    )
    count_by_period = partial(
        temporal.period_counts,
        daily_counts.filter("true_postings > 0"),
        calendar,
        "date_posted",
    )
    missing_dates, direction_counts, *_ = run_concurrently(
        draft.spark,
        temporal.count_unknown_member_rows(adverts, "date_key").first,
        temporal.count_outliers_by_direction(
            outlier_days(daily_counts, read_load_window(draft))
        ).collect,
        lambda: draft.write(
            MONTHLY_COUNTS, count_by_period("month", weight="true_postings")
        ),
        lambda: draft.write(
            WEEKLY_COUNTS, count_by_period("week", weight="true_postings")
        ),
    )
    return [
        ("missing", "date_key", missing_dates.row_count),
        *[
            ("outlier_days", direction, dict(direction_counts).get(direction, 0))
            for direction in "+-"
        ],
    ]


def _check_content(draft: Draft) -> list[Finding]:
    """Run the duplicate, salary and volume checks on fact row counts grouped by content and day."""
    adverts = materialize(
        value_counts(draft.read(FACT), FACT_DEDUP_SPEC.content_and_day)
    )
    return _run_checks(
        draft.spark,
        partial(_check_duplicates, adverts),
        partial(_check_salaries, draft, adverts),
        partial(_check_volume, draft, adverts),
    )


def write_audit(draft: Draft) -> None:
    """Audit the nine stored tables and write the report along with its salary and volume tables.

    Structure, referential integrity and duplicates are checked on the fact table as stored. Completeness,
    range and volume checks exclude same-day duplicates, whether or not the repair has removed them yet.
    """
    findings = _run_checks(
        draft.spark,
        partial(_check_structure, draft),
        partial(_check_grain, draft.read(FACT)),
        partial(_check_content, draft),
    )
    draft.write(AUDIT_REPORT, literal_rows(draft.spark, AUDIT_REPORT.columns, findings))


def warehouse_quality_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the structure, referential integrity, duplicate, completeness and volume checks and return the report.

    If the warehouse has no fact table, it is first loaded from the sources without quarantining any rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if FACT not in draft:
            build_warehouse(draft, read_sources(spark, source_dir))
        write_audit(draft)
    return warehouse.read(AUDIT_REPORT)
