"""Test sketch-based estimates against exact results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starloom.operators.sketches import approx_cardinalities, heavy_hitters
from starloom.plans.exploration import estimates
from tests.support import (
    make_posting,
    query,
    collect_sorted_rows,
    settings,
    write_sources,
)

SINGLE_COLUMNS = "job_id company_id job_title job_title_short job_country search_location job_location job_via".split()
COMPOSITE_COLUMNS = {
    "location": "(job_country, search_location, job_location)",
    "profile": "(salary_rate, job_work_from_home, job_health_insurance, job_no_degree_mention, job_schedule_type)",
}


def test_cardinalities_are_within_five_percent(spark, data_dir):
    expressions = {**{name: name for name in SINGLE_COLUMNS}, **COMPOSITE_COLUMNS}
    rows = collect_sorted_rows(estimates.approx_cardinality_profile(spark, data_dir))
    assert [subject for subject, _, _ in rows] == sorted(expressions)
    for subject, row_count, estimate in rows:
        expr = expressions[subject]
        [(non_null_count, distinct_count)] = query(
            data_dir, f"SELECT count({expr}), count(DISTINCT {expr}) FROM job_postings"
        )
        assert row_count == non_null_count
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_composite_cardinality_distinguishes_null_positions(spark, tmp_path):
    null_location = {"job_country": None, "job_location": None, "search_location": None}
    postings = [
        make_posting(1, **{**null_location, name: "Arcadia"}) for name in null_location
    ] + [make_posting(1, **null_location)]
    result = estimates.approx_cardinality_profile(
        spark, write_sources(tmp_path, job_postings=postings)
    )
    assert ("location", 4, 4) in collect_sorted_rows(result)


def test_heavy_hitters_include_all_frequent_values_and_no_rare_values(spark, data_dir):
    rows = collect_sorted_rows(estimates.approx_dense_values(spark, data_dir))
    tables = {
        **dict.fromkeys(["company_id", "job_via", "job_title"], "job_postings"),
        "skill_id": "job_skills",
    }
    for column, table in tables.items():
        counts = dict(
            query(
                data_dir,
                f"SELECT {column}::TEXT AS v, count(*) FROM {table} WHERE v NOTNULL GROUP BY v",
            )
        )
        n = sum(counts.values())
        reported = {
            value: (estimate, row_count)
            for name, value, estimate, row_count in rows
            if name == column
        }
        assert reported.keys() >= {
            value for value, count in counts.items() if count >= 0.01 * n
        }
        for value, (estimate, row_count) in reported.items():
            assert (
                row_count == n
                and counts[value] >= 0.005 * n
                and abs(estimate - counts[value]) <= 0.005 * n
            )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_merged_sketches_stay_within_error_bounds(spark, adaptive):
    skew_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END AS value"
    )
    df = spark.range(1_000_000, numPartitions=5).selectExpr(skew_expr, "id")
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        [(_, value, estimate, row_count)] = collect_sorted_rows(
            heavy_hitters(df, ["value"])
        )
        [(_, _, distinct_count)] = collect_sorted_rows(approx_cardinalities(df, ["id"]))
    assert (value, row_count) == ("-1", 1_000_000) and abs(estimate - 10_000) <= 2000
    assert distinct_count == pytest.approx(1_000_000, rel=0.025)


def test_percentiles_are_observed_salaries_within_rank_tolerance(spark, data_dir):
    sorted_salaries_sql = "SELECT job_country, list(salary_year_avg ORDER BY salary_year_avg) FROM cleaned"
    salaries = dict(
        query(
            data_dir,
            f"{sorted_salaries_sql} WHERE salary_year_avg NOTNULL GROUP BY ALL",
        )
    )
    rows = collect_sorted_rows(estimates.approx_salary_percentiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (country, len(values)) for country, values in salaries.items()
    )
    for country, n, *percentiles in rows:
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.05, 0.5, 0.95), percentiles):
            ranks = [
                rank
                for rank, salary in enumerate(salaries[country], 1)
                if salary == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_percentiles_preserve_decimals_beyond_double_precision(spark, tmp_path):
    max_salary = "9999999999999999.99"
    source_dir = write_sources(
        tmp_path, job_postings=[make_posting(1, salary=max_salary)]
    )
    assert collect_sorted_rows(
        estimates.approx_salary_percentiles(spark, source_dir)
    ) == [("Arcadia", 1, *[Decimal(max_salary)] * 3)]


def test_period_rollups_are_computed_from_compact_daily_sketches(
    spark, data_dir, warehouse
):
    result = estimates.approx_company_rollup(spark, data_dir, warehouse.location)
    exact_rows = query(
        data_dir,
        """SELECT job_country, period, count(*), count(DISTINCT company_id)
           FROM (SELECT *, unnest([strftime(date_posted, '%Y/%m'), '2023/Q' || quarter(date_posted), '2023']) AS period
                 FROM filled WHERE in_window AND company_id NOTNULL)
           GROUP BY ALL""",
    )
    for actual, expected in zip(
        collect_sorted_rows(result), sorted(exact_rows), strict=True
    ):
        assert actual[:3] == expected[:3] and abs(actual[3] - expected[3]) <= max(
            2, 0.1 * expected[3]
        )

    sketches_df = warehouse.read(estimates.DAILY_COMPANY_SKETCHES)
    assert sketches_df.filter("length(sketch) > 8300").isEmpty()
    assert set(result.inputFiles()) == set(sketches_df.inputFiles())
