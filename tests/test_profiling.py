from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from starloom.operators import profiling
from starloom.plans.exploration.design import (
    dimension_design_suggestions,
    suggest_design,
)
from starloom.plans.exploration.profile import source_preview
from starloom.plans.schema import EXTRACTED_DIMENSIONS
from tests.support import (
    make_company,
    links,
    make_posting,
    collect_sorted_rows,
    write_sources,
)


@pytest.fixture(scope="module")
def places(spark):
    rows = [
        (1, "A", "x"),
        (2, "A", "x"),
        (2, "A", None),
        (3, "B", "x"),
        (4, None, None),
        (5, None, None),
    ]
    return spark.createDataFrame(rows, "id int, country string, city string")


def test_nulls_count_in_distinct_values_and_tuples_but_not_column_cardinality(places):
    assert collect_sorted_rows(profiling.distinct_values(places, ["country"])) == [
        ("A",),
        ("B",),
        (None,),
    ]
    assert collect_sorted_rows(profiling.distinct_count(places, "country")) == [(2,)]
    report_df = profiling.cardinality_report(
        places, ["country", "city"], {"both": ["country", "city"]}
    )
    assert collect_sorted_rows(report_df) == [("both", 4), ("city", 1), ("country", 2)]
    assert collect_sorted_rows(profiling.null_counts(places, ["country", "city"])) == [
        (6, 2, 3)
    ]


def test_duplicates_treat_nulls_as_equal(places):
    assert collect_sorted_rows(profiling.duplicate_keys(places, ["id"])) == [(2, 2)]
    duplicates_df = profiling.duplicate_rows(
        places, ignore=["id"], newest_first="country"
    )
    assert [tuple(row) for row in duplicates_df.collect()] == [
        (None, None, 2),
        ("A", "x", 2),
    ]


def test_preview_and_date_range(places):
    assert collect_sorted_rows(profiling.preview(places, 1, order_by=["id"])) == [
        (1, "A", "x")
    ]
    dates_df = places.selectExpr("date_add(DATE '2023-01-01', nullif(id, 5)) AS day")
    assert collect_sorted_rows(profiling.date_range(dates_df, "day")) == [
        (6, date(2023, 1, 2), date(2023, 1, 5))
    ]


def test_dependency_profile_skips_nulls_and_reports_zeros_when_no_rows_remain(places):
    column_pairs = [("city", "country")]
    assert collect_sorted_rows(profiling.dependency_profile(places, column_pairs)) == [
        ("city", "country", 3, 1, 1, 1),
        ("country", "city", 3, 2, 0, 0),
    ]
    assert {
        row[2:]
        for row in collect_sorted_rows(
            profiling.dependency_profile(places.filter("id > 3"), column_pairs)
        )
    } == {(0, 0, 0, 0)}


def test_source_preview_returns_up_to_five_unchanged_rows_per_table(spark, tmp_path):
    posting = make_posting(
        1,
        "2023-03-01 08:00:00.000123",
        salary="1234567890123456.78",
        job_title='a "b"\n' * 999,
    )
    source_dir = write_sources(
        tmp_path,
        job_postings=[posting],
        companies=[make_company(1)],
        job_skills=links({1: range(9)}),
    )
    rows = collect_sorted_rows(source_preview(spark, source_dir))
    expected_links = [("job_skills", position) for position in range(1, 6)]
    assert [row[:2] for row in rows] == [
        ("companies", 1),
        ("job_postings", 1),
        *expected_links,
    ]
    assert len({row_json for _, _, row_json in rows}) == len(rows)
    parsed_posting = json.loads(rows[1][2], parse_float=Decimal)
    assert {
        **parsed_posting,
        "job_posted_date": datetime.fromisoformat(parsed_posting["job_posted_date"]),
    } == posting


def test_suggested_design_matches_warehouse_schema(spark, data_dir):
    columns_by_table = {}
    for column, table in collect_sorted_rows(
        dimension_design_suggestions(spark, data_dir), "column_name", "suggested_table"
    ):
        columns_by_table.setdefault(table, set()).add(column)
    assert columns_by_table.pop("fact") == {
        "job_id",
        "salary_year_avg",
        "salary_hour_avg",
    }
    assert (columns_by_table.pop("company_dim"), columns_by_table.pop("date_dim")) == (
        {"company_id"},
        {"job_posted_date"},
    )
    assert sorted(map(sorted, columns_by_table.values())) == sorted(
        sorted(dimension.attributes) for dimension in EXTRACTED_DIMENSIONS
    )


def test_unique_and_constant_columns_are_excluded_from_functional_dependencies(spark):
    sales_df = spark.range(3000).selectExpr(
        "string(id) AS note",
        "string(id % 300) AS product",
        "string(id % 30) AS brand",
        "'EUR' AS currency",
    )
    assert collect_sorted_rows(
        suggest_design(sales_df), "column_name", "suggested_table"
    ) == [
        ("brand", "product_dim"),
        ("currency", "junk_dim"),
        ("note", "note_dim"),
        ("product", "product_dim"),
    ]
