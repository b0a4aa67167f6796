from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.model import LoadWindow
from starloom.operators import temporal
from starloom.plans.loading.dimensions import calendar_days
from tests.support import collect_sorted_rows

DATE_COLUMN = "date_posted"


def make_march_series(spark, volumes: list[int], **options):
    """Build a daily time series with the given posting volumes, starting on March 1."""
    posting_dates = [
        date(2023, 3, day)
        for day, volume in enumerate(volumes, 1)
        for _ in range(volume)
    ]
    calendar_df = calendar_days(
        spark, LoadWindow(date(2023, 3, 1), date(2023, 3, len(volumes)))
    )
    return temporal.daily_volume(
        spark.createDataFrame(zip(posting_dates), [DATE_COLUMN]),
        calendar_df,
        DATE_COLUMN,
        DATE_COLUMN,
        **options,
    )


def collect_outlier_days(outliers_df) -> list[int]:
    return [day.day for (day,) in collect_sorted_rows(outliers_df, DATE_COLUMN)]


def test_empty_day_counts_as_one_unless_zero_fill_is_enabled(spark):
    assert [
        row[1:] for row in collect_sorted_rows(make_march_series(spark, [3, 0]))
    ] == [(1, None, None, 0), (3, 1, 2, 3), (1, 3, -2, 0)]
    assert [
        row[1:]
        for row in collect_sorted_rows(make_march_series(spark, [3, 0], zero_fill=True))
    ] == [(3, None, None, 3), (0, 3, -3, 0)]


@pytest.mark.parametrize(
    "base, days", [("current", [2, 6, 7, 9]), ("previous", [3, 6, 7, 8])]
)
def test_outliers_depend_on_baseline_day(spark, base, days):
    daily_df = make_march_series(spark, [30, 19, 30, 20, 30, 61, 30, 60, 30])
    assert (
        collect_outlier_days(
            temporal.volume_outliers(
                daily_df, DATE_COLUMN, exclude=[date(2023, 3, 1)], base=base
            )
        )
        == days
    )


def test_days_without_postings_do_not_divide_by_zero(spark):
    outliers_df = temporal.volume_outliers(
        make_march_series(spark, [4, 0, 0, 4], zero_fill=True), DATE_COLUMN
    )
    assert collect_outlier_days(outliers_df) == [2, 4]
    assert collect_sorted_rows(temporal.count_outliers_by_direction(outliers_df)) == [
        ("+", 1),
        ("-", 1),
    ]


def test_outages_group_consecutive_days_strictly_below_half_median(spark):
    outages_df = temporal.find_outage_periods(
        make_march_series(
            spark, [0, 10, 10, 4, 0, 10, 5, 10, 10, 10, 1], zero_fill=True
        ),
        DATE_COLUMN,
    )
    assert collect_sorted_rows(
        outages_df.select(
            F.day("first_date"), F.day("last_date"), "days", "postings", "shortfall"
        )
    ) == [
        (1, 1, 1, 0, 10),
        (4, 5, 2, 4, 16),
        (11, 11, 1, 1, 9),
    ]
