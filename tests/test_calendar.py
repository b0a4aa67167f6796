from __future__ import annotations

import calendar
from collections import Counter
from datetime import date, timedelta

import pytest

from starloom.model import LoadWindow
from starloom.operators.calendar import build_date_dimension, build_date_spine
from starloom.plans.loading.dimensions import calendar_coverage, build_posting_calendar
from starloom.plans.schema import DATE_DIM
from tests.support import query, collect_sorted_rows, settings

UNKNOWN_DAY_ROW = (
    *(19000101, date(1900, 1, 1), 1900, 1, "Unknown", 1, 1, "Unknown", 1),
    *["Unknown"] * 8,
    *(date(1899, 12, 25), date(1899, 12, 31), date(1900, 1, 1), date(1900, 1, 31)),
)


def expected_period(day: date) -> str:
    month_day = (day.month, day.day)
    if day.month in (7, 8):
        return "Summer break"
    if (11, 15) <= month_day <= (12, 25):
        return "Christmas season"
    return "Normal" if (1, 7) <= month_day < (11, 15) else "Winter break"


def calendar_row(day: date) -> tuple:
    quarter = f"Q{(day.month + 2) // 3}"
    monday = day - timedelta(days=day.weekday())
    return (
        *(
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            day.month,
            f"{day:%B}",
            day.day,
            int(f"{day:%j}"),
            f"{day:%A}",
        ),
        *(
            day.isocalendar().week,
            f"{day:%d.%m.%Y}",
            quarter,
            f"{day.year}/{quarter}",
            f"{day:%Y/%m}",
            f"{day:%G/%V}",
        ),
        "Weekend" if day.weekday() > 4 else "Weekday",
        (
            "Holiday"
            if (day.month, day.day) in {(1, 1), (7, 4), (12, 25), (12, 26)}
            else "No holiday"
        ),
        expected_period(day),
        *(monday, monday + timedelta(days=6)),
        *(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        ),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Santiago"])
def test_date_attributes_across_leap_years_and_53_week_years(spark, zone):
    days = [date(2019, 12, 1) + timedelta(days=n) for n in range(2600)]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        rows = collect_sorted_rows(
            build_date_dimension(spark, days[0], days[-1], "day")
        )
    assert rows == [UNKNOWN_DAY_ROW, *map(calendar_row, days)]


def test_posting_calendar_matches_declared_schema(spark):
    assert build_posting_calendar(spark).dtypes == list(DATE_DIM.columns.items())


def test_holidays_and_periods_are_configurable(spark):
    dates_df = build_date_dimension(
        spark,
        date(2024, 5, 1),
        date(2024, 5, 2),
        "d",
        ["05-01"],
        [("Exams", "05-02", "06-30")],
    )
    assert collect_sorted_rows(
        dates_df.filter("d_year = 2024"), "d_day", "d_american_holiday", "d_period"
    ) == [
        (1, "Holiday", "Normal"),
        (2, "No holiday", "Exams"),
    ]


def test_rejects_start_date_after_end_date(spark):
    with pytest.raises(ValueError, match="after its end"):
        build_date_spine(spark, date(2023, 1, 2), date(2023, 1, 1))
    with pytest.raises(ValueError, match="after its end"):
        LoadWindow(date(2023, 1, 2), date(2023, 1, 1))


def test_calendar_covers_every_raw_posting_date(spark, data_dir):
    posting_counts = Counter(
        day for (day,) in query(data_dir, "SELECT date_posted FROM filled")
    )
    start_date = date(min(filter(None, posting_counts)).year, 1, 1)
    end_date = date(max(filter(None, posting_counts)).year, 12, 31)
    days = [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]
    expected = [
        (*UNKNOWN_DAY_ROW, posting_counts[None]),
        *[(*calendar_row(day), posting_counts[day]) for day in days],
    ]
    assert collect_sorted_rows(calendar_coverage(spark, data_dir)) == expected
