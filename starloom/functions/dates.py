"""Date keys and calendar labels, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    dayofmonth,
    expr,
    extract,
    format_string,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    when,
    year,
)

UNKNOWN_DATE = date(1900, 1, 1)
UNKNOWN_DATE_KEY = 19000101


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def date_key(day: Column | str) -> Column:
    """Convert a date to a ``yyyymmdd`` integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key_column: str) -> Column:
    """Convert a ``yyyymmdd`` key column to a date."""
    return expr(
        f"make_date({key_column} div 10000, {key_column} div 100 % 100, {key_column} % 100)"
    )


def year_month(day: Column | str) -> Column:
    """Format a date as year and month, e.g. ``2023/02``."""
    return date_format(day, "yyyy/MM")


def year_quarter(day: Column | str) -> Column:
    """Format a date as year and quarter, e.g. ``2023/Q1``."""
    return concat(year(day), lit("/Q"), quarter(day))


def iso_year_week(day: Column | str) -> Column:
    """Format a date as ISO week-numbering year and week, e.g. ``2022/52`` for 2023-01-01."""
    return format_string("%04d/%02d", extract(lit("YEAROFWEEK"), day), weekofyear(day))


def weekend_label(day: Column | str) -> Column:
    """Return ``Weekend`` for Saturday and Sunday, otherwise ``Weekday``."""
    return when(weekday(day) >= 5, "Weekend").otherwise("Weekday")


def holiday_label(day: Column | str, holidays: Sequence[str]) -> Column:
    """Return ``Holiday`` for the given ``MM-dd`` dates in any year, otherwise ``No holiday``."""
    return when(date_format(day, "MM-dd").isin(list(holidays)), "Holiday").otherwise(
        "No holiday"
    )


def period_label(day: Column | str, periods: Sequence[tuple[str, str, str]]) -> Column:
    """Return the label of the first matching ``(label, start MM-dd, end MM-dd)`` period, otherwise ``Normal``.

    Bounds are inclusive. A period whose end precedes its start wraps around the year boundary.
    """
    month_day = date_format(day, "MM-dd")

    def is_in_period(start: str, end: str) -> Column:
        on_or_after_start = month_day >= start
        on_or_before_end = month_day <= end
        return (
            on_or_after_start & on_or_before_end
            if start <= end
            else on_or_after_start | on_or_before_end
        )

    return coalesce(
        *[when(is_in_period(start, end), label) for label, start, end in periods],
        lit("Normal"),
    )
