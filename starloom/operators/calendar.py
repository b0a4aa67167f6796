"""Build the date dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    dayofmonth,
    dayofyear,
    last_day,
    lit,
    month,
    trunc,
    weekofyear,
    year,
)

from starloom.functions import dates
from starloom.functions.text import UNKNOWN

# Fixed-date US holidays, and named periods of the year with their first and last day, as MM-dd.
HOLIDAYS = ("01-01", "07-04", "12-25", "12-26")
PERIODS = (
    ("Summer break", "07-01", "08-31"),
    ("Christmas season", "11-15", "12-25"),
    ("Winter break", "12-26", "01-06"),
)

# Numeric and date values of the unknown member, keyed by column suffix. Its string columns are all 'Unknown'.
_UNKNOWN_DATE_VALUES = {
    "_key": dates.UNKNOWN_DATE_KEY,
    "": dates.UNKNOWN_DATE,
    "_year": 1900,
    "_month": 1,
    "_day": 1,
    "_day_of_year": 1,
    "_calendar_week": 1,
    "_cw_start": date(1899, 12, 25),
    "_cw_end": date(1899, 12, 31),
    "_month_start": date(1900, 1, 1),
    "_month_end": date(1900, 1, 31),
}


def build_date_spine(
    spark: SparkSession, start: date, end: date, column_name: str = "day"
) -> DataFrame:
    """Return one row per day from ``start`` to ``end``, inclusive."""
    if start > end:
        raise ValueError(f"the calendar starts on {start}, after its end on {end}")
    num_days = (end - start).days + 1
    offsets_df = spark.range(num_days, numPartitions=num_days // 100_000 + 1)
    return offsets_df.select(
        date_add(lit(start), F.col("id").cast("int")).alias(column_name)
    )


def build_date_dimension(
    spark: SparkSession,
    start: date,
    end: date,
    prefix: str,
    holidays: Sequence[str] = HOLIDAYS,
    periods: Sequence[tuple[str, str, str]] = PERIODS,
) -> DataFrame:
    """Build a date dimension with one row per day, plus an unknown member.

    The date column is named ``prefix``; the ``yyyymmdd`` key and the 19 attribute columns start with that prefix.
    """
    day = F.col("day")
    week_start = trunc(day, "week")
    columns = {
        "_key": dates.date_key(day),
        "": day,
        "_year": year(day),
        "_month": month(day),
        "_month_name": date_format(day, "MMMM"),
        "_day": dayofmonth(day),
        "_day_of_year": dayofyear(day),
        "_weekday_name": date_format(day, "EEEE"),
        "_calendar_week": weekofyear(day),
        "_formatted_date": date_format(day, "dd.MM.yyyy"),
        "_quartal": date_format(day, "QQQ"),
        "_year_quartal": dates.year_quarter(day),
        "_year_month": dates.year_month(day),
        "_year_calendar_week": dates.iso_year_week(day),
        "_weekend": dates.weekend_label(day),
        "_american_holiday": dates.holiday_label(day, holidays),
        "_period": dates.period_label(day, periods),
        "_cw_start": week_start,
        "_cw_end": date_add(week_start, 6),
        "_month_start": trunc(day, "month"),
        "_month_end": last_day(day),
    }
    days_df = build_date_spine(spark, start, end).select(
        *[col.alias(prefix + name) for name, col in columns.items()]
    )
    return add_unknown_member(
        days_df, {prefix + name: value for name, value in _UNKNOWN_DATE_VALUES.items()}
    )


def add_unknown_member(
    dimension_df: DataFrame, values: Mapping[str, object]
) -> DataFrame:
    """Append an unknown member with the given values. String columns default to ``Unknown``."""
    string_defaults = {
        name: UNKNOWN for name, sql_type in dimension_df.dtypes if sql_type == "string"
    }
    member = {**string_defaults, **values}
    literals = [
        lit(member[name]).cast(sql_type).alias(name)
        for name, sql_type in dimension_df.dtypes
    ]
    return dimension_df.unionByName(
        dimension_df.sparkSession.range(1, numPartitions=1).select(*literals)
    )
