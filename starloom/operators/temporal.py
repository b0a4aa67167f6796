"""Data volume checks over time.

Rows are aggregated by day before joining the date dimension, so its size bounds every join and window here.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    greatest,
    lag,
    lit,
    row_number,
    when,
)

from starloom.functions.dates import UNKNOWN_DATE_KEY, UNKNOWN_DATE
from starloom.operators.profiling import value_counts


def count_unknown_member_rows(
    fact: DataFrame, key: str, sentinel: int = UNKNOWN_DATE_KEY
) -> DataFrame:
    """Return a single row with the ``row_count`` of fact rows that reference the unknown member."""
    return fact.filter(col(key) == sentinel).agg(count("*").alias("row_count"))


def period_counts(
    fact: DataFrame, dates: DataFrame, on: str, by: str, weight: str | None = None
) -> DataFrame:
    """Count ``postings`` per value of the calendar column ``by``, in period order. Empty periods are omitted."""
    daily_counts = value_counts(fact, [on], "postings", weight).join(
        dates.select(on, by), on
    )
    return value_counts(daily_counts, [by], "postings", weight="postings").orderBy(by)


def calendar_counts(
    fact: DataFrame,
    dates: DataFrame,
    on: str,
    name: str = "postings",
    weight: str | None = None,
) -> DataFrame:
    """Add a fact row count to each calendar row, optionally weighted by ``weight``. Empty days get 0."""
    return dates.join(value_counts(fact, [on], name, weight), on, "left").fillna(
        0, subset=name
    )


def daily_volume(
    fact: DataFrame,
    dates: DataFrame,
    on: str,
    day: str,
    zero_fill: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Return ``postings``, ``prv_day``, ``diff_vs_prv_day`` and the raw count ``true_postings`` per calendar row.

    By default, ``postings`` is 1 for empty days so that relative changes are always defined, and the unknown
    date sorts first. With ``zero_fill``, empty days get 0 and the unknown date is excluded.
    """
    daily_counts = calendar_counts(fact, dates, on, "true_postings", weight)
    if zero_fill:
        daily_counts = daily_counts.filter(col(day) != lit(UNKNOWN_DATE))
    postings = greatest("true_postings", lit(0 if zero_fill else 1))
    previous_postings = lag(postings).over(Window.orderBy(day))
    return daily_counts.select(
        day,
        postings.alias("postings"),
        previous_postings.alias("prv_day"),
        (postings - previous_postings).alias("diff_vs_prv_day"),
        "true_postings",
    )


def volume_outliers(
    daily_counts: DataFrame,
    day: str,
    threshold: float = 0.5,
    exclude: Sequence[date] = (),
    base: Literal["current", "previous"] = "current",
) -> DataFrame:
    """Return days whose absolute day-over-day change exceeds ``threshold`` times the ``base`` day's volume.

    The defaults are asymmetric: a drop is flagged below two thirds of the previous volume, but a rise only above
    double.
    """
    baseline = col({"current": "postings", "previous": "prv_day"}[base])
    outliers = daily_counts.filter(
        F.abs("diff_vs_prv_day") > baseline * threshold
    ).filter(~col(day).isin(list(exclude)))
    return outliers.select(day, "postings", "prv_day", "diff_vs_prv_day")


def count_outliers_by_direction(outliers: DataFrame) -> DataFrame:
    """Count the outlier ``days`` on which volume increased (``+``) and decreased (``-``)."""
    direction = when(col("diff_vs_prv_day") > 0, "+").otherwise("-")
    return outliers.groupBy(direction.alias("up_down_vs_prv_day")).agg(
        count("*").alias("days")
    )


def find_outage_periods(
    daily_counts: DataFrame, day: str, threshold: float = 0.5
) -> DataFrame:
    """Find maximal runs of days with ``postings`` below ``threshold`` times the median, and each run's shortfall.

    ``daily_counts`` must have one row for every calendar day.
    """
    median = F.median("postings").over(Window.partitionBy())
    low_volume_days = daily_counts.withColumn("usual", median).filter(
        col("postings") < col("usual") * threshold
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    island_key = date_sub(day, row_number().over(Window.orderBy(day)))
    return (
        low_volume_days.withColumn("run", island_key)
        .groupBy("run")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            count("*").cast("int").alias("days"),
            F.sum("postings").alias("postings"),
            F.sum(col("usual") - col("postings")).alias("shortfall"),
        )
        .drop("run")
    )
