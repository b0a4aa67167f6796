"""Detect posting volume anomalies and collection outages. Same-day duplicates are excluded."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, month, weekofyear

from starloom.model import LoadWindow
from starloom.operators import temporal
from starloom.operators.calendar import build_date_spine
from starloom.operators.joins import semi_join
from starloom.operators.profiling import value_counts
from starloom.operators.ranking import top_n_per_group
from starloom.plans.loading.dimensions import calendar_days
from starloom.plans.postings import deduplicate_same_day, read_raw_postings
from starloom.plans.schema import LOAD_YEAR
from starloom.sources.scratch import materialize


def outlier_days(daily_counts: DataFrame, window: LoadWindow = LOAD_YEAR) -> DataFrame:
    """Return the days with a spike or drop in volume, excluding the first and last day of the load window.

    The first day has no previous day to compare with, and the last day may be incomplete.
    """
    return temporal.volume_outliers(
        daily_counts, "date_posted", exclude=[window.first_day, window.last_day]
    )


def monthly_posting_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count postings per month."""
    calendar = calendar_days(spark).withColumn("month", month("date_posted"))
    return temporal.period_counts(
        deduplicate_same_day(read_raw_postings(spark, source_dir)),
        calendar,
        on="date_posted",
        by="month",
    )


def weekly_posting_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count postings per ISO week number; January 1 can share week 52 with late December."""
    calendar = calendar_days(spark).withColumn("week", weekofyear("date_posted"))
    return temporal.period_counts(
        deduplicate_same_day(read_raw_postings(spark, source_dir)),
        calendar,
        on="date_posted",
        by="week",
    )


def daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the posting count and day-over-day change for every calendar day."""
    postings = deduplicate_same_day(read_raw_postings(spark, source_dir))
    daily_counts = temporal.daily_volume(
        postings, calendar_days(spark), on="date_posted", day="date_posted"
    )
    return daily_counts.orderBy("date_posted")


def daily_volume_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the days whose day-over-day change exceeds half of that day's volume."""
    return outlier_days(daily_volume(spark, source_dir))


def daily_outlier_directions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the outlier days by whether volume rose or fell."""
    return temporal.count_outliers_by_direction(
        daily_volume_outliers(spark, source_dir)
    )


def collection_outage_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group consecutive days below half the baseline volume into outages and estimate the missing postings."""
    complete_days = build_date_spine(
        spark,
        LOAD_YEAR.first_day,
        LOAD_YEAR.last_day - timedelta(days=1),
        "date_posted",
    )
    daily_counts = temporal.calendar_counts(
        deduplicate_same_day(read_raw_postings(spark, source_dir)),
        complete_days,
        "date_posted",
    )
    return temporal.find_outage_periods(daily_counts, "date_posted")


def volume_drop_channels(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Return the ``n`` channels with the largest decrease on each outlier day where volume dropped.

    This distinguishes a single failing source from a full outage. ``share_of_drop`` is the channel's
    day-over-day decrease divided by the total decrease across all channels that declined.
    """
    date_col = col("date_posted")
    postings = deduplicate_same_day(read_raw_postings(spark, source_dir), "job_via")
    channel_counts = materialize(
        value_counts(postings, ["date_posted", "job_via"], "postings")
    )
    daily_counts = temporal.daily_volume(
        channel_counts,
        calendar_days(spark),
        "date_posted",
        "date_posted",
        weight="postings",
    )
    drop_dates = materialize(
        outlier_days(daily_counts).filter("diff_vs_prv_day < 0").select(date_col)
    )

    previous_counts = channel_counts.select(
        date_add(date_col, 1).alias("date_posted"),
        "job_via",
        col("postings").alias("prv_day"),
    )
    channel_drops = (
        semi_join(previous_counts, drop_dates)
        .join(semi_join(channel_counts, drop_dates), ["date_posted", "job_via"], "left")
        .fillna(0, "postings")
        .withColumn("lost", col("prv_day") - col("postings"))
        .filter("lost > 0")
    )
    top_drops = top_n_per_group(
        channel_drops, ["date_posted"], [desc("lost"), "job_via"], n, "channel_rank"
    )
    share = (col("lost") / col("lost_by_all")).alias("share_of_drop")
    totals = channel_drops.groupBy(date_col).agg(F.sum("lost").alias("lost_by_all"))
    return top_drops.join(totals, "date_posted").select(
        date_col, "channel_rank", "job_via", "prv_day", "postings", share
    )
