"""Forecast daily posting volume per country, a more stable baseline for outage detection than the previous day."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import fmean, median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    get,
    lit,
    sequence,
    when,
)

from starloom.functions.numbers import sum_or_zero
from starloom.operators.profiling import value_counts
from starloom.plans.postings import deduplicate_same_day, read_raw_postings
from starloom.sources.scratch import materialize

# Exponential decay half-lives, in days, for the overall level and for each country's share of it.
LEVEL_HALF_LIFE = 10
SHARE_HALF_LIFE = 30
# Days below this fraction of the median daily total are excluded as outages, since they do not reflect demand.
OUTAGE_THRESHOLD = 0.4
# Smoothing prior: the number of postings at which a deviation from the baseline gets half weight.
PRIOR_POSTINGS = 100


def _expected_totals(totals: Mapping[date, int], first_day: date) -> list[float]:
    """Return the expected total volume per weekday, Monday first: its seasonal factor times the recent level."""
    mean_volume = fmean(totals.values()) if totals else 1
    by_weekday = [
        [volume for day, volume in totals.items() if day.weekday() == weekday]
        for weekday in range(7)
    ]
    seasonality = [
        (sum(volumes) + PRIOR_POSTINGS) / (mean_volume * len(volumes) + PRIOR_POSTINGS)
        for volumes in by_weekday
    ]
    weights = {day: 0.5 ** ((first_day - day).days / LEVEL_HALF_LIFE) for day in totals}
    observed = sum(weight * totals[day] for day, weight in weights.items())
    expected = sum(
        weight * seasonality[day.weekday()] for day, weight in weights.items()
    )
    return [factor * observed / (expected or 1) for factor in seasonality]


def forecast_volume(
    daily_counts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return a ``forecast`` per country and day, fitted on ``job_country, date_posted, postings`` before ``first_day``.

    Total volume is forecast from the daily totals. Each country gets its long-run share of that, adjusted for
    its recent and weekday deviations. The adjustments are shrunk more for countries with fewer postings.
    """
    date_col = col("date_posted")
    history = daily_counts.filter(date_col < lit(first_day))
    totals = dict(history.groupBy(date_col).agg(F.sum("postings")).collect())
    min_volume = OUTAGE_THRESHOLD * median(totals.values() or [0])
    valid_totals = {
        day: volume for day, volume in totals.items() if volume >= min_volume
    }
    postings = when(
        ~date_col.isin(list(totals.keys() - valid_totals.keys())), col("postings")
    )
    share = sum_or_zero(postings) / max(sum(valid_totals.values()), 1)

    def compute_adjustment(country_volume: Column, total_volume: float) -> Column:
        return (sum_or_zero(country_volume) + PRIOR_POSTINGS) / (
            share * total_volume + PRIOR_POSTINGS
        )

    recency_factor = compute_adjustment(
        postings * F.pow(0.5, datediff(lit(first_day), date_col) / SHARE_HALF_LIFE),
        sum(
            volume * 0.5 ** ((first_day - day).days / SHARE_HALF_LIFE)
            for day, volume in valid_totals.items()
        ),
    )
    by_weekday = []
    for weekday, expected in enumerate(_expected_totals(valid_totals, first_day)):
        weekday_total = sum(
            volume for day, volume in valid_totals.items() if day.weekday() == weekday
        )
        by_weekday.append(
            expected
            * share
            * recency_factor
            * compute_adjustment(
                when(F.weekday(date_col) == weekday, postings), weekday_total
            )
        )

    models = history.groupBy("job_country").agg(array(*by_weekday).alias("by_weekday"))
    horizon = models.withColumn(
        "date_posted", explode(sequence(lit(first_day), lit(last_day)))
    )
    return horizon.select(
        "job_country",
        date_col,
        get("by_weekday", F.weekday(date_col)).alias("forecast"),
    )


def daily_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2023, 12, 30),
) -> DataFrame:
    """Forecast each country's daily postings from earlier data and return them alongside the actual counts."""
    key_cols = ["job_country", "date_posted"]
    daily_counts = materialize(
        value_counts(
            deduplicate_same_day(read_raw_postings(spark, source_dir), "job_country"),
            key_cols,
            "postings",
        )
    )
    with_actuals = (
        forecast_volume(daily_counts, first_day, last_day)
        .join(daily_counts, key_cols, "left")
        .fillna(0, "postings")
    )
    return with_actuals.select(*key_cols, "postings", "forecast")
