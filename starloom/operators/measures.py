"""Completeness checks and outlier detection for numeric measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    stddev_pop,
    when,
)

from starloom.functions.numbers import (
    exact_mean,
    percent,
    round_half_away,
    round_half_even,
)
from starloom.operators.joins import lookup
from starloom.operators.quantiles import exact_percentiles
from starloom.operators.reshape import union_all
from starloom.sources.scratch import materialize


def completeness(
    df: DataFrame,
    measures: Mapping[str, str],
    by: Sequence[str] = (),
    noun: str = "rows",
) -> DataFrame:
    """Return the non-null count and percentage for each measure. ``measures`` maps columns to their labels."""
    agg_exprs = [F.count("*").alias(f"total_{noun}")]
    for measure, label in measures.items():
        agg_exprs.append(F.count(measure).alias(f"{noun}_with_{label}"))
        agg_exprs.append(
            percent(F.count(measure), F.count("*")).alias(f"pct_{noun}_with_{label}")
        )
    return df.groupBy(*by).agg(*agg_exprs)


def find_iqr_outliers(
    df: DataFrame, measure: str, others: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the measure's min, max, median, range and p05-p95 range per group, rounded to whole numbers.

    Groups where the measure is always null are omitted. Columns in ``others`` get an unrounded min and max.
    ``row_count`` includes rows with a null measure.
    """
    range_stats = df.groupBy(*by).agg(
        round_half_away(F.min(measure)).alias(f"min_{measure}"),
        round_half_away(F.max(measure)).alias(f"max_{measure}"),
        round_half_away(F.max(measure) - F.min(measure)).alias(f"range_{measure}"),
        *[F.min(col_name).alias(f"min_{col_name}") for col_name in others],
        *[F.max(col_name).alias(f"max_{col_name}") for col_name in others],
        F.count("*").alias("row_count"),
    )
    percentile_stats = exact_percentiles(
        df, measure, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, by
    ).select(
        *by,
        round_half_even(col("p50")).alias(f"median_{measure}"),
        round_half_even(col("p95") - col("p05")).alias(f"range_{measure}_05_95_pct"),
    )
    return lookup(range_stats, percentile_stats, by, "inner")


def fence_outliers(
    df: DataFrame, measure: str, by: Sequence[str], min_values: int = 8
) -> DataFrame:
    """Return rows outside their group's Tukey fences (1.5 * IQR), adding ``q1``, ``q3`` and ``side``.

    Groups with fewer than ``min_values`` non-null values are skipped. The comparison is exact for decimal measures.
    """
    quartiles = exact_percentiles(df, measure, {"q1": 0.25, "q3": 0.75}, by)
    eligible = materialize(
        quartiles.filter(col("value_count") >= min_values).drop("value_count")
    )
    value = col(measure)
    q1 = col("q1")
    q3 = col("q3")
    side = when((q1 - value) * 2 > (q3 - q1) * 3, "low").when(
        (value - q3) * 2 > (q3 - q1) * 3, "high"
    )
    return (
        lookup(df.filter(value.isNotNull()), eligible, by, "inner")
        .withColumn("side", side)
        .filter(side.isNotNull())
    )


def sigma_clipped_ranges(
    df: DataFrame, measure: str, by: Sequence[str], num_stddevs: float = 3.0
) -> DataFrame:
    """Remove values more than ``num_stddevs`` standard deviations from their group's mean until convergence.

    Returns the initial ``value_count``, the final count ``kept``, the number of ``passes`` that removed values,
    and ``min_kept``, ``max_kept`` and ``mean_kept``.

    A group's retained values always form an interval, so each iteration only tightens two bounds per group and
    never rewrites the values. Converged groups are excluded from later iterations.
    """
    values = materialize(
        df.filter(isnotnull(measure)).select(*by, col(measure).alias("value"))
    )
    value, mean = col("value"), col("mean_kept")
    # Add a tolerance so that floating-point error cannot clip a value exactly on the boundary.
    max_deviation = col("spread") * num_stddevs + (col("spread") + F.abs(mean)) * 1e-13
    remaining = values.withColumns(
        {
            "low": lit(float("-inf")),
            "high": lit(float("inf")),
            "value_count": lit(None).cast("bigint"),
        }
    )
    converged_groups = []
    for iteration in count():
        group_stats = materialize(
            remaining.groupBy(*by, "low", "high", "value_count")
            .agg(
                F.count("*").alias("kept"),
                F.min(value).alias("min_kept"),
                F.max(value).alias("max_kept"),
                exact_mean(value).alias("mean_kept"),
                stddev_pop(value).alias("spread"),
            )
            .withColumns(
                {
                    "value_count": coalesce("value_count", "kept"),
                    "low": greatest("low", mean - max_deviation),
                    "high": least("high", mean + max_deviation),
                }
            )
        )
        has_converged = (col("min_kept") >= col("low")) & (
            col("max_kept") <= col("high")
        )
        converged_groups.append(
            group_stats.filter(has_converged).withColumn("passes", lit(iteration))
        )
        bounds = group_stats.filter(~has_converged).select(
            *by, "low", "high", "value_count"
        )
        if bounds.isEmpty():
            break
        remaining = lookup(values, bounds, by, "inner").filter(
            value.between(col("low"), col("high"))
        )
    metric_cols = ["value_count", "kept", "passes", "min_kept", "max_kept", "mean_kept"]
    return union_all(converged_groups).select(*by, *metric_cols)
