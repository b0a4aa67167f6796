"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, lit, log1p, signum, when

from starloom.functions.rows import any_of
from starloom.operators.joins import lookup
from starloom.operators.profiling import value_counts

# Each bucket spans 0.4% of its values' magnitude; the full decimal(18,2) range fits in fewer than 19,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256
_FRACTION_TYPE = "decimal(7,6)"


def _log_bucket(value: Column) -> Column:
    """Map a value to its log-scale bucket index. The mapping is monotonically non-decreasing."""
    as_double = value.cast("double")
    return floor(signum(as_double) * log1p(F.abs(as_double)) * _BUCKETS_PER_LOG_UNIT)


def exact_percentiles(
    df: DataFrame,
    measure: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``value_count`` and each named quantile ``p`` per group, interpolated at position ``p * (n - 1)``.

    Nulls are skipped, and ``weight`` is an optional frequency column. Decimal and integer measures are
    interpolated in decimal arithmetic, without rounding.

    Spark's ``percentile`` buffers all distinct values of a group in one task. To avoid that, a bounded-size
    histogram locates the buckets containing the target ranks, and only their distinct values are sorted.
    """
    non_null = df.filter(isnotnull(measure)).withColumn("_value", col(measure))
    values = value_counts(non_null, [*by, "_value"], "_rows", weight).withColumn(
        "_band", _log_bucket(col("_value"))
    )
    positions = {
        name: lit(p).cast(_FRACTION_TYPE) * (col("_total") - 1)
        for name, p in probabilities.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (col("_before") <= rank) & (rank < col("_before") + col("_rows"))

    group_window = Window.partitionBy(*by)
    target_buckets = (
        values.groupBy(*by, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_before", F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")
        )
        .withColumn("_total", F.sum("_rows").over(group_window))
        .filter(
            any_of(
                contains_rank(floor(pos)) | contains_rank(ceil(pos))
                for pos in positions.values()
            )
        )
        .drop("_rows")
    )
    offset_in_bucket = F.sum("_rows").over(
        Window.partitionBy(*by, "_band").orderBy("_value")
    ) - col("_rows")
    ranked = lookup(values, target_buckets, [*by, "_band"], "inner").withColumn(
        "_before", col("_before") + offset_in_bucket
    )

    def interpolate(pos: Column) -> Column:
        low, high = (
            F.max(when(contains_rank(rank), col("_value")))
            for rank in (floor(pos), ceil(pos))
        )
        return low + F.max((pos - floor(pos)).cast(_FRACTION_TYPE)) * (high - low)

    percentiles = [interpolate(pos).alias(name) for name, pos in positions.items()]
    return ranked.groupBy(*by).agg(F.max("_total").alias("value_count"), *percentiles)
