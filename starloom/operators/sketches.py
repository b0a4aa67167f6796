"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starloom.functions.numbers import sum_or_zero
from starloom.functions.rows import row_hash
from starloom.operators.joins import lookup
from starloom.operators.reshape import to_long
from starloom.sources.scratch import materialize

# Table-wide sketches are first merged in this many groups, so no single task receives one from every partition.
_MERGE_GROUPS = 256


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)


def approx_cardinalities(
    df: DataFrame,
    cols: Sequence[str],
    combinations: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Estimate cardinalities of single columns and named column combinations as ``subject, counted_rows, estimate``.

    Nulls are excluded for single columns and included for combinations. The HyperLogLog sketches have 2^16
    registers, for a standard error of 0.4%.
    """
    hash_exprs = {name: when(isnotnull(name), xxhash64(name)) for name in cols}
    hash_exprs |= {
        subject: row_hash(names) for subject, names in (combinations or {}).items()
    }
    hashed = _with_merge_group(
        df.select(*[expr.alias(subject) for subject, expr in hash_exprs.items()])
    )
    partial_sketches = hashed.groupBy("_group").agg(
        *[count(subject).alias(f"{subject}_rows") for subject in hash_exprs],
        *[hll_sketch_agg(subject, 16).alias(subject) for subject in hash_exprs],
    )
    estimates = [
        struct(
            lit(subject).alias("subject"),
            sum_or_zero(f"{subject}_rows").alias("counted_rows"),
            hll_sketch_estimate(hll_union_agg(subject)).alias("estimate"),
        )
        for subject in hash_exprs
    ]
    return partial_sketches.agg(array(*estimates).alias("figures")).select(
        inline("figures")
    )


def heavy_hitters(
    df: DataFrame, cols: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return the frequent non-null values of each column as ``subject, value, estimate, subject_rows``.

    Every value with a relative frequency of at least ``support`` is reported, and none below half of that. The
    sketch tracks ``20 / support`` items, which bounds its error by ``support / 5``. The cutoff is midway between
    the two limits, at ``0.75 * support``.
    """
    max_items_tracked = lit(round(20 / support))
    k = lit(round(2 / support))
    sketch = call_function("approx_top_k_accumulate", F.col("value"), max_items_tracked)
    merged = call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    top_k = call_function("approx_top_k_estimate", merged, k)
    values = to_long(
        df.select(*[F.col(name).cast("string") for name in cols]), "subject", "value"
    )
    return (
        _with_merge_group(values.filter(isnotnull("value")))
        .groupBy("subject", "_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("subject")
        .agg(top_k.alias("top"), sum_or_zero("rows").alias("subject_rows"))
        .select("subject", inline("top").alias("value", "estimate"), "subject_rows")
        .filter(F.col("estimate") >= F.col("subject_rows") * support * 0.75)
    )


def approx_percentiles(
    df: DataFrame,
    measure: str,
    probabilities: Mapping[str, float],
    by: Sequence[str],
    accuracy: int = 1000,
) -> DataFrame:
    """Return ``value_count`` and each named quantile per group, with a rank error of at most ``n / accuracy``.

    The sketch uses doubles, which cannot represent every high-precision decimal, so a second pass maps each
    estimate back to an original value in the group.
    """
    values = materialize(df.filter(isnotnull(measure)).select(*by, measure))
    as_double = F.col(measure).cast("double")
    percentile_expr = percentile_approx(
        as_double, list(probabilities.values()), accuracy
    )
    estimates = materialize(values.groupBy(*by).agg(percentile_expr.alias("_at")))
    original_values = [
        F.min(when(as_double == get("_at", index), F.col(measure))).alias(name)
        for index, name in enumerate(probabilities)
    ]
    return (
        lookup(values, estimates, by)
        .groupBy(*by)
        .agg(count("*").alias("value_count"), *original_values)
    )


def distinct_sketches(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Return ``source_rows`` and a HyperLogLog ``sketch`` of ``col`` per group (at most 8 KB, 1.2% error)."""
    return df.groupBy(*by).agg(
        count(col).alias("source_rows"), hll_sketch_agg(col, 13).alias("sketch")
    )


def roll_up_sketches(sketches: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Merge the output of :func:`distinct_sketches` to a coarser grain and estimate distinct counts."""
    return sketches.groupBy(*by).agg(
        F.sum("source_rows").alias("source_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias(name),
    )
