"""Temporal operators over change logs: SCD Type 2 versioning and as-of joins.

A window partitioned by key alone would put a hot key's entire history in one task. These operators instead run
one window per key and *time bucket* of a few seconds, then a second over each key's bucket aggregates to carry
state between buckets. Both windows are bounded by time alone: a bucket has 8 million possible timestamps, and a
year has 4 million buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_diff,
    when,
)

from starloom.operators.joins import lookup, semi_join
from starloom.sources.scratch import materialize

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_TIME_BUCKET_SECONDS = 8


def _with_time_bucket(df: DataFrame, ts_col: str) -> DataFrame:
    seconds = timestamp_diff(
        "SECOND",
        lit("0001-01-01").cast("timestamp_ntz"),
        col(ts_col).cast("timestamp_ntz"),
    )
    return df.withColumn("_slot", floor(seconds / _TIME_BUCKET_SECONDS))


def with_adjacent_value(
    df: DataFrame,
    key: str,
    ts_col: str,
    value_col: str,
    name: str,
    following: bool = False,
) -> DataFrame:
    """Add column ``name`` with the key's previous non-null ``value_col``, or the next one if ``following``.

    ``ts_col`` must be unique within a key; a null timestamp is treated as the earliest.
    """
    direction, nearest_by = (desc, min_by) if following else (asc, max_by)
    rows = _with_time_bucket(df, ts_col)
    across_buckets = (
        Window.partitionBy(key)
        .orderBy(direction("_slot"))
        .rowsBetween(*_PRECEDING_ROWS)
    )
    carryover = (
        rows.groupBy(key, "_slot")
        .agg(
            nearest_by(value_col, when(isnotnull(value_col), struct(ts_col))).alias(
                "_edge"
            )
        )
        .select(
            key,
            "_slot",
            last("_edge", ignorenulls=True).over(across_buckets).alias("_handed_over"),
        )
        .filter(isnotnull("_handed_over"))
    )
    within_bucket = (
        Window.partitionBy(key, "_slot")
        .orderBy(direction(ts_col))
        .rowsBetween(*_PRECEDING_ROWS)
    )
    rows = rows.withColumn(name, last(value_col, ignorenulls=True).over(within_bucket))
    return lookup(rows, carryover, [key, "_slot"]).select(
        *df.columns, coalesce(name, "_handed_over").alias(name)
    )


def with_row_number_by_key(
    df: DataFrame, key: str, ts_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each key, ordered by ``ts_col``."""
    rows = _with_time_bucket(df, ts_col)
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy("_slot")
    ) - col("count")
    offsets = (
        rows.groupBy(key, "_slot")
        .count()
        .select(key, "_slot", preceding_count.alias("_earlier"))
    )
    rows = rows.withColumn(
        name, row_number().over(Window.partitionBy(key, "_slot").orderBy(ts_col))
    )
    return lookup(rows, offsets, [key, "_slot"]).select(
        *df.columns, (col("_earlier") + col(name)).alias(name)
    )


def build_scd2_versions(
    states: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions with no gaps or overlaps from one state per key and ``valid_from``.

    An unchanged state does not create a new version. Adds a 1-based ``version``, an exclusive ``valid_to``,
    and ``is_current``.
    """
    with_state = states.withColumn("_state", struct(*attributes))
    with_previous = with_adjacent_value(
        with_state, key, "valid_from", "_state", "_previous"
    )
    changes = materialize(
        with_previous.filter(~col("_state").eqNullSafe(col("_previous"))).select(
            *states.columns
        )
    )
    versions = with_adjacent_value(
        changes, key, "valid_from", "valid_from", "valid_to", following=True
    )
    return with_row_number_by_key(versions, key, "valid_from", "version").withColumn(
        "is_current", isnull("valid_to")
    )


def as_of_join(rows: DataFrame, states: DataFrame, key: str, ts_col: str) -> DataFrame:
    """Join each row to its key's latest state at or before the row's ``ts_col``.

    ``states`` must have one row per key and timestamp. Rows with no match, or with a null key or timestamp, get
    nulls. Both inputs are unioned into one timeline, so cost scales with the sum of their sizes, not the product.
    """
    payload_cols = [name for name in states.columns if name not in (key, ts_col)]
    lookup_keys = semi_join(
        rows.select(key, ts_col).dropna(), states.select(key).distinct()
    )
    timeline = (
        states.select(key, ts_col, struct(*payload_cols).alias("_state"))
        .unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy(key, ts_col)
        .agg(F.max("_state").alias("_state"))
    )
    effective_states = (
        with_adjacent_value(timeline, key, ts_col, "_state", "_earlier")
        .select(key, ts_col, coalesce("_state", "_earlier").alias("_in_force"))
        .filter(isnotnull("_in_force"))
    )
    return lookup(rows, effective_states, [key, ts_col]).select(
        *rows.columns, "_in_force.*"
    )
