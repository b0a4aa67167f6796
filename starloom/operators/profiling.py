"""Profile raw tables: distinct values, cardinalities, nulls, duplicates and functional dependencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    isnull,
    posexplode,
    struct,
)

from starloom.functions.numbers import sum_or_zero
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.reshape import literal_rows, to_long


def preview(df: DataFrame, n: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows with a minimal scan if it is empty."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``cols``, including nulls."""
    return df.select(*cols).distinct()


def value_counts(
    df: DataFrame,
    cols: Sequence[str],
    name: str = "row_count",
    weight: str | None = None,
) -> DataFrame:
    """Count rows per distinct value of ``cols``, including nulls, optionally weighted by the ``weight`` column."""
    return df.groupBy(*cols).agg((F.sum(weight) if weight else count("*")).alias(name))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """Return a single row with the exact ``count`` of distinct non-null values."""
    return df.agg(count_distinct(col).alias("count"))


def cardinality_report(
    df: DataFrame,
    cols: Sequence[str],
    combinations: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return exact cardinalities of single columns and named column combinations as ``subject, count``.

    Nulls are excluded for single columns and included for combinations. The table is first deduplicated on all
    referenced columns, so pass related columns to keep that intermediate result small.
    """
    combinations = combinations or {}
    referenced_cols = dict.fromkeys(
        [*cols, *[name for names in combinations.values() for name in names]]
    )
    counts = distinct_values(df, list(referenced_cols)).agg(
        *[count_distinct(name).alias(name) for name in cols],
        *[
            count_distinct(struct(*names)).alias(subject)
            for subject, names in combinations.items()
        ],
    )
    return to_long(counts, "subject", "count")


def enumerate_combinations(
    df: DataFrame, cols: Sequence[str], name: str = "rn"
) -> DataFrame:
    """Number the distinct combinations of ``cols`` starting from 1, preserving nulls."""
    return assign_surrogate_keys(distinct_values(df, cols), name, cols).select(
        *cols, name
    )


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return a single row with ``total_rows`` and a ``null_<column>`` count for each column."""
    null_count_exprs = [count_if(isnull(name)).alias(f"null_{name}") for name in cols]
    return df.agg(count("*").alias("total_rows"), *null_count_exprs)


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], name: str = "row_count"
) -> DataFrame:
    """Return duplicated values of ``keys`` with their row counts, treating nulls as equal."""
    return value_counts(df, keys, name).filter(F.col(name) > 1)


def duplicate_rows(
    df: DataFrame, ignore: Sequence[str], newest_first: str | None = None
) -> DataFrame:
    """Return groups of duplicate rows, comparing all columns except ``ignore``.

    If ``newest_first`` is given, sort by that column in descending order with nulls first.
    """
    duplicates = duplicate_keys(df, [name for name in df.columns if name not in ignore])
    return (
        duplicates.orderBy(desc_nulls_first(newest_first))
        if newest_first
        else duplicates
    )


def date_range(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count``, ``min_date`` and ``max_date``, overall or per group."""
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        F.min(col).alias("min_date"),
        F.max(col).alias("max_date"),
    )


def dependency_profile(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Profile functional dependencies between column pairs, returning one row per pair and direction.

    Rows with a null in either column are skipped. ``ambiguous_values`` counts the determinant values that map to
    multiple dependent values. ``violating_rows`` is the minimum number of rows to remove for the dependency
    to hold. All pairs and both directions are computed in one scan, so the columns must have the same type.
    """
    stack_args = ", ".join(
        f"{pair_id}, `{left}`, `{right}`" for pair_id, (left, right) in enumerate(pairs)
    )
    stacked = df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, left, right)")
    pair_counts = value_counts(stacked.dropna(), stacked.columns, "rows")
    exploded = pair_counts.select(
        "pair", "rows", posexplode(array("left", "right")).alias("side", "value")
    )
    determinant_stats = exploded.groupBy("pair", "side", "value").agg(
        F.sum("rows").alias("rows"), F.max("rows").alias("agreeing")
    )
    pair_labels = literal_rows(
        df.sparkSession,
        {"pair": "int", "side": "int", "determinant": "string", "dependent": "string"},
        [
            (pair_id, side, pair[side], pair[1 - side])
            for pair_id, pair in enumerate(pairs)
            for side in (0, 1)
        ],
    )
    return (
        determinant_stats.unionByName(pair_labels, allowMissingColumns=True)
        .groupBy("pair", "side")
        .agg(
            sum_or_zero("rows").alias("compared_rows"),
            count("value").alias("determinant_values"),
            count_if(F.col("rows") > F.col("agreeing")).alias("ambiguous_values"),
            sum_or_zero(F.col("rows") - F.col("agreeing")).alias("violating_rows"),
        )
        .join(pair_labels, ["pair", "side"])
        .select(
            "determinant",
            "dependent",
            "compared_rows",
            "determinant_values",
            "ambiguous_values",
            "violating_rows",
        )
    )
