"""Propose a star schema for a flat table from its cardinalities and functional dependencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import isnotnull, lit, when, xxhash64
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from starloom.operators.profiling import dependency_profile
from starloom.operators.reshape import literal_rows
from starloom.operators.sketches import approx_cardinalities
from starloom.plans.postings import read_raw_postings

# Minimum ratio of distinct values to rows for an id to be treated as a row identifier rather than a foreign key.
NEAR_UNIQUE_THRESHOLD = 0.8
# Minimum dependency strength (proportional reduction in error) for two columns to share a dimension.
STRONG_DEPENDENCY_THRESHOLD = 0.7
# Junk dimension limits: distinct values per column, and total rows in the dimension.
MAX_JUNK_COLUMN_CARDINALITY = 20
MAX_JUNK_DIM_ROWS = 2000

_NO_COLUMN = "_no_column"


class Recommendation(NamedTuple):
    """The recommended role and target table for a column, with the reason."""

    role: str
    table: str
    reason: str


def _recommend_by_type(data_type: DataType, stats: Row) -> Recommendation | None:
    """Return a recommendation based on the column's data type, or None for a descriptive attribute."""
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return Recommendation(
            "date", "date_dim", "a point in time, replaced by a key into the calendar"
        )
    if isinstance(data_type, FractionalType):
        return Recommendation(
            "measure", "fact", "a quantity to aggregate; its nulls stay"
        )
    if not isinstance(data_type, IntegralType):
        return None
    if stats.estimate >= NEAR_UNIQUE_THRESHOLD * stats.counted_rows:
        return Recommendation(
            "degenerate_dimension",
            "fact",
            "an id that is nearly unique, so it has nothing to describe",
        )
    return Recommendation(
        "foreign_key",
        f"{stats.subject.removesuffix('_id')}_dim",
        "an id that many rows share",
    )


def _find_strong_dependencies(
    df: DataFrame, attributes: Sequence[str]
) -> list[tuple[float, str, str]]:
    """Return strong functional dependencies as ``(strength, determinant, dependent)``, strongest first.

    Strength is the proportional reduction in error when predicting the dependent from the determinant instead
    of always predicting the mode. The first row of each determinant value is excluded; otherwise any nearly
    unique column would appear to determine every other column.
    """
    pairs = list(combinations([_NO_COLUMN, *attributes], 2))
    hashes = {name: when(isnotnull(name), xxhash64(name)) for name in attributes}
    hashed = df.withColumns({_NO_COLUMN: lit(0).cast("bigint"), **hashes})
    profile = dependency_profile(hashed, pairs).collect() if pairs else []
    error_rates = {
        (row.determinant, row.dependent): row.violating_rows
        / (row.compared_rows - row.determinant_values)
        for row in profile
        if row.compared_rows > row.determinant_values
    }
    strengths = [
        (1 - error_rate / error_rates[_NO_COLUMN, dependent], determinant, dependent)
        for (determinant, dependent), error_rate in error_rates.items()
        if error_rates.get((_NO_COLUMN, dependent))
    ]
    return sorted(
        (entry for entry in strengths if entry[0] >= STRONG_DEPENDENCY_THRESHOLD),
        reverse=True,
    )


def _select_junk_columns(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    """The longest start of ``candidates`` whose observed combinations still fit in a junk dimension."""
    prefixes = {name: candidates[: index + 1] for index, name in enumerate(candidates)}
    cardinalities = approx_cardinalities(df, [], prefixes).collect() if prefixes else []
    return max(
        (
            prefixes[row.subject]
            for row in cardinalities
            if row.estimate <= MAX_JUNK_DIM_ROWS
        ),
        key=len,
        default=[],
    )


def _recommend_dimensions(
    df: DataFrame, cardinalities: Mapping[str, int]
) -> dict[str, Recommendation]:
    """Put attributes that determine one another in one dimension, and small loners in the junk dimension."""
    string_columns = [
        name
        for name, sql_type in df.dtypes
        if name in cardinalities and sql_type == "string"
    ]
    attribute_groups = {name: {name} for name in cardinalities}
    reasons = {}
    for strength, determinant, dependent in _find_strong_dependencies(
        df, string_columns
    ):
        group = attribute_groups[determinant] | attribute_groups[dependent]
        attribute_groups |= dict.fromkeys(group, group)
        for name in (determinant, dependent):
            reasons.setdefault(
                name,
                f"{determinant} determines {dependent} with strength {strength:.2f}",
            )

    junk_candidates = [
        name
        for name, cardinality in cardinalities.items()
        if name not in reasons and cardinality <= MAX_JUNK_COLUMN_CARDINALITY
    ]
    recommendations = {}
    for name, group in attribute_groups.items():
        grain_column = max(sorted(group), key=cardinalities.get)
        recommendations[name] = Recommendation(
            "dimension",
            f"{grain_column}_dim",
            reasons.get(name, "too many values for a junk dimension"),
        )
    for name in _select_junk_columns(
        df, sorted(junk_candidates, key=cardinalities.get)
    ):
        recommendations[name] = Recommendation(
            "junk_dimension", "junk_dim", "few values, and tied to no other column"
        )
    return recommendations


def suggest_design(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``role``, ``suggested_table``, ``reason`` and supporting statistics.

    Spark profiles the table in three scans; the driver then decides using a few statistics per column pair.
    """
    stats = {
        row.subject: row
        for row in approx_cardinalities(
            df, df.columns, {"_all": df.columns[:1]}
        ).collect()
    }
    row_count = stats.pop("_all").counted_rows
    recommendations = {
        field.name: _recommend_by_type(field.dataType, stats[field.name])
        for field in df.schema
    }
    recommendations |= _recommend_dimensions(
        df,
        {
            name: stats[name].estimate
            for name in recommendations
            if recommendations[name] is None
        },
    )

    metrics = {
        name: (row.estimate, (row_count - row.counted_rows) / max(row_count, 1))
        for name, row in stats.items()
    }
    string_fields = dict.fromkeys(
        ["column_name", "role", "suggested_table", "reason"], "string"
    )
    schema = {**string_fields, "distinct_values": "bigint", "null_share": "double"}
    return literal_rows(
        df.sparkSession,
        schema,
        [(name, *recommendations[name], *metrics[name]) for name in df.columns],
    )


def dimension_design_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose which raw posting columns form dimensions, share a junk dimension or stay on the fact."""
    return suggest_design(read_raw_postings(spark, source_dir))
