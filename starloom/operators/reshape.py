"""Helpers for combining and reshaping DataFrames in reports."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def concat_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two single-row DataFrames into one row."""
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def to_long(df: DataFrame, variable_col: str, value_col: str) -> DataFrame:
    """Unpivot all columns into rows of column name and value."""
    return df.unpivot([], df.columns, variable_col, value_col)


def literal_rows(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as report labels. ``schema`` maps column names to SQL types.

    Unlike ``createDataFrame`` on a list, this does not start a Python worker.
    """
    rows_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    fields = ", ".join(f"{name}: {sql_type}" for name, sql_type in schema.items())
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{fields}>>"))
    )
