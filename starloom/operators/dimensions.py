"""Build dimensions from source rows and extend them as new values arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starloom.functions.text import UNKNOWN
from starloom.model import Dimension
from starloom.operators.keys import KeyOffset, assign_surrogate_keys, get_max_key


def fill_null_attributes(df: DataFrame) -> DataFrame:
    """Fill null strings with ``Unknown`` and null booleans with false. Ids, dates and measures keep their nulls."""
    return df.fillna(UNKNOWN).fillna(False)


def conform_dimension(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select source columns, rename them to their warehouse names and fill nulls. Rows are not deduplicated."""
    return fill_null_attributes(
        df.select(*column_mapping).toDF(*column_mapping.values())
    )


def extract_distinct_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct attribute combinations in ``df``. Nulls are filled first, so they merge with ``Unknown``."""
    return conform_dimension(df, dimension.attributes).distinct()


def _assign_member_keys(
    members_df: DataFrame, dimension: Dimension, after: KeyOffset
) -> DataFrame:
    label_columns = {
        name: when(col(label.flag), label.if_true).otherwise(label.if_false)
        for name, label in dimension.labels.items()
    }
    keyed_df = assign_surrogate_keys(
        members_df, dimension.key, members_df.columns, after
    )
    return keyed_df.withColumns(label_columns).select(*dimension.table.columns)


def extract_dimension(
    df: DataFrame, dimension: Dimension, after: KeyOffset = 0
) -> DataFrame:
    """Extract the distinct members and assign surrogate keys in attribute order, starting at 1 by default.

    A dimension that declares labels is a junk dimension: it holds the observed combinations rather than the
    full Cartesian product, with a description column for each flag.
    """
    return _assign_member_keys(
        extract_distinct_members(df, dimension), dimension, after
    )


def find_new_members(
    df: DataFrame,
    dimension: Dimension,
    existing_df: DataFrame,
    after: KeyOffset | None = None,
) -> DataFrame:
    """Return members of ``df`` not in ``existing_df``. Keys continue from ``after`` (default: the max existing key)."""
    members_df = extract_distinct_members(df, dimension)
    new_df = members_df.join(existing_df, members_df.columns, "left_anti")
    return _assign_member_keys(
        new_df,
        dimension,
        get_max_key(existing_df, dimension.key) if after is None else after,
    )


def with_source_names(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Select a stored dimension's key and attributes, renaming the attributes to their source column names."""
    selected_df = dimension_df.select(dimension.key, *dimension.attributes.values())
    return selected_df.toDF(dimension.key, *dimension.attributes)
