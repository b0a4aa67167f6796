"""Load fact and bridge tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, shiftright, sort_array

from starloom.functions.dates import start_of_day
from starloom.model import Dimension, LoadWindow, Table
from starloom.operators.dimensions import with_source_names
from starloom.operators.keys import KeyOffset, assign_surrogate_keys


def in_window(timestamp_col: str, window: LoadWindow) -> Column:
    """Return a non-null predicate for the load window. It compares the raw column to allow Parquet pushdown."""
    timestamp = col(timestamp_col)
    if window.whole_last_day:
        within_upper_bound = timestamp < start_of_day(
            window.last_day + timedelta(days=1)
        )
    else:
        within_upper_bound = timestamp <= start_of_day(window.last_day)
    in_range = (timestamp >= start_of_day(window.first_day)) & within_upper_bound
    return (
        timestamp.isNull() | in_range
        if window.keep_undated
        else timestamp.isNotNull() & in_range
    )


def filter_to_load_window(
    df: DataFrame, timestamp_col: str, window: LoadWindow
) -> DataFrame:
    """Return the rows included in the load window."""
    return df.filter(in_window(timestamp_col, window))


def lookup_keys(df: DataFrame, dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Replace each dimension's attributes with its surrogate key, or null if no member matches.

    Missing attribute values must already be filled. List small dimensions first, so that rows are as narrow as
    possible if a large dimension requires a shuffle.
    """
    for dimension, dimension_df in dimensions.items():
        attributes = list(dimension.attributes)
        df = df.join(
            with_source_names(dimension_df, dimension), attributes, "left"
        ).drop(*attributes)
    return df


def build_fact(
    staged: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    fact: Table,
    key_offset: KeyOffset = 0,
) -> DataFrame:
    """Look up dimension keys, drop exact duplicates, and assign surrogate keys in the fact table's sort order.

    Deduplication runs after the lookups so that it shuffles keys instead of text. The remaining columns break
    ties in the sort order, which makes the keys deterministic across rebuilds. Each task holds one key range.
    """
    columns = [name for name in fact.columns if name != fact.primary_key]
    sort_cols = [
        name
        for name in dict.fromkeys([*fact.layout.sort_by, *columns])
        if name in columns
    ]
    rows = lookup_keys(staged, dimensions).select(*columns).distinct()
    return assign_surrogate_keys(
        rows, fact.primary_key, sort_cols, key_offset, keep_ranges=True
    )


def _collect_member_lists(links: DataFrame, via: str, member: str) -> DataFrame:
    """Collect each business key's distinct members into sorted arrays, one per range of 4,096 integer ids.

    This deduplicates links before a join can fan them out, and leaves far fewer rows to shuffle.
    """
    members = sort_array(collect_set(member)).alias(member)
    return links.groupBy(via, shiftright(member, 12).alias("_part")).agg(members)


def _explode_member_lists(
    member_lists: DataFrame, member: str, order_by: str
) -> DataFrame:
    sorted_lists = member_lists.repartitionByRange(
        order_by, "_part"
    ).sortWithinPartitions(order_by, "_part")
    return sorted_lists.withColumn(member, explode(member)).drop("_part")


def deduplicate_and_sort_links(links: DataFrame, via: str, member: str) -> DataFrame:
    """Return the distinct links from ``via`` to an integer ``member``, range-partitioned and sorted by both."""
    return _explode_member_lists(
        _collect_member_lists(links, via, member), member, order_by=via
    )


def build_bridge(
    links: DataFrame, fact: DataFrame, via: str, member: str, key: str
) -> DataFrame:
    """Join every fact row to each distinct integer ``member`` linked to its business key ``via``.

    Links with no matching fact row are dropped. The result is range-partitioned and sorted by the fact's ``key``
    and by member, so the rows of a skewed business key are distributed across many tasks.
    """
    return _explode_member_lists(
        fact.join(_collect_member_lists(links, via, member), via), member, order_by=key
    )
