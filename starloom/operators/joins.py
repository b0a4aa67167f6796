"""Null-safe joins that remain eligible for skew join optimization.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle. A
plain join to an aggregate on the same keys reuses the aggregate's partitioning, which leaves all rows of a hot key
in one task. A null-safe condition hashes differently, so each side gets its own shuffle and AQE can split it.

Spark broadcasts a side automatically when it is under the size threshold; hints are added only after a row count
check. Materialize a low-cardinality aggregate before joining it: otherwise Spark detects that it is small only
after shuffling the other side, and the join's parallelism is limited to the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

# Broadcast limit for narrow rows (a few integers or one digest): about 100 MB as a hash table.
MAX_BROADCAST_KEYS = 1_000_000
_MAX_IN_LIST_VALUES = 100
# Four 64-bit words represent a block of 256 consecutive keys.
_BITMAP_WORD_COLUMNS = tuple(f"_word_{index}" for index in range(4))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count fixed-width ``keys`` and add a broadcast hint if within the limit. Affects only the join strategy."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Prune ``rows`` that cannot match ``keys`` on ``column``, using a predicate pushed down to the Parquet scan.

    Uses an IN list for a few values and a range otherwise. Unmatched rows may remain, so follow it with the join.
    """
    values = [
        value
        for (value,) in keys.select(column).distinct().take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) > _MAX_IN_LIST_VALUES:
        min_key, max_key = keys.agg(F.min(column), F.max(column)).first()
        return rows.filter(col(column).between(min_key, max_key) | isnull(column))
    matches_key = col(column).isin([value for value in values if value is not None])
    return rows.filter(matches_key | isnull(column) if None in values else matches_key)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` with null-safe equality on the ``on`` columns, keeping the left side's keys."""
    aliases = {name: f"_other_{name}" for name in on}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot: Sequence[object],
    spread_by: Column,
) -> DataFrame:
    """Run a left :func:`lookup`, salting a few ``hot`` keys with the hash ``spread_by`` to spread them over all tasks.

    AQE detects skew from a partition's input size. Use this when a small input partition can still dominate the
    runtime because each of its rows joins to a large array.
    """
    if not hot:
        return lookup(rows, lookup_df, [key])
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(col(key).isin(list(hot)), 8 * num_partitions).otherwise(1)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup(
        rows.withColumn("_salt", pmod(spread_by, num_salts)), replicated, [key, "_salt"]
    ).drop("_salt")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a null-safe match in ``keys`` on all of its columns."""
    return lookup(rows, keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no null-safe match in ``keys`` on all of its columns."""
    return lookup(rows, keys, keys.columns, "left_anti")


def flag_matching(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row matches ``keys``, which must be unique."""
    joined = lookup(rows, keys.withColumn(flag_col, lit(True)), keys.columns)
    return joined.withColumn(flag_col, isnotnull(flag_col))


def _is_integer(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes).get(column) in ("int", "bigint")


def _bit_in_word(key: str, place: int) -> str:
    """Return SQL for the key's bitmask in word ``place``, or 0 if it is in another. Null keys use a separate block."""
    key_sql = f"coalesce(bigint(`{key}`), 0L)"
    return f"IF((shiftright({key_sql}, 6) & 3) = {place}, shiftleft(1L, int({key_sql} & 63)), 0L)"


def _with_bitmap_block(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("_block", expr(f"shiftright(bigint(`{key}`), 8)"))


def _pack_key_bitmaps(keys: DataFrame) -> DataFrame:
    key, *other_cols = keys.columns
    words = [
        expr(f"bit_or({_bit_in_word(key, index)}) AS {word}")
        for index, word in enumerate(_BITMAP_WORD_COLUMNS)
    ]
    return _with_bitmap_block(keys, key).groupBy("_block", *other_cols).agg(*words)


def can_broadcast_bitmaps(keys: DataFrame) -> bool:
    """Return whether fixed-width ``keys`` are small enough to broadcast in :func:`bitmap_flag_matching`."""
    if keys.count() <= MAX_BROADCAST_KEYS:
        return True
    return (
        _is_integer(keys, keys.columns[0])
        and _pack_key_bitmaps(keys).count() <= MAX_BROADCAST_KEYS
    )


def bitmap_flag_matching(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Like :func:`flag_matching`, but allow duplicate keys and pack an integer first column into exact bitmaps.

    Any subset of a table's dense keys then needs at most one row per 256 table rows. Join hints on ``keys`` are kept.
    """
    key, *other_cols = keys.columns
    if not (_is_integer(keys, key) and _is_integer(rows, key)):
        return flag_matching(rows, keys.distinct(), flag_col)
    match_sql = " | ".join(
        f"({word} & {_bit_in_word(key, index)})"
        for index, word in enumerate(_BITMAP_WORD_COLUMNS)
    )
    joined = lookup(
        _with_bitmap_block(rows, key), _pack_key_bitmaps(keys), ["_block", *other_cols]
    )
    return joined.withColumn(flag_col, expr(f"coalesce({match_sql}, 0L) != 0")).drop(
        "_block", *_BITMAP_WORD_COLUMNS
    )


def bitmap_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform a :func:`semi_join` using :func:`bitmap_flag_matching`."""
    return bitmap_flag_matching(rows, keys, "_listed").filter("_listed").drop("_listed")


def bitmap_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform an :func:`anti_join` using :func:`bitmap_flag_matching`."""
    return (
        bitmap_flag_matching(rows, keys, "_listed")
        .filter("NOT _listed")
        .drop("_listed")
    )
