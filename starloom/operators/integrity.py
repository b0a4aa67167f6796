"""Structural and referential integrity checks: row counts, duplicate keys, orphans and key distribution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starloom import sizing
from starloom.functions.numbers import bitmap_bit, bitmap_block, sum_or_zero
from starloom.functions.rows import fingerprint
from starloom.model import Table
from starloom.operators.joins import (
    broadcast_if_small,
    flag_matching,
    semi_join,
    anti_join,
)
from starloom.operators.profiling import duplicate_keys, value_counts
from starloom.operators.reshape import literal_rows, union_all
from starloom.sources.scratch import materialize

_KEY = ("key_high", "key_low")
# Expected sample size per task. A key is considered hot if it would fill a tenth of a task.
_SAMPLED_PER_TASK = 200


def row_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return ``table_name, row_count`` for every table, including empty ones."""
    return union_all(
        df.select(lit(table.name).alias("table_name"), count("*").alias("row_count"))
        for table, df in tables.items()
    )


def _find_duplicate_keys_bounded(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Run :func:`duplicate_keys` on a nearly unique key while keeping task sizes bounded.

    Map-side aggregation would hold every key of a file in memory without reducing the shuffle, so rows are
    repartitioned first. Only hot keys are aggregated map-side. Sampling chooses the path; both give exact counts.
    """
    rows = df.select(*key_cols)
    num_tasks = sizing.task_count(df.sparkSession, rows.count())
    if num_tasks == 1:
        return duplicate_keys(rows, key_cols)
    sample_counts = value_counts(
        rows.sample(_SAMPLED_PER_TASK / sizing.ROWS_PER_TASK, seed=0), key_cols
    )
    hot_keys = materialize(
        sample_counts.filter(col("row_count") >= _SAMPLED_PER_TASK / 10).select(
            *key_cols
        )
    )
    if hot_keys.isEmpty():
        return duplicate_keys(rows.repartition(num_tasks, *key_cols), key_cols)
    hot_keys = broadcast_if_small(hot_keys)
    non_skewed_rows = anti_join(rows, hot_keys).repartition(num_tasks, *key_cols)
    return duplicate_keys(non_skewed_rows, key_cols).union(
        duplicate_keys(semi_join(rows, hot_keys), key_cols)
    )


def find_primary_key_violations(
    tables: Mapping[Table, DataFrame], keys: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Return ``table_name, key_value, row_count`` for every duplicate key. Composite keys are joined with ``/``."""
    return union_all(
        _find_duplicate_keys_bounded(df, keys[table]).select(
            lit(table.name).alias("table_name"),
            concat_ws("/", *keys[table]).alias("key_value"),
            "row_count",
        )
        for table, df in tables.items()
    )


def count_key_usage(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``parent, uses, is_member`` for each key in the child or a parent, plus a placeholder row per parent.

    Each parent must contain only its key columns, with the same names and types as in ``child``. All parents are
    checked in one scan of the child and one aggregation. There is no join, so a hot key is reduced to one row per
    map task and duplicate parent keys cause no fan-out.
    """

    def build_tagged_key(name: str) -> Column:
        hash_parts = fingerprint(parents[name].columns, into=_KEY)
        return struct(
            lit(name).alias("parent"),
            *[part.alias(column) for column, part in hash_parts.items()],
        )

    child_keys = child.select(
        inline(array(*map(build_tagged_key, parents))), lit(False).alias("is_member")
    )
    parent_keys = union_all(
        df.select(build_tagged_key(name).alias("entry")) for name, df in parents.items()
    )
    placeholders = literal_rows(
        child.sparkSession, {"parent": "string"}, [[name] for name in parents]
    )
    return (
        child_keys.union(parent_keys.select("entry.*", lit(True)))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*_KEY, "parent")
        .agg(
            count_if(~col("is_member")).alias("uses"),
            (count_if("is_member") > 0).alias("is_member"),
        )
        .drop(*_KEY)
    )


def count_foreign_key_orphans(
    child: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``foreign_key, checked_rows, orphan_rows`` per parent. See :func:`count_key_usage` for the inputs."""
    orphan_count = when(~col("is_member"), col("uses"))
    per_parent = count_key_usage(child, parents).groupBy(
        col("parent").alias("foreign_key")
    )
    return per_parent.agg(
        sum_or_zero("uses").alias("checked_rows"),
        sum_or_zero(orphan_count).alias("orphan_rows"),
    )


def summarize_member_usage(
    child: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each parent's member count, unreferenced member count and maximum child rows per member."""
    reference_count = when(col("is_member"), col("uses"))
    per_parent = count_key_usage(child, parents).groupBy(
        col("parent").alias("table_name")
    )
    return per_parent.agg(
        count(reference_count).alias("members"),
        count_if(reference_count == 0).alias("unused_members"),
        coalesce(F.max(reference_count), lit(0)).alias("max_postings"),
    )


def bridge_orphans(
    bridge: DataFrame, owners: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row of bridge table orphan counts. ``owners`` and ``members`` must contain only key columns.

    ``orphan_owner``, ``orphan_member`` and ``orphan_both`` count subsets of ``link_rows``; ``unlinked_owners``
    counts the distinct owners that no bridge row references.
    """
    links = flag_matching(bridge, members.distinct(), "_known").select(
        *owners.columns, "_known"
    )
    per_owner = (
        links.unionByName(owners, allowMissingColumns=True)
        .groupBy(*owners.columns)
        .agg(
            count("_known").alias("links"),
            count_if(~col("_known")).alias("stray_links"),
            bool_or(isnull("_known")).alias("is_listed"),
        )
    )
    is_owner_missing = ~col("is_listed")
    return per_owner.agg(
        sum_or_zero("links").alias("link_rows"),
        sum_or_zero(when(is_owner_missing, col("links"))).alias("orphan_owner"),
        sum_or_zero("stray_links").alias("orphan_member"),
        sum_or_zero(when(is_owner_missing, col("stray_links"))).alias("orphan_both"),
        count_if(col("links") == 0).alias("unlinked_owners"),
    )


def count_rows_per_foreign_key(
    fact: DataFrame, key: str, count_col: str = "job_count"
) -> DataFrame:
    """Count fact rows per foreign key value, ordered by count descending and then by key ascending."""
    return value_counts(fact, [key], count_col).orderBy(desc(count_col), key)


class KeyIntegrityStats(NamedTuple):
    """A table's row count, with flags for duplicate primary keys and null or unmatched foreign keys referencing it."""

    rows: int = 0
    has_repeats: bool = False
    has_orphans: bool = False


def compute_key_integrity_stats(
    tables: Mapping[Table, DataFrame],
) -> dict[str, KeyIntegrityStats]:
    """Run an exact check of all integer primary and foreign key constraints in a schema at once.

    Every table is scanned once. Keys are packed into bitmaps of 64 consecutive values before the shuffle, which
    for dense surrogate keys moves 1/64 as much data as grouping by key. A block has a duplicate if it has more
    rows than set bits, and an orphan if a foreign key sets a bit that no primary key does. Foreign keys that
    reference tables outside ``tables`` are skipped.
    """
    table_ids = {table.name: table_id for table_id, table in enumerate(tables)}

    def explode_keys(table: Table, df: DataFrame) -> DataFrame:
        fk_targets = {
            column: parent.name
            for column, parent in table.foreign_keys.items()
            if parent.name in table_ids
        }
        keys_sql = ", ".join(
            f"bigint({column})" for column in [table.primary_key, *fk_targets]
        )
        table_ids_sql = ", ".join(
            str(table_ids[table_name])
            for table_name in [table.name, *fk_targets.values()]
        )
        exploded = df.selectExpr(f"posexplode(array({keys_sql})) AS (place, key)")
        return exploded.selectExpr(
            f"array({table_ids_sql})[place] AS owner", "key", "place = 0 AS is_primary"
        )

    # Null keys are grouped into a separate block.
    bit = coalesce(bitmap_bit("key"), lit(1))
    blocks = (
        union_all(explode_keys(table, df) for table, df in tables.items())
        .groupBy("owner", bitmap_block("key"))
        .agg(
            count_if("is_primary").alias("rows"),
            bit_or(when(col("is_primary"), bit).otherwise(0)).alias("present"),
            bit_or(bit).alias("mentioned"),
        )
    )
    table_stats = blocks.groupBy("owner").agg(
        F.sum("rows"),
        bool_or(col("rows") > bit_count("present")),
        bool_or(col("mentioned") != col("present")),
    )
    stats_by_id = {
        table_id: KeyIntegrityStats(*metrics)
        for table_id, *metrics in table_stats.collect()
    }
    return {
        name: stats_by_id.get(table_id, KeyIntegrityStats())
        for name, table_id in table_ids.items()
    }
