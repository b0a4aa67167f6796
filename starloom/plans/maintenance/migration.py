"""Migrate the salary columns of a stored warehouse to a new decimal type without reloading the sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from starloom.concurrency import run_concurrently
from starloom.errors import SchemaMismatchError, reconcile
from starloom.functions.rows import any_of, row_hash
from starloom.model import Table
from starloom.plans.incremental.merge import (
    STATUS_CHANGES,
    merge_feed,
    postings_with_delivery,
)
from starloom.plans.loading.populate import QUARANTINED_POSTINGS
from starloom.plans.maintenance.window import ARCHIVED_POSTINGS
from starloom.plans.postings import SALARY_COLUMNS
from starloom.plans.repair.duplicates import DELETED_POSTINGS
from starloom.plans.schema import FACT
from starloom.sources.parquet import salary_type
from starloom.sources.warehouse import Draft, Warehouse

# Tables other than the fact table that store postings. Reports pick up the new type on their next write.
_AUXILIARY_POSTING_TABLES = (
    DELETED_POSTINGS,
    QUARANTINED_POSTINGS,
    ARCHIVED_POSTINGS,
    STATUS_CHANGES,
)


def _cast_salaries(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return rows.withColumns(
        {name: col(name).try_cast(types[name]) for name in SALARY_COLUMNS}
    )


def _compute_migration_stats(rows: DataFrame, new_type: str) -> Row:
    """Return the row count (``rows``), checksum (``digest``) and count of rows the cast would alter (``misfits``)."""
    types = dict(rows.dtypes)
    is_lossy_cast = any_of(
        ~col(name).try_cast(new_type).try_cast(types[name]).eqNullSafe(col(name))
        for name in SALARY_COLUMNS
    )
    digest = F.sum(row_hash(rows.columns).cast("decimal(38,0)"))
    return rows.agg(
        count("*").alias("rows"),
        digest.alias("digest"),
        count_if(is_lossy_cast).alias("misfits"),
    ).first()


def _rewrite_table(draft: Draft, table: Table, new_type: str, before: Row) -> None:
    old_types = draft.types(table)
    new_types = {**old_types, **dict.fromkeys(SALARY_COLUMNS, new_type)}
    migrated_df = draft.write(
        replace(table, columns=new_types), _cast_salaries(draft.read(table), new_types)
    )
    after = _compute_migration_stats(_cast_salaries(migrated_df, old_types), new_type)
    reconcile(f"rows of {table.name}", before.rows, after.rows)
    reconcile(
        f"digest of the keys and values of {table.name}", before.digest, after.digest
    )


def migrate_salaries(draft: Draft, new_type: str) -> None:
    """Migrate the salary columns of the fact table and the auxiliary posting tables to ``new_type``.

    A type that would round or overflow any stored value is rejected before anything is written. Rewritten tables are
    read back and reconciled with the originals by row count and checksum. Tables already using the type are skipped.
    """
    new_type = salary_type(draft.spark, new_type)
    table_dfs = draft.read_all(
        [FACT, *[table for table in _AUXILIARY_POSTING_TABLES if table in draft]]
    )
    pending_tables = [
        table
        for table in table_dfs
        if any(draft.types(table)[name] != new_type for name in SALARY_COLUMNS)
    ]
    stats_before = dict(
        zip(
            pending_tables,
            run_concurrently(
                draft.spark,
                *[
                    partial(_compute_migration_stats, table_dfs[table], new_type)
                    for table in pending_tables
                ],
            ),
        )
    )
    if violations := [
        f"{stats.misfits} rows of {table.name}"
        for table, stats in stats_before.items()
        if stats.misfits
    ]:
        raise SchemaMismatchError(
            f"{new_type} cannot hold the salaries of {' and '.join(violations)}"
        )
    run_concurrently(
        draft.spark,
        *[
            partial(_rewrite_table, draft, table, new_type, stats_before[table])
            for table in pending_tables
        ],
    )


def merge_wider_export(
    warehouse: Warehouse,
    feed: DataFrame,
    new_type: str,
    feed_skills: DataFrame | None = None,
) -> DataFrame:
    """Migrate the warehouse to a feed's declared salary type, merge the feed, and return postings with salaries."""
    new_type = salary_type(warehouse.spark, new_type)
    feed_types = dict(feed.dtypes)
    for name in SALARY_COLUMNS:
        if feed_types.get(name) != new_type:
            raise SchemaMismatchError(
                f"{name} of the feed should be {new_type} but is {feed_types.get(name, 'missing')}"
            )
    with warehouse.transaction() as draft:
        migrate_salaries(draft, new_type)
    with warehouse.transaction() as draft:
        merge_feed(draft, feed, feed_skills)
    columns = [
        "job_key",
        "job_id",
        "company_id",
        "date_posted",
        "delivery_id",
        *SALARY_COLUMNS,
    ]
    return postings_with_delivery(warehouse.latest(), columns)
