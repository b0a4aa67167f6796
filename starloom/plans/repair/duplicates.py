"""Duplicate repair, with a dry run and row count reconciliation.

Same-day duplicates are artefacts of data collection and are deleted. Reposts are real events, so they are kept and
flagged. Deleted rows are archived, because a duplicate is restored if the retained posting is later withdrawn.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, isnull, lit

from starloom.concurrency import run_concurrently
from starloom.errors import (
    ConstraintViolationError,
    InvalidWarehouseStateError,
    reconcile,
)
from starloom.functions.dates import date_from_key
from starloom.model import Table
from starloom.operators import duplicates, mutations
from starloom.operators.integrity import compute_key_integrity_stats
from starloom.operators.joins import (
    flag_matching,
    bitmap_semi_join,
    lookup,
    semi_join,
    can_broadcast_bitmaps,
)
from starloom.operators.reshape import concat_columns
from starloom.plans.auditing.subject import load_audit_target
from starloom.plans.loading.facts import write_postings
from starloom.plans.postings import read_raw_postings
from starloom.plans.schema import BRIDGE, FACT, REPAIRED_FACT, FACT_DEDUP_SPEC
from starloom.plans.stored import flag_is_relocated
from starloom.sources.parquet import read_table
from starloom.sources.raw import JOB_SKILLS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Release, Warehouse

DELETED_POSTINGS = Table(
    "deleted_postings",
    FACT.columns,
    layout=replace(FACT.layout, sort_by=()),
    belongs_to=FACT,
)
DELETED_LINKS = Table(
    "deleted_links",
    BRIDGE.columns,
    layout=replace(BRIDGE.layout, sort_by=()),
    belongs_to=BRIDGE,
)


def _find_duplicates(fact: DataFrame, dedup_spec: duplicates.DedupColumns) -> DataFrame:
    """Return the same-day duplicates and reposts, labelled by ``status``."""
    classified = duplicates.classify(
        fact, materialize(duplicates.repeated_groups(fact, dedup_spec)), dedup_spec
    )
    return materialize(classified.filter(col("status") != duplicates.ORIGINAL))


def _flag_reposts(fact: DataFrame, repost_keys: DataFrame) -> DataFrame:
    with_default_flag = mutations.add_column(fact, "original_posting", True)
    return mutations.update_where_in(
        with_default_flag, repost_keys, {"original_posting": False}
    )


def _write_repaired(
    draft: Draft,
    tables: Mapping[Table, DataFrame],
    duplicate_rows: DataFrame,
    in_ranges: Collection[Table],
) -> None:
    """Write the tables with reposts flagged, moving the same-day duplicates in ``duplicate_rows`` to the archive."""
    delete_keys, repost_keys = duplicates.get_same_day_duplicate_keys(
        duplicate_rows, "job_key"
    ), duplicates.get_repost_keys(duplicate_rows, "job_key")
    if can_broadcast_bitmaps(duplicate_rows.select("job_key")):
        delete_keys, repost_keys = broadcast(delete_keys), broadcast(repost_keys)
    else:
        # Only a broadcast join preserves the input partitioning.
        in_ranges = ()
    remaining = mutations.cascade_delete(tables, FACT, delete_keys)
    writes = [
        lambda: draft.write(
            REPAIRED_FACT,
            _flag_reposts(remaining[FACT], repost_keys),
            FACT in in_ranges,
        ),
        lambda: draft.append(
            DELETED_POSTINGS, duplicate_rows.filter(col("status") == duplicates.COPY)
        ),
    ]
    if BRIDGE in tables:
        writes.append(
            lambda: draft.write(BRIDGE, remaining[BRIDGE], BRIDGE in in_ranges)
        )
        writes.append(
            lambda: draft.append(
                DELETED_LINKS, bitmap_semi_join(tables[BRIDGE], delete_keys)
            )
        )
    run_concurrently(draft.spark, *writes)


def repair_duplicates(
    draft: Draft,
    tables: Mapping[Table, DataFrame] | None = None,
    in_ranges: Collection[Table] = (),
) -> None:
    """Delete same-day duplicates from the fact table and the bridge (if present), then flag reposts.

    Retained rows keep their keys and do not inherit the skills of deleted duplicates. Before publishing, the written
    row counts are reconciled with those expected from the duplicate group sizes, and the bridge is checked for orphans.
    ``tables`` can supply new fact and bridge contents, which are written only after being repaired. Tables listed in
    ``in_ranges`` are already range-partitioned by their sort order, one range per task, so need no shuffle on write.
    """
    if flag_is_relocated(draft):
        raise InvalidWarehouseStateError(
            "the repost flag has moved to the junk dimension; rebuild the warehouse to repair it"
        )
    file_partitioned = {}
    if not tables:
        tables = draft.read_all(table for table in (FACT, BRIDGE) if table in draft)
        file_partitioned = {
            table: draft.read_by_file(table)
            for table in tables
            if draft.is_one_write(table)
        }
    fact = tables[FACT]
    expected, duplicate_rows = run_concurrently(
        draft.spark,
        duplicates.duplicate_totals(fact, FACT_DEDUP_SPEC).first,
        lambda: _find_duplicates(fact, FACT_DEDUP_SPEC),
    )
    _write_repaired(
        draft,
        {**tables, **file_partitioned},
        duplicate_rows,
        [*in_ranges, *file_partitioned],
    )

    delete_stats, flagged_count, integrity_stats = run_concurrently(
        draft.spark,
        lambda: mutations.delete_audit(
            fact,
            draft.read(FACT),
            duplicates.get_same_day_duplicate_keys(duplicate_rows, "job_key"),
        ).first(),
        lambda: draft.read(FACT).filter(~col("original_posting")).count(),
        lambda: compute_key_integrity_stats(draft.read_all(tables))[FACT.name],
    )
    reconcile(
        "fact rows to delete", expected.rows_to_delete, delete_stats.rows_to_delete
    )
    reconcile(
        "remaining fact rows", delete_stats.expected_rows, delete_stats.actual_rows
    )
    reconcile("flagged reposts", expected.reposts, flagged_count)
    if integrity_stats.has_orphans:
        raise ConstraintViolationError(
            "the repair would leave bridge rows without their fact row"
        )


def repaired_postings(
    fact: DataFrame, bridge: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return repaired fact rows with their posting date, ``extra_columns``, repost flag and ``skill_count``."""
    return fact.join(bridge.groupBy("job_key").count(), "job_key", "left").select(
        "job_key",
        "job_id",
        col("company_key").alias("company_id"),
        date_from_key("date_key").alias("date_posted"),
        *extra_columns,
        "original_posting",
        coalesce("count", lit(0)).alias("skill_count"),
    )


def _ensure_repaired_release(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> Release:
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if FACT not in draft:
            write_postings(
                draft,
                read_raw_postings(spark, source_dir),
                read_table(spark, source_dir, JOB_SKILLS),
            )
    with warehouse.transaction() as draft:
        repair_duplicates(draft)
    return warehouse.latest()


def warehouse_duplicate_repair(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete same-day duplicates from the stored fact and bridge, flag reposts, and return the remaining postings.

    If the warehouse has no fact table, it is loaded from the sources first.
    """
    release = _ensure_repaired_release(spark, source_dir, warehouse_dir)
    return repaired_postings(release.read(FACT), release.read(BRIDGE))


def deleted_link_report(release: Release) -> DataFrame:
    """Count each skill's links before and after the repair, and the deleted links that the retained posting lacks."""
    retained = release.read(FACT).select(
        *FACT_DEDUP_SPEC.content_and_day, col("job_key").alias("kept_job_key")
    )
    deleted_to_retained = lookup(
        release.read(DELETED_POSTINGS),
        retained,
        FACT_DEDUP_SPEC.content_and_day,
        "inner",
    )
    deleted_links = materialize(
        release.read(DELETED_LINKS)
        .join(deleted_to_retained, "job_key")
        .select("kept_job_key", "skill_key")
    )
    bridge = release.read(BRIDGE).select(
        col("job_key").alias("kept_job_key"), "skill_key"
    )
    matched_links = semi_join(bridge, deleted_links.distinct())
    links = flag_matching(deleted_links, matched_links, "survives").unionByName(
        bridge, allowMissingColumns=True
    )
    return links.groupBy("skill_key").agg(
        count("*").alias("links_before"),
        count("survives").alias("links_deleted"),
        count_if(isnull("survives")).alias("links_after"),
        count_if(~col("survives")).alias("links_lost"),
    )


def bridge_cascade_delete(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cascade the deletion of same-day duplicates to the bridge, and report the deleted links per skill."""
    return deleted_link_report(
        _ensure_repaired_release(spark, source_dir, warehouse_dir)
    )


def same_day_delete_list(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Dry run: list the postings that the repair would delete, each with the id of the retained posting."""
    star, dedup_spec = load_audit_target(spark, source_dir, warehouse_dir, "company_id")
    same_day_duplicates = duplicates.surplus_rows(star.fact, dedup_spec)
    return same_day_duplicates.selectExpr(
        "job_id",
        "company_key AS company_id",
        "date_posted",
        "kept_job_id",
        "occurrences",
    )


def delete_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the row counts expected from the duplicate group sizes with the actual counts after a repair.

    The actual counts come from running the repair on a scratch copy of the fact table. The warehouse is not modified.
    """
    star, dedup_spec = load_audit_target(spark, source_dir, warehouse_dir)
    fact = materialize(star.fact.select(*dedup_spec.content_and_day, dedup_spec.row_id))
    duplicate_rows = _find_duplicates(fact, dedup_spec)
    same_day_duplicates, reposts = (
        duplicate_rows.filter(col("status") == status).drop("status")
        for status in (duplicates.COPY, duplicates.REPOST)
    )
    repaired = materialize(
        _flag_reposts(mutations.delete_keys(fact, same_day_duplicates), reposts)
    )
    actual_counts = concat_columns(
        mutations.delete_audit(fact, repaired, same_day_duplicates).select(
            "rows_before", "actual_rows"
        ),
        repaired.agg(count_if(~col("original_posting")).alias("reposts_flagged")),
    )
    return concat_columns(
        duplicates.duplicate_totals(fact, dedup_spec), actual_counts
    ).select(
        "rows_before",
        "duplicate_groups",
        "rows_in_groups",
        "rows_to_delete",
        (col("rows_before") - col("rows_to_delete")).alias("expected_rows"),
        "actual_rows",
        "reposts_flagged",
    )
