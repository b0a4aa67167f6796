"""Merge new, corrected and withdrawn postings into an existing warehouse.

A job's latest delivery replaces all of its rows. Besides the fact table and its dimensions, the merge maintains
the bridge, the quarantine tables of a validated load and the deduplication results, where present.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, min_by, when

from starloom.concurrency import run_concurrently
from starloom.errors import InvalidWarehouseStateError
from starloom.functions.dates import date_from_key
from starloom.model import Dimension, LoadWindow, Table
from starloom.operators.dimensions import (
    extract_dimension,
    find_new_members,
    extract_distinct_members,
)
from starloom.operators.duplicates import (
    COPY,
    ORIGINAL,
    REPOST,
    classify,
    repeated_groups,
    get_same_day_duplicate_keys,
)
from starloom.operators.facts import filter_to_load_window
from starloom.operators.joins import lookup, semi_join, prefilter_by_keys, anti_join
from starloom.operators.ranking import get_latest_rows
from starloom.operators.reshape import union_all
from starloom.plans.incremental.ledger import delivery_ledger, accept_newer_changes
from starloom.plans.loading.facts import (
    build_bridge_rows,
    build_fact_rows,
    write_postings,
)
from starloom.plans.loading.populate import (
    QUARANTINED_LINKS,
    QUARANTINED_POSTINGS,
    populate,
    postings_with_skills,
)
from starloom.plans.loading.rejects import with_reject_reason
from starloom.plans.masters import COMPANY_MASTERS, SKILL_MASTERS, map_to_master_ids
from starloom.plans.postings import CONTENT_COLUMNS, read_raw_postings, read_sources
from starloom.plans.repair.duplicates import (
    DELETED_LINKS,
    DELETED_POSTINGS,
    repair_duplicates,
)
from starloom.plans.schema import (
    BRIDGE,
    COMPANY_DIM,
    EXTRACTED_DIMENSIONS,
    FACT,
    REPAIRED_FACT,
    FACT_DEDUP_SPEC,
    SKILLS_DIM,
    TITLE,
)
from starloom.plans.stored import (
    flag_is_relocated,
    reserve_next_keys,
    read_stored_postings,
    read_load_window,
)
from starloom.sources.parquet import read_table
from starloom.sources.raw import FEED_SKILLS, JOB_POSTINGS, POSTING_FEED
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Release, Warehouse

FACT_DELIVERIES = delivery_ledger(FACT)
# Audit log of duplicate status changes to rows that a release did not replace.
STATUS_CHANGES = Table(
    "status_changes",
    {
        **FACT.columns,
        "status_before": "string",
        "status": "string",
        "release": "bigint",
    },
    belongs_to=FACT,
)
# Columns that identify a fact row and its partition.
_FACT_LOOKUP_COLUMNS = ("job_key", "date_key")


def extend_dimensions(
    draft: Draft,
    postings: DataFrame,
    dimensions: Sequence[Dimension] = EXTRACTED_DIMENSIONS,
) -> dict[Dimension, DataFrame]:
    """Append new members from the postings and return a subset of each dimension that covers those postings.

    Existing members and their keys are unchanged.
    """

    def extend_dimension(dimension: Dimension) -> DataFrame:
        required = extract_distinct_members(postings, dimension)
        existing = prefilter_by_keys(
            draft.read(dimension.table), required, required.columns[0]
        )
        new_members = find_new_members(
            postings, dimension, existing, reserve_next_keys(draft, dimension.table)
        )
        return (
            existing
            if new_members.isEmpty()
            else existing.union(draft.append(dimension.table, new_members))
        )

    draft.create(*[dimension.table for dimension in dimensions])
    return dict(
        zip(
            dimensions,
            run_concurrently(
                draft.spark,
                *[partial(extend_dimension, dimension) for dimension in dimensions],
            ),
        )
    )


def _quarantine(
    draft: Draft,
    table: Table,
    rejected_rows: DataFrame,
    replaced_jobs: DataFrame | None,
) -> None:
    if replaced_jobs is None:
        draft.append(table, rejected_rows)
    else:
        draft.merge(table, replaced_jobs, rejected_rows)


def prepare_fact_rows(
    draft: Draft,
    postings: DataFrame,
    window: LoadWindow,
    replaced_jobs: DataFrame | None = None,
) -> DataFrame:
    """Convert raw postings to fact rows with new surrogate keys, adding any missing dimension members first.

    If the warehouse has a quarantine table, invalid postings are written to it, replacing any rows for ``replaced_jobs``.
    """
    postings = map_to_master_ids(draft, postings, COMPANY_MASTERS)
    if QUARANTINED_POSTINGS in draft:
        companies = prefilter_by_keys(
            draft.read(COMPANY_DIM).selectExpr("company_key AS company_id"),
            postings,
            "company_id",
        )
        validated = with_reject_reason(
            filter_to_load_window(postings, "job_posted_date", window),
            companies,
            window,
        )
        _quarantine(
            draft,
            QUARANTINED_POSTINGS,
            validated.filter(isnotnull("reason")),
            replaced_jobs,
        )
        postings = validated.filter(isnull("reason")).drop("reason")
    return build_fact_rows(
        extend_dimensions(draft, postings),
        postings,
        window,
        reserve_next_keys(draft, FACT, DELETED_POSTINGS),
    )


def _prepare_bridge_rows(
    draft: Draft, links: DataFrame, fact: DataFrame, linked_jobs: DataFrame
) -> DataFrame:
    """Build bridge rows for new fact rows. If a quarantine exists, invalid links replace its rows for ``linked_jobs``."""
    links = map_to_master_ids(draft, links, SKILL_MASTERS)
    if QUARANTINED_LINKS in draft:
        known_skill_ids = draft.read(SKILLS_DIM).select(
            col("skill_key").alias("skill_id")
        )
        orphan_links = semi_join(
            anti_join(links, known_skill_ids), fact.select("job_id").distinct()
        )
        draft.merge(
            QUARANTINED_LINKS,
            linked_jobs,
            orphan_links.withColumn("reason", lit("unknown_skill")),
        )
        links = semi_join(links, known_skill_ids)
    return build_bridge_rows(
        links, fact, after=reserve_next_keys(draft, BRIDGE, DELETED_LINKS)
    )


def read_loaded_rows(draft: Draft) -> DataFrame:
    """Read the fact table. If it has been deduplicated, include archived duplicates and add ``status_before`` to all rows."""
    if DELETED_POSTINGS not in draft:
        return draft.read(FACT)
    retained = draft.read(FACT).withColumn(
        "status_before", when(col("original_posting"), ORIGINAL).otherwise(REPOST)
    )
    duplicates = draft.read(DELETED_POSTINGS).withColumn("status_before", lit(COPY))
    return retained.drop("original_posting").unionByName(duplicates)


def _reclassify_duplicates(
    existing: DataFrame, outgoing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the incoming rows and any retained rows whose duplicate status changes, with their new ``status``.

    Only duplicate groups that gain or lose a row are reclassified. The scan is prefiltered by their title and company keys.
    """
    affected_groups = outgoing.select(*FACT_DEDUP_SPEC.content).union(
        incoming.select(*FACT_DEDUP_SPEC.content)
    )
    candidates = prefilter_by_keys(
        prefilter_by_keys(existing, affected_groups, "job_title_key"),
        affected_groups,
        "company_key",
    )
    retained = semi_join(candidates, affected_groups.distinct()).join(
        outgoing, "job_key", "left_anti"
    )
    group_rows = materialize(retained.unionByName(incoming, allowMissingColumns=True))
    classified = classify(
        group_rows,
        materialize(repeated_groups(group_rows, FACT_DEDUP_SPEC)),
        FACT_DEDUP_SPEC,
    )
    return materialize(
        classified.filter(~col("status").eqNullSafe(col("status_before")))
    )


def _merge_bridge(
    draft: Draft, delete_keys: DataFrame, upserts: DataFrame, links: DataFrame
) -> None:
    """Cascade fact changes to the bridge: delete the links of removed rows and archive the links of duplicates."""
    delete_keys = delete_keys.select("job_key")
    if DELETED_LINKS in draft:
        reclassified_keys = upserts.filter(isnotnull("status_before")).select("job_key")
        links = materialize(
            union_all(
                [
                    links,
                    draft.find(BRIDGE, reclassified_keys),
                    draft.find(DELETED_LINKS, reclassified_keys),
                ]
            )
        )
        duplicate_keys = get_same_day_duplicate_keys(upserts, "job_key")
        draft.merge(
            DELETED_LINKS,
            delete_keys,
            links.join(duplicate_keys, "job_key", "left_semi"),
        )
        links = links.join(duplicate_keys, "job_key", "left_anti")
    draft.merge(BRIDGE, delete_keys, links)


def replace_fact_rows(
    draft: Draft,
    outgoing: DataFrame,
    incoming: DataFrame,
    links: DataFrame | None,
    linked_jobs: DataFrame,
) -> None:
    """Replace ``outgoing`` rows with ``incoming`` rows, keeping the bridge, archived duplicates and repost flags in sync.

    ``outgoing`` is a subset of :func:`read_loaded_rows`. ``links`` holds the complete raw skill lists for
    ``linked_jobs``, which must include the job of every incoming row.
    """
    upserts, delete_keys = incoming, outgoing.select(*_FACT_LOOKUP_COLUMNS)
    if DELETED_POSTINGS in draft:
        upserts = _reclassify_duplicates(read_loaded_rows(draft), outgoing, incoming)
        reclassified = upserts.filter(isnotnull("status_before"))
        delete_keys = delete_keys.union(reclassified.select(*_FACT_LOOKUP_COLUMNS))
        status = col("status")
        retained = upserts.filter(status != COPY).withColumn(
            "original_posting", status == ORIGINAL
        )
        writes = [
            partial(draft.merge, REPAIRED_FACT, delete_keys, retained),
            partial(
                draft.merge,
                DELETED_POSTINGS,
                delete_keys,
                upserts.filter(status == COPY),
            ),
            partial(
                draft.append,
                STATUS_CHANGES,
                reclassified.withColumn("release", lit(draft.number)),
            ),
        ]
    else:
        writes = [partial(draft.merge, FACT, delete_keys, upserts)]
    if BRIDGE in draft:
        writes.append(
            lambda: _merge_bridge(
                draft,
                delete_keys,
                upserts,
                _prepare_bridge_rows(draft, links, incoming, linked_jobs),
            )
        )
    run_concurrently(draft.spark, *writes)


def merge_feed(
    draft: Draft, feed: DataFrame, feed_skills: DataFrame | None = None
) -> None:
    """Apply a batch of deliveries. Unaffected rows keep their keys, and unaffected partitions are not rewritten.

    ``feed_skills`` holds the deliveries' skill lists and is required if the warehouse has a bridge. Existing rows
    are located by predicate pushdown on Parquet statistics, and determine which partitions to rewrite.
    """
    if BRIDGE in draft and feed_skills is None:
        raise InvalidWarehouseStateError(
            "the warehouse has a bridge, so the merge needs the skills of the deliveries"
        )
    if flag_is_relocated(draft):
        raise InvalidWarehouseStateError(
            "the repost flag has moved to the junk dimension; rebuild the warehouse to merge"
        )
    draft.create(FACT, *[dimension.table for dimension in EXTRACTED_DIMENSIONS])
    deliveries = accept_newer_changes(draft, feed, FACT_DELIVERIES)
    if deliveries is None:
        return

    job_ids = deliveries.select("job_id")
    delivery_keys = deliveries.select("delivery_id", "job_id")
    postings = deliveries.filter(~col("withdrawn")).select(*JOB_POSTINGS.columns)
    incoming, outgoing = run_concurrently(
        draft.spark,
        lambda: prepare_fact_rows(
            draft, postings, read_load_window(draft), replaced_jobs=job_ids
        ),
        lambda: materialize(
            prefilter_by_keys(read_loaded_rows(draft), job_ids, "job_id").join(
                job_ids, "job_id", "left_semi"
            )
        ),
    )
    links = (
        prefilter_by_keys(feed_skills, delivery_keys, "delivery_id").join(
            delivery_keys, "delivery_id"
        )
        if BRIDGE in draft
        else None
    )
    replace_fact_rows(draft, outgoing, incoming, links, linked_jobs=job_ids)


def net_status_changes(release: Release) -> DataFrame:
    """Return postings with no applied delivery whose duplicate status has a net change across all merges."""
    posting_columns = [
        "job_key",
        "job_id",
        col("company_key").alias("company_id"),
        date_from_key("date_key").alias("date_posted"),
    ]
    postings = (
        release.read(STATUS_CHANGES)
        .groupBy(*posting_columns)
        .agg(
            min_by("status_before", "release").alias("status_before"),
            max_by("status", "release").alias("status_after"),
        )
    )
    changed = postings.filter("status_before != status_after").drop("job_key")
    return changed.join(release.read(FACT_DELIVERIES), "job_id", "left_anti")


def applied_deliveries(release: Release) -> DataFrame:
    """Return the latest applied ``delivery_id`` for each merged job."""
    return get_latest_rows(
        release.read(FACT_DELIVERIES), ["job_id"], ["received_at", "delivery_id"]
    ).drop("received_at")


def postings_with_delivery(
    release: Release,
    columns: Sequence[str] = (
        "job_key",
        "job_id",
        "date_posted",
        *CONTENT_COLUMNS,
        "delivery_id",
    ),
) -> DataFrame:
    """Return fact rows joined to their dimensions, each with its source ``delivery_id``, if any."""
    fact = lookup(release.read(FACT), applied_deliveries(release), ["job_id"])
    return read_stored_postings(release, columns, fact)


def fact_incremental_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the posting feed into the fact table and return the resulting postings.

    If the fact table does not exist, it is first loaded from the raw postings.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if FACT not in draft:
            write_postings(draft, read_raw_postings(spark, source_dir))
    with warehouse.transaction() as draft:
        feed_skills = (
            read_table(spark, source_dir, FEED_SKILLS) if BRIDGE in draft else None
        )
        merge_feed(draft, read_table(spark, source_dir, POSTING_FEED), feed_skills)
    return postings_with_delivery(warehouse.latest())


def repost_flag_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the feed into a deduplicated fact table and return postings outside the feed whose duplicate status changed.

    The warehouse is first loaded and deduplicated if needed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if FACT not in draft:
            write_postings(draft, read_raw_postings(spark, source_dir))
        if DELETED_POSTINGS not in draft:
            repair_duplicates(draft)
    with warehouse.transaction() as draft:
        draft.create(STATUS_CHANGES)
        feed_skills = (
            read_table(spark, source_dir, FEED_SKILLS) if BRIDGE in draft else None
        )
        merge_feed(draft, read_table(spark, source_dir, POSTING_FEED), feed_skills)
    return net_status_changes(warehouse.latest())


def warehouse_feed_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the validated, deduplicated star schema and return the postings with their skills.

    The bridge and quarantine tables are updated too. A warehouse without a fact table is first populated and deduplicated.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if FACT not in warehouse.latest():
        populate(warehouse, read_sources(spark, source_dir))
    with warehouse.transaction() as draft:
        if DELETED_POSTINGS not in draft:
            repair_duplicates(draft)
        merge_feed(
            draft,
            read_table(spark, source_dir, POSTING_FEED),
            read_table(spark, source_dir, FEED_SKILLS),
        )
    return postings_with_skills(warehouse.latest(), "original_posting")


def dimension_incremental_append(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the feed's new titles to the title dimension and return each member's previous and current key."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if TITLE.table not in draft:
            draft.write(
                TITLE.table,
                extract_dimension(read_raw_postings(spark, source_dir), TITLE),
            )
    before = warehouse.read(TITLE.table).withColumnRenamed(TITLE.key, "previous_key")
    with warehouse.transaction() as draft:
        extend_dimensions(
            draft,
            read_table(spark, source_dir, POSTING_FEED).filter(~col("withdrawn")),
            [TITLE],
        )
    comparison = warehouse.read(TITLE.table).join(
        before, list(TITLE.attributes), "left"
    )
    return comparison.select(
        TITLE.key,
        "previous_key",
        *TITLE.attributes,
        isnull("previous_key").alias("is_new"),
    )
