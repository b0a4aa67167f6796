"""Roll the load window of a repaired star schema forward, archiving expired days and loading new ones."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starloom.concurrency import run_concurrently
from starloom.errors import ConstraintViolationError, InvalidWarehouseStateError
from starloom.functions.dates import UNKNOWN_DATE_KEY, date_key
from starloom.model import LoadWindow, Table
from starloom.operators.facts import in_window
from starloom.operators.integrity import compute_key_integrity_stats
from starloom.operators.joins import broadcast_if_small, prefilter_by_keys, anti_join
from starloom.plans.incremental.merge import (
    FACT_DELIVERIES,
    prepare_fact_rows,
    applied_deliveries,
    replace_fact_rows,
    read_loaded_rows,
)
from starloom.plans.loading.dimensions import extend_calendar
from starloom.plans.loading.facts import write_postings
from starloom.plans.postings import read_raw_postings
from starloom.plans.repair.duplicates import (
    DELETED_POSTINGS,
    repair_duplicates,
    repaired_postings,
)
from starloom.plans.schema import BRIDGE, DATE_DIM, FACT, REPAIRED_FACT
from starloom.plans.stored import (
    flag_is_relocated,
    reserve_next_keys,
    record_window,
    read_load_window,
)
from starloom.sources.parquet import read_table
from starloom.sources.raw import FEED_SKILLS, JOB_POSTINGS, JOB_SKILLS, POSTING_FEED
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Release, Warehouse

NEXT_WINDOW = LoadWindow(date(2023, 2, 1), date(2024, 1, 31))

ARCHIVED_POSTINGS = Table(
    "archived_postings", REPAIRED_FACT.columns, layout=FACT.layout, belongs_to=FACT
)
ARCHIVED_LINKS = Table(
    "archived_links", BRIDGE.columns, layout=BRIDGE.layout, belongs_to=BRIDGE
)
_LAST_KEY_BEFORE_ROLL = "last_key_before_roll"


def _validate_window_change(
    release: Release, old_window: LoadWindow, new_window: LoadWindow
) -> None:
    if (
        DELETED_POSTINGS not in release
        or BRIDGE not in release
        or flag_is_relocated(release)
    ):
        raise InvalidWarehouseStateError(
            "only a repaired star with its bridge, and the repost flag on its fact, can roll"
        )
    if new_window.first_day < old_window.first_day or (
        new_window.last_day,
        new_window.whole_last_day,
    ) < (old_window.last_day, old_window.whole_last_day):
        raise InvalidWarehouseStateError(
            f"the window {old_window.first_day} to {old_window.last_day} can only move forward"
        )
    if old_window.keep_undated and not new_window.keep_undated:
        raise InvalidWarehouseStateError(
            "undated postings never expire; rebuild the warehouse to leave them out"
        )


def _read_newly_covered(
    release: Release, source_dir: str, old_window: LoadWindow, new_window: LoadWindow
) -> tuple[DataFrame, DataFrame]:
    """Return the raw postings in the new window but not the old one, and a superset of their skill links.

    For jobs replaced or withdrawn by a merge, the applied delivery takes precedence over the stale source rows.
    """
    spark = release.spark
    is_new = in_window("job_posted_date", new_window) & ~in_window(
        "job_posted_date", old_window
    )
    postings = read_raw_postings(spark, source_dir).filter(is_new)
    links = read_table(spark, source_dir, JOB_SKILLS)
    if FACT_DELIVERIES in release:
        deliveries = materialize(applied_deliveries(release))
        feed = read_table(spark, source_dir, POSTING_FEED).filter(
            is_new & ~col("withdrawn")
        )
        feed_postings = (
            feed.join(deliveries, "delivery_id", "left_semi")
            .distinct()
            .select(*JOB_POSTINGS.columns)
        )
        feed_links = (
            read_table(spark, source_dir, FEED_SKILLS)
            .join(deliveries, "delivery_id")
            .select(*JOB_SKILLS.columns)
        )
        postings = postings.join(deliveries, "job_id", "left_anti").unionByName(
            feed_postings
        )
        links = links.join(deliveries, "job_id", "left_anti").unionByName(feed_links)
    return materialize(postings), links


def _build_incoming_rows(
    draft: Draft, postings: DataFrame, old_window: LoadWindow, new_window: LoadWindow
) -> DataFrame:
    """Convert postings to fact rows, excluding rows already loaded for the old window's possibly partial last day."""
    dedup_columns = [name for name in FACT.columns if name != FACT.primary_key]
    existing_rows = (
        read_loaded_rows(draft)
        .filter(col("date_key") == date_key(lit(old_window.last_day)))
        .select(*dedup_columns)
    )
    return materialize(
        anti_join(prepare_fact_rows(draft, postings, new_window), existing_rows)
    )


def _archive(draft: Draft, expired_rows: DataFrame) -> None:
    run_concurrently(
        draft.spark,
        lambda: draft.append(ARCHIVED_POSTINGS, expired_rows),
        lambda: draft.append(
            ARCHIVED_LINKS, draft.find(BRIDGE, expired_rows.select("job_key"))
        ),
    )


def roll_window(draft: Draft, source_dir: str, window: LoadWindow) -> None:
    """Incrementally update the star schema to match a full load and repair of ``window``, archiving expired rows.

    Only the new days are loaded from the sources. Retained rows and all dimension members keep their keys. Only
    adverts that gain or lose a row are re-evaluated: when an original is archived, its first repost replaces it.
    Deleted duplicates from expired days are purged so that a later merge cannot restore them.
    """
    old_window = read_load_window(draft)
    _validate_window_change(draft, old_window, window)
    if window == old_window:
        return
    draft.notes[_LAST_KEY_BEFORE_ROLL] = reserve_next_keys(
        draft, FACT, DELETED_POSTINGS
    )(0)
    has_expired = (col("date_key") < date_key(lit(window.first_day))) & (
        col("date_key") != UNKNOWN_DATE_KEY
    )
    postings, links = _read_newly_covered(draft, source_dir, old_window, window)
    incoming, outgoing, *_ = run_concurrently(
        draft.spark,
        lambda: _build_incoming_rows(draft, postings, old_window, window),
        lambda: materialize(read_loaded_rows(draft).filter(has_expired)),
        lambda: _archive(draft, draft.read(FACT).filter(has_expired)),
        lambda: extend_calendar(draft, replace(window, first_day=old_window.first_day)),
    )
    job_ids = incoming.select("job_id")
    new_links = prefilter_by_keys(links, job_ids, "job_id").join(
        broadcast_if_small(job_ids.distinct()), "job_id", "left_semi"
    )
    replace_fact_rows(draft, outgoing, incoming, new_links, linked_jobs=job_ids)
    record_window(draft, window)

    for name, key_stats in compute_key_integrity_stats(
        draft.read_all([DATE_DIM, FACT, BRIDGE])
    ).items():
        if key_stats.has_orphans or key_stats.has_repeats:
            raise ConstraintViolationError(
                f"the roll would leave repeated or missing keys in {name}"
            )


def rolled_postings(release: Release) -> DataFrame:
    """Return current and archived postings with their ``state`` since the last roll: archived, kept or added."""
    fact = release.read(FACT).withColumn("state", lit("kept"))
    bridge = release.read(BRIDGE)
    if ARCHIVED_POSTINGS in release:
        state = when(
            col("job_key") > release.notes[_LAST_KEY_BEFORE_ROLL], "added"
        ).otherwise("kept")
        archived = release.read(ARCHIVED_POSTINGS).withColumn("state", lit("archived"))
        fact = fact.withColumn("state", state).unionByName(archived)
        bridge = bridge.union(release.read(ARCHIVED_LINKS))
    return repaired_postings(fact, bridge, "state")


def warehouse_window_roll(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: LoadWindow = NEXT_WINDOW,
) -> DataFrame:
    """Roll the load window forward, archive expired days, load new ones, and return current and archived postings.

    The initial load and duplicate repair are run first if needed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if FACT not in draft:
            write_postings(
                draft,
                read_raw_postings(spark, source_dir),
                read_table(spark, source_dir, JOB_SKILLS),
            )
        if DELETED_POSTINGS not in draft:
            repair_duplicates(draft)
    with warehouse.transaction() as draft:
        roll_window(draft, source_dir, window)
    return rolled_postings(warehouse.latest())
