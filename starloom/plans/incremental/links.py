"""Sync the stored job-to-skill links with each job's latest skill list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)

from starloom.model import Table, id_range_layout
from starloom.operators.facts import deduplicate_and_sort_links
from starloom.operators.keys import assign_surrogate_keys
from starloom.plans.incremental.ledger import delivery_ledger, accept_newer_changes
from starloom.plans.stored import reserve_initial_keys, reserve_next_keys
from starloom.sources.parquet import read_table
from starloom.sources.raw import FEED_SKILLS, JOB_SKILLS, POSTING_FEED
from starloom.sources.warehouse import Draft, Release, Warehouse

LINK_NATURAL_KEY = ("job_id", "skill_id")

SKILL_LINKS = Table(
    "job_skill_links",
    {"link_key": "bigint", **JOB_SKILLS.columns},
    primary_key="link_key",
    layout=id_range_layout("job_id", sort_by=LINK_NATURAL_KEY),
)
# Audit log of each release's action on every link of the affected jobs, with the link's previous key, if any.
LINK_ACTIONS = Table(
    "job_skill_link_actions",
    {**SKILL_LINKS.columns, "action": "string", "release": "bigint"},
    layout=id_range_layout("job_id"),
    belongs_to=SKILL_LINKS,
)
LINK_DELIVERIES = delivery_ledger(SKILL_LINKS)


def store_links(draft: Draft, links: DataFrame) -> None:
    """Deduplicate the links and write them with surrogate keys."""
    draft.drop(SKILL_LINKS)
    sorted_links = deduplicate_and_sort_links(links, *LINK_NATURAL_KEY)
    key_offset = reserve_initial_keys(draft, SKILL_LINKS)
    draft.write(
        SKILL_LINKS,
        assign_surrogate_keys(
            sorted_links, "link_key", after=key_offset, keep_ranges=True
        ),
        in_ranges=True,
    )


def sync_links(draft: Draft, feed: DataFrame, feed_skills: DataFrame) -> None:
    """Insert and delete links to match the latest deliveries, and log an action for every link of the affected jobs.

    A link deleted by an earlier batch reuses its previous surrogate key when reinserted.
    """
    draft.create(LINK_ACTIONS)
    deliveries = accept_newer_changes(
        draft, feed.select(*LINK_DELIVERIES.columns, "withdrawn"), LINK_DELIVERIES
    )
    if deliveries is None:
        return
    job_ids = deliveries.select("job_id")
    existing = draft.find(SKILL_LINKS, job_ids).withColumn("is_new", lit(False))
    previously_deleted = (
        draft.find(LINK_ACTIONS, job_ids)
        .filter("action = 'delete'")
        .select(*SKILL_LINKS.columns, lit(None))
    )
    incoming = feed_skills.join(
        deliveries.filter(~col("withdrawn")), "delivery_id"
    ).select(lit(None), *LINK_NATURAL_KEY, lit(True))
    action = (
        when(bool_and("is_new"), "insert")
        .when(bool_or("is_new"), "keep")
        .when(~F.max("is_new"), "delete")
    )
    link_diff = (
        existing.union(previously_deleted)
        .union(incoming)
        .groupBy(*LINK_NATURAL_KEY)
        .agg(F.max("link_key"), action, lit(draft.number))
    )
    actions = draft.append(
        LINK_ACTIONS,
        link_diff.toDF(*LINK_NATURAL_KEY, "link_key", "action", "release").dropna(
            subset="action"
        ),
    )

    inserts = actions.filter("action = 'insert'").select(*SKILL_LINKS.columns)
    unkeyed_links = inserts.filter(isnull("link_key")).select(*LINK_NATURAL_KEY)
    new_links = assign_surrogate_keys(
        unkeyed_links, "link_key", after=reserve_next_keys(draft, SKILL_LINKS)
    )
    # Replace all links of any job with a delete, because job ids are far more compact than (job, skill) pairs.
    jobs_with_deletes = actions.filter("action = 'delete'").select("job_id")
    retained_links = (
        actions.filter("action = 'keep'")
        .join(jobs_with_deletes, "job_id", "left_semi")
        .select(*SKILL_LINKS.columns)
    )
    draft.merge(
        SKILL_LINKS,
        jobs_with_deletes,
        new_links.union(inserts.dropna()).union(retained_links),
    )


def net_actions(release: Release) -> DataFrame:
    """Return the net action across batches for each link of a changed job, omitting links inserted then deleted."""
    history = (
        release.read(LINK_ACTIONS)
        .groupBy(*LINK_NATURAL_KEY)
        .agg(
            (min_by("action", "release") != "insert").alias("was_held"),
            (max_by("action", "release") != "delete").alias("is_held"),
        )
    )
    action = (
        when(~col("was_held"), "insert")
        .when(col("is_held"), "keep")
        .otherwise("delete")
    )
    return history.filter("was_held OR is_held").select(
        *LINK_NATURAL_KEY, action.alias("action")
    )


def bridge_incremental_sync(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sync the stored links with the feed and return the net action for each link of a changed job."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if SKILL_LINKS not in draft:
            store_links(draft, read_table(spark, source_dir, JOB_SKILLS))
    with warehouse.transaction() as draft:
        sync_links(
            draft,
            read_table(spark, source_dir, POSTING_FEED),
            read_table(spark, source_dir, FEED_SKILLS),
        )
    return net_actions(warehouse.latest())
