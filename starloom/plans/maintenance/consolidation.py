"""Merge duplicate companies and skills into master records and re-key the star schema to the master ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    min_by,
    sort_array,
)

from starloom import sizing
from starloom.concurrency import run_concurrently
from starloom.functions.dates import date_from_key
from starloom.functions.text import normalize_text
from starloom.model import Table
from starloom.operators.constraints import enforce_constraints
from starloom.operators.graph import connected_components, star_edges
from starloom.operators.joins import bitmap_semi_join, can_broadcast_bitmaps
from starloom.operators.reshape import union_all
from starloom.plans.loading.populate import populate
from starloom.plans.masters import COMPANY_MASTERS, SKILL_MASTERS, map_to_master_ids
from starloom.plans.matching.identity import company_match_edges
from starloom.plans.postings import read_sources
from starloom.plans.repair.duplicates import (
    DELETED_LINKS,
    DELETED_POSTINGS,
    repair_duplicates,
)
from starloom.plans.schema import (
    BRIDGE,
    COMPANY_DIM,
    FACT,
    FACT_DEDUP_SPEC,
    SKILLS_DIM,
    STAR_TABLES,
)
from starloom.plans.stored import read_star
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Release, Warehouse

# The company id that each posting had before a consolidation first re-keyed it.
FORMER_COMPANIES = Table(
    "former_companies",
    {"job_key": "bigint", "source_company_id": "bigint"},
    belongs_to=FACT,
)

# Placeholder names shared by unrelated skills, excluded from matching.
PLACEHOLDER_SKILLS = ("", "unknown")


def _consolidate_dimension(
    draft: Draft, dimension: Table, mapping_table: Table, edges: DataFrame
) -> bool:
    """Keep only the lowest key in each connected component as its master, and return whether any member was removed.

    Previously merged members stay linked to their master and are remapped if that master is merged in this run.
    """
    key = dimension.primary_key
    members = draft.read(dimension)
    nodes = members.select(key)
    has_mapping = mapping_table in draft
    if has_mapping:
        previous_edges = draft.read(mapping_table).toDF("a", "b").filter("a != b")
        nodes = nodes.union(previous_edges.select("a")).distinct()
        edges = edges.union(previous_edges)
    mapping = materialize(
        connected_components(nodes, edges, "master_id", "size").drop("size")
    )
    merged_members = mapping.filter(col(key) != col("master_id"))
    has_duplicates = not members.join(merged_members, key, "left_semi").isEmpty()
    if has_duplicates:
        draft.write(dimension, members.join(merged_members, key, "left_anti"))
    if (
        has_duplicates
        or not has_mapping
        or mapping.count() != draft.read(mapping_table).count()
    ):
        draft.write(mapping_table, mapping.toDF(*mapping_table.columns))
    return has_duplicates


def _consolidate_companies(draft: Draft) -> bool:
    companies = draft.read(COMPANY_DIM).select(
        "company_key", "company_name", "company_link"
    )
    return _consolidate_dimension(
        draft,
        COMPANY_DIM,
        COMPANY_MASTERS,
        company_match_edges(companies.toDF("company_id", "name", "link")),
    )


def _consolidate_skills(draft: Draft) -> bool:
    skills = draft.read(SKILLS_DIM).withColumn("form", normalize_text("skill_name"))
    named_skills = skills.filter(~col("form").isin(*PLACEHOLDER_SKILLS))
    return _consolidate_dimension(
        draft,
        SKILLS_DIM,
        SKILL_MASTERS,
        star_edges(named_skills, "skill_key", ["form"]),
    )


def _read_with_deleted(
    release: Release, table: Table, deleted_table: Table
) -> DataFrame:
    return union_all(
        release.read(source).select(*table.columns)
        for source in (table, deleted_table)
        if source in release
    )


def _rekey_fact(release: Release) -> DataFrame:
    """Re-key all loaded rows to their master company. Among resulting duplicates, keep the lowest source company id."""
    loaded_rows = _read_with_deleted(release, FACT, DELETED_POSTINGS).withColumn(
        "source_company_id", col("company_key")
    )
    grouped_postings = map_to_master_ids(
        release, loaded_rows, COMPANY_MASTERS, "company_key"
    ).groupBy("job_id", *FACT_DEDUP_SPEC.content_and_day)
    return grouped_postings.agg(
        min_by("job_key", "source_company_id").alias("job_key"),
        F.min("source_company_id").alias("source_company_id"),
    )


def _rekey_bridge(release: Release, fact: DataFrame) -> DataFrame:
    """Return one link per posting in ``fact`` and master skill, in sorted range partitions of bounded size.

    Nearly every link forms its own group, so the links are repartitioned before any task hash-aggregates them.
    """
    stored_links = _read_with_deleted(release, BRIDGE, DELETED_LINKS)
    job_keys = fact.select("job_key")
    matched_links = bitmap_semi_join(
        stored_links,
        broadcast(job_keys) if can_broadcast_bitmaps(job_keys) else job_keys,
    )
    num_partitions = sizing.task_count(release.spark, stored_links.count())
    links = map_to_master_ids(
        release, matched_links, SKILL_MASTERS, "skill_key"
    ).repartitionByRange(num_partitions, "job_key")
    unique_links = links.groupBy("job_key", "skill_key").agg(
        F.min(BRIDGE.primary_key).alias(BRIDGE.primary_key)
    )
    return unique_links.sortWithinPartitions(*BRIDGE.layout.sort_by)


def consolidate_members(draft: Draft) -> None:
    """Merge companies and skills into their masters, then re-key and deduplicate the fact and bridge tables.

    Companies match transitively on name (ignoring case and whitespace) or website; skills match on name.
    Postings keep their keys. The mappings are persisted: later merges and window rolls apply them on load, and they
    resolve the ids in the archive, which is not rewritten. An already consolidated star schema is left unchanged.
    """
    draft.create(FORMER_COMPANIES)
    dimensions_changed = run_concurrently(
        draft.spark,
        lambda: _consolidate_companies(draft),
        lambda: _consolidate_skills(draft),
    )
    if not any(dimensions_changed) and DELETED_POSTINGS in draft:
        return
    fact = materialize(_rekey_fact(draft))
    bridge, _ = run_concurrently(
        draft.spark,
        lambda: materialize(_rekey_bridge(draft, fact), 2 * sizing.ROWS_PER_TASK),
        lambda: draft.append_unseen(
            FORMER_COMPANIES,
            fact.filter("source_company_id != company_key"),
            ["job_key"],
        ),
    )
    draft.drop(DELETED_POSTINGS, DELETED_LINKS)
    repair_duplicates(
        draft, {FACT: fact.select(*FACT.columns), BRIDGE: bridge}, in_ranges=[BRIDGE]
    )
    enforce_constraints(draft.read_all(STAR_TABLES))


def consolidated_postings(release: Release) -> DataFrame:
    """Return every posting with its source company id, master company key and name, repost flag and ``skill_keys``."""
    skill_keys = sort_array(collect_list("skill_key")).alias("skill_keys")
    fact = release.read(FACT).join(
        release.read(BRIDGE).groupBy("job_key").agg(skill_keys), "job_key", "left"
    )
    with_source_company = fact.join(release.read(FORMER_COMPANIES), "job_key", "left")
    return (
        read_star(release)
        .describe(with_source_company, ["company_name"])
        .select(
            "job_key",
            "job_id",
            date_from_key("date_key").alias("date_posted"),
            coalesce("source_company_id", "company_key").alias("source_company_id"),
            "company_key",
            "company_name",
            "original_posting",
            coalesce("skill_keys", array()).alias("skill_keys"),
        )
    )


def warehouse_member_consolidation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge duplicate companies and skills, re-key and repair the star schema, and return the remaining postings.

    The warehouse is populated first if it has no fact table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if FACT not in warehouse.latest():
        populate(warehouse, read_sources(spark, source_dir))
    with warehouse.transaction() as draft:
        consolidate_members(draft)
    return consolidated_postings(warehouse.latest())
