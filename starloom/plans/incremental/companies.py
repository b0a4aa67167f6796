"""Company dimension maintenance: SCD type 1 upserts, SCD type 2 history and late-arriving members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.errors import reconcile
from starloom.functions.text import coalesce_unknown
from starloom.model import Table, id_range_layout
from starloom.operators.dimensions import conform_dimension, fill_null_attributes
from starloom.operators.history import as_of_join, build_scd2_versions
from starloom.operators.integrity import count_foreign_key_orphans
from starloom.operators.joins import flag_matching, lookup, semi_join, anti_join
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.ranking import get_latest_rows
from starloom.plans.incremental.ledger import accept_newer_changes
from starloom.plans.loading.dimensions import COMPANY_COLUMN_MAP, company_dimension
from starloom.plans.postings import read_raw_postings
from starloom.plans.schema import COMPANY_DIM
from starloom.plans.stored import reserve_initial_keys, reserve_next_keys
from starloom.sources.parquet import read_table
from starloom.sources.raw import COMPANIES, COMPANY_CHANGES
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Warehouse

COMPANY_ATTRIBUTES = {
    name: sql_type
    for name, sql_type in COMPANY_DIM.columns.items()
    if name != "company_key"
}
CHANGE_ORDER = {"changed_at": "timestamp_ntz", "change_id": "bigint"}

APPLIED_CHANGES = Table(
    "company_dim_changes",
    {"company_key": "bigint", **CHANGE_ORDER},
    layout=COMPANY_DIM.layout,
    belongs_to=COMPANY_DIM,
)
PLACEHOLDERS = Table(
    "company_placeholders",
    {"company_key": "bigint", "jobs": "bigint", "first_posted": "timestamp_ntz"},
    belongs_to=COMPANY_DIM,
)
COMPANY_HISTORY = Table(
    "company_history",
    {
        "company_version_key": "bigint",
        "company_id": "bigint",
        "version": "int",
        **COMPANY_ATTRIBUTES,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    primary_key="company_version_key",
    optional=("valid_from", "valid_to"),
    layout=id_range_layout("company_id"),
)
# Retain every change: a no-op change can start a new version if a late-arriving change is inserted before it.
HISTORY_CHANGES = Table(
    "company_history_changes",
    {"company_id": "bigint", **CHANGE_ORDER, **COMPANY_ATTRIBUTES},
    layout=COMPANY_HISTORY.layout,
    belongs_to=COMPANY_HISTORY,
)


def _conform_changes(changes: DataFrame) -> DataFrame:
    return fill_null_attributes(changes).withColumnsRenamed(COMPANY_COLUMN_MAP)


def _ensure_company_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if COMPANY_DIM not in draft:
            draft.write(COMPANY_DIM, company_dimension(spark, source_dir))
    return warehouse


def overwrite_companies(draft: Draft, changes: DataFrame) -> None:
    """Upsert each company's latest state into the stored dimension (slowly changing dimension, type 1)."""
    latest_changes = accept_newer_changes(
        draft, _conform_changes(changes), APPLIED_CHANGES
    )
    if latest_changes is not None:
        draft.merge(COMPANY_DIM, latest_changes.select("company_key"), latest_changes)


def company_overwrite_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest company changes and label each row inserted, updated or unchanged relative to the source."""
    warehouse = _ensure_company_dimension(spark, source_dir, warehouse_dir)
    before = company_dimension(spark, source_dir).select(
        "company_key", struct(*COMPANY_ATTRIBUTES).alias("before")
    )
    with warehouse.transaction() as draft:
        overwrite_companies(draft, read_table(spark, source_dir, COMPANY_CHANGES))
    is_changed = col("before") != struct(*COMPANY_ATTRIBUTES)
    action = (
        when(isnull("before"), "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged")
    )
    return (
        warehouse.read(COMPANY_DIM)
        .join(before, "company_key", "left")
        .withColumn("action", action)
        .drop("before")
    )


def initialize_history(draft: Draft, companies: DataFrame) -> None:
    """Write the initial version of every company, with a null (unbounded) ``valid_from``."""
    draft.drop(COMPANY_HISTORY)
    members = conform_dimension(
        companies, {**COMPANY_COLUMN_MAP, "company_id": "company_id"}
    )
    initial_version = {
        "version": lit(1),
        "valid_from": lit(None),
        "valid_to": lit(None),
        "is_current": lit(True),
    }
    keyed_members = assign_surrogate_keys(
        members,
        COMPANY_HISTORY.primary_key,
        after=reserve_initial_keys(draft, COMPANY_HISTORY),
    )
    draft.write(COMPANY_HISTORY, keyed_members.withColumns(initial_version))


def extend_history(draft: Draft, changes: DataFrame) -> None:
    """Merge changes, including late-arriving ones, into the stored history (slowly changing dimension, type 2).

    Versions are rebuilt only for companies with a new change. A version whose ``valid_from`` is unchanged keeps
    its surrogate key.
    """
    conformed_changes = _conform_changes(changes).withColumnRenamed(
        "company_key", "company_id"
    )
    new_changes = draft.append_unseen(HISTORY_CHANGES, conformed_changes, ["change_id"])
    if new_changes.isEmpty():
        return
    affected_ids = materialize(new_changes.select("company_id").distinct())
    key = COMPANY_HISTORY.primary_key
    natural_key = ["company_id", "valid_from"]
    existing = draft.find(COMPANY_HISTORY, affected_ids)
    change_log = draft.find(HISTORY_CHANGES, affected_ids).withColumnRenamed(
        "changed_at", "valid_from"
    )
    change_states = get_latest_rows(change_log, natural_key, ["change_id"]).select(
        *natural_key, *COMPANY_ATTRIBUTES
    )
    states = (
        existing.filter(isnull("valid_from"))
        .select(*natural_key, *COMPANY_ATTRIBUTES)
        .union(change_states)
    )

    versions = materialize(
        lookup(
            build_scd2_versions(states, "company_id", list(COMPANY_ATTRIBUTES)),
            existing.select(*natural_key, key),
            natural_key,
        )
    )
    new_versions = assign_surrogate_keys(
        versions.filter(isnull(key)).drop(key),
        key,
        after=reserve_next_keys(draft, COMPANY_HISTORY),
    )
    draft.merge(
        COMPANY_HISTORY,
        affected_ids,
        versions.filter(isnotnull(key)).unionByName(new_versions),
    )

    current_counts = (
        draft.find(COMPANY_HISTORY, affected_ids)
        .groupBy("company_id")
        .agg(count_if("is_current").alias("versions"))
    )
    reconcile(
        "companies without exactly one current version",
        0,
        current_counts.filter("versions != 1").count(),
    )


def company_history_versions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the company history and return every version with its validity period."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if COMPANY_HISTORY not in draft:
            initialize_history(draft, read_table(spark, source_dir, COMPANIES))
        extend_history(draft, read_table(spark, source_dir, COMPANY_CHANGES))
    return warehouse.read(COMPANY_HISTORY)


def postings_company_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw posting with the company name as of posting time and the current company name."""
    postings = read_raw_postings(spark, source_dir).select(
        "job_id", "company_id", "job_posted_date"
    )
    changes = fill_null_attributes(
        read_table(spark, source_dir, COMPANY_CHANGES)
    ).select("company_id", *CHANGE_ORDER, "name")
    name_history = get_latest_rows(
        changes, ["company_id", "changed_at"], ["change_id"]
    ).withColumnsRenamed({"changed_at": "job_posted_date", "name": "name_then"})
    latest_names = get_latest_rows(
        changes, ["company_id"], list(CHANGE_ORDER)
    ).selectExpr("company_id", "name AS latest")
    names = (
        read_table(spark, source_dir, COMPANIES)
        .select("company_id", "name")
        .join(latest_names, "company_id", "full")
    )
    return lookup(
        as_of_join(postings, name_history, "company_id", "job_posted_date"),
        names,
        ["company_id"],
    ).select(
        *postings.columns,
        "change_id",
        coalesce_unknown(coalesce("name_then", "name")).alias("name_at_posting"),
        coalesce_unknown(coalesce("latest", "name")).alias("current_name"),
    )


def add_placeholders(draft: Draft, postings: DataFrame) -> None:
    """Add a placeholder member with unknown attributes for each referenced company missing from the dimension."""
    postings_with_company = postings.filter(isnotnull("company_id")).withColumnRenamed(
        "company_id", "company_key"
    )
    members = draft.read(COMPANY_DIM)
    placeholders = draft.append(
        PLACEHOLDERS,
        anti_join(postings_with_company, members.select("company_key"))
        .groupBy("company_key")
        .agg(
            count_distinct("job_id").alias("jobs"),
            F.min("job_posted_date").alias("first_posted"),
        ),
    )
    draft.append(
        COMPANY_DIM,
        placeholders.withColumns(
            {name: coalesce_unknown(lit(None)) for name in COMPANY_ATTRIBUTES}
        ),
    )
    orphan_counts = count_foreign_key_orphans(
        postings_with_company,
        {"company_key": draft.read(COMPANY_DIM).select("company_key")},
    )
    reconcile(
        "postings whose company has no member", 0, orphan_counts.first().orphan_rows
    )


def late_company_members(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add placeholders for late-arriving companies and resolve those whose attributes are in the change feed."""
    warehouse = _ensure_company_dimension(spark, source_dir, warehouse_dir)
    with warehouse.transaction() as draft:
        add_placeholders(draft, read_raw_postings(spark, source_dir))
    with warehouse.transaction() as draft:
        placeholder_ids = draft.read(PLACEHOLDERS).select(
            col("company_key").alias("company_id")
        )
        overwrite_companies(
            draft,
            semi_join(read_table(spark, source_dir, COMPANY_CHANGES), placeholder_ids),
        )
    release = warehouse.latest()
    resolved_keys = release.read(APPLIED_CHANGES).select("company_key").distinct()
    members = flag_matching(release.read(PLACEHOLDERS), resolved_keys, "resolved")
    return members.join(
        release.read(COMPANY_DIM).select("company_key", "company_name"), "company_key"
    )
