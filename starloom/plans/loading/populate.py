"""Full warehouse load. Rows that would violate a constraint are quarantined so that the rest can be published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
)

from starloom.concurrency import run_concurrently
from starloom.model import LoadWindow, Table, id_range_layout
from starloom.operators.constraints import enforce_constraints
from starloom.operators.facts import filter_to_load_window
from starloom.operators.joins import lookup, semi_join
from starloom.plans.loading.dimensions import write_dimensions
from starloom.plans.loading.facts import write_bridge, write_fact
from starloom.plans.loading.rejects import (
    REJECTED_LINKS,
    REJECTED_POSTINGS,
    with_reject_reason,
)
from starloom.plans.postings import CONTENT_COLUMNS, Sources, read_sources
from starloom.plans.schema import (
    BRIDGE,
    COMPANY_DIM,
    FACT,
    JOB_TITLE_DIM,
    LOAD_YEAR,
    STAR_TABLES,
)
from starloom.plans.stored import read_stored_postings
from starloom.sources.warehouse import Draft, Release, Warehouse

_JOB_ID_LAYOUT = id_range_layout("job_id")
QUARANTINED_POSTINGS = Table(
    "quarantined_postings",
    REJECTED_POSTINGS.columns,
    layout=_JOB_ID_LAYOUT,
    belongs_to=FACT,
)
QUARANTINED_LINKS = Table(
    "quarantined_links",
    REJECTED_LINKS.columns,
    layout=_JOB_ID_LAYOUT,
    belongs_to=BRIDGE,
)


def populate_dimensions(draft: Draft, sources: Sources, window: LoadWindow) -> None:
    """Write the seven dimension tables, skipping titles that exceed the title dimension's length limit."""
    write_dimensions(draft, sources, window, skip_long_titles=True)


def populate_fact(draft: Draft, sources: Sources, window: LoadWindow) -> None:
    """Write the fact table and quarantine postings with a missing or unknown company or an overlong title."""
    validated_postings = with_reject_reason(
        filter_to_load_window(sources.postings, "job_posted_date", window),
        sources.companies,
        window,
    )
    run_concurrently(
        draft.spark,
        lambda: write_fact(
            draft, validated_postings.filter(isnull("reason")).drop("reason"), window
        ),
        lambda: draft.write(
            QUARANTINED_POSTINGS, validated_postings.filter(isnotnull("reason"))
        ),
    )


def populate_bridge(draft: Draft, sources: Sources) -> None:
    """Write the bridge table and quarantine links from loaded jobs to skills missing from the catalog."""
    loaded_jobs = draft.read(FACT).select("job_id").distinct()
    unknown_skill_links = semi_join(
        sources.links.join(sources.skills, "skill_id", "left_anti"), loaded_jobs
    )
    run_concurrently(
        draft.spark,
        lambda: write_bridge(
            draft, sources.links.join(sources.skills, "skill_id", "left_semi")
        ),
        lambda: draft.write(
            QUARANTINED_LINKS,
            unknown_skill_links.withColumn("reason", lit("unknown_skill")),
        ),
    )


def populate(
    warehouse: Warehouse, sources: Sources, window: LoadWindow = LOAD_YEAR
) -> None:
    """Replace the star schema with a full load, publishing it only if all declared constraints pass."""
    with warehouse.transaction() as draft:
        draft.drop(*STAR_TABLES)
        populate_dimensions(draft, sources, window)
        populate_fact(draft, sources, window)
        populate_bridge(draft, sources)
        enforce_constraints(draft.read_all(STAR_TABLES))


def postings_with_skills(release: Release, *fact_columns: str) -> DataFrame:
    """Return every stored posting with its attributes, company name and ``skill_keys`` in ascending order.

    Tables that scale with the fact table are joined first, to avoid shuffling the small dimensions' text columns.
    """
    columns = ["job_key", "job_id", "date_posted", *CONTENT_COLUMNS]
    skill_keys = sort_array(collect_list("skill_key")).alias("skill_keys")
    with_company = lookup(
        release.read(FACT),
        release.read(COMPANY_DIM).select("company_key", "company_name"),
        ["company_key"],
    )
    with_title = lookup(
        with_company, release.read(JOB_TITLE_DIM), [JOB_TITLE_DIM.primary_key]
    )
    # Force a sort-merge join: Spark would broadcast based on the bridge's file size, but the arrays are much larger.
    fact = with_title.join(
        release.read(BRIDGE).groupBy("job_key").agg(skill_keys).hint("merge"),
        "job_key",
        "left",
    )
    postings = read_stored_postings(
        release, [*columns, "company_name", "skill_keys", *fact_columns], fact=fact
    )
    return postings.withColumn("skill_keys", coalesce("skill_keys", array()))


def warehouse_populate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the four raw tables into the nine star schema tables and return the denormalized postings."""
    warehouse = Warehouse(spark, warehouse_dir)
    populate(warehouse, read_sources(spark, source_dir))
    return postings_with_skills(warehouse.latest())
