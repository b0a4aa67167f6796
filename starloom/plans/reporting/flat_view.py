"""Denormalised table of repaired postings for BI tools. Skills are stored as an array to avoid double counting."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_set, sort_array, struct

from starloom.errors import InvalidWarehouseStateError
from starloom.functions.dates import weekend_label, year_quarter
from starloom.functions.text import coalesce_unknown
from starloom.model import Table
from starloom.operators.dimensions import conform_dimension
from starloom.operators.duplicates import is_first_day
from starloom.operators.joins import lookup
from starloom.operators.star import Star, drill_through
from starloom.plans.loading.dimensions import SKILL_COLUMN_MAP
from starloom.plans.postings import (
    SALARY_COLUMNS,
    Sources,
    deduplicate_same_day,
    read_sources,
    fingerprint_dedup_spec,
    with_skills,
)
from starloom.plans.repair.duplicates import DELETED_POSTINGS
from starloom.plans.schema import BRIDGE, PROFILE, SKILLS_DIM
from starloom.plans.stored import read_star
from starloom.sources.warehouse import Release, Warehouse

BI_POSTINGS = Table("bi_postings")
FLAT_STAR = Table("flat_star")
DISPLAY_ATTRIBUTES = (
    "job_title",
    "job_title_short",
    "job_country",
    "job_location",
    "job_via",
    "job_schedule_type",
    "job_work_from_home",
    *SALARY_COLUMNS,
)
OUTPUT_COLUMNS = (
    "job_id",
    "date_posted",
    "year_quartal",
    "weekend",
    "company_name",
    *DISPLAY_ATTRIBUTES,
    "original_posting",
    "skill_names",
)

# Replacing a view is not atomic in Spark, so two threads in the same application can race.
_view_replace_lock = Lock()


def _skill_names(links: DataFrame, skills: DataFrame, group_key: str) -> DataFrame:
    """Collect the names of the distinct catalogued skills for each ``group_key``, ordered by skill key."""
    skill_names = sort_array(collect_set(struct("skill_key", "skill_name")))[
        "skill_name"
    ]
    return (
        links.join(skills, "skill_key")
        .groupBy(group_key)
        .agg(skill_names.alias("skill_names"))
    )


def flatten_star(release: Release) -> DataFrame:
    """Denormalise a stored, repaired star schema into one flat table."""
    star = read_star(release)
    skill_names = _skill_names(
        release.read(BRIDGE), release.read(SKILLS_DIM), "job_key"
    )
    fact = star.fact.join(skill_names, "job_key", "left").withColumn(
        "skill_names", coalesce("skill_names", array())
    )
    stored_names = {
        "year_quartal": "date_posted_year_quartal",
        "weekend": "date_posted_weekend",
        **PROFILE.attributes,
    }
    return drill_through(
        Star(fact, star.dimensions),
        [stored_names.get(name, name) for name in OUTPUT_COLUMNS],
    ).toDF(*OUTPUT_COLUMNS)


def flatten_sources(sources: Sources) -> DataFrame:
    """Build the flat table directly from the raw tables, as if they had been fully loaded and repaired."""
    links = sources.links.withColumnRenamed("skill_id", "skill_key")
    skill_names = _skill_names(
        links, conform_dimension(sources.skills, SKILL_COLUMN_MAP), "job_id"
    )
    postings = deduplicate_same_day(sources.postings, "company_id", *DISPLAY_ATTRIBUTES)
    postings = postings.withColumn(
        "original_posting", is_first_day(fingerprint_dedup_spec())
    )
    postings = lookup(
        postings, sources.companies.select("company_id", "name"), ["company_id"]
    )
    derived_columns = {
        "year_quartal": year_quarter("date_posted"),
        "weekend": weekend_label("date_posted"),
        "company_name": coalesce_unknown("name"),
        "skill_names": coalesce("skill_names", array()),
    }
    return (
        with_skills(postings, skill_names, sources.postings)
        .withColumns(derived_columns)
        .select(*OUTPUT_COLUMNS)
    )


def _publish(
    warehouse: Warehouse,
    flatten: Callable[[Release], DataFrame],
    table: Table,
    view: str,
) -> DataFrame:
    with warehouse.transaction() as draft:
        draft.write(table, flatten(draft))
    release = warehouse.latest()
    (path,) = release.paths(table)
    with _view_replace_lock:
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`"
        )
    return release.read(table)


def publish_flat_star(warehouse: Warehouse, view: str = FLAT_STAR.name) -> DataFrame:
    """Write the warehouse's repaired star schema as one flat table, and register a catalog view over it.

    Unlike :func:`bi_postings_view`, the result reflects merged changes and excludes quarantined postings.
    """
    if DELETED_POSTINGS not in warehouse.latest():
        raise InvalidWarehouseStateError("only a repaired star can be flattened")
    return _publish(warehouse, flatten_star, FLAT_STAR, view)


def bi_postings_view(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    view: str = BI_POSTINGS.name,
) -> DataFrame:
    """Write the repaired postings as one flat table, and register a catalog view over it for SQL users.

    The table is always built from the sources, regardless of the warehouse's contents.
    """
    sources = read_sources(spark, source_dir)
    return _publish(
        Warehouse(spark, warehouse_dir),
        lambda _: flatten_sources(sources),
        BI_POSTINGS,
        view,
    )
