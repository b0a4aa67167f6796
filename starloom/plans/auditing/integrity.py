"""Check key uniqueness, referential integrity and skew across dimension members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from starloom.functions.dates import UNKNOWN_DATE
from starloom.operators import integrity
from starloom.operators.dimensions import fill_null_attributes
from starloom.operators.duplicates import duplicate_groups
from starloom.operators.joins import semi_join
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.profiling import duplicate_keys, value_counts
from starloom.operators.star import drill_through, star_breakdown
from starloom.plans.auditing.subject import load_audit_target
from starloom.plans.loading.dimensions import calendar_days
from starloom.plans.postings import deduplicate_exact, read_raw_postings, stage_postings
from starloom.plans.schema import EXTRACTED_DIMENSIONS, FACT
from starloom.plans.stored import read_star
from starloom.sources import raw
from starloom.sources.parquet import read_table
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Release, Warehouse

INTENDED_KEYS = {
    raw.JOB_POSTINGS: ["job_id"],
    raw.COMPANIES: ["company_id"],
    raw.SKILL_CATALOG: ["skill_id"],
    raw.JOB_SKILLS: ["job_id", "skill_id"],
    raw.POSTING_FEED: ["delivery_id"],
    raw.COMPANY_CHANGES: ["change_id"],
}

DRILL_COLUMNS = (
    "company_name",
    "job_title",
    "job_title_short",
    "job_country",
    "job_location",
)


def company_postings(release: Release, company_key: int) -> DataFrame:
    """Drill through from a company in a stored warehouse to its postings."""
    columns = ["job_key", "job_id", *DRILL_COLUMNS]
    return drill_through(read_star(release), columns, col("company_key") == company_key)


def company_countries(release: Release, company_key: int) -> DataFrame:
    """Break down a company's stored postings by country."""
    return star_breakdown(
        read_star(release), ["job_country"], col("company_key") == company_key
    )


def _source_dimension_values(
    spark: SparkSession, source_dir: str
) -> dict[str, DataFrame]:
    """Map each foreign key of the fact table to the source values that populate its dimension."""
    postings = fill_null_attributes(read_raw_postings(spark, source_dir))
    return {
        "company_key": read_table(spark, source_dir, raw.COMPANIES).select(
            "company_id"
        ),
        "date_key": calendar_days(spark),
        **{
            dimension.key: postings.select(*dimension.attributes)
            for dimension in EXTRACTED_DIMENSIONS
        },
    }


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate values in the intended primary key of each raw table."""
    tables = {table: read_table(spark, source_dir, table) for table in INTENDED_KEYS}
    return integrity.find_primary_key_violations(tables, INTENDED_KEYS)


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the change feed records with no matching dimension member yet, per foreign key of the fact table."""
    feed_records = (
        read_table(spark, source_dir, raw.POSTING_FEED)
        .filter(~col("withdrawn"))
        .distinct()
    )
    posted_date = col("job_posted_date").cast("date")
    # Only null dates map to the unknown member; an actual date equal to the sentinel must not match it.
    lookup_date = when(posted_date.isNull(), UNKNOWN_DATE).when(
        posted_date != lit(UNKNOWN_DATE), posted_date
    )
    incoming = fill_null_attributes(feed_records).withColumn("date_posted", lookup_date)
    return integrity.count_foreign_key_orphans(
        incoming, _source_dimension_values(spark, source_dir)
    )


def bridge_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned job and skill ids in the raw job-skill bridge table, and jobs without skills."""
    counts = integrity.bridge_orphans(
        read_table(spark, source_dir, raw.JOB_SKILLS),
        owners=read_raw_postings(spark, source_dir).select("job_id"),
        members=read_table(spark, source_dir, raw.SKILL_CATALOG).select("skill_id"),
    )
    return counts.withColumnsRenamed(
        {
            "orphan_owner": "orphan_job",
            "orphan_member": "orphan_skill",
            "unlinked_owners": "jobs_without_skills",
        }
    )


def duplicate_business_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the fact table's grain by finding job ids that are still duplicated after loading."""
    if warehouse_dir:
        return duplicate_groups(Warehouse(spark, warehouse_dir).read(FACT), ["job_id"])
    postings = read_raw_postings(spark, source_dir)
    # Find duplicate ids first so that only their rows need to be staged and deduplicated.
    duplicate_ids = materialize(duplicate_keys(postings, ["job_id"]).select("job_id"))
    return duplicate_groups(
        deduplicate_exact(semi_join(postings, duplicate_ids)), ["job_id"]
    )


def dimension_member_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each dimension's number of unreferenced members and its highest posting count per member."""
    members = {
        FACT.foreign_keys[key].name: values
        for key, values in _source_dimension_values(spark, source_dir).items()
    }
    return integrity.summarize_member_usage(
        stage_postings(read_raw_postings(spark, source_dir)).distinct(), members
    )


def company_density(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the loaded postings per company, highest count first."""
    star, _ = load_audit_target(spark, source_dir, warehouse_dir, "company_id")
    return integrity.count_rows_per_foreign_key(star.fact, "company_key")


def _is_densest_company(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> Column:
    """Return a predicate matching the company with the most postings.

    The company must exist in the company dimension. Ties are broken by the lowest key.
    """
    star, _ = load_audit_target(
        spark, source_dir, warehouse_dir, "company_id", "company_name"
    )
    company_counts = value_counts(star.fact, ["company_key"]).join(
        star.dimensions["company_key"], "company_key", "left_semi"
    )
    company_key, _ = company_counts.orderBy(
        desc("row_count"), "company_key"
    ).first() or (None, None)
    return col("company_key") == company_key


def densest_company_postings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the postings, with titles and locations, of the company with the highest posting count.

    Stored postings keep their fact table keys; raw postings get surrogate keys scoped to this result.
    """
    star, _ = load_audit_target(
        spark, source_dir, warehouse_dir, "company_id", *DRILL_COLUMNS
    )
    keys = ["job_key", "job_id"] if warehouse_dir else ["job_id"]
    postings = drill_through(
        star,
        [*keys, *DRILL_COLUMNS],
        _is_densest_company(spark, source_dir, warehouse_dir),
    )
    return postings if warehouse_dir else assign_surrogate_keys(postings, "job_key")


def densest_company_countries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count postings per country for the company with the most postings, highest count first."""
    star, _ = load_audit_target(
        spark, source_dir, warehouse_dir, "company_id", "job_country"
    )
    return star_breakdown(
        star,
        ["company_key", "job_country"],
        _is_densest_company(spark, source_dir, warehouse_dir),
    )
