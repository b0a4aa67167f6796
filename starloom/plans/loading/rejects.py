"""Record the raw postings and skill links that the load rejects, with a reason for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from starloom.concurrency import run_concurrently
from starloom.errors import reconcile
from starloom.model import LoadWindow, Table
from starloom.operators.facts import in_window
from starloom.operators.joins import flag_matching, lookup
from starloom.operators.profiling import value_counts
from starloom.operators.reshape import union_all
from starloom.plans.loading.dimensions import has_long_title
from starloom.plans.postings import Sources, read_sources
from starloom.plans.schema import LOAD_YEAR
from starloom.sources.raw import JOB_POSTINGS, JOB_SKILLS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Warehouse

REJECTED_POSTINGS = Table(
    "rejected_postings", {**JOB_POSTINGS.columns, "reason": "string"}
)
REJECTED_LINKS = Table("rejected_links", {**JOB_SKILLS.columns, "reason": "string"})


def with_reject_reason(
    postings: DataFrame, companies: DataFrame, window: LoadWindow
) -> DataFrame:
    """Add a ``reason`` column with the first check that each raw posting fails, or null if it is valid.

    Unknown companies are identified from the ids alone. There are far fewer of them than known companies, so the
    wide posting rows are only shuffled if even the unknown ids are too large to broadcast.
    """
    unknown_companies = materialize(
        postings.select("company_id")
        .distinct()
        .join(companies, "company_id", "left_anti")
    )
    is_outside_window = ~in_window("job_posted_date", window)
    reason = (
        when(is_outside_window & isnull("job_posted_date"), "missing_date")
        .when(is_outside_window, "outside_window")
        .when(isnull("company_id"), "missing_company")
        .when(col("_unlisted"), "unknown_company")
        .when(has_long_title(), "long_title")
    )
    return flag_matching(postings, unknown_companies, "_unlisted").select(
        *postings.columns, reason.alias("reason")
    )


def write_rejects(
    draft: Draft, sources: Sources, window: LoadWindow = LOAD_YEAR
) -> None:
    """Write rejected raw rows with their reasons and reconcile accepted plus rejected counts against the source."""
    validated_postings = with_reject_reason(sources.postings, sources.companies, window)
    links = flag_matching(
        sources.links, sources.skills.select("skill_id"), "catalogued"
    )
    job_reason = when(count("accepted") == 0, "unknown_job").when(
        count_if("accepted") == 0, "job_not_loaded"
    )
    # One row per job that is not loaded, plus a single row with the totals for all loaded jobs.
    job_summary = materialize(
        validated_postings.select("job_id", isnull("reason").alias("accepted"))
        .unionByName(links.select("job_id", "catalogued"), allowMissingColumns=True)
        .groupBy("job_id")
        .agg(
            job_reason.alias("reason"),
            *[count_if(flag).alias(flag) for flag in ("accepted", "catalogued")],
        )
        .groupBy(when(isnotnull("reason"), col("job_id")).alias("job_id"), "reason")
        .agg(F.sum("accepted").alias("postings"), F.sum("catalogued").alias("links"))
    )
    unloaded_jobs = job_summary.filter(isnotnull("reason")).select("job_id", "reason")
    accepted_posting_count, accepted_link_count = job_summary.filter(
        isnull("reason")
    ).select("postings", "links").first() or (0, 0)
    link_reason = coalesce("reason", when(~col("catalogued"), "unknown_skill"))
    validated_links = lookup(links, unloaded_jobs, ["job_id"]).withColumn(
        "reason", link_reason
    )

    def write_and_reconcile(
        source_df: DataFrame, validated_df: DataFrame, table: Table, accepted_count: int
    ) -> None:
        rejected_count = draft.write(
            table, validated_df.filter(isnotnull("reason"))
        ).count()
        reconcile(
            f"accepted rows and {table.name}",
            source_df.count(),
            accepted_count + rejected_count,
        )

    run_concurrently(
        draft.spark,
        lambda: write_and_reconcile(
            sources.postings,
            validated_postings,
            REJECTED_POSTINGS,
            accepted_posting_count,
        ),
        lambda: write_and_reconcile(
            sources.links, validated_links, REJECTED_LINKS, accepted_link_count
        ),
    )


def warehouse_load_rejects(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the rejected postings and skill links and return their counts by source table, job and reason."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        write_rejects(draft, read_sources(spark, source_dir))
    rejected = union_all(
        warehouse.read(table).select(
            lit(source.name).alias("source_table"), "job_id", "reason"
        )
        for source, table in [
            (JOB_POSTINGS, REJECTED_POSTINGS),
            (JOB_SKILLS, REJECTED_LINKS),
        ]
    )
    return value_counts(rejected, rejected.columns)
