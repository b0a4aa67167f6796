"""Build and write the fact and bridge tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from starloom.concurrency import run_concurrently
from starloom.errors import reconcile
from starloom.functions.dates import date_key, date_from_key, year_month
from starloom.functions.numbers import sum_or_zero
from starloom.model import Dimension, LoadWindow
from starloom.operators.dimensions import extract_dimension
from starloom.operators.facts import (
    build_bridge,
    build_fact,
    deduplicate_and_sort_links,
)
from starloom.operators.joins import anti_join
from starloom.operators.keys import KeyOffset, assign_surrogate_keys
from starloom.operators.temporal import calendar_counts
from starloom.plans.loading.dimensions import (
    build_posting_calendar,
    write_dimensions,
    write_extracted_dimensions,
)
from starloom.plans.postings import (
    Sources,
    deduplicate_exact,
    read_raw_postings,
    stage_postings,
)
from starloom.plans.schema import (
    BRIDGE,
    DATE_DIM,
    EXTRACTED_DIMENSIONS,
    FACT,
    LOAD_YEAR,
    STAR_TABLES,
)
from starloom.plans.stored import reserve_initial_keys, record_window
from starloom.sources.parquet import read_table
from starloom.sources.raw import JOB_SKILLS
from starloom.sources.warehouse import Draft, Release, Warehouse


def with_natural_keys(postings: DataFrame) -> DataFrame:
    """Add ``company_key`` and ``date_key``, the two foreign keys that need no lookup, to staged postings."""
    return postings.withColumns(
        {"company_key": col("company_id"), "date_key": date_key("date_posted")}
    )


def build_fact_rows(
    dimensions: Mapping[Dimension, DataFrame],
    postings: DataFrame,
    window: LoadWindow = LOAD_YEAR,
    after: KeyOffset = 0,
) -> DataFrame:
    """Build fact rows from raw postings, with dimension keys and date-ordered surrogate keys from ``after + 1``."""
    return build_fact(
        with_natural_keys(stage_postings(postings, window)), dimensions, FACT, after
    )


def build_bridge_rows(
    links: DataFrame, fact: DataFrame, *passthrough_cols: str, after: KeyOffset = 0
) -> DataFrame:
    """Build bridge rows for ``fact`` from raw links, keyed from ``after + 1``, with any passthrough fact columns."""
    skill_links = links.withColumnRenamed("skill_id", "skill_key")
    pairs = build_bridge(
        skill_links, fact, via="job_id", member="skill_key", key="job_key"
    )
    bridge = pairs.select("job_key", "skill_key", *passthrough_cols)
    return assign_surrogate_keys(
        bridge, BRIDGE.primary_key, after=after, keep_ranges=True
    )


def write_fact(
    draft: Draft, postings: DataFrame, window: LoadWindow = LOAD_YEAR
) -> None:
    """Write the fact table, looking up foreign keys in the stored dimensions."""
    dimensions = {
        dimension: draft.read(dimension.table) for dimension in EXTRACTED_DIMENSIONS
    }
    draft.write(
        FACT,
        build_fact_rows(
            dimensions, postings, window, reserve_initial_keys(draft, FACT)
        ),
        in_ranges=True,
    )
    record_window(draft, window)


def write_bridge(draft: Draft, links: DataFrame) -> None:
    """Write the bridge table for the stored fact table, with surrogate keys and clustering in ``job_key`` order."""
    draft.write(
        BRIDGE,
        build_bridge_rows(
            links, draft.read(FACT), after=reserve_initial_keys(draft, BRIDGE)
        ),
        in_ranges=True,
    )


def write_postings(
    draft: Draft,
    postings: DataFrame,
    links: DataFrame | None = None,
    window: LoadWindow = LOAD_YEAR,
) -> None:
    """Load only the four extracted dimensions, the fact table and, given ``links``, the bridge, without validation."""
    draft.drop(FACT, BRIDGE)
    write_extracted_dimensions(draft, postings)
    write_fact(draft, postings, window)
    if links is not None:
        write_bridge(draft, links)


def build_warehouse(
    draft: Draft, sources: Sources, window: LoadWindow = LOAD_YEAR
) -> None:
    """Load all nine tables from the sources without validating them or filtering out invalid rows."""
    draft.drop(*STAR_TABLES)
    write_dimensions(draft, sources, window)
    write_fact(draft, sources.postings, window)
    write_bridge(draft, sources.links)


def ordered_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign deterministic surrogate keys to the distinct job-to-skill links, ordered by job and skill."""
    links = deduplicate_and_sort_links(
        read_table(spark, source_dir, JOB_SKILLS), via="job_id", member="skill_id"
    )
    return assign_surrogate_keys(links, "surrogate_key")


def fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table: filter to the load year, look up dimension keys and assign surrogate keys in date order."""
    postings = read_raw_postings(spark, source_dir)
    dimension_dfs = run_concurrently(
        spark,
        *[
            partial(extract_dimension, postings, dimension)
            for dimension in EXTRACTED_DIMENSIONS
        ],
    )
    return build_fact_rows(dict(zip(EXTRACTED_DIMENSIONS, dimension_dfs)), postings)


def bridge_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the bridge table between postings and skills, mapping source job ids to fact keys.

    A posting's surrogate key is determined by its date, company and id, so the other dimensions are not needed.
    """
    sort_cols = ["date_key", "company_key", "job_id"]
    postings = with_natural_keys(
        deduplicate_exact(read_raw_postings(spark, source_dir), "company_id")
    ).select(*sort_cols)
    fact = assign_surrogate_keys(postings, FACT.primary_key, sort_cols)
    return build_bridge_rows(
        read_table(spark, source_dir, JOB_SKILLS), fact, "job_id", "date_key"
    )


def fact_load_whole_year(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the year with its full last day and undated postings, and compare daily counts with the standard load."""
    postings = read_raw_postings(spark, source_dir)
    whole_year = replace(LOAD_YEAR, whole_last_day=True, keep_undated=True)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        write_postings(draft, postings, window=whole_year)
        date_keys = (
            draft.write(DATE_DIM, build_posting_calendar(spark, whole_year))
            .select(DATE_DIM.primary_key)
            .toDF("date_key")
        )
        reconcile(
            "fact rows outside the calendar",
            0,
            anti_join(draft.read(FACT), date_keys).count(),
        )
    counts = calendar_counts(warehouse.read(FACT), date_keys, "date_key", "fact_rows")

    # Both loads select the same rows on every day except the last, so only that day is recomputed.
    last_day = LOAD_YEAR.last_day
    last_day_count = deduplicate_exact(
        postings, window=replace(LOAD_YEAR, first_day=last_day)
    ).count()
    date_col = date_from_key("date_key")
    standard_count = when(date_col == lit(last_day), last_day_count).when(
        date_col >= lit(LOAD_YEAR.first_day), col("fact_rows")
    )
    return counts.withColumn("standard_rows", standard_count.otherwise(0))


def summarize_monthly_partitions(release: Release) -> DataFrame:
    """Summarize each monthly partition of the fact table, including its bridge row count."""
    link_counts = release.read(BRIDGE).groupBy("job_key").agg(count("*").alias("links"))
    return (
        release.read(FACT)
        .join(link_counts, "job_key", "left")
        .groupBy(expr(FACT.layout.folder_by).alias("month"))
        .agg(
            year_month(F.min(date_from_key("date_key"))).alias("year_month"),
            count("*").alias("fact_rows"),
            sum_or_zero("links").alias("bridge_rows"),
            count_distinct("company_key").alias("companies"),
            F.min("date_key").alias("min_date_key"),
            F.max("date_key").alias("max_date_key"),
        )
        .drop("month")
    )


def warehouse_clustered_write(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fact and bridge tables so that lookups by month, day, company and posting scan few files.

    The fact table is partitioned by month and sorted by day and company; the bridge is sorted by posting. Return
    a summary of each monthly partition, read back from the written files.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        write_postings(
            draft,
            read_raw_postings(spark, source_dir),
            read_table(spark, source_dir, JOB_SKILLS),
        )
    return summarize_monthly_partitions(warehouse.latest())
