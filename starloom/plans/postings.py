"""Staging and deduplication of raw postings, shared by all jobs.

* *staged*: filtered to the load window, with nulls filled and timestamps truncated to dates;
* *loaded*: staged, with exact duplicates removed; matches the fact table after a load;
* *cleaned*: one posting per advert and day; matches the fact table after duplicate repair;
* *original*: one posting per advert.

Each stage is a single aggregation of the staged rows, so a report on raw data needs no surrogate keys. An advert
is identified by a fingerprint of all content columns, and only the columns that a job requests are shuffled.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, sort_array

from starloom.concurrency import run_concurrently
from starloom.functions.dates import UNKNOWN_DATE
from starloom.functions.rows import fingerprint
from starloom.model import LoadWindow
from starloom.operators.dimensions import fill_null_attributes
from starloom.operators.duplicates import (
    DedupColumns,
    deduplicate_by_content,
    deduplicate_by_content_and_day,
)
from starloom.operators.facts import filter_to_load_window
from starloom.operators.joins import salted_lookup
from starloom.operators.sketches import heavy_hitters
from starloom.plans.schema import LOAD_YEAR
from starloom.sources.parquet import read_table
from starloom.sources.raw import COMPANIES, JOB_POSTINGS, JOB_SKILLS, SKILL_CATALOG

TEXT_COLUMNS = (
    "job_title",
    "job_title_short",
    "job_country",
    "job_location",
    "search_location",
    "job_via",
    "salary_rate",
    "job_schedule_type",
)
FLAG_COLUMNS = ("job_work_from_home", "job_health_insurance", "job_no_degree_mention")
SALARY_COLUMNS = ("salary_year_avg", "salary_hour_avg")
CONTENT_COLUMNS = ("company_id", *TEXT_COLUMNS, *FLAG_COLUMNS, *SALARY_COLUMNS)
# Columns that hold the content fingerprint.
FINGERPRINT_COLUMNS = ("advert_high", "advert_low")

SOURCE_TABLES = (JOB_POSTINGS, COMPANIES, SKILL_CATALOG, JOB_SKILLS)


class Sources(NamedTuple):
    """The four raw tables of a full load."""

    postings: DataFrame
    companies: DataFrame
    skills: DataFrame
    links: DataFrame


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Read the four raw tables, failing on a missing column or a type mismatch."""
    return Sources(
        *run_concurrently(
            spark,
            *[partial(read_table, spark, source_dir, table) for table in SOURCE_TABLES],
        )
    )


def read_raw_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw job postings table."""
    return read_table(spark, source_dir, JOB_POSTINGS)


def stage_postings(postings: DataFrame, window: LoadWindow = LOAD_YEAR) -> DataFrame:
    """Filter to the load window, fill null attributes and replace the posting timestamp with ``date_posted``."""
    date_posted = col("job_posted_date").cast("date")
    if window.keep_undated:
        date_posted = coalesce(date_posted, lit(UNKNOWN_DATE))
    postings_in_window = filter_to_load_window(postings, "job_posted_date", window)
    return (
        fill_null_attributes(postings_in_window)
        .withColumn("date_posted", date_posted)
        .drop("job_posted_date")
    )


def fingerprint_dedup_spec(*extra_columns: str) -> DedupColumns:
    """Return the dedup spec for :func:`fingerprint_postings`. The fingerprint already covers ``extra_columns``."""
    return DedupColumns(
        content=(*FINGERPRINT_COLUMNS, *extra_columns),
        day="date_posted",
        row_id="job_id",
    )


def fingerprint_postings(
    postings: DataFrame, *extra_columns: str, window: LoadWindow = LOAD_YEAR
) -> DataFrame:
    """Stage postings and return ``FINGERPRINT_COLUMNS``, ``job_id``, ``date_posted`` and any extra content columns."""
    fingerprinted = stage_postings(postings, window).withColumns(
        fingerprint(CONTENT_COLUMNS, into=FINGERPRINT_COLUMNS)
    )
    return fingerprinted.select(
        *FINGERPRINT_COLUMNS, "job_id", "date_posted", *extra_columns
    )


def deduplicate_exact(
    postings: DataFrame, *extra_columns: str, window: LoadWindow = LOAD_YEAR
) -> DataFrame:
    """Return fingerprinted postings with exact duplicates removed."""
    return fingerprint_postings(postings, *extra_columns, window=window).distinct()


def deduplicate_same_day(
    postings: DataFrame, *extra_columns: str, window: LoadWindow = LOAD_YEAR
) -> DataFrame:
    """Return one posting per fingerprint and day, keeping the highest ``job_id``."""
    return deduplicate_by_content_and_day(
        fingerprint_postings(postings, *extra_columns, window=window),
        fingerprint_dedup_spec(*extra_columns),
    )


def get_original_postings(
    postings: DataFrame, *extra_columns: str, window: LoadWindow = LOAD_YEAR
) -> DataFrame:
    """Return one posting per fingerprint, keeping the earliest day and that day's highest ``job_id``."""
    return deduplicate_by_content(
        fingerprint_postings(postings, *extra_columns, window=window),
        fingerprint_dedup_spec(*extra_columns),
    )


def skill_sets(links: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return ``job_id, skills`` with each job's distinct skill ids in ascending order, limited to ``catalog`` if given.

    Duplicate links are removed before the shuffle, so array size is bounded by the number of distinct skills.
    """
    if catalog is not None:
        links = links.join(catalog.select("skill_id"), "skill_id", "left_semi")
    return links.groupBy("job_id").agg(
        sort_array(collect_set("skill_id")).alias("skills")
    )


def catalogued_skill_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each job's skills that appear in the catalog, omitting jobs with none."""
    return skill_sets(
        read_table(spark, source_dir, JOB_SKILLS),
        read_table(spark, source_dir, SKILL_CATALOG),
    )


def with_skills(
    postings: DataFrame, skills: DataFrame, raw_postings: DataFrame
) -> DataFrame:
    """Join per-job skill lists to fingerprinted postings derived from ``raw_postings``.

    Job ids shared by many rows also tend to have very long skill lists, so these hot keys are salted to avoid skew.
    """
    hot_keys = [
        int(job_id)
        for (job_id,) in heavy_hitters(raw_postings, ["job_id"])
        .select("value")
        .collect()
    ]
    return salted_lookup(
        postings,
        skills,
        "job_id",
        hot_keys,
        spread_by=F.hash(*FINGERPRINT_COLUMNS, "date_posted"),
    )
