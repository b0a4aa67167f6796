"""Approximate profiling for tables where exact profiling would take too long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, year

from starloom.functions.dates import year_month, year_quarter
from starloom.model import Table
from starloom.operators import sketches
from starloom.plans.postings import (
    deduplicate_same_day,
    read_raw_postings,
    stage_postings,
)
from starloom.plans.schema import CHANNEL, LOCATION, PROFILE, TITLE
from starloom.sources.parquet import read_table
from starloom.sources.raw import JOB_SKILLS
from starloom.sources.warehouse import Warehouse

DAILY_COMPANY_SKETCHES = Table(
    "daily_company_sketches",
    {
        "job_country": "string",
        "date_posted": "date",
        "source_rows": "bigint",
        "sketch": "binary",
    },
)


def approx_cardinality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the cardinality of each candidate dimension in a single scan."""
    return sketches.approx_cardinalities(
        read_raw_postings(spark, source_dir),
        [
            "job_id",
            "company_id",
            *TITLE.attributes,
            *LOCATION.attributes,
            *CHANNEL.attributes,
        ],
        {"location": list(LOCATION.attributes), "profile": list(PROFILE.attributes)},
    )


def approx_dense_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find heavy hitters: companies, channels, titles and skills that account for at least 1% of rows."""
    posting_heavy_hitters = sketches.heavy_hitters(
        read_raw_postings(spark, source_dir), ["company_id", "job_via", "job_title"]
    )
    skill_heavy_hitters = sketches.heavy_hitters(
        read_table(spark, source_dir, JOB_SKILLS), ["skill_id"]
    )
    return posting_heavy_hitters.unionByName(skill_heavy_hitters)


def approx_salary_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of yearly salary per country."""
    estimates = sketches.approx_percentiles(
        deduplicate_same_day(
            read_raw_postings(spark, source_dir), "job_country", "salary_year_avg"
        ),
        "salary_year_avg",
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
        by=["job_country"],
    )
    return estimates.withColumnRenamed("value_count", "salaries")


def estimate_hiring_companies(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct hiring companies per country by month, quarter and year."""
    date_col = col("date_posted")
    periods = explode(
        array(
            year_month(date_col), year_quarter(date_col), year(date_col).cast("string")
        )
    )
    by_period = daily_sketches.withColumn("period", periods)
    return sketches.roll_up_sketches(by_period, ["job_country", "period"], "companies")


def approx_company_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store distinct-count sketches of hiring companies per country and day, and roll them up to longer periods."""
    with_company = stage_postings(read_raw_postings(spark, source_dir)).filter(
        isnotnull("company_id")
    )
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        daily_sketches = sketches.distinct_sketches(
            with_company, "company_id", ["job_country", "date_posted"]
        )
        draft.write(DAILY_COMPANY_SKETCHES, daily_sketches)
    return estimate_hiring_companies(warehouse.read(DAILY_COMPANY_SKETCHES))
