"""Salary completeness, range and outlier checks. Same-day duplicates are excluded; reposts are included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starloom.operators import measures
from starloom.plans.postings import (
    SALARY_COLUMNS,
    deduplicate_same_day,
    read_raw_postings,
)

SALARY_LABELS = {"salary_year_avg": "year_salary", "salary_hour_avg": "hour_salary"}


def salary_coverage(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count and percentage of postings with each salary type, highest yearly coverage first."""
    coverage = measures.completeness(postings, SALARY_LABELS, by, noun="jobs")
    return coverage.orderBy(desc("pct_jobs_with_year_salary"), *by)


def salary_ranges(postings: DataFrame) -> DataFrame:
    """Return the salary min, max, median and range for each country with yearly salary data.

    Results are ordered by the 5th-95th percentile range of yearly salaries, widest first.
    """
    renamed = postings.withColumnsRenamed(SALARY_LABELS)
    ranges = measures.find_iqr_outliers(
        renamed, "year_salary", others=["hour_salary"], by=["job_country"]
    )
    return ranges.select(
        "job_country",
        "min_year_salary",
        "max_year_salary",
        "median_year_salary",
        "min_hour_salary",
        "max_hour_salary",
        col("row_count").alias("job_postings"),
        "range_year_salary",
        "range_year_salary_05_95_pct",
    ).orderBy(desc("range_year_salary_05_95_pct"), "job_country")


def salary_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the percentage of postings with a yearly salary and the percentage with an hourly salary."""
    return salary_coverage(
        deduplicate_same_day(read_raw_postings(spark, source_dir), *SALARY_COLUMNS)
    )


def salary_completeness_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute salary completeness per country."""
    return salary_coverage(
        deduplicate_same_day(
            read_raw_postings(spark, source_dir), "job_country", *SALARY_COLUMNS
        ),
        by=["job_country"],
    )


def salary_ranges_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the salary min, max, median and range per country as a plausibility check."""
    return salary_ranges(
        deduplicate_same_day(
            read_raw_postings(spark, source_dir), "job_country", *SALARY_COLUMNS
        )
    )


def salary_outlier_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the postings whose yearly salary falls outside the IQR fences for their country."""
    postings = deduplicate_same_day(
        read_raw_postings(spark, source_dir), "job_country", "salary_year_avg"
    )
    salaries = postings.select(
        "job_id", "date_posted", "job_country", "salary_year_avg"
    )
    outliers = measures.fence_outliers(salaries, "salary_year_avg", by=["job_country"])
    return outliers.withColumns(
        {name: col(name).cast("double") for name in ("q1", "q3")}
    )


def salary_trimmed_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive a plausible yearly salary range per country using iterative sigma clipping."""
    postings = deduplicate_same_day(
        read_raw_postings(spark, source_dir), "job_country", "salary_year_avg"
    )
    ranges = measures.sigma_clipped_ranges(postings, "salary_year_avg", ["job_country"])
    return ranges.withColumnsRenamed({"value_count": "salaries", "passes": "rounds"})
