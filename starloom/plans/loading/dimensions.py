"""Build the seven dimensions. Extracted dimensions cover all source rows, even those not loaded into the fact table."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when, year

from starloom.concurrency import run_concurrently
from starloom.functions.dates import UNKNOWN_DATE
from starloom.model import Dimension, LoadWindow
from starloom.operators.calendar import (
    add_unknown_member,
    build_date_dimension,
    build_date_spine,
)
from starloom.operators.dimensions import conform_dimension, extract_dimension
from starloom.operators.profiling import date_range
from starloom.operators.temporal import calendar_counts
from starloom.plans import schema
from starloom.plans.postings import Sources, read_raw_postings
from starloom.plans.stored import reserve_initial_keys
from starloom.sources.parquet import read_table
from starloom.sources.raw import COMPANIES, SKILL_CATALOG
from starloom.sources.warehouse import Draft

COMPANY_COLUMN_MAP = {
    "company_id": "company_key",
    "name": "company_name",
    "link": "company_link",
    "link_google": "company_link_google",
    "thumbnail": "company_thumbnail",
}
SKILL_COLUMN_MAP = {
    "skill_id": "skill_key",
    "skills": "skill_name",
    "type": "skill_type",
}


def build_posting_calendar(
    spark: SparkSession, window: LoadWindow = schema.LOAD_YEAR
) -> DataFrame:
    """Build the date dimension for a load window, including the unknown member."""
    return build_date_dimension(
        spark, window.first_day, window.last_day, prefix="date_posted"
    )


def extend_calendar(draft: Draft, window: LoadWindow) -> None:
    """Append the window's missing dates to the stored date dimension, leaving existing rows unchanged."""
    draft.append_unseen(
        schema.DATE_DIM,
        build_posting_calendar(draft.spark, window),
        [schema.DATE_DIM.primary_key],
    )


def calendar_days(
    spark: SparkSession, window: LoadWindow = schema.LOAD_YEAR
) -> DataFrame:
    """Return only the ``date_posted`` column of :func:`build_posting_calendar`."""
    date_spine = build_date_spine(
        spark, window.first_day, window.last_day, "date_posted"
    )
    return add_unknown_member(date_spine, {"date_posted": UNKNOWN_DATE})


def has_long_title() -> Column:
    """Check whether a posting's short title exceeds the dimension's maximum length. The result is never null."""
    return (length("job_title_short") > schema.MAX_SHORT_TITLE_LENGTH).eqNullSafe(True)


def write_extracted_dimensions(
    draft: Draft, postings: DataFrame, skip_long_titles: bool = False
) -> None:
    """Write the title, location, profile and channel dimensions concurrently."""

    def write_dimension(dimension: Dimension) -> None:
        source_df = (
            postings.filter(~has_long_title())
            if skip_long_titles and dimension is schema.TITLE
            else postings
        )
        draft.write(
            dimension.table,
            extract_dimension(
                source_df, dimension, reserve_initial_keys(draft, dimension.table)
            ),
        )

    run_concurrently(
        draft.spark,
        *[
            partial(write_dimension, dimension)
            for dimension in schema.EXTRACTED_DIMENSIONS
        ],
    )


def write_dimensions(
    draft: Draft, sources: Sources, window: LoadWindow, skip_long_titles: bool = False
) -> None:
    """Write all seven dimensions concurrently."""
    run_concurrently(
        draft.spark,
        lambda: write_extracted_dimensions(draft, sources.postings, skip_long_titles),
        lambda: draft.write(
            schema.DATE_DIM, build_posting_calendar(draft.spark, window)
        ),
        lambda: draft.write(
            schema.COMPANY_DIM, conform_dimension(sources.companies, COMPANY_COLUMN_MAP)
        ),
        lambda: draft.write(
            schema.SKILLS_DIM, conform_dimension(sources.skills, SKILL_COLUMN_MAP)
        ),
    )


def company_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform the companies to the warehouse column names and fill missing values."""
    return conform_dimension(
        read_table(spark, source_dir, COMPANIES), COMPANY_COLUMN_MAP
    )


def skill_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform the skill catalogue to the warehouse column names and fill missing values."""
    return conform_dimension(
        read_table(spark, source_dir, SKILL_CATALOG), SKILL_COLUMN_MAP
    )


def title_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract distinct job titles and assign surrogate keys. This dimension grows with the fact table."""
    return extract_dimension(read_raw_postings(spark, source_dir), schema.TITLE)


def location_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract distinct combinations of country, location and search region, and assign surrogate keys."""
    return extract_dimension(read_raw_postings(spark, source_dir), schema.LOCATION)


def profile_junk_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a junk dimension from the observed combinations of pay rate, flags and schedule, with readable labels."""
    return extract_dimension(read_raw_postings(spark, source_dir), schema.PROFILE)


def channel_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract distinct posting channels and assign surrogate keys."""
    return extract_dimension(read_raw_postings(spark, source_dir), schema.CHANNEL)


def calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a date dimension covering every year the postings span, with the raw row count per day.

    Rows with no date, or dated 1900 or earlier, are counted under the unknown member.
    """
    posted_date = col("job_posted_date").cast("date")
    dates = read_raw_postings(spark, source_dir).select(
        when(year(posted_date) > UNKNOWN_DATE.year, posted_date).alias("day")
    )
    _, min_date, max_date = date_range(dates, "day").first()
    window = (
        LoadWindow(date(min_date.year, 1, 1), date(max_date.year, 12, 31))
        if min_date
        else schema.LOAD_YEAR
    )
    filled_dates = dates.select(coalesce("day", lit(UNKNOWN_DATE)).alias("date_posted"))
    counts = calendar_counts(
        filled_dates,
        build_posting_calendar(spark, window),
        "date_posted",
        "source_rows",
    )
    return counts.select(*schema.DATE_DIM.columns, "source_rows")
