"""Detect duplicate and reposted job postings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    first,
    isnotnull,
    lag,
    row_number,
)

from starloom.functions.dates import date_from_key
from starloom.functions.rows import fingerprint
from starloom.functions.text import UNKNOWN, normalize_text
from starloom.operators import duplicates
from starloom.operators.joins import lookup
from starloom.plans.auditing.subject import load_audit_target
from starloom.plans.postings import (
    FINGERPRINT_COLUMNS,
    CONTENT_COLUMNS,
    deduplicate_same_day,
    fingerprint_postings,
    read_raw_postings,
    stage_postings,
)
from starloom.plans.schema import FACT, FACT_DEDUP_SPEC
from starloom.plans.stored import read_stored_postings
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse


def _run_duplicate_check(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    check: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Run ``check(df, content_columns)`` on the staged postings, or on the fact table if a warehouse is given.

    The fact table is checked on its foreign keys; only the results are joined to the dimensions.
    """
    if not warehouse_dir:
        return check(
            stage_postings(read_raw_postings(spark, source_dir)).distinct(),
            CONTENT_COLUMNS,
        )
    release = Warehouse(spark, warehouse_dir).latest()
    findings = check(
        release.read(FACT).withColumn("date_posted", date_from_key("date_key")),
        FACT_DEDUP_SPEC.content,
    )
    return read_stored_postings(
        release,
        [*CONTENT_COLUMNS, *findings.columns[len(FACT_DEDUP_SPEC.content) :]],
        findings,
    )


def same_day_duplicate_groups(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find groups of postings with the same content and posting date."""

    def find_same_day_groups(
        df: DataFrame, content_columns: Sequence[str]
    ) -> DataFrame:
        return duplicates.duplicate_groups(df, [*content_columns, "date_posted"])

    return _run_duplicate_check(spark, source_dir, warehouse_dir, find_same_day_groups)


def duplicate_spans(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the row count and date span of each group of postings with duplicate content."""
    return _run_duplicate_check(
        spark,
        source_dir,
        warehouse_dir,
        partial(duplicates.duplicate_spans, day="date_posted"),
    )


def duplicate_span_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize the date spans of duplicate groups to distinguish repeated collection from reposting."""
    star, dedup_spec = load_audit_target(spark, source_dir, warehouse_dir)
    return duplicates.summarize_date_spans(
        duplicates.duplicate_spans(star.fact, dedup_spec.content, dedup_spec.day)
    )


def repost_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link each repost to its original and previous postings, with the days elapsed since each."""
    # Deduplication leaves at most one row per fingerprint and day, which bounds the window partition size.
    content_window = Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy("date_posted")
    intervals = deduplicate_same_day(read_raw_postings(spark, source_dir)).select(
        "job_id",
        "date_posted",
        (row_number().over(content_window) - 1).alias("repost_number"),
        first("job_id").over(content_window).alias("original_job_id"),
        lag("job_id").over(content_window).alias("previous_job_id"),
        datediff("date_posted", first("date_posted").over(content_window)).alias(
            "days_since_original"
        ),
        datediff("date_posted", lag("date_posted").over(content_window)).alias(
            "days_since_previous"
        ),
    )
    return intervals.filter(col("repost_number") > 0)


def cross_channel_postings(
    spark: SparkSession, source_dir: str, max_gap_days: int = 7
) -> DataFrame:
    """Find jobs posted on multiple channels within a few days, which the exact duplicate checks miss.

    Postings are sessionized by company, location and title (ignoring case and whitespace); a gap of more than
    ``max_gap_days`` starts a new session. Sessions are built from daily counts, so each window partition has at
    most one row per day. Only sessions with multiple postings are joined back to count their channels.
    """
    match_columns = ["company_id", "title_form", "job_location"]
    hash_keys = ("opening_high", "opening_low")
    postings = read_raw_postings(spark, source_dir).filter(
        isnotnull("company_id") & (col("job_title") != UNKNOWN)
    )
    fingerprinted = (
        fingerprint_postings(
            postings, "company_id", "job_title", "job_location", "job_via"
        )
        .withColumn("title_form", normalize_text("job_title"))
        .withColumns(fingerprint(match_columns, into=hash_keys))
    )
    date_window = Window.partitionBy(*hash_keys).orderBy("date_posted")
    sessions = (
        fingerprinted.groupBy(*hash_keys, "date_posted")
        .agg(count_distinct(*FINGERPRINT_COLUMNS).alias("postings"))
        .withColumn(
            "after_pause",
            datediff("date_posted", lag("date_posted").over(date_window))
            > max_gap_days,
        )
        .withColumn("burst", count_if("after_pause").over(date_window))
        .groupBy(*hash_keys, "burst")
        .agg(
            F.min("date_posted").alias("first_date"),
            F.max("date_posted").alias("last_date"),
            F.sum("postings").alias("postings"),
        )
        .filter("postings > 1")
    )
    in_session = col("date_posted").between(col("first_date"), col("last_date"))
    return (
        lookup(fingerprinted, materialize(sessions), hash_keys, "inner")
        .filter(in_session)
        .groupBy(*match_columns, "first_date", "last_date", "postings")
        .agg(count_distinct("job_via").alias("channels"))
        .filter("channels > 1")
    )
