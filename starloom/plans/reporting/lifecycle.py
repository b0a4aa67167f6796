"""Accumulating snapshot fact table with one row per job and its lifecycle milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, max_by, struct, when

from starloom.plans.postings import read_raw_postings
from starloom.sources.parquet import read_table
from starloom.sources.raw import POSTING_FEED


def job_lifecycles(postings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row of lifecycle milestones per job id in the raw postings or the feed.

    ``first_posted`` is the earliest posting time across the job's rows. ``withdrawn_at`` is set if its latest
    delivery is a withdrawal, and ``days_open`` is the number of days between the two. ``came_back`` indicates
    whether the job was ever delivered again after a withdrawal.
    """
    deliveries = feed.select(
        "job_id", "delivery_id", "received_at", "withdrawn", "job_posted_date"
    ).distinct()
    events = deliveries.unionByName(
        postings.select("job_id", "job_posted_date"), allowMissingColumns=True
    )
    delivery_order = struct("received_at", "delivery_id")
    withdrawn = col("withdrawn")
    is_currently_withdrawn = max_by(withdrawn, delivery_order)
    was_reopened = F.max(when(~withdrawn, delivery_order)) > F.min(
        when(withdrawn, delivery_order)
    )
    milestones = events.groupBy("job_id").agg(
        F.min("job_posted_date").alias("first_posted"),
        count_if(~withdrawn).alias("updates"),
        F.max(when(~withdrawn, col("received_at"))).alias("last_updated"),
        was_reopened.eqNullSafe(True).alias("came_back"),
        when(is_currently_withdrawn, F.max("received_at")).alias("withdrawn_at"),
    )
    open_date, close_date = (
        col(name).cast("date") for name in ("first_posted", "withdrawn_at")
    )
    return milestones.withColumn("days_open", datediff(close_date, open_date))


def posting_lifecycle_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a snapshot of each job's first posting, updates, withdrawal and number of days open."""
    return job_lifecycles(
        read_raw_postings(spark, source_dir),
        read_table(spark, source_dir, POSTING_FEED),
    )
