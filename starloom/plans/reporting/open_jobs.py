"""Periodic snapshot fact table with daily counts of open, opened and closed jobs per country and role.

To avoid exploding each job into one row per day, each job state emits a +1 delta and at most one -1 delta. The deltas
are aggregated per group and day, and only those totals are forward-filled across the calendar.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
)

from starloom.concurrency import run_concurrently
from starloom.functions.dates import date_key, date_from_key
from starloom.functions.text import coalesce_unknown
from starloom.model import TableLayout, Table
from starloom.operators.ranking import get_latest_rows
from starloom.plans.loading.dimensions import extend_calendar
from starloom.plans.postings import read_raw_postings
from starloom.plans.schema import DATE_DIM
from starloom.plans.stored import read_load_window
from starloom.sources.parquet import read_table
from starloom.sources.raw import POSTING_FEED
from starloom.sources.warehouse import Warehouse

GROUP_COLUMNS = ("job_country", "job_title_short")
MEASURES = ("open_jobs", "opened", "closed")

OPEN_JOBS = Table(
    "open_jobs_fact",
    {
        "date_key": "int",
        **dict.fromkeys(GROUP_COLUMNS, "string"),
        **dict.fromkeys(MEASURES, "bigint"),
    },
    foreign_keys={"date_key": DATE_DIM},
    layout=TableLayout(folder_name="month", folder_by="date_key div 100"),
    belongs_to=DATE_DIM,
)


def _open_intervals(
    postings: DataFrame, feed: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the ``[start, end)`` date intervals in which each job is open in a group. ``end`` may be null."""
    posting_columns = [
        "job_id",
        *[coalesce_unknown(name).alias(name) for name in GROUP_COLUMNS],
        col("job_posted_date").cast("date").alias("posted"),
    ]
    initial_states = (
        postings.select(*posting_columns)
        .groupBy("job_id", *GROUP_COLUMNS)
        .agg(F.min("posted").alias("posted"))
    )
    effective_date = greatest(col("received_at").cast("date"), lit(first_day)).alias(
        "since"
    )
    deliveries = feed.select(
        *posting_columns, effective_date, "withdrawn", "received_at", "delivery_id"
    )
    deliveries = deliveries.filter(col("since") <= last_day)
    latest_per_day = get_latest_rows(
        deliveries, ["job_id", "since"], ["received_at", "delivery_id"]
    )

    # Each job has one initial state per group in its source rows, followed by one state per day with a delivery.
    job_window = Window.partitionBy("job_id")
    next_effective_date = lead("since").over(job_window.orderBy("since"))
    end = when(isnull("since"), F.min("since").over(job_window)).otherwise(
        next_effective_date
    )
    states = initial_states.unionByName(latest_per_day, allowMissingColumns=True)
    intervals = states.withColumns(
        {"start": greatest("posted", "since", lit(first_day)), "end": end}
    )
    is_open = expr(
        "withdrawn IS NOT TRUE AND posted IS NOT NULL AND (end IS NULL OR start < end)"
    )
    return intervals.filter(is_open & (col("start") <= last_day))


def daily_open_jobs(
    postings: DataFrame, feed: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count open, opened and closed jobs per ``snapshot_date``, country and role, omitting all-zero rows.

    A job's state is its latest delivery as of that day, or all its source rows if there is none. It counts as open in
    the group of each such row that was posted by that day and is not withdrawn. No job is open before ``first_day``.
    """
    deltas = _open_intervals(postings, feed, first_day, last_day).selectExpr(
        "job_id", *GROUP_COLUMNS, "stack(2, start, 1, end, -1) AS (day, step)"
    )
    # A delivery that keeps a job in the same group ends one interval and starts the next, so the deltas cancel out.
    net_deltas = (
        deltas.filter(isnotnull("day"))
        .groupBy("job_id", *GROUP_COLUMNS, "day")
        .agg(F.sum("step").alias("step"))
    )
    daily_changes = net_deltas.groupBy(*GROUP_COLUMNS, "day").agg(
        count_if(col("step") > 0).alias("opened"),
        count_if(col("step") < 0).alias("closed"),
    )
    group_window = Window.partitionBy(*GROUP_COLUMNS).orderBy("day")
    running_totals = daily_changes.withColumns(
        {
            "open_jobs": F.sum(col("opened") - col("closed")).over(group_window),
            "until": coalesce(
                date_sub(lead("day").over(group_window), 1), lit(last_day)
            ),
        }
    )
    daily_totals = running_totals.withColumn(
        "snapshot_date", explode(expr("sequence(day, IF(open_jobs > 0, until, day))"))
    )
    change_columns = [
        expr(f"IF(snapshot_date = day, {name}, 0) AS {name}")
        for name in ("opened", "closed")
    ]
    return daily_totals.select(
        "snapshot_date", *GROUP_COLUMNS, "open_jobs", *change_columns
    ).filter(greatest(*MEASURES) > 0)


def open_jobs_daily_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily counts of open, opened and closed jobs per country and role for the load window.

    Overwrites any previous snapshot and adds missing dates to the date dimension.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    postings = read_raw_postings(spark, source_dir)
    feed = read_table(spark, source_dir, POSTING_FEED)
    with warehouse.transaction() as draft:
        load_window = read_load_window(draft)
        snapshot = daily_open_jobs(
            postings, feed, load_window.first_day, load_window.last_day
        )
        run_concurrently(
            spark,
            lambda: draft.write(
                OPEN_JOBS, snapshot.withColumn("date_key", date_key("snapshot_date"))
            ),
            lambda: extend_calendar(draft, load_window),
        )
    return warehouse.read(OPEN_JOBS).select(
        date_from_key("date_key").alias("snapshot_date"), *GROUP_COLUMNS, *MEASURES
    )
