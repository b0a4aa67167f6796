"""Count postings per day as they stream in, and raise alerts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit, when
from pyspark.sql.streaming import StreamingQuery

from starloom.model import LoadWindow, Table
from starloom.operators.calendar import build_date_spine
from starloom.operators.facts import filter_to_load_window
from starloom.operators.profiling import value_counts
from starloom.plans.schema import LOAD_YEAR
from starloom.sources.parquet import stream_table
from starloom.sources.raw import JOB_POSTINGS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Warehouse
from starloom.streaming.sink import start_stream

# Alert when volume changes by more than this fraction of the previous day's count.
ALERT_THRESHOLD_RATIO = 0.5

VOLUME_ALERTS = Table(
    "volume_alerts",
    {
        "date_posted": "date",
        "postings": "bigint",
        "prv_day": "bigint",
        "alert": "string",
    },
)


def _with_alerts(daily_counts: DataFrame) -> DataFrame:
    """Add the previous day's count and an alert. Expects one ``date_posted, postings`` row per calendar day."""
    current_count = col("postings")
    previous_count = col("prv_day")
    alert = (
        when(current_count > previous_count * (1 + ALERT_THRESHOLD_RATIO), "rise")
        .when(current_count < previous_count * (1 - ALERT_THRESHOLD_RATIO), "drop")
        .otherwise("none")
    )
    return daily_counts.withColumn(
        "prv_day", lag(current_count).over(Window.orderBy("date_posted"))
    ).withColumn("alert", alert)


def start_volume_alerts(
    postings: DataFrame,
    warehouse: Warehouse,
    window: LoadWindow = LOAD_YEAR,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the raw row count and alert for each full day in the load window. State holds one count per day."""
    date_spine = build_date_spine(
        warehouse.spark, window.first_day, window.last_day, "date_posted"
    )
    with warehouse.transaction() as draft:
        if VOLUME_ALERTS not in draft:
            draft.write(
                VOLUME_ALERTS, _with_alerts(date_spine.withColumn("postings", lit(0)))
            )

    def write_alerts(draft: Draft, daily_counts: DataFrame) -> None:
        # Materialize first: a state partition commits only when fully read, and the join skips
        # partitions that no date in the spine maps to.
        materialized_counts = materialize(daily_counts)
        draft.write(
            VOLUME_ALERTS,
            _with_alerts(
                date_spine.join(materialized_counts, "date_posted", "left").fillna(0)
            ),
        )

    postings_in_window = filter_to_load_window(
        postings,
        "job_posted_date",
        replace(window, whole_last_day=True, keep_undated=False),
    )
    posting_dates = postings_in_window.select(
        col("job_posted_date").cast("date").alias("date_posted")
    )
    daily_counts = value_counts(posting_dates, ["date_posted"], "postings")
    return start_stream(
        daily_counts,
        warehouse,
        "daily_volume",
        write_alerts,
        trigger_interval,
        output_mode="complete",
    )


def stream_daily_volume(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count streaming postings per day and flag day-over-day changes of more than 50%."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_volume_alerts(
        stream_table(spark, source_dir, JOB_POSTINGS), warehouse
    ).awaitTermination()
    return warehouse.read(VOLUME_ALERTS)
