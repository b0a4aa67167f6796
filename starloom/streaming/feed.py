"""Streaming jobs for the change feed: ingestion, data quality monitoring and warehouse upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, expr, isnull
from pyspark.sql.streaming import StreamingQuery

from starloom.model import TableLayout, Table
from starloom.operators.joins import flag_matching
from starloom.plans.incremental.merge import (
    FACT_DELIVERIES,
    merge_feed,
    postings_with_delivery,
)
from starloom.plans.postings import CONTENT_COLUMNS, SALARY_COLUMNS
from starloom.plans.schema import BRIDGE, EXTRACTED_DIMENSIONS, FACT
from starloom.sources.parquet import read_table, stream_table
from starloom.sources.raw import COMPANIES, FEED_SKILLS, POSTING_FEED
from starloom.sources.warehouse import Draft, Warehouse, create_warehouse
from starloom.streaming.sink import start_stream

LATE_ARRIVAL_THRESHOLD = "INTERVAL 168 HOURS"

# Duplicate deliveries are identical in every column, so they land in the same partition.
_RECEIVED_MONTH_LAYOUT = TableLayout(
    folder_name="received_month",
    folder_by="year(received_at) * 100 + month(received_at)",
)
_MONITORED_COLUMNS = (
    "delivery_id",
    "received_at",
    "withdrawn",
    "company_id",
    "job_posted_date",
    *SALARY_COLUMNS,
)
_QUALITY_METRICS = (
    "deliveries",
    "withdrawals",
    "orphan_company",
    "missing_date",
    "missing_salary",
    "late_postings",
)

LANDED_DELIVERIES = Table(
    "landed_deliveries", POSTING_FEED.columns, layout=_RECEIVED_MONTH_LAYOUT
)
MONITORED_DELIVERIES = Table(
    "watched_deliveries",
    {name: POSTING_FEED.columns[name] for name in _MONITORED_COLUMNS},
    layout=_RECEIVED_MONTH_LAYOUT,
)
FEED_QUALITY = Table(
    "feed_quality",
    {"received_date": "date", **dict.fromkeys(_QUALITY_METRICS, "bigint")},
)


def start_landing(
    feed: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated deliveries, with all columns, to the landing table partitioned by month received."""

    def append_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append_unseen(LANDED_DELIVERIES, batch_df, ["delivery_id"])

    return start_stream(feed, warehouse, "feed_landing", append_batch, trigger_interval)


def stream_feed_landing(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each change feed delivery exactly once and return it with its lag in days from posting to receipt."""
    warehouse = create_warehouse(spark, [LANDED_DELIVERIES], warehouse_dir)
    start_landing(
        stream_table(spark, source_dir, POSTING_FEED), warehouse
    ).awaitTermination()
    received_date = col("received_at").cast("date")
    return warehouse.read(LANDED_DELIVERIES).select(
        "delivery_id",
        "job_id",
        "received_at",
        "withdrawn",
        "job_posted_date",
        received_date.alias("received_date"),
        datediff(received_date, col("job_posted_date").cast("date")).alias("lag_days"),
    )


def compute_daily_quality(deliveries: DataFrame, companies: DataFrame) -> DataFrame:
    """Count deliveries, withdrawals and failed quality checks per received date. The checks exclude withdrawals."""
    failure_conditions = {
        "orphan_company": ~col("is_listed"),
        "missing_date": isnull("job_posted_date"),
        "missing_salary": coalesce(*SALARY_COLUMNS).isNull(),
        "late_postings": col("received_at")
        > col("job_posted_date") + expr(LATE_ARRIVAL_THRESHOLD),
    }
    return (
        flag_matching(deliveries, companies.select("company_id"), "is_listed")
        .groupBy(col("received_at").cast("date").alias("received_date"))
        .agg(
            count("*").alias("deliveries"),
            count_if("withdrawn").alias("withdrawals"),
            *[
                count_if(~col("withdrawn") & condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
    )


def start_quality_monitor(
    feed: DataFrame,
    companies: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the daily quality metrics from a feed stream, counting each delivery once."""

    def update_metrics(draft: Draft, batch_df: DataFrame) -> None:
        draft.create(FEED_QUALITY)
        new_deliveries = draft.append_unseen(
            MONITORED_DELIVERIES, batch_df, ["delivery_id"]
        )
        metrics = draft.read(FEED_QUALITY).unionByName(
            compute_daily_quality(new_deliveries, companies)
        )
        draft.write(
            FEED_QUALITY,
            metrics.groupBy("received_date").agg(
                *[F.sum(name).alias(name) for name in _QUALITY_METRICS]
            ),
        )

    return start_stream(
        feed.select(*_MONITORED_COLUMNS),
        warehouse,
        "quality_monitor",
        update_metrics,
        trigger_interval,
    )


def stream_quality_monitor(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor the change feed for missing values, unknown companies and late postings, and return daily metrics."""
    warehouse = create_warehouse(spark, [FEED_QUALITY], warehouse_dir)
    feed = stream_table(spark, source_dir, POSTING_FEED)
    companies = read_table(spark, source_dir, COMPANIES)
    start_quality_monitor(feed, companies, warehouse).awaitTermination()
    return warehouse.read(FEED_QUALITY)


def start_upsert(
    feed: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    skills_dir: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of a feed stream into the warehouse.

    A warehouse with a bridge table requires ``skills_dir``, the directory containing ``feed_skills``. Its files are
    listed again for every batch, so a delivery's skills must arrive there before the delivery does.
    """

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        has_skills = BRIDGE in draft and skills_dir
        merge_feed(
            draft,
            batch_df,
            (
                read_table(batch_df.sparkSession, skills_dir, FEED_SKILLS)
                if has_skills
                else None
            ),
        )

    return start_stream(
        feed, warehouse, "warehouse_upsert", upsert_batch, trigger_interval
    )


def stream_warehouse_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the fact and dimension tables using only the streaming feed, and return the resulting postings."""
    tables = [
        *(dimension.table for dimension in EXTRACTED_DIMENSIONS),
        FACT,
        FACT_DELIVERIES,
    ]
    warehouse = create_warehouse(spark, tables, warehouse_dir)
    start_upsert(
        stream_table(spark, source_dir, POSTING_FEED), warehouse, skills_dir=source_dir
    ).awaitTermination()
    postings = postings_with_delivery(warehouse.latest())
    return postings.select(
        "job_key", "job_id", "delivery_id", "date_posted", *CONTENT_COLUMNS
    )
