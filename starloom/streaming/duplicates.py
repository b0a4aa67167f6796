"""Deduplicate streaming postings, distinguishing originals, same-day duplicates and reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starloom.model import TableLayout, LoadWindow, Table
from starloom.operators.duplicates import deduplicate_by_content
from starloom.plans.postings import (
    FINGERPRINT_COLUMNS,
    fingerprint_postings,
    fingerprint_dedup_spec,
)
from starloom.plans.schema import LOAD_YEAR
from starloom.sources.parquet import stream_table
from starloom.sources.raw import JOB_POSTINGS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Warehouse, create_warehouse
from starloom.streaming.sink import start_stream

_DISPLAY_COLUMNS = {"company_id": "bigint", "job_title": "string"}
_POSTING_COLUMNS = {
    **dict.fromkeys(FINGERPRINT_COLUMNS, "bigint"),
    "job_id": "bigint",
    "date_posted": "date",
    **_DISPLAY_COLUMNS,
}
_POSTED_MONTH_LAYOUT = TableLayout(
    folder_name="month", folder_by="year(date_posted) * 100 + month(date_posted)"
)
_FINGERPRINT_LAYOUT = TableLayout(
    sort_by=FINGERPRINT_COLUMNS,
    folder_name="bucket",
    folder_by=f"shiftrightunsigned({FINGERPRINT_COLUMNS[0]}, 58)",
)

SEEN_POSTINGS = Table("seen_postings", _POSTING_COLUMNS, layout=_POSTED_MONTH_LAYOUT)
# One row per advert: its original posting, distinct posting dates and posting count.
ADVERTS = Table(
    "adverts",
    {**_POSTING_COLUMNS, "days": "array<date>", "postings": "bigint"},
    layout=_FINGERPRINT_LAYOUT,
)


def track_adverts(draft: Draft, postings: DataFrame) -> None:
    """Aggregate previously unseen postings by fingerprint and upsert them into the adverts table.

    The original is reselected from the existing row and the new postings, so an older posting that arrives late
    replaces it. The advert's earlier postings are never reprocessed. Only the buckets of the incoming
    adverts are read, and only those with an existing match are rewritten.
    """
    draft.create(ADVERTS)
    new_postings = draft.append_unseen(
        SEEN_POSTINGS, postings, [*FINGERPRINT_COLUMNS, "date_posted", "job_id"]
    )
    existing_adverts = materialize(
        draft.find(ADVERTS, new_postings.select(*FINGERPRINT_COLUMNS).distinct())
    )
    updates_df = new_postings.withColumns(
        {"days": array("date_posted"), "postings": lit(1)}
    )
    exploded_df = updates_df.unionByName(existing_adverts).select(
        "*", posexplode("days").alias("place", "day")
    )
    posting_days = sort_array(collect_set("day")).alias("days")
    posting_count = F.sum(when(col("place") == 0, col("postings"))).alias("postings")
    draft.merge(
        ADVERTS,
        existing_adverts.select(*FINGERPRINT_COLUMNS),
        deduplicate_by_content(
            exploded_df,
            fingerprint_dedup_spec(*_DISPLAY_COLUMNS),
            posting_days,
            posting_count,
        ),
    )


def start_advert_tracking(
    postings: DataFrame,
    warehouse: Warehouse,
    window: LoadWindow = LOAD_YEAR,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains one up-to-date row per advert from a stream of raw postings."""
    fingerprinted_df = fingerprint_postings(postings, *_DISPLAY_COLUMNS, window=window)
    return start_stream(
        fingerprinted_df, warehouse, "duplicate_repair", track_adverts, trigger_interval
    )


def stream_duplicate_repair(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the stream and return each advert's original posting with its repost and same-day duplicate counts."""
    warehouse = create_warehouse(spark, [ADVERTS], warehouse_dir)
    start_advert_tracking(
        stream_table(spark, source_dir, JOB_POSTINGS), warehouse
    ).awaitTermination()
    day_count = size("days").cast("bigint")
    return warehouse.read(ADVERTS).select(
        col("job_id").alias("original_job_id"),
        "company_id",
        "job_title",
        col("date_posted").alias("first_date"),
        array_max("days").alias("last_date"),
        (day_count - 1).alias("reposts"),
        (col("postings") - day_count).alias("same_day_copies"),
    )
