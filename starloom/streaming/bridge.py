"""Load a bridge table by joining streams of postings and skill links, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from starloom.concurrency import run_concurrently
from starloom.functions.dates import date_key
from starloom.model import LoadWindow, Table, id_range_layout
from starloom.plans.postings import stage_postings
from starloom.plans.schema import LOAD_YEAR
from starloom.sources.parquet import stream_table
from starloom.sources.raw import JOB_POSTINGS, JOB_SKILLS
from starloom.sources.warehouse import Draft, Warehouse, create_warehouse
from starloom.streaming.sink import start_stream

_JOB_ID_LAYOUT = id_range_layout("job_id")

BUFFERED_POSTING_DAYS = Table(
    "held_posting_days", {"job_id": "bigint", "date_key": "int"}, layout=_JOB_ID_LAYOUT
)
BUFFERED_SKILL_LINKS = Table(
    "held_skill_links",
    {"job_id": "bigint", "skill_key": "bigint"},
    layout=_JOB_ID_LAYOUT,
)
STREAMED_BRIDGE = Table(
    "streamed_bridge", {**BUFFERED_POSTING_DAYS.columns, **BUFFERED_SKILL_LINKS.columns}
)


def extend_bridge(draft: Draft, arrivals: DataFrame) -> None:
    """Append bridge rows for a micro-batch of posting days (null ``skill_key``) and links (null ``date_key``).

    A bridge row is new if and only if its day or link is new, so the bridge table is never read. Both sides stay
    buffered indefinitely, because another day or link can arrive for a job at any time.
    """
    draft.create(BUFFERED_POSTING_DAYS, BUFFERED_SKILL_LINKS)
    existing_days, existing_links = (
        draft.read_near(table, arrivals)
        for table in (BUFFERED_POSTING_DAYS, BUFFERED_SKILL_LINKS)
    )
    new_days, new_links = run_concurrently(
        draft.spark,
        lambda: draft.append_unseen(
            BUFFERED_POSTING_DAYS, arrivals.filter(isnull("skill_key"))
        ),
        lambda: draft.append_unseen(
            BUFFERED_SKILL_LINKS, arrivals.filter(isnull("date_key"))
        ),
    )
    new_day_matches = new_days.join(existing_links.union(new_links), "job_id")
    draft.append(
        STREAMED_BRIDGE, new_day_matches.union(existing_days.join(new_links, "job_id"))
    )


def start_bridge_load(
    postings: DataFrame,
    links: DataFrame,
    warehouse: Warehouse,
    window: LoadWindow = LOAD_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that joins the raw posting and skill link streams, using a single checkpoint."""
    posting_days = stage_postings(postings, window).select(
        "job_id", date_key("date_posted").alias("date_key")
    )
    combined_df = posting_days.unionByName(
        links.withColumnRenamed("skill_id", "skill_key"), allowMissingColumns=True
    )
    return start_stream(combined_df, warehouse, "bridge_load", extend_bridge, every)


def stream_bridge_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the bridge table from streaming postings and links, with one row per job, day and skill."""
    warehouse = create_warehouse(spark, [STREAMED_BRIDGE], warehouse_dir)
    postings, links = (
        stream_table(spark, source_dir, table) for table in (JOB_POSTINGS, JOB_SKILLS)
    )
    start_bridge_load(postings, links, warehouse).awaitTermination()
    return warehouse.read(STREAMED_BRIDGE)
