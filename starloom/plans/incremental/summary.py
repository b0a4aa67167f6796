"""A monthly reporting summary, refreshed incrementally from changed postings.

An append-only journal records each job's contribution to the summary. A refresh appends reversal entries and
new entries for the changed jobs, then applies only those deltas to the summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from starloom.functions.dates import year_month
from starloom.model import Table, id_range_layout
from starloom.plans.incremental.ledger import delivery_ledger, accept_newer_changes
from starloom.plans.postings import deduplicate_exact, read_raw_postings, stage_postings
from starloom.sources.parquet import read_table
from starloom.sources.raw import POSTING_FEED
from starloom.sources.warehouse import Draft, Warehouse

GROUP_COLUMNS = {
    "year_month": "string",
    "job_country": "string",
    "job_title_short": "string",
}
MEASURES = {"postings": "bigint", "salaried": "bigint", "salary_sum": "decimal(38,2)"}

MONTHLY_SUMMARY = Table("monthly_summary", {**GROUP_COLUMNS, **MEASURES})
OPENING_SUMMARY = Table(
    "monthly_summary_opening", MONTHLY_SUMMARY.columns, belongs_to=MONTHLY_SUMMARY
)
SUMMARY_JOURNAL = Table(
    "monthly_summary_journal",
    {"job_id": "bigint", **GROUP_COLUMNS, **MEASURES},
    layout=id_range_layout("job_id"),
    belongs_to=MONTHLY_SUMMARY,
)
SUMMARY_DELIVERIES = delivery_ledger(MONTHLY_SUMMARY)


def _to_journal_entries(postings: DataFrame) -> DataFrame:
    measures = {
        "postings": lit(1),
        "salaried": isnotnull("salary_year_avg").cast("int"),
        "salary_sum": coalesce("salary_year_avg", lit(0)),
    }
    return postings.withColumns(
        {"year_month": year_month("date_posted"), **measures}
    ).select(*SUMMARY_JOURNAL.columns)


def _aggregate_entries(entries: DataFrame, *group_by: str) -> DataFrame:
    return (
        entries.groupBy(*group_by)
        .agg(*[F.sum(name).alias(name) for name in MEASURES])
        .filter("postings != 0")
    )


def store_summary(draft: Draft, postings: DataFrame) -> None:
    """Aggregate the loaded postings by month, country and short job title, and write the summary and its journal."""
    draft.drop(MONTHLY_SUMMARY)
    deduplicated = deduplicate_exact(
        postings, "job_country", "job_title_short", "salary_year_avg"
    )
    journal = draft.write(SUMMARY_JOURNAL, _to_journal_entries(deduplicated))
    draft.write(
        MONTHLY_SUMMARY,
        draft.write(OPENING_SUMMARY, _aggregate_entries(journal, *GROUP_COLUMNS)),
    )


def refresh_summary(draft: Draft, feed: DataFrame) -> None:
    """Incrementally update the stored summary from a batch of deliveries."""
    deliveries = accept_newer_changes(draft, feed, SUMMARY_DELIVERIES)
    if deliveries is None:
        return
    current_totals = _aggregate_entries(
        draft.find(SUMMARY_JOURNAL, deliveries.select("job_id")),
        "job_id",
        *GROUP_COLUMNS,
    )
    reversals = current_totals.withColumns({name: -col(name) for name in MEASURES})
    additions = _to_journal_entries(
        stage_postings(deliveries.filter(~col("withdrawn")))
    )
    deltas = draft.append(SUMMARY_JOURNAL, reversals.unionByName(additions)).drop(
        "job_id"
    )
    draft.write(
        MONTHLY_SUMMARY,
        _aggregate_entries(
            draft.read(MONTHLY_SUMMARY).unionByName(deltas), *GROUP_COLUMNS
        ),
    )


def monthly_summary_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the monthly summary from the feed and return the initial posting counts alongside the current measures."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if MONTHLY_SUMMARY not in draft:
            store_summary(draft, read_raw_postings(spark, source_dir))
    before = warehouse.read(OPENING_SUMMARY).select(
        *GROUP_COLUMNS, col("postings").alias("postings_before")
    )
    with warehouse.transaction() as draft:
        refresh_summary(draft, read_table(spark, source_dir, POSTING_FEED))
    comparison = before.join(
        warehouse.read(MONTHLY_SUMMARY), list(GROUP_COLUMNS), "full"
    )
    return comparison.fillna(0, ["postings_before", "postings", "salaried"]).select(
        *GROUP_COLUMNS,
        "postings_before",
        col("postings").alias("postings_after"),
        col("salaried").alias("salaried_after"),
        when(col("salaried") > 0, col("salary_sum")).alias("salary_sum_after"),
    )
