"""List the rows behind the audit metrics, using the current state of the stored star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, desc, when

from starloom.concurrency import run_concurrently
from starloom.functions.dates import date_from_key
from starloom.functions.text import coalesce_unknown
from starloom.model import Table
from starloom.operators import duplicates
from starloom.operators.joins import lookup
from starloom.operators.profiling import value_counts
from starloom.operators.star import Star, drill_through, star_breakdown
from starloom.plans.auditing.integrity import DRILL_COLUMNS
from starloom.plans.incremental.merge import merge_feed
from starloom.plans.loading.dimensions import company_dimension
from starloom.plans.loading.facts import write_postings
from starloom.plans.postings import read_raw_postings
from starloom.plans.schema import COMPANY_DIM, FACT, FACT_DEDUP_SPEC
from starloom.plans.stored import read_star
from starloom.sources.parquet import read_table
from starloom.sources.raw import POSTING_FEED
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Warehouse

REVIEW = Table("findings_review", belongs_to=FACT)
COMPANY_DENSITY = Table("findings_company_density", belongs_to=FACT)
DENSEST_POSTINGS = Table("findings_densest_postings", belongs_to=FACT)
DENSEST_COUNTRIES = Table("findings_densest_countries", belongs_to=FACT)
REPEATED_JOB_IDS = Table("findings_repeated_job_ids", belongs_to=FACT)
SAME_DAY_GROUPS = Table("findings_same_day_groups", belongs_to=FACT)
DELETE_LIST = Table("findings_delete_list", belongs_to=FACT)
SPANS = Table("findings_spans", belongs_to=FACT)
SPAN_SUMMARY = Table("findings_span_summary", belongs_to=FACT)


def _write_density(draft: Draft, star: Star) -> None:
    """Write posting counts per company and drill-through tables for the company with the most postings.

    The top company must exist in the company dimension. Ties are broken by the lowest key.
    """
    company_counts = draft.write(
        COMPANY_DENSITY, value_counts(star.fact, ["company_key"], "job_count")
    )
    matched_counts = company_counts.join(
        star.dimensions["company_key"], "company_key", "left_semi"
    )
    company_key, _ = matched_counts.orderBy(
        desc("job_count"), "company_key"
    ).first() or (None, None)
    is_top_company = col("company_key") == company_key
    draft.write(
        DENSEST_POSTINGS,
        drill_through(star, ["job_key", "job_id", *DRILL_COLUMNS], is_top_company),
    )
    draft.write(
        DENSEST_COUNTRIES,
        star_breakdown(star, ["company_key", "job_country"], is_top_company),
    )


def _write_same_day_duplicates(draft: Draft, fact: DataFrame, days: DataFrame) -> None:
    same_day_groups = draft.write(SAME_DAY_GROUPS, days.filter("occurrences > 1"))
    rows_to_delete = lookup(
        fact, same_day_groups, FACT_DEDUP_SPEC.content_and_day, "inner"
    ).filter("job_id < kept_job_id")
    draft.write(
        DELETE_LIST,
        rows_to_delete.select("job_key", "job_id", "date_key", "kept_job_id"),
    )


def _aggregate_by_content(days: DataFrame) -> DataFrame:
    """Aggregate daily groups by content, counting all rows and those a repair would delete or flag.

    ``date_range`` is null for content that occurs only once.
    """
    content_stats = days.groupBy(*FACT_DEDUP_SPEC.content).agg(
        F.sum("occurrences").alias("job_count"),
        count_if(col("occurrences") > 1).alias("same_day_groups"),
        F.sum(col("occurrences") - 1).alias("rows_to_delete"),
        (count("*") - 1).alias("rows_to_flag"),
        F.min(date_from_key("date_key")).alias("min_date"),
        F.max(date_from_key("date_key")).alias("max_date"),
    )
    return content_stats.withColumn(
        "date_range", when(col("job_count") > 1, datediff("max_date", "min_date"))
    )


def _write_spans(draft: Draft, adverts: DataFrame) -> None:
    spans = adverts.filter("job_count > 1").select(
        *FACT_DEDUP_SPEC.content, "job_count", "min_date", "max_date", "date_range"
    )
    draft.write(
        SPAN_SUMMARY, duplicates.summarize_date_spans(draft.write(SPANS, spans))
    )


def _build_review(star: Star, adverts: DataFrame) -> DataFrame:
    repair_columns = ("same_day_groups", "rows_to_delete", "rows_to_flag")
    totals = (
        star.describe(adverts, ["job_country"])
        .groupBy("company_key", "job_country")
        .agg(
            *[F.sum(name).alias(name) for name in ("job_count", *repair_columns)],
            count("date_range").alias("repeated_contents"),
            F.max("date_range").alias("max_span"),
            avg("date_range").alias("avg_span"),
        )
    )
    return star.describe(totals, ["company_name"]).select(
        "company_key",
        "job_country",
        coalesce_unknown("company_name").alias("company_name"),
        "job_count",
        # Aggregation leaves one row per company and country, which bounds the window partition size.
        F.sum("job_count")
        .over(Window.partitionBy("company_key"))
        .alias("company_job_count"),
        *repair_columns,
        "repeated_contents",
        "max_span",
        "avg_span",
    )


def write_findings(draft: Draft, companies: DataFrame | None = None) -> None:
    """Write company counts, duplicate ids and postings, date spans and a repair dry run as ``findings_*`` tables.

    The star schema is not modified. All duplicate checks share one aggregation of the fact table by content and day.
    Pass ``companies`` to supply the company dimension when the warehouse has none.
    """
    companies = draft.read(COMPANY_DIM) if companies is None else companies
    star = Star(
        draft.read(FACT), {**read_star(draft).dimensions, "company_key": companies}
    )

    def write_duplicate_findings() -> None:
        daily_groups = materialize(
            duplicates.group_by_content_and_day(star.fact, FACT_DEDUP_SPEC)
        )
        content_stats = materialize(_aggregate_by_content(daily_groups))
        run_concurrently(
            draft.spark,
            partial(_write_same_day_duplicates, draft, star.fact, daily_groups),
            partial(_write_spans, draft, content_stats),
            partial(draft.write, REVIEW, _build_review(star, content_stats)),
        )

    run_concurrently(
        draft.spark,
        write_duplicate_findings,
        partial(_write_density, draft, star),
        partial(
            draft.write,
            REPEATED_JOB_IDS,
            duplicates.duplicate_groups(star.fact, ["job_id"]),
        ),
    )


def warehouse_findings_review(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report posting counts, duplicates and the changes a repair would make, per company and country.

    If the warehouse has no fact table, the raw postings are loaded and the change feed is merged first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if FACT not in draft:
            write_postings(draft, read_raw_postings(spark, source_dir))
            merge_feed(draft, read_table(spark, source_dir, POSTING_FEED))
    with warehouse.transaction() as draft:
        write_findings(
            draft,
            None if COMPANY_DIM in draft else company_dimension(spark, source_dir),
        )
    return warehouse.read(REVIEW)
