"""Posting and company aggregates for dashboards."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    trunc,
    try_divide,
)

from starloom.functions.dates import year_month, year_quarter
from starloom.functions.numbers import bitmap_bit, bitmap_block, sum_or_zero
from starloom.functions.text import coalesce_unknown
from starloom.operators.ranking import top_n_per_group
from starloom.operators.reshape import union_all
from starloom.plans.loading.dimensions import company_dimension
from starloom.plans.postings import (
    FINGERPRINT_COLUMNS,
    deduplicate_same_day,
    deduplicate_exact,
    read_raw_postings,
)
from starloom.sources.parquet import read_table
from starloom.sources.raw import COMPANY_CHANGES, POSTING_FEED


def postings_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the deduplicated postings by country, role and quarter, with all subtotals.

    Postings are pre-aggregated per block of company ids, with a bitmap of the companies in each block. The cube then
    expands those aggregates rather than individual postings, and the bitmaps keep the distinct company counts exact.
    """
    cube_columns = ["job_country", "job_title_short", "year_quartal"]
    input_columns = [
        "job_country",
        "job_title_short",
        "company_id",
        "job_work_from_home",
        "salary_year_avg",
    ]
    additive_measures = {
        "postings": lit(1),
        "remote_postings": col("job_work_from_home").cast("int"),
        "salary_sum": col("salary_year_avg"),
        "salaried": isnotnull("salary_year_avg").cast("int"),
    }
    aggregations = [
        *[F.sum(name).alias(name) for name in additive_measures],
        bit_or("companies").alias("companies"),
    ]
    return (
        deduplicate_same_day(read_raw_postings(spark, source_dir), *input_columns)
        .withColumns(
            {
                "block": bitmap_block("company_id"),
                "companies": bitmap_bit("company_id"),
                **additive_measures,
            }
        )
        .withColumn("year_quartal", year_quarter("date_posted"))
        .groupBy("block", *cube_columns)
        .agg(*aggregations)
        .groupingSets(
            [
                ["block", *subset]
                for size in range(4)
                for subset in combinations(cube_columns, size)
            ],
            "block",
            *cube_columns,
        )
        .agg(*aggregations)
        .groupBy(*cube_columns)
        .agg(
            F.sum("postings").alias("postings"),
            F.sum("remote_postings").alias("remote_postings"),
            sum_or_zero(bit_count("companies")).alias("companies"),
            try_divide(F.sum("salary_sum").cast("double"), F.sum("salaried")).alias(
                "avg_year_salary"
            ),
        )
    )


def top_companies_by_country(
    spark: SparkSession, source_dir: str, n: int = 5
) -> DataFrame:
    """Return each country's top ``n`` known companies by original postings, with their totals including reposts."""
    postings = deduplicate_same_day(
        read_raw_postings(spark, source_dir), "job_country", "company_id"
    )
    company_counts = (
        postings.groupBy("job_country", col("company_id").alias("company_key"))
        .agg(
            count_distinct(*FINGERPRINT_COLUMNS).alias("original_postings"),
            count("*").alias("postings"),
        )
        .join(company_dimension(spark, source_dir), "company_key")
    )
    ranked = top_n_per_group(
        company_counts,
        ["job_country"],
        [desc("original_postings"), "company_key"],
        n,
        "company_rank",
    )
    return ranked.select(
        "job_country",
        "company_rank",
        "company_key",
        "company_name",
        "original_postings",
        "postings",
    )


def company_month_drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count postings, feed deliveries and company changes per company and month.

    The three facts are unioned and aggregated rather than joined, to avoid join fan-out.
    """
    deliveries = read_table(spark, source_dir, POSTING_FEED).filter(~col("withdrawn"))
    changes = read_table(spark, source_dir, COMPANY_CHANGES)
    facts = {
        "postings": (
            deduplicate_exact(read_raw_postings(spark, source_dir), "company_id"),
            "date_posted",
        ),
        "deliveries": (
            deliveries.select("delivery_id", "company_id", "received_at").distinct(),
            "received_at",
        ),
        "changes": (
            changes.select("change_id", "company_id", "changed_at").distinct(),
            "changed_at",
        ),
    }
    events = union_all(
        df.select(
            "company_id",
            trunc(col(time_column).cast("date"), "month").alias("month"),
            lit(fact_name).alias("fact"),
        )
        for fact_name, (df, time_column) in facts.items()
    )
    counts = (
        events.filter(isnotnull("company_id"))
        .groupBy(col("company_id").alias("company_key"), "month")
        .agg(
            *[
                count_if(col("fact") == fact_name).alias(fact_name)
                for fact_name in facts
            ]
        )
    )
    return counts.join(
        company_dimension(spark, source_dir), "company_key", "left"
    ).select(
        "company_key",
        year_month("month").alias("year_month"),
        coalesce_unknown("company_name").alias("company_name"),
        *facts,
    )
