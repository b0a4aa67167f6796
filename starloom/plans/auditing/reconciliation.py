"""Source-to-target reconciliation: verify that the warehouse holds exactly the postings it was loaded from.

Row counts and constraints cannot detect a fact row that references the wrong dimension member, so every posting
is reconstructed from the warehouse and compared with the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, when

from starloom.functions.dates import year_month
from starloom.functions.numbers import sum_or_zero
from starloom.functions.rows import fingerprint
from starloom.model import Table
from starloom.operators.joins import anti_join
from starloom.operators.reshape import union_all
from starloom.plans.incremental.merge import FACT_DELIVERIES
from starloom.plans.loading.populate import QUARANTINED_POSTINGS, populate
from starloom.plans.postings import (
    FINGERPRINT_COLUMNS,
    CONTENT_COLUMNS,
    fingerprint_postings,
    read_raw_postings,
    read_sources,
)
from starloom.plans.repair.duplicates import DELETED_POSTINGS
from starloom.plans.schema import FACT
from starloom.plans.stored import read_stored_postings, read_load_window
from starloom.sources.warehouse import Release, Warehouse


def reconcile_with_source(release: Release, postings: DataFrame) -> DataFrame:
    """Return monthly counts of source postings, postings in each target table, and missing or unexpected rows.

    Jobs that the change feed has since replaced or withdrawn are excluded from both sides.
    """
    load_window = read_load_window(release)
    match_keys = [*FINGERPRINT_COLUMNS, "job_id", "date_posted"]

    def read_with_fingerprint(table: Table) -> DataFrame:
        df = read_stored_postings(
            release, ["job_id", "date_posted", *CONTENT_COLUMNS], release.read(table)
        )
        return df.withColumns(fingerprint(CONTENT_COLUMNS, into=FINGERPRINT_COLUMNS))

    datasets = {
        "source_postings": fingerprint_postings(postings, window=load_window),
        "in_fact": read_with_fingerprint(FACT),
    }
    if DELETED_POSTINGS in release:
        datasets["deleted_copies"] = read_with_fingerprint(DELETED_POSTINGS)
    if QUARANTINED_POSTINGS in release:
        datasets["quarantined"] = fingerprint_postings(
            release.read(QUARANTINED_POSTINGS), window=load_window
        )
    tagged_rows = union_all(
        df.select(*match_keys, lit(origin).alias("place"))
        for origin, df in datasets.items()
    )
    if FACT_DELIVERIES in release:
        tagged_rows = anti_join(
            tagged_rows, release.read(FACT_DELIVERIES).select("job_id").distinct()
        )

    def count_rows_from(origin: str) -> Column:
        return count_if(col("place") == origin)

    # The source and quarantine tables hold raw rows, so exact duplicates count as one posting.
    counts = {
        "source_postings": least(count_rows_from("source_postings"), lit(1)),
        "in_fact": count_rows_from("in_fact"),
        "deleted_copies": count_rows_from("deleted_copies"),
        "quarantined": least(count_rows_from("quarantined"), lit(1)),
    }
    count_diff = expr("in_fact + deleted_copies + quarantined - source_postings")
    return (
        tagged_rows.groupBy(*match_keys)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .groupBy(year_month("date_posted").alias("year_month"))
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            count_if(count_diff < 0).alias("missing"),
            sum_or_zero(when(count_diff > 0, count_diff)).alias("unexpected"),
        )
    )


def warehouse_source_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check, per month, that every source posting is stored exactly once with matching values.

    If the warehouse has no fact table, it is populated first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if FACT not in warehouse.latest():
        populate(warehouse, read_sources(spark, source_dir))
    return reconcile_with_source(
        warehouse.latest(), read_raw_postings(spark, source_dir)
    )
