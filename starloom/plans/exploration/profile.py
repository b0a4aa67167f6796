"""Exact profiles of the raw tables, with no null filling, filtering or deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, isnull, lit, when

from starloom.concurrency import run_concurrently
from starloom.functions.dates import start_of_day
from starloom.functions.numbers import sum_or_zero
from starloom.functions.rows import row_hash, row_json
from starloom.model import LoadWindow, Table
from starloom.operators import profiling
from starloom.operators.facts import in_window
from starloom.operators.integrity import row_counts
from starloom.operators.joins import MAX_BROADCAST_KEYS, semi_join
from starloom.operators.reshape import literal_rows, to_long, union_all
from starloom.plans.postings import (
    FLAG_COLUMNS,
    SOURCE_TABLES,
    TEXT_COLUMNS,
    Sources,
    read_raw_postings,
    read_sources,
)
from starloom.plans.schema import LOAD_YEAR, LOCATION, PROFILE, TITLE
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Warehouse

PROFILE_REPORT = Table("profile_report")
PREVIEW = Table(
    "profile_preview", {"table_name": "string", "position": "int", "row_json": "string"}
)
SHORT_TITLES = Table("profile_short_titles")
COMBINATIONS = Table("profile_combinations")
DUPLICATE_IDS = Table("profile_duplicate_ids")
DUPLICATE_ROWS = Table("profile_duplicate_rows")

PREVIEW_ROWS = 5


def _preview(sources: Sources) -> DataFrame:
    # Collect each limit directly so the scan stops early. Inside a larger plan it would open every file.
    rows = [
        (table.name, position, json_text)
        for table, df in zip(SOURCE_TABLES, sources)
        for position, (json_text,) in enumerate(
            profiling.preview(df.select(row_json(["*"])), PREVIEW_ROWS).collect(), 1
        )
    ]
    return literal_rows(sources.postings.sparkSession, PREVIEW.columns, rows)


def _duplicate_ids(postings: DataFrame) -> DataFrame:
    # Find duplicate ids first, so only their rows need a full-row comparison.
    duplicate_ids = materialize(
        profiling.duplicate_keys(postings, ["job_id"]).select("job_id")
    )
    variant_counts = profiling.value_counts(
        semi_join(postings, duplicate_ids), postings.columns
    )
    return variant_counts.groupBy("job_id").agg(
        F.sum("row_count").alias("row_count"), count("*").alias("distinct_rows")
    )


def _duplicate_rows(postings: DataFrame) -> DataFrame:
    # Prefilter to rows with a duplicate hash, unless there are too many hashes to broadcast and the join would shuffle.
    hashed = postings.withColumn(
        "_hash", row_hash([name for name in postings.columns if name != "job_id"])
    )
    duplicate_hashes = materialize(
        profiling.duplicate_keys(hashed, ["_hash"]).select("_hash")
    )
    if duplicate_hashes.count() <= MAX_BROADCAST_KEYS:
        postings = semi_join(hashed, broadcast(duplicate_hashes)).drop("_hash")
    return profiling.duplicate_rows(postings, ["job_id"])


def _to_metric_rows(metric: str, values: DataFrame) -> DataFrame:
    return values.toDF("subject", "value").select(
        lit(metric).alias("metric"), "subject", "value"
    )


def _cardinalities(postings: DataFrame) -> DataFrame:
    location_columns = list(LOCATION.attributes)
    cardinalities = union_all(
        [
            profiling.cardinality_report(postings, list(TITLE.attributes)),
            profiling.cardinality_report(
                postings, location_columns, {"location": location_columns}
            ),
            profiling.distinct_count(postings, "job_via").withColumn(
                "subject", lit("job_via")
            ),
        ]
    )
    metric = when(col("subject") == "location", "combinations").otherwise("distinct")
    return cardinalities.select(
        metric.alias("metric"), "subject", col("count").alias("value")
    )


def _write_low_cardinality_profiles(
    draft: Draft, postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write short title counts and profile combinations in one scan. Return the combinations and null counts."""
    profiled_columns = [*TEXT_COLUMNS, *FLAG_COLUMNS]
    low_cardinality_columns = ["job_title_short", *PROFILE.attributes]
    masked = postings.withColumns(
        {
            name: when(isnotnull(name), 1)
            for name in profiled_columns
            if name not in low_cardinality_columns
        }
    )
    counts = materialize(profiling.value_counts(masked, profiled_columns))
    combinations, _ = run_concurrently(
        draft.spark,
        lambda: draft.write(
            COMBINATIONS,
            profiling.enumerate_combinations(counts, list(PROFILE.attributes)),
        ),
        lambda: draft.write(
            SHORT_TITLES,
            profiling.value_counts(counts, ["job_title_short"], weight="row_count"),
        ),
    )
    null_counts = counts.agg(
        *[
            sum_or_zero(when(isnull(name), col("row_count"))).alias(name)
            for name in profiled_columns
        ]
    )
    return combinations, _to_metric_rows(
        "nulls", to_long(null_counts, "subject", "value")
    )


def write_profile(draft: Draft, sources: Sources) -> None:
    """Write the profile report and its supporting detail tables."""
    postings = sources.postings
    row_count_metrics = _to_metric_rows(
        "rows", row_counts(dict(zip(SOURCE_TABLES, sources)))
    )
    column_metrics, (combinations, null_metrics), duplicate_ids, duplicate_rows, _ = (
        run_concurrently(
            draft.spark,
            lambda: materialize(row_count_metrics.union(_cardinalities(postings))),
            lambda: _write_low_cardinality_profiles(draft, postings),
            lambda: draft.write(DUPLICATE_IDS, _duplicate_ids(postings)),
            lambda: draft.write(DUPLICATE_ROWS, _duplicate_rows(postings)),
            lambda: draft.write(PREVIEW, _preview(sources)),
        )
    )
    detail_metrics = [
        _to_metric_rows(metric, df.select(lit(subject), count("*")))
        for metric, subject, df in [
            ("combinations", "profile", combinations),
            ("duplicate_groups", "job_id", duplicate_ids),
            ("duplicate_groups", "other_columns", duplicate_rows),
        ]
    ]
    draft.write(
        PROFILE_REPORT, union_all([column_metrics, null_metrics, *detail_metrics])
    )


def source_profile_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile the raw tables for row counts, cardinality, nulls and duplicates, and store the results."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        write_profile(draft, read_sources(spark, source_dir))
    return warehouse.read(PROFILE_REPORT)


def source_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return five rows of each raw table as JSON, without a full scan."""
    return _preview(read_sources(spark, source_dir))


def short_title_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count raw rows per short job title, including null."""
    return profiling.value_counts(
        read_raw_postings(spark, source_dir), ["job_title_short"]
    )


def profile_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number the combinations of pay rate, flags and schedule, to see whether they suit one junk dimension."""
    return profiling.enumerate_combinations(
        read_raw_postings(spark, source_dir), list(PROFILE.attributes)
    )


def source_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate job ids, with counts that distinguish exact duplicates from conflicting rows."""
    return _duplicate_ids(read_raw_postings(spark, source_dir))


def source_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find raw postings that match on every column except ``job_id``, newest first."""
    return profiling.duplicate_rows(
        read_raw_postings(spark, source_dir), ["job_id"], newest_first="job_posted_date"
    )


def load_window_reconciliation(
    spark: SparkSession, source_dir: str, window: LoadWindow = LOAD_YEAR
) -> DataFrame:
    """Report row counts and posting timestamp ranges inside the load window and on either side of it."""
    posted_at = col("job_posted_date")
    bucket = (
        when(posted_at.isNull(), "missing")
        .when(posted_at < start_of_day(window.first_day), "before")
        .when(in_window("job_posted_date", window), "inside")
        .when(posted_at.cast("date") == lit(window.last_day), "rest_of_last_day")
        .otherwise("after")
    )
    bucketed = read_raw_postings(spark, source_dir).withColumn("bucket", bucket)
    bucket_names = [
        [name] for name in ("missing", "before", "inside", "rest_of_last_day", "after")
    ]
    return (
        profiling.date_range(bucketed, "job_posted_date", by=["bucket"])
        .unionByName(
            literal_rows(spark, {"bucket": "string"}, bucket_names),
            allowMissingColumns=True,
        )
        .rollup("bucket")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            F.min("min_date").alias("min_date"),
            F.max("max_date").alias("max_date"),
        )
        .fillna({"bucket": "all"})
    )


def attribute_dependency_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure functional dependencies among the location columns and between the two title columns."""
    column_pairs = [
        ("job_country", "search_location"),
        ("job_country", "job_location"),
        ("search_location", "job_location"),
        ("job_title", "job_title_short"),
    ]
    return profiling.dependency_profile(
        read_raw_postings(spark, source_dir), column_pairs
    )
