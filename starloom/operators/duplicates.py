"""Detect and classify rows that have duplicate content under different ids.

Rows with the same content on the same day are *copies* of the row with the highest id. Of the remaining rows,
the earliest is the *original* and the others are *reposts*. All comparisons are null-safe.

The data may be heavily skewed towards one content value, so no window here runs over raw rows. Rows are first
aggregated by content and day, which bounds every window partition by the number of distinct days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    datediff,
    percentile,
    struct,
    when,
)

from starloom.functions.numbers import rounded_ratio, sum_or_zero
from starloom.operators.joins import lookup
from starloom.operators.profiling import duplicate_keys, value_counts
from starloom.sources.scratch import materialize

ORIGINAL = "original"
REPOST = "repost"
COPY = "copy"


@dataclass(frozen=True)
class DedupColumns:
    """The content, day and id columns used for deduplication. Together they must uniquely identify a row."""

    content: tuple[str, ...]
    day: str
    row_id: str

    @property
    def content_and_day(self) -> list[str]:
        return [*self.content, self.day]

    @property
    def kept_id(self) -> str:
        return f"kept_{self.row_id}"


def duplicate_groups(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the values of ``cols`` that occur in more than one row, with their ``job_count``."""
    return duplicate_keys(rows, cols, "job_count")


def duplicate_spans(
    rows: DataFrame, cols: Sequence[str], day: Column | str
) -> DataFrame:
    """Return the row count, first and last date, and span in days for each duplicated value of ``cols``."""
    spans = rows.groupBy(*cols).agg(
        count("*").alias("job_count"),
        F.min(day).alias("min_date"),
        F.max(day).alias("max_date"),
    )
    return spans.filter(col("job_count") > 1).withColumn(
        "date_range", datediff("max_date", "min_date")
    )


def summarize_date_spans(spans: DataFrame) -> DataFrame:
    """Return one row with the min, max, rounded mean and exact quartiles of ``date_range``.

    The quartiles are computed from a histogram, whose size is bounded by the number of days the data covers.
    """
    histogram = value_counts(spans, ["date_range"], "spans")
    mean = rounded_ratio(F.sum(col("date_range") * col("spans")), F.sum("spans"))
    return histogram.agg(
        F.min("date_range").alias("min_days"),
        F.max("date_range").alias("max_days"),
        mean.cast("int").alias("avg_days"),
        percentile("date_range", 0.25, col("spans")).alias("iqr_25"),
        percentile("date_range", 0.75, col("spans")).alias("iqr_75"),
    )


def deduplicate_by_content_and_day(rows: DataFrame, cols: DedupColumns) -> DataFrame:
    """Return one row per content and day, keeping the highest id. The input may contain exact duplicates."""
    return rows.groupBy(*cols.content_and_day).agg(
        F.max(cols.row_id).alias(cols.row_id)
    )


def deduplicate_by_content(
    rows: DataFrame, cols: DedupColumns, *extra_aggs: Column
) -> DataFrame:
    """Return one row per content, keeping the earliest day and that day's highest id.

    The input may contain duplicates. ``extra_aggs`` are additional aggregates computed for each content group.
    """
    # The bitwise complement reverses the order of ids and, unlike negation, cannot overflow.
    earliest = F.min(
        struct(col(cols.day).alias("day"), bitwise_not(cols.row_id).alias("flipped_id"))
    )
    return rows.groupBy(*cols.content).agg(
        earliest["day"].alias(cols.day),
        bitwise_not(earliest["flipped_id"]).alias(cols.row_id),
        *extra_aggs,
    )


def is_first_day(cols: DedupColumns) -> Column:
    """Return a predicate for rows on their content's earliest day. Requires one row per content and day."""
    return col(cols.day) == F.min(cols.day).over(Window.partitionBy(*cols.content))


def group_by_content_and_day(rows: DataFrame, cols: DedupColumns) -> DataFrame:
    """Return one row per content and day, with its ``occurrences`` and the id of the row to keep."""
    return rows.groupBy(*cols.content_and_day).agg(
        F.max(cols.row_id).alias(cols.kept_id), count("*").alias("occurrences")
    )


def surplus_rows(rows: DataFrame, cols: DedupColumns) -> DataFrame:
    """Return the same-day duplicates to remove, each with its group's retained id and ``occurrences``."""
    groups = materialize(
        group_by_content_and_day(rows, cols).filter(col("occurrences") > 1)
    )
    return lookup(rows, groups, cols.content_and_day, "inner").filter(
        col(cols.row_id) < col(cols.kept_id)
    )


def repeated_groups(rows: DataFrame, cols: DedupColumns) -> DataFrame:
    """Return the (content, day) groups that contain copies or a repost, usually a small fraction of all groups.

    Each group has its ``occurrences``, the id of the row to keep, and an ``is_repost`` flag for that row.
    """
    groups = group_by_content_and_day(rows, cols).withColumn(
        "is_repost", ~is_first_day(cols)
    )
    return groups.filter((col("occurrences") > 1) | col("is_repost"))


def duplicate_totals(rows: DataFrame, cols: DedupColumns) -> DataFrame:
    """Return one row of expected counts for validating a repair, computed independently from group sizes alone."""
    group_size = when(col("row_count") > 1, col("row_count"))
    return value_counts(rows, cols.content_and_day).agg(
        count(group_size).alias("duplicate_groups"),
        F.sum(group_size).alias("rows_in_groups"),
        (sum_or_zero(group_size) - count(group_size)).alias("rows_to_delete"),
        (count("*") - count_distinct(struct(*cols.content))).alias("reposts"),
    )


def classify(rows: DataFrame, groups: DataFrame, cols: DedupColumns) -> DataFrame:
    """Add a ``status`` column (original, repost or copy) based on the output of :func:`repeated_groups`."""
    status = (
        when(col(cols.row_id) < col(cols.kept_id), COPY)
        .when(col("is_repost"), REPOST)
        .otherwise(ORIGINAL)
    )
    return lookup(rows, groups, cols.content_and_day).select(
        *rows.columns, status.alias("status")
    )


def get_same_day_duplicate_keys(classified: DataFrame, key: str) -> DataFrame:
    """Return the keys of the rows that :func:`classify` labelled as copies."""
    return classified.filter(col("status") == COPY).select(key)


def get_repost_keys(classified: DataFrame, key: str) -> DataFrame:
    """Return the keys of the rows that :func:`classify` labelled as reposts."""
    return classified.filter(col("status") == REPOST).select(key)
