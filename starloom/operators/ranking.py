"""Select the top-ranked rows of each group. Both operators discard most rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` value."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*non_key_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in the ``rank`` column.

    Spark applies the limit in every map task, so a skewed group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)
