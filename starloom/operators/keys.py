"""Generate dense surrogate keys without a single-partition window."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from starloom import sizing
from starloom.sources.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1

# The key preceding the first new key, or a function that reserves n keys and returns the key preceding them.
KeyOffset = int | Callable[[int], int]


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
    after: KeyOffset = 0,
    keep_ranges: bool = False,
) -> DataFrame:
    """Prepend a ``key`` column of unique, consecutive values starting at ``after + 1``.

    Rows are numbered within each partition and materialized once, then the partition row counts (one per task)
    are converted to offsets. Because positions are persisted before use, keys are stable when an executor is
    lost or the result is read again.

    With ``order_by``, keys follow those columns, nulls last; if the columns are unique, keys are independent of
    input order and partitioning. Without it there is no shuffle, and keys follow the existing row order. With
    ``keep_ranges``, each output partition holds one bounded key range, so the rows can be written in key order
    without another shuffle.
    """
    if order_by:
        sort_cols = [asc_nulls_last(name) for name in order_by]
        df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    with_position = df.withColumns(
        {"_partition": spark_partition_id(), "_position": position}
    )
    materialized = materialize(
        with_position, sizing.ROWS_PER_TASK if keep_ranges else None
    )

    partition_sizes = dict(materialized.groupBy("_partition").count().collect())
    preceding_sizes = (
        partition_sizes.get(partition, 0)
        for partition in range(max(partition_sizes, default=0))
    )
    start_key = (after(sum(partition_sizes.values())) if callable(after) else after) + 1
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start_key)
    )
    return materialized.select(
        expr(f"array({offsets_sql})[_partition] + _position").alias(key), *df.columns
    )


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key, or 0 if the table is empty."""
    return df.agg(F.max(key)).first()[0] or 0
