"""Tests for the size limit on text batches passed to a task."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.llm.columns import BATCH_BYTES_CONFIG_KEY, with_computed
from tests.support import settings


def measure_max_batch_mb(spark) -> int:
    texts = spark.range(30, numPartitions=1).selectExpr(
        "repeat(CAST(id % 10 AS string), 1048576) AS text"
    )
    batch_sizes = with_computed(
        texts,
        col("text"),
        lambda batch: [[len(batch)] * len(batch)],
        "rows int",
        [],
        1 << 30,
    )
    row_count, max_batch_size = batch_sizes.agg(count("*"), F.max("rows")).first()
    assert row_count == 30
    return max_batch_size


def test_batch_size_is_small_by_default_and_configurable(spark):
    assert measure_max_batch_mb(spark) <= 5
    with settings(spark, {BATCH_BYTES_CONFIG_KEY: "64m"}):
        assert measure_max_batch_mb(spark) == 30
