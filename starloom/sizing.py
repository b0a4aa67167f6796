"""Size tasks by row count. Spark uses compressed size, but a row of a few keys compresses to only 2-3 bytes."""

from __future__ import annotations

from pyspark.sql import SparkSession

# This many narrow rows take 100 to 200 MB in a sort or a hash table.
ROWS_PER_TASK = 1_000_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that limits each task to roughly ``ROWS_PER_TASK`` rows.

    If more than one task is needed, the result is at least the default parallelism.
    """
    min_tasks = -(-rows // ROWS_PER_TASK)
    return max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else 1
