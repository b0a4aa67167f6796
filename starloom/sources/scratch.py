"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage, and tells Spark its true size, so that a later join
broadcasts it only if it really is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import Refusal
from starloom.sources import files
from starloom.sources.parquet import COMPRESSION, scan_by_file

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return a per-process temporary directory that is removed when the process exits."""
    return TemporaryDirectory(prefix="starloom-", ignore_cleanup_errors=True)


def _get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise Refusal(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{_get_local_temp_dir().name}"


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_get_scratch_dir(spark)}/starloom-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back, so it is computed only once.

    If ``rows_per_task`` is set, each read task gets at most that many consecutive rows from one partition of ``df``.
    """
    location = new_scratch_location(df.sparkSession, "table")
    options = (
        {"maxRecordsPerFile": rows_per_task, "compression": COMPRESSION}
        if rows_per_task
        else {}
    )
    df.write.options(**options).parquet(location)
    if (created_paths := _scoped_paths.get()) is not None:
        created_paths.append(location)
    if rows_per_task:
        return scan_by_file(df.sparkSession, df.schema, location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize` wrote inside the block."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for location in created_paths:
            file_system, path = files.resolve_path(spark, location)
            file_system.delete(path, True)
