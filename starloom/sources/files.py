"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, independent of the working directory."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding hidden and marker files, or ``[]`` if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, folder: str, name: str, document: Any) -> bool:
    """Create a small JSON file atomically by renaming a temporary file. Return ``False`` if the target exists."""
    file_system, temp_path = resolve_path(spark, f"{folder}/_pending-{uuid4().hex}")
    _, target_path = resolve_path(spark, f"{folder}/{name}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=1, sort_keys=True).encode())
    finally:
        stream.close()
    return not file_system.exists(target_path) and file_system.rename(
        temp_path, target_path
    )
