"""Load the input for an audit check: a stored star schema, or raw postings staged as if they had been loaded."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from starloom.functions.dates import date_from_key
from starloom.operators.duplicates import DedupColumns
from starloom.operators.star import Star
from starloom.plans.loading.dimensions import company_dimension
from starloom.plans.postings import (
    CONTENT_COLUMNS,
    deduplicate_exact,
    read_raw_postings,
    fingerprint_dedup_spec,
)
from starloom.plans.schema import FACT_DEDUP_SPEC
from starloom.plans.stored import read_star
from starloom.sources.warehouse import Warehouse


def load_audit_target(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    *required_columns: str,
) -> tuple[Star, DedupColumns]:
    """Return a star schema with ``job_id``, ``date_posted`` and ``required_columns``, and its deduplication spec.

    If ``warehouse_dir`` is given, the latest release is used, including all merges and repairs. The company id is
    exposed as ``company_key``. Company names are read from the sources only if no company dimension is stored.
    """
    if warehouse_dir:
        stored_star = read_star(Warehouse(spark, warehouse_dir).latest())
        fact = stored_star.fact.withColumn("date_posted", date_from_key("date_key"))
        dimensions = dict(stored_star.dimensions)
        dedup_spec = replace(FACT_DEDUP_SPEC, day="date_posted")
    else:
        selected_columns = [
            name for name in required_columns if name in CONTENT_COLUMNS
        ]
        fact = deduplicate_exact(
            read_raw_postings(spark, source_dir), *selected_columns
        ).withColumnRenamed("company_id", "company_key")
        dimensions = {}
        dedup_spec = fingerprint_dedup_spec(
            *[
                "company_key" if name == "company_id" else name
                for name in selected_columns
            ]
        )
    if "company_name" in required_columns and "company_key" not in dimensions:
        dimensions["company_key"] = company_dimension(spark, source_dir)
    return Star(fact, dimensions), dedup_spec
