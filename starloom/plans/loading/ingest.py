"""Ingest CSV exports of postings into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starloom.concurrency import run_concurrently
from starloom.model import Table
from starloom.operators.joins import anti_join
from starloom.sources.csv_lines import OK, parse_lines
from starloom.sources.parquet import read_table
from starloom.sources.raw import JOB_POSTINGS, POSTING_LINES
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Release, Warehouse

INGESTED_POSTINGS = Table(
    "ingested_postings",
    {**JOB_POSTINGS.columns, "file_name": "string", "line_id": "bigint"},
)
QUARANTINED_LINES = Table(
    "quarantined_lines", {**POSTING_LINES.columns, "reason": "string"}
)


def read_ingested_lines(release: Release) -> DataFrame:
    """Return every ingested line, valid or quarantined, with its ``status``."""
    valid = release.read(INGESTED_POSTINGS).withColumn("status", lit(OK))
    quarantined = release.read(QUARANTINED_LINES).withColumnRenamed("reason", "status")
    return valid.unionByName(quarantined, allowMissingColumns=True)


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append valid lines as typed rows and quarantine the rest. Headers and already ingested lines are skipped."""
    is_header = col("csv_line").startswith("job_id,").eqNullSafe(True)
    is_valid = col("status") == OK
    with warehouse.transaction() as draft:
        draft.create(INGESTED_POSTINGS, QUARANTINED_LINES)
        new_lines = anti_join(
            lines.filter(~is_header),
            read_ingested_lines(draft).select("file_name", "line_id"),
        )
        parsed = parse_lines(new_lines, "csv_line", JOB_POSTINGS, required=("job_id",))
        parsed = materialize(
            parsed.withColumn("csv_line", when(~is_valid, col("csv_line")))
        )
        if not parsed.isEmpty():
            run_concurrently(
                draft.spark,
                lambda: draft.append(INGESTED_POSTINGS, parsed.filter(is_valid)),
                lambda: draft.append(
                    QUARANTINED_LINES,
                    parsed.filter(~is_valid).withColumnRenamed("status", "reason"),
                ),
            )


def posting_csv_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse CSV exports against the source schema, load the valid rows and quarantine the invalid lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_lines(warehouse, read_table(spark, source_dir, POSTING_LINES))
    return read_ingested_lines(warehouse.latest()).select(
        "line_id", "status", *JOB_POSTINGS.columns
    )
