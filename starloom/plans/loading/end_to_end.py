"""End-to-end build from raw tables to a repaired and audited warehouse, in checkpointed, resumable stages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from starloom.model import LoadWindow, Table
from starloom.operators.constraints import enforce_constraints
from starloom.operators.integrity import row_counts
from starloom.operators.reshape import literal_rows
from starloom.plans.auditing.audit import write_audit
from starloom.plans.exploration.profile import write_profile
from starloom.plans.loading.populate import (
    populate_bridge,
    populate_dimensions,
    populate_fact,
)
from starloom.plans.postings import Sources, read_sources
from starloom.plans.repair.duplicates import repair_duplicates
from starloom.plans.schema import FACT, LOAD_YEAR, STAR_TABLES
from starloom.sources.warehouse import Draft, Release, Warehouse

_log = logging.getLogger(__name__)


def _load_bridge_and_validate(
    draft: Draft, sources: Sources, window: LoadWindow
) -> None:
    populate_bridge(draft, sources)
    enforce_constraints(draft.read_all(STAR_TABLES))


STAGES: dict[str, Callable[[Draft, Sources, LoadWindow], None]] = {
    "profile": lambda draft, sources, window: write_profile(draft, sources),
    "schema": lambda draft, sources, window: draft.create(*STAR_TABLES),
    "dimensions": populate_dimensions,
    "fact": populate_fact,
    "bridge": _load_bridge_and_validate,
    "repair": lambda draft, sources, window: repair_duplicates(draft),
    "audit": lambda draft, sources, window: write_audit(draft),
}


def _fingerprint_sources(sources: Sources) -> int:
    """Hash the paths, sizes and modification times of the source files without opening them."""
    paths = [unquote(path) for table in sources for path in table.inputFiles()]
    listing = sources.postings.sparkSession.read.format("binaryFile").load(paths)
    return listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
        0
    ]


def run_build(
    warehouse: Warehouse,
    source_dir: str,
    window: LoadWindow = LOAD_YEAR,
    stop_after: str | None = None,
    restart: bool = False,
) -> list[str]:
    """Run the pending stages, publish the result, and return the names of the stages that ran.

    Each completed stage is checkpointed, with the row counts of the tables it wrote, in a log hidden from readers.
    The log is keyed by the source files, the load window and the release being replaced. Repeating a call therefore
    resumes an interrupted build, or starts a new one if that build completed or a source file changed. ``restart``
    always starts from scratch. ``stop_after`` returns after the given stage without publishing.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(
            f"unknown stage {stop_after!r}; the stages are {', '.join(STAGES)}"
        )
    sources = read_sources(warehouse.spark, source_dir)
    input_hash = sha256(
        f"{_fingerprint_sources(sources)} {window}".encode()
    ).hexdigest()[:12]
    checkpoint_log = warehouse.side_log(
        f"build-{warehouse.latest().number + 1}-{input_hash}"
    )
    if restart:
        checkpoint_log.restore(Release(warehouse.spark, warehouse.location))
    executed_stages = []
    for name, stage in STAGES.items():
        with checkpoint_log.transaction() as draft:
            completed_stages = draft.notes.setdefault("stages", {})
            if name not in completed_stages:
                previous_tables = dict(draft.tables)
                stage(draft, sources, window)
                written_tables = [
                    Table(table)
                    for table, entry in draft.tables.items()
                    if entry is not previous_tables.get(table)
                ]
                completed_stages[name] = dict(
                    row_counts(draft.read_all(written_tables)).collect()
                )
                executed_stages.append(name)
                _log.info("finished stage %s: %s", name, completed_stages[name])
        if name == stop_after:
            return executed_stages
    warehouse.adopt(checkpoint_log.latest())
    return executed_stages


def build_summary(release: Release) -> DataFrame:
    """Summarize a completed build: each table's row counts after loading and after repair, and its repost count."""
    stages = release.notes["stages"]
    loaded_counts = {**stages["dimensions"], **stages["fact"], **stages["bridge"]}
    repost_count = release.read(FACT).filter(~col("original_posting")).count()
    load_stats = literal_rows(
        release.spark,
        {"table_name": "string", "rows_loaded": "bigint", "reposts": "bigint"},
        [
            (
                table.name,
                loaded_counts[table.name],
                repost_count if table is FACT else 0,
            )
            for table in STAR_TABLES
        ],
    )
    published_counts = row_counts(release.read_all(STAR_TABLES)).withColumnRenamed(
        "row_count", "rows_published"
    )
    return load_stats.join(published_counts, "table_name").select(
        "table_name", "rows_loaded", "rows_published", "reposts"
    )


def warehouse_end_to_end(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile, create, load, repair, audit and publish, stopping after the fact stage and then resuming."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_build(warehouse, source_dir, stop_after="fact")
    run_build(warehouse, source_dir)
    return build_summary(warehouse.latest())
