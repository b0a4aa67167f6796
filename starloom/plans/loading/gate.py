"""Strict all-or-nothing load that publishes only if every constraint check passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starloom.model import LoadWindow, Table
from starloom.operators import constraints
from starloom.operators.profiling import value_counts
from starloom.operators.reshape import literal_rows
from starloom.plans.loading.facts import build_warehouse
from starloom.plans.postings import Sources, read_sources
from starloom.plans.schema import BRIDGE, FACT, LOAD_YEAR, STAR_TABLES
from starloom.sources.warehouse import Warehouse

VIOLATIONS = Table("constraint_violations", belongs_to=FACT)
RULES = (
    "not_null",
    "primary_key",
    "title_length",
    "fact_foreign_key",
    "bridge_foreign_key",
)


def get_staging_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the staging warehouse with the latest strict load's tables and violations, published or not."""
    return warehouse.side_log("gate")


def strict_load(
    warehouse: Warehouse, sources: Sources, window: LoadWindow = LOAD_YEAR
) -> bool:
    """Stage all nine tables and publish them if no row violates a constraint. Return whether they were published."""
    staging = get_staging_warehouse(warehouse)
    rule = col("rule")
    is_bridge = col("table_name") == BRIDGE.name
    rule_name = (
        when(rule == constraints.MAX_LENGTH, "title_length")
        .when(
            rule == constraints.FOREIGN_KEY,
            when(is_bridge, "bridge_foreign_key").otherwise("fact_foreign_key"),
        )
        .otherwise(rule)
    )
    with staging.transaction() as draft:
        build_warehouse(draft, sources, window)
        violations = constraints.find_constraint_violations(draft.read_all(STAR_TABLES))
        is_valid = draft.write(
            VIOLATIONS, violations.withColumn("rule", rule_name)
        ).isEmpty()
    if is_valid:
        warehouse.adopt(staging.latest())
    return is_valid


def warehouse_constraint_gate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate a staged load against every declared constraint, and reject the entire load on any violation."""
    warehouse = Warehouse(spark, warehouse_dir)
    published = strict_load(warehouse, read_sources(spark, source_dir))
    violation_counts = value_counts(
        get_staging_warehouse(warehouse).read(VIOLATIONS), ["rule"], "violations"
    )
    rules = literal_rows(spark, {"rule": "string"}, [[rule] for rule in RULES])
    return (
        rules.join(violation_counts, "rule", "left")
        .fillna(0)
        .withColumn("published", lit(published))
    )
