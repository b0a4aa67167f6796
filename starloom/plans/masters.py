"""Mappings from company and skill ids to their master ids in a consolidated warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from starloom.model import Table
from starloom.operators.joins import lookup
from starloom.plans.schema import COMPANY_DIM, SKILLS_DIM
from starloom.sources.warehouse import Release

COMPANY_MASTERS = Table(
    "company_masters",
    {"company_id": "bigint", "master_id": "bigint"},
    belongs_to=COMPANY_DIM,
)
SKILL_MASTERS = Table(
    "skill_masters",
    {"skill_id": "bigint", "master_id": "bigint"},
    belongs_to=SKILLS_DIM,
)


def map_to_master_ids(
    release: Release, df: DataFrame, mapping_table: Table, column: str | None = None
) -> DataFrame:
    """Replace the ids in ``column`` (default: the source id column) with master ids. Unmapped ids are unchanged."""
    if mapping_table not in release:
        return df
    member_column, master_column = mapping_table.columns
    column = column or member_column
    id_mapping = (
        release.read(mapping_table)
        .filter(col(member_column) != col(master_column))
        .toDF(column, "_master")
    )
    return (
        lookup(df, id_mapping, [column])
        .withColumn(column, coalesce("_master", column))
        .drop("_master")
    )
