"""``DELETE``, ``UPDATE`` and ``ADD COLUMN`` implemented as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from starloom.model import Table
from starloom.operators.joins import bitmap_flag_matching, bitmap_anti_join


def delete_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the rows that match ``keys``. Remaining keys are not renumbered, which leaves gaps."""
    return bitmap_anti_join(df, keys)


def cascade_delete(
    tables: Mapping[Table, DataFrame], parent: Table, keys: DataFrame
) -> dict[Table, DataFrame]:
    """Delete rows from ``parent`` by primary key, along with the rows that reference them in other tables."""
    keys_to_delete = keys.select(parent.primary_key)
    updated_tables = {**tables, parent: delete_keys(tables[parent], keys_to_delete)}
    for table in tables:
        for foreign_key, referenced_table in table.foreign_keys.items():
            if referenced_table.name == parent.name:
                updated_tables[table] = delete_keys(
                    updated_tables[table], keys_to_delete.toDF(foreign_key)
                )
    return updated_tables


def delete_audit(before: DataFrame, after: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one reconciliation row: ``rows_before``, ``rows_to_delete``, ``expected_rows`` and ``actual_rows``."""
    before_flags = bitmap_flag_matching(before, keys, "doomed").select("doomed")
    after_flags = after.select(lit(None).cast("boolean").alias("doomed"))
    return before_flags.union(after_flags).agg(
        count("doomed").alias("rows_before"),
        count_if("doomed").alias("rows_to_delete"),
        count_if(~col("doomed")).alias("expected_rows"),
        count_if(isnull("doomed")).alias("actual_rows"),
    )


def add_column(df: DataFrame, name: str, default: object) -> DataFrame:
    """Add a column with the constant value ``default``."""
    return df.withColumn(name, lit(default))


def update_where_in(
    df: DataFrame, keys: DataFrame, assignments: Mapping[str, object]
) -> DataFrame:
    """Set columns to the given values or expressions on the rows that match ``keys``."""
    updates = {
        name: when(col("_hit"), value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return bitmap_flag_matching(df, keys, "_hit").withColumns(updates).drop("_hit")
