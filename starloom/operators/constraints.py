"""Validate declared table constraints in bulk, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, length, lit

from starloom.errors import ConstraintViolationError
from starloom.functions.rows import row_json
from starloom.model import Table
from starloom.operators.integrity import KeyIntegrityStats, compute_key_integrity_stats
from starloom.operators.joins import semi_join, anti_join
from starloom.operators.profiling import duplicate_keys, value_counts
from starloom.operators.reshape import union_all

NOT_NULL = "not_null"
MAX_LENGTH = "max_length"
PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"


def _iter_table_violations(
    table: Table,
    dfs: Mapping[str, DataFrame],
    key_stats: Mapping[str, KeyIntegrityStats],
) -> Iterator[DataFrame]:
    def build_report(
        invalid_df: DataFrame, rule: str, column_name: Column
    ) -> DataFrame:
        report_df = invalid_df.select(
            lit(table.name), lit(rule), column_name, row_json(["*"])
        )
        return report_df.toDF("table_name", "rule", "column_name", "row_json")

    df = dfs[table.name]
    if table.required:
        null_column_exprs = ", ".join(
            f"IF({name} IS NULL, '{name}', NULL)" for name in table.required
        )
        has_null = " OR ".join(f"{name} IS NULL" for name in table.required)
        yield build_report(
            df.filter(has_null), NOT_NULL, expr(f"concat_ws(',', {null_column_exprs})")
        )
    for name, max_length in table.max_lengths.items():
        yield build_report(df.filter(length(name) > max_length), MAX_LENGTH, lit(name))
    if key_stats[table.name].has_repeats:
        duplicate_keys_df = duplicate_keys(df, [table.primary_key]).select(
            table.primary_key
        )
        yield build_report(
            semi_join(df, duplicate_keys_df), PRIMARY_KEY, lit(table.primary_key)
        )
    for name, parent in table.foreign_keys.items():
        if parent.name in dfs and key_stats[parent.name].has_orphans:
            parent_keys_df = dfs[parent.name].select(
                col(parent.primary_key).alias(name)
            )
            yield build_report(
                anti_join(df.filter(isnotnull(name)), parent_keys_df),
                FOREIGN_KEY,
                lit(name),
            )


def find_constraint_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return ``table_name, rule, column_name, row_json`` for each row and each constraint it violates.

    As in SQL, a null foreign key can violate ``not_null`` but never ``foreign_key``. Key integrity statistics
    are computed once up front, so joins run only for keys known to have duplicates or orphans.
    """
    dfs = {table.name: df for table, df in tables.items()}
    key_stats = compute_key_integrity_stats(tables)
    return union_all(
        report_df
        for table in tables
        for report_df in _iter_table_violations(table, dfs, key_stats)
    )


def enforce_constraints(tables: Mapping[Table, DataFrame]) -> None:
    """Raise :class:`ConstraintViolationError` listing every violated constraint, if there are any."""
    violations = value_counts(
        find_constraint_violations(tables), ["table_name", "column_name", "rule"]
    ).collect()
    if violations:
        messages = (
            f"{table}.{column}: {count} rows break {rule}"
            for table, column, rule, count in sorted(violations)
        )
        raise ConstraintViolationError("; ".join(messages))
