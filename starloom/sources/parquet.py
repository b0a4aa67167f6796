"""Parquet scans with declared schemas, and clustered writes."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr, lit
from pyspark.sql.types import StructType

from starloom.errors import SchemaMismatchError
from starloom.model import TableLayout, Table
from starloom.sources.raw import MONEY_TYPE

SALARY_TYPE_SETTING = "spark.starloom.salaryType"
# Runs of ascending keys are several times larger with Snappy, the default codec.
COMPRESSION = "zstd"


def decimal_digits(sql_type: str) -> tuple[int, int]:
    """Return the number of integer and fractional digits in a decimal type."""
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", sql_type.lower().replace(" ", ""))
    precision, scale = map(int, match.groups()) if match else (0, 0)
    if not max(scale, 1) <= precision <= 38:
        raise SchemaMismatchError(
            f"salaries need a type decimal(precision,scale) of at most 38 digits, not {sql_type}"
        )
    return precision - scale, scale


def salary_type(spark: SparkSession, override: str | None = None) -> str:
    """Return ``override`` or the session's configured salary type, normalized to Spark's decimal type format."""
    integer_digits, scale = decimal_digits(
        override or spark.conf.get(SALARY_TYPE_SETTING, MONEY_TYPE)
    )
    return f"decimal({integer_digits + scale},{scale})"


def with_salary_type(
    spark: SparkSession, table: Table, salaries_as: str | None = None
) -> Table:
    """Return a copy of the table definition whose salary columns use :func:`salary_type`."""
    decimal_type = salary_type(spark, salaries_as)
    return replace(
        table,
        columns={
            name: decimal_type if dtype == MONEY_TYPE else dtype
            for name, dtype in table.columns.items()
        },
    )


def read_table(
    spark: SparkSession, location: str, table: Table, salaries_as: str | None = None
) -> DataFrame:
    """Read the file or directory ``<location>/<name>.parquet`` with the table's declared schema.

    The stored schema is validated first, because Spark would silently read a missing column as nulls.
    A ``timestamp`` column is accepted for ``timestamp_ntz`` and is read in UTC.
    """
    path, table = f"{location}/{table.name}.parquet", with_salary_type(
        spark, table, salaries_as
    )
    stored_types = {
        name: "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in spark.read.parquet(path).dtypes
    }
    mismatches = [
        f"{name} should be {sql_type} but is {stored_types.get(name, 'missing')}"
        for name, sql_type in table.columns.items()
        if stored_types.get(name) != sql_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")
    return spark.read.schema(table.ddl).parquet(path)


def stream_table(
    spark: SparkSession, location: str, table: Table, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read ``<location>/<name>.parquet`` as a stream, with about ``batch_bytes`` of new files per micro-batch."""
    reader = spark.readStream.schema(with_salary_type(spark, table).ddl).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Include files regardless of age. Using a glob lets the path be either a single file or a directory.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{location}/{{{table.name}.parquet}}"
    )


def scan_by_file(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Scan Parquet with at most one file per task, so each file's sort order and row limit also apply to its tasks."""
    # File packing follows the reading session's config, so use a separate session to leave the caller's unchanged.
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    df = scan_session.read.schema(schema).parquet(*paths)
    # Bind the result to the caller's session: a union inherits the session of its first DataFrame.
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return spark.range(1).select(*null_columns).filter(lit(False)).union(df)


def cast_to(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's declared columns, in order. Decimal salaries keep their precision and scale."""
    if not table.columns:
        return df
    salary_types = {
        name: dtype
        for name, dtype in df.dtypes
        if table.columns.get(name) == MONEY_TYPE and dtype.startswith("decimal")
    }
    columns = {**with_salary_type(df.sparkSession, table).columns, **salary_types}
    return df.selectExpr(
        *[f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in columns.items()]
    )


def write_clustered(
    df: DataFrame,
    location: str,
    layout: TableLayout,
    is_range_partitioned: bool = False,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to a new location, laid out for partition pruning and data skipping on Parquet statistics.

    For sorted layouts, rows are first repartitioned by range (into ``num_partitions``, if given) unless
    ``is_range_partitioned`` is set. A regular scan of sorted files is not range-partitioned, because Spark packs
    files into tasks by size; use :func:`scan_by_file` instead. Large table partitions are written by multiple tasks.
    """
    output_df, partition_cols = df, []
    if layout.folder_by:
        output_df = df.withColumn(layout.folder_name, expr(layout.folder_by))
        partition_cols = [layout.folder_name]
    if layout.sort_by:
        sort_cols = [*partition_cols, *map(asc_nulls_last, layout.sort_by)]
        if not is_range_partitioned:
            output_df = (
                output_df.repartitionByRange(num_partitions, *sort_cols)
                if num_partitions
                else output_df.repartitionByRange(*sort_cols)
            )
        output_df = output_df.sortWithinPartitions(*sort_cols)
    elif partition_cols:
        output_df = output_df.hint("rebalance", *partition_cols)
    bloom_filters = {
        f"parquet.bloom.filter.enabled#{name}": "true" for name in layout.looked_up_by
    }
    compression = COMPRESSION if layout.sort_by else None
    output_df.write.options(**bloom_filters).partitionBy(*partition_cols).parquet(
        location, compression=compression
    )
