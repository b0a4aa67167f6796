"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory under ``tables/``. A *release* is a small JSON manifest that lists each
table's directories, and publishing creates the next manifest. Readers therefore always see a consistent
snapshot, and a job that fails partway leaves no visible changes. Published files are never overwritten or
deleted.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from starloom.errors import MissingTableError, PublishConflictError, SchemaMismatchError
from starloom.model import Table
from starloom.operators.joins import (
    bitmap_semi_join,
    prefilter_by_keys,
    anti_join,
    can_broadcast_bitmaps,
    bitmap_anti_join,
)
from starloom.sizing import task_count
from starloom.sources import files
from starloom.sources.parquet import (
    cast_to,
    decimal_digits,
    with_salary_type,
    scan_by_file,
    write_clustered,
)
from starloom.sources.scratch import new_scratch_location, scratch_scope

# A merge re-sorts and compacts the affected partitions when their files average fewer rows than this.
MIN_ROWS_PER_FILE = 50_000


def _release_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _build_manifest_entry(
    table: Table, columns: Iterable[tuple[str, str]], folders: list[str]
) -> dict[str, Any]:
    """Build a table's entry in the release manifest."""
    return {
        "columns": [list(column) for column in columns],
        "folders": folders,
        "folder_name": (
            table.layout.folder_name
            if all("=" in folder for folder in folders)
            else None
        ),
        "belongs_to": table.belongs_to.name if table.belongs_to else None,
        "is_copy": table.is_copy,
    }


def _may_contain_partitions(
    folder: str, partition_values: Collection[int] | None
) -> bool:
    """Return whether a directory may hold rows with these partition values. Always true if it is unpartitioned."""
    _, separator, value = folder.partition("=")
    return partition_values is None or not separator or int(value) in partition_values


def _get_partition_values(rows: DataFrame, table: Table) -> set[int] | None:
    """Collect the distinct partition values of ``rows`` (assumed few), or return ``None`` for an unpartitioned table."""
    if not table.layout.folder_by:
        return None
    return {
        value
        for (value,) in rows.selectExpr(table.layout.folder_by).distinct().collect()
    }


@dataclass
class Release:
    """A snapshot of the warehouse's tables. ``notes`` holds small metadata values published with them."""

    spark: SparkSession
    location: str
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, table: Table) -> bool:
        return table.name in self.tables

    def columns(self, table: Table) -> list[str]:
        """Return the stored column names, which may include columns beyond the declared schema."""
        return list(self.types(table))

    def types(self, table: Table) -> dict[str, str]:
        """Return the SQL type of each stored column."""
        return dict(self.tables[table.name]["columns"])

    def paths(self, table: Table, folders: Collection[int] | None = None) -> list[str]:
        """Return the table's data directories, optionally pruned to the partition values in ``folders``."""
        if table not in self:
            raise MissingTableError(f"{self.location} has no table {table.name}")
        return [
            f"{self.location}/{name}"
            for name in self.tables[table.name]["folders"]
            if _may_contain_partitions(name, folders)
        ]

    def read(self, table: Table, folders: Collection[int] | None = None) -> DataFrame:
        """Read a table with its stored schema. If ``folders`` is given, prune other partitions before file listing."""
        return self._scan(table, self.paths(table, folders))

    def is_one_write(self, table: Table) -> bool:
        """Return whether all of a table's files come from a single write, so their key ranges do not overlap."""
        return (
            len({folder.split("/")[2] for folder in self.tables[table.name]["folders"]})
            == 1
        )

    def read_by_file(
        self, table: Table, folders: Collection[int] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but with at most one file, and therefore one sort key range, per task."""
        paths = self.paths(table, folders)
        if not paths:
            return self._scan(table, paths)
        return scan_by_file(
            self.spark, Table(table.name, self.types(table)).ddl, *paths
        )

    def read_partitioned(self, table: Table) -> DataFrame:
        """Read a table with its partition column, so filters such as ``month = 202302`` prune partitions."""
        schema_df = self.read(table, folders=())
        paths = self.paths(table)
        if not (partition_col := self.tables[table.name].get("folder_name")):
            return self.read(table)
        if not paths:
            return schema_df.withColumn(partition_col, lit(None).cast("int"))
        # A table's partitions span several write directories, which partition discovery would treat as separate tables.
        reader = self.spark.read.options(
            basePath=f"{self.location}/tables", ignoreInvalidPartitionPaths="true"
        )
        return reader.schema(
            f"{schema_df.schema.toDDL()}, {partition_col} int"
        ).parquet(*paths)

    def read_near(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read only the table partitions that ``rows`` map to."""
        return self.read(
            table, _get_partition_values(rows, table) if self.paths(table) else None
        )

    def find(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, using partition pruning and a scan filter on the first key column."""
        candidates_df = prefilter_by_keys(
            self.read_near(table, keys), keys, keys.columns[0]
        )
        return bitmap_semi_join(
            candidates_df, broadcast(keys) if can_broadcast_bitmaps(keys) else keys
        )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        columns = self.tables[table.name]["columns"]
        if paths:
            return self.spark.read.schema(Table(table.name, dict(columns)).ddl).parquet(
                *paths
            )
        null_columns = [
            f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in columns
        ]
        return self.spark.range(1).selectExpr(*null_columns).filter(lit(False))

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Read several tables from this release."""
        return {table: self.read(table) for table in tables}


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until published."""

    def create(self, *tables: Table) -> None:
        """Create empty tables with their declared schemas if they do not exist."""
        for table in tables:
            self.tables.setdefault(
                table.name,
                _build_manifest_entry(
                    table,
                    with_salary_type(self.spark, table).columns.items(),
                    folders=[],
                ),
            )

    def drop(self, *tables: Table) -> None:
        """Drop the tables and their dependent tables from this release, without deleting their files."""
        names = {table.name for table in tables}
        self.tables = {
            name: entry
            for name, entry in self.tables.items()
            if not {name, entry["belongs_to"]} & names
        }

    def write(
        self, table: Table, rows: DataFrame, in_ranges: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored.

        Set ``in_ranges`` to skip the shuffle when the rows are already range-partitioned by the table's sort key.
        """
        return self._store(table, rows, kept=[], in_ranges=in_ranges)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` without rewriting existing data, and return the appended rows as stored."""
        self.create(table)
        return self._store(
            table, self._fitted(table, rows), kept=self.tables[table.name]["folders"]
        )

    def append_unseen(
        self, table: Table, rows: DataFrame, key_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Append and return the distinct rows with no existing match on ``key_cols`` (all columns by default).

        Rows with equal keys must map to the same partition, because only the partitions of ``rows`` are checked.
        """
        self.create(table)
        existing_keys = self.read_near(table, rows).select(*(key_cols or table.columns))
        previous_entry = self.tables[table.name]
        inserted_df = self.append(
            table, anti_join(cast_to(rows, table).distinct(), existing_keys)
        )
        if inserted_df.isEmpty():
            self.tables[table.name] = previous_entry
        return inserted_df

    def merge(self, table: Table, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the existing rows that match ``keys`` on its columns, and insert ``rows``.

        ``keys`` must include the columns used by the table's partition expression. Only the matching partitions are
        read and rewritten. ``keys`` is evaluated several times, so it should be cheap to scan and have only a few
        integer columns. Files that need no compaction are rewritten individually without a shuffle, and ``rows``
        are appended as separate sorted files.
        """
        self.create(table)
        rows = self._fitted(table, rows)
        affected_partitions = (
            _get_partition_values(keys, table) if self.paths(table) else ()
        )
        retained_folders = [
            folder
            for folder in self.tables[table.name]["folders"]
            if not _may_contain_partitions(folder, affected_partitions)
        ]
        if not self.paths(table, affected_partitions):
            self._store(table, rows, retained_folders)
            return
        existing_df = self.read(table, affected_partitions)
        can_broadcast = can_broadcast_bitmaps(keys)
        keys = broadcast(keys) if can_broadcast else keys
        row_count = existing_df.count() if table.layout.sort_by else 0
        if (
            can_broadcast
            and row_count
            and row_count >= MIN_ROWS_PER_FILE * len(existing_df.inputFiles())
        ):
            self._store(
                table,
                bitmap_anti_join(self.read_by_file(table, affected_partitions), keys),
                retained_folders,
                in_ranges=True,
            )
            self.append(table, rows)
        else:
            tasks = task_count(self.spark, row_count)
            self._store(
                table,
                bitmap_anti_join(existing_df, keys).unionByName(rows),
                retained_folders,
                tasks=tasks if tasks > 1 else None,
            )

    def _fitted(self, table: Table, rows: DataFrame) -> DataFrame:
        """Cast incoming rows to the table's schema and stored decimal types. Only an empty table accepts wider types."""
        rows = cast_to(rows, table)
        stored_types = self.types(table)
        for name, incoming_type in rows.dtypes:
            stored_type = stored_types.get(name, incoming_type)
            if stored_type == incoming_type or not (
                stored_type.startswith("decimal")
                and incoming_type.startswith("decimal")
            ):
                continue
            if all(
                required <= available
                for required, available in zip(
                    decimal_digits(incoming_type), decimal_digits(stored_type)
                )
            ):
                rows = rows.withColumn(name, col(name).cast(stored_type))
            elif self.paths(table):
                raise SchemaMismatchError(
                    f"{table.name}.{name} is {stored_type}; migrate the warehouse to take {incoming_type}"
                )
        return rows

    def _store(
        self,
        table: Table,
        rows: DataFrame,
        kept: list[str],
        in_ranges: bool = False,
        tasks: int | None = None,
    ) -> DataFrame:
        rows = cast_to(rows, table)
        if kept and dict(rows.dtypes) != self.types(table):
            raise SchemaMismatchError(
                f"{table.name} has the columns {self.types(table)}, not {rows.dtypes}"
            )
        folder = f"tables/{table.name}/{uuid4().hex}"
        write_clustered(
            rows, f"{self.location}/{folder}", table.layout, in_ranges, tasks
        )
        new_folders = [folder]
        if table.layout.folder_name:
            new_folders = [
                f"{folder}/{name}"
                for name in files.list_names(self.spark, f"{self.location}/{folder}")
            ]
        self.tables[table.name] = _build_manifest_entry(
            table, rows.dtypes, folders=[*kept, *new_folders]
        )
        for name, entry in self.tables.copy().items():
            if entry["belongs_to"] == table.name and entry.get("is_copy"):
                del self.tables[name]
        return self._scan(
            table, [f"{self.location}/{folder}" for folder in new_folders]
        )


class Warehouse:
    """A versioned warehouse at ``location``, which defaults to a new path in the scratch directory.

    ``log`` names the manifest directory. Assumes a single writer; a concurrent writer fails when it publishes.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, log: str = "releases"
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(
            spark, location or new_scratch_location(spark, "warehouse")
        )
        self._log = f"{self.location}/{log}"

    def release(self, number: int) -> Release:
        """Load a published release by number. Numbering starts at 1."""
        return Release(
            self.spark,
            self.location,
            **files.read_json(self.spark, f"{self._log}/{_release_file_name(number)}"),
        )

    def latest(self) -> Release:
        """Return the latest release, or an empty release numbered 0 if nothing has been published."""
        names = files.list_names(self.spark, self._log)
        return (
            self.release(int(names[-1].partition(".")[0]))
            if names
            else Release(self.spark, self.location)
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest release."""
        return self.latest().read(table)

    def side_log(self, name: str) -> Warehouse:
        """Return a warehouse at the same location with its own release log, to stage changes hidden from readers."""
        return Warehouse(self.spark, self.location, f"side_logs/{name}")

    def adopt(self, release: Release) -> None:
        """Publish the tables of a side log's release, replacing tables of the same name without copying data."""
        with self.transaction() as draft:
            draft.drop(*map(Table, release.tables))
            draft.tables |= release.tables
            draft.notes |= release.notes

    def restore(self, release: Release) -> None:
        """Roll back to an earlier release by republishing it unchanged."""
        with self.transaction() as draft:
            draft.tables, draft.notes = release.tables, release.notes

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Yield a draft and publish it if the block modifies it and exits without an error.

        Scratch tables created inside the block are deleted on exit, so read results from the warehouse.
        """
        base = self.latest()
        draft = Draft(
            self.spark,
            self.location,
            base.number + 1,
            deepcopy(base.tables),
            deepcopy(base.notes),
        )
        with scratch_scope(self.spark):
            yield draft
        if (draft.tables, draft.notes) == (base.tables, base.notes):
            return
        manifest = {
            "number": draft.number,
            "tables": draft.tables,
            "notes": draft.notes,
        }
        if not files.create_json(
            self.spark, self._log, _release_file_name(draft.number), manifest
        ):
            raise PublishConflictError(
                f"release {draft.number} of {self.location} was published by another job"
            )


def create_warehouse(
    spark: SparkSession, tables: Iterable[Table], location: str | None = None
) -> Warehouse:
    """Create empty tables with their declared schemas and return the warehouse. Existing tables are unchanged."""
    warehouse = Warehouse(spark, location)
    with warehouse.transaction() as draft:
        draft.create(*tables)
    return warehouse
