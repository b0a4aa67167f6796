"""The ``warc`` data source. Read with :func:`read_warc`; write with ``df.write.format("warc")`` after :func:`register`.

The reader groups files into input partitions and evaluates pushed-down predicates on each record's header before
reading its block. Blocks of filtered-out records are skipped, as are all blocks if the schema has no block columns.
``payload`` holds the raw bytes sent by the server; add ``body binary`` to the schema to get the dechunked and
decompressed content, which is null if decoding fails.

Reader options:

* ``partitionBytes`` (default 128 MiB).
* ``splitFiles`` (default false): split larger files across multiple tasks. The read fails if a split boundary falls
  inside a payload that is itself an archive.
* ``onCorruption``: ``fail`` (default), or ``stop`` to keep a corrupt file's records up to the point of corruption.
* ``maxBodyBytes`` (default 128 MiB): ``body`` is null if the decompressed payload exceeds this size.

Writer options: ``fileBytes`` (default 128 MiB) and ``gzipLevel`` (default 4; 0 writes plain files). Paths are opened
by PyArrow, so they may be local or any URI that it supports.
"""

from __future__ import annotations

import io
import operator
import posixpath
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.warc import records
from starloom.llm.warc.bodies import decode_body
from starloom.sources import files

# Maps columns to standard header fields. Any other string column maps to the field of the same name, with underscores
# replaced by hyphens: add "warc_ip_address string" to the schema to read, filter or write WARC-IP-Address.
_FIELD_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
_BLOCK_COLUMNS = frozenset({"http_head", "payload", "body"})
_NON_HEADER_COLUMNS = _BLOCK_COLUMNS | {"file", "headers"}
SCHEMA = ", ".join(
    [f"{column} string" for column in _FIELD_NAMES]
    + [
        "content_length long, headers map<string, string>, http_head binary, payload binary, file string"
    ]
)

_DEFAULT_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}

# Spark's check-then-register sequence is not atomic, so concurrent registration can fail.
_registration_lock = Lock()


def _get_field_name(column: str) -> str:
    return _FIELD_NAMES.get(column) or column.replace("_", "-").title()


def _get_field_value(fields: Mapping[str, str], column: str) -> str | int | None:
    value = fields.get(_get_field_name(column).lower())
    return int(value) if column == "content_length" else value


def _is_header_predicate(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_predicate(predicate.child)
    is_supported = isinstance(
        predicate, (*_COMPARISONS, api.In, api.EqualNullSafe, api.IsNull, api.IsNotNull)
    )
    return is_supported and predicate.attribute[0] not in _NON_HEADER_COLUMNS


def _evaluate_predicate(
    predicate: api.Filter, fields: Mapping[str, str]
) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic, treating missing fields as null."""
    if isinstance(predicate, api.Not):
        return (
            None
            if (child_result := _evaluate_predicate(predicate.child, fields)) is None
            else not child_result
        )
    value = _get_field_value(fields, predicate.attribute[0])
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        local_fs = fs.LocalFileSystem()
        return local_fs, posixpath.abspath(
            location.removeprefix("file://").removeprefix("file:")
        )
    return fs.FileSystem.from_uri(location)


@dataclass
class _WarcInputPartition(api.InputPartition):
    parts: list[tuple[str, range]]


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


class WarcReader(api.DataSourceReader):
    """Reads a single file, or all non-hidden ``.warc`` and ``.warc.gz`` files under a directory."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self._schema = to_arrow_schema(schema)
        self._location = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", _DEFAULT_BYTES))
        self._stop_at_damage = {"fail": False, "stop": True}[
            options.get("onCorruption", "fail")
        ]
        self._splits_files = str(options.get("splitFiles")).lower() == "true"
        if self._splits_files and self._stop_at_damage:
            raise ValueError(
                "splitFiles needs onCorruption=fail, because a wrong cut shows only as damage"
            )
        self._body_bytes = int(options.get("maxBodyBytes", _DEFAULT_BYTES))
        self._takes_predicates = options.get("pushdown") == "true"
        self._predicates: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._predicates = (
            list(filter(_is_header_predicate, filters))
            if self._takes_predicates
            else []
        )
        return [predicate for predicate in filters if predicate not in self._predicates]

    def partitions(self) -> list[_WarcInputPartition]:
        """Pack consecutive files or byte ranges into partitions up to the target size, without opening any file."""
        filesystem, path = _resolve_filesystem(self._location)
        file_infos = [filesystem.get_file_info(path)]
        if not file_infos[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            visible = (
                f
                for f in entries
                if not any(
                    mark in f.path[len(path.rstrip("/")) :] for mark in ("/_", "/.")
                )
            )
            file_infos = [
                f
                for f in visible
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        partitions = [_WarcInputPartition([])]
        current_bytes = 0
        for file in sorted(file_infos, key=lambda file: file.path):
            split_size = (
                self._partition_bytes if self._splits_files else max(file.size, 1)
            )
            for start in range(0, file.size, split_size):
                byte_range = range(start, min(start + split_size, file.size))
                if (
                    current_bytes
                    and current_bytes + len(byte_range) > self._partition_bytes
                ):
                    partitions.append(_WarcInputPartition([]))
                    current_bytes = 0
                partitions[-1].parts.append((file.path, byte_range))
                current_bytes += len(byte_range)
        return partitions

    def _is_wanted(self, fields: Mapping[str, str]) -> bool:
        return all(
            _evaluate_predicate(predicate, fields) for predicate in self._predicates
        )

    def _rows(
        self, filesystem: fs.FileSystem, path: str, byte_range: range
    ) -> Iterator[tuple[dict, int]]:
        """Yield each matching row in a file split, with its estimated size in bytes."""
        header_columns = [
            name for name in self._schema.names if name not in _NON_HEADER_COLUMNS
        ]
        with_blocks = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        with_bodies = "body" in self._schema.names
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
            try:
                for fields, block in records.read_records(
                    file, self._is_wanted, with_blocks, byte_range
                ):
                    row = {
                        name: _get_field_value(fields, name) for name in header_columns
                    }
                    if with_blocks:
                        row["http_head"], row["payload"] = records.split_http(
                            fields, block
                        )
                    if with_bodies:
                        row["body"] = decode_body(
                            row["http_head"], row["payload"], self._body_bytes
                        )
                    row_bytes = 1024 + len(block or b"") + len(row.get("body") or b"")
                    yield {**row, "file": path, "headers": fields}, row_bytes
            except records.CorruptArchiveError as error:
                if not self._stop_at_damage:
                    raise records.CorruptArchiveError(f"{path}: {error}") from error

    def read(self, partition: _WarcInputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_filesystem(self._location)
        rows, batch_bytes = [], 0
        for path, byte_range in partition.parts:
            for row, row_bytes in self._rows(filesystem, path, byte_range):
                rows.append(row)
                batch_bytes += row_bytes
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)


class WarcWriter(api.DataSourceArrowWriter):
    """Writes hidden staging files and renames them on job commit. Files from failed task attempts stay hidden.

    A row's type defaults to ``resource``, its id to a random UUID, and its date to the job start time.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._location = options["path"]
        self._level = int(options.get("gzipLevel", 4))
        self._file_bytes = int(options.get("fileBytes", _DEFAULT_BYTES))
        self._started = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def _encoded(self, row: Mapping) -> bytes:
        header_columns = [
            name
            for name, value in row.items()
            if value is not None and name not in _NON_HEADER_COLUMNS
        ]
        headers = [
            ("WARC-Type", "resource"),
            ("WARC-Record-ID", row.get("record_id") or f"<{uuid4().urn}>"),
            ("WARC-Date", self._started),
            *(row.get("headers") or ()),
            *((_get_field_name(name), row[name]) for name in header_columns),
        ]
        fields = {
            name.lower(): (name, value)
            for name, value in headers
            if name.lower() != "content-length"
        }
        record = records.serialize_record(
            dict(fields.values()), row.get("http_head"), row.get("payload") or b""
        )
        return records.gzip_member(record, self._level) if self._level else record

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, batch.num_rows, 256)
        )
        encoded_records = (
            self._encoded(row) for chunk in chunks for row in chunk.to_pylist()
        )
        staged_paths = []
        for record in encoded_records:
            staged_paths.append(
                f"{output_dir}/_{uuid4().hex}.warc{'.gz' if self._level else ''}"
            )
            with filesystem.open_output_stream(
                staged_paths[-1], compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(record)
                while bytes_written < self._file_bytes and (
                    record := next(encoded_records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(staged_paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        for task_index, message in enumerate(messages):
            for path in message.paths:
                filesystem.move(
                    path,
                    f"{output_dir}/part-{task_index:05}-{posixpath.basename(path)[1:]}",
                )


class WarcDataSource(api.DataSource):
    """Spark data source with one row per WARC record; see :data:`SCHEMA`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode 'append'"
            )
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Register the data source with the session and enable the predicate pushdown that its reader requires."""
    # Spark resolves the format through the calling thread's active session, which is unset in a new thread.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    with _registration_lock:
        spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    location: str,
    where: Column | str = "true",
    schema: str = SCHEMA,
    **options: object,
) -> DataFrame:
    """Read the records matching ``where``, pushing predicates on header columns down to the reader.

    Spark 4.1 reuses one reader per loaded DataFrame, so predicates pushed by one query would silently apply to the
    next. Pushdown is therefore an option that only this function enables, and later filters are evaluated by Spark.
    """
    register(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .options(pushdown="true", partitionBytes=partition_bytes)
    )
    # The optimizer never pushes a filter below a nondeterministic one.
    pushdown_barrier = spark_partition_id() >= 0
    return (
        reader.load(files.qualify_path(spark, location), **options)
        .where(where)
        .where(pushdown_barrier)
    )
