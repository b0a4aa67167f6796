"""Build small raw tables, query them in DuckDB, and compare results."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import Job, load_equivalent_sql, prepend_posting_ctes
from starloom.model import Table
from starloom.sources import raw

RAW_TABLES = {
    table.name: table for table in vars(raw).values() if isinstance(table, Table)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    raw.MONEY_TYPE: pa.decimal128(18, 2),
}


def parse_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def make_posting(
    job_id: int,
    posted_at: str | None = "2023-03-01 08:00",
    salary: str | None = None,
    **changes,
) -> dict:
    """Build a synthetic job posting. Postings have identical content unless ``salary`` or ``changes`` override it."""
    return {
        "job_id": job_id,
        "company_id": 1,
        "job_title_short": "Engineer",
        "job_title": "Data Engineer",
        "job_location": "Harbour Town",
        "job_via": "via Board",
        "job_schedule_type": "Permanent",
        "job_work_from_home": False,
        "search_location": "North",
        "job_posted_date": parse_timestamp(posted_at),
        "job_no_degree_mention": False,
        "job_health_insurance": False,
        "job_country": "Arcadia",
        "salary_rate": "year",
        "salary_year_avg": Decimal(salary) if salary else None,
        **changes,
    }


def make_delivery(delivery_id: int, received_at: str, posting: dict) -> dict:
    return {
        "delivery_id": delivery_id,
        "received_at": parse_timestamp(received_at),
        "withdrawn": False,
        **posting,
    }


def make_withdrawal(delivery_id: int, received_at: str, job_id: int) -> dict:
    return {
        "delivery_id": delivery_id,
        "received_at": parse_timestamp(received_at),
        "withdrawn": True,
        "job_id": job_id,
    }


def make_company(
    company_id: int, name: str | None = "Example Ltd", link: str | None = None
) -> dict:
    return {"company_id": company_id, "name": name, "link": link}


def make_change(change_id: int, changed_at: str, state: dict) -> dict:
    return {"change_id": change_id, "changed_at": parse_timestamp(changed_at), **state}


def skill(skill_id: int) -> dict:
    return {"skill_id": skill_id, "skills": f"skill {skill_id}", "type": "tools"}


def links(
    skills_by_owner: Mapping[int, Iterable[int]], owner: str = "job_id"
) -> list[dict]:
    return [
        {owner: key, "skill_id": skill_id}
        for key, skills in skills_by_owner.items()
        for skill_id in skills
    ]


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def add_source_file(source_dir: Path | str, table: Table, rows: Iterable[dict]) -> None:
    """Add a Parquet file to a raw table atomically, so a running stream never reads a partial file."""
    table_dir = Path(source_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid4().hex}.parquet")


def write_sources(source_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all raw tables to ``source_dir`` and return its path. Unspecified tables are written empty."""
    assert rows_by_table.keys() <= RAW_TABLES.keys()
    for name, table in RAW_TABLES.items():
        add_source_file(source_dir, table, rows_by_table.get(name, ()))
    return str(source_dir)


def make_shuffled_batches(
    source_dir: str, table: Table, num_batches: int
) -> list[list[dict]]:
    """Split a raw table into random batches, so that duplicates and older changes arrive in later batches."""
    rows = pq.read_table(Path(source_dir, f"{table.name}.parquet")).to_pylist()
    random.Random(4).shuffle(rows)
    return [rows[i::num_batches] for i in range(num_batches)]


def _connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(source_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query(source_dir: str, statement: str) -> list[tuple]:
    """Run DuckDB SQL over the raw tables and the posting CTEs."""
    return _connect(source_dir).execute(prepend_posting_ctes(statement)).fetchall()


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def nulls_last(row: tuple) -> tuple:
    return tuple((value is None, value) for value in row)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    return sorted(
        arrow_to_tuples((df.select(*columns) if columns else df).toArrow()),
        key=nulls_last,
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables are equal as multisets of rows, comparing floats to nine significant digits."""
    assert actual.num_rows == expected.num_rows
    column_order = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(expected[name].type),
    )
    actual_rows, expected_rows = (
        sorted(arrow_to_tuples(table.select(column_order)), key=nulls_last)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            for a, b in zip(actual_row, expected_row):
                both_floats = isinstance(a, float) and isinstance(b, float)
                assert (
                    math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                    if both_floats
                    else a == b
                ), (actual_row, expected_row)


def assert_matches_sql(
    result_df: DataFrame, job: Job, source_dir: str, ignore: Iterable[str] = ()
) -> None:
    """Assert that rows and types match the job's equivalent SQL, which may omit only surrogate key columns."""
    expected = (
        _connect(source_dir)
        .sql(load_equivalent_sql(job))
        .to_arrow_table()
        .drop_columns(list(ignore))
    )
    actual = result_df.toArrow()
    assert [
        name for name in actual.column_names if name in expected.column_names
    ] == expected.column_names
    for name in actual.column_names:
        if name not in expected.column_names:
            assert (
                name.endswith("_key")
                and len(actual[name].drop_null().unique()) == actual.num_rows
            )
        elif not pa.types.is_list(actual[name].type):
            assert actual[name].type == expected[name].type, name
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's Spark task metrics on exit.

    ``read`` and ``written`` count file input and output rows, ``shuffled`` and ``shuffled_bytes`` measure shuffle
    writes, and ``busiest`` is the maximum number of input and shuffle rows read by a single task.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield metrics
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
        metrics.update(
            shuffled=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
        )
        if stage.inputRecords() + stage.shuffleReadRecords() > metrics["busiest"]:
            tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
            for task_metrics in (
                tasks.apply(i).taskMetrics() for i in range(tasks.size())
            ):
                if task_metrics.isDefined():
                    sources = (
                        task_metrics.get().inputMetrics(),
                        task_metrics.get().shuffleReadMetrics(),
                    )
                    metrics["busiest"] = max(
                        metrics["busiest"],
                        sum(source.recordsRead() for source in sources),
                    )
