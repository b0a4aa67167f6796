"""Tests for schema enforcement on read, atomic commits and scratch storage."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, rand

from starloom.concurrency import run_concurrently
from starloom.errors import PublishConflictError, Refusal, SchemaMismatchError
from starloom.model import TableLayout, Table
from starloom.operators import joins
from starloom.plans.schema import STAR_TABLES
from starloom.sources.parquet import read_table
from starloom.sources.scratch import materialize, new_scratch_location, scratch_scope
from starloom.sources.warehouse import create_warehouse
from tests.support import parse_timestamp, collect_sorted_rows, settings

UNPARTITIONED_TABLE = Table("plain", {"id": "bigint"})
PARTITIONED_TABLE = Table(
    "by_tens",
    {"id": "bigint"},
    layout=TableLayout(("id",), folder_name="tens", folder_by="id div 10"),
)


def ids(df) -> list[int]:
    return [value for (value,) in collect_sorted_rows(df, "id")]


def exists(uri: str) -> bool:
    return Path(uri.removeprefix("file:")).exists()


@pytest.mark.parametrize(
    "column, fault",
    [("int(id) AS id", "but is int"), ("id AS other", "but is missing")],
)
def test_read_rejects_schema_mismatch(spark, tmp_path, column, fault):
    spark.range(3).selectExpr(column).write.parquet(str(tmp_path / "plain.parquet"))
    with pytest.raises(SchemaMismatchError, match=f"id should be bigint {fault}"):
        read_table(spark, str(tmp_path), UNPARTITIONED_TABLE)


@pytest.mark.parametrize("encoding", ["INT96", "TIMESTAMP_MICROS"])
def test_timezone_aware_timestamp_is_read_as_utc(spark, tmp_path, encoding):
    conf = {
        "spark.sql.parquet.outputTimestampType": encoding,
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    with settings(spark, conf):
        spark.sql("SELECT TIMESTAMP '2023-03-01 10:00:00+02:00' AS seen").write.parquet(
            f"{tmp_path}/visits.parquet"
        )
        visits_df = read_table(
            spark, str(tmp_path), Table("visits", {"seen": "timestamp_ntz"})
        )
        assert collect_sorted_rows(visits_df) == [
            (parse_timestamp("2023-03-01 08:00"),)
        ]


def test_create_warehouse_adds_empty_typed_tables_and_preserves_existing_rows(
    spark, warehouse
):
    with warehouse.transaction() as txn:
        txn.write(UNPARTITIONED_TABLE, spark.range(2).selectExpr("int(id)"))
    release = create_warehouse(
        spark, [*STAR_TABLES, UNPARTITIONED_TABLE], warehouse.location
    ).latest()
    for table in [*STAR_TABLES, UNPARTITIONED_TABLE]:
        assert release.read(table).dtypes == list(table.columns.items())
        assert release.read(table).count() == (2 if table is UNPARTITIONED_TABLE else 0)
    assert (
        create_warehouse(spark, STAR_TABLES, warehouse.location).latest().number
        == release.number
    )


def test_uncommitted_writes_are_not_visible_to_readers(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.write(UNPARTITIONED_TABLE, spark.range(2))
    with pytest.raises(InterruptedError), warehouse.transaction() as txn:
        txn.write(UNPARTITIONED_TABLE, spark.range(5))
        txn.write(PARTITIONED_TABLE, txn.read(UNPARTITIONED_TABLE))
        assert ids(warehouse.read(UNPARTITIONED_TABLE)) == [0, 1]
        raise InterruptedError
    assert ids(warehouse.read(UNPARTITIONED_TABLE)) == [0, 1]
    with pytest.raises(LookupError, match="no table by_tens"):
        warehouse.read(PARTITIONED_TABLE)


def test_previous_release_can_be_read_and_restored(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.write(UNPARTITIONED_TABLE, spark.range(2))
    previous_release = warehouse.latest()
    with warehouse.transaction() as txn:
        txn.write(UNPARTITIONED_TABLE, spark.range(7, 9))
    assert (
        ids(previous_release.read(UNPARTITIONED_TABLE)),
        ids(warehouse.read(UNPARTITIONED_TABLE)),
    ) == ([0, 1], [7, 8])
    warehouse.restore(warehouse.release(1))
    assert ids(warehouse.read(UNPARTITIONED_TABLE)) == [0, 1]


def test_replacing_table_drops_only_its_dependent_tables(spark, warehouse):
    dependent_table = Table(
        "ledger", UNPARTITIONED_TABLE.columns, belongs_to=UNPARTITIONED_TABLE
    )
    create_warehouse(
        spark,
        [UNPARTITIONED_TABLE, dependent_table, PARTITIONED_TABLE],
        warehouse.location,
    )
    with warehouse.side_log("reload").transaction() as txn:
        txn.write(UNPARTITIONED_TABLE, spark.range(2))
    assert ids(warehouse.read(UNPARTITIONED_TABLE)) == []
    warehouse.adopt(txn)
    assert ids(warehouse.read(UNPARTITIONED_TABLE)) == [0, 1]
    assert warehouse.latest().tables.keys() == {
        UNPARTITIONED_TABLE.name,
        PARTITIONED_TABLE.name,
    }


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(
        SchemaMismatchError, match="plain has the columns"
    ), warehouse.transaction() as txn:
        txn.write(
            UNPARTITIONED_TABLE.with_column("flag", "boolean"),
            spark.range(2).withColumn("flag", lit(True)),
        )
        txn.append(UNPARTITIONED_TABLE, spark.range(2))


def test_second_concurrent_commit_raises_conflict(spark, warehouse):
    with pytest.raises(PublishConflictError), warehouse.transaction() as outer_txn:
        outer_txn.write(UNPARTITIONED_TABLE, spark.range(1))
        with warehouse.transaction() as inner_txn:
            inner_txn.write(UNPARTITIONED_TABLE, spark.range(2))
    assert ids(warehouse.read(UNPARTITIONED_TABLE)) == [0, 1]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_merge_rewrites_only_partitions_with_deleted_rows(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    with warehouse.transaction() as txn:
        txn.write(PARTITIONED_TABLE, spark.range(0, 40, 5))
    before = warehouse.latest()
    with warehouse.transaction() as txn:
        txn.merge(PARTITIONED_TABLE, keys=spark.range(10, 21), rows=spark.range(39, 41))
    after = warehouse.latest()
    assert ids(after.read(PARTITIONED_TABLE)) == [0, 5, 25, 30, 35, 39, 40]
    assert set(before.paths(PARTITIONED_TABLE)) & set(
        after.paths(PARTITIONED_TABLE)
    ) == set(before.paths(PARTITIONED_TABLE, [0, 3]))
    assert after.paths(PARTITIONED_TABLE, [1]) == []


def test_append_unseen_skips_existing_and_duplicate_rows(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append_unseen(PARTITIONED_TABLE, spark.range(12).union(spark.range(3)))
        assert ids(txn.append_unseen(PARTITIONED_TABLE, spark.range(10, 14))) == [
            12,
            13,
        ]
        assert all(
            "tens=1" in path
            for path in txn.read_near(
                PARTITIONED_TABLE, spark.range(15, 16)
            ).inputFiles()
        )
    assert ids(warehouse.read(PARTITIONED_TABLE)) == list(range(14))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(100).select(rand()))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(5)))
        assert all(map(exists, scoped_df.inputFiles()))
    assert not any(map(exists, scoped_df.inputFiles()))
    assert collect_sorted_rows(outer_df) == collect_sorted_rows(outer_df)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in outer_df.inputFiles()
    )


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(Refusal, match="spark.checkpoint.dir"):
        new_scratch_location(mock_spark, "table")

    mock_spark.sparkContext.master = "local[2]"
    assert new_scratch_location(mock_spark, "table").startswith("file:")
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
