"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from starloom.jobs import JOBS
from starloom.model import Dimension, Table
from starloom.operators import duplicates
from starloom.operators.facts import build_bridge, lookup_keys
from starloom.operators.graph import star_edges
from starloom.operators.history import as_of_join
from starloom.operators.joins import lookup, salted_lookup
from starloom.operators.measures import fence_outliers
from starloom.operators.star import Star, drill_through
from tests.support import collect_sorted_rows, settings

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
DEDUP_SPEC = duplicates.DedupColumns(content=("owner",), day="day", row_id="id")
OWNER_DIMENSION = Dimension(Table("owners", primary_key="detail"), {"owner": "owner"})

HOT_KEY_OPERATIONS = {
    "classify": lambda df, owners_df: duplicates.classify(
        df, duplicates.repeated_groups(df, DEDUP_SPEC), DEDUP_SPEC
    ),
    "surplus_rows": lambda df, owners_df: duplicates.surplus_rows(df, DEDUP_SPEC),
    "star_edges": lambda df, owners_df: star_edges(df, "id", ["owner"]),
    "build_bridge": lambda df, owners_df: build_bridge(
        owners_df, df, via="owner", member="detail", key="id"
    ),
    "lookup_keys": lambda df, owners_df: lookup_keys(df, {OWNER_DIMENSION: owners_df}),
    "drill_through": lambda df, owners_df: drill_through(
        Star(df, {"owner": owners_df.distinct()}), ["id", "detail"]
    ),
    "fence_outliers": lambda df, owners_df: fence_outliers(df, "id", ["owner"]),
    "as_of_join": lambda df, owners_df: as_of_join(df, owners_df, "owner", "day"),
}


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("operator", HOT_KEY_OPERATIONS)
def test_hot_key_triggers_skew_join_optimization(spark, operator):
    day = lit("2023-03-01").cast("date").alias("day")
    skewed_df = spark.range(30_000, numPartitions=8).select(
        "id", expr("IF(id % 3 = 0, 0, id) AS owner"), day
    )
    owners_df = spark.range(30_000).select(
        col("id").alias("owner"), expr("id % 7 AS detail"), day
    )
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_executed_plan(
            HOT_KEY_OPERATIONS[operator](skewed_df, owners_df)
        )


def test_salting_spreads_hot_key_across_partitions_without_changing_results(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 7, nullif(id, 1)) AS owner"
    )
    owners_df = spark.range(2000).selectExpr("id AS owner", "array(id) AS items")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_lookup(
            skewed_df, owners_df, "owner", hot=[7], spread_by=F.hash("id")
        )
        rows_with_partition = collect_sorted_rows(
            joined_df.withColumn("task", spark_partition_id())
        )
    assert [row[:3] for row in rows_with_partition] == collect_sorted_rows(
        lookup(skewed_df, owners_df, ["owner"])
    )
    assert (
        max(
            Counter(
                partition_id
                for _, owner, _, partition_id in rows_with_partition
                if owner == 7
            ).values()
        )
        < 300
    )


def test_scan_pushes_down_load_window_and_prunes_columns(spark, example):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(job_posted_date" in get_executed_plan(
            JOBS["daily_volume"](spark, example)
        )
        assert "ReadSchema: struct<job_title_short:string>" in get_executed_plan(
            JOBS["short_title_counts"](spark, example)
        )


@pytest.mark.parametrize(
    "name",
    ["daily_volume", "salary_ranges_by_country", "repost_intervals", "company_density"],
)
def test_reports_run_in_jvm_and_do_not_shuffle_on_titles(spark, example, name):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_executed_plan(JOBS[name](spark, example))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert "Exchange hashpartitioning" in plan and not re.search(
        r"Exchange .*job_title", plan
    )


def test_rankings_apply_group_limit_before_shuffle(spark, example):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(JOBS["top_companies_by_country"](spark, example)),
    )
