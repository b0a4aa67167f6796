from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import rand

from starloom.functions.rows import fingerprint
from starloom.operators.keys import assign_surrogate_keys
from tests.support import collect_sorted_rows, settings


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_ordered_keys_are_independent_of_partitioning(spark, partitions):
    df = (
        spark.range(300)
        .selectExpr("nullif(id % 3, 0) AS hot", "id")
        .repartition(partitions)
    )
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": partitions,
    }
    with settings(spark, no_coalesce_conf):
        keyed_df = assign_surrogate_keys(df, "key", ["hot", "id"], after=10)
    assert collect_sorted_rows(keyed_df) == [
        (key, *row) for key, row in enumerate(collect_sorted_rows(df), 11)
    ]


def test_unordered_keys_are_contiguous_and_stable_with_empty_partitions(spark):
    df = (
        spark.range(0, 100, numPartitions=10)
        .filter("id BETWEEN 15 AND 32 OR id > 90")
        .select(rand().alias("x"))
    )
    keyed_df = assign_surrogate_keys(df, "key", after=2**40)
    assert [key for key, _ in collect_sorted_rows(keyed_df)] == list(
        range(2**40 + 1, 2**40 + 28)
    )
    assert collect_sorted_rows(keyed_df) == collect_sorted_rows(keyed_df)


def test_empty_input_returns_empty_result_with_key_column(spark):
    keyed_df = assign_surrogate_keys(spark.range(0), "key", ["id"])
    assert (keyed_df.dtypes, keyed_df.count()) == (
        [("key", "bigint"), ("id", "bigint")],
        0,
    )


def test_fingerprints_distinguish_null_positions_and_column_boundaries(spark):
    texts = [None, "", "a", "ab", "b"]
    numbers = [None, 0, 1]
    rows = list(product(texts, texts, numbers, numbers))
    df = spark.createDataFrame(rows * 2, "a string, b string, c int, d int")
    hash_pairs = collect_sorted_rows(
        df.withColumns(fingerprint(df.columns, into=("high", "low"))), "high", "low"
    )
    assert len({hash_value for pair in hash_pairs for hash_value in pair}) == 2 * len(
        rows
    )
