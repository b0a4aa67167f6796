"""Tests that the operators are schema-agnostic by using them to build and query a retail sales star schema."""

from __future__ import annotations

from pyspark.sql.functions import col

from starloom.model import Dimension, FlagLabel, TableLayout, Table
from starloom.operators.constraints import enforce_constraints
from starloom.operators.dimensions import (
    extract_dimension,
    fill_null_attributes,
    find_new_members,
)
from starloom.operators.facts import build_fact, lookup_keys
from starloom.operators.star import Star, drill_through, star_breakdown
from tests.support import collect_sorted_rows

SHOPS = Table(
    "shops",
    {"shop_key": "bigint", "town": "string", "online": "boolean", "kind": "string"},
    "shop_key",
)
SHOP_DIMENSION = Dimension(
    SHOPS,
    {"city": "town", "web": "online"},
    labels={"kind": FlagLabel("online", "Web", "Street")},
)
SALES = Table(
    "sales",
    {"sale_key": "bigint", "receipt": "int", "shop_key": "bigint", "amount": "int"},
    primary_key="sale_key",
    optional=("amount",),
    foreign_keys={"shop_key": SHOPS},
    layout=TableLayout(sort_by=("receipt",)),
)
RAW_SCHEMA = "receipt int, city string, web boolean, amount int"


def test_custom_star_schema_round_trips_null_filled_source(spark, warehouse):
    raw_df = spark.createDataFrame(
        [
            (3, "Oslo", True, 5),
            (1, None, None, None),
            (2, "Unknown", False, 7),
            (1, "Unknown", False, None),
        ],
        RAW_SCHEMA,
    )
    with warehouse.transaction() as draft:
        shops_df = draft.write(SHOPS, extract_dimension(raw_df, SHOP_DIMENSION))
        sales_df = draft.write(
            SALES,
            build_fact(fill_null_attributes(raw_df), {SHOP_DIMENSION: shops_df}, SALES),
        )
        enforce_constraints({SHOPS: shops_df, SALES: sales_df})

    star = Star(sales_df, {"shop_key": shops_df})
    assert collect_sorted_rows(
        drill_through(star, ["sale_key", "receipt", "town", "kind", "amount"])
    ) == [
        (1, 1, "Unknown", "Street", None),
        (2, 2, "Unknown", "Street", 7),
        (3, 3, "Oslo", "Web", 5),
    ]
    assert [tuple(row) for row in star_breakdown(star, ["kind"]).collect()] == [
        ("Street", 2),
        ("Web", 1),
    ]
    assert collect_sorted_rows(
        star_breakdown(star, ["town", "amount"], where=col("receipt") > 2)
    ) == [("Oslo", 5, 1)]
    assert set(drill_through(star, ["receipt"]).inputFiles()) == set(
        sales_df.inputFiles()
    )

    incremental_df = spark.createDataFrame(
        [(4, "Bergen", False, 1), (5, "Oslo", True, 1)], RAW_SCHEMA
    )
    assert collect_sorted_rows(
        lookup_keys(incremental_df, {SHOP_DIMENSION: shops_df}), "receipt", "shop_key"
    ) == [(4, None), (5, 1)]
    assert collect_sorted_rows(
        find_new_members(incremental_df, SHOP_DIMENSION, shops_df)
    ) == [(3, "Bergen", False, "Street")]
