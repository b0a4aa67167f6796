"""Test that each integrity check passes on valid tables and detects deliberately introduced violations."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.errors import ConstraintViolationError
from starloom.model import Table
from starloom.operators import integrity, mutations
from starloom.operators.constraints import (
    find_constraint_violations,
    enforce_constraints,
)
from tests.support import make_df, collect_sorted_rows

SHOPS = Table(
    "shops",
    {"shop_key": "bigint", "name": "string"},
    primary_key="shop_key",
    max_lengths={"name": 3},
)
SALES = Table(
    "sales",
    {"sale_key": "bigint", "shop": "bigint", "note": "string"},
    primary_key="sale_key",
    optional=("note",),
    foreign_keys={"shop": SHOPS},
)


def schema(spark, shops: list[tuple], sales: list[tuple]) -> dict:
    return {
        table: make_df(spark, table, [dict(zip(table.columns, row)) for row in rows])
        for table, rows in {SHOPS: shops, SALES: sales}.items()
    }


def test_valid_tables_satisfy_constraints(spark):
    enforce_constraints(
        schema(
            spark, shops=[(1, "😀😀😀"), (65, "")], sales=[(1, 1, None), (2, 1, "x")]
        )
    )


def test_reports_each_violation_type_with_offending_row(spark):
    invalid_tables = schema(
        spark,
        shops=[(1, "a"), (1, "b"), (2, "long")],
        sales=[(1, None), (2, 65), (3, 2), (None, None)],
    )
    assert collect_sorted_rows(find_constraint_violations(invalid_tables)) == [
        ("sales", "foreign_key", "shop", '{"sale_key":2,"shop":65}'),
        ("sales", "not_null", "sale_key,shop", "{}"),
        ("sales", "not_null", "shop", '{"sale_key":1}'),
        ("shops", "max_length", "name", '{"shop_key":2,"name":"long"}'),
        ("shops", "primary_key", "shop_key", '{"shop_key":1,"name":"a"}'),
        ("shops", "primary_key", "shop_key", '{"shop_key":1,"name":"b"}'),
    ]
    with pytest.raises(
        ConstraintViolationError, match="shops.shop_key: 2 rows break primary_key"
    ):
        enforce_constraints(invalid_tables)


KEYS = st.sampled_from([-(2**63), -65, -64, -1, 0, 1, 63, 64, 65, 2**63 - 1])


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(members=st.lists(KEYS, max_size=8), used=st.lists(KEYS | st.none(), max_size=2))
def test_key_integrity_stats_are_exact(spark, members, used):
    stats = integrity.compute_key_integrity_stats(
        schema(spark, [(key,) for key in members], list(enumerate(used)))
    )
    assert stats == {
        "shops": (
            len(members),
            len(set(members)) < len(members),
            not set(used) <= set(members),
        ),
        "sales": (len(used), False, False),
    }


def test_null_keys_count_as_orphans_and_duplicate_parents_do_not_fan_out(spark):
    tables = schema(
        spark, shops=[(1,), (1,), (2,)], sales=[(1, 1), (2, 1), (3, 9), (4, None)]
    )
    parents = {
        "shop": tables[SHOPS].selectExpr("shop_key AS shop"),
        "none": tables[SALES].select("shop").limit(0),
    }
    assert collect_sorted_rows(
        integrity.count_foreign_key_orphans(tables[SALES], parents)
    ) == [("none", 4, 4), ("shop", 4, 2)]
    assert collect_sorted_rows(
        integrity.summarize_member_usage(tables[SALES], parents)
    ) == [("none", 0, 0, 0), ("shop", 2, 1, 2)]
    assert collect_sorted_rows(integrity.row_counts(tables)) == [
        ("sales", 4),
        ("shops", 3),
    ]


def test_cascade_delete_leaves_no_orphans_and_row_counts_reconcile(spark):
    tables = schema(
        spark, shops=[(1, "a"), (2, "b"), (3, "c")], sales=[(1, 1), (2, 2), (3, 2)]
    )
    keys_to_delete = make_df(
        spark, SHOPS, [{"shop_key": key} for key in (2, 2, 99)]
    ).select("shop_key")
    remaining = mutations.cascade_delete(tables, SHOPS, keys_to_delete)
    assert (
        collect_sorted_rows(remaining[SHOPS], "shop_key"),
        collect_sorted_rows(remaining[SALES], "sale_key"),
    ) == ([(1,), (3,)], [(1,)])
    enforce_constraints(remaining)
    assert collect_sorted_rows(
        mutations.delete_audit(tables[SHOPS], remaining[SHOPS], keys_to_delete)
    ) == [(3, 1, 2, 2)]
    assert collect_sorted_rows(
        mutations.delete_audit(tables[SHOPS], tables[SHOPS], keys_to_delete)
    ) == [(3, 1, 2, 3)]


def test_update_modifies_only_matching_rows(spark):
    shops = mutations.add_column(
        schema(spark, shops=[(1, "a"), (2, "b")], sales=[])[SHOPS], "is_open", True
    )
    updated_df = mutations.update_where_in(
        shops, spark.range(2, 4).toDF("shop_key"), {"is_open": False, "name": None}
    )
    assert collect_sorted_rows(updated_df) == [(1, "a", True), (2, None, False)]
