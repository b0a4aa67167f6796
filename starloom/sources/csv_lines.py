"""Strict parsing of CSV lines against a declared schema.

``from_csv`` tolerates stray quotes, pads short lines and parses numbers leniently, so it cannot reliably detect
malformed lines. These expressions detect them while still running inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from starloom.functions.rows import any_of
from starloom.model import Table

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

# Matches a quoted or unquoted field and its trailing comma, anchored to the end of the previous match.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

# Accepted format for each type. The cast rejects out-of-range values and invalid dates.
_TYPE_PATTERNS = {
    "bigint": r"-?\d+",
    "boolean": r"(?i:true|false)",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def _get_type_pattern(sql_type: str) -> str:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", sql_type):
        precision, scale = map(int, decimal_match.groups())
        return rf"-?\d{{1,{precision - scale}}}" + (
            rf"(\.\d{{1,{scale}}})?" if scale else ""
        )
    return _TYPE_PATTERNS[sql_type]


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_if_valid(raw_value: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return raw_value
    return when(
        raw_value.rlike(rf"\A{_get_type_pattern(sql_type)}\z"),
        raw_value.try_cast(sql_type),
    )


def parse_lines(
    df: DataFrame, line_col: str, table: Table, required: tuple[str, ...] = ()
) -> DataFrame:
    """Parse the string column ``line_col``, adding ``status`` and the table's columns.

    The status is ``bad_shape`` for a null line, a stray or unclosed quote or a wrong field count, and
    ``bad_value`` for a value that is invalid for its type or an empty ``required`` field. The parsed columns are
    null for rejected lines. Empty fields become null, whitespace is not trimmed, and backslashes are literal.
    """
    fields = regexp_extract_all(concat(line_col, lit(",")), lit(_FIELD_PATTERN), 1)
    is_well_formed = (size("_fields") == len(table.columns)) & (
        array_join("_fields", ",") == col(line_col)
    )
    split_df = df.withColumn("_fields", fields).select(
        *df.columns,
        is_well_formed.eqNullSafe(True).alias("_well_shaped"),
        transform("_fields", _unquote).alias("_texts"),
    )
    raw_values = {
        name: get("_texts", index) for index, name in enumerate(table.columns)
    }
    typed_df = split_df.withColumns(
        {
            name: _cast_if_valid(raw_values[name], sql_type)
            for name, sql_type in table.columns.items()
        }
    )
    cast_failures = [
        isnull(name) & raw_values[name].isNotNull()
        for name in raw_values
        if table.columns[name] != "string"
    ]
    has_bad_value = any_of([*map(isnull, required), *cast_failures])
    status = (
        when(~col("_well_shaped"), BAD_SHAPE)
        .when(has_bad_value, BAD_VALUE)
        .otherwise(OK)
    )
    is_valid = col("status") == OK
    return typed_df.withColumn("status", status).select(
        *df.columns,
        "status",
        *[when(is_valid, col(name)).alias(name) for name in table.columns],
    )
