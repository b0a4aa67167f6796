"""Column utilities shared by the LLM operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position, since Arrow functions do not support dotted or duplicate names."""
    return df.toDF(*[f"column_{index}" for index in range(len(df.columns))])


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def document_join_key(id_column: str, text_column: str) -> Column:
    """Build a compact join key that identifies a document even when ids are null or duplicated.

    Duplicate texts with different ids get different keys, so a large duplicate group does not become a hot key.
    """
    return struct(
        named(id_column).alias("id"),
        xxhash64(sanitize_text(text_column)).alias("text_hash"),
    )


def slices_by_size(values: pa.Array, target_size: int) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_size`` bytes or list elements. Rows are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries) if start < stop)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured. Spark holds several copies of each batch in memory."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def with_computed(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    added: str,
    keep: Sequence[str] | None = None,
    slice_size: int = _BATCH_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus the ``added`` columns that ``compute`` derives from ``source``.

    To bound memory usage, ``compute`` receives Arrow slices of about ``slice_size`` bytes or list elements,
    regardless of Spark's batch size. No shuffle is required.
    """
    _limit_arrow_batch_size(df.sparkSession)
    new_fields = StructType.fromDDL(added).fields
    new_names = {field.name.lower() for field in new_fields}
    input_df = df.select(*(["*"] if keep is None else map(named, keep)), source)
    passthrough_indices = [
        index
        for index, name in enumerate(input_df.columns[:-1])
        if name.lower() not in new_names
    ]
    schema = StructType(
        [input_df.schema[index] for index in passthrough_indices] + new_fields
    )
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    new_types = [
        to_arrow_type(field.dataType, prefers_large_types=use_large_types)
        for field in new_fields
    ]

    def append_computed_columns(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(batch.columns[-1], slice_size):
                *arrays, values = batch[row_slice].columns
                results = [
                    pa.array(result, dtype)
                    for result, dtype in zip(compute(values), new_types, strict=True)
                ]
                yield pa.record_batch(
                    [*(arrays[index] for index in passthrough_indices), *results],
                    names=schema.names,
                )

    return rename_columns_by_position(input_df).mapInArrow(
        append_computed_columns, schema
    )
