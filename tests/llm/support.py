"""Helpers for building small test corpora. All texts, credentials and insults in this directory are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

LONG_TEXT = " ".join(f"word{i % 9973}" for i in range(70_000))
# Null, empty, blank and very long texts, a duplicate row, an id with two different texts, and a null id.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (5, "said twice"),
    (5, "said twice"),
    (6, "one text"),
    (6, "and quite another, naïve \U0001f9ea"),
    (None, "nameless"),
]
# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "id key Source score ids spans found plan label fingerprint vector shard rank length content a.b".split()


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build the named corpus table from tuples. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name.lower() not in df.columns
        ],
    )


def write_corpus(corpus_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, ())), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_parquet_rows(corpus_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{corpus_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
