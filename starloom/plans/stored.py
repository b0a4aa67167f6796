"""Read a stored warehouse as a star schema, or as the denormalized source postings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.dates import date_from_key
from starloom.model import LoadWindow, Table
from starloom.operators.dimensions import with_source_names
from starloom.operators.keys import KeyOffset, get_max_key
from starloom.operators.star import Star, drill_through
from starloom.plans.schema import EXTRACTED_DIMENSIONS, FACT, JOB_PROFILE_DIM, LOAD_YEAR
from starloom.sources.warehouse import Draft, Release


def record_window(draft: Draft, window: LoadWindow) -> None:
    """Record the fact table's load window in the release metadata, for use by later merges and audits."""
    bounds = {
        "first_day": window.first_day.isoformat(),
        "last_day": window.last_day.isoformat(),
    }
    draft.notes["load_window"] = {**asdict(window), **bounds}


def read_load_window(release: Release) -> LoadWindow:
    """Return the fact table's load window, or ``LOAD_YEAR`` if none has been recorded."""
    if not (recorded := release.notes.get("load_window")):
        return LOAD_YEAR
    return LoadWindow(
        **{
            **recorded,
            **{
                name: date.fromisoformat(recorded[name])
                for name in ("first_day", "last_day")
            },
        }
    )


def reserve_next_keys(draft: Draft, table: Table, *archives: Table) -> KeyOffset:
    """Return a function that reserves never-used primary keys and records the high-water mark in the draft.

    If no high-water mark is recorded, the table and its ``archives`` are scanned once to find the maximum key.
    """

    def reserve(count: int) -> int:
        if (last_key := draft.notes.get(_last_key_property(table))) is None:
            source_dfs = [
                draft.read(source)
                for source in (table, *archives)
                if source in draft and draft.paths(source)
            ]
            last_key = max(
                (get_max_key(df, table.primary_key) for df in source_dfs), default=0
            )
        draft.notes[_last_key_property(table)] = last_key + count
        return last_key

    return reserve


def reserve_initial_keys(draft: Draft, table: Table) -> KeyOffset:
    """Like :func:`reserve_next_keys`, but restart the key sequence at 1 for a full load."""
    draft.notes[_last_key_property(table)] = 0
    return reserve_next_keys(draft, table)


def _last_key_property(table: Table) -> str:
    return f"last_key_of_{table.name}"


def flag_is_relocated(release: Release) -> bool:
    """Whether the repost flag has moved into the junk dimension, whose key then no longer identifies an advert."""
    return JOB_PROFILE_DIM in release and "original_posting" in release.columns(
        JOB_PROFILE_DIM
    )


def read_star(release: Release) -> Star:
    """Read the fact table and its dimensions present in the release. Filters on ``month`` prune fact partitions."""
    dimensions = {
        column: release.read(table).withColumnRenamed(table.primary_key, column)
        for column, table in FACT.foreign_keys.items()
        if table in release
    }
    return Star(release.read_partitioned(FACT), dimensions)


def read_stored_postings(
    release: Release, columns: Sequence[str], fact: DataFrame | None = None
) -> DataFrame:
    """Join fact rows (all by default) to their dimensions and return ``columns`` under their source names."""
    fact_df = (release.read(FACT) if fact is None else fact).withColumnRenamed(
        "company_key", "company_id"
    )
    dimensions = {
        dim.key: with_source_names(release.read(dim.table), dim)
        for dim in EXTRACTED_DIMENSIONS
    }
    dated_df = (
        fact_df.withColumn("date_posted", date_from_key("date_key"))
        if "date_key" in fact_df.columns
        else fact_df
    )
    return drill_through(Star(dated_df, dimensions), columns)
