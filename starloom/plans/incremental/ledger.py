"""Ledgers that track which changes incremental jobs have applied across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from starloom.model import Table, id_range_layout
from starloom.operators.joins import prefilter_by_keys
from starloom.operators.ranking import get_latest_rows
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft


def delivery_ledger(table: Table) -> Table:
    """Define the ledger table that tracks the posting deliveries applied to ``table``."""
    columns = {
        "job_id": "bigint",
        "received_at": "timestamp_ntz",
        "delivery_id": "bigint",
    }
    return Table(
        f"{table.name}_deliveries",
        columns,
        layout=id_range_layout("job_id"),
        belongs_to=table,
    )


def accept_newer_changes(
    draft: Draft, changes: DataFrame, ledger: Table
) -> DataFrame | None:
    """Return the latest change per key where it is newer than that key's ledger entries, or None if there are none.

    The ledger's first column is the key, and the remaining columns define the change order. Returned changes are
    appended to the ledger, which is committed together with their effects. Withdrawals are recorded as tombstones,
    so a stale change in a later batch cannot restore a deleted row.
    """
    key, *order_columns = ledger.columns
    draft.create(ledger)
    entries = (
        prefilter_by_keys(draft.read_near(ledger, changes), changes, key)
        if draft.paths(ledger)
        else draft.read(ledger)
    )
    applied = entries.select(
        col(key).alias("_applied_key"), struct(*order_columns).alias("_applied_at")
    )
    is_stale = (col(key) == col("_applied_key")) & (
        struct(*order_columns) <= col("_applied_at")
    )
    newer_changes = materialize(
        get_latest_rows(changes, [key], order_columns).join(
            applied, is_stale, "left_anti"
        )
    )
    if newer_changes.isEmpty():
        return None
    draft.append(ledger, newer_changes)
    return newer_changes
