"""Point lookups of stored postings by skill, title, location, profile or channel, using data skipping.

The fact and bridge tables are sorted by time, which scatters a dimension member's rows. Each can have a copy sorted by
member, where Parquet statistics, dictionaries and Bloom filters skip most of the data. Changing a base table
invalidates its copy; lookups stay correct by falling back to the base table until the copy is rebuilt.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starloom.concurrency import run_concurrently
from starloom.errors import Refusal
from starloom.model import TableLayout, Table
from starloom.operators.dimensions import with_source_names
from starloom.operators.joins import broadcast_if_small, prefilter_by_keys
from starloom.operators.profiling import value_counts
from starloom.operators.reshape import union_all
from starloom.plans.loading.facts import write_postings
from starloom.plans.postings import CONTENT_COLUMNS, read_raw_postings
from starloom.plans.schema import (
    BRIDGE,
    CHANNEL,
    EXTRACTED_DIMENSIONS,
    FACT,
    LOCATION,
    PROFILE,
    TITLE,
)
from starloom.plans.stored import read_stored_postings
from starloom.sources.parquet import read_table
from starloom.sources.raw import JOB_SKILLS
from starloom.sources.warehouse import Draft, Release, Warehouse

_DIMENSIONS = {
    "title": TITLE,
    "location": LOCATION,
    "profile": PROFILE,
    "channel": CHANNEL,
}
# Natural key columns that identify a member for each kind of lookup.
MEMBER_COLUMNS = {
    "skill": ("skill_id",),
    **{kind: tuple(dim.attributes) for kind, dim in _DIMENSIONS.items()},
}
_POSTING_COLUMNS = ("job_key", "job_id", "date_posted", *CONTENT_COLUMNS)

# Sorting by the lowest-cardinality dimension first keeps each member of the later ones in a few contiguous ranges.
_MEMBER_KEYS = tuple(dimension.key for dimension in EXTRACTED_DIMENSIONS)
FACT_BY_MEMBER = Table(
    "postings_by_member",
    layout=TableLayout(_MEMBER_KEYS, looked_up_by=_MEMBER_KEYS[1:]),
    belongs_to=FACT,
    is_copy=True,
)
BRIDGE_BY_SKILL = Table(
    "links_by_skill",
    layout=TableLayout(("skill_key", "job_key")),
    belongs_to=BRIDGE,
    is_copy=True,
)


def write_lookup_copies(draft: Draft) -> None:
    """Write copies of the fact and bridge tables sorted by member, skipping any that are already up to date."""
    missing_copies = [
        copy for copy in (FACT_BY_MEMBER, BRIDGE_BY_SKILL) if copy not in draft
    ]
    base_dfs = {
        copy: draft.read(copy.belongs_to).drop(BRIDGE.primary_key)
        for copy in missing_copies
    }
    run_concurrently(
        draft.spark,
        *[partial(draft.write, copy, base_dfs[copy]) for copy in missing_copies],
    )


def _read_sorted_copy_or_base(release: Release, sorted_copy: Table) -> DataFrame:
    return release.read(
        sorted_copy if sorted_copy in release else sorted_copy.belongs_to
    )


def find_member_rows(
    release: Release, kind: str, member: Sequence[object]
) -> DataFrame:
    """Return the fact rows for the member with the given :data:`MEMBER_COLUMNS` values, or no rows if it is unknown."""
    if len(member) != len(MEMBER_COLUMNS[kind]):
        raise Refusal(f"a {kind} is named by {', '.join(MEMBER_COLUMNS[kind])}")
    if kind == "skill":
        links = _read_sorted_copy_or_base(release, BRIDGE_BY_SKILL)
        keys = links.filter(
            col("skill_key") == lit(member[0]).try_cast("bigint")
        ).select("job_key")
        return prefilter_by_keys(release.read(FACT), keys, "job_key").join(
            broadcast_if_small(keys), "job_key", "left_semi"
        )
    dimension = _DIMENSIONS[kind]
    members = release.read(dimension.table)
    for name, value in zip(dimension.attributes.values(), member):
        members = members.filter(
            col(name) == lit(value).try_cast(dimension.table.columns[name])
        )
    # A member has one key, or up to two once the repost flag has moved to the junk dimension.
    keys = [key for (key,) in members.select(dimension.key).collect()]
    return _read_sorted_copy_or_base(release, FACT_BY_MEMBER).filter(
        col(dimension.key).isin(keys)
    )


def find_member_postings(
    release: Release, kind: str, member: Sequence[object]
) -> DataFrame:
    """Return the rows from :func:`find_member_rows` joined to their dimension attributes."""
    return read_stored_postings(
        release, _POSTING_COLUMNS, find_member_rows(release, kind, member)
    )


def most_and_least_common_members(release: Release, kind: str) -> dict[str, tuple]:
    """Return the ``commonest`` and ``rarest`` members in use (all nulls if none), breaking ties by lowest value."""
    columns = MEMBER_COLUMNS[kind]
    if kind == "skill":
        counts = value_counts(
            _read_sorted_copy_or_base(release, BRIDGE_BY_SKILL), ["skill_key"]
        ).toDF(*columns, "row_count")
    else:
        dimension = _DIMENSIONS[kind]
        members = with_source_names(release.read(dimension.table), dimension)
        counts = value_counts(
            _read_sorted_copy_or_base(release, FACT_BY_MEMBER), [dimension.key]
        ).join(members, dimension.key)
    sort_keys = {"commonest": -col("row_count"), "rarest": col("row_count")}
    extremes = counts.agg(
        *[F.min(struct(sort_key, *columns)) for sort_key in sort_keys.values()]
    ).first()
    return {
        label: tuple(row[1:]) if row else (None,) * len(columns)
        for label, row in zip(sort_keys, extremes)
    }


def warehouse_key_lookups(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sorted lookup copies and run sample lookups by skill, title, location, profile and channel.

    Return the postings of the most and least common member of each kind. An empty warehouse is loaded first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if FACT not in draft:
            write_postings(
                draft,
                read_raw_postings(spark, source_dir),
                read_table(spark, source_dir, JOB_SKILLS),
            )
        write_lookup_copies(draft)
    release = warehouse.latest()

    def run_sample_lookups(kind: str) -> DataFrame:
        return union_all(
            find_member_rows(release, kind, member).withColumns(
                {"lookup": lit(kind), "probe": lit(label)}
            )
            for label, member in most_and_least_common_members(release, kind).items()
        )

    matched_rows = union_all(
        run_concurrently(
            spark, *[partial(run_sample_lookups, kind) for kind in MEMBER_COLUMNS]
        )
    )
    return read_stored_postings(
        release, ["lookup", "probe", *_POSTING_COLUMNS], matched_rows
    )
