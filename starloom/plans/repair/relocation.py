"""Move the repost flag to where a dimensional model wants a flag: the junk dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.profiling import distinct_values, value_counts
from starloom.plans.loading.facts import write_postings
from starloom.plans.postings import read_raw_postings
from starloom.plans.repair.duplicates import repair_duplicates
from starloom.plans.schema import FACT, JOB_PROFILE_DIM, PROFILE
from starloom.plans.stored import flag_is_relocated
from starloom.sources.warehouse import Draft, Warehouse

REPOST_FLAG_COLUMN = "original_posting"
WIDENED_PROFILE_DIM = JOB_PROFILE_DIM.with_column(REPOST_FLAG_COLUMN, "boolean")


def relocate_repost_flag(draft: Draft) -> None:
    """Widen the junk dimension by the repaired fact's flag, re-key the fact to it and drop the flag there.

    The widened dimension holds the combinations that the fact uses. ``job_key`` stays, so the bridge does too.
    """
    fact = draft.read(FACT).withColumnRenamed(PROFILE.key, "old_key")
    profiles = draft.read(JOB_PROFILE_DIM).withColumnRenamed(PROFILE.key, "old_key")
    members = distinct_values(fact, ["old_key", REPOST_FLAG_COLUMN]).join(
        profiles, "old_key"
    )
    widened_dim = assign_surrogate_keys(
        members, PROFILE.key, order_by=["old_key", REPOST_FLAG_COLUMN]
    )
    draft.write(WIDENED_PROFILE_DIM, widened_dim)
    draft.write(
        FACT,
        fact.join(
            widened_dim.select("old_key", REPOST_FLAG_COLUMN, PROFILE.key),
            ["old_key", REPOST_FLAG_COLUMN],
        ),
    )


def repost_flag_relocation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Move the repost flag from the fact into the junk dimension, and count the postings of each new member.

    The warehouse is first loaded and repaired, as far as it is not yet.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as draft:
        if FACT not in draft:
            write_postings(draft, read_raw_postings(spark, source_dir))
        if not flag_is_relocated(draft):
            if REPOST_FLAG_COLUMN not in draft.columns(FACT):
                repair_duplicates(draft)
            relocate_repost_flag(draft)
    release = warehouse.latest()
    source_names = {stored: source for source, stored in PROFILE.attributes.items()}
    members = release.read(JOB_PROFILE_DIM).withColumnsRenamed(source_names)
    posting_counts = value_counts(release.read(FACT), [PROFILE.key], "postings")
    return members.join(posting_counts, PROFILE.key).select(
        PROFILE.key, *PROFILE.attributes, REPOST_FLAG_COLUMN, "postings"
    )
