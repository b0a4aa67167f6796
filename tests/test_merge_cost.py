"""Tests that small batches do little I/O regardless of warehouse size. Row counts come from Spark task metrics."""

from __future__ import annotations

from starloom.plans.incremental.merge import merge_feed
from starloom.plans.loading.populate import populate
from starloom.plans.postings import (
    fingerprint_postings,
    read_raw_postings,
    read_sources,
)
from starloom.plans.repair.duplicates import repair_duplicates
from starloom.plans.schema import BRIDGE, FACT
from starloom.plans.stored import reserve_next_keys
from starloom.sources.raw import FEED_SKILLS, JOB_POSTINGS, POSTING_FEED
from starloom.streaming.duplicates import ADVERTS, track_adverts
from tests.support import make_delivery, make_df, links, make_posting, rows_moved


def test_single_delivery_reads_and_writes_only_affected_partitions(
    spark, example, warehouse
):
    def merge_batch(rows: list[dict]) -> None:
        skills = links(
            {row["delivery_id"]: [1, 2] for row in rows}, owner="delivery_id"
        )
        with warehouse.transaction() as draft:
            merge_feed(
                draft,
                make_df(spark, POSTING_FEED, rows),
                make_df(spark, FEED_SKILLS, skills),
            )

    populate(warehouse, read_sources(spark, example))
    with warehouse.transaction() as draft:
        repair_duplicates(draft)
        reserve_next_keys(draft, FACT)(10**8)
    bulk_job_ids = range(5_000_000, 5_020_000)
    merge_batch(
        [
            make_delivery(
                job_id,
                "2023-07-01",
                make_posting(job_id, "2023-06-01", job_title=f"Title {job_id}"),
            )
            for job_id in bulk_job_ids
        ]
    )
    before = warehouse.latest()

    with rows_moved(spark) as io_metrics:
        merge_batch(
            [make_delivery(1, "2023-07-02", make_posting(3, job_title="Corrected"))]
        )
    assert (
        0 < io_metrics["read"] < len(bulk_job_ids) / 20
        and 0 < io_metrics["written"] < 100
    )
    assert set(before.paths(BRIDGE, [1])) & set(warehouse.latest().paths(BRIDGE))
    assert warehouse.read(FACT).count() == len(bulk_job_ids) + 7


def test_single_posting_reads_only_its_advert_bucket(spark, data_dir, warehouse):
    def track_batch(postings_df) -> None:
        with warehouse.transaction() as draft:
            track_adverts(
                draft, fingerprint_postings(postings_df, "company_id", "job_title")
            )

    track_batch(
        read_raw_postings(spark, data_dir).union(
            make_df(spark, JOB_POSTINGS, [make_posting(-1)])
        )
    )
    advert_count = warehouse.read(ADVERTS).count()
    with rows_moved(spark) as io_metrics:
        track_batch(make_df(spark, JOB_POSTINGS, [make_posting(-2, "2023-04-01")]))
    assert (
        0 < io_metrics["read"] < advert_count / 5
        and 0 < io_metrics["written"] < advert_count / 40
    )
    assert warehouse.read(ADVERTS).count() == advert_count
