"""Tests that streaming results match batch SQL despite out-of-order input, restarts and batch replays."""

from __future__ import annotations

from datetime import date
from threading import current_thread, main_thread

import pytest
from pyspark.errors import StreamingQueryException

from starloom.jobs import JOBS
from starloom.model import LoadWindow
from starloom.plans.schema import BRIDGE
from starloom.sources import files
from starloom.sources.parquet import stream_table
from starloom.sources.raw import (
    COMPANIES,
    FEED_SKILLS,
    JOB_POSTINGS,
    JOB_SKILLS,
    POSTING_FEED,
)
from starloom.streaming.bridge import STREAMED_BRIDGE, start_bridge_load
from starloom.streaming.feed import LANDED_DELIVERIES, stream_feed_landing
from starloom.streaming.sink import start_stream
from starloom.streaming.volume import VOLUME_ALERTS, start_volume_alerts
from tests.support import (
    add_source_file,
    assert_matches_sql,
    make_delivery,
    make_df,
    links,
    make_posting,
    collect_sorted_rows,
    make_shuffled_batches,
    write_sources,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_independent_of_arrival_order_and_restarts(
    spark, awkward, tmp_path, warehouse, monkeypatch, name
):
    job = JOBS[name]
    source_dir = str(tmp_path / "arriving")
    batches = {
        table: make_shuffled_batches(awkward, table, 2)
        for table in (JOB_POSTINGS, JOB_SKILLS, POSTING_FEED)
    }
    add_source_file(
        source_dir, COMPANIES, *make_shuffled_batches(awkward, COMPANIES, 1)
    )
    original_create_json = files.create_json

    def fail_after_publish(session, folder, file_name, document):
        published = original_create_json(session, folder, file_name, document)
        if current_thread() is not main_thread():
            raise InterruptedError("stopped before the batch was committed")
        return published

    for table, (first_batch, _) in batches.items():
        add_source_file(source_dir, table, first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(files, "create_json", fail_after_publish)
        job(spark, source_dir, warehouse.location)

    for table, (_, second_batch) in batches.items():
        add_source_file(source_dir, table, second_batch)
    result_df = job(spark, source_dir, warehouse.location)
    assert_matches_sql(
        result_df, job, awkward, ignore={"job_key"} & set(result_df.columns)
    )

    release_before_rerun = warehouse.latest()
    job(spark, source_dir, warehouse.location)
    assert warehouse.latest() == release_before_rerun


def test_upsert_stream_updates_bridge_table(spark, example, warehouse):
    JOBS["warehouse_clustered_write"](spark, example, warehouse.location)
    add_source_file(example, FEED_SKILLS, links({1: [1, 2]}, owner="delivery_id"))
    add_source_file(
        example, POSTING_FEED, [make_delivery(1, "2023-04-01", make_posting(30))]
    )
    JOBS["stream_warehouse_upsert"](spark, example, warehouse.location)
    assert collect_sorted_rows(warehouse.read(BRIDGE))[-2:] == [(5, 9, 1), (6, 9, 2)]


def test_deliveries_land_unmodified_in_monthly_partitions(spark, tmp_path, warehouse):
    deliveries_by_month = {
        202301: make_delivery(1, "2023-01-31 23:59", make_posting(1, salary="1.50")),
        202401: make_delivery(2, "2024-01-01", make_posting(1, None)),
    }
    add_source_file(tmp_path, POSTING_FEED, [*deliveries_by_month.values()] * 2)
    stream_feed_landing(spark, str(tmp_path), warehouse.location)
    for month, row in deliveries_by_month.items():
        landed_df = warehouse.latest().read(LANDED_DELIVERIES, [month])
        assert collect_sorted_rows(landed_df) == collect_sorted_rows(
            make_df(spark, POSTING_FEED, [row])
        )


def test_bridge_stream_buffers_links_for_late_postings_and_retains_them_after_matching(
    spark, tmp_path, warehouse
):
    source_dir = write_sources(tmp_path / "arriving")
    postings_df, skills_df = (
        stream_table(spark, source_dir, table) for table in (JOB_POSTINGS, JOB_SKILLS)
    )
    query = start_bridge_load(
        postings_df, skills_df, warehouse, every="100 milliseconds"
    )

    def ingest_and_read_bridge(table, rows) -> list[tuple]:
        add_source_file(source_dir, table, rows)
        # Call twice: the first call may return after a trigger that listed the directory just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_sorted_rows(warehouse.read(STREAMED_BRIDGE))

    try:
        assert ingest_and_read_bridge(JOB_SKILLS, links({1: [7]})) == []
        assert ingest_and_read_bridge(JOB_POSTINGS, [make_posting(1)]) == [
            (1, 20230301, 7)
        ]
        assert ingest_and_read_bridge(
            JOB_POSTINGS, [make_posting(1), make_posting(1, "2023-09-09")]
        ) == [(1, 20230301, 7), (1, 20230909, 7)]
    finally:
        query.stop()


def test_micro_batches_run_with_adaptive_execution(spark, example, warehouse):
    aqe_settings = []

    def record_aqe_setting(txn, batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    start_stream(
        stream_table(spark, example, JOB_SKILLS), warehouse, "probe", record_aqe_setting
    ).awaitTermination()
    assert aqe_settings == ["true"]


def test_daily_volume_commits_empty_state_partitions(spark, tmp_path, warehouse):
    add_source_file(tmp_path, JOB_POSTINGS, [make_posting(1), make_posting(2)])
    start_date = date(2023, 3, 1)
    end_date = date(2023, 3, 2)
    postings_df = stream_table(spark, str(tmp_path), JOB_POSTINGS)
    start_volume_alerts(
        postings_df, warehouse, LoadWindow(start_date, end_date)
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(VOLUME_ALERTS)) == [
        (start_date, 2, None, "none"),
        (end_date, 0, 2, "drop"),
    ]
