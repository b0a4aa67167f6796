"""Test SCD Type 2 versioning and as-of joins on a burst of changes against a pure Python reference."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

from starloom.operators.history import as_of_join, build_scd2_versions
from tests.support import collect_sorted_rows

STATE_SCHEMA = "company long, valid_from timestamp_ntz, name string"
# The burst crosses the Unix epoch, so it covers both negative and positive epoch seconds.
START = datetime(1969, 12, 31, 23, 59)


def make_timestamps(count: int, seed: int) -> list[datetime]:
    """Return sorted, distinct timestamps within two minutes of START."""
    return [
        START + timedelta(seconds=step / 8)
        for step in sorted(random.Random(seed).sample(range(960), count))
    ]


def make_change_burst() -> list[tuple]:
    rng = random.Random(1)
    return [
        (7, timestamp, rng.choice("aaaaaaab"))
        for timestamp in make_timestamps(300, seed=2)
    ]


def test_scd2_versions_span_time_buckets(spark):
    version_starts = [
        next(run) for _, run in groupby(make_change_burst(), key=lambda state: state[2])
    ]
    end_times = [state[1] for state in version_starts[1:]] + [None]
    expected = [
        (*state, version, valid_to)
        for version, (state, valid_to) in enumerate(zip(version_starts, end_times), 1)
    ]
    result = build_scd2_versions(
        spark.createDataFrame(make_change_burst(), STATE_SCHEMA), "company", ["name"]
    )
    assert (
        collect_sorted_rows(
            result, "company", "valid_from", "name", "version", "valid_to"
        )
        == expected
    )


def test_as_of_join_returns_state_valid_at_each_timestamp(spark):
    states = make_change_burst()[40::40]
    events = [(7, timestamp) for timestamp in make_timestamps(500, seed=3)]
    expected = [
        (
            *row,
            next(
                (
                    name
                    for _, valid_from, name in reversed(states)
                    if valid_from <= row[1]
                ),
                None,
            ),
        )
        for row in events
    ]
    events_df = spark.createDataFrame(events, "company long, valid_from timestamp_ntz")
    assert (
        collect_sorted_rows(
            as_of_join(
                events_df,
                spark.createDataFrame(states, STATE_SCHEMA),
                "company",
                "valid_from",
            )
        )
        == expected
    )
