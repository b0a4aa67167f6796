"""Compare each job that has an equivalent SQL query with that query's result in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starloom.jobs import JOBS, load_equivalent_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_equivalent_sql(job)]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_dir, awkward
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since jobs this small leave most cores idle."""
    source_dirs = {"generated": data_dir, "awkward": awkward}

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, source_dirs[tables]), JOBS[name], source_dirs[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()
