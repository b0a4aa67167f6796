from __future__ import annotations

import pytest

from starloom.cli import main
from starloom.jobs import JOBS
from starloom.sources.raw import FEED_SKILLS, POSTING_FEED
from tests.support import (
    add_source_file,
    make_delivery,
    links,
    make_posting,
    collect_sorted_rows,
)


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_prints_result_and_rejects_warehouse_for_read_only_job(
    spark, example, capsys
):
    main(["run", "channel_dimension", "--source", example])
    assert "via Board" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="stores nothing"):
        main(
            ["run", "channel_dimension", "--source", example, "--warehouse", "anywhere"]
        )


def test_schema_mismatch_exits_with_error_message(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/companies.parquet")
    with pytest.raises(SystemExit, match="company_id should be bigint but is missing"):
        main(["run", "company_dimension", "--source", str(tmp_path)])


def test_missing_table_exits_without_traceback(spark, warehouse):
    with pytest.raises(SystemExit, match="has no table"):
        main(["audit", "--warehouse", warehouse.location])
    with pytest.raises(SystemExit, match="only a repaired star"):
        main(["flatten", "--warehouse", warehouse.location])


def test_warehouse_lifecycle_end_to_end(spark, example, warehouse, tmp_path_factory):
    def run_cli(*args: str) -> list[tuple]:
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        main([*args, "--warehouse", warehouse.location, "--output", output_path])
        return collect_sorted_rows(spark.read.parquet(output_path))

    assert {row_count for _, row_count in run_cli("create")} == {0}
    window_args = [
        "--first-day",
        "2023-03-01",
        "--last-day",
        "2023-03-31",
        "--whole-last-day",
    ]
    assert ("job_postings_fact", 6, 4, 1) in run_cli(
        "build", "--source", example, *window_args
    )

    in_window = make_posting(30, "2023-03-31 12:00", job_country="Lemuria")
    out_of_window = make_posting(31, "2023-04-01")
    add_source_file(
        example,
        POSTING_FEED,
        [
            make_delivery(1, "2023-04-02", in_window),
            make_delivery(2, "2023-04-02", out_of_window),
        ],
    )
    add_source_file(example, FEED_SKILLS, links({1: [1, 2]}, owner="delivery_id"))
    assert {("job_postings_fact", 5), ("skills_job_dim", 4)} <= set(
        run_cli("merge", "--source", example)
    )

    assert ("row_count", "date_posted_dim", 32) in run_cli("audit")
    assert run_cli("drill", "1", "--by-country") == [("Arcadia", 2), ("Lemuria", 1)]
    assert [row[1:3] for row in run_cli("drill", "1")] == [
        (job_id, "Example Ltd") for job_id in (3, 4, 30)
    ]
    assert run_cli(
        "sql", "SELECT job_id FROM job_postings_fact WHERE NOT original_posting"
    ) == [(4,)]
