"""Test CSV ingestion against a character-by-character reference parser."""

from __future__ import annotations

import csv
from datetime import datetime
from decimal import Decimal

from starloom.plans.loading.ingest import (
    INGESTED_POSTINGS,
    QUARANTINED_LINES,
    posting_csv_ingest,
)
from starloom.sources.raw import JOB_POSTINGS, POSTING_LINES
from tests.support import add_source_file, query, collect_sorted_rows, write_sources

VALID_FIELDS = [
    "7",
    "-1",
    "Cook",
    "Chef",
    "Here",
    "via",
    "Full",
    "TRUE",
    "North",
    "2023-03-14 17:05:00",
] + [""] * 6


def make_csv_line(**overrides: str) -> str:
    return ",".join(
        {**dict(zip(JOB_POSTINGS.columns, VALID_FIELDS)), **overrides}.values()
    )


# Synthetic lines grouped by expected status. Most are deliberately malformed.
LINES_BY_STATUS = {
    "ok": [
        make_csv_line(),
        make_csv_line(
            job_title='"a ""b"", c\nd"',
            job_location='""',
            job_via="back\\",
            job_country=" padded ",
        ),
        make_csv_line(
            job_title='""""',
            job_id='"-9223372036854775808"',
            company_id="000000000000000000000012",
        ),
        make_csv_line(job_title='"' + 'x"",' * 20_000 + '"'),
        make_csv_line(
            salary_year_avg="-1234567890123456.78",
            salary_hour_avg="0.5",
            job_posted_date="2024-02-29 00:00:00",
        ),
    ],
    "bad_shape": [
        *(
            None,
            "",
            make_csv_line() + ",",
            make_csv_line()[:-1],
            make_csv_line() + ',"open',
        ),
        *[
            make_csv_line(job_title=text)
            for text in ['5" disk', '"open', '"shut"x', ' "late"']
        ],
    ],
    "bad_value": [
        *[
            make_csv_line(job_id=text)
            for text in ["", '""', "+7", " 7", "7\n", "7.0", "٧", "9223372036854775808"]
        ],
        *[make_csv_line(job_work_from_home=text) for text in ["t", "1", "falſe"]],
        *[
            make_csv_line(salary_year_avg=text)
            for text in ["1.", ".5", "1.234", "1e3", "12345678901234567"]
        ],
        *[
            make_csv_line(job_posted_date=f"2023-{text}")
            for text in ["02-29 00:00:00", "03-14 24:00:00", "03-14T17:05:00"]
        ],
        *[
            make_csv_line(job_posted_date=text)
            for text in ["2023-03-14", "2023-03-14 17:05:60", "0000-01-01 00:00:00"]
        ],
    ],
}


def split_csv_fields(text: str) -> list[str] | None:
    """Split a CSV line into unquoted values, or return None if any field is incorrectly quoted."""
    fields, in_quotes = [""], False
    for character in text:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    values = [
        next(csv.reader([field]))[0] if field.startswith('"') else field
        for field in fields
    ]
    requoted = [
        '"' + value.replace('"', '""') + '"' if '"' in field else value
        for field, value in zip(fields, values)
    ]
    return values if requoted == fields else None


def cast_field(text: str, sql_type: str) -> object:
    if sql_type == "string":
        return text
    if sql_type == "boolean":
        return bool(["false", "true"].index(text.lower()))
    if sql_type == "timestamp_ntz":
        value = datetime.fromisoformat(text)
        is_valid = f"{value:%Y-%m-%d %H:%M:%S}" == text
    else:
        integer_part, *fractional_parts = parts = text.removeprefix("-").split(".")
        if (
            not all(part.isascii() and part.isdigit() for part in parts)
            or len(fractional_parts) > 1
        ):
            raise ValueError(text)
        value = int(text) if sql_type == "bigint" else Decimal(text)
        is_valid = (
            -(2**63) <= value < 2**63
            if sql_type == "bigint"
            else len(integer_part) <= 16 and len("".join(fractional_parts)) <= 2
        )
    if not is_valid:
        raise ValueError(text)
    return value


def parse_csv_line(text: str | None) -> tuple:
    fields = split_csv_fields(text or "") or []
    if len(fields) != len(VALID_FIELDS):
        return "bad_shape", *[None] * len(VALID_FIELDS)
    try:
        values = [
            cast_field(field, sql_type) if field else None
            for field, sql_type in zip(fields, JOB_POSTINGS.columns.values())
        ]
        return "ok", cast_field(fields[0], "bigint"), *values[1:]
    except ValueError:
        return "bad_value", *[None] * len(VALID_FIELDS)


def test_generated_lines_match_reference_parser(spark, data_dir):
    lines = query(
        data_dir, "SELECT line_id, csv_line FROM posting_lines ORDER BY line_id"
    )
    expected = [
        (line_id, *parse_csv_line(text))
        for line_id, text in lines
        if not (text or "").startswith("job_id,")
    ]
    assert collect_sorted_rows(posting_csv_ingest(spark, data_dir)) == expected


def test_edge_case_lines_are_ingested_or_quarantined_exactly_once(
    spark, tmp_path, warehouse
):
    cases = list(
        enumerate(
            (status, text)
            for status, texts in LINES_BY_STATUS.items()
            for text in texts
        )
    )
    rows = [
        {"line_id": line_id, "file_name": "a.csv", "csv_line": text}
        for line_id, (_, text) in cases
    ]
    header = {
        "line_id": -1,
        "file_name": "a.csv",
        "csv_line": ",".join(JOB_POSTINGS.columns),
    }
    source_dir = write_sources(tmp_path / "raw", posting_lines=[header, *rows[::2]])
    posting_csv_ingest(spark, source_dir, warehouse.location)
    add_source_file(source_dir, POSTING_LINES, rows[1::2])
    posting_csv_ingest(spark, source_dir, warehouse.location)
    result = posting_csv_ingest(spark, source_dir, warehouse.location)

    assert warehouse.latest().number == 2
    assert collect_sorted_rows(result, "line_id", "status") == [
        (line_id, status) for line_id, (status, _) in cases
    ]
    assert collect_sorted_rows(result) == [
        (line_id, *parse_csv_line(text)) for line_id, (_, text) in cases
    ]
    assert warehouse.read(INGESTED_POSTINGS).count() == len(LINES_BY_STATUS["ok"])
    assert collect_sorted_rows(warehouse.read(QUARANTINED_LINES)) == [
        (line_id, "a.csv", text, status)
        for line_id, (status, text) in cases
        if status != "ok"
    ]
