"""Test lossless WARC round trips, compatibility with other writers, and predicate pushdown."""

from __future__ import annotations

import gzip
import io
import random
import zlib
from base64 import b32encode
from functools import partial
from hashlib import sha1

import pyarrow as pa
import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.llm.queries import warc_round_trip
from starloom.llm.warc import records, source
from starloom.llm.warc.archive import archive_pages, restore_pages
from starloom.llm.warc.bodies import decode_body
from starloom.operators import joins
from tests.llm.support import (
    LONG_TEXT,
    make_df,
    read_parquet_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import nulls_last, collect_sorted_rows

# A synthetic page and URL that mimic WARC syntax.
FORGED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\n\né"
EDGE_CASE_PAGES = [
    (-1, None, None),
    (-2, "http://example.org/", ""),
    (-3, "http://example.org/\r\nWARC-Type: revisit", FORGED_WARC_RECORD),
    (-4, "u", LONG_TEXT),
    *[(page_id, "u", "same") for page_id in (-7, -6, -5, -5, None)],
]


def make_warc_record(record_type: str, payload: bytes) -> bytes:
    return records.serialize_record(
        {"WARC-Type": record_type, "WARC-IP-Address": "192.0.2.1"}, None, payload
    )


def test_round_trips_generated_and_edge_case_pages(spark, data_dir, tmp_path):
    rows = [
        *read_parquet_rows(data_dir, "pages", "page_id", "url", "html"),
        *EDGE_CASE_PAGES,
    ]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    report = warc_round_trip(
        spark, write_corpus(tmp_path, pages=rows), str(tmp_path / "an archive")
    )
    assert collect_sorted_rows(report) == sorted(expected, key=nulls_last)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "an archive").iterdir()
    )
    assert decompressed.count(b"\r\n\r\nsame\r\n\r\n") == 2


def test_small_payloads_are_not_deduplicated_and_join_works_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    rows = [
        (1, "a", "tiny"),
        (2, "b", "tiny"),
        (3, "c", FORGED_WARC_RECORD),
        (4, None, FORGED_WARC_RECORD),
    ]
    archive_pages(
        with_conflicting_columns(make_df(spark, "pages", rows)),
        str(tmp_path),
        min_revisit_bytes=5,
    )
    restored = collect_sorted_rows(
        restore_pages(spark, str(tmp_path)), "page_id", "url", "html", "refers_to"
    )
    assert restored == [(*row, 4 if row[0] == 3 else None) for row in rows]


ARCHIVE_ENCODERS = {
    "plain": b"".join,
    "one member": lambda raw_records: gzip.compress(b"".join(raw_records)),
    "a member each": lambda raw_records: b"".join(map(gzip.compress, raw_records)),
    "with skip lengths": lambda raw_records: b"".join(
        records.gzip_member(record, 4) for record in raw_records
    ),
}


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
def test_filters_records_and_detects_truncation_in_every_archive_encoding(packing):
    rng = random.Random(1)
    payloads = [
        rng.randbytes(size) for size in (0, 0, 900, 1020, 5000, 3_000_000, 1, 70_000)
    ] + [b"a" * 99_999] * 2
    content = ARCHIVE_ENCODERS[packing](
        [make_warc_record("ab"[i % 2], payload) for i, payload in enumerate(payloads)]
    )

    def read_blocks(data: bytes, record_type: str) -> list[bytes]:
        matches = records.read_records(
            io.BytesIO(data),
            lambda fields: fields["warc-type"] == record_type,
            with_blocks=True,
        )
        return [block for _, block in matches]

    assert (read_blocks(content, "a"), read_blocks(content, "b")) == (
        payloads[::2],
        payloads[1::2],
    )
    for record_type in "ab":
        with pytest.raises(records.CorruptArchiveError):
            read_blocks(content[:-30], record_type)


def test_header_predicates_skip_decoding_of_excluded_payloads(spark, tmp_path):
    # The middle of this record's compressed payload is corrupted on purpose.
    corrupt_member = bytearray(
        records.gzip_member(
            make_warc_record("request", random.Random(1).randbytes(50_000)), 4
        )
    )
    corrupt_member[20_000:40_000] = bytes(20_000)
    valid_members = [
        records.gzip_member(make_warc_record(record_type, record_type.encode()), 4)
        for record_type in ("response", "metadata")
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        valid_members[0] + corrupt_member + valid_members[1]
    )
    (tmp_path / "_unfinished.warc.gz").write_bytes(valid_members[0])

    schema = (
        "record_type string, warc_ip_address string, target_uri string, payload binary"
    )
    load = partial(source.read_warc, spark, str(tmp_path), schema=schema)
    predicate = "record_type != 'request' AND warc_ip_address LIKE '192.%' AND target_uri IS NULL AND length(payload) > 1"
    assert collect_sorted_rows(load(where=predicate), "payload") == [
        (b"metadata",),
        (b"response",),
    ]
    assert collect_sorted_rows(load(onCorruption="stop"), "record_type") == [
        ("response",)
    ]
    with pytest.raises(Exception, match="a.warc.gz"):
        load().collect()


def test_dataframe_is_reusable_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("request", b"1") + make_warc_record("response", b"22")
    )
    prefiltered_df = source.read_warc(spark, str(tmp_path), where="content_length > 0")
    for archive_df in (prefiltered_df, spark.read.format("warc").load(str(tmp_path))):
        assert collect_sorted_rows(
            archive_df.filter("content_length > 1"), "record_type"
        ) == [("response",)]
        assert collect_sorted_rows(archive_df, "record_type") == [
            ("request",),
            ("response",),
        ]
        union_df = archive_df.filter("record_type = 'request'").union(
            archive_df.filter("record_type IN ('response', NULL)")
        )
        assert collect_sorted_rows(union_df, "payload") == [(b"1",), (b"22",)]


def test_data_source_registration_is_thread_safe(spark):
    session = spark.newSession()
    run_concurrently(session, *[partial(source.register, session)] * 8)


def test_files_are_planned_into_partitions_by_size(tmp_path):
    for name, size in {
        "a.warc": 60,
        "b.warc.gz": 30,
        "c.warc": 500,
        "d.warc": 1,
        "notes.txt": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    options = {"path": str(tmp_path), "partitionBytes": "100", "pushdown": "true"}
    reader = source.WarcReader(StructType().add("payload", "binary"), options)
    assert [len(partition.parts) for partition in reader.partitions()] == [2, 1, 1]
    payload_filter = datasource.IsNotNull(("payload",))
    assert list(
        reader.pushFilters(
            [datasource.EqualTo(("record_type",), "response"), payload_filter]
        )
    ) == [payload_filter]


def read_blocks_by_split(
    content: bytes, split_size: int, with_blocks: bool = True
) -> list[list[bytes]]:
    splits = [
        range(start, min(start + split_size, len(content)))
        for start in range(0, len(content), split_size)
    ]
    return [
        [
            block
            for _, block in records.read_records(
                io.BytesIO(content), bool, with_blocks, split
            )
        ]
        for split in splits
    ]


@pytest.mark.parametrize("step", [1, 97, 2500])
@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
def test_file_splits_yield_each_record_exactly_once(packing, step):
    rng = random.Random(2)
    payloads = [
        rng.randbytes(size) + b"\x1f\x8b\x08" * (size % 2)
        for size in (0, 0, 901, 20, 3001, 1, 700)
    ]
    blocks_by_split = read_blocks_by_split(
        ARCHIVE_ENCODERS[packing](
            [make_warc_record("a", payload) for payload in payloads]
        ),
        step,
    )
    assert sum(blocks_by_split, []) == payloads
    assert (blocks_by_split[0] == payloads) == (packing == "one member")


@pytest.mark.parametrize("with_blocks", [True, False])
@pytest.mark.parametrize("pack", [bytes, partial(records.gzip_member, level=0)])
def test_detects_split_boundary_inside_nested_archive(pack, with_blocks):
    nested_archive = b"".join(
        pack(make_warc_record("inner", b"x" * 200)) for _ in range(5)
    )
    with pytest.raises(records.CorruptArchiveError, match="ends inside"):
        read_blocks_by_split(
            pack(make_warc_record("outer", nested_archive)), 400, with_blocks
        )


def encode_chunked(data: bytes) -> bytes:
    chunks = [data[start : start + 30] for start in range(0, len(data), 30)]
    return b"".join(
        b"%X;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


BODY = b"<p>12\r\nab</p>" * 40
ENCODED_BODIES = {
    b"Transfer-Encoding: chunked": encode_chunked(BODY),
    b"transfer-encoding: Chunked\r\nContent-Encoding: gzip": encode_chunked(
        gzip.compress(BODY)
    ),
    b"Content-Encoding: deflate": zlib.compress(BODY),
    b"Content-Encoding: identity, deflate": zlib.compress(BODY)[2:-4],
    b"Content-Encoding: br, zstd": pa.compress(
        pa.compress(BODY, "brotli"), "zstd", asbytes=True
    ),
}


@pytest.mark.parametrize("head", ENCODED_BODIES)
def test_decode_body_returns_complete_body_or_none(head):
    assert decode_body(head, ENCODED_BODIES[head], len(BODY)) == BODY
    assert decode_body(head, ENCODED_BODIES[head][:-9], len(BODY)) is None
    assert decode_body(head, ENCODED_BODIES[head], len(BODY) - 1) == (
        None if b"Content" in head else BODY
    )
    assert decode_body(head, b"", 0) == b""


def test_unencoded_payloads_pass_through_and_unknown_encodings_return_none():
    headers = [
        None,
        b"X-Original-Content-Encoding: gzip",
        b"Transfer-Encoding: chunked",
        b"Content-Encoding: other",
    ]
    assert [decode_body(header, BODY, 0) for header in headers] == [
        BODY,
        BODY,
        BODY,
        None,
    ]


def test_splits_large_file_across_tasks_and_decodes_bodies(spark, tmp_path):
    fields = {"WARC-Type": "response", "Content-Type": "application/http"}
    responses = [
        records.serialize_record(fields, b"HTTP/1.1 200 OK\r\n" + headers, encoded)
        for headers, encoded in ENCODED_BODIES.items()
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        ARCHIVE_ENCODERS["a member each"](
            [*responses, make_warc_record("request", b"")] * 4
        )
    )
    predicate = "record_type = 'response'"
    schema = "record_type string, body binary"
    responses_df = source.read_warc(
        spark, str(tmp_path), predicate, schema, splitFiles=True, partitionBytes=1000
    )
    rows = collect_sorted_rows(
        responses_df.selectExpr("body", "spark_partition_id() AS task")
    )
    assert [body for body, _ in rows] == [BODY] * 20 and len(
        {task for _, task in rows}
    ) > 3
    with pytest.raises(ValueError, match="wrong cut"):
        source.WarcReader(
            StructType(),
            {"path": str(tmp_path), "splitFiles": "true", "onCorruption": "stop"},
        )
