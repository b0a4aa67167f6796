"""Test secret detection against a Python regex reference. All credentials here are fake test data."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from starloom.llm.queries import secret_spans
from starloom.llm.secrets import find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    read_parquet_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import nulls_last, collect_sorted_rows

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
OPAQUE = "madeUP4theTEST/notAreal0Key+atAll9zzzzzz"
BASELINE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def build_baseline_report(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            BASELINE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        doc_id,
        *(sum(span[2] == kind for span in spans) for kind in BASELINE_RULES),
        sha256(serialized.encode()).hexdigest(),
    )


def test_baseline_spans_match_regex_reference(spark, data_dir, tmp_path):
    rng = random.Random(3)
    fragments = [
        "ToKeN",
        "api_key",
        "apikey",
        "paſſword",
        "=",
        ": ",
        " ",
        '"',
        "abc",
        "\n",
        "é\U0001f9ea",
        "AKIA",
    ]
    fragments += [ACCESS, ACCESS[:-1], HEX[:24], HEX[:23], "token=", "secret:ab"]
    random_docs = [(-n, "".join(rng.choices(fragments, k=25))) for n in range(1, 400)]
    dense_doc = (5000, f"é token={HEX} user=me\n" * 20_000)
    rows = [
        *read_parquet_rows(data_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCUMENTS,
        *random_docs,
        *random_docs[:5],
        dense_doc,
        (None, HEX),
    ]
    report = collect_sorted_rows(
        secret_spans(spark, write_corpus(tmp_path, documents=rows))
    )
    assert [row[:5] for row in report] == sorted(
        (build_baseline_report(*row) for row in rows), key=nulls_last
    )
    for *_, digest, spans in report:
        baseline_spans = [
            span
            for span in spans.split(",")
            if span.partition(":")[0] in BASELINE_RULES
        ]
        assert sha256(",".join(baseline_spans).encode()).hexdigest() == digest


def test_assignment_span_covers_keyword_and_value(spark, tmp_path):
    # The assigned token is fake.
    report = secret_spans(
        spark, write_corpus(tmp_path, documents=[(1, f'é token = "{HEX}"')])
    )
    spans = "assign:2:43,hex:11:43"
    assert collect_sorted_rows(report) == [
        (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans)
    ]


LINKING_CASES = {
    f"just {OPAQUE} alone": [],
    "user: alice, host=db.example.org": [],
    f"see https://example.org/watch and {OPAQUE}": [],
    f"{ACCESS} {OPAQUE}": [("access", ACCESS, True), ("opaque_secret", OPAQUE, True)],
    f"{ACCESS}\n \n{OPAQUE}": [("access", ACCESS, False)],
    "[one]\nuser = alice\n[two]\npwd = tulip": [],
    "user=alice"
    + " " * 196
    + "pwd=tulip": [("account", "alice", True), ("hinted_secret", "tulip", True)],
    "user=alice"
    + " " * 197
    + "pwd=tulip": [("account", "alice", True), ("hinted_secret", "tulip", True)],
    "pwd=tulip; Server=db.example.org:1433": [
        ("hinted_secret", "tulip", True),
        ("host", "db.example.org:1433", True),
    ],
    "é postgres://bob:tulip@db.example.org/shop": [
        ("url_account", "bob", True),
        ("url_password", "tulip", True),
        ("service_url", "db.example.org", True),
    ],
    f"https://api.example.org {HEX}": [
        ("service_url", "api.example.org", True),
        ("hex", HEX, True),
    ],
}


def test_weak_matches_are_reported_only_when_linked(spark):
    scanned_df = find_secrets(
        with_conflicting_columns(make_df(spark, "documents", enumerate(LINKING_CASES)))
    )
    actual = {
        row.text: [(s.kind, row.text[s.start : s.end], s.linked) for s in row.spans]
        for row in scanned_df.collect()
    }
    assert actual == LINKING_CASES
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        scanned_df._jdf.queryExecution().toString(),
    )


def test_links_secret_key_to_access_key_id_across_long_token(spark):
    # Build a fake credentials file.
    def make_credentials(
        access_key_id: str, token: str, secret_key: str, step: int
    ) -> str:
        lines = [
            f"aws_access_key_id = {access_key_id}",
            f"aws_session_token = {token}",
            f"aws_secret_access_key = {secret_key}",
        ]
        return "\n".join(
            ["[profile one]", *lines[::step], "[profile two]", f"build = {OPAQUE}"]
        )

    cases = [(length, step) for length in (600, 50_000) for step in (1, -1)]
    docs = make_df(
        spark,
        "documents",
        enumerate(
            make_credentials(ACCESS, "z" * length, OPAQUE, step)
            for length, step in cases
        ),
    )
    masked = [make_credentials("#", "#", "#", step) for _, step in cases]
    assert collect_sorted_rows(
        redact_secrets(docs, mask="#"), "doc_id", "text"
    ) == list(enumerate(masked))
    for row in find_secrets(docs).collect():
        assert [span.start for span in row.spans if span.kind == "opaque_secret"] == [
            row.text.index(OPAQUE)
        ]


def test_explicit_reach_limits_link_distance(spark):
    # The login is fake.
    docs = make_df(
        spark,
        "documents",
        [(gap, "user=alice" + " " * gap + "pwd=tulip") for gap in (196, 197)],
    )
    actual = {
        row.doc_id: [span.kind for span in row.spans]
        for row in find_secrets(docs, reach=200).collect()
    }
    assert actual == {196: ["account", "hinted_secret"], 197: []}


def test_redaction_masks_only_detected_spans(spark):
    cases = [
        (f'é\U0001f9ea token = "{HEX}" ü', 'é\U0001f9ea token = "#" ü'),
        (f"{HEX} and token=x{HEX}y{HEX}z, {ACCESS}", "# and token=#, #"),
        ("mysql://bob:tülip@db.example.org", "mysql://#:#@#"),
    ]
    secret_rows = [(None, text) for text, _ in cases] * 2
    docs = with_conflicting_columns(
        make_df(spark, "documents", [*EDGE_CASE_DOCUMENTS, *secret_rows])
    )
    redacted_df = redact_secrets(docs, mask="#")
    assert redacted_df.dtypes == docs.dtypes
    expected = [*EDGE_CASE_DOCUMENTS, *[(None, masked) for _, masked in cases] * 2]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sorted(
        expected, key=nulls_last
    )
