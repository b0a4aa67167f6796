"""Detect and redact credentials, including multi-part ones. Uses only Spark SQL, with no Python UDFs.

A credential has up to three roles: an access *identifier*, a *secret*, and the *endpoint* they grant access to.
Strong patterns are always reported. Weak patterns, such as a user name or a random-looking string, are mostly
harmless alone and are reported only if a complementary part occurs anywhere in the same *scope*: a paragraph or a
``[section]`` of a configuration file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    expr,
    floor,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from starloom.functions.rows import any_of
from starloom.llm.columns import (
    named,
    document_join_key,
    unique_column_name,
    sanitize_text,
)
from starloom.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A detection rule based on a Java regex. Group 1 must capture the credential part and end the match.

    Matches are leftmost and non-overlapping. A match is then dropped if its part is shorter than ``shortest`` or
    does not match ``confirm``. Every match must contain one of the literal ``clues``, which act as a cheap
    prefilter: the regex only runs on texts that contain one. The reported span covers the part, or the full match
    if ``spans_match`` is set.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    shortest: int = 1
    confirm: str = ""
    clues: tuple[str, ...] = ("",)
    spans_match: bool = False


_SERVICE_SCHEMES = "postgres|postgresql|mysql|mariadb|sqlserver|mongodb|srv|rediss?|amqps?|s3a?|s?ftp|ssh|smtps?|ldaps?"
_WORD_START = r"(?<![A-Za-z])"


def _build_assignment_detector(
    kind: str, role: str, name: str, value: str, **options: object
) -> Detector:
    """Build a detector for ``name = value`` or ``name: value``, where either side may be quoted."""
    return Detector(
        kind,
        role,
        rf"""{name}["']?\x20*[:=]\x20*["']?{value}""",
        clues=(":", "="),
        **options,
    )


def _build_url_detector(kind: str, role: str, after_scheme: str) -> Detector:
    return Detector(kind, role, f"://{after_scheme}", clues=("://",))


BASE_DETECTORS = (
    _build_assignment_detector(
        "assign",
        SECRET,
        "(?i:password|passwd|secret|token|api_?key)",
        "([A-Za-z0-9+/_.=-]+)",
        strong=True,
        shortest=6,
        spans_match=True,
    ),
    Detector("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", strong=True, clues=("AKIA",)),
    Detector("hex", SECRET, "([0-9a-f]{24,})", strong=True),
)
DETECTORS = (
    *BASE_DETECTORS,
    _build_assignment_detector(
        "hinted_secret",
        SECRET,
        f"{_WORD_START}(?i:pass|passphrase|pwd?|auth)",
        r"""([^\s"',;&]{4,})""",
    ),
    _build_url_detector("url_password", SECRET, r"[^\s:/@]*+:([^\s/@]++)(?=@)"),
    Detector(
        "opaque_secret",
        SECRET,
        "(?<![A-Za-z0-9+/_.-])([A-Za-z0-9+][A-Za-z0-9+/_-]{29,}+=?=?)",
        confirm="^(?=.*[a-z][A-Z])(?=.*[A-Z][A-Z0-9])(?=.*[0-9][A-Za-z])",
    ),
    _build_assignment_detector(
        "account",
        IDENTIFIER,
        f"{_WORD_START}(?i:user(?:[_ ]?name)?|uid|login|(?:user|client|key)_?id)",
        r"([\w.@+-]+)",
    ),
    _build_url_detector("url_account", IDENTIFIER, r"([^\s:/@]++)(?=:[^\s/@]++@)"),
    _build_url_detector(
        "service_url",
        ENDPOINT,
        rf"(?:[^\s/@]*+@|(?<=(?:{_SERVICE_SCHEMES})://)|(?=(?:api|s3)[.-]|[\w.-]++:\d))([\w.-]++(?::\d++)?)",
    ),
    _build_assignment_detector(
        "host",
        ENDPOINT,
        f"{_WORD_START}(?i:host(?:name)?|server|endpoint)",
        r"(?:https?://)?([\w-]++\.[\w.-]++(?::\d++)?)",
    ),
)

# A blank line, or the line break before a section header.
_SCOPE_BREAK = Detector(
    "scope_break", "", r"(\n)(?=[\x20\t\r]*+(?:\n|\[[\w .-]++\][\x20\t\r]*+\n))"
)
_SPANS_TYPE = (
    "array<struct<kind string, role string, start long, end long, linked boolean>>"
)


def _extract_matches(text: Column, detector: Detector, detector_idx: int) -> Column:
    """Return one struct per match with its relative end offset and part length, in characters and bytes.

    Each offset is measured from the end of the previous match.
    """
    pattern = lit(detector.pattern)
    full_matches, parts = (regexp_extract_all(text, pattern, group) for group in (0, 1))
    matches = arrays_zip(
        split(text, pattern).alias("gap"),
        full_matches.alias("whole"),
        parts.alias("part"),
    )

    def build_match_struct(match: Column) -> Column:
        consumed = concat(match["gap"], match["whole"])
        part = match["part"]
        return struct(
            lit(detector_idx).alias("detector"),
            ((length(part) >= detector.shortest) & part.rlike(detector.confirm)).alias(
                "valid"
            ),
            length(consumed).alias("step"),
            length(part).alias("width"),
            length(match["whole"] if detector.spans_match else part).alias(
                "span_width"
            ),
            octet_length(consumed).alias("byte_step"),
            octet_length(part).alias("byte_width"),
        )

    match_structs = transform(
        F.filter(matches, lambda match: match["whole"].isNotNull()), build_match_struct
    )
    passes_prefilter = any_of(text.contains(literal) for literal in detector.clues)
    return when(
        passes_prefilter & text.rlike(detector.pattern), match_structs
    ).otherwise(array())


def _extract_all_matches(detectors: Sequence[tuple[int, Detector]]) -> Column:
    return concat(
        *[_extract_matches(col("text"), detector, idx) for idx, detector in detectors]
    )


def _locate_spans(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per credential part with its scope and offsets. The rows contain no text or secret values.

    A text with no strong match or candidate secret has nothing to report, so the remaining patterns skip it.
    """
    indexed_detectors = list(enumerate([*detectors, _SCOPE_BREAK]))
    primary_detectors = [
        (idx, detector)
        for idx, detector in indexed_detectors
        if detector.strong or detector.role == SECRET
    ]
    context_detectors = [
        entry for entry in indexed_detectors if entry not in primary_detectors
    ]
    # Emit the matches from a generator (explode) so that Spark does not evaluate them again for the filter.
    candidates = texts.select(
        "*", explode(array(_extract_all_matches(primary_detectors))).alias("leads")
    ).filter(size("leads") > 0)
    matches = candidates.select(
        "key", posexplode(concat("leads", _extract_all_matches(context_detectors)))
    ).distinct()

    running_window = (
        Window.partitionBy("key")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    detector_window = running_window.partitionBy("key", "detector")
    with_offsets = (
        matches.select("key", "pos", "col.*")
        .repartition("key")
        .withColumns(
            {
                "end": F.sum("step").over(detector_window),
                "byte_end": F.sum("byte_step").over(detector_window),
            }
        )
        .withColumns(
            {"start": expr("end - width"), "byte_start": expr("byte_end - byte_width")}
        )
        .withColumn("span_start", expr("end - span_width"))
    )
    is_break = col("detector") == len(detectors)
    with_scope = with_offsets.withColumn(
        "scope", count_if(is_break).over(running_window.orderBy("start", "detector"))
    )
    detector_columns = [
        lit([getattr(detector, field) for detector in detectors])[
            col("detector")
        ].alias(field)
        for field in ("kind", "role", "strong")
    ]
    return with_scope.filter(col("valid") & ~is_break).select(
        "key",
        "scope",
        "span_start",
        "start",
        "detector",
        "end",
        "byte_start",
        "byte_end",
        *detector_columns,
    )


def _flag_linked_in_scope(parts: DataFrame) -> DataFrame:
    """Add ``linked``: whether the part's scope contains a complementary part that does not overlap it.

    Secrets complement identifiers and endpoints, and vice versa. Each part joins to a single aggregate row with
    the minimum end and maximum start of its complements, regardless of the scope's length or match density.
    """
    is_secret = col("role") == SECRET
    complement_bounds = parts.groupBy(
        "key", "scope", (~is_secret).alias("is_secret")
    ).agg(F.min("end").alias("first_end"), F.max("start").alias("last_start"))
    joined = parts.withColumn("is_secret", is_secret).join(
        complement_bounds, ["key", "scope", "is_secret"], "left"
    )
    is_disjoint = (col("first_end") <= col("start")) | (col("last_start") >= col("end"))
    return joined.select(
        *parts.columns, coalesce(is_disjoint, lit(False)).alias("linked")
    )


def _flag_linked_within_distance(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked``: whether the part's scope has a non-overlapping complementary part within ``reach`` characters.

    Secrets complement identifiers and endpoints, and vice versa. This is a binned range join: a part's start is
    compared with the ends of preceding parts, and its end with the starts of following parts. Offsets are collected
    per bin of ``reach`` characters and its two adjacent bins, so each join matches a part to a single row of
    bounded size, regardless of match density.
    """
    is_secret = col("role") == SECRET
    bin_width = max(reach, 1)

    def collect_offsets_by_bin(boundary: str) -> DataFrame:
        bin_idx = floor(col(boundary) / bin_width)
        binned = parts.select(
            "*", explode(sequence(bin_idx - 1, bin_idx + 1)).alias(f"{boundary}_bin")
        )
        complement_key = (~is_secret).alias("is_secret")
        return binned.groupBy("key", "scope", complement_key, f"{boundary}_bin").agg(
            collect_set(boundary).alias(f"{boundary}s")
        )

    joined = parts.withColumns(
        {
            "is_secret": is_secret,
            "end_bin": floor(col("start") / bin_width),
            "start_bin": floor(col("end") / bin_width),
        }
    )
    for boundary in ("end", "start"):
        joined = joined.join(
            collect_offsets_by_bin(boundary),
            ["key", "scope", "is_secret", f"{boundary}_bin"],
            "left",
        )
    has_preceding = exists("ends", lambda end: (col("start") - end).between(0, reach))
    has_following = exists(
        "starts", lambda start: (start - col("end")).between(0, reach)
    )
    return joined.select(
        *parts.columns,
        coalesce(has_preceding | has_following, lit(False)).alias("linked"),
    )


def _find_reportable_spans(
    docs: DataFrame,
    reach: int | None,
    detectors: Sequence[Detector],
    id_column: str,
    text_column: str,
) -> DataFrame:
    texts = docs.select(
        document_join_key(id_column, text_column).alias("key"),
        sanitize_text(text_column).alias("text"),
    )
    parts = materialize(_locate_spans(texts, detectors))
    return (
        _flag_linked_in_scope(parts)
        if reach is None
        else _flag_linked_within_distance(parts, reach)
    ).filter("strong OR linked")


def _join_to_documents(
    docs: DataFrame,
    results: DataFrame,
    result_column: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Left-join ``results`` (one value per key) to the documents.

    The results are materialized first so that Spark decides whether to broadcast them from their written size.
    """
    key_column = unique_column_name(docs, "key")
    materialized = materialize(results.toDF(key_column, result_column))
    return docs.join(
        materialized,
        document_join_key(id_column, text_column) == col(key_column),
        "left",
    ).drop(key_column)


def find_secrets(
    docs: DataFrame,
    reach: int | None = None,
    detectors: Sequence[Detector] = DETECTORS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with ``kind, role, start, end, linked`` for every strong or linked weak match.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by the order of ``detectors``,
    and spans of different kinds may overlap. An ``assign`` span runs from the keyword to the end of the value.
    Parts are linked across their whole scope, or only within ``reach`` characters if it is set.

    Returns one row per input row, including duplicates and null ids. Null or empty texts have no spans, texts of
    any length are scanned in full, and empty input produces empty output.
    """
    parts = _find_reportable_spans(docs, reach, detectors, id_column, text_column)
    span = struct(
        "kind", "role", col("span_start").alias("start"), "end", "linked"
    ).alias("span")
    spans_by_doc = parts.groupBy("key").agg(
        sort_array(collect_list(struct("span_start", "detector", span)))["span"]
    )
    temp_column = unique_column_name(docs, "found")
    spans = coalesce(temp_column, array().cast(_SPANS_TYPE))
    return (
        _join_to_documents(docs, spans_by_doc, temp_column, id_column, text_column)
        .withColumn("spans", spans)
        .drop(temp_column)
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    reach: int | None = None,
    detectors: Sequence[Detector] = DETECTORS,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace every span reported by :func:`find_secrets` with ``mask``, keeping all rows and columns.

    Overlapping or adjacent spans share one mask, and ``length_column`` is updated to the new character count. Rows
    without spans, including those with null text, are unchanged. For assignments, only the value is masked.
    """
    parts = _find_reportable_spans(docs, reach, detectors, id_column, text_column)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("byte_start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev_end = parts.withColumn(
        "covered", F.max("byte_end").over(preceding_window)
    )
    unmasked_range = struct(
        coalesce("covered", lit(0)).alias("start"), col("byte_start").alias("end")
    )
    gaps = sort_array(
        collect_list(
            when(expr("covered IS NULL OR covered < byte_start"), unmasked_range)
        )
    )
    plans = with_prev_end.groupBy("key").agg(
        struct(gaps.alias("gaps"), F.max("byte_end").alias("rest"))
    )

    plan_column = unique_column_name(docs, "plan")
    plan = col(plan_column)

    def apply_mask(data: Column) -> Column:
        # Slicing bytes avoids counting characters from the start, which keeps the cost linear for long texts.
        segments = transform(
            plan["gaps"],
            lambda gap: substr(data, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return array_join(
            array_append(segments, substr(data, plan["rest"] + 1)).cast(
                "array<string>"
            ),
            mask,
        )

    redacted = transform(array(sanitize_text(text_column).cast("binary")), apply_mask)[
        0
    ]
    updates = {text_column: redacted} | (
        {length_column: length(redacted)} if length_column else {}
    )
    conditional_updates = {
        column: when(plan.isNull(), named(column)).otherwise(value)
        for column, value in updates.items()
    }
    return (
        _join_to_documents(docs, plans, plan_column, id_column, text_column)
        .withColumns(conditional_updates)
        .drop(plan_column)
    )
