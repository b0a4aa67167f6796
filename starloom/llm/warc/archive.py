"""Archive and restore pages with payload deduplication."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from starloom.llm.columns import named, sanitize_text
from starloom.llm.warc import source
from starloom.operators.joins import broadcast_if_small, lookup
from starloom.sources import files
from starloom.sources.scratch import materialize

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base32 alphabets of Spark's conv() and RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 of a binary column in uppercase base32, the conventional WARC digest format."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(digits, *_BASE32_DIGITS)


def _generate_record_id(page_id: Column, content_hash: Column, location: str) -> Column:
    """Generate a name-based UUID, so revisits can reference responses without a lookup and retries keep the same id."""
    digest = md5(
        concat_ws("/", lit(location), page_id.cast("string"), F.hex(content_hash))
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages_df: DataFrame, location: str, min_revisit_bytes: int = 0
) -> None:
    """Append a record for each ``page_id, url, html`` row to the archives in ``location``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page id becomes the response and the rest
    become revisits without a payload. Payloads are compared by SHA-256, and only the hashes are aggregated. Pages are
    shuffled only if the duplicate hashes are too many to broadcast, using a join whose partitions Spark can split.

    Null HTML is written as an empty payload, a null url is omitted from the header, and pages are never truncated.
    Rows tied for the largest id all become responses; null ids sort lowest. Other columns are ignored, and an empty
    input produces an empty directory.
    """
    spark = pages_df.sparkSession
    payload = sanitize_text("html").cast("binary")
    payloads_df = pages_df.select(
        named("page_id"), named("url"), payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", unhex(sha2("payload", 256)))
    by_hash = payloads_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates_df = by_hash.agg(
        F.max("page_id").alias("original"), count("*").alias("size")
    ).filter("size > 1")
    originals_df = broadcast_if_small(materialize(duplicates_df.drop("size")))

    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    records_df = lookup(payloads_df, originals_df, ["content"]).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _generate_record_id(col("page_id"), col("content"), location).alias(
            "record_id"
        ),
        make_valid_utf8("url").alias("target_uri"),
        concat(lit("sha1:"), base32_sha1(col("payload"))).alias("payload_digest"),
        when(
            is_revisit, _generate_record_id(col("original"), col("content"), location)
        ).alias("refers_to"),
        when(is_revisit, _SAME_PAYLOAD_PROFILE).alias("profile"),
        col("page_id").cast("string"),
        lit("application/http; msgtype=response").alias("content_type"),
        lit(_HTTP_HEAD).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    source.register(spark)
    records_df.write.format("warc").mode("append").save(
        files.qualify_path(spark, location)
    )


def _payload_to_html(payload: Column) -> Mapping[str, Column]:
    return {"html": payload.cast("string")}


def restore_pages(
    spark: SparkSession,
    location: str,
    derive: Callable[[Column], Mapping[str, Column]] = _payload_to_html,
) -> DataFrame:
    """Return each page's ``page_id, url, record_type, refers_to`` (a page id) and the columns of ``derive(payload)``.

    A revisit inherits the derived values of its response, or nulls if it is missing. Values are derived once per
    response, before the join, so callers that need only digests or extracted text avoid shuffling payloads.
    """
    page_id = col("page_id").try_cast("long")
    derived_columns = derive(col("payload"))
    read = partial(source.read_warc, spark, location)
    base_ddl = "record_type string, record_id string, page_id string"
    headers_df = read(
        "record_type IN ('response', 'revisit')",
        f"{base_ddl}, target_uri string, refers_to string",
    )
    pages_df = headers_df.select(
        page_id,
        col("target_uri").alias("url"),
        "record_type",
        coalesce("refers_to", "record_id").alias("holder"),
    )
    responses_df = read("record_type = 'response'", f"{base_ddl}, payload binary")
    contents_df = responses_df.select(
        col("record_id").alias("holder"),
        page_id.alias("original"),
        struct(*[value.alias(name) for name, value in derived_columns.items()]).alias(
            "derived"
        ),
    )
    refers_to = when(col("record_type") == "revisit", col("original")).alias(
        "refers_to"
    )
    restored_df = lookup(pages_df, contents_df.distinct(), ["holder"])
    return restored_df.select("page_id", "url", "record_type", refers_to, "derived.*")
