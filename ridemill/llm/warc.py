"""Store web pages as WARC 1.1 archives with payload deduplication."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.llm.blocks import to_valid_utf8
from ridemill.llm.warc_members import normalise_archives, read_index, read_records
from ridemill.operators.joins import join_lookup
from ridemill.sources.files import OwnPath
from ridemill.sources.scratch import get_shared_folder

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_RECORDS_PER_FILE = 50_000

# The base32 alphabets used by Spark's `conv` and by RFC 4648.
SPARK_DIGITS = string.digits + string.ascii_uppercase[:22]
BASE32_DIGITS = string.ascii_uppercase + "234567"


def sha1_hex_to_base32(hex_col: str) -> Column:
    """Convert a hex SHA-1 digest to uppercase base32, encoding every ten hex digits as eight."""
    parts = (
        F.conv(F.substring(hex_col, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(part, 8, "0") for part in parts))
    return F.translate(digits, SPARK_DIGITS, BASE32_DIGITS)


def _build_record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    digest = F.md5(F.concat_ws(" ", "sha1", F.col(page_id_col).cast("string")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(v).cast("string"))
        for name, v in fields.items()
    )
    return F.concat_ws(CRLF, F.lit(first_line), *lines, F.lit(CRLF))


def _add_original_page_id(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`: the page id that a revisit refers to, or null for a response."""
    payloads = pages.select("page_id", "url", to_valid_utf8("html").alias("payload"))
    payloads = payloads.withColumns(
        {"sha1": F.sha1("payload"), "bytes": F.octet_length("payload")}
    )
    duplicates = (
        payloads.groupBy("sha1")
        .agg(
            F.max("page_id").alias("original"),
            F.count("*").alias("n"),
            F.max("bytes").alias("b"),
        )
        .filter((F.col("n") > 1) & (F.col("b") >= min_revisit_bytes))
        .select("sha1", "original")
    )
    joined = join_lookup(payloads, duplicates, ["sha1"], "left")
    return joined.withColumn("original", F.nullif("original", "page_id"))


def write_single_stream_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write the records for `archive_pages` to a new folder, as one gzip stream per file."""
    is_revisit = F.isnotnull("original")
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("bytes"),
    }
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    uri = F.col("url").cast("string")
    for unsafe_char in " \t\r\n":
        uri = F.replace(uri, F.lit(unsafe_char), F.lit(f"%{ord(unsafe_char):02X}"))
    warc_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": F.coalesce(uri, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_hex_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id("original")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("original"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length("block"),
    }
    records = (
        _add_original_page_id(pages, min_revisit_bytes)
        .withColumn(
            "block", F.concat(_format_header("HTTP/1.1 200 OK", http_headers), body)
        )
        .select(F.concat(_format_header("WARC/1.1", warc_headers), "block"))
    )
    options = {
        "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
        "zlib.compress.level": "BEST_SPEED",
    }
    records.write.options(**options).text(folder, compression="gzip", lineSep=2 * CRLF)


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one WARC record per row (page_id, url, html) to a new folder of indexed archives.

    Spark's text writer stages single-stream gzip files in the shared folder, then
    `normalise_archives` rewrites them and its summary is returned. Among identical payloads of at
    least `min_revisit_bytes`, the page with the largest id is stored as the response and the
    others as revisits without a body.

    Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Whitespace in URLs is
    percent-encoded. Duplicate rows produce identical records. A null id is never referenced, so
    identical payloads that all lack an id are all stored as responses. Payloads are never
    truncated, other columns are ignored, and empty input produces a folder with no records.
    """
    spark = pages.sparkSession
    with OwnPath(spark, get_shared_folder(spark), "warc-") as staging:
        write_single_stream_archives(
            pages, staging.path, captured_at or datetime.now(UTC), min_revisit_bytes
        )
        return normalise_archives(spark, staging.path, folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder of normalised archives.

    Returns `page_id`, `url`, `record_type`, `refers_to`, `payload`, `payload_bytes` and
    `payload_digest`. A response's size and digest are computed from the bytes read. A revisit has
    a null payload, and its headers supply the size and digest of the referenced page.
    """
    index = read_index(spark, folder).filter("record_type IN ('response', 'revisit')")
    headers, block = F.col("headers"), F.col("block")
    # Latin-1 uses one byte per character, so the HTTP header length gives the payload offset.
    http_header = F.substring_index(F.decode(block, "ISO-8859-1"), 2 * CRLF, 1)
    http_body = F.substr(block, F.length("http") + len(2 * CRLF) + 1)
    declared_bytes = F.regexp_extract(
        "http", r"(?im)^Content-Length: *(\d+)", 1
    ).try_cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return (
        read_records(index)
        .withColumn("http", http_header)
        .withColumn("payload", F.when(headers["warc-type"] == "response", http_body))
        .withColumn("sha1", F.sha1("payload"))
        .select(
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
            "payload",
            F.coalesce(F.length("payload"), declared_bytes).alias("payload_bytes"),
            F.coalesce(sha1_hex_to_base32("sha1"), declared_digest).alias(
                "payload_digest"
            ),
        )
    )
