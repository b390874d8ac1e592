"""A web archive that stores each distinct payload once.

The archive is two tables in one folder: ``payloads`` holds the bytes under their
SHA-256, ``records`` holds the exact WARC and HTTP header bytes of every capture
with the digest of its payload.  Joining them gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
NO_DATE = "1970-01-01T00:00:00Z"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in the upper-case base32 that WARC digests use."""
    digest = F.sha1(data)
    groups = [F.conv(F.substring(digest, 1 + 10 * g, 10), 16, 10).cast("long") for g in range(4)]
    return F.concat(*[
        F.substring(F.lit(BASE32), F.shiftright(group, 35 - 5 * i).bitwiseAND(31).cast("int") + 1, F.lit(1))
        for group in groups for i in range(8)])


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column, row: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"),
                    row.cast("string"), F.lit(">"))


def write_archive(spark: SparkSession, pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                  date: str = NO_DATE) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the html in UTF-8; null is empty.  Of the records whose equal payloads
    have at least ``min_revisit_bytes`` bytes, the one with the smallest page_id (null ids
    last, then the smallest url) is a response and the others revisit it.  Smaller payloads
    are all responses.  Of identical rows, one is the response.  Line breaks in a url are
    percent-encoded.  Other columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    source = pages.select(F.col("page_id").cast("long").alias("page_id"),
                          F.regexp_replace(F.regexp_replace(F.col("url").cast("string"), "\r", "%0D"),
                                           "\n", "%0A").alias("url"), payload.alias("payload"))
    addressed = source.withColumn("sha256", F.sha2("payload", 256))
    # Equal payloads combine before the shuffle, so a page copied a million times moves once
    # from each task.
    (addressed.groupBy("sha256").agg(F.first("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))

    (addressed.select("page_id", "url", "sha256", sha1_base32(F.col("payload")).alias("sha1"),
                      F.length("payload").cast("long").alias("bytes"),
                      F.monotonically_increasing_id().alias("row"))
     .write.option("compression", "zstd").parquet(f"{folder}/captures"))
    captures = spark.read.parquet(f"{folder}/captures")
    order = F.struct(F.col("page_id").isNull(), "page_id", "url", "row")
    first = captures.groupBy("sha256").agg(F.min(order).alias("first"))
    joined = captures.join(first, "sha256")
    revisit = (F.col("row") != F.col("first.row")) & (F.col("bytes") >= min_revisit_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    content = F.length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"), F.col("row"))),
        _line("WARC-Date", F.lit(date)), _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _line("WARC-Refers-To", F.when(revisit, _record_id(F.col("first.page_id"), F.col("first.row")))),
        _line("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", content.cast("string")), F.lit("\r\n"))
    (joined.withColumn("http", http)
     .select("sha256", F.encode(header, "UTF-8").alias("warc_header"),
             F.encode("http", "UTF-8").alias("http_header"))
     .write.option("compression", "zstd").parquet(f"{folder}/records"))


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads; reading one whose bytes don't match its digest fails."""
    sound = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "sha256")).cast("binary"))
    return spark.read.parquet(f"{folder}/payloads").select("sha256", sound.alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture's header fields with facts taken from its stored payload: ``page_id``,
    ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest``.
    Fails if a header's digest and the payload disagree."""
    text = F.decode("warc_header", "UTF-8")

    def field(name: str, pattern: str = "([^\r]*)") -> Column:
        found = F.regexp_extract(text, f"\r\n{name}: {pattern}\r\n", 1)
        return F.when(found != "", found)

    records = spark.read.parquet(f"{folder}/records").select(
        "sha256", field("WARC-Record-ID", "<urn:record:(-?[0-9]*):[0-9]+>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:record:(-?[0-9]*):[0-9]+>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]*)").alias("stated"))
    facts = _payloads(spark, folder).select("sha256", F.length("payload").cast("long").alias("payload_bytes"),
                                            sha1_base32(F.col("payload")).alias("payload_digest"))
    checked = F.when(F.col("stated") == F.col("payload_digest"), F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("digest mismatch in record of page "), F.col("page_id").cast("string"))))
    return records.join(facts, "sha256").select(
        "page_id", "url", "payload_bytes", checked.alias("payload_digest"), "record_type", "refers_to")


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """``record``: the bytes of every original WARC record, payloads put back in responses;
    ``payload``: what the capture returned, for revisits too."""
    records = spark.read.parquet(f"{folder}/records")
    is_response = F.decode("warc_header", "UTF-8").contains("\r\nWARC-Type: response\r\n")
    return records.join(_payloads(spark, folder), "sha256").select(
        F.concat("warc_header", "http_header", F.when(is_response, F.col("payload")).otherwise(F.lit(b"")),
                 F.lit(b"\r\n\r\n")).alias("record"), "payload")
