"""A content-addressed archive of web pages.

``payloads`` holds the bytes of each distinct page once, under their SHA-256 digest. ``records`` holds the
exact header of one WARC record per page. A record is its header, its payload if it is a response, and two
line ends, so a join of the two tables gives the original records back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
END = "\r\n\r\n"
#: What a revisit record must name to say that its payload equals an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digits of base 32 as SQL writes them, and as record digests do.
BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32: five hexadecimal digits are four of these."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), *BASE_32)


def _name(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, written: datetime | None = None) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in the new folder ``path``, with ``written`` (default: now) as their date.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest id is the response and
    the others revisit it; shorter payloads are always responses. Null html is an empty payload. Pages with
    equal ids are taken as repeats of one page; a page without an id can't be named and is left out.
    """
    spark, date = pages.sparkSession, (written or datetime.now(timezone.utc)).astimezone(timezone.utc)
    pages = pages.where(F.col("page_id").isNotNull()).select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    described = pages.select("page_id", "url", F.sha2("payload", 256).alias("sha256"), F.octet_length("payload").cast("long").alias("n"))
    kept = described.groupBy("sha256").agg(F.max("page_id").alias("page_id"))
    stored = pages.select("page_id", "payload").join(kept, "page_id").dropDuplicates(["page_id"])
    stored.select("sha256", "page_id", base32_sha1(F.col("payload")).alias("sha1"), "payload").write.option("compression", "zstd").parquet(f"{path}/payloads")

    first = spark.read.parquet(f"{path}/payloads").select("sha256", F.col("page_id").alias("first"), "sha1")
    revisit = (F.col("first") != F.col("page_id")) & (F.col("n") >= least_bytes)
    length = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.col("n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _name("page_id"), F.lit(f"\r\nWARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), _name("first"), F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), length.cast("string"), F.lit(END + HTTP_HEAD),
    )
    described.join(first, "sha256").select("page_id", "sha256", header.alias("header")).write.parquet(f"{path}/records")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records, byte for byte, as ``page_id`` and ``record``."""
    payloads = spark.read.parquet(f"{path}/payloads").select("sha256", "payload")
    body = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    joined = spark.read.parquet(f"{path}/records").join(payloads, "sha256")
    return joined.select("page_id", F.concat(F.col("header").cast("binary"), body, F.lit(END.encode())).alias("record"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archive says of each page: type, page referred to, and size and digest of its payload.

    Every stored payload is read and held against its digest once; a damaged one fails the job.
    """
    payload = F.col("payload")
    sound = F.when(F.sha2(payload, 256) == F.col("sha256"), F.octet_length(payload).cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("Damaged payload "), F.col("sha256"))).cast("long")
    )
    payloads = spark.read.parquet(f"{path}/payloads").select("sha256", sound.alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"))
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    return spark.read.parquet(f"{path}/records").join(payloads, "sha256").select(
        "page_id", "payload_bytes", "payload_digest",
        field("WARC-Type", r"(\w+)").alias("record_type"),
        F.nullif(field("WARC-Refers-To", r"<urn:page:(-?\d+)>"), F.lit("")).cast("long").alias("refers_to"),
    )
