"""A content-addressed archive of WARC records.

``payloads`` holds each distinct payload once under its SHA-256 digest. ``headers`` holds the
exact header bytes of every record, with the digest of its payload. A join on the digest brings
back each original record, and a payload that no longer matches its digest raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _bytes(*parts: Column) -> Column:
    return F.concat(*(p.cast("binary") for p in parts))


def _field(name: str, value: Column) -> Column:
    """One header line; line breaks in a value would end it early, so they become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(END)), F.lit(""))


def _record_id(number: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(number.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(records: DataFrame, path: str, smallest_shared: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Store ``records`` (record_id long, url string, payload binary) below ``path``.

    Of records with equal payloads of at least ``smallest_shared`` bytes, the one with the
    smallest id becomes a ``response``; the others become ``revisit`` records that name it.
    Rows that repeat this smallest id are all responses. A null id is larger than any other; a
    null payload is empty; a null url gives a header without a target. ``date`` is the crawl's.
    """
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    keyed = records.select("record_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    keyed.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    light = keyed.select("record_id", "url", "digest", F.octet_length("payload").cast("long").alias("size"))
    repeated = light.filter(F.col("size") >= smallest_shared).groupBy("digest").agg(F.count("*").alias("n"), F.min("record_id").alias("first"))
    light = light.join(repeated.filter("n > 1").select("digest", "first"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("record_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("size").cast("string"), F.lit(END * 2))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    header = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("record_id"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("first")))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", block.cast("string")),
        F.lit(END),
        http,
    )
    light.select("record_id", "digest", header.cast("binary").alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, header, payload, record): every record with its full payload and its own WARC bytes."""
    headers = spark.read.schema("record_id long, digest string, header binary").parquet(f"{path}/headers")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    whole = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged or missing payload "), "digest")).cast("binary"))
    joined = headers.join(payloads, "digest", "left").select("record_id", "header", whole.alias("payload"))
    body = F.when(header_field("WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return joined.withColumn("record", _bytes(F.col("header"), body, F.lit(END * 2)))


def header_field(name: str) -> Column:
    """The value of a field in ``header``, null if it has none."""
    value = F.regexp_extract(F.col("header").cast("string"), rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def export_warc(archive: DataFrame, path: str) -> None:
    """Write the records of ``read_archive`` as plain WARC files; the writer's separator is the end of a record."""
    record = F.expr("cast(substring(record, 1, octet_length(record) - 4) as string)")
    archive.select(record).write.option("lineSep", END * 2).text(path)
