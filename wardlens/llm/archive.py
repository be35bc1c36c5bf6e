"""Content-addressed WARC archive: equal payloads are stored once.

An archive is a folder with two tables. ``records`` keeps the exact header
block of every WARC record with the SHA-256 digest of its payload; ``payloads``
keeps the bytes of each distinct payload under its digest, as a gzip member.
Joining both gives the original records back, byte for byte. Every payload is
checked against its digest when it is read.

A page whose payload another page already has becomes a ``revisit`` record that
refers to the first one, as the WARC format provides; only payloads below a
certain size are always full ``response`` records.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Smaller payloads are never replaced by a reference.
LEAST_REVISIT_BYTES = 100
#: Capture time of pages without one.
NO_DATE = "1970-01-01T00:00:00Z"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def _compressed(rows: DataFrame) -> DataFrame:
    """``rows`` (id, digest, payload) with each payload as a gzip member."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                packed = [gzip.compress(p.as_py(), 6, mtime=0) for p in part.column(2)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(packed, pa.binary())], names=b.schema.names)

    return rows.mapInArrow(run, rows.schema)


def _header(refers_to: Column, date: str) -> Column:
    """Header block of a record: the WARC fields, then the HTTP header of the capture."""

    def lines(*fields: Column | str) -> Column:
        return F.concat(*[x if isinstance(x, Column) else F.lit(x) for x in fields])

    http = lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", F.col("size").cast("string"), "\r\n\r\n")
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    number = lambda c: F.coalesce(c.cast("string"), F.lit("none"))
    revisit = refers_to.isNotNull()
    return lines(
        "WARC/1.1\r\nWARC-Type: ",
        F.when(revisit, "revisit").otherwise("response"),
        f"\r\nWARC-Record-ID: <{_ID}",
        number(F.col("id")),
        f">\r\nWARC-Date: {date}\r\n",
        F.when(revisit, lines(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <{_ID}", number(refers_to), ">\r\n")).otherwise(""),
        F.coalesce(lines("WARC-Target-URI: ", uri, "\r\n"), F.lit("")),
        "WARC-Payload-Digest: sha256:",
        F.col("digest"),
        "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ",
        (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string"),
        "\r\n\r\n",
        http,
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = LEAST_REVISIT_BYTES,
    date: str = NO_DATE,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one WARC record per page to the archive in ``folder``, replacing what is there.

    The record with the smallest id holds a payload, the others refer to it.
    Null payloads are empty, null URLs leave the field out, and line breaks in
    URLs are escaped. Pages with a null id follow all others. Rows that repeat
    the smallest id are full records too, but their payload is stored once.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))

    # Copies are left out on the map side, before any payload travels.
    place = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
    stored = _compressed(rows.select("id", "digest", "payload")).withColumn("place", place).filter("place = 1")
    stored.select("digest", "payload").write.mode("overwrite").parquet(f"{folder}/payloads")

    # A second hash of other design tells whether equal digests mean equal payloads.
    slim = rows.select("id", "url", "digest", F.octet_length("payload").cast("long").alias("size"), F.xxhash64("payload").alias("check"))
    first = slim.groupBy("digest").agg(F.min("id").alias("first"), F.min("check").alias("low"), F.max("check").alias("high"))
    first = first.select("digest", F.when(F.col("low") == F.col("high"), F.col("first")).otherwise(F.raise_error(F.lit("two payloads share a digest"))).alias("first"))
    later = (F.col("size") >= least_revisit_bytes) & (F.col("id").isNull() | (F.col("id") > F.col("first")))
    records = slim.join(first, "digest")
    header = _header(F.when(later, F.col("first")), date).cast("binary")
    records.select("id", "digest", header.alias("header")).write.mode("overwrite").parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's records: id, ``header`` (exact bytes), ``digest`` and ``payload``.

    A revisit has the payload that it refers to. A payload that is missing or
    does not fit its digest is an error.
    """
    joined = spark.read.parquet(f"{folder}/records").join(spark.read.parquet(f"{folder}/payloads"), "digest", "left")
    joined = joined.select("id", "header", "digest", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                payloads = [gzip.decompress(p.as_py() or b"") for p in part.column(3)]
                for digest, p in zip(part.column(2).to_pylist(), payloads):
                    if hashlib.sha256(p).hexdigest() != digest:
                        raise ValueError(f"payload {digest} is missing or damaged")
                yield pa.record_batch([*part.columns[:3], pa.array(payloads, pa.binary())], names=b.schema.names)

    return joined.mapInArrow(run, joined.schema)


def field(name: str, header: Column | str = "header") -> Column:
    """Value of a WARC field in a header block; null where it is absent."""
    text = F.substring_index(F.col(header).cast("string") if isinstance(header, str) else header.cast("string"), "\r\n\r\n", 1)
    value = F.regexp_extract(text, rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def warc_bytes(header: Column | str = "header", payload: Column | str = "payload") -> Column:
    """A whole WARC record as it stands in a WARC file; a revisit has no payload of its own."""
    body = F.when(field("WARC-Type", header) == "revisit", F.lit(b"")).otherwise(payload if isinstance(payload, Column) else F.col(payload))
    return F.concat(F.col(header) if isinstance(header, str) else header, body, F.lit(b"\r\n\r\n"))


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per record of an archive, as read back: size and digest of the full payload, type, and the record it refers to."""
    records = read_archive(spark, folder)
    return records.select(
        F.col("id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        F.regexp_extract(field("WARC-Refers-To"), rf"^<{_ID}(-?[0-9]+)>$", 1).try_cast(records.schema["id"].dataType).alias("refers_to"),
    )
