"""Web archives without repeated payloads: WARC records, written and read with Spark."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import scanned, with_row
from strata.sources.shared import stored

# What ends a record, and a header within it.
_GAP = "\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "record_id string, record_type string, page_id long, uri string, refers_to_record string, " \
          "payload_digest string, payload_bytes long, payload binary"


def base32_sha1(payload: Column) -> Column:
    """A payload's SHA-1 in base32: five hex digits make four characters."""
    digits = F.sha1(payload)
    parts = [(1, 15, 12), (16, 15, 12), (31, 10, 8)]
    base32hex = F.concat(*(F.lpad(F.conv(F.substring(digits, at, n), 16, 32), width, "0") for at, n, width in parts))
    return F.translate(base32hex, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(row: Column) -> Column:
    name = F.md5(F.concat_ws(":", row["file"], row["at"]))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _header(fields: dict[str, Column], first: str) -> Column:
    """Header lines; a field whose value is NULL is left out."""
    return F.concat_ws("\r\n", F.lit(first), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", uri_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 0) -> None:
    """Write one WARC record per page to gzipped archives in the folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the smallest id (of rows that repeat it, the first) is a response with the
    payload.  The others become revisits: fresh headers that name the response.
    Who revisits whom is settled on headers alone, shuffled by payload digest; a
    payload that very many pages share is one row per task by then.  NULL
    payloads are empty; NULL ids come last and get no ``Page-ID`` field.
    """
    pages = scanned(pages)
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    header = stored(with_row(pages, F.col(id_column).alias("id"), F.col(uri_column).alias("uri"),
                             base32_sha1(payload).alias("digest"), F.length(payload).cast("long").alias("bytes")), "headers")
    long = F.col("bytes") >= least_bytes
    first = header.where(long).groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    header = header.join(stored(first, "responses"), "digest", "left")
    revisit = long & (F.col("first.row") != F.col("row"))

    whole = with_row(pages, payload.alias("payload")).join(header.withColumn("revisit", revisit), "row")
    http = F.concat(_header({"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": F.col("bytes").cast("string")},
                            "HTTP/1.1 200 OK"), F.lit(_GAP)).cast("binary")
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, F.col("payload")))
    fields = {
        "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"),
        "WARC-Record-ID": _urn(F.col("row")),
        "WARC-Date": F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.regexp_replace("uri", r"[\x00-\x20]", ""),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Refers-To": F.when(F.col("revisit"), _urn(F.col("first.row"))),
        "WARC-Profile": F.when(F.col("revisit"), _REVISIT),
        "Page-ID": F.col("id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block").cast("string"),
    }
    record = F.concat(F.concat(_header(fields, "WARC/1.1"), F.lit(_GAP)).cast("binary"), F.col("block"))
    (whole.withColumn("block", block).select(record.cast("string").alias("value"))
     .write.option("lineSep", _GAP).option("compression", "gzip").text(path))


def _parsed(pieces: Iterator[bytes]) -> Iterator[tuple]:
    """Records from the pieces between gaps.  A payload may hold gaps itself, so
    its length says where it ends."""
    gap = _GAP.encode()
    for piece in pieces:
        head = piece.lstrip(b"\r\n")
        if not head:
            continue
        version, *lines = head.decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record begins with {version[:40]!r}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        need, parts, size = int(fields["content-length"]), [], 0
        while size < need:
            parts += [next(pieces, b""), gap]
            size += len(parts[-2]) + len(gap)
        http, _, payload = b"".join(parts)[:need].partition(gap)
        full = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "revisit":
            payload = None
        elif (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (full, digest):
            raise ValueError(f"the payload of {fields['warc-record-id']} is not what its headers say")
        yield (fields["warc-record-id"], fields["warc-type"], int(fields["page-id"]) if "page-id" in fields else None,
               fields.get("warc-target-uri"), fields.get("warc-refers-to"), digest, full, payload)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _TYPES)], _NAMES)

    for record in _parsed(piece.as_py() for b in batches for piece in b.column(0)):
        held.append(record)
        size += len(record[-1] or b"")
        if size > 1 << 22 or len(held) == 4096:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


_NAMES = [field.split()[0] for field in RECORDS.split(", ")]
_TYPES = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[field.split()[1]] for field in RECORDS.split(", ")]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in the folder ``path``; revisits have no payload.

    Fails if a response's payload has another length or digest than its headers say.
    """
    text = spark.read.option("lineSep", _GAP).text(path)
    return text.select(F.col("value").cast("binary")).mapInArrow(_records, RECORDS)


def resolved_revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``refers_to``: the page of the response that a revisit names."""
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"))
    return (records.where("refers_to_record is not null").join(responses, "refers_to_record", "left")
            .unionByName(records.where("refers_to_record is null").withColumn("refers_to", F.lit(None).cast("long"))))
