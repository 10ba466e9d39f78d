"""Web archives: write pages as WARC records, read them back and assemble each capture's records.

A capture is a request, a response or revisit, and a metadata record. Request and metadata name the response
they are concurrent to. A page whose payload equals that of another is a revisit, without a payload of its own,
of the one with the smallest page_id.

Spark's text writer makes the archives, compressed with gzip: a record ends in two line breaks, and so does a written line. Any store
that Spark can write to will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobloom.session import checkpoint_root, materialize

#: An archive file is read as a whole, so it holds this many captures at most.
FILE_CAPTURES = 2000

RECORDS = "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload_bytes long, fields string, payload binary"

_GZIP = b"\x1f\x8b"
#: The digits of base 32 as Spark's conv() writes them, and as RFC 4648 does.
_DIGITS, _LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write `pages` (page_id, url, html) to a new folder.

    A null html is an empty payload. Rows that repeat a page in full are one capture. A page without an id is
    a revisit if any page with one has its payload. Further columns are left out.
    """
    hexed = F.sha1(F.col("html").cast("binary"))
    parts = [F.lpad(F.conv(F.substring(hexed, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    keyed = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html")).select(
        "*",
        F.translate(F.concat(*parts), _DIGITS, _LETTERS).alias("digest"),
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(":"), F.hex(F.xxhash64("url", "html"))).alias("id"),
    )
    place = F.struct(F.col("page_id").isNull().alias("nameless"), "page_id", "id")
    shared = keyed.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    shared = materialize(shared, "shared-payloads")  # while this is small, pages need no shuffle to meet it
    captures = keyed.join(shared, "digest", "left").withColumn("origin", F.when(F.col("first.id") != F.col("id"), F.col("first.id")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit("\r\n\r\n"))
    uri = F.regexp_replace("url", r"[\r\n]", "")
    captures = captures.select(
        F.concat(
            _record("request", F.concat("id", F.lit(":request")), uri, F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1\r\n\r\n")), concurrent=F.col("id")),
            F.lit("\r\n\r\n"),
            _record(F.when(F.col("origin").isNull(), "response").otherwise("revisit"), F.col("id"), uri,
                    F.concat(http, F.when(F.col("origin").isNull(), F.col("html")).otherwise("")), digest=F.col("digest"), refers=F.col("origin")),
            F.lit("\r\n\r\n"),
            _record("metadata", F.concat("id", F.lit(":metadata")), uri, F.concat(F.lit("page: "), F.coalesce(F.col("page_id").cast("string"), F.lit(""))), concurrent=F.col("id")),
        ).alias("value")
    )
    captures.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_CAPTURES).option("compression", "gzip").text(path)


def _record(kind, record_id, uri, block, concurrent=None, digest=None, refers=None):
    """One record up to its closing line breaks; headers without a value are left out."""
    headers = {"WARC-Type": F.lit(kind) if isinstance(kind, str) else kind, "WARC-Record-ID": F.concat(F.lit("<"), record_id, F.lit(">")), "WARC-Target-URI": uri}
    headers["WARC-Date"] = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    for name, value in (("WARC-Concurrent-To", concurrent), ("WARC-Refers-To", refers)):
        if value is not None:
            headers[name] = F.concat(F.lit("<"), value, F.lit(">"))
    if digest is not None:
        headers["WARC-Payload-Digest"] = F.concat(F.lit("sha1:"), digest)
    headers["Content-Length"] = F.octet_length(block).cast("string")
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers.items()]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), block)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive file, by their stated lengths."""
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        head = _headers(content[at:end])
        block = content[end + 4 : end + 4 + int(head["content-length"])]
        at = end + 4 + len(block) + 4
        kind = head["warc-type"]
        row = {"record_id": head["warc-record-id"].strip("<>"), "record_type": kind, "target_uri": head.get("warc-target-uri")}
        row |= {name: head[f"warc-{name.replace('_', '-')}"].strip("<>") for name in ("concurrent_to", "refers_to") if f"warc-{name.replace('_', '-')}" in head}
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            row["payload_bytes"] = len(payload) if kind == "response" else int(_headers(http)["content-length"])
            row["payload_digest"] = head["warc-payload-digest"].removeprefix("sha1:")
            if kind == "response":
                row["payload"] = payload
                row["payload_digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        elif kind == "metadata":
            row["fields"] = block.decode("utf-8", "replace")
        yield row


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of a folder of archives, compressed or not, with the columns of RECORDS."""
    text = ("record_id", "record_type", "concurrent_to", "refers_to", "target_uri", "payload_digest")
    schema = pa.schema([*((c, pa.string()) for c in text), ("payload_bytes", pa.int64()), ("fields", pa.string()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                archive = content.as_py()
                archive = gzip.decompress(archive) if archive[:2] == _GZIP else archive
                yield pa.RecordBatch.from_pylist(list(parse_archive(archive)), schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: record_id, response (a response or revisit), request and metadata.

    Request and metadata are joined through the record they are concurrent to, and null where there is none.
    Captures that were archived twice are given once. Without a column payload in `records`, responses have none.
    """
    described = [c for c in ("record_type", "refers_to", "target_uri", "payload_digest", "payload_bytes", "payload") if c in records.columns]
    main = records.where("record_type in ('response', 'revisit')").select(
        "record_id", F.struct(*described).alias("response")
    )
    request = records.where("record_type = 'request'").select(F.col("concurrent_to").alias("record_id"), F.struct(F.col("record_id").alias("id"), "target_uri").alias("request"))
    metadata = records.where("record_type = 'metadata'").select(F.col("concurrent_to").alias("record_id"), F.struct(F.col("record_id").alias("id"), "fields").alias("metadata"))
    once = [x.dropDuplicates(["record_id"]) for x in (main, request, metadata)]
    return once[0].join(once[1], "record_id", "left").join(once[2], "record_id", "left")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of a corpus folder below the shared folder, and list the captures read back."""
    path = f"{checkpoint_root(spark)}/cargobloom/warc/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    records = read_archives(spark, path).drop("payload")  # only their digests and lengths are asked for
    return assemble_captures(records).select(
        F.regexp_extract("metadata.fields", r"page: (-?\d+)", 1).try_cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", "response.record_type",
        F.split("response.refers_to", ":")[2].try_cast("long").alias("refers_to"),
    )
