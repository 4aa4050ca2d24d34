"""Web pages as WARC archives in which each large payload is stored once.

Headers alone are shuffled by payload digest to find equal payloads. Of those, the page with the largest
id becomes the response and the others revisits that refer to it. Archives are written with fresh
headers through Spark's text writer, so they may lie in any store that Spark reaches, and gzip keeps
each file in one piece when it is read. ``read_archives`` goes by Content-Length, so a payload
may hold anything, even a WARC header.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.arrays import small_batches
from starload.session import scratch_path, stored

# Smaller payloads are stored again; a revisit record would save little.
LEAST_SHARED = 1000
# Every record starts with this. Hadoop's line reader misses a separator that begins inside a partial match cut by
# the end of its buffer. The line breaks before a record can't be part of such a match, as they would be if they belonged to it.
START = "WARC/1.1\r\nWARC-Type: "
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Revisits that may be sent to every task; beyond it, pages meet them by a shuffle.
BROADCAST_ROWS = 2_000_000


def revisits(headers: DataFrame) -> DataFrame:
    """``(page_id, payload_digest, refers_to)`` for pages whose payload is stored with another page."""
    large = headers.where(F.col("payload_bytes") >= LEAST_SHARED)
    same = ["payload_digest", "payload_bytes"]
    shared = large.groupBy(same).agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return large.join(shared, same).where("page_id <> refers_to").select("page_id", "payload_digest", "refers_to").distinct()


def _record(date: str) -> Column:
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    is_revisit = F.col("refers_to").isNotNull()
    page = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("payload_bytes").cast("string")), F.lit("\r\n"))
    block = F.when(is_revisit, http).otherwise(F.concat(http, "payload"))
    maybe = lambda c: F.coalesce(c, F.lit(""))
    return F.concat(
        F.lit(START), F.when(is_revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        line("WARC-Record-ID", page(F.coalesce(F.col("page_id").cast("string"), F.lit("")))), line("WARC-Date", F.lit(date)),
        maybe(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " "))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        maybe(F.concat(line("WARC-Refers-To", page(F.col("refers_to"))), line("WARC-Profile", F.lit(PROFILE)))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block, F.lit("\r\n\r"))  # the writer ends it with \n


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write ``(page_id, url, html)`` rows as gzipped WARC files below ``path``; a NULL page has an empty payload.

    Records carry ``date``, by default the time of this call.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload.cast("binary")).alias("payload_digest"))
    found = stored(revisits(rows.select("page_id", "payload_bytes", "payload_digest")), "revisits")
    few = found.count() <= BROADCAST_ROWS
    records = rows.join(F.broadcast(found) if few else found, ["page_id", "payload_digest"], "left").select(_record(date).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", "\n").text(path)


def _fields(head: str) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.split("\r\n") if ": " in line)


def _records(parts: Iterator[str]) -> Iterator[dict]:
    """Records from texts cut at each ``START``, also where a payload holds one."""
    for part in parts:
        if not part:  # before the first record of a file
            continue
        head, _, block = part.partition("\r\n\r\n")
        fields = _fields("WARC-Type: " + head)
        size, data = int(fields["Content-Length"]), block.encode()
        while len(data) < size:
            data += (START + next(parts)).encode()
        payload = data[:size].partition(b"\r\n\r\n")[2]
        page = lambda name: int(number) if (number := fields.get(name, "")[len("<urn:page:") : -1]) else None
        whole = fields["WARC-Type"] == "response"
        yield {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
               "url": fields.get("WARC-Target-URI"), "payload": payload.decode() if whole else None,
               "payload_digest": hashlib.sha1(payload).hexdigest() if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:")}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, record_type, refers_to, url, payload, payload_digest)`` of each record; a revisit has no payload of its own."""
    small_batches(spark)
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        ("payload", pa.string()), ("payload_digest", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for record in _records(text for batch in batches for text in batch.column(0).to_pylist()):
            rows.append(record)
            size += len(record["payload"] or "")
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.option("lineSep", START).text(path).mapInArrow(
        run, "page_id long, record_type string, refers_to long, url string, payload string, payload_digest string")


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write the pages, read the archives back and resolve revisits: one row per page.

    ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``; a revisit takes its size from the response
    that it refers to. A page without an id is a response that no other refers to; rows that repeat an id are all kept.
    """
    spark = pages.sparkSession
    path = path or scratch_path(spark, "archives")
    write_archives(pages, path)
    records = stored(read_archives(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"), "records")
    responses = records.where(f"record_type = 'response' and payload_bytes >= {LEAST_SHARED}").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("full_bytes"))
    resolved = records.where("record_type = 'revisit'").join(responses.distinct(), ["refers_to", "payload_digest"]).select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
    return records.where("record_type = 'response'").union(resolved)
