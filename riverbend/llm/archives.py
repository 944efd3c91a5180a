"""WARC archives: writing captured pages and reading them back on Spark.

Payloads are sent in chunked transfer framing and stored once: a record whose payload equals
an earlier one becomes a revisit of it. Records longer than ``segment_bytes`` are cut into a
first segment and continuation records. The reader groups continuations by origin record,
orders them by segment number, checks the total length and removes the framing.

The text source reads and writes the files, compressed as archives are, with the version line
as record separator. Each task writes its own archive and reads record by record. The writer cuts a chunk inside any version line that a
payload holds, so the separator only ever starts a record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.session import job_dir, read_table

VERSION = b"WARC/1.1"
SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 14
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

RECORD = "key long, url string, record_type string, refers_to long, payload_digest string, payload binary, intact boolean"
_SEGMENT = f"{RECORD}, origin string, segment int, total long"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, the form archives use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def frame_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing, with no version line left in one piece."""
    cuts = {*range(0, len(payload), size), len(payload), *(m.start() + 4 for m in re.finditer(re.escape(VERSION), payload))}
    cuts = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts, cuts[1:])]
    return b"".join([*parts, b"0\r\n\r\n"])


def read_chunks(body: bytes) -> tuple[bytes, bool]:
    """The payload of a chunked body, and whether its framing is complete."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = re.match(rb"[0-9A-Fa-f]+", body[at:line]) if line >= 0 else None
        if not size:
            return b"".join(parts), False
        n, at = int(size[0], 16), line + 2
        if n == 0:
            return b"".join(parts), True
        parts.append(body[at : at + n])
        if body[at + n : at + n + 2] != b"\r\n":
            return b"".join(parts), False
        at += n + 2


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return b"%b\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (VERSION, head.encode(), len(block), block)


def page_records(key, url, payload: bytes, refers_to, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    url = None if url is None else re.sub(r"[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "replace")), url)
    origin = f"<urn:uuid:{uuid.uuid4()}>"
    revisit = refers_to is not None
    common = [("WARC-Date", date), ("WARC-Target-URI", url), ("Page-Key", key)]
    first = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", origin), *common]
    first += [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("Content-Type", "application/http;msgtype=response")]
    if revisit:
        yield _record([*first, ("WARC-Profile", IDENTICAL), ("Refers-To-Page-Key", refers_to)], HTTP_HEAD)
        return
    block = HTTP_HEAD + frame_chunks(payload)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield _record([*first, ("WARC-Segment-Number", 1 if len(parts) > 1 else None)], parts[0])
    for n, part in enumerate(parts[1:], 2):
        total = len(block) if n == len(parts) else None
        fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), *common]
        yield _record([*fields, ("WARC-Segment-Origin-ID", origin), ("WARC-Segment-Number", n), ("WARC-Segment-Total-Length", total)], part)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (``key long, url string, payload binary``) as archives below ``path``.

    Of equal payloads the one with the smallest key is the response, the others revisit it;
    rows that share that key are all responses. A null payload is an empty one.
    """
    pages = pages.select("key", "url", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("sha", F.sha1("payload"))
    first = pages.groupBy("sha").agg(F.min("key").alias("first"))
    placed = pages.join(first, "sha").select("key", "url", "payload", F.when(F.col("key") > F.col("first"), F.col("first")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    none = lambda x: None if pd.isna(x) else x

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for key, url, payload, ref in batch.iloc[at : at + 500].astype(object).itertuples(index=False):
                    key, ref = (None if none(x) is None else int(x) for x in (key, ref))
                    # The sink ends each row with the record's last line feed.
                    out += [r[:-1] for r in page_records(key, none(url), bytes(payload), ref, date, segment_bytes)]
                yield pd.DataFrame({"value": out})

    keys = placed.withColumn("key", F.col("key").cast("string")).withColumn("refers_to", F.col("refers_to").cast("string"))
    keys.mapInPandas(records, "value binary").select(F.col("value").cast("string")).write.text(path, compression="gzip")


def _parse(record: bytes) -> dict | None:
    """Fields and block of one record without its version line; None for a record without head."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found:
        return None
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    fields = {k.strip().lower(): v.strip() for k, _, v in lines}
    size = int(fields.get("content-length", 0))
    number = lambda name: int(fields[name]) if fields.get(name, "").lstrip("-").isdigit() else None
    return {
        "key": number("page-key"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": number("refers-to-page-key"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload": rest[:size],
        "intact": len(rest) >= size,
        "origin": fields.get("warc-segment-origin-id") or fields.get("warc-record-id"),
        "segment": number("warc-segment-number"),
        "total": number("warc-segment-total-length"),
    }


def _payload(block: bytes, digest: str | None, intact: bool) -> tuple[bytes, bool]:
    """Payload of a response's block, and whether length, framing and digest are right."""
    head, _, body = block.partition(b"\r\n\r\n")
    if re.search(rb"(?im)^transfer-encoding:\s*chunked", head):
        body, whole = read_chunks(body)
        intact = intact and whole
    return body, intact and digest in (None, payload_digest(body))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit: ``key, url, record_type, refers_to, payload_digest, payload, intact``.

    A revisit has no payload of its own. ``intact`` is false where a segment is missing or
    length, framing or digest do not agree; such records are returned, not dropped.
    """
    raw = spark.read.option("lineSep", f"{VERSION.decode()}\r\n").text(path).where("value <> ''")
    columns = [c.split()[0] for c in _SEGMENT.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for value in batch["value"]:
                r = _parse(bytes(value))
                if r is None:
                    continue
                if r["record_type"] == "revisit":
                    r["payload"] = None
                elif r["record_type"] == "response" and r["segment"] is None:
                    r["payload"], r["intact"] = _payload(r["payload"], r["payload_digest"], r["intact"])
                out.append(r)
            yield pd.DataFrame(out, columns=columns).astype({c: "Int64" for c in ("key", "refers_to", "segment", "total")})

    records = raw.select(F.col("value").cast("binary")).mapInPandas(parse, _SEGMENT)
    names = [c.split()[0] for c in RECORD.split(", ")]
    whole = records.where("segment IS NULL AND record_type IN ('response', 'revisit')").select(*names)
    parts = records.where("segment IS NOT NULL").groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("segment", "payload"))).alias("parts"),
        F.max("total").alias("total"),
        F.every("intact").alias("intact"),
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in names[:5]],
    )

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = []
            for numbers, blocks, total, intact, digest in zip(*(batch[c] for c in ("numbers", "blocks", "total", "intact", "payload_digest"))):
                block = b"".join(bytes(b) for b in blocks)
                complete = list(numbers) == list(range(1, len(numbers) + 1)) and total == len(block)
                done.append(_payload(block, digest, bool(intact) and complete))
            batch["payload"], batch["intact"] = [d[0] for d in done], [d[1] for d in done]
            yield batch[names]

    split = parts.select(*names[:5], "intact", "total", F.col("parts.segment").alias("numbers"), F.col("parts.payload").alias("blocks"))
    return whole.unionByName(split.mapInPandas(assemble, RECORD))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and describe every record."""
    pages = read_table(spark, tables_dir, "pages")
    path = f"{job_dir(spark, 'archives')}/warc"
    write_archives(pages.select(F.col("page_id").alias("key"), "url", F.col("html").cast("binary").alias("payload")), path)
    found = read_archives(spark, path).select(
        "key", "record_type", "refers_to", "payload_digest", F.octet_length("payload").cast("long").alias("size"), "intact"
    )
    stored = f"{path}-index"
    found.write.parquet(stored)
    found = spark.read.schema(found.schema).parquet(stored)
    # A revisit's payload is that of its response.
    sizes = found.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("size").alias("full"))
    return found.join(sizes, "payload_digest").select(
        F.col("key").alias("page_id"), F.col("full").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "intact"
    )
