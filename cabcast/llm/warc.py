"""Write web pages as WARC archives and read them back, oversized payloads in chunks.

A payload longer than ``CHUNK`` characters becomes several rows of (record,
segment), written as the format's own segmented records.  The SHA-1 of a
payload is carried from chunk to chunk, when writing and when reading, so no
task joins a whole record again.  Of records with equal payloads only one is
stored; the others refer to it.

Archives are ordinary Spark text output whose lines are records, so they land
on any file system that Spark writes, complete or not at all.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.llm.tables import written

VERSION = "WARC/1.1"
#: The same in a url, where it must not mark a record's start.
ESCAPED = "%57ARC/1.1"
CHUNK = 1 << 15
#: What ends a head, and a record.
END = "\r\n\r\n"
HTTP = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{END}"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
CHUNKS = ("record string, segment int, record_type string, refers_to string, payload_digest string, "
          "payload_bytes long, data binary")
#: Stands for a null page_id in names.
NO_PAGE = "none"


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def _name(page: str, digest: str, copy: int = 1) -> str:
    """A record's own name, also where pages share a page_id or rows are repeated."""
    return f"<urn:page:{page}:{digest}:{copy}>"


def _page_id(name: str | None) -> int | None:
    page = name.split(":")[2] if name else NO_PAGE
    return None if page == NO_PAGE else int(page)


def chunks(text: str) -> Iterator[str]:
    """A payload's chunks, at least one.  No chunk holds the format's version line, which marks a record's start."""
    for piece in re.split(r"(?<=WARC)(?=/1\.1)", text):
        for start in range(0, max(1, len(piece)), CHUNK):
            yield piece[start:start + CHUNK]


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page, payload in zip(batch["page"], batch["payload"]):
            digest, size = sha1(), 0
            for chunk in chunks(payload):
                raw = chunk.encode("utf-8")
                digest.update(raw)
                size += len(raw)
            rows.append((page, digest.hexdigest(), _base32(digest), size))
        yield pd.DataFrame(rows, columns=["page", "sha1", "payload_digest", "payload_bytes"])


def _record(fields: dict[str, object], block: str = "") -> str:
    fields = {**fields, "Content-Length": len(block.encode("utf-8"))}
    return "\r\n".join([VERSION, *(f"{k}: {v}" for k, v in fields.items())]) + END + block


def _archive_lines(date: str):
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, held = [], 0
            for page, url, payload, digest, size, refers, copy in zip(
                    batch["page"], batch["url"], batch["payload"], batch["payload_digest"],
                    batch["payload_bytes"], batch["newest"], batch["copy"]):
                own = _name(page, digest, copy)
                head = {
                    "WARC-Type": "response", "WARC-Record-ID": own, "WARC-Date": date,
                    "WARC-Target-URI": re.sub(r"\s", "%20", url or "").replace(VERSION, ESCAPED) or f"urn:page:{page}",
                    "WARC-Payload-Digest": f"sha1:{digest}", "Payload-Length": size,
                }
                if refers != page:
                    out.append(_record({**head, "WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD,
                                        "WARC-Refers-To": _name(refers, digest)}))
                    continue
                parts = list(chunks(payload))
                for k, part in enumerate(parts, 1):
                    fields = dict(head)
                    if k == 1:
                        fields["Content-Type"] = "application/http; msgtype=response"
                    if len(parts) > 1:
                        fields["WARC-Segment-Number"] = k
                    if k > 1:
                        fields |= {"WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{k}>",
                                   "WARC-Segment-Origin-ID": own}
                        if k == len(parts):
                            fields["WARC-Segment-Total-Length"] = size + len(HTTP)
                    out.append(_record(fields, HTTP + part if k == 1 else part))
                    held += len(part)
                    if held > 1 << 23:
                        yield pd.DataFrame({"value": out})
                        out, held = [], 0
            yield pd.DataFrame({"value": out})

    return lines


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) as gzip archives under ``path``.

    Among equal payloads of at least ``least_bytes``, the largest page_id's is
    stored and the others revisit it.  A null html is an empty payload, a null
    url is replaced by the page's own name.  Rows that repeat a stored page are
    stored again.  Rows without a page_id are written like others.
    """
    page = F.coalesce(F.col("page_id").cast("long").cast("string"), F.lit(NO_PAGE))
    rows = pages.select(page.alias("page"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    known = written(rows.select("page", "payload").mapInPandas(
        _digests, "page string, sha1 string, payload_digest string, payload_bytes long"), "payload-digests").distinct()
    number = F.when(F.col("page") != NO_PAGE, F.col("page").cast("long"))
    newest = known.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1").agg(F.max(number).cast("string").alias("newest"))
    decided = known.join(newest, "sha1", "left").withColumn("newest", F.coalesce(
        F.when(F.col("payload_bytes") >= least_bytes, F.col("newest")), F.col("page")))
    copies = Window.partitionBy("page", "sha1").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    records = rows.withColumn("sha1", F.sha1(F.col("payload").cast("binary"))).join(decided, ["page", "sha1"]).withColumn(
        "copy", F.count(F.lit(1)).over(copies))
    records.mapInPandas(_archive_lines(date), "value string").write.option("lineSep", END).option(
        "compression", "gzip").text(path)


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunk rows of the records in ``value``."""
    for batch in batches:
        out = []
        for raw in batch["value"]:
            head, _, block = raw.partition(END.encode())
            fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n") if ": " in line)
            length, kind = int(fields["Content-Length"]), fields["WARC-Type"]
            if block[length:] != END.encode():
                raise ValueError(f"{fields['WARC-Record-ID']} has {len(block) - len(END)} bytes instead of {length}")
            block = block[:length]
            if kind == "response":
                block = block.partition(END.encode())[2]
            out.append((
                fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), int(fields.get("WARC-Segment-Number", 0)), kind,
                fields.get("WARC-Refers-To"), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                int(fields["Payload-Length"]), block))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in CHUNKS.split(", ")])


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per record from its chunks in order, with the digest of what was read."""
    at, digest, size, row = None, sha1(), 0, None

    def ended():
        if row is not None:
            if row[2] != "revisit" and (_base32(digest), size) != (row[4], row[5]):
                raise ValueError(f"{row[0]}: the payload read isn't the one written")
            yield _page_id(row[0]), row[5], row[4], row[2], _page_id(row[3])

    for batch in batches:
        out = []
        for chunk in batch.itertuples(index=False, name=None):
            if chunk[1] < 2 or chunk[0] != at:
                out += ended()
                at, digest, size, row = chunk[0], sha1(), 0, chunk
            digest.update(chunk[6])
            size += len(chunk[6])
        yield _records(out)
    yield _records(list(ended()))


def _records(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")], dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archives that ``write_archives`` left under ``path``.

    Raises if a payload differs from its digest, or a record from its length.
    Only records of several segments are shuffled, to bring their chunks
    together.

    Records are split at their version line alone.  Spark can miss a separator
    that begins with a line break if another line break comes before it.
    """
    raw = spark.read.option("lineSep", f"{VERSION}\r\n").text(path).where("value != ''")  # a file starts with the line
    segmented = F.substring_index("value", END, 1).contains("\r\nWARC-Segment-Number: ")
    lines = lambda some: raw.where(some).select(F.col("value").cast("binary").alias("value")).mapInPandas(_parsed, CHUNKS)
    apart = lines(segmented).repartition("record").sortWithinPartitions("record", "segment")
    return lines(~segmented).mapInPandas(_joined, RECORDS).unionByName(apart.mapInPandas(_joined, RECORDS))
