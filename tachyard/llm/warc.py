"""Web archives written and read as distributed jobs.

``write_archive`` turns pages into WARC/1.0 records with Spark's text writer, whose
commit protocol keeps retried tasks from leaving doubles.  Of pages with equal
payloads of at least ``MIN_REVISIT`` bytes, the one with the smallest id is a
response and the others revisit it without repeating the payload.

``read_archive`` does not trust the record magic alone, since a payload may hold
it.  Files are cut into ranges.  One task per range finds every candidate record
and follows its length to the next boundary, up to the first one past the range.
Pointer jumping from the start of the file then tells which candidates are reached:
every round doubles the number of ranges a pointer spans.  Only chains that start at
a reached boundary are read, so a record that sits inside a payload never appears.

Defined cases: a null payload is empty; a null URL is left out; rows that repeat the
smallest id are all responses; an empty table gives an archive without records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.llm.tables import stored

MAGIC = b"WARC/1.0\r\n"
END = b"\r\n\r\n"
MIN_REVISIT = 100
RANGE_BYTES = 32 << 20
HEADER_BYTES = 1 << 16
BATCH_BYTES = 8 << 20


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str,
                  min_bytes: int = MIN_REVISIT) -> DataFrame:
    """``pages`` reduced to id, payload and digest, with ``refers_to`` for revisits."""
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    digests = pages.select(F.col(id_col).alias("id"), F.sha2(payload, 256).alias("digest"),
                           F.octet_length(payload).alias("size"))
    # Copied payloads only; stored, so that its size is known when the join is planned.
    first = stored(digests.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-copies")
    rows = pages.select(F.struct("*").alias("page"), F.sha2(payload, 256).alias("digest"))
    return rows.join(first, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("page")[id_col], F.col("first"))).drop("first")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html") -> None:
    """Write one record per page to WARC files in the folder ``path``."""
    rows = mark_revisits(pages, id_col, payload_col)
    page, line = F.col("page"), "\r\n"
    payload = F.coalesce(page[payload_col], F.lit(""))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}"
                          "Content-Length: "), F.octet_length(payload), F.lit(line * 2))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, payload)).otherwise(http)
    url = F.regexp_replace(page[url_col].cast("string"), r"[\x00-\x20]", "%20")
    head = F.concat_ws(
        line, F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("refers_to").isNull(), "response")
                 .otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), page[id_col], F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    rows.select(F.concat(head, F.lit(line * 2), block).alias("value")).write.option(
        "lineSep", line * 2).text(path)


def open_file(path: str):
    """A random-access reader for a local or remote file."""
    from pyarrow import fs
    system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return system.open_input_file(name)


def _head(file, at: int, data: bytes) -> bytes:
    """``data``, which begins at ``at``, read on until it holds the blank line that ends the header.

    A record ends with a blank line too, so no more than one record is read.
    """
    while END not in data and (more := file.read_at(HEADER_BYTES, at + len(data))):
        data += more
    return data


def _boundary(head: bytes) -> int | None:
    """Bytes from a record's start to the next one, from the start of the record."""
    end = head.find(END)
    size = re.search(rb"\r\nContent-Length: *(\d+)\r\n", head[:end + 2]) if end > 0 else None
    return end + len(END) + int(size[1]) + len(END) if size else None


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, start, length in zip(batch["path"], batch["start"], batch["length"]):
            end = min(start + RANGE_BYTES, length)
            with open_file(path) as file:
                file.seek(start)
                data = file.read(min(end + HEADER_BYTES, length) - start)
                found, at = {}, data.find(MAGIC)
                while 0 <= at < end - start:
                    blank = data.find(END, at)
                    head = data[at:blank + len(END)] if blank >= 0 else _head(file, start + at, data[at:])
                    if step := _boundary(head):
                        found[start + at] = start + at + step
                    at = data.find(MAGIC, at + 1)
            for at in sorted(found, reverse=True):  # later boundaries first
                if found[at] < end:
                    found[at] = found.get(found[at], -1)
            yield pd.DataFrame({"path": path, "at": list(found), "next": list(found.values())})


def _reached(candidates: DataFrame, ranges: int) -> DataFrame:
    """The candidates reached from offset 0 of their file, one per range passed."""
    jumps = candidates.where("next >= 0")
    reached, span = candidates.where("at = 0").select("path", "at"), 1
    while span < ranges:
        landed = reached.join(jumps, ["path", "at"]).select("path", F.col("next").alias("at"))
        reached = stored(reached.unionByName(landed).distinct(), "warc-reached")
        further = jumps.select("path", F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = stored(jumps.join(further, ["path", "next"]).select(
            "path", "at", F.col("after").alias("next")), "warc-jumps")
        span *= 2
    return reached.join(candidates, ["path", "at"], "left_semi")


def _field(head: bytes, name: bytes) -> str | None:
    found = re.search(rb"\r\n" + name + rb": *([^\r\n]*)", head)
    return found[1].decode("utf-8", "replace") if found else None


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["path", "at", "record_type", "record_id", "target_uri", "refers_to",
             "payload_digest", "payload_bytes", "payload"]
    for batch in batches:
        for path, at in zip(batch["path"], batch["at"]):
            end, rows, size = (at // RANGE_BYTES + 1) * RANGE_BYTES, [], 0
            with open_file(path) as file:
                while at < min(end, file.size()):
                    head = _head(file, at, file.read_at(HEADER_BYTES, at))
                    step, body = _boundary(head), head.find(END) + len(END)
                    block = head[body:step - len(END)]
                    if (missing := step - len(END) - len(head)) > 0:
                        block += file.read_at(missing, at + len(head))
                    http, _, payload = block.partition(END)
                    full = _field(http, b"Content-Length")
                    rows.append((path, at, *(_field(head[:body], name) for name in (
                        b"WARC-Type", b"WARC-Record-ID", b"WARC-Target-URI", b"WARC-Refers-To",
                        b"WARC-Payload-Digest")), int(full or len(payload)), payload))
                    at, size = at + step, size + len(payload)
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder, found by their boundary chain."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = stored(files.select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE_BYTES).cast("long"))).alias("start")),
        "warc-ranges")
    tasks, longest = ranges.select(F.count("*"), F.max("length")).first()
    tasks = max(1, tasks)
    candidates = stored(ranges.repartition(tasks, "path", "start").mapInPandas(
        _candidates, "path string, at long, next long"), "warc-candidates")
    reached = _reached(candidates, -(-(longest or 1) // RANGE_BYTES))
    return reached.repartition(tasks, "path", "at").mapInPandas(
        _records, "path string, at long, record_type string, record_id string, target_uri string, "
        "refers_to string, payload_digest string, payload_bytes long, payload binary")
