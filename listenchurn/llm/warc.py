r"""Write pages as WARC archives and read archives back as a table of chunks.

A payload of any length is handled as chunks. The writer turns a page into one
row per chunk, each a WARC record of its own: a long payload becomes a first
segment with continuation records, as the WARC standard has it. Spark's text
writer ends each row with the two line ends that close a record, so its part
files (gzip) are WARC files. The reader goes through a file in order and gives
one row per chunk, with the length and SHA-1 digest of the payload so far;
neither side ever builds a whole record.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenchurn.llm.groups import join_groups
from listenchurn.session import durable

#: Characters of a payload in one record.
CHUNK = 1 << 20
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"

CHUNKS = ("record string, url string, record_type string, refers_to string, chunk long, data binary, "
          "bytes_so_far long, digest_so_far string, last boolean")


def _records(page: str, url: str | None, html: str, digest: str, keep: str | None, chunk: int) -> Iterator[str]:
    """The WARC records of one page, each without its closing line ends."""
    name, size = f"<{RECORD}{page}>", len(html.encode())
    head = ["WARC/1.1", f"WARC-Target-URI: {quote(url, safe='/:?#[]@!$&()*+,;=%~')}"] if url else ["WARC/1.1"]
    shared = ["WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if keep is not None:
        yield "\r\n".join([*head, f"WARC-Record-ID: {name}", "WARC-Type: revisit", f"WARC-Profile: {SAME_PAYLOAD}",
                           f"WARC-Refers-To: <{RECORD}{keep}>", *shared, f"X-Payload-Length: {size}",
                           "Content-Length: 0", "", ""])
        return
    starts = range(0, len(html) or 1, chunk)
    for i, start in enumerate(starts, 1):
        part = html[start:start + chunk]
        if i == 1:
            part = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n{part}"
            own = [f"WARC-Record-ID: {name}", "WARC-Type: response", "Content-Type: application/http; msgtype=response"]
        else:
            own = [f"WARC-Record-ID: <{RECORD}{page}:{i}>", "WARC-Type: continuation", f"WARC-Segment-Origin-ID: {name}"]
        if len(starts) > 1:
            own.append(f"WARC-Segment-Number: {i}")
            if i == len(starts):
                own.append(f"WARC-Segment-Total-Length: {size}")
        yield "\r\n".join([*head, *own, *shared, f"Content-Length: {len(part.encode())}", "", part])


def _batched(rows: Iterator[tuple], fields: list[pa.Field], size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about CHUNK, or a single larger row."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= CHUNK:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held), fields)], schema=pa.schema(fields))
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held), fields)], schema=pa.schema(fields))


def write_archives(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0, chunk: int = CHUNK) -> None:
    """Write every row as a WARC record under `path`, a new folder.

    Of the pages with equal payloads of at least `least_bytes`, the one with
    the largest id is stored; the others refer to it. A null payload is an
    empty one. Rows that repeat the stored page's id and payload are stored
    again. Ids must not be null. An empty table gives archives without records.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(url_col).alias("url"), F.col(id_col).alias("order"),
                        F.coalesce(html_col, F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    seen = durable(rows.select("digest", "order", F.octet_length("html").alias("size")))
    groups = durable(seen.groupBy("digest").agg(
        F.when(F.max("size") >= least_bytes, F.max("order")).alias("keep"), F.count(F.lit(1)).alias("copies")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str]]:
        for batch in batches:
            for row in zip(*batch.columns):
                page, url, html, digest, keep = (v.as_py() for v in row)
                for record in _records(page, url, html, base64.b32encode(bytes.fromhex(digest)).decode(), keep, chunk):
                    yield (record,)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(records(batches), [pa.field("value", pa.string())], lambda row: len(row[0]))

    (join_groups(rows, groups, "digest", "copies", seen.count())
     .select("id", "url", "html", "digest", F.when(F.col("keep") != F.col("order"), F.col("keep").cast("string")))
     .mapInArrow(run, "value string").write.option("lineSep", END.decode()).option("compression", "gzip").text(path))


def _parse(rows: Iterator[bytes]) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Records as (headers, parts of the block), from a stream cut at every END; read each block to its end."""
    skip = 0  # bytes of a record's closing line ends that the next row starts with
    for row in rows:
        if not (head := row[skip:]):
            skip = 0
            continue
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

        def block(left: int = int(headers["Content-Length"])) -> Iterator[bytes]:
            nonlocal skip
            for row in rows:
                yield (row + END)[:left]
                left -= len(row) + len(END)
                if left < 0:
                    break
            skip = (len(END) + left) % len(END) if left < 0 else 0

        yield headers, block()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The archives under `path` as a table of chunks, see CHUNKS.

    The row that is `last` has the length and digest of the whole payload. A
    revisit has one row without data, with those of the payload it refers to.
    """
    def page(headers: dict[str, str], name: str) -> str | None:
        return headers[name][1:-1].removeprefix(RECORD) if name in headers else None

    types = [pa.string()] * 4 + [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    fields = [pa.field(c.split()[0], t) for c, t in zip(CHUNKS.split(", "), types)]

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sha, size, chunk, first = hashlib.sha1(), 0, 0, {}
        for headers, parts in _parse(value.as_py() for batch in batches for value in batch.column(0)):
            data = b"".join(parts)
            if headers["WARC-Type"] == "revisit":
                yield (page(headers, "WARC-Record-ID"), headers.get("WARC-Target-URI"), "revisit", page(headers, "WARC-Refers-To"),
                       0, b"", int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"][5:], True)
            else:
                if headers["WARC-Type"] == "response":
                    sha, size, chunk, first = hashlib.sha1(), 0, 0, headers
                    data = data[data.index(END) + len(END):]
                else:
                    chunk += 1
                sha.update(data)
                size += len(data)
                last = "WARC-Segment-Number" not in headers or "WARC-Segment-Total-Length" in headers
                yield (page(first, "WARC-Record-ID"), first.get("WARC-Target-URI"), "response", None, chunk, data, size,
                       base64.b32encode(sha.copy().digest()).decode(), last)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(chunks(batches), fields, lambda row: len(row[5]))

    lines = spark.read.option("lineSep", END.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, CHUNKS)
