"""Fetch selected archives and expand the first member of each into lines.

Fetching joins the selected manifest rows with a store of archive bodies by
exact URL; a URL listed twice is fetched twice, and a URL the store lacks is
a fetch_failed reject. The manifest side is broadcast only after its row
count is checked against a bound; beyond it the join shuffles.

Unpacking runs in one Arrow-batched Python stage (gzip and tar have no
Spark reader); when archives are fetched by URL, fetching happens in the same
stage (`fetch_and_expand`), so no body ever becomes a Spark row: each body is decompressed in chunks into a spooled buffer
that moves to local scratch disk past 64 MiB, checked to be complete, and
the first member's bytes are split at LF into output batches of bounded
size. A body that is not gzip, not a tar, truncated anywhere, has no
members, or whose first member is not a regular file yields no lines and
one bad_archive row.
"""

from __future__ import annotations

import io
import sys
import tarfile
import tempfile
import zlib

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000
SPOOL_BYTES = 64 << 20
LINES_PER_BATCH = 8192
CHUNK = 1 << 20

ARCHIVE_LINE_SCHEMA = ("url string, kind string, file_date date, window int, line_no int, line binary, "
                       "archive_error string")


def archive_fetch(selected: DataFrame, store: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS):
    """(fetched rows with content, failed rows) for the selected manifest rows."""
    small = selected.count() <= max_broadcast_rows
    side = F.broadcast(selected) if small else selected
    bodies = store.select(F.col("url").alias("_url"), "content")
    joined = side.join(bodies, side.url == bodies._url, "left")
    fetched = joined.filter(F.col("_url").isNotNull()).drop("_url")
    failed = joined.filter(F.col("_url").isNull()).select(*selected.columns)
    return fetched, failed


class _BadArchive(Exception):
    pass


def _decompress(content: bytes):
    """The decompressed gzip stream in a spooled file; raises _BadArchive."""
    spool = tempfile.SpooledTemporaryFile(max_size=SPOOL_BYTES)
    view = memoryview(content)
    pos = 0
    if not content:
        raise _BadArchive("empty body")
    while pos < len(view):
        d = zlib.decompressobj(wbits=31)
        try:
            while pos < len(view) and not d.eof:
                spool.write(d.decompress(view[pos:pos + CHUNK]))
                pos = min(pos + CHUNK, len(view))
                if d.eof:
                    pos -= len(d.unused_data)
            spool.write(d.flush())
        except zlib.error as e:
            raise _BadArchive(f"not gzip: {e}") from None
        if not d.eof:
            raise _BadArchive("truncated gzip")
        rest = bytes(view[pos:])
        if not rest.strip(b"\x00"):
            break
    spool.seek(0)
    return spool


def _first_member(spool):
    """(tar, first member) after checking every member lies within the data."""
    size = spool.seek(0, io.SEEK_END)
    spool.seek(0)
    try:
        tar = tarfile.open(fileobj=spool, mode="r:")
        members = tar.getmembers()
    except (tarfile.TarError, EOFError, OSError) as e:
        raise _BadArchive(f"not a tar: {e}") from None
    if not members:
        raise _BadArchive("no members")
    for m in members:
        if m.offset_data + (m.size if m.isfile() else 0) > size:
            raise _BadArchive("truncated tar")
    first = members[0]
    if not first.isfile():
        raise _BadArchive("first member is not a regular file")
    return tar, first


def iter_first_member_lines(content: bytes):
    """Lines of the first member, split at LF; a final piece without LF counts when non-empty."""
    spool = _decompress(content)
    tar, first = _first_member(spool)
    f = tar.extractfile(first)
    rest = b""
    while True:
        chunk = f.read(CHUNK)
        if not chunk:
            break
        parts = (rest + chunk).split(b"\n")
        rest = parts.pop()
        yield from parts
    if rest:
        yield rest


LINE_NAMES = ["url", "kind", "file_date", "window", "line_no", "line", "archive_error"]
LINE_TYPES = [pa.string(), pa.string(), pa.date32(), pa.int32(), pa.int32(), pa.binary(), pa.string()]


def _line_batches(items):
    """(meta, body, error) items to line batches of at most LINES_PER_BATCH rows."""
    schema = pa.schema(list(zip(LINE_NAMES, LINE_TYPES)))
    buf = {n: [] for n in LINE_NAMES}

    def flush():
        batch = pa.RecordBatch.from_arrays([pa.array(buf[n], type=t) for n, t in zip(LINE_NAMES, LINE_TYPES)],
                                           schema=schema)
        for n in LINE_NAMES:
            buf[n].clear()
        return batch

    def add(meta, line_no, line, error):
        buf["url"].append(meta[0]); buf["kind"].append(meta[1]); buf["file_date"].append(meta[2])
        buf["window"].append(meta[3]); buf["line_no"].append(line_no); buf["line"].append(line)
        buf["archive_error"].append(error)

    for meta, content, error in items:
        n = 0
        if error is None:
            try:
                for line in iter_first_member_lines(content):
                    n += 1
                    add(meta, n, line, None)
                    if len(buf["url"]) >= LINES_PER_BATCH:
                        yield flush()
            except _BadArchive as e:
                error = str(e)
        if n == 0:
            add(meta, None, None, error or "no lines")
        if len(buf["url"]) >= LINES_PER_BATCH:
            yield flush()
    if buf["url"]:
        yield flush()


META = ("url", "kind", "file_date", "window")


def expand_archives(batches):
    """mapInArrow function: fetched rows (url, kind, file_date, window, content) to line rows."""
    def items():
        for batch in batches:
            cols = {n: batch.column(n) for n in META + ("content",)}
            for i in range(batch.num_rows):
                yield tuple(cols[n][i].as_py() for n in META), cols["content"][i].as_py(), None
    yield from _line_batches(items())


def open_url(url: str, timeout: float) -> bytes:
    """The body at `url`; raises OSError or ValueError on a timeout, I/O error or HTTP status >= 400."""
    import urllib.error
    import urllib.request
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        status = getattr(resp, "status", None)
        if status is not None and status >= 400:
            raise urllib.error.HTTPError(url, status, "status", None, None)
        return resp.read()


def fetch_expand_batches(batches, timeout: float = 30.0):
    """mapInArrow function: selected rows (url, kind, file_date, window) to line rows, fetching each URL."""
    def items():
        for batch in batches:
            for r in batch.to_pylist():
                meta = tuple(r[n] for n in META)
                try:
                    yield meta, open_url(r["url"], timeout), None
                except (OSError, ValueError) as e:
                    yield meta, None, f"fetch_failed: {type(e).__name__}: {e}"
    yield from _line_batches(items())


FETCH_SCHEMA = "url string, kind string, file_date date, window int, content binary, fetch_error string"


def fetch_batches(batches, timeout: float = 30.0):
    """mapInArrow function: selected rows (url, kind, file_date, window) to rows with the fetched body.

    A timeout, an I/O error or an HTTP status of 400 or more gives a NULL
    body and the error text.
    """
    names = ["url", "kind", "file_date", "window", "content", "fetch_error"]
    types = [pa.string(), pa.string(), pa.date32(), pa.int32(), pa.binary(), pa.string()]
    schema = pa.schema(list(zip(names, types)))
    for batch in batches:
        rows = batch.to_pylist()
        bodies, errors = [], []
        for r in rows:
            try:
                bodies.append(open_url(r["url"], timeout))
                errors.append(None)
            except (OSError, ValueError) as e:
                bodies.append(None)
                errors.append(f"{type(e).__name__}: {e}")
        cols = [pa.array([r[n] for r in rows], type=t) for n, t in zip(names[:4], types[:4])]
        yield pa.RecordBatch.from_arrays(cols + [pa.array(bodies, type=pa.binary()), pa.array(errors, pa.string())],
                                         schema=schema)


# Workers need not have this package installed: ship this module's code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch_from_urls(selected: DataFrame, timeout: float = 30.0, partitions: int | None = None):
    """(fetched rows with content, failed rows) by opening each selected URL on an executor.

    Selected rows are spread over tasks by URL first, so fetches run in parallel.
    """
    import functools
    n = partitions or int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    got = selected.select("url", "kind", "file_date", "window").repartition(n, "url").mapInArrow(
        functools.partial(fetch_batches, timeout=timeout), FETCH_SCHEMA)
    fetched = got.filter(F.col("fetch_error").isNull()).drop("fetch_error")
    failed = got.filter(F.col("fetch_error").isNotNull()).select("url", "kind", "file_date", "window", "fetch_error")
    return fetched, failed


def archive_lines(fetched: DataFrame) -> DataFrame:
    """Line rows of each fetched archive, plus one bad_archive row for each archive without lines.

    The bodies are unpacked where the fetch left them: repartitioning here
    would shuffle every archive body, so parallelism comes from the scan (or
    join) partitions that produced `fetched`.
    """
    return fetched.select("url", "kind", "file_date", "window", "content").mapInArrow(
        expand_archives, ARCHIVE_LINE_SCHEMA)


def fetch_and_expand(selected: DataFrame, timeout: float = 30.0, partitions: int | None = None) -> DataFrame:
    """Fetch each selected URL and expand it in the same task, so no body becomes a Spark row.

    The small manifest rows are spread over tasks by URL; each task opens one
    URL at a time (memory: one archive) and yields its lines in bounded
    batches, or one row with `archive_error` 'fetch_failed: ...' or the
    unpacking error.
    """
    import functools
    n = partitions or int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (selected.select("url", "kind", "file_date", "window").repartition(n, "url")
            .mapInArrow(functools.partial(fetch_expand_batches, timeout=timeout), ARCHIVE_LINE_SCHEMA))
