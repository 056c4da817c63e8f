"""Archive unpacking: hand-built archives, and a brute-force check on the tables."""

import gzip
import io
import tarfile

import pyarrow.parquet as pq
import pytest

from listenchurn.sources import archives
from listenchurn.plans import archive_jobs


def make_tar(members, gz=True):
    """A tar (gzipped unless gz is False) with (name, bytes or None for a directory) members."""
    raw = io.BytesIO()
    with tarfile.open(fileobj=raw, mode="w") as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            if data is None:
                info.type = tarfile.DIRTYPE
                tar.addfile(info)
            else:
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
    body = raw.getvalue()
    return gzip.compress(body) if gz else body


def lines_of(body):
    try:
        return list(archives.iter_first_member_lines(body))
    except archives._BadArchive:
        return None


def test_first_member_only_and_line_ends():
    body = make_tar([("a.log", b"x\ty\r\nz\n\nlast"), ("b.log", b"other\n")])
    assert lines_of(body) == [b"x\ty\r", b"z", b"", b"last"]


def test_final_line_feed_adds_no_line():
    assert lines_of(make_tar([("a.log", b"one\ntwo\n")])) == [b"one", b"two"]


@pytest.mark.parametrize("body", [
    b"<html>error page</html>",                      # made up: a server error page instead of an archive
    make_tar([("a.log", b"one\n")])[:-9],            # truncated gzip
    make_tar([("a.log", b"one\n")], gz=False),       # a tar that is not gzipped
    gzip.compress(b"not a tar at all" * 40),         # gzip of something that is not a tar
    make_tar([]),                                    # no members
    make_tar([("dir", None), ("a.log", b"one\n")]),  # first member is a directory
    b"",
])
def test_bad_archives_yield_nothing(body):
    assert lines_of(body) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_lines_match_brute_force(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = sorted((r.url, r.kind, r.line_no, bytes(r.line))
                 for r in archive_jobs.archive_lines(spark, source).collect())
    store = {r["url"]: r["content"] for r in pq.read_table(f"{source}/log_archives.parquet").to_pylist()}
    selected = archive_jobs.manifest_by_date(spark, source).collect()
    want = []
    for r in selected:
        body = store.get(r.url)
        if body is None:
            continue
        try:
            with tarfile.open(fileobj=io.BytesIO(gzip.decompress(body)), mode="r:") as tar:
                first = tar.getmembers()[0]
                if not first.isfile():
                    continue
                data = tar.extractfile(first).read()
        except Exception:
            continue
        pieces = data.split(b"\n")
        if pieces and pieces[-1] == b"":
            pieces.pop()
        want += [(r.url, r.kind, i + 1, p) for i, p in enumerate(pieces)]
    assert got == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reject_counts_add_up(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    x = archive_jobs.expanded(spark, source)
    lines = x.filter("line_no is not null").groupBy("kind").count().collect()
    per_kind = {r["kind"]: r["count"] for r in lines}
    rejects = archive_jobs.archive_rejects(spark, source, x)
    line_rejects = {r["kind"]: r["count"] for r in rejects.filter("line_no is not null").groupBy("kind").count().collect()}
    for kind in per_kind:
        accepted = archive_jobs.archive_events(x, kind).count()
        assert accepted + line_rejects.get(kind, 0) == per_kind[kind]


def test_ingest_archives_resumes_exactly_once(spark, data_root, scratch):
    import shutil
    source = f"{data_root}/sf0.01"
    shutil.copy(f"{source}/log_archives.parquet", f"{scratch}/log_archives.parquet")
    m = pq.read_table(f"{source}/log_manifest.parquet")
    half = m.num_rows // 2
    pq.write_table(m.slice(0, half), f"{scratch}/log_manifest_000.parquet")
    first = archive_jobs.ingest_archives(spark, scratch, max_files=1).count()
    pq.write_table(m.slice(half), f"{scratch}/log_manifest_001.parquet")
    done = archive_jobs.ingest_archives(spark, scratch, max_files=1)
    again = archive_jobs.ingest_archives(spark, scratch, max_files=1)
    want = (archive_jobs.archive_lines(spark, source).filter("is_valid_utf8(cast(line as string))")
            .selectExpr("url", "kind", "file_date", "window", "line_no", "cast(line as string) as line"))
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert first <= done.count()
    assert rows(done) == rows(again) == rows(want)


def test_fetch_from_file_urls(spark, scratch):
    from listenchurn.sources import manifest
    good = make_tar([("a.log", b"1\tar\t10\tSong\tA\t0\n2\tar\t11\tSong\tB\t1\n")])
    with open(f"{scratch}/20170401_1_down.log.tar.gz", "wb") as f:
        f.write(good)
    entries = [(f"file://{scratch}/20170401_1_down.log.tar.gz",), (f"file://{scratch}/20170402_2_down.log.tar.gz",)]
    selected = manifest.select_archives(spark.createDataFrame(entries, "entry string"))
    fetched, failed = archives.fetch_from_urls(selected, timeout=5)
    lines = archives.archive_lines(fetched).filter("line_no is not null").collect()
    assert sorted(bytes(r.line) for r in lines) == [b"1\tar\t10\tSong\tA\t0", b"2\tar\t11\tSong\tB\t1"]
    assert [r.url.endswith("20170402_2_down.log.tar.gz") for r in failed.collect()] == [True]


def test_fetch_and_expand_in_one_stage(spark, scratch):
    from listenchurn.sources import manifest
    with open(f"{scratch}/20170401_1_play.log.tar.gz", "wb") as f:
        f.write(make_tar([("a.log", b"one\ntwo")]))
    with open(f"{scratch}/20170403_1_play.log.tar.gz", "wb") as f:
        f.write(b"<html>503</html>")  # made up: an error page saved in place of an archive
    entries = [(f"file://{scratch}/{n}",) for n in
               ("20170401_1_play.log.tar.gz", "20170402_1_play.log.tar.gz", "20170403_1_play.log.tar.gz")]
    rows = archives.fetch_and_expand(manifest.select_archives(spark.createDataFrame(entries, "entry string")),
                                     timeout=5).collect()
    lines = sorted(bytes(r.line) for r in rows if r.line_no is not None)
    errors = sorted((r.url.rsplit("/", 1)[1], r.archive_error.split(":")[0]) for r in rows if r.line_no is None)
    assert lines == [b"one", b"two"]
    assert errors == [("20170402_1_play.log.tar.gz", "fetch_failed"), ("20170403_1_play.log.tar.gz", "not gzip")]
