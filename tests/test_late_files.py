"""Late log files are applied in the order in which they landed; all lines here are made up for the test."""

import datetime as dt

from listenchurn.operators import parsing
from listenchurn.plans import stream_jobs


def test_batches_follow_the_landing_order(spark, scratch, monkeypatch):
    parses, classify = [], parsing.classify
    monkeypatch.setattr(parsing, "classify", lambda *a, **k: parses.append(1) or classify(*a, **k))

    def land(name, *files):
        rows = [(f"x/{day}_1_play.log", 1, dt.datetime(2017, month, landed), b"7\tar\t%d\t0\tSong\tA\t100\t200\t0" % song)
                for day, month, landed, song in files]
        spark.createDataFrame(rows, "file_url string, line_no int, ingested_at timestamp, line binary").write.parquet(f"{scratch}/{name}.parquet")

    def versions():
        table = stream_jobs.late_files_table(spark, scratch)
        return [[tuple(r)[:3] for r in spark.read.parquet(path).orderBy("window").collect()] for _, path in sorted(table.committed(spark).items())]

    land("play_lines_a", ("20170402", 4, 28, 3), ("20170401", 4, 2, 1), ("20170410", 4, 11, 2))
    stream_jobs.late_files_table(spark, scratch)
    assert len(parses) == 1  # the lines are parsed as they land, not again for each of the three batches
    first = [[(7, 1, 1)], [(7, 1, 1), (7, 2, 1)], [(7, 1, 2), (7, 2, 1)]]
    assert versions() == first == versions()
    # A file that landed early but is met late must not hide the plays applied before it.
    land("play_lines_b", ("20170403", 4, 4, 4))
    assert versions() == [*first, [(7, 1, 3), (7, 2, 1)]]
