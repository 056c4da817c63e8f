"""Repeated, missing and late log files: small cases, and labels recomputed for every day."""

import datetime as dt

import pytest

from listenchurn.operators import activity
from listenchurn.operators.deliveries import landing_day
from listenchurn.operators.parsing import classify_landed
from listenchurn.config import DEFAULT_CALENDAR, DOWNLOAD_LAYOUT, PLAY_LAYOUT
from listenchurn.plans import deliveries
from listenchurn.sources import tables


def test_repairing_twice_changes_nothing(spark, data_root, scratch):
    """The input is made up: one file loaded three times in part, one with an impossible date, one clean."""
    landed = dt.datetime(2017, 4, 2)
    rows = [("a/20170401_1", 1, landed, b"x"), ("a/20170401_1", 2, landed, b"")] * 2 + [("a/20170401_1", 1, landed, b"x"),
            ("a/20170431_1", 1, landed, b"\xff"), ("A/20170401_1", 1, landed, b"x"), ("a/20170402_1", 1, landed, b"x")]
    schema = "file_url string, line_no int, ingested_at timestamp, line binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/play_lines.parquet")
    spark.createDataFrame(rows[-1:], schema).write.parquet(f"{scratch}/download_lines.parquet")
    once = deliveries.write_repaired_logs(spark, scratch)
    twice = deliveries.write_repaired_logs(spark, once)
    lines = lambda folder: sorted((r.file_url, r.line_no, bytes(r.line)) for r in tables.play_lines(spark, folder).collect())
    assert lines(once) == lines(twice) == sorted({(u, n, bytes(b)) for u, n, _, b in rows})
    report = lambda folder: [tuple(r) for r in spark.read.parquet(f"{folder}/repeated_files.parquet").collect()]
    assert report(once) == [("play", "a/20170401_1", 3)] and report(twice) == []
    assert tables.download_lines(spark, once).count() == 1


def labels(events):
    """Label by listener, straight from the rule."""
    seen = {}
    for kind, uid, window in events:
        seen.setdefault(uid, set()).add((kind, window <= 3))
    return {u: ("play", False) not in s and not {("down", True), ("down", False)} <= s for u, s in seen.items() if ("play", True) in s}


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_labels_of_every_day_equal_a_recount(spark, data_root, source):
    folder, cal = f"{data_root}/{source}", DEFAULT_CALENDAR
    events, days = set(), {dt.date(2017, 5, 13)}
    for kind, lines, layout in (("play", tables.play_lines, PLAY_LAYOUT), ("down", tables.download_lines, DOWNLOAD_LAYOUT)):
        table = lines(spark, folder).withColumn("landed", landing_day())
        days |= {r.landed for r in table.select("landed").distinct().collect() if r.landed > dt.date(2017, 5, 13)}
        for r in classify_landed(table, layout).filter("reason is null").select("uid", "event_date", "landed").distinct().collect():
            events |= {(kind, r.uid, w.index, r.landed) for w in cal.windows if w.contains(r.event_date)}
    final = labels([e[:3] for e in events])
    expected = []
    for day in sorted(days):
        then = labels([e[:3] for e in events if e[3] <= day])
        expected.append((day, len(then), sum(then.values()), sum(c and not final[u] for u, c in then.items()), len(final) - len(then)))
    assert sorted(map(tuple, deliveries.label_settling(spark, folder).collect())) == expected
    assert expected[-1][3:] == (0, 0)


def test_follow_through_of_a_worked_example(spark):
    day = lambda d: dt.date(2017, 4, d)
    rows = [("down", 0, 1, day(10)), ("down", 0, 1, day(20)), ("play", 0, 1, day(9)), ("play", 0, 1, day(10)), ("play", 0, 1, day(30)),
            ("down", 7, 1, day(10)), ("play", 7, 2, day(10)), ("play", 8, 1, day(10)), ("down", 8, 3, dt.date(2017, 3, 29))]
    found = activity.download_follow_through(spark.createDataFrame(rows * 2, "kind string, uid long, song_id long, event_date date"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0, 0, 0, 1), (2, 2, 1, 1, 1, 1)]
