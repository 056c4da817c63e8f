"""What parsing and counting cost, read from physical plans; the lines are made up for the test."""

import datetime as dt
import re

import pytest

from listenchurn.operators import features, parsing


@pytest.fixture()
def lines(spark, scratch):
    rows = [("x/20170401_1_play.log", i, dt.datetime(2017, 4, 2), b"7\tar\t%d\t0\tSong\t%s\t100\t200\t0" % (i, singer))
            for i, singer in enumerate((b"A", b"", b"B"))]
    spark.createDataFrame(rows, "file_url string, line_no int, ingested_at timestamp, line binary").write.parquet(f"{scratch}/lines")
    return spark.read.parquet(f"{scratch}/lines")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fields_are_read_once(lines):
    found = plan(parsing.valid_plays(lines))
    assert found.count("split(") == 1
    assert found.count("try_cast(") == 7  # six integers and the date


def test_approximate_counts_start_small_and_know_empty_singers(lines):
    found = features.approx_play_window_features(parsing.valid_plays(lines))
    assert "approx_count_distinct" not in plan(found)  # its registers take their full size for a single song
    assert [(r.play_songs, r.play_singers) for r in found.collect()] == [(3, 3)]


def test_window_features_count_a_play_for_its_song_and_its_singer_only(spark):
    day = dt.date(2017, 4, 2)
    plays = spark.createDataFrame([(7, day, 1, "A", 50, 100), (7, day, 1, "B", 300, 200), (7, day, None, "B", 0, 100), (7, day, 2, None, 10, 100),
                                   (8, day, None, None, 20, 100)],
                                  "uid long, event_date date, song_id long, singer string, play_time long, song_length long")
    found = features.play_window_features(plays)
    rows = re.search(r"Expand \[(\[.*?\])\]", plan(found))[1]
    assert rows.count("[") == 2
    assert sorted(map(tuple, found.collect())) == [(7, 1, 4, pytest.approx(0.4), 2, 2, 360, day), (8, 1, 1, pytest.approx(0.2), 0, 0, 20, day)]
