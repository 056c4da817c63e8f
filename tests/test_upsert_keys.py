"""Recomputing the rows of touched keys; the events are made up for the test."""

from pyspark.sql import functions as F

from listenchurn.streaming import upsert


def test_many_keys_are_picked_after_the_aggregation(spark, monkeypatch):
    events = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1)], "uid int, window int")
    keys = spark.createDataFrame([(1, 1), (2, 1)], "uid int, window int")
    met = []

    def counted(rows):
        met.append(rows.count())
        return rows.groupBy("uid", "window").agg(F.count("*").alias("n"))

    for most in (10, 1):
        monkeypatch.setattr(upsert, "BROADCAST_MAX_KEYS", most)
        found = upsert.rows_of_keys(events, keys, ["uid", "window"], counted)
        assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (2, 1, 1)]
    assert met == [3, 4]
