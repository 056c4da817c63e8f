"""Hand-worked cases on small rows built here; every value below is made up for the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from listenchurn.config import DOWNLOAD_LAYOUT, PLAY_LAYOUT, table_features
from listenchurn.functions.ranking import exact_quantiles
from listenchurn.operators import features as feat
from listenchurn.operators import models, outliers, parsing, prepare

D = dt.date


def lines(spark, rows, url="x/20170401_1_play.log"):
    data = [(url, i + 1, dt.datetime(2017, 4, 2), r.encode() if isinstance(r, str) else r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "file_url string, line_no int, ingested_at timestamp, line binary")


PLAY_CASES = [
    ("1\tar\t10\t0\tSong\tA\t100\t200\t0", None, "Song", "A"),
    ("1\tar\t10\t0\tPart\tTwo\tA\t100\t200\t0", None, "Part Two", "A"),
    ("+1 \tip\t10\t0\t歌\t 歌手 \t0\t200\t1", None, "歌", "歌手"),
    ("1\tar\t10\t0\t\t\t300\t200\t0", None, "", ""),
    ("1\tar\t10\t0\tSong\tA\t100\t200", "too_few_fields", None, None),
    ("1\tar\t10\t0\tSong\tA\t12.5\t200\t0", "bad_integer", None, None),
    ("1\tar\t10\tx\tSong\tA\t100\t200\t0", "bad_integer", None, None),
    ("1\tar\t10\t0\tSong\tA\t100\t200\t0\t", "bad_integer", None, None),
    ("1\tar\t10\t0\tSong\tA\t100\t0\t0", "out_of_range", None, None),
    ("1\tar\t10\t0\tSong\tA\t-1\t200\t0", "out_of_range", None, None),
    ("1\tar\t10\t0\tSong\tA\t１００\t200\t0", "bad_integer", None, None),
    ("1\tar\t10\t0\tSong\tA\t1_0\t200\t0", "bad_integer", None, None),
    ("99999999999999999999\tar\t10\t0\tSong\tA\t1\t200\t0", "bad_integer", None, None),
    ("　1　\tar\t10\t0\tSong\tA\t1\t200\t0\r", None, "Song", "A"),
    (b"1\tar\t10\t0\tSong\t\xff\t1\t200\t0", "invalid_utf8", None, None),
]


@pytest.mark.parametrize("line,reason,name,singer", PLAY_CASES)
def test_play_line_cases(spark, line, reason, name, singer):
    r = parsing.classify_landed(lines(spark, [line]), PLAY_LAYOUT).first()
    assert r["reason"] == reason
    if reason is None:
        assert (r["uid"], r["song_name"], r["singer"]) == (1, name, singer)


@pytest.mark.parametrize("line,reason", [
    ("1\tar\t10\tSong\tA\t0", None), ("1\tar\t10\tPart\tTwo\tA\t-1", None),
    ("1\tar\t10\tSong\tA", "too_few_fields"), ("1\tar\tx\tSong\tA\t0", "bad_integer"),
])
def test_download_line_cases(spark, line, reason):
    assert parsing.classify_landed(lines(spark, [line]), DOWNLOAD_LAYOUT).first()["reason"] == reason


def test_bad_file_dates(spark):
    for url in ("x/20170431_9_play.log", "x/README_play.log", "x/2017041_play.log"):
        r = parsing.classify_landed(lines(spark, ["1\tar\t10\t0\tS\tA\t1\t2\t0"], url), PLAY_LAYOUT).first()
        assert r["reason"] == "bad_date", url


def worked_example(spark):
    plays = [(D(2017, 3, 29), 1, 10, "A", 100, 200), (D(2017, 4, 8), 1, 10, "A", 300, 200),
             (D(2017, 4, 9), 1, 11, "B", 50, 200), (D(2017, 4, 30), 1, 12, "", 0, 100),
             (D(2017, 5, 1), 1, 10, "A", 10, 200), (D(2017, 4, 20), 2, 10, "A", 60, 240),
             (D(2017, 5, 13), 2, 10, "A", 10, 200), (D(2017, 4, 1), 3, 11, "B", 200, 200),
             (D(2017, 4, 19), 4, 11, "B", 20, 200), (D(2017, 5, 12), 5, 10, "A", 10, 200)]
    downs = [(D(2017, 3, 30), 1, 10, "A"), (D(2017, 3, 30), 1, 10, "A"), (D(2017, 5, 2), 3, 11, "B"),
             (D(2017, 4, 10), 4, 11, "B"), (D(2017, 5, 3), 4, 11, "B"), (D(2017, 4, 15), 6, 10, "A")]
    p = spark.createDataFrame(plays, "event_date date, uid bigint, song_id bigint, singer string, "
                                     "play_time bigint, song_length bigint")
    d = spark.createDataFrame(downs, "event_date date, uid bigint, song_id bigint, singer string")
    return p, d


def test_worked_feature_example(spark):
    p, d = worked_example(spark)
    t = {r["uid"]: r for r in feat.churn_table(feat.play_window_features(p), feat.download_window_features(d)).collect()}
    assert sorted(t) == [1, 2, 3, 4]
    u1 = t[1]
    assert (u1["play_freq_1st"], u1["play_perc_1st"], u1["play_songs_1st"], u1["play_sum_1st"]) == (2, 0.75, 1, 400)
    assert (u1["play_perc_2nd"], u1["play_perc_3rd"], u1["play_singers_3rd"]) == (0.25, 0.0, 1)
    assert (u1["days_from_lastplay"], u1["down_freq_1st"], u1["days_from_lastdown"], u1["label"]) == (1, 2, 32, False)
    assert (t[2]["days_from_lastplay"], t[2]["days_from_lastdown"], t[2]["label"]) == (11, 60, True)
    assert (t[3]["days_from_lastplay"], t[3]["label"]) == (30, True)
    assert (t[4]["play_perc_2nd"], t[4]["down_freq_2nd"], t[4]["days_from_lastdown"], t[4]["label"]) == (0.1, 1, 21, False)
    w = feat.assign_windows(p.withColumn("file_url", F.lit("u")), d.withColumn("file_url", F.lit("u")))
    any_act = {r["uid"]: r["label"] for r in feat.churn_label_any_activity(w).collect()}
    assert any_act[3] is False and any_act[2] is True


def test_window_four_changes_labels_not_features(spark):
    p, d = worked_example(spark)
    base = feat.churn_table(feat.play_window_features(p), feat.download_window_features(d))
    p2 = p.filter(F.col("event_date") < D(2017, 5, 1))
    other = feat.churn_table(feat.play_window_features(p2), feat.download_window_features(d))
    cols = table_features()
    assert sorted(base.select("uid", *cols).collect()) == sorted(other.select("uid", *cols).collect())
    assert base.filter("uid = 1").first()["label"] is False and other.filter("uid = 1").first()["label"] is True


def test_trim_thresholds(spark):
    t = spark.createDataFrame([(i, float(i)) for i in range(1, 101)], "uid bigint, x double")
    q = exact_quantiles(t, ["x"], [(0.99, "p")]).first()["value"]
    assert abs(q - 99.01) < 1e-9
    assert outliers.outlier_trim(t, {"x": q}).count() == 99
    t2 = spark.createDataFrame([(i, float(v)) for i, v in enumerate(list(range(1, 99)) + [100, 100])],
                               "uid bigint, x double")
    q2 = exact_quantiles(t2, ["x"], [(0.99, "p")]).first()["value"]
    assert q2 == 100.0
    assert outliers.outlier_trim(t2, {"x": q2}).count() == 98
    assert outliers.outlier_trim(t2, {"x": q2}, inclusive=True).count() == 100


def test_transforms(spark):
    t = spark.createDataFrame([(1, 0, 1), (2, 475000, 10), (3, 475001, 0)], "uid bigint, s bigint, f bigint")
    assert [r["s"] for r in prepare.cap_values(t, ["s"]).orderBy("uid").collect()] == [0, 475000, 475000]
    logs = [r["f"] for r in prepare.log_transform(t, ["f"]).orderBy("uid").collect()]
    assert logs[0] == 0.0 and abs(logs[1] - 2.302585) < 1e-6 and logs[2] == -1.0
    z = prepare.standardize(spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "uid bigint, x double"), ["x"])
    got = [r["x"] for r in z.orderBy("uid").collect()]
    assert all(abs(a - b) < 1e-6 for a, b in zip(got, [-1.224745, 0.0, 1.224745]))


def scored_example(spark):
    pos = [0.9, 0.6, 0.4]
    neg = [0.7, 0.4, 0.3, 0.2, 0.1]
    rows = [(i, True, s, s > 0.5) for i, s in enumerate(pos)] + [(10 + i, False, s, s > 0.5) for i, s in enumerate(neg)]
    return spark.createDataFrame(rows, "uid bigint, actual boolean, score double, prediction boolean")


def test_naive_bayes_example(spark):
    t = spark.createDataFrame([(1, 1.0, 2.0, False)] * 3 + [(2, 2.0, 1.0, True)], "uid bigint, a double, b double, label boolean")
    m = {(r["label"], r["feature"]): (r["log_prob"], r["log_prior"]) for r in models.fit_naive_bayes(t, ["a", "b"]).collect()}
    assert abs(math.exp(m[(False, "a")][0]) - 0.35) < 1e-12 and abs(math.exp(m[(True, "a")][0]) - 0.625) < 1e-12
    assert abs(math.exp(m[(False, "a")][1]) - 0.75) < 1e-12


def test_folds_are_stratified_and_complete(spark):
    t = spark.createDataFrame([(i, i % 7 == 0) for i in range(1000)], "uid bigint, label boolean")
    f = prepare.cv_folds(t)
    assert f.count() == 1000 and f.select("uid").distinct().count() == 1000
    sizes = f.groupBy("label", "fold").count().collect()
    for lab in (True, False):
        c = [r["count"] for r in sizes if r["label"] == lab]
        assert len(c) == 5 and max(c) - min(c) <= 1


def test_split_depends_only_on_uid(spark):
    t = spark.createDataFrame([(i, True) for i in range(4000)], "uid bigint, label boolean")
    a = {r["uid"]: r["split"] for r in prepare.train_test_split(t.repartition(7)).collect()}
    b = {r["uid"]: r["split"] for r in prepare.train_test_split(t.orderBy(F.desc("uid")).coalesce(1)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.3) <= 4 * math.sqrt(0.21 / len(a))


def test_label_rule_any_activity(spark):
    p, d = worked_example(spark)
    pf, df = feat.play_window_features(p), feat.download_window_features(d)
    got = {r["uid"]: r["label"] for r in feat.churn_table(pf, df, label_rule="any_activity").collect()}
    assert got == {1: False, 2: True, 3: False, 4: False}
    with pytest.raises(ValueError):
        feat.churn_table(pf, df, label_rule="other")
