"""Laws of the approximate variants, checked against their exact counterparts."""

from pyspark.sql import functions as F

from listenchurn.config import SUMMARY_PERCENTILES, table_features
from listenchurn.plans import landed, reports


def test_approx_window_features_within_five_percent(spark, data_root):
    source = f"{data_root}/sf0.01"
    exact = landed.play_window_features(spark, source)
    approx = landed.approx_play_window_features(spark, source)
    j = exact.alias("e").join(approx.alias("a"), ["uid", "window"])
    assert j.count() == exact.count() == approx.count()
    rel = lambda c: F.abs(F.col(f"a.{c}") - F.col(f"e.{c}")) / F.col(f"e.{c}")
    within = j.filter((rel("play_songs") <= 0.05) & (rel("play_singers") <= 0.05)).count()
    assert within >= 0.99 * j.count()
    assert j.filter((F.col("a.play_songs") < 1) | (F.col("a.play_singers") < 1)).count() == 0
    assert j.filter((F.col("a.play_freq") != F.col("e.play_freq")) | (F.col("a.play_sum") != F.col("e.play_sum"))).count() == 0


def test_approx_percentiles_rank_error(spark, data_root):
    source = f"{data_root}/sf0.01"
    table = landed.churn_table(spark, source)
    n = table.count()
    summary = {r["feature"]: r for r in reports.approx_feature_summary(spark, source).collect()}
    aggs, keys = [], []
    for f in table_features():
        row = summary[f]
        qs = [row[name] for _, name in SUMMARY_PERCENTILES]
        assert qs == sorted(qs), f
        for p, name in SUMMARY_PERCENTILES:
            q = row[name]
            keys.append((f, name, p))
            aggs += [F.count_if(F.col(f) < q), F.count_if(F.col(f) <= q)]
    counts = table.agg(*aggs).first()
    for i, (f, name, p) in enumerate(keys):
        below, at_most = counts[2 * i], counts[2 * i + 1]
        assert below <= p * n + 0.001 * n + 1e-9 and at_most >= p * n - 0.001 * n - 1e-9, (f, name)
