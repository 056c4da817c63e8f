"""Scoring, drift and backtests on a later period than the one that models learned from."""

import math

import pytest

from listenchurn.config import table_features
from listenchurn.operators import risk
from listenchurn.plans import landed, later_periods, model_jobs, prep


def test_drift_of_worked_examples(spark):
    table = lambda *values: spark.createDataFrame([(float(v),) for v in values], "x double")
    distance = lambda a, b: tuple(risk.feature_drift(a, b, ["x"]).first())
    assert distance(table(1, 2, 3), table(2, 3, 4)) == ("x", 2.0, 3.0, pytest.approx(1 / 3))
    assert distance(table(2, 3, 4), table(1, 2, 3))[3] == pytest.approx(1 / 3)
    assert distance(table(5, 5, 1), table(5, 1, 5)) == ("x", 11 / 3, 11 / 3, 0.0)
    assert distance(table(), table(1)) == ("x", None, 1.0, None) and distance(table(), table()) == ("x", None, None, None)


def test_drift_equals_a_direct_comparison(spark, data_root):
    folder = f"{data_root}/sf0.01"
    then, now = (landed.build_churn_table(spark, folder, *cal).toPandas() for cal in ((), (later_periods.CURRENT,)))
    found = {r.feature: r for r in later_periods.feature_drift(spark, folder).collect()}
    assert sorted(found) == sorted(table_features())
    for f, r in found.items():
        values = sorted(set(then[f]) | set(now[f]))
        assert r.distance == pytest.approx(max(abs((then[f] <= v).mean() - (now[f] <= v).mean()) for v in values), abs=1e-12)
        assert (r.mean_then, r.mean_now) == (pytest.approx(then[f].mean()), pytest.approx(now[f].mean()))


def test_scores_come_from_the_saved_model(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.01"
    first = {r.uid: r.probability for r in later_periods.score_current_listeners(spark, folder).collect()}

    def no_fit(*_):
        raise AssertionError("fitted again")

    monkeypatch.setattr(risk, "fit_risk_model", no_fit)
    assert first == {r.uid: r.probability for r in later_periods.score_current_listeners(spark, folder).collect()}

    weights = {r.term: r.coefficient for r in model_jobs.logistic_regression(spark, folder).collect()}
    stats = prep.logged(spark, folder).toPandas()
    listeners = later_periods._prepared(landed.build_churn_table(spark, folder, later_periods.CURRENT)).toPandas()
    assert len(first) == len(listeners)
    for row in listeners.to_dict("records"):
        z = weights["intercept"] + sum(weights[f] * (row[f] - stats[f].mean()) / stats[f].std(ddof=0)
                                       for f in table_features() if stats[f].std(ddof=0))
        assert first[row["uid"]] == pytest.approx(1 / (1 + math.exp(-z)), abs=1e-5)


def test_one_class_is_an_error(spark):
    for labels in ([], [True, True]):
        with pytest.raises(ValueError, match="churned and retained"):
            risk.fit_risk_model(spark.createDataFrame([(1.0, x) for x in labels], "x double, label boolean"), ["x"], "l1", 0.01)


def test_backtest_counts_both_periods(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {(r.model, r["sample"]): r for r in later_periods.churn_backtest(spark, folder).collect()}
    assert sorted(found) == [(m, s) for m in ("logistic_regression", "naive_bayes") for s in ("fit", "next")]
    later = landed.build_churn_table(spark, folder, later_periods.NEXT).toPandas()
    for (model, sample), r in found.items():
        # On few rows the strong penalty leaves the logistic regression without weights.
        assert 0 < r.churners < r.listeners and (r.auc > 0.5 or model == "logistic_regression" and r.auc == 0.5)
        if sample == "next":
            assert (r.listeners, r.churners) == (len(later), later.label.sum())
