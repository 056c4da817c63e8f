"""Jobs that compare models build their feature table once; the listeners are made up for the test."""

import dataclasses
import random

import pytest

from listenchurn.config import PRESETS, model_features
from listenchurn.operators import models
from listenchurn.plans import model_jobs, prep


@pytest.fixture()
def tables_built(spark, monkeypatch):
    rng, built = random.Random(3), []
    rows = [(i, *[rng.gauss(3 * (i % 2), 1) for _ in model_features()], i % 2 == 1, "test" if i % 5 == 0 else "train") for i in range(400)]
    table = spark.createDataFrame(rows, ["uid", *model_features(), "label", "split"])
    monkeypatch.setattr(prep, "split_table", lambda *_: built.append(1) or table)
    return built


def check(found, built):
    rows = found.collect()
    assert len(rows) == 8 and all(r.auc_scores > 0.8 for r in rows)
    assert len(built) == 1


def test_comparison_builds_the_table_once(spark, scratch, monkeypatch, tables_built):
    small = {"boost_final": {"max_depth": 3, "rounds": 5, "min_child_weight": 1}, "forest_first": {"max_depth": 5, "num_trees": 5, "min_leaf": 5},
             "logistic_final": ("l2", 1.0)}
    monkeypatch.setattr(model_jobs, "PRESETS", dataclasses.replace(PRESETS, **small))
    check(model_jobs.compare_models(spark, scratch), tables_built)


def test_tuned_comparison_builds_the_table_once(spark, scratch, monkeypatch, tables_built):
    choice = models.Candidate({"c": 1.0}, lambda data, rows: models.fit_logistic(data, "l2", 1.0))
    monkeypatch.setattr(model_jobs, "_tuned", lambda *_: ([choice], [0.5], 0))
    check(model_jobs.churn_models(spark, scratch), tables_built)
