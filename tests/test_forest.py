"""Random forests, on rows drawn from a known rule."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from listenchurn.operators import models
from listenchurn.session import right_sized


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(2)
    found = []
    for i in range(3000):
        x = [rng.random() for _ in range(4)]
        # The label needs both of two features, so no single split tells it.
        label = float((x[0] > 0.5) != (x[1] > 0.5)) if rng.random() < 0.95 else float(rng.random() < 0.5)
        found.append((i, Vectors.dense(x), label, i % 3))
    return spark.createDataFrame(found, ["uid", "features", "label", "fold"]).repartition(3, "uid").cache()


def scores(model, data, sizes):
    return np.array([r.scores for r in model.scores(data, sizes).orderBy("uid").collect()])


def test_grid_search_scores_each_number_of_trees(rows):
    candidates = [models.Candidate({"num_trees": n, "min_leaf": m, "max_depth": d}, None) for d, n, m in ((6, 20, 5), (6, 4, 5), (6, 20, 1400))]
    many, few, flat = models.cross_validate_forests(rows, candidates, 3)
    assert many > few > 0.8 and flat == pytest.approx(0.5)


def test_learners_use_all_cores(spark):
    """Rows that arrive in one partition are spread, so that a fit doesn't run in a single task."""
    spread = right_sized(spark.range(0, 20_000, 1, 1))
    assert spread.rdd.getNumPartitions() == 4 and spread.count() == 20_000
    assert right_sized(spark.range(0, 4_000, 1, 3)).rdd.getNumPartitions() == 1
