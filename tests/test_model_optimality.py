"""The fitted logistic regressions satisfy the optimality conditions of their objectives."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from listenchurn.config import model_features
from listenchurn.plans import model_jobs, prep


@pytest.mark.parametrize("job,penalty,c", [(model_jobs.logistic_regression, "l1", 0.01),
                                           (model_jobs.logistic_regression_l2, "l2", 10.0)])
def test_logistic_optimality(spark, data_root, job, penalty, c):
    source = f"{data_root}/sf0.01"
    coef = {r["term"]: r["coefficient"] for r in job(spark, source).collect()}
    feats = model_features()
    data = prep.standardized(spark, source)
    n = data.count()
    lam = 1.0 / (c * n)
    z = F.lit(coef["intercept"])
    for f in feats:
        z = z + F.lit(coef[f]) * F.col(f)
    resid = F.lit(1.0) / (F.lit(1.0) + F.exp(-z)) - F.col("label").cast("double")
    g = data.agg(F.avg(resid).alias("b"), *[F.avg(resid * F.col(f)).alias(f) for f in feats]).first()
    assert abs(g["b"]) < 1e-5
    for f in feats:
        w = coef[f]
        if penalty == "l2":
            assert abs(g[f] + lam * w) < 1e-5, f
        elif abs(w) > 1e-9:
            assert abs(g[f] + lam * (1 if w > 0 else -1)) < 1e-4 * max(1.0, lam * 100), f
        else:
            assert abs(g[f]) <= lam * (1 + 1e-3), f
