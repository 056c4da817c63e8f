"""Churn classifiers, their tuning and their comparison.

Logistic regression minimises the summed loss plus penalty / C, so C has the
same meaning for every fold and refit. Naive Bayes is the closed form of one
aggregation by label. In a grid search, the logistic fits share their passes
over the data, and so do the boosted ones; forests that differ only in their
number of trees share their trees. Only model parameters and scores reach the
driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenchurn.config import PRESETS
from listenchurn.operators.boosting import BoostedModel, BoostingProblem, fit_boosted_models
from listenchurn.operators.forest import RandomForest
from listenchurn.operators.logistic import LogisticModel, LogisticProblem, churn_probability, fit_logistic_models
from listenchurn.operators.metrics import auc_from_scores
from listenchurn.session import durable

SEED = 16


def assemble(table: DataFrame, features: list[str], keep: tuple[str, ...] = ("uid",)) -> DataFrame:
    """uid, the feature vector in `features` order, label as 0.0 / 1.0, plus `keep` columns."""
    v = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    extra = [c for c in table.columns if c in keep or c in ("split", "fold")]
    return v.transform(table).select(*dict.fromkeys(extra), "features",
                                     F.col("label").cast("double").alias("label"))


# Logistic regression

def fit_logistic(data: DataFrame, penalty: str, c: float) -> LogisticModel:
    """The optimum for one penalty and C, on all rows."""
    return fit_logistic_models(data, [LogisticProblem(penalty, c)])[0]


def coefficient_table(spark: SparkSession, model, features: list[str]) -> DataFrame:
    """(term, coefficient): the 23 feature weights and the intercept."""
    rows = [(f, float(w)) for f, w in zip(features, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def rank_features(coefficients: DataFrame) -> DataFrame:
    """Features ranked by signed weight, largest first; ties by name. All rows, no limit."""
    w = Window.orderBy(F.col("coefficient").desc(), F.col("feature").asc())
    c = coefficients.filter(F.col("term") != "intercept").withColumnRenamed("term", "feature")
    return c.select("feature", "coefficient", F.row_number().over(w).alias("rank"))


def probability_of_churn(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("probability", vector_to_array(F.col("probability"))[1])


def predict(model, data: DataFrame, keep: tuple[str, ...] = ("uid",)) -> DataFrame:
    """(keep..., label, probability, prediction) with prediction true above 0.5."""
    p = probability_of_churn(model.transform(data))
    return p.select(*[c for c in keep if c in data.columns], (F.col("label") == 1.0).alias("label"),
                    "probability", (F.col("probability") > 0.5).alias("prediction"))


# Naive Bayes (multinomial, additive smoothing, priors from the data)

def fit_naive_bayes(scaled: DataFrame, features: list[str], alpha: float = PRESETS.bayes_smoothing) -> DataFrame:
    """(label, feature, log_prob, log_prior) from one aggregation by label."""
    sums = scaled.groupBy("label").agg(F.count(F.lit(1)).alias("rows"),
                                        *[F.sum(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)])
    total_rows = F.sum("rows").over(Window.partitionBy())
    class_total = sum((F.col(f"s{i}") for i in range(len(features))), F.lit(0.0))
    k = len(features)
    per = sums.select("label", F.ln(F.col("rows") / total_rows).alias("log_prior"), class_total.alias("_tot"),
                      *[F.col(f"s{i}") for i in range(k)])
    return per.select("label", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.ln((F.col(f"s{i}") + alpha) / (F.col("_tot") + k * alpha)).alias("log_prob"))
        for i, f in enumerate(features)])).alias("p"), "log_prior").select("label", "p.feature", "p.log_prob",
                                                                           "log_prior")


def naive_bayes_scores(scaled: DataFrame, model: DataFrame, features: list[str]) -> DataFrame:
    """Per row: churn probability from the joint log-likelihoods; ties predict retained."""
    params = {(r["label"], r["feature"]): (r["log_prob"], r["log_prior"]) for r in model.collect()}
    jll = {}
    for cls in (True, False):
        prior = next(v[1] for (c, _), v in params.items() if c == cls) if any(c == cls for c, _ in params) else None
        if prior is None:
            jll[cls] = F.lit(float("-inf"))
            continue
        expr = F.lit(prior)
        for f in features:
            expr = expr + F.col(f).cast("double") * F.lit(params[(cls, f)][0])
        jll[cls] = expr
    diff = jll[False] - jll[True]
    return scaled.select(*[c for c in ("uid", "split") if c in scaled.columns], "label",
                         (F.lit(1.0) / (F.lit(1.0) + F.exp(diff))).alias("probability"),
                         (jll[True] > jll[False]).alias("prediction"))


# Trees

def random_forest(max_depth: int, num_trees: int, min_leaf: int, seed: int = SEED) -> RandomForest:
    # Features per split: floor(sqrt(23)) = 4.
    return RandomForest(max_depth, num_trees, min_leaf, tried=4, seed=seed)


def fit_boosted(data: DataFrame, problems: list[BoostingProblem]) -> list[BoostedModel]:
    return fit_boosted_models(data, problems, rate=PRESETS.boost_rate, row_share=PRESETS.boost_subsample,
                              feature_share=PRESETS.boost_colsample, seed=SEED)


def importance_table(spark: SparkSession, model, features: list[str]) -> DataFrame:
    rows = [(f, float(w)) for f, w in zip(features, model.featureImportances.toArray())]
    t = spark.createDataFrame(rows, "feature string, importance double")
    return t.select("feature", "importance",
                    F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).alias("rank"))


# Tuning

@dataclass
class Candidate:
    params: dict
    build: object   # callable(train DataFrame, rows) -> fitted model


def logistic_candidates(grid_c=PRESETS.logistic_grid_c, penalties=PRESETS.logistic_grid_penalty) -> list[Candidate]:
    return [Candidate({"penalty": p, "c": c}, (lambda p, c: lambda data, n: fit_logistic(data, p, c))(p, c))
            for c in grid_c for p in penalties]


def cross_validate_logistic(folded: DataFrame, candidates: list[Candidate], k: int) -> list[float]:
    """Mean held-out AUC of each candidate over the k folds of `folded` (column `fold`); all fits share their passes."""
    problems = [(i, LogisticProblem(**c.params, held_out=fold)) for i, c in enumerate(candidates) for fold in range(k)]
    fitted = fit_logistic_models(folded, [p for _, p in problems])
    weights = folded.sparkSession.createDataFrame(
        [(i, p.held_out, m.weights[:-1].tolist(), m.intercept) for (i, p), m in zip(problems, fitted)],
        "candidate int, fold int, weights array<double>, intercept double")
    return mean_areas(folded.join(F.broadcast(weights), "fold").select(
        "candidate", "fold", (F.col("label") == 1.0).alias("actual"),
        churn_probability(F.col("weights"), F.col("intercept")).alias("score")), len(candidates))


def mean_areas(scored: DataFrame, candidates: int) -> list[float]:
    """The mean ROC area of each candidate over its folds."""
    areas: dict[int, list[float]] = {i: [] for i in range(candidates)}
    for r in auc_from_scores(scored, ["candidate", "fold"]).collect():
        areas[r.candidate].append(math.nan if r.auc is None else r.auc)
    return [sum(a) / len(a) if a else math.nan for a in areas.values()]


def cross_validate_boosted(folded: DataFrame, candidates: list[Candidate], k: int) -> list[float]:
    """As `cross_validate_logistic`, for boosted trees."""
    problems = [(i, BoostingProblem(**c.params, rounds=PRESETS.boost_grid_rounds, held_out=fold,
                                    min_child_weight=PRESETS.boost_grid_child_weight))
                for i, c in enumerate(candidates) for fold in range(k)]
    scored = None
    for (i, p), model in zip(problems, fit_boosted(folded, [p for _, p in problems])):
        part = model.transform(folded.filter(F.col("fold") == p.held_out)).select(
            F.lit(i).alias("candidate"), "fold", (F.col("label") == 1.0).alias("actual"),
            vector_to_array("probability")[1].alias("score"))
        scored = part if scored is None else scored.unionByName(part)
    return mean_areas(scored, len(candidates))


def cross_validate_forests(folded: DataFrame, candidates: list[Candidate], k: int) -> list[float]:
    """As `cross_validate_logistic`, for forests.

    Those that differ only in their number of trees are the first trees of the
    largest one, which is fitted once for each fold.
    """
    alike: dict[tuple, list[tuple[int, int]]] = {}
    for i, c in enumerate(candidates):
        alike.setdefault((c.params["max_depth"], c.params["min_leaf"]), []).append((c.params["num_trees"], i))

    def scored(job: tuple) -> DataFrame:
        (depth, leaf), fold = job
        sizes, numbers = zip(*sorted(alike[depth, leaf]))
        model = random_forest(depth, sizes[-1], leaf).fit(folded.filter(F.col("fold") != fold))
        found = model.scores(folded.filter(F.col("fold") == fold), list(sizes)).select(
            "fold", "label", F.explode(F.arrays_zip(F.array(*map(F.lit, numbers)).alias("candidate"), F.col("scores").alias("score"))).alias("s"))
        return durable(found.select("s.candidate", "fold", (F.col("label") == 1.0).alias("actual"), "s.score"))

    with ThreadPoolExecutor(3) as pool:
        parts = list(pool.map(scored, [(same, fold) for same in alike for fold in range(k)]))
    return mean_areas(reduce(DataFrame.unionByName, parts), len(candidates))


def forest_candidates() -> list[Candidate]:
    d = PRESETS.forest_grid_depth
    return [Candidate({"num_trees": t, "min_leaf": m, "max_depth": d},
                      (lambda t, m: lambda data, n: random_forest(d, t, m).fit(data))(t, m))
            for t in PRESETS.forest_grid_trees for m in PRESETS.forest_grid_leaf]


def boosted_candidates() -> list[Candidate]:
    r, w = PRESETS.boost_grid_rounds, PRESETS.boost_grid_child_weight
    return [Candidate({"max_depth": depth}, (lambda depth: lambda data, n: fit_boosted(data, [BoostingProblem(depth, r, w)])[0])(depth))
            for depth in PRESETS.boost_grid_depth]


def best_index(means: list[float], order_key) -> int:
    """Highest mean AUC; ties broken by `order_key` (smaller first)."""
    idx = list(range(len(means)))
    return min(idx, key=lambda i: (-(means[i] if not math.isnan(means[i]) else -1.0), order_key(i)))
