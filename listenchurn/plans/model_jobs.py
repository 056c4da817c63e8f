"""Model jobs of a folder: fits, predictions, grid searches, refits, comparisons.

Inputs come from plans.prep (trimmed, capped, log-transformed, standardized
table with the seeded split and stratified folds). The assembled training
and scoring tables are checkpointed once, since every fit reads them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenchurn.config import DEFAULT_CALENDAR, NUM_FOLDS, PRESETS, SPLIT_SEED, model_features
from listenchurn.operators import metrics, models, prepare
from listenchurn.plans import prep
from listenchurn.session import durable, input_signature, memo_table, right_sized

FEATURES = model_features()


def _std_assembled(spark: SparkSession, source_dir: str) -> DataFrame:
    return right_sized(models.assemble(prep.standardized(spark, source_dir), FEATURES))


def _split_assembled(spark: SparkSession, source_dir: str) -> DataFrame:
    return right_sized(models.assemble(prep.split_table(spark, source_dir), FEATURES, keep=("uid", "split")))


def _folded_train(spark: SparkSession, source_dir: str) -> DataFrame:
    train = prep.split_table(spark, source_dir).filter(F.col("split") == "train")
    return right_sized(models.assemble(prepare.cv_folds(train), FEATURES, keep=("uid", "fold")))


def _final_logistic(spark: SparkSession, source_dir: str, data: DataFrame | None = None):
    penalty, c = PRESETS.logistic_final
    return models.fit_logistic(data if data is not None else _std_assembled(spark, source_dir), penalty, c)


def logistic_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.coefficient_table(spark, _final_logistic(spark, source_dir), FEATURES)


def logistic_regression_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    penalty, c = PRESETS.logistic_first
    return models.coefficient_table(spark, models.fit_logistic(_std_assembled(spark, source_dir), penalty, c),
                                    FEATURES)


def rank_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.rank_features(logistic_regression(spark, source_dir))


def batch_predict(spark: SparkSession, source_dir: str) -> DataFrame:
    data = _std_assembled(spark, source_dir)
    return models.predict(_final_logistic(spark, source_dir, data), data)


def _scaled_log_table(spark: SparkSession, source_dir: str):
    logged = prep.logged(spark, source_dir)
    stats = prepare.column_stats(logged, FEATURES)
    return prepare.min_max_scale(logged, FEATURES, stats)


def naive_bayes(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.fit_naive_bayes(_scaled_log_table(spark, source_dir), FEATURES)


def naive_bayes_predict(spark: SparkSession, source_dir: str) -> DataFrame:
    scaled = durable(_scaled_log_table(spark, source_dir))
    model = models.fit_naive_bayes(scaled, FEATURES)
    return models.naive_bayes_scores(scaled, model, FEATURES).select("uid", "label", "probability", "prediction")


def _train(spark: SparkSession, source_dir: str) -> DataFrame:
    return _split_assembled(spark, source_dir).filter(F.col("split") == "train")


def random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    p = PRESETS.forest_first
    model = models.random_forest(p["max_depth"], p["num_trees"], p["min_leaf"]).fit(_train(spark, source_dir))
    return models.importance_table(spark, model, FEATURES)


def boosted_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    p = PRESETS.boost_final
    model = models.fit_boosted(_train(spark, source_dir), [models.BoostingProblem(**p)])[0]
    return models.importance_table(spark, model, FEATURES)


def _candidates(family: str):
    if family == "logistic":
        cands = models.logistic_candidates()
        return cands, lambda i: (cands[i].params["c"], cands[i].params["penalty"] != "l1")
    if family == "forest":
        cands = models.forest_candidates()
        return cands, lambda i: (cands[i].params["num_trees"], cands[i].params["min_leaf"])
    cands = models.boosted_candidates()
    return cands, lambda i: cands[i].params["max_depth"]


def _tuned(spark: SparkSession, source_dir: str, family: str, folded: Callable[[], DataFrame] | None = None):
    """(candidates, mean AUCs, best index); scores are kept per input and everything that they depend on."""
    cands, order = _candidates(family)
    key = input_signature(spark, [f"{source_dir.rstrip('/')}/{t}.parquet" for t in ("play_lines", "download_lines")])
    settings = (PRESETS, DEFAULT_CALENDAR, NUM_FOLDS, SPLIT_SEED, models.SEED, [c.params for c in cands])
    grid = hashlib.sha1(repr(settings).encode()).hexdigest()[:12]

    def build():
        data = folded() if folded else _folded_train(spark, source_dir)
        validate = {"logistic": models.cross_validate_logistic, "forest": models.cross_validate_forests,
                    "boosted": models.cross_validate_boosted}[family]
        return spark.createDataFrame(list(enumerate(validate(data, cands, NUM_FOLDS))), "candidate int, mean_auc double")

    scores = memo_table(spark, f"tune_{family}", f"{key}-{grid}", build)
    by_index = {r["candidate"]: r["mean_auc"] for r in scores.collect()}
    means = [by_index[i] for i in range(len(cands))]
    return cands, means, models.best_index(means, order)


def tune_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    cands, means, best = _tuned(spark, source_dir, "logistic")
    rows = [(c.params["penalty"], float(c.params["c"]), m, i == best) for i, (c, m) in enumerate(zip(cands, means))]
    return spark.createDataFrame(rows, "penalty string, c double, mean_auc double, best boolean")


def tune_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    cands, means, best = _tuned(spark, source_dir, "forest")
    rows = [(c.params["num_trees"], c.params["min_leaf"], c.params["max_depth"], m, i == best)
            for i, (c, m) in enumerate(zip(cands, means))]
    return spark.createDataFrame(rows, "num_trees int, min_leaf int, max_depth int, mean_auc double, best boolean")


def tune_boosted(spark: SparkSession, source_dir: str) -> DataFrame:
    cands, means, best = _tuned(spark, source_dir, "boosted")
    rows = [(c.params["max_depth"], m, i == best) for i, (c, m) in enumerate(zip(cands, means))]
    return spark.createDataFrame(rows, "max_depth int, mean_auc double, best boolean")


def _scored(pred: DataFrame, model: str, split: str) -> DataFrame:
    return pred.select(F.lit(model).alias("model"), F.lit(split).alias("split"), "uid",
                       F.col("label").alias("actual"), F.col("probability").alias("score"), "prediction")


def _predictions_by_split(model, data: DataFrame, name: str) -> DataFrame:
    out = None
    for split in ("train", "test"):
        p = _scored(models.predict(model, data.filter(F.col("split") == split), keep=("uid",)), name, split)
        out = p if out is None else out.unionByName(p)
    return out


def _bayes_predictions(split: DataFrame) -> DataFrame:
    train_stats = prepare.column_stats(split.filter(F.col("split") == "train"), FEATURES)
    scaled = durable(prepare.min_max_scale(split, FEATURES, train_stats, clamp=True))
    model = models.fit_naive_bayes(scaled.filter(F.col("split") == "train"), FEATURES)
    s = models.naive_bayes_scores(scaled, model, FEATURES)
    return s.select(F.lit("naive_bayes").alias("model"), "split", "uid", F.col("label").alias("actual"),
                    F.col("probability").alias("score"), "prediction")


def comparison(scored: DataFrame) -> DataFrame:
    """Per (model, split): accuracy, precision, recall, F1, AUC of hard predictions and of scores."""
    scored = durable(scored)
    m = metrics.classification_metrics(scored, ["model", "split"])
    m = m.withColumn("auc_labels", metrics.auc_labels_column())
    a = metrics.auc_from_scores(scored, ["model", "split"])
    return m.join(a, ["model", "split"]).select("model", "split", "tp", "fp", "tn", "fn", "accuracy", "precision",
                                                "recall", "f1", "auc_labels", F.col("auc").alias("auc_scores"))


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four models with the preset parameters, each on its own training and test rows."""
    split = durable(prep.split_table(spark, source_dir))
    data = right_sized(models.assemble(split, FEATURES, keep=("uid", "split")))
    train = data.filter(F.col("split") == "train")
    lp, lc = PRESETS.logistic_final
    rf, gb = PRESETS.forest_first, PRESETS.boost_final
    fitted = [("logistic_regression", models.fit_logistic(train, lp, lc)),
              ("random_forest", models.random_forest(rf["max_depth"], rf["num_trees"], rf["min_leaf"]).fit(train)),
              ("boosted_trees", models.fit_boosted(train, [models.BoostingProblem(**gb)])[0])]
    scored = _bayes_predictions(split)
    for name, model in fitted:
        scored = scored.unionByName(_predictions_by_split(model, data, name))
    return comparison(scored)


def _refit(spark: SparkSession, source_dir: str):
    """The split table, the same as vectors, and each family tuned and refitted on its training rows; the families run side by side."""
    split = durable(prep.split_table(spark, source_dir))
    data = right_sized(models.assemble(split, FEATURES, keep=("uid", "split")))
    train = data.filter(F.col("split") == "train")
    rows = train.count()
    folds = right_sized(models.assemble(prepare.cv_folds(split.filter(F.col("split") == "train")), FEATURES, keep=("uid", "fold")))

    def fitted(family: str):
        cands, means, best = _tuned(spark, source_dir, family, lambda: folds)
        return family, cands[best].params, means[best], cands[best].build(train, rows)

    with ThreadPoolExecutor(3) as pool:
        return split, data, list(pool.map(fitted, ("logistic", "forest", "boosted")))


def refit_best(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each family refit on the whole training split with its grid search's choice."""
    _, data, fitted = _refit(spark, source_dir)
    rows = []
    for family, params, cv_auc, model in fitted:
        s = _predictions_by_split(model, data, family)
        aucs = {r["split"]: r["auc"] for r in metrics.auc_from_scores(s, ["split"]).collect()}
        rows.append((family, ", ".join(f"{k}={v}" for k, v in sorted(params.items())), cv_auc,
                     aucs.get("train"), aucs.get("test")))
    return spark.createDataFrame(rows, "model string, params string, cv_auc double, train_auc double, test_auc double")


def churn_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tune, refit and compare all four families: the comparison table with chosen parameters."""
    split, data, fitted = _refit(spark, source_dir)
    scored = _bayes_predictions(split)
    params = {"naive_bayes": f"smoothing={PRESETS.bayes_smoothing}"}
    names = {"logistic": "logistic_regression", "forest": "random_forest", "boosted": "boosted_trees"}
    for family, p, _, model in fitted:
        scored = scored.unionByName(_predictions_by_split(model, data, names[family]))
        params[names[family]] = ", ".join(f"{k}={v}" for k, v in sorted(p.items()))
    table = comparison(scored)
    chosen = spark.createDataFrame(list(params.items()), "model string, params string")
    return table.join(F.broadcast(chosen), "model", "left")
