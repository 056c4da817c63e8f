"""Churn models used on a later period than the one they learned from."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenchurn.config import Calendar, DEFAULT_CALENDAR, PRESETS, model_features, table_features
from listenchurn.operators import models, prepare, risk
from listenchurn.plans import landed, prep
from listenchurn.plans.flagship import trimmed_from_untrimmed
from listenchurn.plans.model_jobs import comparison
from listenchurn.session import durable, fresh_path, input_signature, memo_table

FEATURES = model_features()


def back_to_back(first_day: str, days: int) -> Calendar:
    """Three observation windows and a labelling window of `days` days each, without gaps; recency counts to the last one."""
    starts = [dt.date.fromisoformat(first_day) + dt.timedelta(days * i) for i in range(4)]
    spans = [(str(s), str(s + dt.timedelta(days - 1))) for s in starts]
    return Calendar.from_ranges(spans[:3], spans[3], cutoff=spans[3][0])


#: The latest 33 days of the logs; its labelling window is the period to predict.
CURRENT = back_to_back("2017-04-10", 11)
#: A period to learn from, and one that starts a window later to be judged on.
FIT, NEXT = back_to_back("2017-03-29", 9), back_to_back("2017-04-07", 9)
#: Smaller weights of a backtested model are noise of the fit.
LEAST_WEIGHT = 1e-4


def _prepared(table: DataFrame) -> DataFrame:
    return prepare.log_transform(prepare.cap_values(table))


def saved_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final logistic regression with its scaling, fitted once for each state of the folder's logs."""
    files = input_signature(spark, [f"{source_dir.rstrip('/')}/{t}.parquet" for t in ("play_lines", "download_lines")])
    settings = hashlib.sha1(repr((PRESETS.logistic_final, DEFAULT_CALENDAR)).encode()).hexdigest()[:12]
    return memo_table(spark, "risk_model", f"{files}-{settings}",
                      lambda: risk.fit_risk_model(prep.logged(spark, source_dir), FEATURES, *PRESETS.logistic_final))


def score_current_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current listener's probability of churning in the coming period, written as a list."""
    listeners = _prepared(landed.build_churn_table(spark, source_dir, CURRENT))
    path = fresh_path(spark, "churn_risk")
    risk.churn_risk(listeners, saved_model(spark, source_dir)).select("uid", "probability").write.parquet(path)
    return spark.read.parquet(path)


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the features of current listeners have moved from those of the modelled period."""
    then, now = (durable(landed.build_churn_table(spark, source_dir, cal)) for cal in (DEFAULT_CALENDAR, CURRENT))
    return risk.feature_drift(then, now, table_features())


def churn_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metrics of two models on the listeners they learned from and on those of the next period."""
    untrimmed = durable(landed.build_churn_table(spark, source_dir, FIT))
    fit = durable(_prepared(trimmed_from_untrimmed(untrimmed, FIT)[0]))
    later = _prepared(landed.build_churn_table(spark, source_dir, NEXT))
    both = durable(fit.withColumn("split", F.lit("fit")).unionByName(later.withColumn("split", F.lit("next"))))

    weights = risk.fit_risk_model(fit, FEATURES, *PRESETS.logistic_final)
    logistic = (risk.churn_risk(both, weights, LEAST_WEIGHT)
                .select("split", "label", "probability", (F.col("probability") > 0.5).alias("prediction")))
    scaled = prepare.min_max_scale(both, FEATURES, prepare.column_stats(fit, FEATURES), clamp=True)
    bayes = models.naive_bayes_scores(scaled, models.fit_naive_bayes(scaled.filter("split = 'fit'"), FEATURES), FEATURES)

    scored = [s.select(F.lit(name).alias("model"), "split", F.col("label").alias("actual"), F.col("probability").alias("score"), "prediction")
              for name, s in (("logistic_regression", logistic), ("naive_bayes", bayes))]
    return comparison(scored[0].unionByName(scored[1])).select(
        "model", F.col("split").alias("sample"), F.expr("tp + fp + tn + fn").alias("listeners"), F.expr("tp + fn").alias("churners"),
        "accuracy", "precision", "recall", "f1", F.col("auc_scores").alias("auc"))
