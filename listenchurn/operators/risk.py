"""A saved logistic churn model, its use on other listeners, and how far their features have drifted.

The model is a small table: for each feature its weight, and the mean and
deviation that scaled it when the model was fitted. Whoever scores with it
needs neither the rows it learned from nor another fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenchurn.functions.ranking import running_sums
from listenchurn.operators import models, prepare
from listenchurn.session import right_sized

MODEL_COLUMNS = "term string, coefficient double, mean double, deviation double"


def require_both_classes(rows: DataFrame) -> None:
    """Fail unless `rows` has churned and retained listeners."""
    found = {r.label for r in rows.select("label").distinct().collect()}
    if not {True, False} <= found:
        raise ValueError("a churn model needs churned and retained listeners to learn from; "
                         f"labels found: {sorted(map(str, found)) or 'none'}")


def fit_risk_model(rows: DataFrame, features: list[str], penalty: str, c: float) -> DataFrame:
    """The model table of a logistic regression on `rows`, which are scaled here."""
    require_both_classes(rows)
    stats = prepare.column_stats(rows, features)
    model = models.fit_logistic(right_sized(models.assemble(prepare.standardize(rows, features, stats), features)), penalty, c)
    terms = [(f, float(w), stats[f]["mean"], stats[f]["std"]) for f, w in zip(features, model.coefficients)]
    return rows.sparkSession.createDataFrame([*terms, ("intercept", model.intercept, None, None)], MODEL_COLUMNS)


def churn_risk(listeners: DataFrame, model: DataFrame, least_weight: float = 0.0) -> DataFrame:
    """Add each listener's `probability` of churning; feature weights smaller than `least_weight` count as 0.

    A feature that was constant when the model was fitted has no influence.
    """
    total = F.lit(0.0)
    for t in model.collect():
        if t.term == "intercept":
            total = total + t.coefficient
        elif t.deviation and abs(t.coefficient) >= least_weight:
            total = total + (F.col(t.term) - t.mean) / t.deviation * t.coefficient
    return listeners.withColumn("probability", 1 / (1 + F.exp(-total)))


def feature_drift(then: DataFrame, now: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: its means in both tables, and the largest gap between its two cumulative distributions.

    That gap is the two-sample Kolmogorov-Smirnov distance, exact, from running
    counts over the distinct values. It is null if either table is empty.
    """
    def measured(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), *[F.avg(f) for f in features]).first())

    (rows_then, *means_then), (rows_now, *means_now) = measured(then), measured(now)
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    tagged = lambda table, a, b: table.select(pairs.alias("p"), F.lit(a).alias("then"), F.lit(b).alias("now")).select("p.*", "then", "now")
    counts = (tagged(then, 1, 0).unionByName(tagged(now, 0, 1)).groupBy("feature", "value")
              .agg(F.sum("then").alias("then"), F.sum("now").alias("now")))
    upto = running_sums(counts, ["feature"], ["value"], ["then", "now"], ["then_upto", "now_upto"])
    share = lambda count, rows: F.col(count) / rows if rows else F.lit(None).cast("double")
    gaps = upto.groupBy("feature").agg(F.max(F.abs(share("then_upto", rows_then) - share("now_upto", rows_now))).alias("distance"))
    means = then.sparkSession.createDataFrame(list(zip(features, means_then, means_now)),
                                              "feature string, mean_then double, mean_now double")
    return means.join(gaps, "feature", "left")
