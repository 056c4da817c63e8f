"""Feature summary and the 99th-percentile outlier trim, as Spark jobs.

The thresholds are 23 numbers computed once over the untrimmed table; they
are the only values brought to the driver, and the trim itself is a single
filter with those numbers as literals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenchurn.config import SUMMARY_PERCENTILES, TRIM_PERCENTILE
from listenchurn.functions.ranking import exact_quantiles

SUMMARY_COLUMNS = ["feature", "count", "mean", "std", "min", "max"] + [n for _, n in SUMMARY_PERCENTILES]


def _moments(table: DataFrame, features: list[str]) -> DataFrame:
    aggs = []
    for i, f in enumerate(features):
        c = F.col(f).cast("double")
        aggs += [F.count(c).alias(f"c{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = table.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"c{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, f in enumerate(features)])).alias("s")).select("s.*")


def feature_summary(table: DataFrame, features: list[str],
                    percentiles=SUMMARY_PERCENTILES) -> DataFrame:
    """Per feature: count, mean, sample deviation, min, max and exact percentiles."""
    q = exact_quantiles(table, features, list(percentiles))
    wide_q = q.groupBy("feature").pivot("name", [n for _, n in percentiles]).agg(F.first("value"))
    return _moments(table, features).join(wide_q, "feature", "left").select(
        *SUMMARY_COLUMNS[:6], *[n for _, n in percentiles])


def approx_feature_summary(table: DataFrame, features: list[str], percentiles=SUMMARY_PERCENTILES,
                           accuracy: int = 10000) -> DataFrame:
    """As feature_summary, with percentiles from Spark's streaming quantile sketch.

    With accuracy 10000 the rank error is at most n / 10000, within 0.001 n.
    """
    probs = [p for p, _ in percentiles]
    aggs = [F.percentile_approx(F.col(f).cast("double"), probs, accuracy).alias(f"q{i}")
            for i, f in enumerate(features)]
    row = table.agg(*aggs)
    qs = row.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), *[F.col(f"q{i}")[j].alias(n) for j, (_, n) in enumerate(percentiles)])
        for i, f in enumerate(features)])).alias("s")).select("s.*")
    return _moments(table, features).join(qs, "feature", "left").select(
        *SUMMARY_COLUMNS[:6], *[n for _, n in percentiles])


def thresholds(summary: DataFrame, column: str = "p99") -> dict[str, float]:
    """The per-feature thresholds: one number per feature, collected to the driver."""
    return {r["feature"]: r[column] for r in summary.select("feature", column).collect()}


def _keep(col: str, limit: float | None, inclusive: bool) -> Column:
    if limit is None:
        return F.lit(False)
    return (F.col(col) <= F.lit(limit)) if inclusive else (F.col(col) < F.lit(limit))


def outlier_mask(table: DataFrame, limits: dict[str, float], inclusive: bool = False) -> DataFrame:
    """Blank each feature value that is not below its threshold (or above it, if inclusive)."""
    return table.select(*[F.when(_keep(c, limits[c], inclusive), F.col(c)).alias(c) if c in limits else F.col(c)
                          for c in table.columns])


def outlier_trim(table: DataFrame, limits: dict[str, float], inclusive: bool = False) -> DataFrame:
    """Keep the rows whose every feature is below its threshold; columns unchanged."""
    cond = reduce(lambda a, b: a & b, [_keep(c, v, inclusive) for c, v in limits.items()], F.lit(True))
    return table.filter(F.coalesce(cond, F.lit(False)))


def trim_with_exact_thresholds(table: DataFrame, features: list[str], inclusive: bool = False,
                               p: float = TRIM_PERCENTILE) -> DataFrame:
    q = exact_quantiles(table, features, [(p, "p")])
    return outlier_trim(table, thresholds(q.withColumnRenamed("value", "p"), "p"), inclusive)


def trim_with_approx_thresholds(table: DataFrame, features: list[str], p: float = TRIM_PERCENTILE,
                                accuracy: int = 10000) -> DataFrame:
    s = approx_feature_summary(table, features, [(p, "p")], accuracy)
    return outlier_trim(table, thresholds(s, "p"))
