"""Feature transforms, the design matrix, the split and the folds.

Statistics (means, deviations, minima, maxima) are one global aggregation
each; only those numbers reach the driver, and the transforms are
projections with them as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenchurn.config import LOG_COLUMNS, LOG_OF_ZERO, NUM_FOLDS, PLAY_SUM_CAP, PLAY_SUM_COLUMNS, \
    SPLIT_SEED, TEST_SHARE
from listenchurn.functions.ranking import running_sums


def cap_values(table: DataFrame, columns=PLAY_SUM_COLUMNS, cap: int = PLAY_SUM_CAP) -> DataFrame:
    """Cap each of `columns` at `cap`; NULL stays NULL."""
    return table.select(*[F.when(F.col(c) > cap, F.lit(cap).cast(table.schema[c].dataType))
                           .otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns])


def log_transform(table: DataFrame, columns=LOG_COLUMNS, zero: float = LOG_OF_ZERO) -> DataFrame:
    """Natural log of each of `columns`, with 0 mapped to `zero`."""
    return table.select(*[F.when(F.col(c) == 0, F.lit(zero)).otherwise(F.ln(F.col(c).cast("double"))).alias(c)
                          if c in columns else F.col(c) for c in table.columns])


def column_stats(table: DataFrame, features: list[str]) -> dict[str, dict[str, float]]:
    """Population mean and deviation, minimum and maximum of each feature (one job)."""
    aggs = []
    for i, f in enumerate(features):
        c = F.col(f).cast("double")
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}"), F.min(c).alias(f"lo{i}"),
                 F.max(c).alias(f"hi{i}")]
    r = table.agg(*aggs).first()
    return {f: {"mean": r[f"m{i}"], "std": r[f"s{i}"], "min": r[f"lo{i}"], "max": r[f"hi{i}"]}
            for i, f in enumerate(features)}


def standardize(table: DataFrame, features: list[str], stats: dict | None = None) -> DataFrame:
    """z-scores with the population deviation; a constant column becomes 0."""
    stats = stats or column_stats(table, features)
    cols = []
    for c in table.columns:
        if c in features:
            m, s = stats[c]["mean"], stats[c]["std"]
            if s is None or s == 0:
                cols.append(F.lit(0.0).alias(c))
            else:
                cols.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c))
        else:
            cols.append(F.col(c))
    return table.select(*cols)


def min_max_scale(table: DataFrame, features: list[str], stats: dict | None = None,
                  clamp: bool = True) -> DataFrame:
    """(x - min) / (max - min), 0 for a constant column, clamped to [0, 1]."""
    stats = stats or column_stats(table, features)
    cols = []
    for c in table.columns:
        if c in features:
            lo, hi = stats[c]["min"], stats[c]["max"]
            if lo is None or hi is None or hi == lo:
                cols.append(F.lit(0.0).alias(c))
            else:
                v = (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)
                cols.append((F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)) if clamp else v).alias(c))
        else:
            cols.append(F.col(c))
    return table.select(*cols)


def feature_matrix(table: DataFrame, features: list[str]) -> DataFrame:
    """uid, the features in the given order as array<double>, label as 0.0 / 1.0."""
    return table.select("uid", F.array(*[F.col(f).cast("double") for f in features]).alias("features"),
                        F.col("label").cast("double").alias("label"))


def _unit_hash(seed: int, col: str = "uid"):
    """A uniform number in [0, 1) that depends only on the seed and the column."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(col)), F.lit(1 << 53)).cast("double") / float(1 << 53)


def train_test_split(table: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add `split`: 'test' with probability `test_share`, from a hash of seed and uid."""
    return table.withColumn("split", F.when(_unit_hash(seed) < test_share, F.lit("test")).otherwise(F.lit("train")))


def cv_folds(train: DataFrame, k: int = NUM_FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """Add `fold` 0..k-1, stratified by label: within a label, fold sizes differ by at most 1.

    Rows are ranked within their label by a seeded hash of uid (uid breaks
    ties) with exact distributed running counts; fold = (rank - 1) mod k.
    """
    keyed = train.withColumn("_h", F.xxhash64(F.lit(seed + 1), F.col("uid"))).withColumn("_one", F.lit(1))
    ranked = running_sums(keyed, ["label"], ["_h", "uid"], ["_one"], ["_rank"])
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_one", "_rank")
