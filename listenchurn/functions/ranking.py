"""Exact running sums and ranks over a global order, without one big task.

A window with no partition (or a few huge partitions) sorts everything in
one task. Instead the rows are range-partitioned on (group, order), each
range partition computes local running sums, and a small table of
per-partition totals (at most partitions + groups rows, so its size is
bounded by configuration, not by the data) gives each partition its
offset. The ranged rows are checkpointed so the partition assignment is
stable if a task has to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenchurn.session import durable


def running_sums(df: DataFrame, by: list[str], order: list[Column | str], values: list[str],
                 outs: list[str], partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of `values` within `by` groups, ordered by `order`.

    `order` must be a total order within each group for the result to be
    deterministic. `by` should have few distinct values (a label, a feature
    name), since one offset row is kept per partition and group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = durable(df.repartitionByRange(n, *[F.col(b) for b in by], *order_cols)
                     .withColumn("_part", F.spark_partition_id()))
    local_w = (Window.partitionBy("_part", *by).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(v).over(local_w).alias(f"_local_{i}") for i, v in enumerate(values)])
    totals = ranged.groupBy("_part", *by).agg(*[F.sum(v).alias(f"_total_{i}") for i, v in enumerate(values)])
    prior = (Window.partitionBy(*by).orderBy("_part") if by else Window.orderBy("_part"))
    prior = prior.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *by, *[F.coalesce(F.sum(f"_total_{i}").over(prior), F.lit(0)).alias(f"_off_{i}")
                                            for i in range(len(values))])
    joined = local.join(F.broadcast(offsets), ["_part", *by])
    return joined.select(*df.columns, *[(F.col(f"_off_{i}") + F.col(f"_local_{i}")).alias(o)
                                        for i, o in enumerate(outs)])


def exact_quantiles(df: DataFrame, features: list[str], probs: list[tuple[float, str]]) -> DataFrame:
    """Linearly interpolated quantiles of each feature: (feature, name, value).

    With a column's n values sorted as x_0..x_(n-1) and h = (n-1)p, the
    p-quantile is x_floor(h) + (h - floor(h)) (x_(floor(h)+1) - x_floor(h)).
    Values are first counted per distinct value, so repeated values cost one
    row, and order statistics are found from exact running counts.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    cum = running_sums(counts, ["feature"], ["value"], ["cnt"], ["upto"])
    # The largest running count of a feature is its number of values; read from the checkpointed counts.
    sizes = cum.groupBy("feature").agg(F.max("upto").alias("n"))
    probs_arr = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(name).alias("name")) for p, name in probs])
    targets = (sizes.select("feature", "n", F.explode(probs_arr).alias("q")).select("feature", "n", "q.*")
               .withColumn("h", (F.col("n") - 1) * F.col("p"))
               .withColumn("lo", F.floor("h"))
               .withColumn("hi", F.least(F.col("lo") + 1, F.col("n") - 1))
               .withColumn("frac", F.col("h") - F.col("lo")))
    ranks = targets.select(F.col("feature").alias("t_feature"), "name", "frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("lo").alias("rank")),
        F.struct(F.lit("hi").alias("end"), F.col("hi").alias("rank")))).alias("r")).select(
        "t_feature", "name", "frac", "r.*")
    # A distinct value with running count `upto` and count `cnt` holds ranks upto-cnt .. upto-1.
    hit = cum.join(F.broadcast(ranks), (F.col("feature") == F.col("t_feature"))
                   & (F.col("rank") >= F.col("upto") - F.col("cnt")) & (F.col("rank") < F.col("upto")))
    picked = hit.groupBy("feature", "name").agg(
        F.first("frac").alias("frac"),
        F.max(F.when(F.col("end") == "lo", F.col("value"))).alias("x_lo"),
        F.max(F.when(F.col("end") == "hi", F.col("value"))).alias("x_hi"))
    return picked.select("feature", "name",
                         (F.col("x_lo") + F.col("frac") * (F.col("x_hi") - F.col("x_lo"))).alias("value"))
