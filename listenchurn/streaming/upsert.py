"""Keep a keyed table current from a stream of landed events, by upsert.

Each micro-batch finds the keys its rows touch, recomputes those keys from
every event landed so far, and writes a new version of the table: the
previous version without those keys, plus the recomputed rows. Versions are
folders named by batch id, each written to a fresh attempt folder; a
version counts once its _SUCCESS marker exists, so an attempt cut short by
a crash is ignored, a re-run batch is skipped, and nothing is deleted. The
stream's checkpoint makes every batch apply once, also after a restart.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_MAX_KEYS = 1_000_000


@dataclass(frozen=True)
class VersionedTable:
    root: str
    schema: T.StructType

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p

    def committed(self, spark: SparkSession) -> dict[int, str]:
        """batch id -> path of a committed attempt."""
        jvm, fs, p = self._fs(spark)
        out: dict[int, str] = {}
        if not fs.exists(p):
            return out
        for v in fs.listStatus(p):
            name = v.getPath().getName()
            if not (v.isDirectory() and name.startswith("v=")):
                continue
            for a in fs.listStatus(v.getPath()):
                if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")):
                    out[int(name[2:])] = a.getPath().toString()
                    break
        return out

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        versions = {k: v for k, v in self.committed(spark).items() if before is None or k < before}
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(versions[max(versions)])

    def write_version(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(f"{self.root}/v={batch_id:012d}/{uuid.uuid4().hex}")


def semi_join_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of `df` whose key is in `keys`; the key set is broadcast only under a checked bound."""
    small = keys.count() <= BROADCAST_MAX_KEYS
    return df.join(F.broadcast(keys) if small else keys, on, "left_semi")


def rows_of_keys(events: DataFrame, keys: DataFrame, on: list[str], aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that `aggregate` makes of all `events`, for `keys` only.

    Few keys are picked from the events. For many, the events would have to be
    shuffled by key, those of a very active listener to one task, so these are
    picked from the aggregated rows.
    """
    if keys.count() <= BROADCAST_MAX_KEYS:
        return aggregate(events.join(F.broadcast(keys), on, "left_semi"))
    return aggregate(events).join(keys, on, "left_semi")


def upsert_batch(spark: SparkSession, table: VersionedTable, batch: DataFrame, batch_id: int, keys: list[str],
                 recompute: Callable[[DataFrame], DataFrame]) -> None:
    """Apply one micro-batch: replace the rows of the keys it touches."""
    if batch_id in table.committed(spark):
        return
    touched = batch.select(*keys).distinct()
    touched = touched.persist()
    try:
        fresh = recompute(touched)
        previous = table.current(spark, before=batch_id)
        kept = previous.join(F.broadcast(touched) if touched.count() <= BROADCAST_MAX_KEYS else touched, keys,
                             "left_anti")
        table.write_version(kept.unionByName(fresh.select(*table.schema.fieldNames())), batch_id)
    finally:
        touched.unpersist()


PERIODS_PER_BATCH = 100_000


def upsert_by_period(spark: SparkSession, table: VersionedTable, batch: DataFrame, batch_id: int, keys: list[str],
                     recompute: Callable[[DataFrame, int], DataFrame]) -> None:
    """Apply one micro-batch as several upserts, one for each value of its small integer column `period`, in order.

    `recompute` gets the touched keys and the latest period applied so far.
    """
    touched = batch.select(*keys, "period").distinct().persist()
    try:
        for period in sorted(r.period for r in touched.select("period").distinct().collect()):
            version = batch_id * PERIODS_PER_BATCH + period
            latest = max([period, *(v % PERIODS_PER_BATCH for v in table.committed(spark) if v < version)])
            upsert_batch(spark, table, touched.filter(F.col("period") == period), version, keys, lambda k: recompute(k, latest))
    finally:
        touched.unpersist()


def run_upsert_stream(stream: DataFrame, table: VersionedTable, keys: list[str], recompute: Callable[..., DataFrame],
                      checkpoint: str, available_now: bool = True, by_period: bool = False):
    spark = stream.sparkSession
    upsert = upsert_by_period if by_period else upsert_batch

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, table, batch, batch_id, keys, recompute)

    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q
