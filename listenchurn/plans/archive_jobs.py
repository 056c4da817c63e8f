"""Jobs over the manifest and fetched archives of a folder (log_manifest, log_archives).

The manifest is pruned by kind and date before anything is fetched; the
expanded lines are checkpointed once, since both the events and the
rejects are read from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenchurn.config import Calendar, DEFAULT_CALENDAR, LAYOUTS, MANIFEST_SCHEMA, churn_table_schema
from listenchurn.functions.text import is_utf8
from listenchurn.operators import features as feat
from listenchurn.operators.parsing import DOWNLOAD_EVENT_COLUMNS, PLAY_EVENT_COLUMNS, classify
from listenchurn.plans.flagship import source_key, trimmed_from_untrimmed
from listenchurn.session import durable, fresh_path, generation, work_path, write_rejects
from listenchurn.sources import archives, manifest, tables
from listenchurn.sources.feature_csv import write_feature_csv


def _scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifest.manifest_scan(tables.log_manifest(spark, source_dir))


def manifest_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scan(spark, source_dir)


def manifest_by_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifest.manifest_by_kind(_scan(spark, source_dir))


def manifest_by_date(spark: SparkSession, source_dir: str, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return manifest.manifest_by_date(manifest.manifest_by_kind(_scan(spark, source_dir)), cal)


def fetch(spark: SparkSession, source_dir: str, cal: Calendar = DEFAULT_CALENDAR, from_urls: bool = False):
    """(fetched, failed): from the folder's log_archives table, or by opening each URL when `from_urls`."""
    selected = manifest_by_date(spark, source_dir, cal)
    if from_urls:
        fetched, failed = archives.fetch_from_urls(selected)
        return fetched, failed.drop("fetch_error")
    return archives.archive_fetch(selected, tables.log_archives(spark, source_dir))


def _failed(failed: DataFrame) -> DataFrame:
    return failed.select("url", "kind", F.lit(None).cast("int").alias("line_no"), F.lit("fetch_failed").alias("reason"))


def _bad(x: DataFrame) -> DataFrame:
    why = F.when(F.col("archive_error").startswith("fetch_failed"), F.lit("fetch_failed")).otherwise(F.lit("bad_archive"))
    return x.filter(F.col("line_no").isNull()).select("url", "kind", "line_no", why.alias("reason"))


def archive_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bodies of the selected archives; URLs that can't be fetched are written as rejects."""
    fetched, failed = fetch(spark, source_dir)
    write_rejects(spark, "archive_fetch", _failed(failed))
    return fetched


def expanded(spark: SparkSession, source_dir: str, cal: Calendar = DEFAULT_CALENDAR,
             from_urls: bool = False) -> DataFrame:
    """Every line of every fetched archive, plus one row per archive without lines (checkpointed).

    With `from_urls`, URLs are fetched and unpacked in one stage; a failed
    fetch is then a row with archive_error 'fetch_failed: ...'.
    """
    if from_urls:
        return durable(archives.fetch_and_expand(manifest_by_date(spark, source_dir, cal)))
    return durable(archives.archive_lines(fetch(spark, source_dir, cal)[0]))


def _lines(x: DataFrame) -> DataFrame:
    return x.filter(F.col("line_no").isNotNull()).drop("archive_error")


def archive_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw lines of all fetched archives; archives without lines are written as rejects."""
    x = expanded(spark, source_dir)
    write_rejects(spark, "archive_lines", _bad(x))
    return _lines(x)


def ingest_archives(spark: SparkSession, source_dir: str, cal: Calendar = DEFAULT_CALENDAR,
                    max_files: int | None = None) -> DataFrame:
    """Decoded lines of the selected archives, landed exactly once; every failure is a reject row.

    A Structured Streaming query over the manifest files of the folder selects
    by kind and date, fetches, unpacks and decodes, and writes one parquet sink
    partitioned by record ('line' or 'reject') with a checkpoint, so a restart
    after a stop resumes and no archive's lines are committed twice.
    """
    folder, key = source_dir.rstrip("/"), source_key(source_dir)
    spark.read.parquet(f"{folder}/log_manifest*.parquet")  # a stream would take a missing manifest for an empty one
    version = generation(spark, f"archives-{key}", [f"{folder}/{t}*.parquet" for t in ("log_manifest", "log_archives")])
    root = work_path(spark, "ingest_archives", key + version)
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    by_kind = manifest.manifest_by_kind(manifest.manifest_scan(reader.parquet(f"{folder}/log_manifest*.parquet")))
    selected = manifest.manifest_by_date(by_kind, cal)
    store = tables.log_archives(spark, source_dir)
    bodies = store.select(F.col("url").alias("_url"), "content")
    fetched = F.broadcast(selected).join(bodies, F.col("url") == F.col("_url"), "inner").drop("_url")
    failed = selected.join(store.select("url"), "url", "left_anti")
    x = archives.archive_lines(fetched)
    valid = is_utf8(F.col("line"))
    none_int, none_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    out = x.select("url", "kind", "file_date", "window", "line_no",
                   F.when(F.col("line_no").isNotNull() & valid, F.col("line").cast("string")).alias("line"),
                   F.when(F.col("line_no").isNull(), F.lit("bad_archive"))
                    .when(~valid, F.lit("invalid_utf8")).alias("reason"))
    fails = failed.select("url", "kind", "file_date", "window", none_int.alias("line_no"), none_str.alias("line"),
                          F.lit("fetch_failed").alias("reason"))
    dates = (manifest.with_file_date(by_kind).filter(F.col("file_date").isNull())
             .select("url", "kind", "file_date", none_int.alias("window"), none_int.alias("line_no"),
                     none_str.alias("line"), F.lit("bad_date").alias("reason")))
    records = (out.unionByName(fails).unionByName(dates)
               .withColumn("record", F.when(F.col("reason").isNull(), F.lit("line")).otherwise(F.lit("reject"))))
    q = (records.writeStream.format("parquet").option("path", f"{root}/records")
         .option("checkpointLocation", f"{root}/_checkpoints/records").partitionBy("record")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return ingested_archive_lines(spark, root)


def ingested_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    r = spark.read.schema(INGESTED_SCHEMA).parquet(f"{root}/records")
    return r.filter(F.col("record") == "line").select("url", "kind", "file_date", "window", "line_no", "line")


def ingested_archive_rejects(spark: SparkSession, root: str) -> DataFrame:
    r = spark.read.schema(INGESTED_SCHEMA).parquet(f"{root}/records")
    return r.filter(F.col("record") == "reject").select("url", "kind", "line_no", "reason")


INGESTED_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("file_date", T.DateType()), T.StructField("window", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("record", T.StringType()),
])


def classified_archive_lines(x: DataFrame, kind: str) -> DataFrame:
    layout = LAYOUTS[kind]
    lines = _lines(x).filter(F.col("kind") == kind).withColumnRenamed("file_date", "event_date") \
        .withColumnRenamed("url", "file_url")
    return classify(lines, layout)


def archive_events(x: DataFrame, kind: str) -> DataFrame:
    cols = PLAY_EVENT_COLUMNS if kind == "play" else DOWNLOAD_EVENT_COLUMNS
    return classified_archive_lines(x, kind).filter(F.col("reason").isNull()).select(*cols)


def archive_rejects(spark: SparkSession, source_dir: str, x: DataFrame | None = None, cal: Calendar = DEFAULT_CALENDAR,
                    kinds: tuple[str, ...] = ("play", "down")) -> DataFrame:
    """(url, kind, line_no, reason) of every rejected URL or line of the archive route; `x` are its expanded archives."""
    x = x if x is not None else expanded(spark, source_dir, cal)
    by_kind = manifest.manifest_by_kind(_scan(spark, source_dir))
    bad_date = manifest.manifest_bad_dates(by_kind).select("url", "kind", F.lit(None).cast("int").alias("line_no"),
                                                             F.lit("bad_date").alias("reason"))
    line_rejects = [classified_archive_lines(x, k).filter(F.col("reason").isNotNull())
                    .select(F.col("file_url").alias("url"), F.lit(k).alias("kind"), "line_no", "reason")
                    for k in kinds]
    out = bad_date.unionByName(_failed(fetch(spark, source_dir, cal)[1])).unionByName(_bad(x)).filter(F.col("kind").isin(*kinds))
    for r in line_rejects:
        out = out.unionByName(r)
    return out


def archive_reject_counts(spark: SparkSession, source_dir: str, x: DataFrame | None = None,
                          cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return (archive_rejects(spark, source_dir, x, cal).groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("archive").alias("source"), "kind", "reason", "rows"))


def play_features_from_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Window features of archived plays; every reject on the way is written beside them."""
    x = expanded(spark, source_dir)
    write_rejects(spark, "play_features_from_archives", archive_rejects(spark, source_dir, x, kinds=("play",)))
    return feat.play_window_features(archive_events(x, "play"))


def download_features_from_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Window features of archived downloads; every reject on the way is written beside them."""
    x = expanded(spark, source_dir)
    write_rejects(spark, "download_features_from_archives", archive_rejects(spark, source_dir, x, kinds=("down",)))
    return feat.download_window_features(archive_events(x, "down"))


def churn_features_from_archives(spark: SparkSession, source_dir: str, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    x = expanded(spark, source_dir, cal)
    table = feat.churn_table(feat.play_window_features(archive_events(x, "play"), cal),
                             feat.download_window_features(archive_events(x, "down"), cal), cal)
    untrimmed_path = fresh_path(spark, "churn_table_from_archives")
    table.write.parquet(untrimmed_path)
    archive_reject_counts(spark, source_dir, x, cal).write.parquet(fresh_path(spark, "archive_rejects"))
    untrimmed = spark.read.schema(churn_table_schema(cal)).parquet(untrimmed_path)
    trimmed, _ = trimmed_from_untrimmed(untrimmed, cal)
    write_feature_csv(trimmed, fresh_path(spark, "churn_features_from_archives_csv"))
    return trimmed


def ingest_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected input of both routes counted by (source, kind, reason)."""
    from listenchurn.operators.parsing import landed_reject_counts
    landed = landed_reject_counts(tables.play_lines(spark, source_dir), tables.download_lines(spark, source_dir))
    return landed.unionByName(archive_reject_counts(spark, source_dir))
