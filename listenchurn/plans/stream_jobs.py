"""Streaming jobs of a folder: land lines continuously and keep tables current.

Every job reads the line tables as streams of files (`<table>*.parquet` in
the folder) and lands them exactly once into the folder's one shared
landing; the kept-current tables then follow the landed events with
streams of their own and apply each micro-batch by upsert (streaming.upsert). The functions
run the streams until all files present are consumed and return the
resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenchurn.config import DEFAULT_CALENDAR, DOWNLOAD_LAYOUT, PLAY_LAYOUT, churn_table_schema
from listenchurn.operators import activity
from listenchurn.operators import features as feat
from listenchurn.plans.flagship import land_sources, landing_tables, source_key
from listenchurn.session import generation, work_path
from listenchurn.streaming.ingest import event_stream, line_stream, read_events, start_landing
from listenchurn.streaming.upsert import VersionedTable, rows_of_keys, run_upsert_stream, semi_join_keys
from pyspark.sql import types as T

PLAY_FEATURE_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("window", T.IntegerType()),
    T.StructField("play_freq", T.LongType()), T.StructField("play_perc", T.DoubleType()),
    T.StructField("play_songs", T.LongType()), T.StructField("play_singers", T.LongType()),
    T.StructField("play_sum", T.LongType()), T.StructField("last_play", T.DateType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("events", T.LongType()), T.StructField("users", T.LongType()),
])


def _version(spark: SparkSession, source_dir: str) -> str:
    """Changes when a line file is replaced, so that its events don't stay as they were."""
    return generation(spark, f"lines-{source_key(source_dir)}",
                      [f"{source_dir.rstrip('/')}/{t}*.parquet" for t in ("play_lines", "download_lines")])


def _root(spark: SparkSession, job: str, source_dir: str) -> str:
    return work_path(spark, job, source_key(source_dir) + _version(spark, source_dir))


def _land(spark: SparkSession, source_dir: str, max_files: int | None = None, tables=("play_lines", "download_lines")):
    """Land new line files of `source_dir` into the folder's one shared landing (see plans.flagship)."""
    play, down = landing_tables(spark, source_dir, _version(spark, source_dir))
    targets = {"play_lines": (PLAY_LAYOUT, play), "download_lines": (DOWNLOAD_LAYOUT, down)}
    for table in tables:
        layout, out = targets[table]
        start_landing(line_stream(spark, source_dir, table, max_files), layout, out).awaitTermination()
    return play, down


def stream_ingest_play_lines(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    play, _ = _land(spark, source_dir, max_files, ("play_lines",))
    return read_events(spark, play, PLAY_LAYOUT)


def stream_ingest_download_lines(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    _, down = _land(spark, source_dir, max_files, ("download_lines",))
    return read_events(spark, down, DOWNLOAD_LAYOUT)


def ingest_play_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_events(spark, land_sources(spark, source_dir)[0], PLAY_LAYOUT)


def ingest_download_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_events(spark, land_sources(spark, source_dir)[1], DOWNLOAD_LAYOUT)


def _play_features_of(touched: DataFrame, plays: DataFrame) -> DataFrame:
    """The features of the `touched` users and windows from `plays` that have their window."""
    windows = [r.window for r in touched.select("window").distinct().collect()]
    return rows_of_keys(plays.filter(F.col("window").isin(windows)), touched, ["uid", "window"],
                        lambda p: feat.play_window_features(p.drop("window"), DEFAULT_CALENDAR))


def stream_play_window_features(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    root = _root(spark, "stream_play_window_features", source_dir)
    play, _ = _land(spark, source_dir, max_files, ("play_lines",))
    table = VersionedTable(f"{root}/table", PLAY_FEATURE_SCHEMA)
    cal = DEFAULT_CALENDAR

    def recompute(touched: DataFrame) -> DataFrame:
        return _play_features_of(touched, feat.windowed(read_events(spark, play, PLAY_LAYOUT), cal))

    stream = feat.windowed(event_stream(spark, play, PLAY_LAYOUT, max_files), cal)
    run_upsert_stream(stream, table, ["uid", "window"], recompute, f"{root}/_checkpoints/stream_play_window_features")
    return table.current(spark)


#: Log files that landed within the same span of days are applied together.
LANDING_DAYS = 7


def late_files_table(spark: SparkSession, source_dir: str, max_files: int | None = None) -> VersionedTable:
    """Apply new play files by upsert, in the order in which they landed, and return the table with its versions."""
    root = _root(spark, "late_files", source_dir)
    play, _ = _land(spark, source_dir, max_files, ("play_lines",))
    table = VersionedTable(f"{root}/table", PLAY_FEATURE_SCHEMA)
    cal = DEFAULT_CALENDAR

    def by_period(events: DataFrame) -> DataFrame:
        period = F.floor(F.unix_seconds("ingested_at") / (86400 * LANDING_DAYS)).cast("int")
        return feat.windowed(events.withColumn("period", period), cal)

    def recompute(touched: DataFrame, latest: int) -> DataFrame:
        landed = by_period(read_events(spark, play, PLAY_LAYOUT, ("ingested_at",))).filter(F.col("period") <= latest)
        return _play_features_of(touched, landed)

    run_upsert_stream(by_period(event_stream(spark, play, PLAY_LAYOUT, max_files)), table, ["uid", "window"], recompute,
                      f"{root}/_checkpoints/late_files", by_period=True)
    return table


def upsert_late_files(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    return late_files_table(spark, source_dir, max_files).current(spark)


def stream_daily_activity(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    root = _root(spark, "stream_daily_activity", source_dir)
    play, down = _land(spark, source_dir, max_files)
    table = VersionedTable(f"{root}/table", DAILY_SCHEMA)

    def recompute(touched: DataFrame) -> DataFrame:
        p = semi_join_keys(read_events(spark, play, PLAY_LAYOUT).withColumn("kind", F.lit("play")), touched,
                           ["kind", "event_date"])
        d = semi_join_keys(read_events(spark, down, DOWNLOAD_LAYOUT).withColumn("kind", F.lit("down")), touched,
                           ["kind", "event_date"])
        return activity.daily_activity(p, d)

    stream = (event_stream(spark, play, PLAY_LAYOUT, max_files).select(F.lit("play").alias("kind"), "event_date")
              .unionByName(event_stream(spark, down, DOWNLOAD_LAYOUT, max_files)
                           .select(F.lit("down").alias("kind"), "event_date")))
    run_upsert_stream(stream, table, ["kind", "event_date"], recompute, f"{root}/_checkpoints/daily")
    return table.current(spark)


def stream_churn_table(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    root = _root(spark, "stream_churn_table", source_dir)
    play, down = _land(spark, source_dir, max_files)
    cal = DEFAULT_CALENDAR
    table = VersionedTable(f"{root}/table", churn_table_schema(cal))

    def recompute(touched: DataFrame) -> DataFrame:
        plays = semi_join_keys(read_events(spark, play, PLAY_LAYOUT), touched, ["uid"])
        downs = semi_join_keys(read_events(spark, down, DOWNLOAD_LAYOUT), touched, ["uid"])
        return feat.churn_table(feat.play_window_features(plays, cal), feat.download_window_features(downs, cal), cal)

    stream = (event_stream(spark, play, PLAY_LAYOUT, max_files).select("uid")
              .unionByName(event_stream(spark, down, DOWNLOAD_LAYOUT, max_files).select("uid")))
    run_upsert_stream(stream, table, ["uid"], recompute, f"{root}/_checkpoints/churn")
    return table.current(spark)
