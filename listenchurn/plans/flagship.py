"""The flagship job: landed lines to the trimmed, labelled feature table as CSV.

Stages, each a Spark job over the whole input:
1. land play and download lines as typed events plus a quarantine
   (exactly once, restart-safe; see streaming.ingest);
2. count rejects by reason from the quarantine;
3. build the untrimmed churn table and write it;
4. compute the exact 99th percentile of every feature (23 numbers);
5. keep the rows strictly below every threshold and write them as CSV.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenchurn.config import Calendar, DEFAULT_CALENDAR, DOWNLOAD_LAYOUT, PLAY_LAYOUT, TRIM_PERCENTILE, \
    churn_table_schema, table_features
from listenchurn.operators import features as feat
from listenchurn.operators.outliers import outlier_trim, thresholds
from listenchurn.functions.ranking import exact_quantiles
from listenchurn.session import fresh_path, input_signature, work_path
from listenchurn.sources.feature_csv import read_feature_csv, typed_feature_csv, write_feature_csv
from listenchurn.streaming.ingest import LandedTables, land_lines, read_events, read_quarantine


def source_key(source_dir: str) -> str:
    """A stable folder name for outputs derived from one input folder."""
    absolute = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    digest = hashlib.sha1(absolute.encode()).hexdigest()[:12]
    return f"{os.path.basename(absolute.rstrip('/'))}-{digest}"


def landing_tables(spark: SparkSession, source_dir: str, version: str = "") -> tuple[LandedTables, LandedTables]:
    """Where the lines of `source_dir` land; each `version` of its files has a landing of its own."""
    root = work_path(spark, "landed_once", source_key(source_dir) + version)
    return LandedTables(f"{root}/play"), LandedTables(f"{root}/down")


def land_sources(spark: SparkSession, source_dir: str) -> tuple[LandedTables, LandedTables]:
    """Land both line tables of `source_dir` as they are now, once for each state of its files."""
    play, down = landing_tables(spark, source_dir, "-" + input_signature(spark, [source_dir]))
    land_lines(spark, source_dir, "play_lines", PLAY_LAYOUT, play)
    land_lines(spark, source_dir, "download_lines", DOWNLOAD_LAYOUT, down)
    return play, down


def landed_reject_counts(spark: SparkSession, play: LandedTables, down: LandedTables) -> DataFrame:
    q = read_quarantine(spark, play, PLAY_LAYOUT).unionByName(read_quarantine(spark, down, DOWNLOAD_LAYOUT))
    return (q.groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("landed").alias("source"), "kind", "reason", "rows"))


@dataclass
class FlagshipOutputs:
    trimmed: DataFrame
    untrimmed_path: str
    csv_path: str
    rejects_path: str
    thresholds: dict


def trimmed_from_untrimmed(untrimmed: DataFrame, cal: Calendar, inclusive: bool = False,
                           p: float = TRIM_PERCENTILE) -> tuple[DataFrame, dict]:
    q = exact_quantiles(untrimmed, table_features(cal), [(p, "p")])
    limits = thresholds(q.withColumnRenamed("value", "p"), "p")
    return outlier_trim(untrimmed, limits, inclusive), limits


def run_churn_features(spark: SparkSession, source_dir: str, cal: Calendar = DEFAULT_CALENDAR) -> FlagshipOutputs:
    play, down = land_sources(spark, source_dir)
    rejects_path = fresh_path(spark, "ingest_rejects")
    landed_reject_counts(spark, play, down).write.parquet(rejects_path)
    plays = read_events(spark, play, PLAY_LAYOUT)
    downs = read_events(spark, down, DOWNLOAD_LAYOUT)
    table = feat.churn_table(feat.play_window_features(plays, cal), feat.download_window_features(downs, cal), cal)
    untrimmed_path = fresh_path(spark, "churn_table")
    table.write.parquet(untrimmed_path)
    untrimmed = spark.read.schema(churn_table_schema(cal)).parquet(untrimmed_path)
    trimmed, limits = trimmed_from_untrimmed(untrimmed, cal)
    csv_path = write_feature_csv(trimmed, fresh_path(spark, "churn_features_csv"))
    return FlagshipOutputs(trimmed, untrimmed_path, csv_path, rejects_path, limits)


def churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_churn_features(spark, source_dir).trimmed


# Observation windows 2017-04-03..04-12, 04-13..04-22, 04-23..05-02, labelling
# window 2017-05-03..05-12 and recency counted to 2017-05-03: a second calendar
# showing that windows, cutoff and defaults are configuration.
SHIFTED_CALENDAR = Calendar.from_ranges(
    observation=[("2017-04-03", "2017-04-12"), ("2017-04-13", "2017-04-22"), ("2017-04-23", "2017-05-02")],
    label=("2017-05-03", "2017-05-12"),
    cutoff="2017-05-03",
    no_download_recency=60,
)


def churn_features_custom_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_churn_features(spark, source_dir, SHIFTED_CALENDAR).trimmed


def feature_csv_write(spark: SparkSession, source_dir: str) -> DataFrame:
    out = run_churn_features(spark, source_dir)
    return typed_feature_csv(spark, out.csv_path, churn_table_schema())


def feature_csv_read(spark: SparkSession, source_dir: str) -> DataFrame:
    out = run_churn_features(spark, source_dir)
    return read_feature_csv(spark, out.csv_path)
