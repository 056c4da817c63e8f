"""Jobs on how the log files of a folder were delivered: repeated, missing and late ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenchurn.config import Calendar, DEFAULT_CALENDAR, DOWNLOAD_LAYOUT, PLAY_LAYOUT
from listenchurn.operators import deliveries, parsing
from listenchurn.operators.features import windowed
from listenchurn.session import fresh_path
from listenchurn.sources import tables

LOGS = {"play": tables.play_lines, "down": tables.download_lines}


def _both_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    plays, downloads = (lines(spark, source_dir).select(F.lit(kind).alias("kind"), "*") for kind, lines in LOGS.items())
    return plays.unionByName(downloads)


def write_repaired_logs(spark: SparkSession, source_dir: str) -> str:
    """Write both line tables with every line once to a new folder, which all jobs accept as input, and return it.

    `repeated_files.parquet` beside them tells how many rows each repeated file lost.
    """
    folder = fresh_path(spark, "repaired")
    deliveries.repeated_loads(_both_logs(spark, source_dir)).write.parquet(f"{folder}/repeated_files.parquet")
    repeated = spark.read.parquet(f"{folder}/repeated_files.parquet")
    for (kind, lines), name in zip(LOGS.items(), ("play_lines", "download_lines")):
        once = deliveries.lines_once(lines(spark, source_dir), repeated.filter(F.col("kind") == kind))
        once.write.parquet(f"{folder}/{name}.parquet")
    return folder


def repair_double_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines of both logs without those of files that were loaded again, as written to clean tables."""
    return _both_logs(spark, write_repaired_logs(spark, source_dir))


def missing_log_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The days for which a log source delivered no file."""
    return deliveries.missing_files(_both_logs(spark, source_dir))


def label_settling(spark: SparkSession, source_dir: str, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """How many churn labels were wrong or missing on each day, until the last late file landed."""
    def events(kind: str, layout) -> DataFrame:
        parsed = parsing.classify_landed(parsing.within(LOGS[kind](spark, source_dir), cal), layout).filter("reason is null")
        return windowed(parsed, cal).select(F.lit(kind).alias("kind"), "uid", "window", deliveries.landing_day().alias("landed"))

    landings = _both_logs(spark, source_dir).select(deliveries.landing_day().alias("landed")).distinct()
    return deliveries.label_settling(events("play", PLAY_LAYOUT).unionByName(events("down", DOWNLOAD_LAYOUT)), landings, cal)
