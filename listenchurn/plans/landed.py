"""Jobs over the landed line tables of a folder (play_lines, download_lines).

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenchurn.config import Calendar, DEFAULT_CALENDAR
from listenchurn.operators import features as feat
from listenchurn.operators import parsing
from listenchurn.session import write_rejects
from listenchurn.sources import tables


def _plays(spark: SparkSession, source_dir: str, cal: Calendar | None = None) -> DataFrame:
    """All valid plays, or those in a calendar."""
    lines = tables.play_lines(spark, source_dir)
    return parsing.valid_plays(parsing.within(lines, cal) if cal else lines)


def _downloads(spark: SparkSession, source_dir: str, cal: Calendar | None = None) -> DataFrame:
    lines = tables.download_lines(spark, source_dir)
    return parsing.parse_download_log(parsing.within(lines, cal) if cal else lines)


def windowed_events(spark: SparkSession, source_dir: str, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return feat.assign_windows(_plays(spark, source_dir, cal), _downloads(spark, source_dir, cal), cal)


def window_features(spark: SparkSession, source_dir: str, cal: Calendar = DEFAULT_CALENDAR):
    return (feat.play_window_features(_plays(spark, source_dir, cal), cal),
            feat.download_window_features(_downloads(spark, source_dir, cal), cal))


def build_churn_table(spark: SparkSession, source_dir: str, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    p, d = window_features(spark, source_dir, cal)
    return feat.churn_table(p, d, cal)


# Ingestion views

def utf8_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The decoded lines of both logs; how many each log lost is written as rejects."""
    plays, downloads = tables.play_lines(spark, source_dir), tables.download_lines(spark, source_dir)
    write_rejects(spark, "utf8_filter", parsing.utf8_reject_counts(plays, downloads))
    return parsing.utf8_lines(plays, downloads)


def parse_play_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return parsing.parse_play_log(tables.play_lines(spark, source_dir))


def parse_download_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return _downloads(spark, source_dir)


def valid_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plays(spark, source_dir)


def reject_counts_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return parsing.reject_counts_by_file(tables.play_lines(spark, source_dir),
                                         tables.download_lines(spark, source_dir))


# Windows and features

def assign_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return windowed_events(spark, source_dir)


def play_window_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return window_features(spark, source_dir)[0]


def approx_play_window_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.approx_play_window_features(_plays(spark, source_dir, DEFAULT_CALENDAR))


def download_window_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return window_features(spark, source_dir)[1]


def observed_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.observed_users(windowed_events(spark, source_dir))


def label_window_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.label_window_join(windowed_events(spark, source_dir))


def recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.recency(windowed_events(spark, source_dir))


def inactivity_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.inactivity_flags(windowed_events(spark, source_dir))


def churn_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.churn_labels(windowed_events(spark, source_dir))


def churn_label_any_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.churn_label_any_activity(windowed_events(spark, source_dir))


def play_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.play_wide(window_features(spark, source_dir)[0])


def download_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.download_wide(window_features(spark, source_dir)[1])


def join_activity_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The play and download wide tables joined with Spark SQL (the churn table uses one aggregation)."""
    p, d = window_features(spark, source_dir)
    return feat.join_wide_tables_sql(feat.play_wide(p), feat.download_wide(d))


def churn_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_churn_table(spark, source_dir)
