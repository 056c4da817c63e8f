"""Reports over events and the untrimmed churn table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenchurn.config import DEFAULT_CALENDAR, table_features
from listenchurn.operators import activity, outliers
from listenchurn.operators import features as feat
from listenchurn.plans import landed
from listenchurn.plans.flagship import trimmed_from_untrimmed
from listenchurn.session import durable


def untrimmed_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The churn table, checkpointed once so thresholds and filters reuse it."""
    return durable(landed.build_churn_table(spark, source_dir))


def daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_activity(landed._plays(spark, source_dir), landed._downloads(spark, source_dir))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_activity(landed._plays(spark, source_dir), landed._downloads(spark, source_dir),
                                   approx=True)


def window_activity_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.window_activity_totals(landed.windowed_events(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.cohort_retention(landed.windowed_events(spark, source_dir))


def activity_pattern_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.activity_pattern_counts(landed.windowed_events(spark, source_dir))


def feature_means_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.feature_means_by_label(landed.build_churn_table(spark, source_dir), table_features())


def feature_label_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.feature_label_correlation(landed.build_churn_table(spark, source_dir), table_features())


def feature_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return outliers.feature_summary(untrimmed_table(spark, source_dir), table_features())


def approx_feature_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return outliers.approx_feature_summary(landed.build_churn_table(spark, source_dir), table_features())


def outlier_mask(spark: SparkSession, source_dir: str) -> DataFrame:
    t = untrimmed_table(spark, source_dir)
    s = outliers.feature_summary(t, table_features())
    return outliers.outlier_mask(t, outliers.thresholds(s, "p99"))


def outlier_trim(spark: SparkSession, source_dir: str) -> DataFrame:
    return trimmed_from_untrimmed(untrimmed_table(spark, source_dir), DEFAULT_CALENDAR)[0]


def outlier_trim_inclusive(spark: SparkSession, source_dir: str) -> DataFrame:
    return trimmed_from_untrimmed(untrimmed_table(spark, source_dir), DEFAULT_CALENDAR, inclusive=True)[0]


def approx_outlier_trim(spark: SparkSession, source_dir: str) -> DataFrame:
    return outliers.trim_with_approx_thresholds(untrimmed_table(spark, source_dir), table_features())


def churn_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners, churners and churn share per main playing device, from the untrimmed table."""
    return activity.churn_by_device(landed.build_churn_table(spark, source_dir),
                                    activity.main_device(landed._plays(spark, source_dir)))


def singer_loyalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener and window: plays, distinct singers, share of plays of the top singer."""
    return activity.singer_loyalty(landed._plays(spark, source_dir))


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, weekly and monthly active listeners for every day of the calendar."""
    return activity.rolling_active_users(landed._plays(spark, source_dir), landed._downloads(spark, source_dir))


def listener_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of listeners still active after each number of days since they were first seen."""
    events = durable(landed.windowed_events(spark, source_dir).select("kind", "uid", "event_date", "window"))
    return activity.survival_curve(activity.listener_tenures(events, feat.churn_label_any_activity(events)))


def download_follow_through(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether listeners play the songs they download, by the window of the download."""
    return activity.download_follow_through(landed.windowed_events(spark, source_dir))
