"""Metrics of a deterministic stand-in score over the untrimmed churn table.

score = days_from_lastplay / 33 and prediction = score > 0.5, so every
metric has an exact expected value without training a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenchurn.operators import metrics
from listenchurn.plans import landed


def scored(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.stand_in_scores(landed.build_churn_table(spark, source_dir))


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.classification_metrics(scored(spark, source_dir))


def auc_from_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.auc_from_labels(scored(spark, source_dir))


def auc_from_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.auc_from_scores(scored(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.confusion_matrix(scored(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.classification_report(scored(spark, source_dir))


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_curve(scored(spark, source_dir))
