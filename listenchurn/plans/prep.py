"""Model preparation on the trimmed table: cap, log, z-scores, matrix, split, folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenchurn.config import model_features, table_features
from listenchurn.operators import prepare
from listenchurn.plans.reports import untrimmed_table
from listenchurn.plans.flagship import trimmed_from_untrimmed
from listenchurn.config import DEFAULT_CALENDAR
from listenchurn.session import durable


def trimmed_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return durable(trimmed_from_untrimmed(untrimmed_table(spark, source_dir), DEFAULT_CALENDAR)[0])


def capped(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.cap_values(trimmed_table(spark, source_dir))


def logged(spark: SparkSession, source_dir: str) -> DataFrame:
    return durable(prepare.log_transform(capped(spark, source_dir)))


def standardized(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.standardize(logged(spark, source_dir), table_features())


def cap_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return capped(spark, source_dir)


def log_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    return logged(spark, source_dir)


def standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    return standardized(spark, source_dir)


def feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.feature_matrix(logged(spark, source_dir), model_features())


def split_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.train_test_split(standardized(spark, source_dir))


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_table(spark, source_dir).select("uid", "label", "split")


def cv_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    train = split_table(spark, source_dir).filter("split = 'train'").select("uid", "label")
    return prepare.cv_folds(train)
