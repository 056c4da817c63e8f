"""Open the input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenchurn.config import ARCHIVE_TABLE_SCHEMA, LINE_TABLE_SCHEMA, MANIFEST_SCHEMA
from listenchurn.operators.parsing import check_columns


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def play_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    p = table_path(source_dir, "play_lines")
    return check_columns(spark.read.parquet(p), LINE_TABLE_SCHEMA, p)


def download_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    p = table_path(source_dir, "download_lines")
    return check_columns(spark.read.parquet(p), LINE_TABLE_SCHEMA, p)


def log_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    p = table_path(source_dir, "log_manifest")
    return check_columns(spark.read.parquet(p), MANIFEST_SCHEMA, p)


def log_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    p = table_path(source_dir, "log_archives")
    return check_columns(spark.read.parquet(p), ARCHIVE_TABLE_SCHEMA, p)
