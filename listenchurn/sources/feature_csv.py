"""Write the feature table as CSV and read such CSV back by column name."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenchurn.config import Calendar, DEFAULT_CALENDAR, table_features


def write_feature_csv(table: DataFrame, target: str) -> str:
    """Write `table` as comma-separated files with a header line and no index column.

    `target` must not exist yet: earlier outputs are never deleted, so each
    run writes a new folder.
    """
    table.write.mode("errorifexists").option("header", True).csv(target)
    return target


def read_feature_csv(spark: SparkSession, path: str, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Read a feature CSV file or folder by header name.

    Files are grouped by their header line, so a folder may mix column orders
    and files with and without an index column. Unnamed columns (such as a written index) are ignored, features are read
    as double, uid as bigint, and label from true/false in any case or 1/0.
    A missing required column is an error naming it.
    """
    # Of a file's lines, only the header has letters besides those of numbers, true and false.
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    headers = (lines.groupBy("file").agg(F.min(F.when(F.lower("value").rlike("[g-kmo-qv-z_]"), F.col("value"))).alias("header"))
               .groupBy("header").agg(F.collect_list("file").alias("files")).collect())
    parts = [_read_files(spark, [unquote(f) for f in h.files], path, cal) for h in headers] or [_read_files(spark, [path], path, cal)]
    return reduce(DataFrame.unionByName, parts)


def _read_files(spark: SparkSession, files: list[str], path: str, cal: Calendar) -> DataFrame:
    """Files of `path` that share a header."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(files)
    needed = ["uid"] + table_features(cal) + ["label"]
    missing = [c for c in needed if c not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing required column(s) {', '.join(missing)}")
    label = F.lower(F.trim(F.col("label")))
    return raw.select(
        F.coalesce(F.trim(F.col("uid")).try_cast("bigint"),
                   F.trim(F.col("uid")).try_cast("double").cast("bigint")).alias("uid"),
        *[F.trim(F.col(c)).try_cast("double").alias(c) for c in table_features(cal)],
        F.when(label.isin("true", "1", "1.0"), F.lit(True))
         .when(label.isin("false", "0", "0.0"), F.lit(False)).alias("label"),
    )


def typed_feature_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by `write_feature_csv` back with the table's own types."""
    return spark.read.option("header", True).schema(schema).csv(path)
