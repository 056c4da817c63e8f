"""The archive manifest: scan, select by log kind, select by file date.

Selection happens on the manifest, before anything is fetched, since
filters cannot pass through the Python stage that unpacks archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenchurn.config import Calendar, DEFAULT_CALENDAR
from listenchurn.functions.text import file_date, strip
from listenchurn.operators.features import window_index

KIND_TAGS = (("play", "_play"), ("down", "_down"))


def manifest_scan(manifest: DataFrame) -> DataFrame:
    """One stripped URL per non-blank entry; duplicates kept."""
    url = strip(F.col("entry"))
    return manifest.select(url.alias("url")).filter(F.col("url") != "")


def manifest_by_kind(urls: DataFrame) -> DataFrame:
    """(url, kind) for each kind tag the URL contains anywhere, as plain text."""
    tags = F.array(*[F.when(F.col("url").contains(tag), F.lit(kind)) for kind, tag in KIND_TAGS])
    return urls.select("url", F.explode(F.filter(tags, lambda k: k.isNotNull())).alias("kind"))


def with_file_date(by_kind: DataFrame) -> DataFrame:
    return by_kind.withColumn("file_date", file_date(F.col("url")))


def manifest_by_date(by_kind: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Rows whose basename date is real and inside the calendar, with their window."""
    d = with_file_date(by_kind)
    return (d.filter(F.col("file_date").between(F.lit(cal.first_day), F.lit(cal.last_day)))
            .withColumn("window", window_index(F.col("file_date"), cal)))


def manifest_bad_dates(by_kind: DataFrame) -> DataFrame:
    """Rows whose basename does not start with a real date."""
    return with_file_date(by_kind).filter(F.col("file_date").isNull()).select("url", "kind")


def select_archives(manifest: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return manifest_by_date(manifest_by_kind(manifest_scan(manifest)), cal)
