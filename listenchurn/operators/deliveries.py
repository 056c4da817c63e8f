"""What arrived, when and how often: repeated loads, missing files, and labels before late files landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenchurn.config import Calendar, DEFAULT_CALENDAR
from listenchurn.functions.text import basename, file_date
from listenchurn.operators.features import window_index


def repeated_loads(lines: DataFrame) -> DataFrame:
    """Per (kind, file_url) that was loaded more than once: how many of its rows are copies, as `removed`.

    Reads the keys of the lines only, never the lines themselves.
    """
    copies = lines.groupBy("kind", "file_url", "line_no").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    return copies.groupBy("kind", "file_url").agg(F.sum(F.col("rows") - 1).alias("removed"))


def lines_once(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """One log's lines with every (file_url, line_no) once; only rows of the `repeated` files are shuffled."""
    files = repeated.select(F.col("file_url").alias("_file"))
    same = F.col("file_url").eqNullSafe(F.col("_file"))
    return (lines.join(files, same, "left_anti")
            .unionByName(lines.join(files, same, "left_semi").dropDuplicates(["file_url", "line_no"])))


def missing_files(lines: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per kind and source, the days of the calendar without a file.

    A file's source is its basename without the leading date. Files without a
    real date are counted for their source, since any may be the missing one.
    """
    day, url = file_date(F.col("file_url")), F.col("file_url")
    first, last = F.lit(cal.first_day), F.lit(cal.last_day)
    sources = (lines.select("kind", "file_url").distinct()
               .groupBy("kind", F.substr(basename(url), F.lit(9)).alias("source"))
               .agg(F.collect_set(F.when(day.between(first, last), day)).alias("delivered"),
                    F.count_if(day.isNull()).alias("misdated_files")))
    gaps = F.explode(F.array_except(F.sequence(first, last), "delivered"))
    return (sources.select("kind", "source", gaps.alias("missing_date"), "misdated_files")
            .select("kind", "source", "missing_date", window_index(F.col("missing_date"), cal).alias("window"), "misdated_files"))


def landing_day() -> Column:
    """The UTC date of `ingested_at`, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))


def label_settling(events: DataFrame, landings: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """How churn labels computed on each day with new files differ from the final ones.

    `events` has kind, uid, window and `landed`, the day an event's file
    arrived; `landings` lists those days for all files. A listener is known
    from the day on which a first observed play has landed, and counts as churned
    until activity of the labelling window has. So each listener changes twice at
    most, and running sums of the changes per day give all reports at once.
    """
    observed, labelled = F.col("window").isin(cal.observed_indexes), F.col("window") == cal.label.index
    first = lambda kind, when: F.min(F.when((F.col("kind") == kind) & when, F.col("landed")))
    start = F.lit(cal.last_day + dt.timedelta(1))
    users = events.groupBy("uid").agg(first("play", observed).alias("play"), first("play", labelled).alias("played_on"),
                                      first("down", observed).alias("down"), first("down", labelled).alias("loaded_on"))
    # Downloads in the labelling window count only for those seen downloading before.
    loaded = F.when(F.col("down").isNotNull() & F.col("loaded_on").isNotNull(), F.greatest("down", "loaded_on"))
    known = F.greatest("play", start)
    users = users.filter("play is not null").select(known.alias("known"), F.least("played_on", loaded).alias("active"))
    change = lambda day, *amounts: F.struct(day.alias("as_of"), *[
        F.lit(a).cast("long").alias(n) for n, a in zip(("listeners", "stay", "active"), amounts)])
    settled = F.greatest("known", "active")
    changes = users.select(F.explode(F.array(
        change(F.col("known"), 1, F.col("active").isNotNull(), 0),
        change(F.when(F.col("active").isNotNull(), settled), 0, 0, 1))).alias("c")).select("c.*").filter("as_of is not null")
    days = landings.select(F.explode(F.array(start, F.greatest("landed", start))).alias("as_of")).distinct()
    days = days.unionByName(landings.sparkSession.range(1).select(start.alias("as_of")))
    # One row per day with new files from here on.
    upto = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = (changes.groupBy("as_of").agg(*[F.sum(c).alias(c) for c in ("listeners", "stay", "active")])
             .unionByName(days.select("as_of", *[F.lit(0).cast("long").alias(c) for c in ("listeners", "stay", "active")]))
             .groupBy("as_of").agg(*[F.sum(c).alias(c) for c in ("listeners", "stay", "active")]))
    total = F.sum("listeners").over(Window.partitionBy())
    sofar = daily.select("as_of", total.alias("total"), *[F.sum(c).over(upto).alias(c) for c in ("listeners", "stay", "active")])
    return sofar.select("as_of", "listeners", (F.col("listeners") - F.col("active")).alias("churned"),
                        (F.col("stay") - F.col("active")).alias("wrongly_churned"),
                        (F.col("total") - F.col("listeners")).alias("missing"))
