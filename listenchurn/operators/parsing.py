"""Parse raw log lines into typed events, and say why a line is rejected.

Each line gets exactly one outcome: accepted, or the first failing reason in
the order invalid_utf8, bad_date, too_few_fields, bad_integer, out_of_range.
Parsing is a chain of projections of built-in expressions (split, element
access from either end, slice, join, strip, guarded cast), so it stays in
whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenchurn.config import Calendar, LogLayout, PLAY_LAYOUT, DOWNLOAD_LAYOUT
from listenchurn.functions.text import file_date, is_utf8, parse_long, strip

TAB = "\t"


def check_columns(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Fail unless `df` has every column of `schema` with its declared type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def _stripped_fields(fields: Column, layout: LogLayout) -> dict[str, Column]:
    """Each field of `layout` as text, read from the tab-separated `fields` of a line."""
    k = len(layout.tail)
    out = {name: strip(F.try_element_at(fields, F.lit(i + 1))) for i, (name, _) in enumerate(layout.head)}
    middle_len = F.greatest(F.size(fields) - F.lit(len(layout.head) + k), F.lit(0))
    out[layout.middle] = strip(F.array_join(F.slice(fields, F.lit(len(layout.head) + 1), middle_len), " "))
    return out | {name: strip(F.try_element_at(fields, F.lit(j - k))) for j, (name, _) in enumerate(layout.tail)}


def classify(lines: DataFrame, layout: LogLayout, line_col: str = "line",
             date_col: str = "event_date") -> DataFrame:
    """Add the parsed fields and `reason` (NULL when the line is accepted).

    `lines` holds the raw line as binary in `line_col` and the file's date in
    `date_col` (NULL when the file name has no real date).
    """
    # Split, strip, cast and judge are projections of their own: each takes the columns of the one before, so no step is
    # repeated for those that use its result.
    split = lines.select("*", F.split(F.col(line_col).cast("string"), TAB, -1).alias("_fields"))
    stripped = split.select("*", *[c.alias(name) for name, c in _stripped_fields(F.col("_fields"), layout).items()])
    parsed = stripped.select(*lines.columns, F.size("_fields").alias("_size"),
                             *[parse_long(F.col(c)).alias(c) if c in layout.integer_columns else F.col(c) for c in layout.columns])
    int_ok = F.lit(True)
    for name in layout.integer_columns:
        int_ok = int_ok & F.col(name).isNotNull()
    reason = (F.when(~is_utf8(F.col(line_col)), F.lit("invalid_utf8"))
              .when(F.col(date_col).isNull(), F.lit("bad_date"))
              .when(F.col("_size") < layout.min_fields, F.lit("too_few_fields"))
              .when(~int_ok, F.lit("bad_integer")))
    if layout.range_checked:
        reason = reason.when(~_valid_play(F.col("song_length"), F.col("play_time")), F.lit("out_of_range"))
    out = parsed.select(*lines.columns, *layout.columns, reason.alias("reason"))
    # Filters are not pushed through observed metrics, so a filter on
    # `reason` stays above this projection instead of re-splitting each line
    # once per reference below it. The metric itself counts the lines read.
    return out.observe(f"{layout.kind}_lines_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("lines"))


def _valid_play(song_length: Column, play_time: Column) -> Column:
    return (song_length > 0) & (play_time >= 0)


def landed(lines: DataFrame) -> DataFrame:
    """Give landed lines the date named by their file."""
    return lines.withColumn("event_date", file_date(F.col("file_url")))


def within(lines: DataFrame, cal: Calendar) -> DataFrame:
    """The landed lines of files dated in the calendar, chosen before any line is parsed."""
    return lines.filter(file_date(F.col("file_url")).between(F.lit(cal.first_day), F.lit(cal.last_day)))


PLAY_EVENT_COLUMNS = ["file_url", "line_no", "event_date", "uid", "device", "song_id", "song_type",
                      "song_name", "singer", "play_time", "song_length", "paid_flag"]
DOWNLOAD_EVENT_COLUMNS = ["file_url", "line_no", "event_date", "uid", "device", "song_id",
                          "song_name", "singer", "some_flag"]


def classify_landed(lines: DataFrame, layout: LogLayout) -> DataFrame:
    return classify(landed(lines), layout)


def parse_play_log(play_lines: DataFrame) -> DataFrame:
    """Typed plays of every line that parses, before the range check."""
    c = classify_landed(play_lines, PLAY_LAYOUT)
    return c.filter(F.col("reason").isNull() | (F.col("reason") == "out_of_range")).select(*PLAY_EVENT_COLUMNS)


def valid_plays(play_lines: DataFrame) -> DataFrame:
    """Typed plays that parse and pass the range check."""
    c = classify_landed(play_lines, PLAY_LAYOUT)
    return c.filter(F.col("reason").isNull()).select(*PLAY_EVENT_COLUMNS)


def parse_download_log(download_lines: DataFrame) -> DataFrame:
    """Typed downloads of every line that parses."""
    c = classify_landed(download_lines, DOWNLOAD_LAYOUT)
    return c.filter(F.col("reason").isNull()).select(*DOWNLOAD_EVENT_COLUMNS)


def utf8_lines(play_lines: DataFrame, download_lines: DataFrame) -> DataFrame:
    """Decoded lines of both logs, dropping lines that are not valid UTF-8."""
    def one(df: DataFrame, kind: str) -> DataFrame:
        return (df.filter(is_utf8(F.col("line")))
                  .select(F.lit(kind).alias("kind"), "file_url", "line_no",
                          F.col("line").cast("string").alias("line")))
    return one(play_lines, "play").unionByName(one(download_lines, "down"))


def utf8_reject_counts(play_lines: DataFrame, download_lines: DataFrame) -> DataFrame:
    """Per log kind, how many lines `utf8_lines` drops; no row for a log without any."""
    lines = (play_lines.select(F.lit("play").alias("kind"), "line")
             .unionByName(download_lines.select(F.lit("down").alias("kind"), "line")))
    return (lines.filter(~is_utf8(F.col("line"))).groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("landed").alias("source"), "kind", F.lit("invalid_utf8").alias("reason"), "rows"))


def quarantine(classified: DataFrame, kind: str) -> DataFrame:
    """Rejected lines with where they came from and why."""
    return (classified.filter(F.col("reason").isNotNull())
            .select(F.lit(kind).alias("kind"), "file_url", "line_no", "ingested_at", "reason", "line"))


def landed_reject_counts(play_lines: DataFrame, download_lines: DataFrame) -> DataFrame:
    """(source 'landed', kind, reason, rows) for every reason that occurs."""
    plays = classify_landed(play_lines, PLAY_LAYOUT).select(F.lit("play").alias("kind"), "reason")
    downs = classify_landed(download_lines, DOWNLOAD_LAYOUT).select(F.lit("down").alias("kind"), "reason")
    return (plays.unionByName(downs).filter(F.col("reason").isNotNull())
            .groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("landed").alias("source"), "kind", "reason", "rows"))


def reject_counts_by_file(play_lines: DataFrame, download_lines: DataFrame) -> DataFrame:
    """Per landed file: lines, accepted, rejected and the count of each reason."""
    def one(df: DataFrame, layout: LogLayout) -> DataFrame:
        return classify_landed(df, layout).select(F.lit(layout.kind).alias("kind"), "file_url",
                                                  "ingested_at", "reason")
    both = one(play_lines, PLAY_LAYOUT).unionByName(one(download_lines, DOWNLOAD_LAYOUT))
    r = F.col("reason")
    return (both.groupBy("kind", "file_url").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(r.isNull()).alias("accepted"),
        F.count_if(r.isNotNull()).alias("rejected"),
        F.count_if(r == "invalid_utf8").alias("bad_utf8"),
        F.count_if(r == "bad_date").alias("bad_date"),
        F.count_if(r == "too_few_fields").alias("too_few_fields"),
        F.count_if(r == "bad_integer").alias("bad_integer"),
        F.count_if(r == "out_of_range").alias("out_of_range"),
        F.min("ingested_at").alias("first_ingested_at"),
    ))
