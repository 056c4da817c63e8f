"""Land raw line tables as typed events plus a quarantine, exactly once.

Landing is a Structured Streaming query from the folder of line files to a
parquet file sink, with a checkpoint. Rejected lines lie beside the events,
marked by their reason, so that each line is parsed once. The files aren't
split by date either, as each task would have to sort its events. The sink's
commit log makes every micro-batch visible exactly once, so a restart after
a stop, or a rerun, leaves the same tables as one uninterrupted run, and no
file is ever deleted. Batch callers use the `availableNow` trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenchurn.config import LINE_TABLE_SCHEMA, LogLayout, PLAY_LAYOUT, DOWNLOAD_LAYOUT
from listenchurn.operators.parsing import (DOWNLOAD_EVENT_COLUMNS, PLAY_EVENT_COLUMNS, check_columns,
                                           classify_landed)

EVENT_COLUMNS = {"play": PLAY_EVENT_COLUMNS, "down": DOWNLOAD_EVENT_COLUMNS}

QUARANTINE_COLUMNS = ["kind", "file_url", "line_no", "ingested_at", "reason", "line"]


def landed_schema(layout: LogLayout) -> T.StructType:
    """Events, for which `reason` and `line` are null, and rejected lines with both."""
    types = {"file_url": T.StringType(), "line_no": T.IntegerType(), "event_date": T.DateType(),
             "device": T.StringType(), "song_name": T.StringType(), "singer": T.StringType()}
    return T.StructType([*[T.StructField(c, types.get(c, T.LongType())) for c in EVENT_COLUMNS[layout.kind]],
                         T.StructField("kind", T.StringType()), T.StructField("ingested_at", T.TimestampType()),
                         T.StructField("reason", T.StringType()), T.StructField("line", T.BinaryType())])


@dataclass(frozen=True)
class LandedTables:
    """Where one landing job keeps its outputs and checkpoints."""

    root: str

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def line_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the line files of `table` in `folder`, with the declared schema.

    The table may be one file, several named `<table>*.parquet`, or a folder of
    part files. Its schema is checked before any row is read, and a folder
    without the table is an error.
    """
    path = f"{folder.rstrip('/')}/{table}*.parquet"
    check_columns(spark.read.parquet(path), LINE_TABLE_SCHEMA, path)
    reader = spark.readStream.schema(LINE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_landing(lines: DataFrame, layout: LogLayout, out: LandedTables, available_now: bool = True,
                  processing_time: str | None = None):
    """Start the landing query for a stream of lines; each line is read and parsed once, for events and quarantine alike."""
    classified = classify_landed(lines, layout)
    rejected = F.col("reason").isNotNull()
    found = classified.select(*EVENT_COLUMNS[layout.kind], F.lit(layout.kind).alias("kind"), "ingested_at", "reason",
                              F.when(rejected, F.col("line")).alias("line"))
    w = found.writeStream.format("parquet").option("path", out.lines).option("checkpointLocation", out.checkpoint("lines"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    return w.start()


def land_lines(spark: SparkSession, folder: str, table: str, layout: LogLayout, out: LandedTables) -> LandedTables:
    """Land every line file now in `folder` named `<table>.parquet` or `<table>*.parquet`."""
    start_landing(line_stream(spark, folder, table), layout, out).awaitTermination()
    return out


def _read_landed(spark: SparkSession, out: LandedTables, layout: LogLayout) -> DataFrame:
    schema = landed_schema(layout)
    try:
        return spark.read.schema(schema).parquet(out.lines)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def read_events(spark: SparkSession, out: LandedTables, layout: LogLayout, more: tuple[str, ...] = ()) -> DataFrame:
    """The committed events of a landing job, in declared column order; `more` may add ingested_at."""
    return _read_landed(spark, out, layout).filter(F.col("reason").isNull()).select(*EVENT_COLUMNS[layout.kind], *more)


def event_stream(spark: SparkSession, out: LandedTables, layout: LogLayout, max_files_per_trigger: int | None = None) -> DataFrame:
    """The events of a landing job as a stream, with ingested_at."""
    reader = spark.readStream.schema(landed_schema(layout))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(out.lines).filter(F.col("reason").isNull()).select(*EVENT_COLUMNS[layout.kind], "ingested_at")


def read_quarantine(spark: SparkSession, out: LandedTables, layout: LogLayout) -> DataFrame:
    """The rejected lines of a landing job: where they came from, why they were rejected, and the raw line."""
    return _read_landed(spark, out, layout).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


LAYOUT_OF_TABLE = {"play_lines": PLAY_LAYOUT, "download_lines": DOWNLOAD_LAYOUT}
