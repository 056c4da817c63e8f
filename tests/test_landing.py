"""Batch landing reads whole tables, in whatever files they are stored."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from listenchurn.config import PLAY_LAYOUT
from listenchurn.plans import flagship, landed, stream_jobs
from listenchurn.streaming import ingest
from tests.test_streaming import rows


def test_a_table_of_part_files_lands_whole(spark, data_root, scratch):
    for table in ("play_lines", "download_lines"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    plays = stream_jobs.ingest_play_lines(spark, scratch)
    assert rows(plays) == rows(landed.valid_plays(spark, f"{data_root}/sf0.001")) and not plays.isEmpty()
    assert set(flagship.churn_features(spark, scratch).columns) == set(landed.churn_table(spark, scratch).columns)


def test_a_replaced_file_lands_again(spark, data_root, scratch):
    whole = {t: pq.read_table(f"{data_root}/sf0.001/{t}.parquet") for t in ("play_lines", "download_lines")}
    pq.write_table(whole["download_lines"], f"{scratch}/download_lines.parquet")
    counts = []
    for part in (whole["play_lines"].slice(0, 900), whole["play_lines"]):
        pq.write_table(part, f"{scratch}/play_lines.parquet")
        counts.append(stream_jobs.ingest_play_lines(spark, scratch).count())
    assert 0 < counts[0] < counts[1] == landed.valid_plays(spark, scratch).count()


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        stream_jobs.ingest_play_lines(spark, scratch)


def test_events_and_quarantine_come_from_one_pass(spark, scratch):
    made_up = [b"7\tar\t1\t0\tSong\tA\t100\t200\t0", b"7\tar\tx\t0\tSong\tA\t100\t200\t0"]  # the second has no song id
    found = [("x/20170401_1_play.log", i, dt.datetime(2017, 4, 2), line) for i, line in enumerate(made_up)]
    spark.createDataFrame(found, "file_url string, line_no int, ingested_at timestamp, line binary").write.parquet(f"{scratch}/play_lines.parquet")
    out, before = ingest.LandedTables(f"{scratch}/landed"), {q.id for q in spark.streams.active}
    query = ingest.start_landing(ingest.line_stream(spark, scratch, "play_lines"), PLAY_LAYOUT, out)
    assert {q.id for q in spark.streams.active} - before <= {query.id}
    query.awaitTermination()
    assert [r.line_no for r in ingest.read_events(spark, out, PLAY_LAYOUT).collect()] == [0]
    assert [(r.line_no, r.reason, bytes(r.line)) for r in ingest.read_quarantine(spark, out, PLAY_LAYOUT).collect()] == [
        (1, "bad_integer", made_up[1])]
