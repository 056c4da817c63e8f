"""Streams over files landing in ingested_at order, with a restart in the middle."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from listenchurn.plans import landed, stream_jobs

from tests.compare import assert_matches
from listenchurn.operators import duckdb_sql as R


def land_parts(source: str, folder: str, table: str, parts: int, upto: int):
    """Write the rows of `table` as `parts` files by ingested_at; only the first `upto` land."""
    t = pq.read_table(f"{source}/{table}.parquet")
    order = pc.sort_indices(t, sort_keys=[("ingested_at", "ascending"), ("file_url", "ascending"),
                                          ("line_no", "ascending")])
    t = t.take(order)
    step = -(-t.num_rows // parts)
    for i in range(upto):
        path = f"{folder}/{table}_{i:03d}.parquet"
        if not os.path.exists(path):
            pq.write_table(t.slice(i * step, step), path)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def landing(data_root, scratch):
    return f"{data_root}/sf0.01", scratch


def test_ingest_resumes_without_loss_or_repeat(spark, landing):
    source, folder = landing
    land_parts(source, folder, "play_lines", 4, 2)
    first = stream_jobs.stream_ingest_play_lines(spark, folder, max_files=1).count()
    land_parts(source, folder, "play_lines", 4, 4)
    done = stream_jobs.stream_ingest_play_lines(spark, folder, max_files=1)
    again = stream_jobs.stream_ingest_play_lines(spark, folder, max_files=1)
    assert 0 < first < done.count()
    assert rows(done) == rows(again) == rows(landed.valid_plays(spark, source))


def test_play_window_features_by_upsert(spark, landing):
    source, folder = landing
    land_parts(source, folder, "play_lines", 5, 3)
    stream_jobs.upsert_late_files(spark, folder, max_files=1)
    land_parts(source, folder, "play_lines", 5, 5)
    final = stream_jobs.upsert_late_files(spark, folder, max_files=1)
    assert_matches(final, source, R.PLAY_WINDOW_FEATURES_SQL, 1e-9)


def test_daily_activity_and_churn_table_streams(spark, landing):
    source, folder = landing
    for table in ("play_lines", "download_lines"):
        land_parts(source, folder, table, 3, 2)
    stream_jobs.stream_daily_activity(spark, folder, max_files=1)
    stream_jobs.stream_churn_table(spark, folder, max_files=1)
    for table in ("play_lines", "download_lines"):
        land_parts(source, folder, table, 3, 3)
    assert_matches(stream_jobs.stream_daily_activity(spark, folder, max_files=1), source, R.DAILY_ACTIVITY_SQL, 0)
    assert_matches(stream_jobs.stream_churn_table(spark, folder, max_files=1), source, R.CHURN_TABLE_SQL, 1e-6)
