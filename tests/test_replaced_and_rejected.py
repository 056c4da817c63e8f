"""Replaced input files, reject tables beside results, date filters before parsing, and CSV of mixed headers."""

import shutil

import pytest

from listenchurn.config import table_features
from listenchurn.plans import archive_jobs, landed, stream_jobs
from listenchurn.session import work_path
from listenchurn.sources.feature_csv import read_feature_csv


def rejects(spark, job):
    return spark.read.parquet(f"{work_path(spark, 'rejects', job)}/*")


def test_replaced_files_are_read_anew(spark, data_root, scratch):
    tables = ("play_lines", "download_lines", "log_manifest", "log_archives")
    for source in ("sf0.001", "sf0.01"):
        for t in tables:
            shutil.copyfile(f"{data_root}/{source}/{t}.parquet", f"{scratch}/{t}.parquet")
        events = stream_jobs.stream_ingest_play_lines(spark, scratch)
        assert events.count() == landed.valid_plays(spark, scratch).count() > 0
        assert archive_jobs.ingest_archives(spark, scratch).count() == landed_lines(spark, scratch)
    again = stream_jobs.stream_ingest_play_lines(spark, scratch)
    assert again.count() == events.count()


def landed_lines(spark, folder):
    lines = archive_jobs.archive_lines(spark, folder)
    return lines.filter("is_valid_utf8(CAST(line AS STRING))").count()


def test_a_missing_manifest_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        archive_jobs.ingest_archives(spark, scratch)


def test_rejects_are_kept_beside_results(spark, data_root):
    source = f"{data_root}/sf0.01"
    counts = {(r.source, r.kind, r.reason): r.rows for r in archive_jobs.ingest_rejects(spark, source).collect()}

    def found(job, group=("kind", "reason")):
        return {("archive", *r[:-1]): r[-1] for r in rejects(spark, job).groupBy(*group).count().collect()}

    def wanted(*reasons, kinds=("play", "down")):
        return {k: n for k, n in counts.items() if k[0] == "archive" and k[1] in kinds and (not reasons or k[2] in reasons)}

    archive_jobs.archive_fetch(spark, source)
    assert found("archive_fetch") == wanted("fetch_failed") != {}
    archive_jobs.play_features_from_archives(spark, source)
    assert found("play_features_from_archives") == wanted(kinds=("play",)) != {}
    landed.utf8_filter(spark, source)
    assert {tuple(r[:3]): r.rows for r in rejects(spark, "utf8_filter").collect()} == {
        k: n for k, n in counts.items() if k[0] == "landed" and k[2] == "invalid_utf8"} != {}


@pytest.mark.parametrize("job", [landed.assign_windows, landed.play_window_features, landed.download_window_features])
def test_dates_are_filtered_before_lines_are_parsed(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString().splitlines()
    parses = [i for i, line in enumerate(plan) if "CollectMetrics" in line]
    below = [next(line for line in plan[i + 1:] if "Filter" in line or "Relation" in line) for i in parses]
    assert parses and all("Filter" in line and "file_url" in line for line in below)


def test_csv_files_of_mixed_headers(spark, scratch):
    columns = ["uid", *table_features(), "label"]
    values = {c: str(i) for i, c in enumerate(columns)} | {"label": "True"}
    for name, order, index in (("a b", columns, ""), ("b", columns[::-1], "7,")):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(("," if index else "") + ",".join(order) + "\n" + index + ",".join(values[c] for c in order) + "\n")
    rows = read_feature_csv(spark, scratch).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].uid == 0 and rows[0].label is True
    assert [rows[0][c] for c in columns[1:-1]] == [float(values[c]) for c in columns[1:-1]]
