"""The whole pipeline on a small folder of invented documents."""

import os
import random

import corpus_pipeline


def write(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")


def test_stages_take_effect_in_turn(spark, scratch):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioustrnlmd", k=rng.randint(3, 9))) for _ in range(2000)]
    texts = {i: " ".join(rng.choices(words, k=80)) for i in range(120)}
    changed = texts[3].split()
    changed[40] = "changed"
    # Junk, an empty and a null text; an exact and a near copy; and a row that the table holds twice.
    odd = {200: "| # " * 90, 201: "", 202: None, 203: texts[1].upper(), 204: " ".join(changed)}
    rows = [(i, t, "en", "web" if i % 2 else None, 1) for i, t in (texts | odd).items()] + [(7, texts[7], "en", "web", 1)]
    write(spark, scratch, rows)
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert left[0] == sorted([*texts, 7, 203, 204])
    assert left[1] == sorted({*texts, 203, 204} - {1})
    assert left[2] == sorted({*texts, 203} - {1})
    windows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in windows} <= set(left[2]) and len(windows) >= 100


def test_an_empty_folder_gives_no_windows(spark, scratch):
    write(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
