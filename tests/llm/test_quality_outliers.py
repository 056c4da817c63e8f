"""Outliers stay outliers even where they make up much of a source."""

import random

import pytest

from listenchurn.llm.quality import judge_quality


@pytest.mark.parametrize("junk_share", [0.1, 0.4])
def test_distinct_junk_never_becomes_the_norm(spark, junk_share):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioustrnlmd", k=rng.randint(2, 9))) for _ in range(400)]
    sound = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(300)]
    count = int(300 * junk_share / (1 - junk_share))
    # Made-up junk: ordinary words with markup left between them, no two texts alike.
    junk = [" ".join(w for _ in range(rng.randint(60, 200)) for w in (rng.choice(words), rng.choice(["|", "<b>", "$x", ""]))) for _ in range(count)]
    rows = [(i, t, "en", "web") for i, t in enumerate(sound + junk)]
    rng.shuffle(rows)
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
            .filter("kept").collect()}
    assert kept == set(range(300))
