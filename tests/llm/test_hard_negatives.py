"""Hard negatives against a plain comparison of all rows."""

import math
import random

from listenchurn.llm import hard_negatives as module
from listenchurn.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain(rows):
    rows = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v, _ in rows
            if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in rows:
        if anchor % 5:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for i, y, v in rows if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(i, -n) for n, i, y in ranked if y != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(anchor, positive, k + 1, i, -p, n) for k, (i, n) in enumerate(near)]
    return sorted(out)


def test_equals_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 8)  # several blocks of anchors
    monkeypatch.setattr(module, "STRETCH", 16)
    rng = random.Random(3)
    rows = [(i, rng.choice([0, 0, 1, 2]), [float(rng.randrange(-1, 4)) / 4 for _ in range(4)], "x") for i in range(150)]
    rows += [(150, None, [1.0] * 4, "x"), (155, 0, None, "x"), (160, 0, [1.0, None, 1.0, 1.0], "x"), (165, 1, [math.nan] * 4, "x"),
             (170, 1, [math.inf] * 4, "x"), (175, 9, [0.5] * 4, "x"), (180, 0, [], "x"), (185, 1, [0.5, 0.5], "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda i: i % 5 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()
    assert sorted(map(tuple, found)) == plain(rows) != []


def test_empty_table_and_repeated_anchor(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), lambda i: i % 5 == 0).collect() == []
    rows = [(0, 1, [1.0], "x"), (0, 1, [1.0], "x"), (1, 1, [1.0], "x"), (2, 2, [0.5], "x"), (2, 2, [0.5], "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda i: i == 0).select("positive_id", "rank", "negative_id").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (1, 2, 2)]
