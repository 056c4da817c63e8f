"""Mine hard negatives: texts of another label that score close below a positive.

Each positive of an anchor has a window of scores for its negatives. The upper
limits of all its positives cut the scores into slots that don't overlap. As
any window is a run of slots with its lower end cut off, the best few of each
slot answer all windows, so every task keeps no more than those, and each
window then reads its slots from the top.

Anchors are compared with all rows, a block of anchors at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenchurn.session import durable

POSITIVES, NEGATIVES = 5, 10
#: Least and most of a negative's score, in hundredths of the positive's.
LOWEST, HIGHEST = 30, 90
#: Vectors are compared in steps of one part in SCALE.
SCALE = 256
#: Anchors that are compared with all rows at a time, and rows that a task takes at a time.
BLOCK, STRETCH = 4096, 1024
#: Up to here, doubles hold every integer.
EXACT = 1 << 53


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(sizes), sizes.max(initial=0)))
    found[np.arange(found.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * found)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors (down) with all rows (across)."""
    size = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :size], rows[:, :size]
    if size * np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return (whole(anchors) @ whole(rows).T).astype(np.int64)


class _Best:
    """The `keep` best rows of each anchor and slot so far: highest score first, then smallest id."""

    def __init__(self, anchors: int, slots: int, keep: int):
        self.slots, self.keep = slots, keep
        self.found = np.zeros((0, 3), np.int64)  # anchor * slots + slot, score, id
        #: No row below this score can enter the anchor's last slot any more.
        self.enough = np.full(anchors, np.iinfo(np.int64).min)

    def add(self, anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        found = np.concatenate([self.found, np.column_stack([anchor * self.slots + slot, score, ids])])
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        starts = np.flatnonzero(np.r_[True, found[1:, 0] != found[:-1, 0]]) if len(found) else np.zeros(0, int)
        rank = np.arange(len(found)) - np.repeat(starts, np.diff(np.r_[starts, len(found)]))
        self.found = found[rank < self.keep]
        last = found[(rank == self.keep - 1) & (found[:, 0] % self.slots == self.slots - 1)]
        self.enough[last[:, 0] // self.slots] = last[:, 1]


def _best_rows(rows: DataFrame, anchors: pa.Table, slots: int, keep: int, same_label: bool) -> DataFrame:
    """The `keep` best rows for each anchor and slot: anchor_id, slot, score, other_id.

    `anchors` has a falling list of `limits` for each anchor; slot i ends below
    the next limit, and the last one at the score `least`. Rows above the first
    limit are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        vectors, least = _matrix(anchors["vector"].combine_chunks()), anchors["least"].to_numpy()
        limits = anchors["limits"].combine_chunks().flatten().to_numpy().reshape(-1, slots)
        best = _Best(len(ids), slots, keep)
        for batch in batches:
            for at in range(0, len(batch), STRETCH):
                part = batch.slice(at, STRETCH)
                others = part.column(0).to_numpy()
                score = _scores(vectors, _matrix(part.column(2)))
                fits = (score >= np.maximum(least, best.enough)[:, None]) & (score <= limits[:, :1])
                fits &= (labels[:, None] == part.column(1).to_numpy()) == same_label
                a, b = np.nonzero(fits)
                a, b = (a[ids[a] != others[b]], b[ids[a] != others[b]]) if same_label else (a, b)
                slot = (score[a, b][:, None] <= limits[a]).sum(1) - 1
                best.add(a, slot, score[a, b], others[b])
        anchor, slot = np.divmod(best.found[:, 0], slots)
        yield pa.RecordBatch.from_arrays([pa.array(ids[anchor]), pa.array(slot), *map(pa.array, best.found[:, 1:].T)],
                                         ["anchor_id", "slot", "score", "other_id"])

    found = rows.select("id", "label", "vector").mapInArrow(run, "anchor_id long, slot long, score long, other_id long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, is_anchor: Callable[[Column], Column], *, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """The best negatives for each positive of each anchor: anchor_id, positive_id, rank, negative_id and both scores.

    `is_anchor` tells from the id column which rows are anchors. A score is the
    inner product with the anchor in whole steps of 1/256, highest first and
    then by id. An anchor's positives are its first `positives` other rows of
    its label; a positive's negatives are the first `negatives` rows of other
    labels that score between `lowest` and `highest` hundredths of it.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part. Ids (whole numbers) should be unique: an anchor that
    occurs twice counts once, any other row each time. Shorter vectors count as
    if they ended in zeros. An empty table gives no rows.
    """
    spark = rows.sparkSession
    sound = F.forall(F.col("vector"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector")).dropna().filter(sound)
    anchors = rows.filter(is_anchor(F.col("id"))).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    anchors = durable(anchors)
    blocks = -(-anchors.count() // BLOCK)
    result = None
    for block in range(blocks):
        of_block = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        top, bottom = F.lit((1 << 63) - 1), F.lit(-(1 << 63))
        found = durable(_best_rows(rows, of_block.select("*", F.array(top).alias("limits"), bottom.alias("least")).toArrow(),
                                   1, positives, True))
        # Whole scores up to `highest` hundredths of a positive score; a negative one has no window.
        limit = F.expr(f"({highest} * score) div 100")
        usable = found.filter("score >= 0")
        ends = usable.groupBy(F.col("anchor_id").alias("id")).agg(
            F.sort_array(F.collect_list(limit), asc=False).alias("limits"), F.min("score").alias("low"))
        # Every anchor gets the same number of limits, the last one repeated.
        ends = ends.select("id", F.transform(F.sequence(F.lit(1), F.lit(positives)),
                                             lambda i: F.element_at("limits", F.least(i, F.size("limits")))).alias("limits"),
                           F.expr(f"({lowest} * low + 99) div 100").alias("least"))
        slots = _best_rows(rows, of_block.join(ends, "id").toArrow(), positives, negatives, False)
        ranked = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
            F.struct((-F.col("score")).alias("below"), F.col("other_id").alias("negative_id")))).alias("ranked"))
        fits = (lambda n: (-100 * n.below >= lowest * F.col("score")) & (-100 * n.below <= highest * F.col("score")))
        mined = (usable.join(ranked, "anchor_id").select(
            "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"),
            F.posexplode(F.slice(F.filter("ranked", fits), 1, negatives)).alias("at", "n"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "n.negative_id", "positive_score",
                    (-F.col("n.below")).alias("negative_score")))
        mined = durable(mined)
        result = mined if result is None else result.unionByName(mined)
    if result is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return result
