"""Pack tokenised documents into fixed windows with non-negative least squares.

A document is cut into whole windows and one rest. The lengths of all pieces
are counted in bins of GRAIN tokens, so the histogram has the same small size
for any corpus. Every combination of up to DEPTH bins that fills a window is a
pattern; non-negative least squares finds how often each pattern is to be used
so that together they match the histogram. The counts are rounded down and the
pieces left over are packed greedily, again as patterns with a count. Each
piece then finds its window from its rank within its bin alone.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listenchurn.functions.ranking import running_sums
from listenchurn.session import durable

WINDOW = 2048
GRAIN = 8
DEPTH = 3
END_OF_DOCUMENT = 1

#: Words whose ids a worker remembers from task to task, and the longest that it remembers.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
#: Characters of a text that are encoded at a time.
STRETCH = 1 << 20
#: Documents whose pieces a task hands on at a time.
BATCH = 500


class _Spelling(dict):
    """For str.translate: each letter as the pre-tokenizer writes it."""

    def __init__(self, pre_tokenizer):
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, letter: int) -> str:
        self[letter] = spelt = "".join(part for part, _ in self.pre_tokenizer.pre_tokenize_str(chr(letter)))
        return spelt


class WordEncoder:
    """Ids of whole texts, from a tokenizer that treats the words between spaces apart."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        probe = "it's A  1st\nTest, été!"
        if self.encode_all([probe])[0] != b"".join(self.encode_all(probe.split())):
            raise ValueError("this tokenizer doesn't encode words independently of the spaces around them")
        self.known: dict[str, bytes] = {}
        # How the tokenizer spells a letter before it looks for merges.
        self.spelling = _Spelling(self.tokenizer.pre_tokenizer)
        self.marks = dict(zip(("", ",", "."), self.encode_all(["", ",", "."])))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(e)}I", *e.ids) for e in found]

    def encode_word(self, word: str) -> bytes | None:
        """Ids of a word of letters, which may end in a comma or full stop, straight from the merges; else None."""
        mark = word[-1:] if word[-1:] in (",", ".") else ""
        letters = word[:-1] if mark else word
        if "Σ" in letters or not is_normalized("NFC", letters) or not (low := letters.lower()).isalpha():
            return None
        ids = [t.id for t in self.tokenizer.model.tokenize(low.translate(self.spelling))]
        return struct.pack(f"<{len(ids)}I", *ids) + self.marks[mark]

    def encode(self, text: str | None) -> bytes:
        text = (text or "").encode().lower().decode()  # the tokenizer ignores case; this lets words share an entry
        known, out, at = self.known, [], 0
        while at < len(text):
            end = text.find(" ", at + STRETCH)
            end = len(text) if end < 0 else end
            parts = text[at:end].replace("\n", " ").split(" ")
            if new := [w for w in dict.fromkeys(parts) if w not in known]:
                known.update((w, self.encode_word(w)) for w in new)
                if rest := [w for w in new if known[w] is None]:
                    known.update(zip(rest, self.encode_all(rest)))
            out.append(b"".join(map(known.__getitem__, parts)))
            # The first words seen are the frequent ones, so those are the ones to keep.
            for i, w in enumerate(new):
                if len(w) > LONGEST_REMEMBERED or len(known) - len(new) + i >= REMEMBERED:
                    del known[w]
            at = end
        return b"".join(out)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which outlives a task."""
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                 window: int = WINDOW) -> DataFrame:
    """Cut every document's ids, and the end mark after them, into pieces of at most `window`.

    One row per piece: the document's id, `start` (its ids before the piece),
    `length`, `doc_tokens` and `ids` (little-endian unsigned 32-bit). A null
    or empty text is the end mark alone.
    """
    schema = docs.select(id_col, *[F.lit(0).cast("long").alias(c) for c in ("start", "length", "doc_tokens")],
                         F.lit(b"").alias("ids")).schema
    arrow_types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_file), struct.pack("<I", END_OF_DOCUMENT)
        for batch in batches:
            for first in range(0, len(batch), BATCH):
                part, of, rows = batch.slice(first, BATCH), [], []
                for i, text in enumerate(part.column(1)):
                    ids = encoder.encode(text.as_py()) + end
                    n = len(ids) // 4
                    for start in range(0, n, window):
                        of.append(i)
                        rows.append((start, min(window, n - start), n, ids[4 * start:4 * (start + window)]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), *map(pa.array, zip(*rows), arrow_types)], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def fills(bins: int, depth: int) -> np.ndarray:
    """All combinations of up to `depth` bins whose sizes 1..bins add up to `bins`, as counts per size."""
    found, stack = [], [((), bins, bins)]
    while stack:
        sizes, left, most = stack.pop()
        if not left:
            found.append(np.bincount(sizes, minlength=bins + 1)[1:])
        elif len(sizes) < depth:
            least = -(-left // (depth - len(sizes)))
            stack += [((*sizes, s), left - s, s) for s in range(least, min(most, left) + 1)]
    return np.array(found).T


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least |a x - b|, by the active-set method of Lawson and Hanson."""
    n = a.shape[1]
    x, used = np.zeros(n), np.zeros(n, bool)
    for _ in range(3 * n):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[best] = True
        while True:
            z = np.zeros(n)
            z[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if (low := used & (z <= 1e-12)).any():
                step = (x[low] / np.maximum(x[low] - z[low], 1e-300)).min()
                x += step * (z - x)
                used &= x > 1e-12
                x[~used] = 0
            else:
                x = z
                break
    return x


def patterns(histogram: np.ndarray, depth: int = DEPTH) -> list[tuple[np.ndarray, int]]:
    """Patterns with their numbers of windows that hold exactly the pieces of `histogram`.

    `histogram[i]` counts pieces of size i + 1; a window has the size of the last bin.
    """
    bins, left, found = len(histogram), histogram.astype(np.int64), []
    combos = fills(bins, depth)
    scale = max(1, left.max())  # keeps the least-squares steps well conditioned
    for k, times in enumerate(np.floor(nonnegative_least_squares(combos.astype(float), left / scale) * scale + 1e-6)):
        uses = combos[:, k]
        times = int(min(times, (left[uses > 0] // uses[uses > 0]).min()))
        if times > 0:
            found.append((uses, times))
            left = left - uses * times
    while left.any():
        # Largest piece first, then the largest that still fits, until nothing does.
        uses, room = np.zeros(bins, np.int64), bins
        while (fit := np.flatnonzero((left - uses)[:room] > 0)).size:
            size = int(fit[-1])
            more = min(room // (size + 1), left[size] - uses[size])
            uses[size] += more
            room -= more * (size + 1)
        times = int((left[uses > 0] // uses[uses > 0]).min())
        found.append((uses, times))
        left = left - uses * times
    return found


def assign_sequences(pieces: DataFrame, *, window: int = WINDOW, grain: int = GRAIN, depth: int = DEPTH) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have a `length` of 1 to `window`.

    Pieces of one sequence lie side by side from offset 0 and together are at
    most `window` long. All other columns are kept, so `ids` may travel along;
    an empty table gives no rows.
    """
    spark, bins = pieces.sparkSession, -(-window // grain)
    binned = durable(pieces.withColumn("_bin", F.ceil(F.col("length") / grain).cast("int")))
    # The table is stored by now, so these numbers stay the same whenever it is read.
    binned = binned.withColumn("_row", F.monotonically_increasing_id()).withColumn("_one", F.lit(1))
    histogram = np.zeros(bins, np.int64)
    for r in binned.groupBy("_bin").count().collect():
        histogram[r["_bin"] - 1] = r["count"]
    # In each bin, every pattern takes a run of ranks: `per` pieces for each of its windows.
    runs, taken, first = [], np.zeros(bins, np.int64), 0
    for uses, times in patterns(histogram, depth):
        for size in np.flatnonzero(uses):
            runs.append((int(size) + 1, int(taken[size]), int(taken[size] + uses[size] * times), int(uses[size]), first))
            taken[size] += uses[size] * times
        first += times
    plan = spark.createDataFrame(runs, "_bin int, _from long, _to long, _per long, _first long")
    ranked = running_sums(binned, ["_bin"], ["_row"], ["_one"], ["_rank"]).withColumn("_rank", F.col("_rank") - 1)
    placed = (ranked.join(F.broadcast(plan), "_bin")
              .filter((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
              .withColumn("sequence_id", F.col("_first") + F.expr("(_rank - _from) div _per")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("_bin"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
            .select(*pieces.columns, "sequence_id", "offset"))
