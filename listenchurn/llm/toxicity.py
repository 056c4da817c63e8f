"""Toxicity from a weighted lexicon, matched in disguised spellings too.

Texts are folded first: look-alike letters of other scripts, full-width forms
and digits that stand for letters become the plain letters. The lexicon holds
beginnings of words, and short words whole, with their log odds in toxic against
other texts, learnt from labelled documents. An Aho-Corasick automaton finds all of them in one
pass; a word counts with its heaviest entry, unless it is part of a phrase
that is known to be harmless. The sum is divided by the text's length, and a
logistic curve, fitted to the same labelled documents, turns it into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenchurn.llm.groups import broadcast_if_small
from listenchurn.session import durable

#: Look-alike letters of the Cyrillic and Greek scripts with the Latin letters they pass for.
LOOKALIKES = dict(zip("аеорсухкмтвнізѕјԁԛԝɡαβεικνορτυχ", "aeopcyxkmtbhizsjdqwgabeiknoptux"))
#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
#: Phrases in which a word of the lexicon is harmless.
HARMLESS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "pathetic fallacy", "pond scum")

#: Letters of a word's beginning that an entry may have; shorter words are entries as a whole.
STEMS = range(4, 9)
#: An entry occurs in this many different toxic documents at least.
LEAST_DOCUMENTS = 3
#: How surely an entry tells toxic documents from others: twice the log likelihood ratio against chance.
LEAST_EVIDENCE = 15.0
LEAST_WEIGHT = 1.5
#: The lexicon is broadcast, so it holds at most this many entries, those of most evidence.
MOST_ENTRIES = 200_000
#: Entries that a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000
#: Characters added to every length, so that one word in a short text isn't everything.
PRIOR_LENGTH = 300
#: Width of the steps in which densities are counted to fit the curve, on a logarithmic scale.
STEP = 0.05


class _Folding(dict):
    """For str.translate: letters in their plain form; anything else ends a word."""

    def __missing__(self, code: int) -> str:
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms of ASCII
            code -= 0xFEE0
        char = chr(code).lower()
        char = SUBSTITUTES.get(char) or LOOKALIKES.get(char) or char
        self[code] = folded = char if char.isalpha() else "" if char in "​‌‍­" else " "
        return folded


FOLDING = _Folding()


def fold(text: str | None) -> str:
    return f" {(text or '').translate(FOLDING)} "


def _entries(text: str | None) -> set[str]:
    """What a lexicon may hold of a text's words; a short word ends with its space."""
    words = set(fold(text).split())
    return ({word[:size] for word in words for size in STEMS if len(word) >= size}
            | {f"{word} " for word in words if len(word) < STEMS.start})


def _counted(texts: DataFrame) -> DataFrame:
    """For each entry that `texts` (text, toxic, share) allow: the toxic and the other documents with it, by their shares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            stems = list(counts[0].keys() | counts[1].keys())
            made = pa.RecordBatch.from_pydict({"stem": pa.array(stems, pa.string()), **{
                name: pa.array([float(c[s]) for s in stems], pa.float64()) for name, c in zip(("other", "toxic"), counts)}})
            for c in counts:
                c.clear()
            return made

        for batch in batches:
            for text, toxic, share in zip(*batch.columns):
                found, share = counts[toxic.as_py()], share.as_py()
                for stem in _entries(text.as_py()):
                    found[stem] += share
                if len(found) > COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    return (texts.mapInArrow(run, "stem string, other double, toxic double")
            .groupBy("stem").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, harmless phrases, and the curve from density to score."""

    weights: tuple[tuple[str, float], ...]
    harmless: tuple[str, ...] = HARMLESS
    slope: float = 3.0
    middle: float = -3.0

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-self.slope * (math.log(density + 0.01) - self.middle)))


@lru_cache(maxsize=1)
def _automaton(lexicon: Lexicon):
    import ahocorasick
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.weights:
        found.add_word(f" {stem}", (len(stem) + 1, weight))
    for phrase in lexicon.harmless:
        found.add_word(f" {phrase} ", (len(phrase) + 2, None))
    found.make_automaton()
    return found


def density(text: str | None, lexicon: Lexicon) -> float:
    """The weight of a text's toxic words for each word-length of text."""
    folded = fold(text)
    words: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    if len(lexicon.weights):
        for end, (size, weight) in _automaton(lexicon).iter(folded):
            start = end - size + 1
            if weight is None:
                excused.append((start, end))
            elif weight > words.get(start, 0.0):
                words[start] = weight
    for first, last in excused:
        for start in [s for s in range(first, last) if s in words]:
            del words[start]
    return 6 * sum(words.values()) / (len(folded) + PRIOR_LENGTH)


def score_texts(docs: DataFrame, lexicon: Lexicon, *, text_col: str = "text") -> DataFrame:
    """Replace each row's text by its `density` and `score` (0 to 1); null and empty texts have density 0.

    Repeated rows are scored alike, each by itself; an empty table stays empty.
    """
    others = [c for c in docs.columns if c not in (text_col, "density", "score")]
    schema = docs.select(*others, F.lit(0.0).alias("density"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [density(t.as_py(), lexicon) for t in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in others), pa.array(found, pa.float64()),
                 pa.array([lexicon.score(d) for d in found], pa.float64())], [*others, "density", "score"])

    return docs.select(*others, text_col).mapInArrow(run, schema)


def fit_curve(steps: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and middle of the logistic curve for (log density, toxic, other) counts, by Newton steps."""
    x, toxic, other = (np.array(c, float) for c in zip(*steps))
    design, total, beta = np.stack([x, np.ones_like(x)], 1), toxic + other, np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (toxic - total * p) - 1e-2 * beta
        step = np.linalg.solve((design * (total * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), slope)
        beta += np.clip(step, -2, 2)
    return (float(beta[0]), float(-beta[1] / beta[0])) if beta[0] > 0.1 else (Lexicon.slope, Lexicon.middle)


def learn_lexicon(labelled: DataFrame, *, text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """The lexicon and curve that tell the rows labelled 1 from those labelled 0.

    Rows without a label are left out. Copies of a text count as one document
    together. Without toxic rows, or without others, the lexicon is empty, and
    every text gets the same low score; so it is for an empty table.
    """
    labelled = labelled.filter(F.col(label_col).isin(0, 1)).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"), F.xxhash64(text_col).alias("hash"))
    copies = labelled.groupBy("hash", "toxic").agg((1 / F.count(F.lit(1))).alias("share")).filter("share < 1")
    shared = (labelled.join(broadcast_if_small(durable(copies)), ["hash", "toxic"], "left")
              .select("text", "toxic", F.coalesce("share", F.lit(1.0)).alias("share")))
    rows = {r.toxic: r.rows for r in shared.groupBy("toxic").agg(F.sum("share").alias("rows")).collect()}
    if len(rows) < 2:
        return Lexicon(())
    toxic, other = F.col("toxic"), F.col("other")
    surprise = lambda found, among: F.when(found > 0, found * F.log(found * sum(rows.values()) / ((toxic + other) * among))).otherwise(0.0)
    weight = F.log((toxic + 0.5) / (rows[1] + 1)) - F.log((other + 0.5) / (rows[0] + 1))
    entries = (_counted(shared).filter(toxic > LEAST_DOCUMENTS - 0.5)
               .select("stem", weight.alias("weight"), (2 * (surprise(toxic, rows[1]) + surprise(other, rows[0]))).alias("evidence"))
               .filter((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE))
               .orderBy(F.desc("evidence"), "stem").limit(MOST_ENTRIES).collect())
    lexicon = Lexicon(tuple(sorted((r.stem, r.weight) for r in entries)))
    level = F.round(F.log(F.col("density") + 0.01) / STEP)
    steps = (score_texts(labelled.select("text", "toxic"), lexicon)
             .groupBy(level.alias("level")).agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).collect())
    slope, middle = fit_curve([(r[0] * STEP, r[1], r[2]) for r in steps])
    return Lexicon(lexicon.weights, slope=slope, middle=middle)
