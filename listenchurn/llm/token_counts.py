"""Count tokens without producing them: once per distinct pre-token, summed over its uses.

No piece of the vocabulary has a space after another character, so merges
never cross from a word into the spaces that follow it. A text is therefore
the sum of its pre-tokens, each a run of spaces with the word after it. The
pieces of a distinct pre-token are counted once and kept; a document's count
joins those numbers to its own pre-token frequencies. Both sides of that join
meet inside the task that reads the text, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pre-tokens whose counts a worker remembers from task to task, and the longest that it remembers.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
#: Characters of a text that are split into pre-tokens at a time.
STRETCH = 1 << 20

_PRE_TOKEN = re.compile(" +[^ ]*")


class PieceCounter:
    """Counts the pieces that a SentencePiece model gives for whole texts."""

    def __init__(self, model_file: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for i in range(self.model.get_piece_size()):
            if re.search("[^▁]▁", self.model.id_to_piece(i)):
                raise ValueError("a piece of this model spans two words, so counts per pre-token would be wrong")
        self.known = {" ": 1}  # the model drops the first space of what it is given, so it can't count this one

    def frequencies(self, text: str) -> Counter:
        """How often each pre-token occurs; the model puts a space before the text and reads U+2581 as one."""
        found: Counter = Counter()
        text, at = " " + text.replace("▁", " "), 0
        while at < len(text):
            end = at + STRETCH
            while (end := text.find(" ", end)) > 0 and text[end - 1] == " ":
                end += 1
            end = len(text) if end < 0 else end
            found.update(_PRE_TOKEN.findall(text[at:end]))
            at = end
        return found

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        found, known = self.frequencies(text), self.known
        if new := [t for t in found if t not in known]:
            known.update(zip(new, map(len, self.model.encode([t[1:] for t in new], num_threads=1))))
        total = sum(known[t] * n for t, n in found.items())
        # The first pre-tokens seen are the frequent ones, so those are the ones to keep.
        for i, t in enumerate(new):
            if len(t) > LONGEST_REMEMBERED or len(known) - len(new) + i >= REMEMBERED:
                del known[t]
        return total


@lru_cache(maxsize=1)
def piece_counter(model_file: str) -> PieceCounter:
    """The counter of this Python worker, which outlives a task."""
    return PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, *, text_col: str = "text") -> DataFrame:
    """Replace each row's text by `n_tokens`, the tokens of the whole text.

    A null or empty text has 0. The table may hold any other columns (one
    named n_tokens is replaced); rows, repeated ones too, are kept as they
    are. `model_file` is a SentencePiece BPE model that every executor can read.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_tokens")]
    schema = docs.select(*others, F.lit(0).cast("long").alias("n_tokens")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_file)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch.column(text_col)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in others), counts], [*others, "n_tokens"])

    return docs.select(*others, text_col).mapInArrow(run, schema)
