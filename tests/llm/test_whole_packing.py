"""Packing of whole documents: exact ids, gapless windows, and counts against bounds."""

import os

import numpy as np
import pytest

from listenchurn.llm.whole_packing import (END_OF_DOCUMENT, best_fit_decreasing, fewest_windows, pack_whole, whole_pieces)

WINDOW = 1024


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_the_tokenizers_ids(spark, tokenizer_file):
    from tokenizers import Tokenizer
    texts = ["", None, "It's a <|endoftext|> mark.", " \n\n  x\t\ty é　z", "word " * 1023, "word " * 5000, " " * 1_500_000 + "x", "one", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "id")
    pieces = {}
    for r in whole_pieces(docs, tokenizer_file, id_col="id").collect():
        pieces.setdefault(r.id, []).append(r)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts):
        found = sorted(pieces[i], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in found])
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [END_OF_DOCUMENT]
        assert [r.start for r in found] == np.cumsum([0, *[r.length for r in found]])[:-1].tolist()
        assert all(r.length == WINDOW for r in found[1:]) and [r.piece for r in found] == list(range(len(found)))


def test_bounds_never_exceed_the_best_packing():
    def fewest(lengths, bins=()):
        if not lengths:
            return len(bins)
        tries = {tuple(sorted((*bins[:i], b + lengths[0], *bins[i + 1:]))) for i, b in enumerate(bins) if b + lengths[0] <= 12}
        return min(fewest(lengths[1:], t) for t in tries | {tuple(sorted((*bins, lengths[0])))})

    rng = np.random.default_rng(1)
    tight = 0
    for _ in range(150):
        lengths = np.sort(rng.integers(1, 13, rng.integers(0, 8)))[::-1]
        best = fewest(lengths.tolist())
        assert fewest_windows(lengths, 12) <= best <= len(set(best_fit_decreasing(lengths, 12)[0].tolist()))
        tight += fewest_windows(lengths, 12) == best
    assert tight > 140


def test_lengths_over_half_a_window_are_certified():
    lengths = np.array([700] * 30 + [600] * 10)
    assert fewest_windows(lengths, WINDOW) == 40 == best_fit_decreasing(lengths, WINDOW)[0].max() + 1


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_windows_are_gapless_and_few(spark, count):
    rng = np.random.default_rng(2)
    lengths = np.minimum(WINDOW, rng.lognormal(5.5, 1, count).astype(int) + 1)
    rows = spark.createDataFrame([(i, int(n), "x") for i, n in enumerate(lengths)], "id long, length long, offset string")
    found = pack_whole(rows, together=400).collect()  # eight partitions, so that documents are exchanged
    assert sorted(r.id for r in found) == list(range(count))
    windows = {}
    for r in found:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in windows.values():
        ends = [o + n for o, n in sorted(places)]
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= WINDOW
    assert len(windows) <= fewest_windows(lengths, WINDOW) + 2
