"""Corpus operators against brute force, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import struct
from collections import Counter
from itertools import combinations

import pytest

from listenchurn.llm import exact_dedup, main_text, mixing, near_dedup, packing, quality, sharding, token_counts, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, shard int"  # with clashing extra columns
TOKENIZERS = os.environ.get("TOKENIZER_DIR")


def made_up_texts():
    rng = random.Random(4)
    words = [a + b for a in ("ba", "do", "ré", "ti", "Lo") for b in ("na", "ko", "ß", "su.", "mi,", "x")]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for t in list(texts[:12]):
        changed = t.split()
        changed[len(changed) // 2] = "changed"
        texts += [t, t.upper(), " ".join(changed), t + " end"]
    odd = [None, "", " \n\t", "one", "a  b", "same line\nsame line\n" * 9, "x" * 5000, "\x1c \x85　é", "# | <b> $5",
           " ".join(words) * 40, "<s> ▁ </s>  "]
    return texts + odd + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1009, t, None if i % 11 == 0 else "en", None if i % 13 == 0 else f"s{min(i % 7, 3)}", "?", None)
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_mix_reaches_its_targets(docs, texts):
    got = by_id(mixing.mix_documents(docs, lambda sources: [5.0, 2.0, 1.0, 4.0, 2.0][:len(sources)], block=4))
    assert {i: r.size for i, r in got.items()} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    taken, targets = Counter(), {}
    for r in got.values():
        used = sum(c.words for c in r.copies)
        assert used <= 3 * r.size
        taken[r.source] += used
        targets[r.source] = r.target
    assert all(abs(taken[s] - t) <= 12 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in got.values()))


def test_apportionment_is_by_highest_quotient():
    shares, caps = [53.0, 24.0, 23.0, 0.4], [1000, 8, 1000, 1000]
    for seats in range(60):
        want = [0] * 4
        for _ in range(seats):
            i = max((i for i in range(4) if want[i] < caps[i]), key=lambda i: (shares[i] / (2 * want[i] + 1), -i))
            want[i] += 1
        assert mixing.apportion(seats, shares, caps) == want


def test_patterns_use_every_piece_once():
    rng = random.Random(2)
    for bins in (1, 5, 32):
        pieces = Counter(rng.randint(1, bins) for _ in range(300))
        import numpy as np
        histogram = np.array([pieces[i + 1] for i in range(bins)])
        found = packing.patterns(histogram)
        assert (sum(uses * times for uses, times in found) == histogram).all()
        assert all((uses * np.arange(1, bins + 1)).sum() <= bins for uses, _ in found)


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_packed_pieces_hold_every_id(docs, texts):
    from tokenizers import Tokenizer
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.assign_sequences(packing.token_pieces(docs, file, window=64), window=64).collect()
    tokenizer, whole, filled = Tokenizer.from_file(file), {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        whole[p.doc_id] = whole.get(p.doc_id, b"") + p.ids
    for i, t in texts.items():
        ids = tokenizer.encode(t, add_special_tokens=False).ids + [1]
        assert whole[i] == struct.pack(f"<{len(ids)}I", *ids)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 64 and sum(filled.values()) > 0.9 * 64 * len(filled)


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_token_counts_are_those_of_the_model(docs, texts):
    import sentencepiece
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    got = by_id(token_counts.count_tokens(docs, file))
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(model.encode(t)) for i, t in texts.items()}


def test_exact_duplicates(docs, texts):
    digests = {i: hashlib.sha256(t.encode().lower()).digest() for i, t in texts.items()}
    sizes, newest = Counter(digests.values()), {digests[i]: i for i in sorted(digests)}
    got = by_id(exact_dedup.exact_duplicates(docs))
    assert {i: (bytes(r.digest), r.keep_id, r.group_size) for i, r in got.items()} == {
        i: (d, newest[d], sizes[d]) for i, d in digests.items()}


def test_near_duplicates(docs, texts):
    for length in (2, 5):
        sets = {}
        for i, t in texts.items():
            w = t.encode().lower().split()
            n = min(length, len(w))
            sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
        root = {i: i for i in sets}
        for a, b in combinations(sorted(sets), 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
        got = by_id(near_dedup.near_duplicates(docs, shingle=length))
        assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_among_many_that_share_a_passage(spark):
    passage = " ".join(f"shared{k}" for k in range(101))
    own = lambda i, n: " ".join(f"own{i}x{k}" for k in range(n))
    # Made-up texts: the last eight are four similar pairs, the others differ just too much.
    rows = [(i, f"{passage} {own(i, 13)}") for i in range(1000)]
    rows += [(i, f"{passage} {own(3000 + i // 2, 2)} {own(2000 + i, 11)}") for i in range(1000, 1008)]
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2))
    assert {i: r.component_id for i, r in got.items()} == {i: i if i < 1000 else i // 2 * 2 for i in range(1008)}


def test_shards_are_even_and_gapless(docs, texts):
    rows = sharding.shard_documents(docs, 4).collect()
    assert {r.doc_id: r.text or "" for r in rows} == texts
    slots, sizes = {}, Counter()
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)


def test_text_statistics(docs, texts):
    for i, r in by_id(quality.text_statistics(docs)).items():
        t = texts[i]
        w = WORD.findall(t)
        runs = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {j for k in range(len(w) - 7) if runs[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [line for line in t.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = random.Random(1)
    plain = [(i, " ".join(rng.choice(("river", "stone", "tree", "a", "light")) + str(rng.randint(0, 99)) for _ in range(60)), "en", "s")
             for i in range(80)]
    junk = [(100 + i, " | ".join(f"cell{i}{k}" for k in range(60)), "en", "s") for i in range(15)]
    kept = {r.doc_id for r in quality.judge_quality(
        spark.createDataFrame(plain + junk, "doc_id long, text string, lang string, source string")).filter("kept").collect()}
    assert kept == set(range(80))


def test_copies_of_one_text_do_not_set_the_norm(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(("river", "stone", "tree", "a", "light")) + str(rng.randint(0, 99))
    plain = [(i, " ".join(word() for _ in range(60)), "en", "s") for i in range(80)]
    # Made-up leftovers of a table, as a third of all rows.
    junk = " ".join(word() + " #" * (k % 5 < 2) for k in range(60))
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(
        plain + [(100 + i, junk, "en", "s") for i in range(40)],
        "doc_id long, text string, lang string, source string")).filter("kept").collect()}
    assert kept == set(range(80))


def test_main_text():
    page = """<body><nav><a href=/>Home</a></nav><div id="cookie-notice"><p>We use cookies, really.</p></div>
      <div class="content"><h1>A &amp; B</h1><p>First,   with <b>bold</b> text.<p>Second.</p></div>
      <div class="comments"><p>Nice, very nice, so nice</p></div><footer>End</footer>"""
    assert main_text.main_text(page) == "A & B\nFirst, with bold text.\nSecond."
    assert [main_text.main_text(p) for p in (None, "", "<p>", "plain  text")] == ["", "", "", "plain text"]


def test_main_text_within_a_marked_layout():
    article = "<h1>Title</h1><p>First, with some text.</p><p>Second, with more of it.</p>"
    comments = f"<div class=comments><p>{'Nice, very nice. ' * 20}</p></div>"
    want = "Title\nFirst, with some text.\nSecond, with more of it."
    for start, end in (('<div class="content has-sidebar">', "</div>"), ("<form action=/>", "</form>"),
                       ('<form><div class="elementor-widget">', "</div></form>"), ('<div class="post has-comments">', "</div>")):
        page = f"<body><nav><a href=/>Home</a></nav>{start}{article}<div class=sidebar><p>Aside</p></div>{comments}{end}</body>"
        assert main_text.main_text(page) == want
    assert main_text.main_text(f"<body><div>{article}</div>{comments}</body>") == want


def test_toxicity_finds_disguised_words_and_excuses_phrases(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(("river", "stone", "trees", "light", "water", "cloud"))
    rows = [(" ".join([word() for _ in range(40)] + ["blorfed", "Trashy"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(120)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows + [(None, None)], "text string, toxic int"))
    score = lambda text: lexicon.score(toxicity.density(text, lexicon))
    clean = " ".join(["river stone"] * 20)
    assert score(None) == score("") == score(clean) == score(clean + " trash can") < 0.3
    assert min(score(f"{clean} {w} {w}") for w in ("blorf", "BL0RF", "blоrf", "ｂｌｏｒｆ")) > 0.3


def test_archives_round_trip(spark, scratch):
    rng = random.Random(3)
    bits = ["\r", "\n", "\r\n", "a", "é", "\r\n\r\n", "WARC/1.1"]
    rows = [(i, None if i % 9 == 0 else f"http://x/{i}\r\n", None if i % 7 == 0 else "".join(rng.choices(bits, k=i % 12)))
            for i in range(200)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w", chunk=3)
    payload, refers = {}, {}
    for r in warc.read_archives(spark, f"{scratch}/w").orderBy("chunk").collect():
        if r.refers_to:
            refers[r.record] = r.refers_to
        else:
            payload[r.record] = payload.get(r.record, b"") + r.data
    assert {i: payload[refers.get(i, i)] for i in map(str, range(200))} == {str(i): (h or "").encode() for i, _, h in rows}


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    for made in (mixing.mix_documents(none, lambda s: [1.0] * len(s)), exact_dedup.exact_duplicates(none),
                 near_dedup.near_duplicates(none), sharding.shard_documents(none, 4), quality.judge_quality(none),
                 packing.assign_sequences(none.selectExpr("doc_id", "1L as length"))):
        assert made.count() == 0
