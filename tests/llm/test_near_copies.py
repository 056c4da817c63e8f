"""Near copies whose original is missing, and unlike documents that share a passage, against all pairs."""

import random

import pytest

from listenchurn.llm import components, near_dedup


def family(rng, size, words=40, changes=4):
    """Invented texts that differ from an unseen original in up to `changes` words."""
    original = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    for _ in range(size):
        text = list(original)
        for at in rng.sample(range(words), rng.randint(1, changes)):
            text[at] = f"x{rng.randrange(10**6)}"
        yield " ".join(text)


def groups_of(texts, shingle=2):
    sets = []
    for t in texts:
        w = t.split()
        sets.append({tuple(w[i:i + shingle]) for i in range(len(w) - shingle + 1)})
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and find(i) != find(j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(texts))]


@pytest.mark.parametrize("size, block", [(150, 2_000_000), (900, 2_000_000), (900, 3000)])
def test_finds_all_groups(spark, monkeypatch, size, block):
    rng = random.Random(size)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [*family(rng, size), *(f"{passage} " + " ".join(f"y{rng.randrange(10**6)}" for _ in range(rng.randint(5, 40)))
                                   for _ in range(size // 2))]
    rng.shuffle(texts)
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle=2).collect()
    wanted = groups_of(texts)
    wrong = [r for r in found if r.component_id != wanted[r.doc_id]]
    # A link of two documents that nothing else connects is missed about twice in a thousand times.
    assert len(found) == len(texts) and len(wrong) <= len(texts) // 200, wrong[:5]


@pytest.mark.parametrize("edges", [500_000, 7])
def test_components_of_chains_and_stars(spark, monkeypatch, edges):
    monkeypatch.setattr(components, "EDGES", edges)  # seven edges a task makes several tasks
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(5, 5), (200, 201), (201, 200)]
    found = components.connected_components(spark.createDataFrame(links, "u long, v long").repartition(8)).collect()
    wanted = {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 120)} | {201: 200}
    assert dict(map(tuple, found)) == wanted and len(found) == len(wanted)
