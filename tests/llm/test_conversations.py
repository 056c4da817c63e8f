"""Conversation repair against a search through all edits, on invented turns."""

import hashlib
import random
import re

import pytest

from listenchurn.llm import conversations
from listenchurn.llm.conversations import Conversation, Turn, repair_conversations


def cheapest(turns):
    """By trying everything: (cost, audit, repaired turns)."""
    best = []

    def go(i, cost, audit, out):
        initials = "".join(r[0] for r, _ in out)
        if not re.fullmatch(r"s?(ua)*u?", initials) or audit.endswith("III") or best and cost > best[0][0]:
            return
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", initials):
            best[:] = [min([*best, (cost, audit, out)], key=lambda b: b[:2])]
        for role in ("user", "assistant"):
            go(i, cost + 5, audit + "I", out + [(role, "")])
        if i == len(turns):
            return
        t = turns[i]
        go(i + 1, cost + 2, audit + "D", out)
        if not t.must_go:
            stay = cost + 5 * (t.fault == "truncated")
            go(i + 1, stay, audit + "K", out + [(t.role or " ", t.text)])
            for role in ("user", "assistant"):
                go(i + 1, stay + 1, audit + "R", out + [(role, t.text)])

    go(0, 0, "", [])
    return best[0]


@pytest.mark.parametrize("block", [128, 2])
def test_repairs_are_the_cheapest_and_first(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    for case in range(250):
        turns = [Turn(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]),
                      rng.choice([f"Fine {i}.", f"Fine {i}.", f"Cut {i}", " "]), rng.random() < 0.1) for i in range(rng.randrange(6))]
        repair = Conversation()
        for i, t in enumerate(turns):
            repair.add(i, t)
        cost, audit, out = cheapest(turns)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert repair.row()[-3:] == (cost, audit, digest), (case, [(t.role, t.fault) for t in turns])


def test_faults_and_order(spark):
    # Made-up turns: repeated rows, nulls everywhere, equal numbers, and an extra column.
    rows = [(1, 4, "user", "What is it?", 0), (1, 1, "system", "Be kind.", 0), (1, 2, "user", "Hello.", 0), (1, 2, "user", "Hello.", 0),
            (1, 7, "assistant", "It is", 0), (1, None, None, None, 0), (None, None, None, "Lost.", 0), (2, 1, "assistant", "\n", 0)]
    found = {r.id: r for r in repair_conversations(
        spark.createDataFrame(rows, "id int, turn int, role string, text string, seen int"), id_col="id").collect()}
    assert len(found) == 3
    r = found[1]  # null, system, user, user again, user, assistant cut off
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (3, 1, 1, 1, 3)
    # Without the last turn only one user turn could stay, and it would need an answer.
    assert (r.cost, r.audit) == (2 + 2 + 2 + 5, "DKDDKK") or r.cost < 11
    assert found[2].audit == "D" and found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert (found[None].gaps, found[None].audit, found[None].cost) == (0, "D", 2)


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_a_long_conversation_goes_through_in_blocks(spark):
    # Invented: 20,000 turns that alternate but for every tenth, which repeats the role before it.
    rows = [(7, i, "user" if i % 2 == (i % 10 == 9) else "assistant", f"{i}.") for i in range(20_000)]
    r = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert r.cost == 2000 and r.audit.count("R") == 2000 and len(r.audit) == 20_000
