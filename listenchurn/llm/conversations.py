"""Repair the structure of conversations by aligning them to what they should look like.

A sound conversation alternates between user and assistant and ends with the
assistant; a system turn may come first. The turns of a conversation are
aligned, at the least cost, with that pattern of roles in every feasible
length (Wagner and Fischer), within the band that a first rough repair leaves
open (Ukkonen). Of equally cheap repairs, their audits decide.

Long conversations are aligned in blocks. From block to block, only the best
repair for each state of the pattern goes on, so a task holds a block of turns
and one letter for each turn before it, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits. A turn that was cut off may stay, at the cost of a new one.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

GAPS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

#: Where in the pattern a repair is: nothing yet, after the system turn, after a user, after an assistant.
START, OPENED, ASKED, ANSWERED = range(4)
NEXT = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
WANTED = {START: "u", OPENED: "u", ASKED: "a", ANSWERED: "u"}
#: The turns to add at the end of a conversation that stops in each state.
CLOSING = ("", "ua", "a", "")

#: Turns, and characters of text, that are aligned at a time.
BLOCK, BLOCK_TEXT = 128, 1 << 24
FAR = 1 << 40


class Turn:
    """A turn, and what is wrong with it."""

    __slots__ = ("role", "text", "initial", "fault")

    def __init__(self, role: str, text: str, seen: bool):
        self.role, self.text, self.initial = role, text, role[:1]
        end = text.rstrip(GAPS)
        self.fault = "blank" if not end else "duplicate" if seen else "" if end.endswith(SENTENCE_ENDS) else "truncated"

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")


def _rough_cost(turns: list[Turn], state: int, after: list[int]) -> int:
    """What it costs to keep the turns that fit as they come, and delete the rest."""
    cost = 0
    for t in turns:
        if not t.fault and (state, t.initial) in NEXT:
            state = NEXT[state, t.initial]
        else:
            cost += DELETE
    return cost + after[state]


def _align(turns: list[Turn], letters: str, states: list[int], after: list[int], limit: int) -> tuple[int, str, int]:
    """The least cost, its first audit and the state reached, for `turns` against all beginnings of `letters`.

    `states` are those before each letter, and after the last; `after` is what it costs to go on from each state.
    Nothing that costs more than `limit` is looked at.
    """
    n, m = len(turns), len(letters)
    fixed = letters.startswith("s")  # a system turn can only be kept
    target = np.array([ord(c) for c in letters])
    cost = np.full((n + 1, m + 1), FAR)
    cost[n] = np.array(after)[states]
    column = INSERT * np.arange(m + 1)
    above, below = limit // INSERT, limit // DELETE
    for i in range(n - 1, -1, -1):
        low, high = max(0, i - below), min(m, i + above)
        t = turns[i]
        row = cost[i + 1, low:high + 1] + DELETE
        if not t.must_go:
            use = np.where(target[low:high + 1] == ord(t.initial or " "), 0, REROLE) + CUT_OFF * (t.fault == "truncated")
            if fixed and not low and t.initial != "s":
                use[0] = FAR
            row[:len(use)] = np.minimum(row[:len(use)], cost[i + 1, low + 1:low + 1 + len(use)] + use)
        first = row[0]
        row = np.minimum.accumulate((row + column[low:high + 1])[::-1])[::-1] - column[low:high + 1]
        if fixed and not low:
            row[0] = first
        cost[i, low:high + 1] = row
    if cost[0, 0] >= FAR:
        return FAR, "", START
    # Forwards again, always by the first letter that keeps the cost.
    audit, i, j = [], 0, 0
    while i < n:
        t, here = turns[i], cost[i, j]
        if cost[i + 1, j] + DELETE == here:
            audit.append("D")
            i += 1
            continue
        if j < m and letters[j] != "s" and cost[i, j + 1] + INSERT == here:
            audit.append("I")
        else:
            audit.append("K" if t.initial == letters[j] else "R")
            i += 1
        j += 1
    return int(cost[0, 0]), "".join(audit), states[j]


def align(turns: list[Turn], state: int, after: list[int]) -> tuple[int, str, int]:
    """The cheapest repair of `turns` from `state` on: its cost with `after`, its audit and the state that it reaches."""
    limit = min(FAR, _rough_cost(turns, state, after)) - min(after)
    length = len(turns) + min(limit // INSERT, len(turns)) + 1
    found = []
    for opening in ("s", "") if state == START else ("",):
        letters, states = "", [state]
        while len(letters) < length:
            letters += opening if opening and not letters else WANTED[states[-1]]
            states.append(NEXT[states[-1], letters[-1]])
        found.append(_align(turns, letters, states, after, limit))
    return min(found, key=lambda f: f[:2])


class Repair:
    """A repair so far: its cost and state, the digest of its turns, and its audit in pieces."""

    def __init__(self, cost: int = 0, state: int = START, digest=None, audit: tuple | None = None):
        self.cost, self.state, self.digest, self.audit = cost, state, digest or hashlib.sha256(), audit

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.state == START else chr(10)}{role}:{text}".encode())
        self.state = NEXT[self.state, role[0]]

    def after(self, turns: list[Turn], cost: int, audit: str) -> Repair:
        new, at = Repair(self.cost + cost, self.state, self.digest.copy(), (self.audit, audit)), iter(turns)
        for edit in audit:
            t = None if edit == "I" else next(at)
            if edit != "D":
                new.write(t.role if edit == "K" else ROLES[WANTED[new.state]], t.text if t else "")
        return new

    def whole_audit(self) -> str:
        parts, node = [], self.audit
        while node:
            node, part = node
            parts.append(part)
        return "".join(reversed(parts))


class Conversation:
    """Takes the turns of one conversation in order."""

    def __init__(self):
        self.turns: list[Turn] = []
        self.held = 0
        self.repairs = [Repair()]  # at most one for each state, in the order of their audits
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.before = 0, None
        self.first = self.last = None
        self.distinct = 0

    def add(self, number: int | None, turn: Turn) -> None:
        if len(self.turns) == BLOCK or self.held > BLOCK_TEXT:
            self._close_block()
        self.turns.append(turn)
        self.held += len(turn.text)
        if turn.fault:
            self.counts[turn.fault] += 1
        self.illegal += self.before is not None and self.before + turn.initial not in LEGAL
        self.before = turn.initial
        if number is not None and number != self.last:
            self.first, self.last = number if self.first is None else self.first, number
            self.distinct += 1

    def _best(self, after: list[int]) -> tuple[int, int, str] | None:
        """The cheapest way on: its cost with what went before, the repair that it continues, and its audit."""
        ways = []
        for i, r in enumerate(self.repairs):
            cost, audit, _ = align(self.turns, r.state, after)
            if cost < FAR:
                ways.append((r.cost + cost, i, audit))
        return min(ways, default=None)

    def _close_block(self) -> None:
        best = [self._best([0 if s == state else FAR for s in range(4)]) for state in range(4)]
        # Repairs that end with the same turn differ before one of them ends, so their order is final.
        best = sorted((b for b in best if b), key=lambda b: b[1:])
        self.repairs = [self.repairs[i].after(self.turns, cost - self.repairs[i].cost, audit) for cost, i, audit in best]
        self.turns, self.held = [], 0

    def row(self) -> tuple:
        cost, i, audit = self._best([INSERT * len(c) for c in CLOSING])
        done = self.repairs[i].after(self.turns, 0, audit)
        closing = CLOSING[done.state]
        for c in closing:
            done.write(ROLES[c], "")
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (gaps, *self.counts.values(), self.illegal, cost, done.whole_audit() + "I" * len(closing), done.digest.hexdigest())


def repair_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, and its cheapest repair.

    Turns are taken by number, those without one first, and by role and text
    where numbers are equal. `gaps` counts missing numbers; `blank`,
    `duplicate` (role and text seen before) and `truncated` (no full stop,
    question or exclamation mark at the end) count turns by their first fault;
    `illegal` counts neighbours whose roles don't follow each other. `cost` and
    `audit` give the edits in order, by initial: Delete, Insert an empty turn,
    Keep, Rerole to user or assistant. Blank and duplicate turns must go.
    `repaired_sha256` digests the repaired turns as `role:text` lines.

    A null role or text counts as one space, and a null id as an id. An empty
    table gives no rows. The digest needs a conversation's turns in order, so
    one task reads them all, a block at a time.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(n) for n, c in (("role", role_col), ("text", text_col))])
    number = F.asc_nulls_first("turn")
    seen = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(number)) > 1
    rows = rows.repartition("id").withColumn("seen", seen).sortWithinPartitions("id", number, "role", "text", "seen")
    results = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {results}"
    names = ["id", *[c.split()[0] for c in results.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = now = id_type = None

        def rows_of(done: list[tuple]) -> pa.RecordBatch:
            types = (id_type, *[pa.int64()] * 6, pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        for batch in batches:
            id_type, done = batch.schema.field("id").type, []
            for key, number, role, text, seen in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or key != current:
                    if now:
                        done.append((current, *now.row()))
                    current, now = key, Conversation()
                now.add(number, Turn(role, text, seen))
            if done:
                yield rows_of(done)
        if now:
            yield rows_of([(current, *now.row())])

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
