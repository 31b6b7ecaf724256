"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation has an optional system turn, then pairs of a user and an assistant turn.
Turns are brought together by conversation and sorted by turn number; one pass then carries the best
way to repair what it has read so far from Arrow batch to Arrow batch.  For each state a conversation
can be in (nothing yet, after the system, after the user, after the assistant) that is a cost and the
order of the edits among the other states, never the edits themselves.

How each state was reached is kept as four bytes a turn.  They and the turns themselves move from
memory to a temporary file of the task once a conversation grows beyond ``MEMORY_BYTES``, so memory
stays bounded however long it is.  When it ends, the pointers are followed back and the edited turns
are sent on in their order.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a truncated turn costs if it stays.
TRUNCATED_COST = 1

MEMORY_BYTES = 16_000_000
BATCH_ROWS = 1000

#: What may follow each state (nothing yet, system, user, assistant), and where it leads.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = {"u": "user", "a": "assistant"}
#: Turns to insert after the last one, by state.
MISSING = (0, 2, 1, 0)
#: A state that costs this much more than the cheapest one can no longer win: two inserted turns and
#: a deleted one lead from any state to all that another allows.
HOPELESS = 8
_PAIRS = {"su", "ua", "au"}


def _inserted(state: int) -> tuple[int, str]:
    """The state after inserting the one turn that can follow, and its initial."""
    return next((to, role) for role, to in FOLLOWS[state].items() if role != "s")


@functools.lru_cache(100_000)
def _step(costs: tuple, order: tuple, initial: str, fault: str | None) -> tuple[tuple, tuple, int, bytes]:
    """Costs and order of the four states after one more turn.

    ``order`` ranks the edits that lead to each state as text.  All of them cover the same turns and
    end in the edit of a turn, so none is the start of another, and what follows never changes their
    order.  Also returned: the cost that all states share, and how each state was reached.
    """
    best: list = [None] * 4
    for state, cost in enumerate(costs):
        if cost is None:
            continue
        at = state
        for inserts in range(3):
            paid = cost + inserts * COSTS[INSERT]
            ends = [(DELETE, at)]
            if fault not in ("blank", "duplicate"):
                ends += [(KEEP, to) for role, to in FOLLOWS[at].items() if role == initial]
                ends += [(REROLE, to) for role, to in FOLLOWS[at].items() if role in ROLES]
            for edit, to in ends:
                extra = TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
                found = (paid + COSTS[edit] + extra, order[state], INSERT * inserts + edit, state)
                if best[to] is None or found < best[to]:
                    best[to] = found
            at = _inserted(at)[0]
    least = min(b[0] for b in best if b)
    best = [b if b and b[0] <= least + HOPELESS else None for b in best]
    places = sorted({b[1:3] for b in best if b})
    pointers = bytes(b[3] | (len(b[2]) - 1) << 2 | "KRD".index(b[2][-1]) << 4 if b else 255 for b in best)
    return (tuple(b and b[0] - least for b in best), tuple(places.index(b[1:3]) if b else 0 for b in best), least, pointers)


class _Conversation:
    """The turns of one conversation read so far and the best ways to repair them."""

    def __init__(self, name):
        self.name, self.turns, self.count = name, [], 0
        self.costs, self.order, self.before = (0, None, None, None), (0, 0, 0, 0), ""
        # One file of stored turns, one of pointers; in memory until they grow.
        self.stored = tempfile.SpooledTemporaryFile(MEMORY_BYTES)
        self.pointers = tempfile.SpooledTemporaryFile(MEMORY_BYTES)

    def add(self, turn, role: str, text: str, repeated: bool) -> None:
        stripped = text.rstrip(WHITE_SPACE)
        fault = "blank" if not stripped else "duplicate" if repeated else None if stripped[-1] in ".!?" else "truncated"
        illegal = self.count > 0 and self.before + role[:1] not in _PAIRS
        self.before = role[:1]
        self.costs, self.order, _, pointers = _step(self.costs, self.order, role[:1], fault)
        self.pointers.write(pointers)
        self.turns.append((turn, role, text, fault, illegal))
        self.count += 1
        if len(self.turns) == BATCH_ROWS or len(text) > MEMORY_BYTES:
            self._store()

    def _store(self) -> None:
        pickle.dump(self.turns, self.stored, pickle.HIGHEST_PROTOCOL)
        self.turns = []

    def _choose(self) -> int:
        """Follow the pointers back, leaving the chosen one in the first byte of each turn; returns the last state."""
        ends = [(cost + MISSING[s] * COSTS[INSERT], self.order[s], MISSING[s], s)
                for s, cost in enumerate(self.costs) if cost is not None]
        last = state = min(ends)[3]
        for end in range(self.count, 0, -MEMORY_BYTES // 16):
            start = max(0, end - MEMORY_BYTES // 16)
            self.pointers.seek(4 * start)
            block = bytearray(self.pointers.read(4 * (end - start)))
            for at in range(len(block) - 4, -1, -4):
                block[at] = pointer = block[at + state]
                state = pointer & 3
            self.pointers.seek(4 * start)
            self.pointers.write(block)
        return last

    def edited(self) -> Iterator[tuple]:
        """Every turn, in order, with its edit, and the inserted ones."""
        if self.turns:
            self._store()
        last, state = self._choose(), 0

        def insert():
            nonlocal state
            state, role = _inserted(state)
            return self.name, None, ROLES[role], "", INSERT, None, False, COSTS[INSERT]

        self.stored.seek(0)
        self.pointers.seek(0)
        left = self.count
        while left:
            for turn, role, text, fault, illegal in pickle.load(self.stored):
                pointer = self.pointers.read(4)[0]
                for _ in range(pointer >> 2 & 3):
                    yield insert()
                edit = "KRD"[pointer >> 4]
                if edit == REROLE:
                    state, initial = _inserted(state)
                    role = ROLES[initial]
                elif edit == KEEP:
                    state = FOLLOWS[state][role[:1]]
                cost = COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
                yield self.name, turn, role, text, edit, fault, illegal, cost
                left -= 1
        for _ in range(MISSING[last]):
            yield insert()
        self.stored.close()
        self.pointers.close()


_EDITED = ["conversation", "turn", "role", "text", "edit", "fault", "illegal", "cost"]


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows in frames of bounded size."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if len(batch) == 10 * BATCH_ROWS or size > MEMORY_BYTES:
            yield pd.DataFrame(batch, columns=columns, dtype=object)
            batch, size = [], 0
    if batch:
        yield pd.DataFrame(batch, columns=columns, dtype=object)


def edited_turns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repaired turns of conversations whose turns arrive in order, in frames cut anywhere."""

    def rows():
        current = None
        for frame in frames:
            for name, *turn in frame.itertuples(index=False, name=None):
                if current is None or name != current.name:
                    if current:
                        yield from current.edited()
                    current = _Conversation(name)
                current.add(*turn)
        if current:
            yield from current.edited()

    return _frames(rows(), _EDITED)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Every turn with the edit that repairs its conversation, and the turns to insert.

    Returns ``conversation``, ``turn`` (null if inserted), ``role`` (after the edit), ``text``, ``edit``
    (``K`` keep, ``R`` give another role, ``D`` delete, ``I`` insert), ``fault`` (the first of ``blank``,
    ``duplicate``: role and text seen earlier, ``truncated``: no full stop, exclamation or question
    mark at the end), ``illegal`` (the role can't follow the one before it) and ``cost``.  The repaired
    conversation is what is left without the rows of edit ``D``.  Rows of a conversation stay together
    and in their order until the next shuffle.

    Blank and duplicate turns are always deleted.  Of equally cheap repairs, the one whose edits come
    first as text is taken.  Turns without a number come first; turns with the same number are ordered
    by role and text.  A null role or text counts as one blank, and rows without a conversation id
    form one conversation.  Other columns are left out.
    """
    kind = turns.schema[conv_id].dataType, turns.schema[turn].dataType

    def column(name: str) -> Column:
        return F.col(f"`{name}`")

    # Ids and numbers travel as text: pandas would turn those with nulls into floating point.
    rows = turns.select(
        column(conv_id).alias("conversation"), column(turn).alias("turn"),
        F.coalesce(column(role), F.lit(" ")).alias("role"), F.coalesce(column(text), F.lit(" ")).alias("text"),
    ).repartition("conversation")
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ordered = rows.withColumn("nth", F.row_number().over(same)).sortWithinPartitions(
        "conversation", F.asc_nulls_first("turn"), "role", "text", "nth")
    edited = ordered.select(
        F.col("conversation").cast("string"), F.col("turn").cast("string"), "role", "text", F.col("nth") > 1,
    ).mapInPandas(edited_turns, "conversation string, turn string, role string, text string, edit string, "
                                "fault string, illegal boolean, cost int")
    return edited.withColumns({"conversation": F.col("conversation").cast(kind[0]), "turn": F.col("turn").cast(kind[1])})


def _summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation of edited turns that arrive in order."""
    columns = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def rows():
        name, seen = None, None
        for frame in frames:
            for found, turn, role, text, edit, fault, illegal, cost in frame.itertuples(index=False, name=None):
                if seen is None or found != name:
                    if seen:
                        yield name, *seen.row()
                    name, seen = found, _Summary()
                seen.add(turn, role, text, edit, fault, illegal, cost)
        if seen:
            yield name, *seen.row()

    return _frames(rows(), columns)


class _Summary:
    def __init__(self):
        self.first = self.last = None
        self.numbers = self.illegal = self.cost = self.kept = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.edits, self.digest = bytearray(), hashlib.sha256()

    def add(self, turn, role, text, edit, fault, illegal, cost):
        if turn is not None and (turn := int(turn)) != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        if fault:
            self.faults[fault] += 1
        self.illegal += bool(illegal)
        self.cost += cost
        self.edits += edit.encode()
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
            self.kept += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.edits.decode(), self.digest.hexdigest()


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """What is wrong with each conversation, what its repair costs and a digest of the result.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``; ``ids`` has the
    ``conv_id`` of every conversation to report, also of those without turns.  ``gaps`` counts the
    missing turn numbers, ``audit`` holds the edits in order, and ``repaired_sha256`` is taken over
    the lines ``role:text`` of the repaired turns.
    """
    repaired = repair_conversations(turns.select("conv_id", "turn", "role", "text"))
    found = repaired.withColumns({"conversation": F.col("conversation").cast("string"), "turn": F.col("turn").cast("string")}).mapInPandas(
        _summaries, "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, "
                    "cost long, audit string, repaired_sha256 string")
    found = found.withColumn("conversation", F.col("conversation").cast(turns.schema["conv_id"].dataType))
    ids = ids.select("conv_id").distinct()
    zero = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return ids.join(found, F.equal_null(ids["conv_id"], found["conversation"]), "left").select(
        "conv_id", *[c.alias(name) for name, c in zero.items()], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
