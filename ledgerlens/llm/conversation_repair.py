"""Repairs conversations so that user and assistant take turns.

A well-formed conversation is empty, or pairs of a user's and an assistant's
turn after at most one system turn. Turns are kept, given the other role,
deleted or inserted at the lowest cost. Rows are partitioned by conversation and
sorted by turn; a task then streams them. It carries, over any number of Arrow
batches, the cheapest way to each of the four states in which a conversation can
be, and writes down how each state was reached, four bytes a turn. Turns and
these notes go to disk when a conversation outgrows MEMORY, so its length is
bound by neither memory nor the size of a batch.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from tempfile import SpooledTemporaryFile
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

#: States: nothing yet, after the system's, the user's and the assistant's turn. A conversation may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Edits by their letters, and their costs; a truncated turn that stays costs one more.
EDITS, COSTS = "DKR", {"K": 0, "R": 2, "D": 3, "I": 2}
MUST_GO = ("blank", "duplicate")

#: Bytes of a conversation's turns, and of its notes, kept in memory.
MEMORY = 16 << 20
#: Notes read at a time on the way back, and rows passed on at a time.
BLOCK, ROWS = 1 << 16, 5_000


def _expected(state: int) -> int:
    """The state after the only turn that can be inserted, or made to fit, in ``state``."""
    return ASSISTANT if state == USER else USER


@functools.cache
def _step(ways: tuple[tuple[int, int] | None, ...], initial: str, fault: str | None) -> tuple[tuple, int, bytes]:
    """The cheapest ways to each state after one more turn.

    ``ways`` has, by state, the cost of the cheapest edits so far and their rank
    in the alphabet among those of all states, which settles ties. Returns the
    new ways with their lowest cost taken off, that cost, and a note for each
    state: the state before, the turns inserted there and the edit.
    """
    late = fault == "truncated"
    found: dict[int, tuple] = {}
    for before, way in enumerate(ways):
        if way is None:
            continue
        at = before
        for inserted in range(3):
            options = [("D", at)]
            if fault not in MUST_GO:
                options.append(("R", _expected(at)))
                if (at, initial) in FOLLOWS:
                    options.append(("K", FOLLOWS[at, initial]))
            for edit, after in options:
                cost = way[0] + COSTS["I"] * inserted + COSTS[edit] + (late and edit != "D")
                note = before | inserted << 2 | EDITS.index(edit) << 4
                found[after] = min(found.get(after, (cost + 1,)), (cost, way[1], "I" * inserted + edit, note))
            at = _expected(at)
    lowest = min(cost for cost, *_ in found.values())
    order = sorted(found, key=lambda state: found[state][1:3])
    new = tuple((found[state][0] - lowest, order.index(state)) if state in found else None for state in range(4))
    return new, lowest, bytes(found[state][3] if state in found else 0 for state in range(4))


def _finish(ways: tuple[tuple[int, int] | None, ...]) -> tuple[int, int, int]:
    """Cost, last state and turns inserted after the last row, for the cheapest complete conversation."""
    found = []
    for state, way in enumerate(ways):
        at = state
        for inserted in range(3):
            if way and at in ENDS:
                found.append((way[0] + COSTS["I"] * inserted, way[1], inserted, state))
            at = _expected(at)
    cost, _, inserted, state = min(found)
    return cost, state, inserted


@dataclass
class Conversation:
    """One conversation while its turns stream by."""

    conv_id: str | None
    ways: tuple = ((0, 0), None, None, None)
    size: int = 0
    cost: int = 0
    role: str | None = None
    turns: BinaryIO = field(default_factory=lambda: SpooledTemporaryFile(MEMORY))
    notes: BinaryIO = field(default_factory=lambda: SpooledTemporaryFile(MEMORY))

    def add(self, turn: str | None, role: str, text: str, seen: bool) -> None:
        """Take the next turn; ``seen`` says whether an earlier one has the same role and text."""
        last = text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not last else "duplicate" if seen else "truncated" if last not in SENTENCE_ENDS else None
        misplaced = self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.ways, cost, note = _step(self.ways, role[:1], fault)
        self.cost, self.role, self.size = self.cost + cost, role, self.size + 1
        pickle.dump((turn, role, text, fault, misplaced), self.turns)
        self.notes.write(note)

    def repaired(self) -> Iterator[tuple]:
        """turn, edit, fault, misplaced, role and text of each row, inserted and deleted ones too."""
        cost, state, at_end = _finish(self.ways)
        self.cost += cost
        starts = range(0, self.size, BLOCK)
        for start in reversed(starts):  # notes on the way taken replace those on all ways, a byte for every four
            self.notes.seek(4 * start)
            block = self.notes.read(4 * min(BLOCK, self.size - start))
            taken = bytearray(len(block) // 4)
            for i in reversed(range(len(taken))):
                taken[i] = block[4 * i + state]
                state = taken[i] & 3
            self.notes.seek(4 * start)
            self.notes.write(taken)
        self.turns.seek(0)
        state = START
        for start in starts:
            self.notes.seek(4 * start)
            for note in self.notes.read(min(BLOCK, self.size - start)):
                for _ in range(note >> 2 & 3):
                    state = _expected(state)
                    yield None, "I", None, False, ROLES[state], ""
                turn, role, text, fault, misplaced = pickle.load(self.turns)
                edit = EDITS[note >> 4]
                if edit == "R":
                    role = ROLES[_expected(state)]
                if edit != "D":
                    state = FOLLOWS[state, role[:1]]
                yield turn, edit, fault, misplaced, role, text
        for _ in range(at_end):
            state = _expected(state)
            yield None, "I", None, False, ROLES[state], ""
        self.turns.close()
        self.notes.close()


def _conversations(batches: Iterable[pd.DataFrame]) -> Iterator[Conversation]:
    """Complete conversations from batches of sorted rows."""
    now = None
    for batch in batches:
        for conv_id, *row in zip(*[batch[c] for c in ("conv_id", "turn", "role", "text", "seen")], strict=True):
            if now is None or conv_id != now.conv_id:
                if now:
                    yield now
                now = Conversation(conv_id)
            now.add(*row)
    if now:
        yield now


def _in_frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pd.DataFrame(held, columns=columns, dtype=object)
            held = []
    yield pd.DataFrame(held, columns=columns, dtype=object)


def _turn_rows(found: Conversation) -> Iterator[tuple]:
    for place, (turn, edit, fault, _, role, text) in enumerate(found.repaired()):
        yield found.conv_id, place, turn, edit, fault, role, text


def _report_row(found: Conversation) -> Iterator[tuple]:
    counts, edits, content, first, last, distinct = dict.fromkeys(("blank", "duplicate", "truncated", "misplaced"), 0), bytearray(), hashlib.sha256(), None, None, 0
    separator = ""
    for turn, edit, fault, misplaced, role, text in found.repaired():
        edits += edit.encode()
        if fault:
            counts[fault] += 1
        counts["misplaced"] += misplaced
        if turn is not None and turn != last:
            first, last, distinct = first or turn, turn, distinct + 1
        if edit != "D":
            content.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    gaps = int(last) - int(first) + 1 - distinct if distinct else 0
    yield found.conv_id, gaps, *counts.values(), found.cost, edits.decode(), content.hexdigest()


def _streamed(turns: DataFrame, rows: Callable[[Conversation], Iterator[tuple]], schema: str) -> DataFrame:
    """``rows`` of each conversation, whose turns one task reads in order."""
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    dealt = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    marked = dealt.withColumn("seen", F.row_number().over(same) > 1)
    ordered = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen")
    kind = turns.schema["conv_id"].dataType
    columns = [part.split()[0] for part in schema.split(", ")]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _in_frames((row for found in _conversations(batches) for row in rows(found)), columns)

    # As text, ids and turns keep their values beside nulls.
    plain = ordered.withColumns({"conv_id": F.col("conv_id").cast("string"), "turn": F.col("turn").cast("string")})
    return plain.mapInPandas(stream, schema).withColumn("conv_id", F.col("conv_id").cast(kind))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in ``turns`` (conv_id, turn, role, text) after repair.

    Returns conv_id, place (from 0), turn, edit, fault, role and text. ``edit`` is
    K for a turn kept, R for one given another role, I for one inserted with an
    empty text, and D for a deleted one, which is still listed. ``fault`` is the
    first that applies: blank; duplicate, of a turn before it with the same role
    and text; truncated, where no sentence end comes last. Blank and duplicate
    turns are deleted. Of equally cheap repairs, the one whose edits come first
    in the alphabet is taken. Turns without a number come first, equal numbers
    are ordered by role and text. Null roles and texts count as empty; rows
    without a conv_id are one conversation. An empty table gives an empty result.
    """
    found = _streamed(turns, _turn_rows, "conv_id string, place long, turn string, edit string, fault string, role string, text string")
    return found.withColumn("turn", F.col("turn").cast("long"))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it and how ``repair_conversations`` mends it.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count faults, ``misplaced`` turns
    whose role can't follow the one before. ``cost`` and ``edits`` describe the
    repair; ``sha256`` is the digest of the repaired turns as lines of role, colon and text.
    """
    counts = "gaps long, blank long, duplicate long, truncated long, misplaced long, cost long"
    return _streamed(turns, _report_row, f"conv_id string, {counts}, edits string, sha256 string")
