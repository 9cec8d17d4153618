"""Repairs of conversations against a search through all edits, on short made-up chats."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from ledgerlens.llm import conversation_repair
from ledgerlens.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, edit string, FAULT string"
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def fault_of(row, earlier):
    role, text = row
    plain = text.strip(" \t\n\x0b\x0c\r")
    return "blank" if not plain else "duplicate" if row in earlier else "truncated" if plain[-1] not in ".!?" else ""


def cheapest(rows):
    """Cost, edits and repaired turns, from every sequence of edits with up to two turns inserted at a place."""
    faults = [fault_of(r, rows[:i]) for i, r in enumerate(rows)]
    best = None
    for edits in itertools.product(*[("D",) if f in ("blank", "duplicate") else ("D", "K", "user", "assistant") for f in faults]):
        slots = [[(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]] * (len(rows) + 1)
        for inserted in itertools.product(*slots):
            turns, letters, cost = [], "", 0
            for i, more in enumerate(inserted):
                turns += [(role, "") for role in more]
                letters += "I" * len(more)
                if i < len(rows):
                    role, text = rows[i]
                    letter = edits[i] if edits[i] in "DK" else "R"
                    letters += letter
                    cost += letter != "D" and faults[i] == "truncated"
                    if letter != "D":
                        turns.append((role if letter == "K" else edits[i], text))
            cost += sum(COSTS[x] for x in letters)
            if (best is None or (cost, letters) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns)):
                best = cost, letters, turns
    return best


def chats():
    r = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!\n", "cut off", " \t", "Why?", "end"]
    return [[(r.choice(roles[: r.choice([2, 3, 5])]), r.choice(texts)) for _ in range(r.randint(1, 3))] for _ in range(80)]


def test_cheapest_repair(spark):
    rows = [(i, 2 * k, role, text, "x", "y") for i, chat in enumerate(chats()) for k, (role, text) in enumerate(chat)]
    random.Random(1).shuffle(rows)
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(chats())
    for i, chat in enumerate(chats()):
        cost, edits, turns = cheapest(chat)
        faults = [fault_of(r, chat[:k]) for k, r in enumerate(chat)]
        misplaced = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(chat))
        assert (found[i].cost, found[i].edits, found[i].misplaced, found[i].gaps) == (cost, edits, misplaced, len(chat) - 1), chat
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[i].sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest()


def test_state_is_carried_over_batches(spark):
    turns = spark.range(30_000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Line ', id, '.') as text")
    row = repair_report(turns.where("turn != 7001")).first()
    assert (row.gaps, row.misplaced, row.cost) == (1, 1, 2) and row.edits == "K" * 7001 + "I" + "K" * (30_000 - 7002)


def test_notes_on_disk_lead_to_the_same_repair(monkeypatch):
    r, found = random.Random(8), []
    rows = [(str(i), r.choice(["user", "assistant", "system"]), r.choice(["Yes.", "cut off", ""]), False) for i in range(500)]
    for memory, block in ((1 << 20, 1 << 16), (1, 7)):
        monkeypatch.setattr(conversation_repair, "MEMORY", memory)
        monkeypatch.setattr(conversation_repair, "BLOCK", block)
        chat = conversation_repair.Conversation("1")
        for row in rows:
            chat.add(*row)
        found.append((list(chat.repaired()), chat.cost))
    assert found[0] == found[1] and len(found[0][0]) >= 500


def test_odd_rows(spark):
    rows = [(1, None, "assistant", "Late.", "x", "y"), (1, 3, "user", None, "x", "y"), (1, 3, None, "Hm.", "x", "y"), (None, 1, "user", "Hi.", "x", "y"), (None, 1, "user", "Hi.", "x", "y")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = [(r.conv_id, r.place, r.turn, r.edit, r.fault, r.role, r.text) for r in repair_conversations(turns).orderBy("conv_id", "place").collect()]
    assert found[:3] == [(None, 0, 1, "K", None, "user", "Hi."), (None, 1, 1, "D", "duplicate", "user", "Hi."), (None, 2, None, "I", None, "assistant", "")]
    assert [r[3] for r in found[3:]] == list("RRD") and [r[5] for r in found[3:5]] == ["user", "assistant"]
    assert repair_report(turns.limit(0)).count() == 0 == repair_conversations(turns.limit(0)).count()
