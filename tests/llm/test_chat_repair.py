"""Repair of conversations against all possible edits. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from tickstream.llm import chat_repair

SCHEMA = "conv_id long, turn long, role string, text string, edits string"


def cheapest(rows):
    """The least (cost, audit) over all edits with up to two turns inserted at each place."""
    found = []
    for gaps in itertools.product(("", "I", "II"), repeat=len(rows) + 1):
        for edits in itertools.product("KRD", repeat=len(rows)):
            kept = [edit != "D" for edit in edits]
            if any(stays and fault in ("blank", "duplicate") for stays, (_, fault) in zip(kept, rows)):
                continue
            cost = sum(5 * len(x) for x in gaps) + sum({"K": 0, "R": 1, "D": 2}[x] for x in edits)
            cost += 5 * sum(stays and fault == "truncated" for stays, (_, fault) in zip(kept, rows))
            roles = "." * len(gaps[0])
            for gap, edit, (role, _) in zip(gaps[1:], edits, rows):
                roles += {"K": role or "?", "R": ".", "D": ""}[edit] + "." * len(gap)
            # A dot may become user or assistant.
            legal = ["ua" * (len(roles) // 2), "s" + "ua" * ((len(roles) - 1) // 2)] if len(roles) > 1 else [""]
            if any(len(x) == len(roles) and all(a == b or (a == "." and b != "s") for a, b in zip(roles, x)) for x in legal):
                found.append((cost, gaps[0] + "".join(a + b for a, b in zip(edits, gaps[1:]))))
    return min(found)


def test_edits_are_the_cheapest():
    chance = random.Random(3)
    for _ in range(150):
        faults = (None, None, None, "truncated", "blank", "duplicate")
        rows = [(chance.choice(["s", "u", "a", "u", "a", "t", ""]), chance.choice(faults)) for _ in range(chance.randrange(5))]
        assert "".join(x for x, _ in chat_repair.cheapest_edits(iter(rows))) == cheapest(rows)[1]


def test_long_conversations_keep_few_readings_open():
    rows = [("u", None), ("a", None)] * 50_000 + [("a", None)]
    edits = "".join(x for x, _ in chat_repair.cheapest_edits(iter(rows)))
    assert len(edits) == 100_001 and edits.count("D") == 1


def test_report(spark):
    talks = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
        2: [(None, "user", "Hi."), (3, "user", "Hi."), (3, "assistant", " \t\x0b"), (7, "assistant", "cut of"), (9, "assistant", "Fine?\n")],
        3: [(4, None, None)],
        4: [(0, "assistant", "Well.")] * 3,
        5: [(k, ("user", "assistant")[k % 2], f"Line {k}.") for k in range(3000)],
        6: [(0, "tool", "x" * 100_000 + "."), (1, "assistant", "é…!")],
    }
    rows = [(conv_id, *row, "clash") for conv_id, talk in talks.items() for row in talk]
    ids = spark.createDataFrame([(k,) for k in range(8)], "conv_id long")
    got = {r.conv_id: r for r in chat_repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()}
    nothing = hashlib.sha256().hexdigest()
    assert {tuple(got[k])[1:] for k in (0, 7)} == {(0, 0, 0, 0, 0, 0, "", nothing)}
    assert tuple(got[1])[1:7] == (0, 0, 0, 0, 0, 0) and got[1].audit == "KKK"
    assert got[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi.\nassistant:Hello!").hexdigest()
    assert tuple(got[2])[1:] == (4, 1, 1, 1, 1, 6, "KDDDK", hashlib.sha256(b"user:Hi.\nassistant:Fine?\n").hexdigest())
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 2, "D", nothing)
    assert (got[4].duplicate, got[4].illegal, got[4].cost, got[4].audit) == (2, 2, 6, "DDD")
    assert got[5].audit == "K" * 3000
    assert got[6].audit == "RK" and got[6].illegal == 1


def test_repaired_rows_have_legal_roles(spark):
    chance = random.Random(9)
    words = ["Yes.", "No!", "Why?", "Perhaps", "", None]
    rows = [(k % 40, k // 40, chance.choice(["system", "user", "assistant", None]), chance.choice(words), "") for k in range(400)]
    repaired = chat_repair.repair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.edit != "I" for r in repaired) == len(rows)
    talks: dict = {}
    for r in sorted(repaired, key=lambda r: (r.conv_id, r.step)):
        talks[r.conv_id] = talks.get(r.conv_id, "") + ("" if r.edit == "D" else r.role[0])
    assert len(talks) == 40 and all(re.fullmatch("(s?(ua)+)?", x) for x in talks.values())


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat_repair.repair(none).count() == 0 and chat_repair.repair_report(none, none).count() == 0
