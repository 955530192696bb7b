"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A grammar says which orders of roles are legal. Each conversation is read once by a generalised LR parser that may keep,
rerole or delete every row and insert turns, each at a cost. Where several readings are open, their stacks share their
lower parts, and readings that end in equal stacks merge into the one with the least (cost, audit), the audit being the edits'
initials in order. What stays open is a handful of stacks whatever the length, so rows stream through, and the
parser reads only a role's initial and a fault of each row, not its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.words import SPACES
from tickstream.session import run_dir

#: Legal orders of role initials: nothing, or an optional system turn and then pairs of user and assistant.
GRAMMAR = (
    ("whole", ("talk",)),
    ("talk", ()),
    ("talk", ("opening", "pairs")),
    ("opening", ()),
    ("opening", ("s",)),
    ("pairs", ("u", "a")),
    ("pairs", ("pairs", "u", "a")),
)
#: Roles that rows may get and that inserted turns have.
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: For a row that stays although its text is cut off.
TRUNCATED_COST = 5
#: An insertion and a deletion lead from any stack to the future of any other, so one that costs this much more can't win.
HOPELESS = 20

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SENTENCE_ENDS = (".", "!", "?")

#: For each row, and for the end of a conversation: initials of the edits up to and with it, and of the roles they give ("-" if deleted).
EDITS = "conv_id long, position long, edits string, roles string"
REPAIRED = "conv_id long, step long, edit string, cost long, role string, text string, fault string, turn long, old_role string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)

# ---------------------------------------------------------------- parser

#: A place in a rule of the grammar: (rule, symbols already read).
Items = frozenset[tuple[int, int]]


class Stack(NamedTuple):
    """A parser state on top of a stack that others may share."""

    state: Items
    below: Stack | None


def _closed(items: set[tuple[int, int]]) -> Items:
    while True:
        heads = {GRAMMAR[r][1][k] for r, k in items if k < len(GRAMMAR[r][1])}
        more = items | {(r, 0) for r, (head, _) in enumerate(GRAMMAR) if head in heads}
        if more == items:
            return frozenset(items)
        items = more


@cache
def _after(state: Items, symbol: str) -> Items:
    return _closed({(r, k + 1) for r, k in state if GRAMMAR[r][1][k : k + 1] == (symbol,)})


START = Stack(_closed({(0, 0)}), None)


@cache
def _reductions(stack: Stack) -> frozenset[Stack]:
    """This stack and all that replacing complete rule bodies on top of it by their heads leads to."""
    found, waiting = {stack}, [stack]
    while waiting:
        top = waiting.pop()
        for head, body in (GRAMMAR[r] for r, k in top.state if r and k == len(GRAMMAR[r][1])):
            base = top
            for _ in body:
                base = base.below
            new = Stack(_after(base.state, head), base)
            if new not in found:
                found.add(new)
                waiting.append(new)
    return frozenset(found)


@cache
def _read(stack: Stack, role: str) -> tuple[Stack, ...]:
    """Stacks after a turn of this role, those that can only be reduced left out."""
    shifted = (Stack(_after(x.state, role), x) for x in _reductions(stack) if _after(x.state, role))
    reduced = {y for x in shifted for y in _reductions(x)}
    return tuple(x for x in reduced if any(GRAMMAR[r][1][k : k + 1] and GRAMMAR[r][1][k] in "sua" for r, k in x.state))


@cache
def _complete(stack: Stack) -> bool:
    return any((0, 1) in x.state for x in _reductions(stack))


#: Open readings: each stack with what it costs more than the cheapest, and the place of its audit in ASCII order.
Open = tuple[tuple[Stack, int, int], ...]


def _with_inserts(ways: dict, start: dict) -> dict:
    """Add to the cheapest ways to each stack those that insert turns. A way is (cost, place, edits, roles, origin)."""
    waiting = dict(start)
    while waiting:
        new = {}
        for stack, (cost, place, edits, roles, origin) in waiting.items():
            for role in ROLES:
                way = (cost + COST[INSERT], place, edits + INSERT, roles + role, origin)
                for to in _read(stack, role):
                    if to not in ways or way < ways[to]:
                        ways[to] = new[to] = way
        waiting = new
    return ways


@lru_cache(1 << 16)
def _step(held: Open, role: str, fault: str | None) -> tuple[Open, int, tuple]:
    """Read a row: the readings now open, what the cheapest costs more than before, and each one's way here."""
    start = {stack: (cost, place, "", "", k) for k, (stack, cost, place) in enumerate(held)}
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    ways: dict = {}
    for stack, (cost, place, edits, roles, origin) in _with_inserts(dict(start), start).items():
        choices = [(DELETE, COST[DELETE], "-", (stack,))]
        if fault not in (BLANK, DUPLICATE):
            choices.append((KEEP, extra, role, _read(stack, role) if role else ()))
            choices += [(REROLE, COST[REROLE] + extra, x, _read(stack, x)) for x in ROLES]
        for edit, more, new_role, targets in choices:
            way = (cost + more, place, edits + edit, roles + new_role, origin)
            for to in targets:
                if to not in ways or way < ways[to]:
                    ways[to] = way
    least = min(way[0] for way in ways.values())
    left = {to: way for to, way in ways.items() if way[0] - least < HOPELESS}
    audits = sorted({way[1:3] for way in left.values()})
    now = tuple((to, way[0] - least, audits.index(way[1:3])) for to, way in left.items())
    return now, least, tuple(way[2:] for way in left.values())


def cheapest_edits(rows: Iterator[tuple[str, str | None]]) -> list[tuple[str, str]]:
    """For each row (role initial, fault), and for the end: initials of the edits up to and with it, and of their roles."""
    held: Open = ((START, 0, 0),)
    trail = []
    for role, fault in rows:
        held, _, ways = _step(held, role, fault)
        trail.append(ways)
    start = {stack: (cost, place, "", "", k) for k, (stack, cost, place) in enumerate(held)}
    ends = _with_inserts(dict(start), start)
    _, _, edits, roles, at = min(way for stack, way in ends.items() if _complete(stack))
    out = [(edits, roles)]
    for ways in reversed(trail):
        edits, roles, at = ways[at]
        out.append((edits, roles))
    return out[::-1]


# ---------------------------------------------------------------- Spark


def find_faults(conversations: DataFrame) -> DataFrame:
    """Each row with its position in its conversation, from 1, and its first fault, if any."""
    spaces = F.lit(SPACES.decode())
    last = F.substring(F.rtrim(F.col("text"), spaces), -1, 1)
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text")
    fault = (
        F.when(last == "", BLANK)
        .when(F.min("position").over(alike) < F.col("position"), DUPLICATE)
        .when(~last.isin(*SENTENCE_ENDS), TRUNCATED)
    )
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text"))
    )
    return rows.withColumn("position", F.row_number().over(order).cast("long")).withColumn("fault", fault)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of all conversations; the rows of one are together and in order."""
    names = [x.split()[0] for x in EDITS.split(", ")]
    conv_id, rows = None, []

    def edits() -> pa.RecordBatch:
        found = cheapest_edits(iter(rows))
        columns = [[conv_id] * len(found), range(1, len(found) + 1), *zip(*found, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    for batch in batches:
        done = []
        for conv, role, fault in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if rows and conv != conv_id:
                done.append(edits())
                rows = []
            conv_id = conv
            rows.append((role, fault))
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
    if rows:
        yield edits()


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in REPAIRED.split(", ")]
    conv_id, step = None, 0
    for batch in batches:
        out = []
        for conv, _, edits, roles, turn, role, text, fault in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if conv != conv_id:
                conv_id, step = conv, 0
            if edits is None:
                # The row that the edits just before it end with.
                cost = COST[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
                out.append((conv, step, edit, cost, ROLES[new_role] if edit == REROLE else role, text, fault, turn, role))
                step += 1
                continue
            for edit, new_role in zip(edits, roles, strict=True):
                if edit == INSERT:
                    out.append((conv, step, edit, COST[edit], ROLES[new_role], "", None, None, None))
                    step += 1
        if out:
            columns = zip(zip(*out, strict=True), (x.split()[1] for x in REPAIRED.split(", ")), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if kind == "long" else pa.string()) for x, kind in columns], names)


def repair(conversations: DataFrame) -> DataFrame:
    """REPAIRED: every edit of every conversation, numbered by step; rows whose edit is not D make up the repaired one.

    conversations: conv_id, turn, role, text; other columns are ignored. Rows go by turn (nulls first), then role and text. Null roles and texts count as
    empty. A row is blank without any but white space, duplicate if an earlier one has its role and text, truncated
    if it doesn't end a sentence; the first of these counts. Blank and duplicate rows are always deleted. An empty table gives an empty one. Rows of a conversation
    come together and in order.
    """
    spark = conversations.sparkSession
    folder = run_dir(spark, "chat_repair")
    find_faults(conversations).write.parquet(folder)
    rows = spark.read.parquet(folder)
    short = rows.select("conv_id", "position", F.substring("role", 1, 1).alias("role"), "fault").repartition("conv_id")
    short = short.sortWithinPartitions("conv_id", "position").select("conv_id", "role", "fault")
    edits = short.mapInArrow(_by_conversation, EDITS)
    both = edits.unionByName(rows, allowMissingColumns=True).select(*edits.columns[:2], "edits", "roles", "turn", "role", "text", "fault")
    together = both.repartition("conv_id").sortWithinPartitions("conv_id", "position", F.asc_nulls_last("edits"))
    return together.mapInArrow(_apply, REPAIRED)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in REPORT.split(", ")]
    kinds = [pa.string() if x.endswith("string") else pa.int64() for x in REPORT.split(", ")]
    conv_id, held = None, None

    def row() -> tuple:
        gaps = held["last"] - held["first"] + 1 - held["turns"] if held["turns"] else 0
        faults = (held[x] for x in (BLANK, DUPLICATE, TRUNCATED))
        return conv_id, gaps, *faults, held["illegal"], held["cost"], "".join(held["audit"]), held["digest"].hexdigest()

    for batch in batches:
        out = []
        for conv, _, edit, cost, role, text, fault, turn, old_role in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if held is None or conv != conv_id:
                if held is not None:
                    out.append(row())
                conv_id = conv
                held = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "turns", "kept"), 0)
                held |= {"audit": [], "digest": hashlib.sha256(), "before": None, "last": None}
            held["cost"] += cost
            held["audit"].append(edit)
            if edit != DELETE:
                held["digest"].update(f"{'\n' if held['kept'] else ''}{role}:{text}".encode())
                held["kept"] += 1
            if edit == INSERT:
                continue
            if fault:
                held[fault] += 1
            if held["before"] is not None and held["before"] + old_role[:1] not in ("su", "ua", "au"):
                held["illegal"] += 1
            held["before"] = old_role[:1]
            if turn is not None and turn != held["last"]:
                held.setdefault("first", turn)
                held["turns"] += 1
                held["last"] = turn
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)], names)
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row(), kinds, strict=True)], names)


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """REPORT: faults, cost, audit and a digest of the repaired text for each conv_id of ids.

    A conversation without rows has zeros, an empty audit and the digest of no text. gaps are turn numbers missing between the first and
    the last; illegal counts neighbours whose roles may never follow each other.
    """
    found = repair(conversations).mapInArrow(_report, REPORT)
    empty = {x: 0 for x in found.columns[1:-2]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.select(F.col("conv_id").cast("long")).distinct().join(found, "conv_id", "left").fillna(empty)
