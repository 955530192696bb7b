"""Conversations as training text, with a loss flag for each segment.

A template says how a turn is marked and which roles are learned. A finite-state machine over roles
follows each conversation and flags turns out of order. Rows stream through in turn order, so a
conversation never has to fit in memory. Marks inside a text are escaped, so the output reads back
exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame


class Template(NamedTuple):
    """Marks around each turn. Only opening may begin a mark; texts get a backslash inside it."""

    opening: str = "<|"
    closing: str = "|>\n"
    end: str = "<|/|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    #: Role order: from each state, the roles that may follow and the state that each leads to.
    order: tuple = (
        ("start", "system", "ready"),
        ("start", "user", "asked"),
        ("ready", "user", "asked"),
        ("asked", "assistant", "answered"),
        ("answered", "user", "asked"),
    )

    def escape(self, text: str) -> str:
        first, rest = self.opening[0], re.escape(self.opening[1:])
        return re.sub(rf"{re.escape(first)}(?=\\*{rest})", lambda _: first + "\\", text)

    def unescape(self, text: str) -> str:
        first, rest = self.opening[0], re.escape(self.opening[1:])
        return re.sub(rf"{re.escape(first)}\\(?=\\*{rest})", lambda _: first, text)


#: Segments of all conversations; part orders those of one.
SEGMENTS = "conv_id long, part long, text string, loss boolean, in_order boolean"
TURNS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


def _format(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    moves = {(state, role): then for state, role, then in template.order}
    lands = {role: then for _, role, then in template.order}
    names = [x.split()[0] for x in SEGMENTS.split(", ")]
    conv_id, part, state = None, 0, "start"
    for batch in batches:
        out: list[tuple] = []
        for conv, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text")), strict=True):
            if conv != conv_id or not part:
                conv_id, part, state = conv, 0, "start"
            then = moves.get((state, role))
            state = then or lands.get(role, state)
            mark = template.opening + quote(role or "", safe="") + template.closing
            segments = ((mark, False), (template.escape(text or ""), role in template.learned), (template.end, False))
            out += ((conv, part + k, segment, loss, then is not None) for k, (segment, loss) in enumerate(segments))
            part += 3
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names)


def format_chats(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Turn every conversation into SEGMENTS: opening mark, text and end mark of each turn.

    conversations: conv_id, turn, role, text. Turns go by turn, then role and text; null turns come first and
    repeated rows stay. Null texts and roles count as empty. Turns out of order are kept and flagged.
    """
    rows = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(partial(_format, template=template), SEGMENTS)


def _digest(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in TURNS.split(", ")]
    conv_id, held = None, None

    def row() -> tuple:
        n, turns, chars, loss, size, in_order = held
        return conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), size, in_order

    for batch in batches:
        out = []
        for conv, text, loss, in_order in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "text", "loss", "in_order")), strict=True):
            if held is None or conv != conv_id:
                if held is not None:
                    out.append(row())
                conv_id, held, place = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True], 0
            held[4] += len(text)
            held[5] &= in_order
            if place % 3 == 0:
                role = unquote(text.removeprefix(template.opening).removesuffix(template.closing))
                held[0] += 1
                held[1].update(f"{role}\n".encode())
            elif place % 3 == 1:
                plain = template.unescape(text)
                held[1].update(f"{plain}\n".encode())
                if loss:
                    held[2] += len(plain)
                    held[3].update(plain.encode())
            place += 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names)
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row()], names)


def digest_chats(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back: TURNS has their number of turns, digests and sizes."""
    rows = segments.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return rows.mapInArrow(partial(_digest, template=template), TURNS)


def format_and_digest(conversations: DataFrame, folder: str) -> DataFrame:
    """Write the formatted conversations to a new folder, and digest what it holds."""
    format_chats(conversations).write.parquet(folder)
    return digest_chats(conversations.sparkSession.read.parquet(folder))
