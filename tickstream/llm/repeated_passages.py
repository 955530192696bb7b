"""Removal of passages that an earlier document already holds.

A word goes if it lies in a window of WINDOW words that also starts in a document with a smaller
doc_id. To find such windows without sorting them all, a difference cover picks positions: of every
PERIOD positions, those in COVER. For any two positions there is a shift below PERIOD that takes both
to picked ones, so two equal windows share an equal run of ANCHOR words at picked positions of both.
A first pass looks for runs that occur more than once. Only the windows around those are extended to
full length and compared.

Both passes send hashes to buckets of limited size. Copies that a task sees itself are settled
there, so that a passage in very many documents reaches its bucket once from each task's step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.words import Words, covered, mix, steps, text_of, utf8, windows, words_of

WINDOW = 13
#: Differences of COVER yield every number below PERIOD, modulo PERIOD.
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
#: Text bytes whose hashes share a bucket.
BUCKET_BYTES = 24 << 20

SENT = "bucket long, settled boolean, doc_ids array<long>, sizes array<long>, hashes binary"
FOUND = "doc_id long, hashes binary"
RESULT = ["doc_id", "n_words", "n_removed", "kept"]


def _in_texts(hashes: np.ndarray, text: np.ndarray, held: list[np.ndarray]) -> np.ndarray:
    """Flags of hashes that the list of their own text holds."""
    salt = np.uint64(0x9E3779B97F4A7C15)
    owner = np.repeat(np.arange(len(held)), [len(x) for x in held]).astype(np.uint64)
    known = mix(np.concatenate([*held, np.zeros(0, np.uint64)]) + owner * salt)
    return np.isin(mix(hashes + text.astype(np.uint64) * salt), known)


def _anchors(words: Words, _: list) -> tuple[np.ndarray, np.ndarray]:
    """Hashes at cover positions, and the text of each."""
    hashes, at = windows(words.hashes, words.bounds, ANCHOR)
    text = text_of(at, words.bounds)
    picked = np.zeros(PERIOD, bool)
    picked[list(COVER)] = True
    held = picked[(at - words.bounds[text]) % PERIOD]
    return hashes[held], text[held]


def _candidates(words: Words, shared: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the full windows around anchors that occur elsewhere, and the text of each."""
    hashes, at = windows(words.hashes, words.bounds, ANCHOR)
    text = text_of(at, words.bounds)
    anchors = at[_in_texts(hashes & np.uint64(0xFFFFFFFF), text, shared)]
    near = covered(len(words.hashes), np.maximum(anchors - PERIOD + 1, 0), PERIOD)
    hashes, at = windows(words.hashes, words.bounds, WINDOW)
    held = near[at]
    return hashes[held], text_of(at[held], words.bounds)


def _lists(column: pa.Array, kind: type) -> list[np.ndarray]:
    """Each row's hashes; null has none."""
    return [np.frombuffer(x.as_py() or b"", kind).astype(np.uint64) for x in column]


def _send(batches: Iterator[pa.RecordBatch], find, n_buckets: int, kind: type) -> Iterator[pa.RecordBatch]:
    """Send each hash once from a step, for the smallest doc_id; settle all others of the step."""
    for batch in steps(batches):
        words = words_of(batch.column("text"))
        shared = _lists(batch.column("hashes"), np.uint32) if "hashes" in batch.schema.names else []
        hashes, text = find(words, shared)
        doc_ids = batch.column("doc_id").to_numpy()
        order = np.lexsort((doc_ids[text], hashes))
        hashes, doc = hashes[order], doc_ids[text[order]]
        once = np.ones(len(hashes), bool)
        once[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
        hashes, doc = hashes[once], doc[once]
        first = np.ones(len(hashes), bool)
        first[1:] = hashes[1:] != hashes[:-1]
        repeated = first.copy()
        repeated[:-1] &= ~first[1:]
        repeated[-1:] = False
        out = []
        for settled, held in ((False, first), (True, ~first)):
            bucket = ((hashes[held] >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
            place = np.lexsort((doc[held], bucket))
            out += _packed(bucket[place], doc[held][place], hashes[held][place].astype(kind), settled)
        # The smallest document's own copy is shared too, which its bucket can't see if no other step has it.
        place = np.argsort(doc[repeated], kind="stable")
        again = doc[repeated][place]
        out += _packed(np.full(len(again), int(doc_ids[0]) % n_buckets), again, hashes[repeated][place].astype(kind), None)
        if out:
            yield pa.RecordBatch.from_pylist(out, _SENT)


_SENT = pa.schema(
    [("bucket", pa.int64()), ("settled", pa.bool_()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("hashes", pa.binary())]
)
_FOUND = pa.schema([("doc_id", pa.int64()), ("hashes", pa.binary())])


def _packed(bucket: np.ndarray, doc: np.ndarray, hashes: np.ndarray, settled: bool | None) -> list[dict]:
    """One row for each bucket, from arrays that are ordered by bucket and document."""
    out = []
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(bucket)], strict=True):
        if end > start:
            runs = np.flatnonzero(np.diff(doc[start:end], prepend=doc[start] - 1))
            out.append(
                {
                    "bucket": int(bucket[start]),
                    "settled": settled,
                    "doc_ids": doc[start:end][runs],
                    "sizes": np.diff(np.append(runs, end - start)),
                    "hashes": hashes[start:end].tobytes(),
                }
            )
    return out


def _flat(table: pa.Table, rows: list[int], kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of these rows, and the document of each."""
    table = table.take(pa.array(rows, pa.int64()))
    hashes = [np.frombuffer(x.as_py(), kind) for x in table.column("hashes")]
    docs = [np.repeat(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(table.column("doc_ids"), table.column("sizes"), strict=True)]
    return np.concatenate([np.zeros(0, kind), *hashes]), np.concatenate([np.zeros(0, np.int64), *docs])


def _meet(table: pa.Table, earlier_only: bool, kind: type, n_buckets: int) -> pa.Table:
    """The hashes that another document holds, or only a smaller doc_id, in buckets by document."""
    settled = table.column("settled").to_pylist()
    value, doc = _flat(table, [k for k, x in enumerate(settled) if x is False], kind)
    order = np.lexsort((doc, value))
    value, doc = value[order], doc[order]
    found = np.zeros(len(value), bool)
    found[1:] = value[1:] == value[:-1]
    if not earlier_only:
        found[:-1] |= found[1:]
    more, owner = _flat(table, [k for k, x in enumerate(settled) if x or (x is None and not earlier_only)], kind)
    value, doc = np.concatenate((value[found], more)), np.concatenate((doc[found], owner))
    bucket = (mix(doc.astype(np.uint64)) % np.uint64(n_buckets)).astype(np.int64)
    order = np.lexsort((doc, bucket))
    return pa.Table.from_pylist(_packed(bucket[order], doc[order], value[order], True), _SENT)


def _gather(table: pa.Table, kind: type) -> pa.Table:
    """One row for each document."""
    value, doc = _flat(table, list(range(table.num_rows)), kind)
    order = np.argsort(doc, kind="stable")
    doc, held = doc[order], value[order].tobytes()
    first = np.flatnonzero(np.diff(doc, prepend=doc[:1] - 1))
    size = np.dtype(kind).itemsize
    parts = [held[size * start : size * end] for start, end in zip(first, [*first[1:], len(doc)], strict=True)]
    return pa.table([pa.array(doc[first]), pa.array(parts, pa.binary())], _FOUND)


def _common(documents: DataFrame, find, n_buckets: int, earlier_only: bool, kind: type) -> DataFrame:
    """doc_id and its shared hashes of this kind (uint32: their low half), for documents that have any."""

    def meet(table: pa.Table) -> pa.Table:
        return _meet(table, earlier_only, kind, n_buckets)

    def gather(table: pa.Table) -> pa.Table:
        return _gather(table, kind)

    sent = documents.mapInArrow(partial(_send, find=find, n_buckets=n_buckets, kind=kind), SENT)
    return sent.groupBy("bucket").applyInArrow(meet, SENT).groupBy("bucket").applyInArrow(gather, FOUND)


def _cut_out(data: np.ndarray, bounds: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """Texts without the passages between kept words; the white space around a passage stays."""
    gone = ~kept
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.bounds))
    stops = words.ends.copy()
    on = gone[:-1] & gone[1:] & (text[:-1] == text[1:])
    stops[:-1][on] = words.starts[1:][on]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts[gone]] += 1
    edges[stops[gone]] -= 1
    held = np.cumsum(edges[:-1], dtype=np.int8) == 0
    sizes = np.concatenate(([0], np.cumsum(held)))
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(sizes[bounds].astype(np.int32)), pa.py_buffer(data[held].tobytes()))


def _remove(batches: Iterator[pa.RecordBatch], layout: bool) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        data, text_bounds = utf8(batch.column("text"))
        words = words_of(batch.column("text"))
        hashes, at = windows(words.hashes, words.bounds, WINDOW)
        repeated = _in_texts(hashes, text_of(at, words.bounds), _lists(batch.column("hashes"), np.uint64))
        kept = ~covered(len(words.hashes), at[repeated], WINDOW)
        n_words = np.diff(words.bounds)
        if layout:
            texts = _cut_out(data, text_bounds, words, kept)
            n_removed = np.diff(np.concatenate(([0], np.cumsum(~kept)))[words.bounds])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(n_removed), texts], RESULT)
            continue
        starts, ends = words.starts[kept], words.ends[kept]
        before = np.concatenate(([0], np.cumsum(kept)))
        n_kept = np.diff(before[words.bounds])
        # Each kept word takes the byte after it along as its space, but for the last of a text.
        last = before[words.bounds[1:]][n_kept > 0] - 1
        spaced = np.ones(len(starts), bool)
        spaced[last] = False
        data = data.copy()
        data[ends[spaced]] = 0x20
        edges = np.zeros(len(data) + 1, np.int8)
        edges[starts] += 1
        edges[ends + spaced] -= 1
        out = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
        sizes = np.concatenate(([0], np.cumsum(ends - starts + spaced)))
        bounds = sizes[before[words.bounds]].astype(np.int32)
        texts = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(bounds), pa.py_buffer(out.tobytes()))
        columns = [batch.column("doc_id"), pa.array(n_words), pa.array(n_words - n_kept), texts]
        yield pa.RecordBatch.from_arrays(columns, RESULT)


def remove_repeated_passages(documents: DataFrame, layout: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words that stay, joined by one space) of every document.

    With layout, kept is the text as it was but for the passages, with its line breaks.
    documents: doc_id, unique, and text; other columns are ignored. Null and empty texts have no
    words. Texts of fewer than WINDOW words lose nothing. Passages are judged on the input, not on what is left.
    """
    documents = documents.select("doc_id", "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = 1 + size // BUCKET_BYTES
    shared = _common(documents, _anchors, n_buckets, earlier_only=False, kind=np.uint32)
    # Both joins keep all documents, so that Spark shuffles the texts once for the two.
    repeated = _common(documents.join(shared, "doc_id", "left"), _candidates, n_buckets, earlier_only=True, kind=np.uint64)
    return documents.join(repeated, "doc_id", "left").mapInArrow(partial(_remove, layout=layout), "doc_id long, n_words long, n_removed long, kept string")
