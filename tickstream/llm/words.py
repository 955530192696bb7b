"""Words of Arrow text columns as arrays of 64-bit hashes.

Tasks get their documents as Arrow batches. These helpers find the words of a whole batch and
hash them with a few numpy passes over its UTF-8 bytes, so that no Python object is made for a
word. A word's hash depends on its bytes alone, the same in every task and run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Text bytes that one step of a task works on; a longer document is a step of its own.
STEP_BYTES = 1 << 22
#: Text bytes that are hashed at once.
BLOCK_BYTES = 1 << 20

#: Spans from this length on are hashed by a standard hash: for long ones of few letters, sums of powers can be equal.
LONG_BYTES = 256

_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_240_601)).integers(1, 2**64, 256, dtype=np.uint64)


class Words(NamedTuple):
    """The words of several texts, in order."""

    hashes: np.ndarray
    """One uint64 for each word."""
    starts: np.ndarray
    """Byte position of each word's first byte."""
    ends: np.ndarray
    """Byte position after each word."""
    bounds: np.ndarray
    """Text i has the words bounds[i] to bounds[i + 1]."""


def steps(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about size bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a uint64 over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and after-last positions of the runs of bytes that inside (256 flags) marks, cut at bounds."""
    held = inside[data]
    before, after = np.empty_like(held), np.empty_like(held)
    before[:1], before[1:] = False, held[:-1]
    after[-1:], after[:-1] = False, held[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    return np.flatnonzero(held & ~before), np.flatnonzero(held & ~after) + 1


def _powers(n: int, factor: int, known: dict = {}) -> np.ndarray:
    """The first n powers of an odd factor, modulo 2^64."""
    if factor not in known or len(known[factor]) < n:
        out = np.full(max(n, BLOCK_BYTES + 1), factor, np.uint64)
        out[0] = 1
        known[factor] = np.cumprod(out, dtype=np.uint64)
    return known[factor]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Hash data[start:end] for each span; spans ascend and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        end = max(int(np.searchsorted(ends, low + BLOCK_BYTES, "right")), at + 1)
        block = data[low : ends[end - 1]]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values[block] * _powers(len(block), _FACTOR)[: len(block)], out=sums[1:])
        first = starts[at:end] - low
        back = _powers(len(block), pow(_FACTOR, -1, 2**64))[first]
        out[at:end] = (sums[ends[at:end] - low] - sums[first]) * back
        at = end
    for k in np.flatnonzero(ends - starts >= LONG_BYTES):
        digest = hashlib.blake2b(values[data[starts[k] : ends[k]]].tobytes(), digest_size=8).digest()
        out[k] = int.from_bytes(digest, "little")
    return mix(out)


def words_of(column: pa.Array, separators: bytes = SPACES, fold_case: bool = False) -> Words:
    """Find and hash the words of every text. fold_case: A-Z count as a-z."""
    data, bounds = utf8(column)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    starts, ends = spans(data, bounds, inside)
    values = _BYTE_VALUES
    if fold_case:
        values = values.copy()
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return Words(hash_spans(data, starts, ends, values), starts, ends, np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of size words that stays within a text: hashes, and the index of each first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_FACTOR)
        out += hashes[k : k + n]
    whole = np.ones(n, bool)
    for bound in bounds[1:-1]:
        whole[max(0, bound - size + 1) : bound] = False
    at = np.flatnonzero(whole)
    return mix(out[at]), at


def text_of(at: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The text that each of these words belongs to."""
    return np.searchsorted(bounds, at, "right") - 1


def covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Flags for n words: within size words from any of these starts."""
    edges = np.zeros(n + size + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges)[:n] > 0
