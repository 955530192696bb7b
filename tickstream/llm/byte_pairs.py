"""Byte-level BPE token ids of texts, and texts from ids.

A text is cut by a split pattern and each piece is merged by itself: again and again the adjacent
pair with the lowest rank joins, the leftmost first. A segment tree over a piece's byte positions
holds the lowest pair rank of every range, so that a merge costs a few updates along the tree. The
trees of many pieces are held in one array and take their merges together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.words import steps

#: Contractions, then words, numbers and marks with the space before them, then other white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pieces whose ids a task remembers; it then starts again.
REMEMBERED = 400_000
#: Longer pieces are not remembered.
REMEMBERED_CHARS = 64
#: Texts are split so many characters at a time.
GROUP_CHARS = 1 << 20
#: Tree leaves worked on together.
LEAVES = 1 << 18

_NONE = np.iinfo(np.int64).max


class Merges:
    """Ranks of byte strings, and the merges that follow from them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.width = max(ranks.values(), default=0) + 1
        pairs = {}
        for token, rank in ranks.items():
            for at in range(1, len(token)):
                left, right = ranks.get(token[:at]), ranks.get(token[at:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        self.pairs = np.array(sorted(pairs) or [-1], np.int64)
        self.merged = np.array([pairs.get(x, -1) for x in self.pairs.tolist()], np.int64)
        self.of_byte = np.array([ranks.get(bytes([x]), -1) for x in range(256)], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids joined; _NONE if they don't join or one is missing (-1)."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        joins = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(joins, self.merged[at], _NONE)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        out: list = [None] * len(pieces)
        sizes: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[k] = whole.to_bytes(4, "little")
            elif piece:
                sizes.setdefault(1 << (len(piece) - 1).bit_length(), []).append(k)
            else:
                out[k] = b""
        for size, held in sizes.items():
            some = max(1, LEAVES // size)
            for at in range(0, len(held), some):
                part = held[at : at + some]
                for k, ids in zip(part, self._merge([pieces[x] for x in part], size), strict=True):
                    out[k] = ids
        return out

    def _merge(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Merge pieces of at most size bytes (a power of 2, 2 or more) in one array of trees.

        Column size of ids and of the neighbour arrays stands for "no neighbour".
        """
        n = len(pieces)
        lengths = np.array([len(x) for x in pieces])
        ids = np.full((n, size + 1), -1, np.int64)
        held = np.arange(size + 1) < lengths[:, None]
        ids[held] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        places = np.arange(size + 1)
        after = np.where(places + 1 < lengths[:, None], places + 1, size)
        before = np.broadcast_to(np.where(places > 0, places - 1, size), (n, size + 1)).copy()
        tree = np.full((n, 2 * size), _NONE)
        first = self.rank(ids[:, : size - 1], ids[:, 1:size])
        tree[:, size : 2 * size - 1] = np.where(first < _NONE, first * size + places[: size - 1], _NONE)
        level = size
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])

        flat, ids, after, before = tree.ravel(), ids.ravel(), after.ravel(), before.ravel()
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            least = flat[rows * 2 * size + 1]
            place, joined = least % size, least // size
            row = rows * (size + 1)
            right = after[row + place]
            beyond, left = after[row + right], before[row + place]
            ids[row + place] = joined
            ids[row + right] = -1
            after[row + place] = beyond
            before[row + beyond] = place
            ranks = self.rank(np.concatenate((joined, ids[row + left])), np.concatenate((ids[row + beyond], joined)))
            ranks = np.concatenate((ranks, np.full(len(rows), _NONE)))
            place = np.concatenate((place, left, right))
            real = np.flatnonzero(place < size)
            place, ranks, root = place[real], ranks[real], np.tile(rows * 2 * size, 3)[real]
            node = place + size
            flat[root + node] = np.where(ranks < _NONE, ranks * size + place, _NONE)
            for _ in range(size.bit_length() - 1):
                node >>= 1
                child = root + 2 * node
                flat[root + node] = np.minimum(flat[child], flat[child + 1])
            rows = rows[flat[rows * 2 * size + 1] < _NONE]
        ids = ids.reshape(n, size + 1)
        kept = ids >= 0
        flat = ids[kept].astype("<i4").tobytes()
        ends = (4 * np.cumsum(kept.sum(1))).tolist()
        return [flat[start:end] for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def read_ranks(path: str) -> Merges:
    """Read a file of base64 byte strings and their ranks; the path is one that every machine has."""
    with open(path, "rb") as lines:
        return Merges({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class Remembered:
    """The ids of pieces, so that a task encodes a repeated piece once."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode, self.held = encode, {}

    def __call__(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that are given as lists of pieces."""
        found = [list(map(self.held.get, pieces)) for pieces in texts]
        gaps = [k for k, ids in enumerate(found) if None in ids]
        new = list(set().union(*(texts[k] for k in gaps)) - self.held.keys())
        fresh = dict(zip(new, self.encode(new), strict=True))
        for k in gaps:
            found[k] = [fresh[piece] if ids is None else ids for piece, ids in zip(texts[k], found[k], strict=True)]
        if len(self.held) + len(fresh) > REMEMBERED:
            self.held = {}
        self.held.update((piece, ids) for piece, ids in fresh.items() if len(piece) <= REMEMBERED_CHARS)
        return [b"".join(ids) for ids in found]


def groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about GROUP_CHARS characters; null becomes empty."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= GROUP_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


@lru_cache(maxsize=2)
def read_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids."""
    merges, split = read_ranks(path), regex.compile(SPLIT_PATTERN).findall
    known = Remembered(lambda pieces: merges.encode([piece.encode() for piece in pieces]))
    return lambda texts: known([split(text) for text in texts])


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = read_encoder(path)
    for batch in steps(batches):
        at = 0
        for texts in groups(batch.column("text")):
            ids = encoder(texts)
            bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids])))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), lists], ["doc_id", "ids"])
            at += len(texts)


def encode(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """doc_id and ids (array of int) of every whole text; null and empty texts have no ids.

    ranks_path: file of ranks, RANKS_FILE in the folder that TOKENIZER_DIR names by default.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return documents.select("doc_id", "text").mapInArrow(partial(_encode, path=path), "doc_id long, ids array<int>")


def _decode(batches: Iterator[pa.RecordBatch], path: str, kept: list[str]) -> Iterator[pa.RecordBatch]:
    tokens = {rank: token for token, rank in read_ranks(path).ranks.items()}
    held = [tokens.get(x, b"") for x in range(max(tokens) + 1)]
    for batch in batches:
        texts = [b"".join([held[x] for x in ids.values.to_numpy()]) if ids.is_valid else b"" for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), pa.array(texts, pa.binary())], [*kept, "decoded"])


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Replace the column ids by decoded, the bytes that the ids stand for; null ids give no bytes."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    kept = [x for x in encoded.columns if x != "ids"]
    schema = encoded.drop("ids").schema.add("decoded", "binary")
    return encoded.mapInArrow(partial(_decode, path=path, kept=kept), schema)


def ids_text(ids: str | Column) -> Column:
    """An array of ids as decimal numbers with one space between them."""
    return F.array_join(F.col(ids) if isinstance(ids, str) else ids, " ")
