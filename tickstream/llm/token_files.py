"""Token ids of documents in compressed files that open at any document.

Ids lie in ascending doc_id order. Each document is a zstandard frame of its own, compressed with one
dictionary that all share, so that even short documents compress and can be read alone. The files
are Parquet, written by Spark to any store. A row is a block of documents: ``doc_ids``, ``sizes`` (ids of each),
``frame_ends`` (where each frame ends in ``frames``), ``frames``, the ``shard`` that wrote it, the ids
before it in that shard (``before``) and the ``dictionary`` it needs, named by its SHA-256. The
dictionaries lie beside them in the folder ``dictionary``.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm.words import SPACES, hash_spans, spans, steps, utf8

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Kinds of bytes: white space is 0, and no two other kinds add up to LETTER + MARK.
LETTER, OTHER, MARK = 1, 2, 4
KINDS = np.full(256, OTHER, np.uint8)
KINDS[:128] = [LETTER if chr(x).isalnum() else OTHER if chr(x) in "'|" else MARK for x in range(128)]
KINDS[list(SPACES)] = 0
#: Latin letters that stay one letter each in lower case. A piece of them is one word to the tokenizer, whose last
#: token, and no other, carries the mark WORD_END.
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]+").fullmatch
WORD_END = "</w>"
#: Pieces whose ids a task remembers; it then starts again.
REMEMBERED = 1 << 20
#: Text bytes encoded together.
STEP_BYTES = 1 << 20
#: Documents and characters of each that the dictionary is trained on; it changes sizes only, never ids.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 8000
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
#: A block is closed when its ids reach this number.
BLOCK_IDS = 1 << 20
#: Bytes after which a file starts a new row group.
ROW_GROUP_BYTES = 1 << 24
#: Documents unpacked together.
DOCUMENTS = 256
#: Documents of one shard, about.
SHARD_DOCUMENTS = 20_000

BLOCKS = (
    "shard long, before long, dictionary string, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, sizes array<long>, frame_ends array<long>, frames binary"
)


def pieces_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, first and after-last positions of their pieces, and the pieces of each text.

    The tokenizer drops white space and never joins what it separates, nor ASCII letters or digits with ASCII marks.
    Cut there, texts keep their ids and consist of few different pieces. Apostrophes begin contractions
    and bars stand in special tokens, so neither is cut off.
    """
    data, bounds = utf8(column)
    starts, ends = spans(data, bounds, KINDS > 0)
    kind = KINDS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = kind[1:] + kind[:-1] == LETTER + MARK
    cut[bounds] = False
    cuts = np.flatnonzero(cut)
    starts, ends = (np.sort(np.concatenate((x, cuts)), kind="stable") for x in (starts, ends))
    return data, starts, ends, np.searchsorted(starts, bounds)


class Encoder:
    """Token ids of texts; a piece that returns is known by its 64-bit hash and not encoded again."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[x for token, x in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<i4")

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has."""
        found, sizes = [np.zeros(0, "<i4")], []
        for at in range(0, len(texts), 1000):
            for text in self.tokenizer.encode_batch_fast(texts[at : at + 1000], add_special_tokens=False):
                found.append(np.array(text.ids, "<i4"))
                sizes.append(len(found[-1]))
        return np.concatenate(found), np.array(sizes, np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode pieces, whose hashes ascend and are not known yet."""
        plain = np.fromiter((PLAIN(x) is not None for x in pieces), bool, len(pieces))
        words, others = list(compress(pieces, plain)), list(compress(pieces, ~plain))
        # Many words are one text, which is cheaper; each is known by its last token.
        together, _ = self._encode([" ".join(words[at : at + 100]) for at in range(0, len(words), 100)])
        ends = np.flatnonzero(self.ends_word[together]) + 1
        alone, alone_sizes = self._encode(others)
        sizes = np.zeros(len(pieces), np.int64)
        sizes[plain], sizes[~plain] = np.diff(ends, prepend=0), alone_sizes
        first = np.zeros(len(pieces), np.int64)
        for some, start in ((plain, len(self.ids)), (~plain, len(self.ids) + len(together))):
            first[some] = start + np.cumsum(sizes[some]) - sizes[some]
        self.ids = np.concatenate((self.ids, together, alone))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.first, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.first, first), (self.sizes, sizes))
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's begin; null counts as empty."""
        data, starts, ends, bounds = pieces_of(texts)
        hashes, one, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        held = memoryview(data)
        self._learn(hashes[new], [str(held[a:b], "utf-8") for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist(), strict=True)])
        place = np.searchsorted(self.hashes, hashes)
        sizes = self.sizes[place][which]
        after = np.concatenate(([0], np.cumsum(sizes)))
        return self.ids[np.repeat(self.first[place][which] - after[:-1], sizes) + np.arange(after[-1])], after[bounds]


read_encoder = lru_cache(maxsize=2)(Encoder)


def train_dictionary(documents: DataFrame, tokenizer_path: str) -> bytes:
    """Train on the serialized ids of up to SAMPLE_DOCUMENTS documents, those whose ids hash lowest.

    Too few samples give an empty dictionary.
    """
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    rows = documents.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    ids, bounds = read_encoder(tokenizer_path)(pa.array([row["text"] for row in rows.collect()], pa.string()))
    samples = sorted(x.tobytes() for x in np.split(ids, bounds[1:-1]) if len(x))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(held: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(held)} if held else {}


def _write(batches: Iterator[pa.RecordBatch], path: str, dictionary: bytes, end_id: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    encode = read_encoder(path)
    press = zstandard.ZstdCompressor(level=LEVEL, **_dictionary(dictionary)).compress
    name, end = hashlib.sha256(dictionary).hexdigest(), end_id.to_bytes(4, "little")
    shard, before = TaskContext.get().partitionId(), 0
    doc_ids, sizes, frames, n_ids = [], [], [], 0

    def block() -> pa.RecordBatch:
        ends = np.cumsum([len(x) for x in frames])
        row = [shard, before, name, doc_ids[0], doc_ids[-1], doc_ids, sizes, ends.tolist(), b"".join(frames)]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [x.split()[0] for x in BLOCKS.split(", ")])

    for batch in steps(batches, size=STEP_BYTES):
        ids, bounds = encode(batch.column("text"))
        for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
            doc_ids.append(doc_id)
            sizes.append(last - first + 1)
            frames.append(press(ids[first:last].tobytes() + end))
            n_ids += sizes[-1]
            if n_ids >= BLOCK_IDS:
                yield block()
                before += n_ids
                doc_ids, sizes, frames, n_ids = [], [], [], 0
    if doc_ids:
        yield block()


def write(documents: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text, append end_id, and write the ids to a new folder.

    documents: doc_id (ascending in the files; repeated ids keep all their rows) and text. A null text counts as
    empty. No documents give a folder without blocks.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    documents = documents.select("doc_id", "text")
    dictionary = train_dictionary(documents, path)
    row = [(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))]
    documents.sparkSession.createDataFrame(row, "name string, held binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    n_shards = 1 + documents.count() // SHARD_DOCUMENTS
    n_shards = max(n_shards, min(documents.sparkSession.sparkContext.defaultParallelism, 4 * n_shards))
    ordered = documents.repartitionByRange(n_shards, "doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(partial(_write, path=path, dictionary=dictionary, end_id=end_id), BLOCKS)
    # Small row groups take less memory to write, and reading one document skips the others.
    plain = {"compression": "none", "parquet.block.size": ROW_GROUP_BYTES, "parquet.enable.dictionary": "false"}
    blocks.write.options(**plain).parquet(f"{folder}/blocks")


def _read(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes], wanted: int | None) -> Iterator[pa.RecordBatch]:
    unpack = {name: zstandard.ZstdDecompressor(**_dictionary(held)).decompress for name, held in dictionaries.items()}
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row] for name in batch.schema.names}
            frames = memoryview(block["frames"].as_buffer())
            doc_ids, sizes, ends = (block[x].values.to_numpy() for x in ("doc_ids", "sizes", "frame_ends"))
            places = np.cumsum(sizes) - sizes + block["start"].as_py()
            held = range(len(doc_ids)) if wanted is None else np.flatnonzero(doc_ids == wanted).tolist()
            for some in (held[at : at + DOCUMENTS] for at in range(0, len(held), DOCUMENTS)):
                ids = [unpack[block["dictionary"].as_py()](frames[ends[k - 1] if k else 0 : ends[k]]) for k in some]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))), pa.int32()),
                    pa.array(np.frombuffer(b"".join(ids), "<i4")),
                )
                rows = [pa.array(doc_ids[list(some)]), pa.array(places[list(some)]), lists]
                yield pa.RecordBatch.from_arrays(rows, ["doc_id", "start", "ids"])


def _blocks(spark: SparkSession, folder: str, doc_id: int | None = None) -> tuple[DataFrame, dict[str, bytes]]:
    """All blocks, or those that may hold one document, with the ids before each in all files; and the dictionaries."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    totals = blocks.groupBy("shard").agg(
        F.min("first_doc_id").alias("first"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")
    )
    earlier = Window.orderBy("first", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    if doc_id is not None:
        blocks = blocks.where(F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id")))
    placed = blocks.join(F.broadcast(shards), "shard").select(
        (F.col("base") + F.col("before")).alias("start"), "dictionary", "doc_ids", "sizes", "frame_ends", "frames"
    )
    return placed, {row["name"]: bytes(row["held"]) for row in spark.read.parquet(f"{folder}/dictionary").collect()}


def read(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of every document, or of one.

    One document is found by its block's range of doc_ids, and only its own frame is unpacked.
    """
    blocks, held = _blocks(spark, folder, doc_id)
    return blocks.mapInArrow(partial(_read, dictionaries=held, wanted=doc_id), "doc_id long, start long, ids array<int>")


def _checksums(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes]) -> Iterator[pa.RecordBatch]:
    for batch in _read(batches, dictionaries, None):
        ids = [x.values.to_numpy().astype("<u4") for x in batch.column("ids")]
        columns = [pa.array([len(x) for x in ids], pa.int64()), pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), *columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack every document and return doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian unsigned
    32-bit integers). The ids stay in the task that reads them."""
    blocks, held = _blocks(spark, folder)
    return blocks.mapInArrow(partial(_checksums, dictionaries=held), "doc_id long, start long, n_tokens long, ids_crc32 long")
