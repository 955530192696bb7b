"""Join of all documents whose word shingles are nearly the same, and the components that these links form.

A document is the set of its runs of SHINGLE words. Two link if their Jaccard similarity is at least LEAST / OF. Sets are
put in order from rare shingles to frequent ones; two similar sets then share a shingle within a short prefix of each. Documents
with the same prefix and size form a group, and only groups are looked up: those that share a prefix shingle, are of a fitting size,
and can still reach the similarity from the places where they share it. Groups are then expanded, and their members' whole sets compared.

Each place where groups meet is first a star around the one that shares it earliest in its order. What is not in the largest component of
its place after that is compared with all other components there, so no link between components is missed, and copies by the thousand need no
comparison of all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.components import components
from tickstream.llm.words import mix, steps, text_of, windows, words_of
from tickstream.session import run_dir

SHINGLE = 3
LEAST, OF = 9, 10
#: Words, and shingles, whose frequency counts for the order; all others are rare. The order never decides what is found.
FREQUENT = 1 << 18

SKETCH = "doc_id long, n_shingles long, content binary, head binary, prefix array<long>"
SETS = "id long, shingles binary"

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _log_counts(value: np.ndarray, known: tuple[np.ndarray, np.ndarray], least: float) -> np.ndarray:
    """The logarithm of how often each of these hashes was counted; least for those that are not in the table."""
    hashes, counts = known
    if not len(hashes):
        return np.full(len(value), least)
    place = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
    return np.where(hashes[place] == value, counts[place], least)


def shingle_sets(texts: pa.Array, words_known: tuple | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in order of text and hash, their texts, and the sum of their words' log counts.

    Shorter texts are one shingle.
    """
    words = words_of(texts, fold_case=True)
    hashes, at = windows(words.hashes, words.bounds, SHINGLE)
    counts = np.zeros(len(at))
    if words_known is not None and len(at):
        single = _log_counts(words.hashes, words_known, 0.0)
        counts = sum(single[at + k] for k in range(SHINGLE))
    values, owners, sums = [hashes], [text_of(at, words.bounds)], [counts]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(np.diff(words.bounds) == n)
        value = np.full(len(short), n, np.uint64)
        for k in range(n):
            value = mix(value * _GOLDEN + words.hashes[words.bounds[short] + k])
        values.append(value)
        owners.append(short)
        sums.append(np.zeros(len(short)))
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], owner[new], np.concatenate(sums)[order][new]


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        texts = batch.column("text")
        for size, hashes in ((1, words_of(texts, fold_case=True).hashes), (SHINGLE, shingle_sets(texts)[0])):
            value, count = np.unique(hashes, return_counts=True)
            often = count > 1
            columns = np.full(often.sum(), size, np.int32), value[often].view(np.int64), count[often]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["size", "hash", "n"])


class Frequencies(NamedTuple):
    """Hashes in order, and the logarithms of their counts."""

    words: tuple[np.ndarray, np.ndarray]
    shingles: tuple[np.ndarray, np.ndarray]

    def rarity(self, value: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Where shingles stand between rare and frequent: by their words' counts, or their own if that is more.

        The same in every task, as it depends on a shingle's words alone.
        """
        total = np.log2(np.exp2(self.words[1]).sum() + 1)
        return np.round(4 * np.maximum(sums - (SHINGLE - 1) * total, _log_counts(value, self.shingles, -np.inf)))


def count_frequent(documents: DataFrame) -> Frequencies:
    """The FREQUENT words and shingles found most often.

    Occurrences count where a few megabytes of text hold several, which is enough to tell common from rare.
    """
    found = documents.select("text").mapInArrow(_repeated, "size int, hash long, n long").groupBy("size", "hash").agg(F.sum("n").alias("n"))
    found = found.checkpoint()
    tables = []
    for size in (1, SHINGLE):
        most = found.where(F.col("size") == size).orderBy(F.desc("n"), "hash").limit(FREQUENT).toPandas()
        value = most["hash"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(value)
        tables.append((value[order], np.log2(most["n"].to_numpy(float)[order])))
    return Frequencies(*tables)


def _sketch(batches: Iterator[pa.RecordBatch], frequencies: Frequencies) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        value, owner, sums = shingle_sets(batch.column("text"), frequencies.words)
        texts, first, sizes = np.unique(owner, return_index=True, return_counts=True)
        ordered = value[np.lexsort((value, frequencies.rarity(value, sums), owner))].view(np.int64)
        lengths = sizes - (LEAST * sizes + OF - 1) // OF + 1
        prefixes = [ordered[a : a + n] for a, n in zip(first, lengths, strict=True)]

        def digest(*parts: np.ndarray) -> bytes:
            return hashlib.blake2b(b"".join(x.tobytes() for x in parts), digest_size=16).digest()

        columns = [
            batch.column("doc_id").take(pa.array(texts)),
            pa.array(sizes),
            pa.array([digest(value[a : a + n]) for a, n in zip(first, sizes, strict=True)], pa.binary()),
            pa.array([digest(n, x) for n, x in zip(sizes, prefixes, strict=True)], pa.binary()),
            pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes])),
            ),
        ]
        yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in SKETCH.split(", ")])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        value, owner, _ = shingle_sets(batch.column("text"))
        bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        held = [value[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(held, pa.binary())], ["id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = ([np.frombuffer(x.as_py(), np.uint64) for x in batch.column(k)] for k in (2, 3))
        both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b, strict=True)], np.int64)
        total = np.array([len(x) + len(y) for x, y in zip(a, b, strict=True)], np.int64)
        links = pa.array(OF * both >= LEAST * (total - both))
        yield pa.RecordBatch.from_arrays([batch.column(k).filter(links) for k in (0, 1)], ["a", "b"])


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) once, the smaller first."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _ids(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias(name)).distinct()


def _with_both(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """Give each pair what is held for a and for b."""
    for x in ("a", "b"):
        pairs = pairs.join(held.select(F.col("id").alias(x), *(F.col(y).alias(f"{y}_{x}") for y in held.columns if y != "id")), x)
    return pairs


def _links(documents: DataFrame, texts: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """Of these pairs (a, b) of doc_id, those whose whole sets are similar enough.

    The prefixes are compared first. The one that ends first in the order has no more in common with the other set than with its prefix, so
    what both prefixes share and all that follows them bounds what the sets can share.
    """
    spark = documents.sparkSession
    prefixes = texts.select("id", "n_shingles", "prefix").join(_ids(pairs, "id"), "id", "left_semi")
    prefixes.write.parquet(f"{folder}/prefixes")
    near = _with_both(pairs, spark.read.parquet(f"{folder}/prefixes"))
    rest = F.greatest(*(F.col(f"n_shingles_{x}") - F.size(f"prefix_{x}") for x in ("a", "b")))
    most = F.size(F.array_intersect("prefix_a", "prefix_b")) + rest
    near = near.where((LEAST + OF) * most >= LEAST * (F.col("n_shingles_a") + F.col("n_shingles_b")))
    near.select("a", "b").write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    documents.join(_ids(near, "doc_id"), "doc_id", "left_semi").mapInArrow(_sets, SETS).write.parquet(f"{folder}/sets")
    sets = spark.read.schema(SETS).parquet(f"{folder}/sets")
    return _with_both(near, sets).select("a", "b", "shingles_a", "shingles_b").mapInArrow(_similar, "a long, b long").checkpoint()


def _may_link(x: str, y: str) -> Column:
    """Whether two sets can be similar: by their sizes, and by what each has left from the first shingle they share on."""
    n, m = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    left = F.least(n - F.col(f"{x}.pos"), m - F.col(f"{y}.pos"))
    return (OF * F.least(n, m) >= LEAST * F.greatest(n, m)) & ((LEAST + OF) * left >= LEAST * (n + m))


def link_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links, for every document.

    documents: doc_id, unique, and text; other columns are ignored. A-Z count as a-z. A text of fewer than SHINGLE words is one
    shingle of its own kind, so it links only with equal ones. Without words (null, empty, white space) a document has no shingles and no links.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    folder = run_dir(spark, "shingle_join")
    documents.mapInArrow(partial(_sketch, frequencies=count_frequent(documents)), SKETCH).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(SKETCH).parquet(f"{folder}/sketches")
    # Equal sets are one text until the end; texts with the same prefix and size are one group.
    texts = sketches.groupBy("content").agg(F.min("doc_id").alias("id"), *(F.first(x).alias(x) for x in ("head", "n_shingles", "prefix")))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    groups = texts.groupBy("head").agg(F.min("id").alias("group"), *(F.first(x).alias(x) for x in ("n_shingles", "prefix")))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    members = texts.join(groups.select("head", "group"), "head").select("group", "id", "n_shingles")
    met = groups.select("group", "n_shingles", F.posexplode("prefix").alias("pos", "place"))
    shared = met.groupBy("place").count().where("count > 1").select("place")
    met.join(shared, "place").write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")

    # A star at each place, around the group with the fewest rarer shingles, and one in each group.
    leads = met.groupBy("place").agg(F.min(F.struct("pos", "n_shingles", "group")).alias("lead"))
    stars = met.alias("x").join(leads.select("place", "lead.*").alias("y"), "place").where(_may_link("x", "y"))
    pairs = stars.select(F.col("x.group").alias("a"), F.col("y.group").alias("b"))
    _distinct_pairs(pairs.union(members.select("group", "id")).where("a <> b")).write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    links = _links(documents, texts, compared, f"{folder}/stars")

    # All members of groups that meet, with their component so far. Where they are of several, those outside of the largest meet the others.
    known = components(links)
    inside = members.select(F.xxhash64(F.lit("group"), "group").alias("place"), "id", "n_shingles", F.lit(0).alias("pos"))
    across = met.select("place", "group", "pos").join(members, "group").select(inside.columns)
    here = across.union(inside).join(known, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    sizes = here.groupBy("place", "class_id").count()
    mixed = sizes.groupBy("place").agg(F.max(F.struct("count", "class_id"))["class_id"].alias("largest"), F.count("*").alias("n")).where("n > 1")
    here = here.join(mixed.select("place", "largest"), "place").checkpoint()
    x, y = here.where("class_id <> largest").alias("x"), here.alias("y")
    others = x.join(y, F.expr("x.place = y.place AND x.class_id <> y.class_id") & _may_link("x", "y"))
    others = _distinct_pairs(others.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    others.join(compared, ["a", "b"], "left_anti").write.parquet(f"{folder}/others")
    links = links.union(_links(documents, texts, spark.read.parquet(f"{folder}/others"), f"{folder}/rest"))

    named = texts.select("content", "id").join(components(links), "id", "left")
    named = named.select("content", F.coalesce("class_id", "id").alias("component_id"))
    found = sketches.select("doc_id", "content", "n_shingles").join(named, "content").drop("content")
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
