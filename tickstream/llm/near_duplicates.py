"""Classes of nearly equal documents.

A document is a weighted set: its runs of SHINGLE words, each weighted by how often it occurs here
(TF) and how few documents have it (IDF). Improved consistent weighted sampling draws samples that
two documents share with the probability of their weighted Jaccard similarity. Documents that agree
in all samples of a band meet, and count as linked if their exact weighted similarity is at least
MIN_SIMILARITY. Classes are the connected components of these links.

Copies with the same weighted set are one document until the end. Documents that meet are first
compared with the smallest of them, then with each other for as long as their classes differ, so that
no link between classes is missed. Large groups are cut into parts that each get the documents to
compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.components import components
from tickstream.llm.words import mix, steps, text_of, windows, words_of
from tickstream.session import run_dir

SHINGLE = 5
MIN_SIMILARITY = 0.8
BANDS = 10
ROWS = 4
#: Document frequencies are counted in so many slots, which shingles share by hash.
SLOTS = 1 << 17
#: Shingle weights go from here to 1 with rarity. In a wider range, what thousands of near copies have in common
#: would weigh less than their differences.
LEAST_IDF = 0.9
#: Documents of one part of a group.
PART = 400

SKETCH = "doc_id long, content long, bands array<long>"
VECTORS = "group long, part long, lead boolean, doc_id long, shingles binary"
LINKS = "group long, a long, b long"

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _gamma() -> np.ndarray:
    """65,536 evenly spaced quantiles of Gamma(2, 1), whose distribution is 1 - (1 + x) exp(-x)."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all shingles in order of text and hash, and their texts. Shorter texts are one shingle."""
    words = words_of(texts)
    hashes, at = windows(words.hashes, words.bounds, SHINGLE)
    parts, owners = [hashes], [text_of(at, words.bounds)]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(np.diff(words.bounds) == n)
        value = np.full(len(short), n, np.uint64)
        for k in range(n):
            value = mix(value * _GOLDEN + words.hashes[words.bounds[short] + k])
        parts.append(value)
        owners.append(short)
    value, owner = np.concatenate(parts) & np.uint64(0xFFFFFFFF), np.concatenate(owners).astype(np.uint64)
    both = np.sort(owner << np.uint64(32) | value)
    return (both & np.uint64(0xFFFFFFFF)).astype(np.uint32), (both >> np.uint64(32)).astype(np.int64)


def _weighted(value: np.ndarray, owner: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their texts and weights; the input is in order."""
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    tf = np.diff(np.append(first, len(value)))
    value, owner = value[first], owner[first]
    return value, owner, (tf * idf[value % SLOTS]).astype(np.float32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in steps(batches):
        value, _, _ = _weighted(*shingles(batch.column("text")), np.ones(SLOTS))
        counts += np.bincount(value % SLOTS, minlength=SLOTS)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """The IDF of each slot over all documents. At most SLOTS rows reach the driver."""
    sums = documents.select("text").mapInArrow(_count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones(SLOTS)
    counts[sums["slot"].to_numpy(np.int64)] = sums["n"].to_numpy(float)
    rarity = np.log1p(counts.sum() / counts)
    return (LEAST_IDF + (1 - LEAST_IDF) * rarity / rarity.max()).astype(np.float32)


def _sketch(batches: Iterator[pa.RecordBatch], idf: np.ndarray) -> Iterator[pa.RecordBatch]:
    gamma = _gamma()
    log_gamma = np.log(gamma)
    for batch in steps(batches):
        value, owner, weight = _weighted(*shingles(batch.column("text")), idf)
        log_weight, base = np.log(weight), mix(value.astype(np.uint64) * _GOLDEN)
        texts, first = np.unique(owner, return_index=True)
        sizes = np.diff(np.append(first, len(owner)))
        bands = np.zeros((len(texts), BANDS), np.uint64)
        for k in range(BANDS * ROWS if len(texts) else 0):
            draw = mix(base + np.uint64((k + 1) * int(_GOLDEN) % 2**64))
            r = gamma[draw & np.uint64(0xFFFF)]
            beta = (draw >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            t = np.floor(log_weight / r + beta)
            log_a = log_gamma[(draw >> np.uint64(16)) & np.uint64(0xFFFF)] - r * (t - beta + 1)
            least = np.repeat(np.minimum.reduceat(log_a, first), sizes)
            sample = np.where(log_a == least, mix(draw + t.astype(np.int64).astype(np.uint64)), np.uint64(2**64 - 1))
            band = bands[:, k // ROWS]
            band[:] = mix(band * _GOLDEN + np.minimum.reduceat(sample, first) + np.uint64(k // ROWS))
        content = np.add.reduceat(mix(base + np.log(weight).view(np.uint32)), first) if len(texts) else np.zeros(0, np.uint64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(texts)), pa.array(content.view(np.int64)), lists], ["doc_id", "content", "bands"])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in VECTORS.split(", ")]
    for batch in steps(batches):
        value, owner = shingles(batch.column("text"))
        bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        rows = []
        for k, (doc_id, places) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("places").to_pylist(), strict=True)):
            held = value[bounds[k] : bounds[k + 1]].tobytes()
            rows += [(x["group"], x["part"], x["lead"], doc_id, held) for x in places]
        for at in range(0, len(rows), 500):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[at : at + 500], strict=True)], names)


def _compare(table: pa.Table, idf: np.ndarray, among: bool) -> pa.Table:
    """Links between the leading documents of a part and those of other classes, as (a, b).

    among: the others lead in turn until all pairs of different classes are compared, and each class without a
    leading document is also returned as (a, a).
    """
    group = table.column("group")[0].as_py()
    order = np.lexsort((table.column("doc_id").to_numpy(), ~table.column("lead").to_numpy()))
    table = table.take(pa.array(order))
    doc_id, lead = table.column("doc_id").to_numpy(), table.column("lead").to_numpy()
    held = [np.frombuffer(x.as_py(), np.uint32) for x in table.column("shingles")]
    value, owner, weight = _weighted(np.concatenate(held), np.repeat(np.arange(len(held)), [len(x) for x in held]), idf)
    bounds = np.searchsorted(owner, np.arange(len(held) + 1))
    total = np.bincount(owner, weight, len(held))
    kind = np.unique(table.column("class_id").to_numpy(), return_inverse=True)[1]
    done, a, b = np.zeros(len(held), bool), [], []
    while True:
        # Of two documents of different classes, one at least is outside of the largest class.
        waiting = ~done & (lead | (kind != np.bincount(kind).argmax()) if among else lead)
        if not waiting.any():
            break
        k = waiting.argmax()
        done[k] = True
        # Sets of too different a size can't be alike.
        close = np.minimum(total, total[k]) >= MIN_SIMILARITY * np.maximum(total, total[k]) * (1 - 1e-6)
        at = np.flatnonzero((close & ~done & (kind != kind[k]))[owner])
        own, own_weight = value[bounds[k] : bounds[k + 1]], weight[bounds[k] : bounds[k + 1]]
        place = np.minimum(np.searchsorted(own, value[at]), len(own) - 1)
        shared = np.where(own[place] == value[at], np.minimum(own_weight[place], weight[at]), 0)
        both = np.bincount(owner[at], shared, len(held))
        like = np.flatnonzero((both > 0) & (both >= MIN_SIMILARITY * (total + total[k] - both) * (1 - 1e-6)))
        kind[np.isin(kind, kind[like])] = kind[k]
        a.append(np.full(len(like), doc_id[k]))
        b.append(doc_id[like])
    if among:
        alone = doc_id[np.setdiff1d(np.unique(kind, return_index=True)[1], np.flatnonzero(np.isin(kind, kind[lead])))]
        a.append(alone)
        b.append(alone)
    a, b = np.concatenate([np.zeros(0, np.int64), *a]), np.concatenate([np.zeros(0, np.int64), *b])
    return pa.table({"group": np.full(len(a), group), "a": a, "b": b})


def _links(vectors: DataFrame, idf: np.ndarray, among: bool) -> DataFrame:
    """Compare the documents of each group and part."""

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, idf, among)

    return vectors.groupBy("group", "part").applyInArrow(compare, LINKS).checkpoint()


def _links_across(vectors: DataFrame, members: DataFrame, idf: np.ndarray) -> DataFrame:
    """Compare the leading members of groups of several parts with all members of other classes.

    members: group, parts, doc_id, class_id, leads. The leading ones are cut into slices, and each slice meets each part.
    """
    # One row for each group of more than PART documents.
    slices = F.broadcast(members.where("leads").groupBy("group").agg(F.ceil(F.count("*") / PART).alias("slices")))
    held = vectors.where("NOT lead").drop("lead").join(members.join(slices, "group"), ["group", "doc_id"])

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    others = held.withColumn("slice", every("slices")).withColumn("lead", F.lit(False))
    leads = held.where("leads").withColumn("part", every("parts")).withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
    both = others.unionByName(leads.withColumn("lead", F.lit(True)))
    part = (F.col("part") * F.col("slices") + F.col("slice")).alias("part")
    return _links(both.select("group", part, "lead", "doc_id", "class_id", "shingles"), idf, among=False)


def find_classes(documents: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of its class, for every document.

    documents: doc_id, unique, and text; other columns are ignored. A document unlike all others is a class of
    its own, as is each without words (null, empty or white space). Texts of fewer than SHINGLE words
    are like each other only if equal.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    idf = inverse_frequencies(documents)
    folder = run_dir(spark, "near_duplicates")
    documents.mapInArrow(partial(_sketch, idf=idf), SKETCH).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(SKETCH).parquet(f"{folder}/sketches")
    copies = sketches.groupBy("content").agg(F.min("doc_id").alias("id"), F.min("bands").alias("bands"))
    banded = copies.select("id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("id").alias("group"), F.count("*").alias("n")).where("n > 1")
    members = banded.join(met, "band").where("id <> group").select("group", "id").distinct().checkpoint()
    parts = members.groupBy("group").agg(F.ceil(F.count("*") / PART).alias("parts"))
    placed = members.join(parts, "group").select(
        F.col("id").alias("doc_id"), "group", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(False).alias("lead")
    )
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    leads = parts.select(F.col("group").alias("doc_id"), "group", every_part, F.lit(True).alias("lead"))
    wanted = placed.union(leads).groupBy("doc_id").agg(F.collect_list(F.struct("group", "part", "lead")).alias("places"))
    # wanted grows with the corpus, so it is never broadcast.
    documents.join(wanted.hint("merge"), "doc_id").mapInArrow(_vectors, VECTORS).write.parquet(f"{folder}/vectors")
    vectors = spark.read.schema(VECTORS).parquet(f"{folder}/vectors")
    links = _links(vectors.withColumn("class_id", F.col("doc_id")), idf, among=True)
    large = parts.where("parts > 1").checkpoint()
    if not large.isEmpty():
        # One document of each class of a part meets the other parts. Then all do that are still outside of their group's largest class.
        placed = members.join(F.broadcast(large), "group").select("group", "parts", F.col("id").alias("doc_id"))
        alone = links.where("a = b").select("group", F.col("a").alias("doc_id"), F.lit(True).alias("leads"))
        first = placed.join(alone, ["group", "doc_id"], "left").withColumn("class_id", F.col("doc_id"))
        links = links.union(_links_across(vectors, first.fillna(False, "leads"), idf))
        known = components(links.join(F.broadcast(large), "group", "left_semi").select("a", "b")).withColumnRenamed("id", "doc_id")
        placed = placed.join(known, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id")).checkpoint()
        sizes = placed.groupBy("group", "class_id").agg(F.count("*").alias("n"))
        largest = sizes.groupBy("group").agg(F.max(F.struct("n", "class_id"))["class_id"].alias("largest"))
        placed = placed.join(F.broadcast(largest), "group").withColumn("leads", F.col("class_id") != F.col("largest"))
        links = links.union(_links_across(vectors, placed, idf))
    classes = components(links.select("a", "b"))
    named = copies.select("content", "id").join(classes, "id", "left").select("content", F.coalesce("class_id", "id").alias("class_id"))
    known = sketches.select("doc_id", "content").join(named, "content").select("doc_id", "class_id")
    return documents.select("doc_id").join(known, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
