"""Benchmark passages in training documents.

An item is in a document where WINDOW consecutive words of it occur (a shorter item: all its
words). This is a set join with exact containment, so one word of each window suffices as its
prefix: the rarest over all documents. Only where a document has such a word are the words on
both sides compared. Everything is an expression that Spark compiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Item words (with their neighbours) are sent to all executors up to this size, else both sides are shuffled.
BROADCAST_BYTES = 64 << 20
#: Bytes that part words: all of ASCII but digits and small letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Each document ends in one of this many marks, which no word equals; one alone would gather all documents in one task.
_ENDS = 1024


def words(text: str) -> Column:
    """The words of a text with A-Z as a-z; other capitals stay. Null has none."""
    held = F.coalesce(F.col(text), F.lit(""))
    plain = F.octet_length(held) == F.char_length(held)
    lower = F.when(plain, F.lower(held)).otherwise(F.translate(held, _CAPITALS, _CAPITALS.lower()))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _is_small(side: DataFrame, size: Column) -> bool:
    """Whether the sizes of a side's rows add up to little enough for a broadcast."""
    return (side.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES


def _anchors(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rarest word of each window: word, item_id, least (words to match), left and right neighbours.

    The left neighbours go from near to far.
    """
    held = items.where("item_id IS NOT NULL").select("item_id", words("text").alias("words")).where(F.size("words") > 0)
    held = held.distinct().withColumn("item", F.xxhash64("item_id", "words"))
    places = held.select("item", F.posexplode("words").alias("at", "word"))
    vocabulary = places.select("word").distinct()
    if _is_small(vocabulary, F.octet_length("word") + 40):
        vocabulary = F.broadcast(vocabulary)
    counts = (
        documents.select(F.explode_outer(words("text")).alias("word"))
        .join(vocabulary, "word")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    ranked = (
        places.join(counts, "word", "left")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n")))).alias("ranked"))
    )
    least = F.least(F.size("words"), F.lit(WINDOW))
    rarest = F.transform(
        F.sequence(F.lit(1), F.size("words") - least + 1),
        lambda start: F.array_min(F.transform(F.slice("ranked", start, least), lambda x: F.struct(x["n"], x["at"])))["at"],
    )
    at = F.col("at")
    return (
        held.join(ranked, "item")
        .select("item_id", "words", least.alias("least"), F.explode(F.array_distinct(rarest)).alias("at"))
        .select(
            F.element_at("words", at + 1).alias("word"),
            "item_id",
            "least",
            _left("words", at).alias("left"),
            _right("words", at).alias("right"),
        )
    )


def _left(held: str, at: Column) -> Column:
    """Up to WINDOW - 1 words before position at, the nearest first."""
    first = F.greatest(at - WINDOW + 2, F.lit(1))
    return F.reverse(F.slice(held, first, at - first + 1))


def _right(held: str, at: Column) -> Column:
    return F.slice(held, at + 2, F.lit(WINDOW - 1))


def _equal(one: Column, other: Column) -> Column:
    """How many words two lists have in common before they first differ."""
    unlike = F.array_position(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(unlike == 0, F.size(one)).otherwise(unlike - 1).cast("int")


def _joined(runs: str) -> Column:
    """How many positions runs of (first, last) cover."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("last"))
    add = lambda held, run: F.struct(
        (held["n"] + F.greatest(run["last"] - F.greatest(run["first"] - 1, held["last"]), F.lit(0))).alias("n"),
        F.greatest(held["last"], run["last"]).alias("last"),
    )
    return F.aggregate(F.sort_array(runs), start, add)["n"]


def find_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit (words inside item windows) and item_ids (sorted) of every document.

    documents: doc_id and text. items: item_id and text; items without an id or a word never occur. Null and empty documents have
    no words. Rows that repeat a doc_id count as one document, with the hits of all.
    """
    shared = documents.sparkSession.sparkContext.getCheckpointDir()
    anchors = _anchors(documents, items)
    anchors = anchors.checkpoint() if shared else anchors.cache()
    # The mark at a document's end finds one of these rows: so every document stays, with its number of words.
    end = anchors.sparkSession.range(_ENDS).select(
        F.concat(F.lit(" "), F.col("id")).alias("word"),
        F.lit(None).cast(anchors.schema["item_id"].dataType).alias("item_id"),
        F.lit(0).alias("least"),
        F.lit(None).cast("array<string>").alias("left"),
        F.lit(None).cast("array<string>").alias("right"),
    )
    size = F.lit(200) + 24 * WINDOW + F.octet_length(F.concat_ws("", "word", "left", "right"))
    at = F.col("at")
    # The outer form spares a filter that would cut every text twice. What doesn't match drops out in the
    # aggregate and not in a filter, which Spark would move into the join and so copy the text for each word.
    last = F.concat(F.lit(" "), F.pmod(F.xxhash64("doc_id"), F.lit(_ENDS)))
    places = documents.select("doc_id", F.concat(words("text"), F.array(last)).alias("words"))
    places = places.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
    sides, near = anchors.unionByName(end), (_left("words", at), _right("words", at))
    if _is_small(sides, size):
        sides = F.broadcast(sides)
    else:
        # Both sides are shuffled, each word with its neighbours and not with the whole text.
        places = places.select("doc_id", "at", "word", near[0].alias("near_left"), near[1].alias("near_right"))
        near = (F.col("near_left"), F.col("near_right"))
    found = (
        places.join(sides, "word")
        .withColumn("before", _equal(near[0], F.col("left")))
        .withColumn("after", _equal(near[1], F.col("right")))
        .select("doc_id", "item_id", "least", "at", "before", "after")
    )
    hit = (F.col("least") > 0) & (F.col("before") + F.col("after") + 1 >= F.col("least"))
    run = F.struct((at - F.col("before")).alias("first"), (at + F.col("after")).alias("last"))
    return (
        found.groupBy("doc_id")
        .agg(
            F.max(F.when(F.col("least") == 0, at)).cast("long").alias("n_words"),
            F.collect_set(F.when(hit, run)).alias("runs"),
            F.sort_array(F.collect_set(F.when(hit, F.col("item_id")))).alias("item_ids"),
        )
        .select("doc_id", "n_words", _joined("runs").cast("long").alias("n_hit"), "item_ids")
    )


def is_contaminated() -> Column:
    """True where item windows cover 5 % of a document's words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
