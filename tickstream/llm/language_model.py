"""A hidden Markov model of word sequences, trained on a corpus and scored on every document.

States stand for kinds of text and of words, such as a language. Each emits a symbol: one of the most
frequent words, the end of a text, or a class of all other words by their last letters. Within its class a
word has a share by its count over the training texts. Baum-Welch passes add up expected counts over
training texts from all partitions, first over a share of them and at last over all; the scaled forward recursion gives the exact probability of each whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.words import Words, hash_spans, mix, steps, text_of, utf8, words_of
from tickstream.session import run_dir

STATES = 12
#: Words with a symbol of their own, at most.
OWN_SYMBOLS = 1 << 14
#: Classes of the other words, by a hash of their last bytes.
CLASSES = 1 << 10
CLASS_BYTES = 3
#: Words whose counts every task gets, at most. The counts of all others are joined.
SENT_WORDS = 1 << 17
#: Shares of the training texts that passes see, and the most passes over each. Texts are chosen by a hash of their doc_id.
SHARES = ((1 / 64, 20), (1 / 8, 8), (1.0, 8))
#: Passes over a share end when the log10 probability of a token rises by less than this.
LEAST_GAIN = 0.004
#: Training cuts texts into runs of this many tokens and uses them all. Scores never cut.
RUN = 256
SMOOTHING = 0.05

END = OWN_SYMBOLS + CLASSES
SYMBOLS = END + 1


class Vocabulary(NamedTuple):
    """What tasks need to know about words. Words are in order of hash."""

    words: np.ndarray
    log_count: np.ndarray
    """log10 of each word's count plus 0.5."""
    symbol: np.ndarray
    """The symbol of a word, or -1 for its class."""
    class_size: np.ndarray
    """log10 of what the counts of a class are divided by."""
    end_log_count: float
    size: float
    """log10 of what all counts are divided by in the model of single words."""
    n_tokens: int


class Model(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    """Probability of each symbol (row) in each state (column)."""


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of texts with A-Z as a-z, and the class of each."""
    data, _ = utf8(texts)
    words = words_of(texts, fold_case=True)
    folded = np.arange(256, dtype=np.uint8)
    folded[ord("A") : ord("Z") + 1] += 32
    tails = hash_spans(folded[data], np.maximum(words.starts, words.ends - CLASS_BYTES), words.ends)
    return words, (tails % np.uint64(CLASSES)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word; words gather until there are many."""
    held: list[tuple] = []

    def gathered() -> tuple:
        word, kind, n = (np.concatenate(x) for x in zip(*held, strict=True))
        word, first, place = np.unique(word, return_index=True, return_inverse=True)
        return word, kind[first], np.bincount(place, n, len(word)).astype(np.int64)

    def rows() -> pa.RecordBatch:
        word, kind, n = held[0]
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(kind), pa.array(n)], ["word", "kind", "n"])

    for batch in steps(batches):
        words, kinds = _words(batch.column("text"))
        held.append((words.hashes, kinds, np.ones(len(kinds))))
        held = [gathered()]
        if len(held[0][0]) > 1 << 20:
            yield rows()
            held = []
    if held:
        yield rows()


def learn_vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    """counts: word, kind, n. At most SENT_WORDS words and a row for each class reach the driver."""

    def least(most: int) -> int:
        """The smallest count that at most so many words reach."""
        total = 0
        for row in by_count:
            total += row["words"]
            if total > most:
                return row["n"] + 1
        return 1

    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(SENT_WORDS + 1).collect()
    sent = counts.where(F.col("n") >= least(SENT_WORDS)).toPandas()
    word = sent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    kind, n = sent["kind"].to_numpy(np.int64)[order], sent["n"].to_numpy(np.int64)[order]
    own = n >= least(OWN_SYMBOLS)
    symbol = np.full(len(word), -1)
    symbol[own] = np.arange(own.sum())
    classes = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    sums, types = np.zeros(CLASSES), np.zeros(CLASSES)
    sums[classes["kind"]], types[classes["kind"]] = classes["n"], classes["words"]
    n_tokens, n_types = int(sums.sum()) + n_texts, types.sum() + (n_texts > 0)
    sums -= np.bincount(kind[own], n[own], CLASSES)
    types -= np.bincount(kind[own], minlength=CLASSES)
    return Vocabulary(
        word[order], np.log10(n + 0.5), symbol, np.log10(sums + 0.5 * (types + 1)),
        float(np.log10(n_texts + 0.5)), float(np.log10(n_tokens + 0.5 * (n_types + 1))), n_tokens,
    )


def _find(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The place of each word in the vocabulary, and whether it is there."""
    place = np.searchsorted(vocabulary.words, words.hashes)
    place = np.minimum(place, max(len(vocabulary.words) - 1, 0))
    return place, vocabulary.words[place] == words.hashes if len(vocabulary.words) else np.zeros(len(place), bool)


ENCODED = (
    "doc_ids array<long>, training array<boolean>, sizes array<long>, symbols binary, "
    "known array<long>, word_logs array<double>, class_logs array<double>"
)


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Symbols of each text and what is known here of its words' counts; word_logs and class_logs lack words not found."""
    for batch in steps(batches):
        words, kinds = _words(batch.column("text"))
        n = batch.num_rows
        owner = np.repeat(np.arange(n), np.diff(words.bounds))
        place, found = _find(words, vocabulary)
        logs, symbol = np.zeros(len(place)), np.full(len(place), -1)
        logs[found], symbol[found] = vocabulary.log_count[place[found]], vocabulary.symbol[place[found]]
        classed = symbol < 0
        symbol[classed] = OWN_SYMBOLS + kinds[classed]
        row = [
            batch.column("doc_id").to_numpy(),
            batch.column("training").to_numpy(zero_copy_only=False),
            np.diff(words.bounds) + 1,
            np.insert(symbol, words.bounds[1:], END).astype("<u2").tobytes(),
            np.bincount(owner[found], minlength=n) + (vocabulary.end_log_count > 0),
            np.bincount(owner, logs, n) + vocabulary.end_log_count,
            np.bincount(owner[classed], (logs - vocabulary.class_size[kinds])[classed], n).astype(float),
        ]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [x.split()[0] for x in ENCODED.split(", ")])


def _rare(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Words that the vocabulary doesn't hold, once for each text, and how often they occur there."""
    for batch in steps(batches):
        words = words_of(batch.column("text"), fold_case=True)
        at = np.flatnonzero(~_find(words, vocabulary)[1])
        word, owner = words.hashes[at], text_of(at, words.bounds)
        order = np.lexsort((word, owner))
        word, owner = word[order], owner[order]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        columns = [batch.column("doc_id").take(pa.array(owner[first])), pa.array(word[first].view(np.int64)), pa.array(np.diff(np.append(first, len(word))))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "word", "times"])


def _by_length(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of sequences from long to short, where each begins, and how many reach each position."""
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    longest = int(sizes.max(initial=0))
    return order, starts, np.searchsorted(-sizes[order], -np.arange(longest), "left")


def log_likelihood(symbols: np.ndarray, sizes: np.ndarray, model: Model) -> np.ndarray:
    """log10 of the exact probability of each sequence, by the scaled forward recursion."""
    order, starts, reach = _by_length(symbols, sizes)
    out = np.zeros(len(sizes))
    held = np.tile(model.start, (len(sizes), 1))
    for t, n in enumerate(reach):
        held = (held[:n] @ model.move if t else held[:n]) * model.emit[symbols[starts[:n] + t]]
        scale = held.sum(1)
        held /= scale[:, None]
        out[order[:n]] += np.log10(scale)
    return out


def expected_counts(symbols: np.ndarray, sizes: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts, moves and emissions (one Baum-Welch pass) over sequences, and the log10 of their probability."""
    _, starts, reach = _by_length(symbols, sizes)
    forward, scales = [], []
    for t, n in enumerate(reach):
        held = (forward[-1][:n] @ model.move if t else np.tile(model.start, (n, 1))) * model.emit[symbols[starts[:n] + t]]
        scales.append(held.sum(1, keepdims=True))
        forward.append(held / scales[-1])
    moves, emitted = np.zeros((STATES, STATES)), np.zeros((STATES, SYMBOLS))
    back, kinds, states = np.ones((0, STATES)), [], []
    for t in range(len(reach) - 1, -1, -1):
        n = reach[t]
        back = np.concatenate((back, np.ones((n - len(back), STATES))))
        kinds.append(symbols[starts[:n] + t])
        states.append(forward[t] * back)
        if t:
            ahead = model.emit[kinds[-1]] * back / scales[t]
            moves += forward[t - 1][:n].T @ ahead
            back = ahead @ model.move.T
    if kinds:
        kind, state = np.concatenate(kinds), np.concatenate(states)
        emitted = np.stack([np.bincount(kind, state[:, k], SYMBOLS) for k in range(STATES)])
    logs = float(sum(np.log10(x).sum() for x in scales))
    return states[-1].sum(0) if states else np.zeros(STATES), moves * model.move, emitted, logs


def _improved(start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
    """Probabilities from expected counts. Each state keeps a little of every symbol, by its share in all."""
    share = emit.sum(0) + 0.5
    emit = emit + SMOOTHING * emit.sum(1, keepdims=True) * share / share.sum() + share / share.sum()
    start, move = start + 0.1, move + 0.1
    return Model(start / start.sum(), move / move.sum(1, keepdims=True), np.ascontiguousarray((emit / emit.sum(1, keepdims=True)).T))


def _runs(row: dict, share: float) -> tuple[np.ndarray, np.ndarray]:
    """The training texts of a row of ENCODED that belong to a share of all, cut into runs."""
    symbols, sizes = np.frombuffer(row["symbols"], "<u2").astype(np.int64), np.array(row["sizes"])
    chance = mix(np.array(row["doc_ids"], np.int64).view(np.uint64)) / 2.0**64
    taught = np.array(row["training"], bool) & ((chance < share) | (share >= 1))
    symbols, sizes = symbols[np.repeat(taught, sizes)], sizes[taught]
    n_runs = -(-sizes // RUN)
    out = np.full(n_runs.sum(), RUN)
    out[np.cumsum(n_runs) - 1] = sizes - RUN * (n_runs - 1)
    return symbols, out


def _learn(batches: Iterator[pa.RecordBatch], model: Model, share: float) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((SYMBOLS + 1 + STATES + 1, STATES))
    for batch in batches:
        for row in batch.to_pylist():
            symbols, sizes = _runs(row, share)
            if len(sizes):
                start, move, emit, logs = expected_counts(symbols, sizes, model)
                sums[:-1] += np.concatenate((emit.T, start[None], move))
                sums[-1, :2] += logs, len(symbols)
    held = np.flatnonzero(sums.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, sums[held].T)], ["place", *(f"s{k}" for k in range(STATES))])


def train(encoded: DataFrame) -> Model:
    """Train on the training texts of ENCODED rows. A row for each symbol and state reaches the driver.

    Which texts a pass sees depends on their doc_id alone, so the order of the input doesn't matter.
    """
    random = np.random.Generator(np.random.PCG64(7))
    model = _improved(
        np.ones(STATES), np.eye(STATES) * 20 * STATES + 1, random.gamma(1.0, size=(STATES, SYMBOLS))
    )
    columns = [f"s{k}" for k in range(STATES)]
    schema = "place long, " + ", ".join(f"{x} double" for x in columns)
    texts = encoded.select("doc_ids", "symbols", "sizes", "training")
    for share, most in SHARES:
        before = -np.inf
        for _ in range(most):
            parts = texts.mapInArrow(partial(_learn, model=model, share=share), schema)
            found = parts.groupBy("place").agg(*(F.sum(x).alias(x) for x in columns)).toPandas()
            sums = np.zeros((SYMBOLS + 1 + STATES + 1, STATES))
            sums[found["place"].to_numpy(np.int64)] = found[columns].to_numpy(float)
            logs, n_tokens = sums[-1, :2]
            if not n_tokens:
                break
            model = _improved(sums[SYMBOLS], sums[SYMBOLS + 1 : -1], sums[:SYMBOLS].T)
            if logs / n_tokens - before < LEAST_GAIN:
                break
            before = logs / n_tokens
    return model


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            symbols, sizes = np.frombuffer(row["symbols"], "<u2"), np.array(row["sizes"])
            out = [row["doc_ids"], sizes, row["known"], row["word_logs"], log_likelihood(symbols, sizes, model) + row["class_logs"]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["doc_id", "n_tokens", "n_known", "word_logs", "logs"])


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """Train on the documents that training marks, and score all.

    documents: doc_id, unique, and text. A null text is empty and has only its end. Returns doc_id, n_tokens, n_known (tokens that occur
    in training), train_tokens, base_score (log10 probability if words were drawn singly) and score
    (that of the model). Words never seen share, in each class, the room of half an occurrence.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    taught = documents.where("training")
    folder = run_dir(spark, "language_model")
    parts = taught.select("text").mapInArrow(_count, "word long, kind long, n long")
    parts.groupBy("word").agg(F.min("kind").alias("kind"), F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary = learn_vocabulary(counts, taught.count())
    documents.mapInArrow(partial(_encode, vocabulary=vocabulary), ENCODED).write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.schema(ENCODED).parquet(f"{folder}/encoded")
    model = train(encoded)
    held = encoded.mapInArrow(
        partial(_score, model=model), "doc_id long, n_tokens long, n_known long, word_logs double, logs double"
    )
    rare = (
        documents.select("doc_id", "text")
        .mapInArrow(partial(_rare, vocabulary=vocabulary), "doc_id long, word long, times long")
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("doc_id")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("seen"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
        )
    )
    more = F.coalesce("rare_logs", F.lit(0.0))
    return held.join(rare, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("word_logs") + more - F.col("n_tokens") * vocabulary.size).alias("base_score"),
        (F.col("logs") + more).alias("score"),
    )
