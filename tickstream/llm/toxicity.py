"""Toxicity of documents, learned from document labels and located in sentences.

A document is a bag of sentences. Each sentence has a probability of being toxic, a logistic
function of its words, and a document is toxic if any sentence is (noisy-or). Labels of whole
documents are thus enough to train the sentence scores, which then show the passages at fault.
Sentences without a weighted word add nothing, however many a document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.words import hash_spans, steps, utf8, words_of

#: Labelled documents that training takes at most, those whose ids hash lowest.
MAX_TRAINING_DOCUMENTS = 16_000
#: Features share this many weights, by hash.
N_WEIGHTS = 1 << 20
#: A word has a feature of its own and one for each of these prefixes (bytes), which compounds and inflections share.
PREFIXES = (4, 6)
#: A feature needs to occur in this many training documents to have a weight.
MIN_DOCUMENTS = 4
#: Documents of either class that each feature is assumed to have had before training.
PRIOR_DOCUMENTS = 3.0
#: A feature's log odds must reach this, and so many standard errors.
MIN_LOG_ODDS = 2.0
DOUBTS = 2.5
#: Training ends when CHECKED_STEPS steps lower the mean loss of a document by less than LEAST_GAIN, or after MAX_STEPS.
CHECKED_STEPS = 100
LEAST_GAIN = 1e-4
MAX_STEPS = 2000
STEP_SIZE = 0.1
DECAY = 1e-5

SENTENCE_ENDS = b".!?\n"
_MARKS = bytes(x for x in range(128) if not chr(x).isalnum())
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
OUTPUT = "doc_id long, score double, offending array<struct<text: string, score: double>>"


class SentenceModel(NamedTuple):
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """The sentences with words of several texts."""

    features: np.ndarray
    """Weight indices, as many for each word."""
    firsts: np.ndarray
    """Where each sentence's features begin."""
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    """The text of each sentence."""


def sentences_of(texts: pa.Array) -> Sentences:
    data, _ = utf8(texts)
    words = words_of(texts, separators=_MARKS, fold_case=True)
    closing = np.zeros(256, bool)
    closing[list(SENTENCE_ENDS)] = True
    place = np.searchsorted(np.flatnonzero(closing[data]), words.starts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1 if len(first) else first
    folded = _FOLDED[data]
    forms = [words.hashes, *(hash_spans(folded, words.starts, np.minimum(words.ends, words.starts + n)) + np.uint64(n) for n in PREFIXES)]
    features = (np.stack(forms, 1) % np.uint64(N_WEIGHTS)).astype(np.int32).ravel()
    return Sentences(features, first * len(forms), words.starts[first], words.ends[last], owner[first])


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(first) else np.zeros(0)


def _log_odds(bias: float, sums: np.ndarray) -> np.ndarray:
    """Log odds of sentences by the sums of their weights; those without any can't be toxic."""
    return np.where(sums > 0, bias + sums, -np.inf)


def first_weights(counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Log odds of each feature, 0 for all but those that toxic documents clearly have more often.

    counts: clean and toxic documents with each feature; documents: all clean and toxic ones.
    """
    in_clean, in_toxic = counts
    share = (documents[1] + 0.5) / (documents.sum() + 1)
    odds = (in_toxic + PRIOR_DOCUMENTS * share) / (in_clean + PRIOR_DOCUMENTS * (1 - share)) * (1 - share) / share
    doubt = np.sqrt(1 / (in_toxic + 0.5) + 1 / (in_clean + 0.5))
    usable = (in_clean + in_toxic >= MIN_DOCUMENTS) & (np.log(odds) > np.maximum(MIN_LOG_ODDS, DOUBTS * doubt))
    return np.where(usable, np.log(odds), 0)


def train(weights: np.ndarray, features: np.ndarray, place: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> SentenceModel:
    """Fit sentence scores to the labels (0 or 1) of the documents that own the sentences.

    Weights follow the gradient of the noisy-or likelihood until it settles; those that begin at 0 stay there. features
    hold the others only, and place the sentence of each.
    """
    usable, features = np.unique(features, return_inverse=True)
    held, place = np.unique(place, return_inverse=True)
    owner, trained, bias = owner[held], weights[usable], -6.0
    past, past_bias, before = np.full(len(usable), 1e-8), 1e-8, np.inf
    toxic = labels[owner] == 1
    for step in range(MAX_STEPS):
        z = _log_odds(bias, np.bincount(place, trained[features], len(owner)))
        clean = np.bincount(owner, np.logaddexp(0, z), len(labels))
        if step % CHECKED_STEPS == 0:
            loss = np.where(labels == 1, -np.log(np.maximum(-np.expm1(-clean), 1e-9)), clean).mean()
            if before - loss < LEAST_GAIN:
                break
            before = loss
        clean = clean[owner]
        pull = np.where(toxic, -1 / np.maximum(np.expm1(np.minimum(clean, 500)), 1e-9), 1.0) / (1 + np.exp(-np.clip(z, -500, 500)))
        slope = np.bincount(features, pull[place], len(usable)) / len(labels) + DECAY * trained
        past += slope**2
        trained = np.maximum(trained - STEP_SIZE * slope / np.sqrt(past), 0)
        slope = pull.sum() / len(labels)
        past_bias += slope**2
        bias -= STEP_SIZE * slope / past_bias**0.5
    weights = np.zeros(N_WEIGHTS, np.float32)
    weights[usable] = trained
    return SentenceModel(weights, float(bias))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clean and toxic documents with each feature; the feature N_WEIGHTS counts all documents."""
    counts = np.zeros((2, N_WEIGHTS + 1), np.int64)
    for batch in steps(batches):
        found, labels = sentences_of(batch.column("text")), batch.column("label").to_numpy()
        owner = np.repeat(found.owner, np.diff(np.append(found.firsts, len(found.features))))
        pairs = np.unique(owner * N_WEIGHTS + found.features)
        for label in (0, 1):
            counts[label, :-1] += np.bincount(pairs[labels[pairs // N_WEIGHTS] == label] % N_WEIGHTS, minlength=N_WEIGHTS)
            counts[label, -1] += (labels == label).sum()
    held = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, counts[:, held])], ["feature", "clean", "toxic"])


def _usable_features(batches: Iterator[pa.RecordBatch], usable: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's features with a weight, and how many of them each of its sentences has."""
    for batch in steps(batches):
        found = sentences_of(batch.column("text"))
        place = np.repeat(np.arange(len(found.firsts)), np.diff(np.append(found.firsts, len(found.features))))
        held = np.isin(found.features, usable)
        words, sizes = found.features[held], np.bincount(place[held], minlength=len(found.firsts)).astype(np.int32)
        first = np.searchsorted(found.owner, np.arange(batch.num_rows + 1))
        at = np.append(0, np.cumsum(sizes))[first]
        parts = [[x[a:b].tobytes() for a, b in zip(ends, ends[1:])] for x, ends in ((words, at), (sizes, first))]
        yield pa.RecordBatch.from_arrays([batch.column("label"), *(pa.array(x, pa.binary()) for x in parts)], ["label", "words", "sizes"])


def fit(documents: DataFrame, labels: DataFrame, label: str) -> SentenceModel:
    """Train on at most MAX_TRAINING_DOCUMENTS labelled documents.

    Spark counts the documents with each feature; of the texts, only features with a weight reach the driver.
    documents: doc_id, text. labels: doc_id and the 0/1 column label; null labels are left out.
    Without a toxic label no word has a weight, and all sentences score 0.
    """
    held = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    sample = held.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_TRAINING_DOCUMENTS)
    taught = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
    partial_counts = taught.mapInArrow(_count, "feature long, clean long, toxic long")
    found = partial_counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, N_WEIGHTS + 1))
    counts[:, found["feature"].to_numpy()] = [found["clean"].to_numpy(), found["toxic"].to_numpy()]
    weights = first_weights(counts[:, :-1], counts[:, -1])
    usable = np.flatnonzero(weights).astype(np.int32)
    rows = taught.mapInArrow(partial(_usable_features, usable=usable), "label int, words binary, sizes binary").collect()
    rows = sorted((bytes(row["words"]), bytes(row["sizes"]), row["label"]) for row in rows)
    sizes = [np.frombuffer(x, np.int32) for _, x, _ in rows]
    flat = np.concatenate(sizes) if rows else np.zeros(0, np.int32)
    if not flat.any():
        return SentenceModel(np.zeros(N_WEIGHTS, np.float32), -20.0)
    return train(
        weights,
        np.frombuffer(b"".join(x for x, _, _ in rows), np.int32),
        np.repeat(np.arange(len(flat)), flat),
        np.repeat(np.arange(len(rows)), [len(x) for x in sizes]),
        np.array([x for _, _, x in rows]),
    )


def _score(batches: Iterator[pa.RecordBatch], model: SentenceModel, least: float) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        texts = batch.column("text")
        data, _ = utf8(texts)
        found = sentences_of(texts)
        z = _log_odds(model.bias, _sums(model.weights[found.features].astype(np.float64), found.firsts))
        scores = -np.expm1(-np.bincount(found.owner, np.logaddexp(0, z), len(texts)).astype(float))
        alone = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        offending = [[] for _ in range(len(texts))]
        for k in np.flatnonzero(alone >= least):
            text = data[found.starts[k] : found.ends[k]].tobytes().decode()
            offending[found.owner[k]].append({"text": text, "score": float(alone[k])})
        kind = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(scores), pa.array(offending, kind)], ["doc_id", "score", "offending"]
        )


def score(documents: DataFrame, model: SentenceModel, least: float = 0.5) -> DataFrame:
    """Score every document (0 to 1) and quote its sentences that score at least least.

    Only the text counts. Null and texts without a word have no sentence and score 0.
    """
    return documents.select("doc_id", "text").mapInArrow(partial(_score, model=model, least=least), OUTPUT)
