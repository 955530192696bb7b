"""Counts of the language model against brute force, and word hashes. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickstream.llm import language_model, repeated_passages, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    chance = random.Random(8)
    held = [f"W{k}é" for k in range(60)]
    out = [" ".join(chance.choices(held, range(60, 0, -1), k=chance.randrange(40))) for _ in range(150)]
    return out + [None, "", " \n", "Never seen, never heard", "x" * 3000, " ".join(held * 400)] + out[:3]


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or "")), None]


def test_counts_and_base_scores(spark):
    table = spark.createDataFrame([(k, x, "clash") for k, x in enumerate(texts())], "doc_id long, text string, score string")
    training = F.col("doc_id") % 4 != 1
    found = {r.doc_id: r for r in language_model.score_documents(table.repartition(5), training).collect()}
    counts = Counter(t for k, x in enumerate(texts()) if k % 4 != 1 for t in tokens(x))
    total = sum(counts.values())
    for k, text in enumerate(texts()):
        held, r = tokens(text), found[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(held), sum(counts[t] > 0 for t in held), total)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in held)
        assert r.base_score == pytest.approx(base, abs=1e-6) and r.score < 0
    # Another order of the input, in other partitions, gives the same model.
    again = language_model.score_documents(table.orderBy(F.desc("doc_id")).repartition(2), training).collect()
    assert all(r.score == pytest.approx(found[r.doc_id].score, rel=1e-6) for r in again)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_documents(none, F.lit(True)).count() == 0


def test_long_words_of_two_letters_differ(spark):
    # The Thue-Morse sequence and its opposite, whose sums of powers are equal modulo 2^64.
    a = "".join("ab"[bin(k).count("1") % 2] for k in range(2048))
    b = a.translate(str.maketrans("ab", "ba"))
    held = words.words_of(pa.array([f"{a} {b} {a.upper()}"]), fold_case=True).hashes
    assert held[0] != held[1] and held[0] == held[2]
    rest = " ".join(f"w{k}" for k in range(12))
    table = spark.createDataFrame([(1, f"{a} {rest}"), (2, f"{b} {rest}")], "doc_id long, text string")
    assert {r.n_removed for r in repeated_passages.remove_repeated_passages(table).collect()} == {0}
    assert np.array_equal(held, words.words_of(pa.array([f"{a} {b} {a}"])).hashes)
