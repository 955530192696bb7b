"""The whole pipeline over small tables with odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tickstream.llm import byte_pairs

RANDOM = random.Random(3)
VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "né", "ra", "su", "ti") for b in ("n", "st", "ter", "ver", "x", "", "dol", "m")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, word string"


def lines(n: int) -> str:
    return "\n".join(" ".join(RANDOM.choice(VOCABULARY) for _ in range(12)) for _ in range(n))


def run(spark, folder, texts, items):
    rows = [(k, text, None if k % 4 == 3 else "en", None, None, "clash", None) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    ids = corpus_pipeline.run(spark, str(folder))
    return {row["doc_id"]: bytes(row["decoded"]).decode() for row in byte_pairs.decode(ids).collect()}


def test_each_stage_takes_effect(spark, tmp_path):
    first, passage, question = lines(30), lines(5), lines(2)
    before, after = lines(10), lines(10)
    texts = [
        first, None, "", "too short", first, first.replace("\n", " also\n", 1), lines(8) + "\n" + passage,
        f"{before}\n{passage}\n{after}", f"{lines(4)}\n{question}\n{lines(4)}", " | ".join(lines(10).split()),
    ]
    found = run(spark, tmp_path, texts, [("q", question), (None, None), ("e", "")])
    assert found == {0: first, 6: texts[6], 7: f"{before}\n\n{after}"}


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == {}
