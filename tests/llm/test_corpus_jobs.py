"""Corpus operators against brute force on small tables with odd rows. All texts are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tickstream.llm import byte_pairs, chat, contamination, language_model, near_duplicates, quality_model
from tickstream.llm import quality_rules, repeated_passages, token_files, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = random.Random(5)
VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "né", "ßu", "ra") for b in ("n", "st", "ter", "ver", "x", "")]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) + RANDOM.choice(["", "", "", ",", ".\n"]) for _ in range(n))


LONG = prose(400)
SHARED = " ".join(f"shared{k}" for k in range(60))
TEXTS = [
    LONG, LONG, LONG.replace("kan", "kan kan", 1), None, "", " \n\t ", "one", "one two three", "one two three",
    prose(30) + " " + SHARED + " " + prose(30), SHARED, SHARED + " " + SHARED, prose(5000), "x" * 30_000,
    "same line\nsame line\nsame line\n" * 9, "A\x1c\x85b  c\u00a0d <|endof|> 1234 don't!", prose(200), prose(13), "###$$$ " * 40,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(10 * k, text, None if k % 5 == 0 else "en", "clash", 1) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, hashes string, kept int").repartition(3).cache()


def by_id(rows):
    return {row["doc_id"]: row for row in rows.collect()}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert near_duplicates.find_classes(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert quality_rules.judge_documents(none).count() == 0
    assert contamination.find_items(none, items).count() == 0
    assert {x["n_hit"] for x in contamination.find_items(documents, items).collect()} == {0}
    assert {x["score"] < 0.01 for x in toxicity.score(documents, toxicity.fit(documents, labels, "toxic")).collect()} == {True}
    assert {x["score"] for x in quality_model.score(documents, quality_model.fit(documents, labels, "toxic")).collect()} == {0.5}


def test_repeated_passages(documents):
    found = by_id(repeated_passages.remove_repeated_passages(documents))
    words = {10 * k: WORD.findall(text or "") for k, text in enumerate(TEXTS)}
    first: dict = {}
    for doc_id, held in words.items():
        for k in range(len(held) - 12):
            first.setdefault(tuple(held[k : k + 13]), doc_id)
    for doc_id, held in words.items():
        gone = {k + j for k in range(len(held) - 12) if first[tuple(held[k : k + 13])] < doc_id for j in range(13)}
        row = found[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(held), len(gone))
        assert row["kept"] == " ".join(x for k, x in enumerate(held) if k not in gone)


def test_cut_texts_keep_their_layout(spark):
    passage = "\n".join(f"p{k}" for k in range(20))
    rows = [(1, f"\n{passage} x"), (2, f"ä b\n\n{passage}\n  c\td \n"), (3, passage), (4, f"{passage} e {passage}\n"), (5, None), (6, " a\n b ")]
    found = by_id(repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), layout=True))
    assert [found[k]["kept"] for k in range(1, 7)] == [rows[0][1], "ä b\n\n\n  c\td \n", "", " e \n", "", " a\n b "]
    assert [found[k]["n_removed"] for k in range(1, 7)] == [0, 20, 20, 40, 0, 0]


def test_near_duplicates(documents, monkeypatch):
    expected = {0: 0, 10: 0, 20: 0, 80: 70, 100: 100, 110: 110}
    for part in (near_duplicates.PART, 1):
        monkeypatch.setattr(near_duplicates, "PART", part)
        found = {k: row["class_id"] for k, row in by_id(near_duplicates.find_classes(documents)).items()}
        assert len(found) == len(TEXTS)
        assert {k: found[k] for k in expected} == expected
        assert all(found[k] == k for k in (30, 40, 50, 60, 90, 120, 160))


def test_near_duplicates_of_linked_documents(spark, monkeypatch):
    """Of four edited copies, 0-1, 1-3 and 2-3 are alike. No such link between documents that meet is lost."""
    rows = []
    for k in range(0, 240, 4):
        words = [f"w{k}x{n}" for n in range(300)]
        edit = lambda held, at: held[:at] + [f"{x}new" for x in held[at : at + 21]] + held[at + 21 :]
        second = edit(words, 40)
        rows += [(k + n, " ".join(x)) for n, x in enumerate((edit(second, 120), second, edit(words, 200), words))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    idf = near_duplicates.inverse_frequencies(table)
    sketches = near_duplicates._sketch(iter(table.toArrow().to_batches()), idf)
    bands = {row["doc_id"]: set(row["bands"]) for batch in sketches for row in batch.to_pylist()}
    links = [(k + a, k + b) for k in range(0, 240, 4) for a, b in ((0, 1), (1, 3), (2, 3)) if bands[k + a] & bands[k + b]]
    assert len(links) > 150
    for part in (near_duplicates.PART, 1):
        monkeypatch.setattr(near_duplicates, "PART", part)
        found = {k: row["class_id"] for k, row in by_id(near_duplicates.find_classes(table)).items()}
        assert [x for x in links if found[x[0]] != found[x[1]]] == []


def test_quality_rules(documents):
    found = by_id(quality_rules.judge_documents(documents))
    for k, text in enumerate(TEXTS):
        text, row = text or "", found[10 * k]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        count = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        twice = {k + j for k in range(len(words) - 7) if count[tuple(words[k : k + 8])] > 1 for j in range(8)}
        measured = [row[x] for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        assert measured == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)]
        assert row["base_failed"] == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
    assert not found[180]["kept"]


def test_text_cut_up_by_symbols_is_rejected(spark):
    """The same made-up prose is kept as it is, and not with a bar after every second word."""
    words = prose(200).split()
    cut = " | ".join(" ".join(words[k : k + 2]) for k in range(0, 200, 2))
    # Prices with a sign of currency are no such symbols, and a short text is not judged by its distances.
    priced = " ".join([*words[:60], *("for $5",) * 4, *words[60:70]])
    rows = [(1, " ".join(words)), (2, cut), (3, priced), (4, "one | two | " + " ".join(words[:25]))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    taught = spark.createDataFrame([(k, prose(300), "en") for k in range(20)], "doc_id long, text string, lang string")
    found = by_id(quality_rules.judge_documents(texts, quality_rules.learn_references(taught)))
    assert found[2]["kind_distance"] > quality_rules.MAX_KIND_DISTANCE > found[3]["kind_distance"]
    assert {k: row["kept"] for k, row in found.items()} == {1: True, 2: False, 3: True, 4: True}


@pytest.mark.parametrize("broadcast_bytes", [contamination.BROADCAST_BYTES, -1])
def test_contamination(spark, documents, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", broadcast_bytes)
    items = spark.createDataFrame([(1, " ".join(LONG.split()[50:80])), (2, "ONE two, three"), (3, None), (4, "..."), (None, "one"), (5, SHARED)], "item_id long, text string")
    found = by_id(contamination.find_items(documents, items))
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    windows: dict = {}
    for item_id, text in items.where("item_id IS NOT NULL").collect():
        words = cut(text)
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item_id)
    for k, text in enumerate(TEXTS):
        words, hit, item_ids = cut(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(words) - size + 1):
                if held := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    item_ids |= held
        row = found[10 * k]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(words), len(hit), sorted(item_ids))


def test_byte_pairs(documents):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode(documents)
    found, texts = by_id(encoded), by_id(byte_pairs.decode(encoded))
    for k, text in enumerate(TEXTS):
        assert found[10 * k]["ids"] == library.encode_ordinary(text or "")
        assert bytes(texts[10 * k]["decoded"]).decode() == (text or "")


def test_token_files(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    token_files.write(documents, f"{tmp_path}/tokens")
    found, start = by_id(token_files.read(spark, f"{tmp_path}/tokens")), 0
    for k, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (found[10 * k]["start"], found[10 * k]["ids"]) == (start, ids)
        start += len(ids)
    assert token_files.read(spark, f"{tmp_path}/tokens", 70).collect() == [found[70]]


def test_chats(spark):
    turns = [
        (1, 0, "user", "hi <|/|> <\\|"), (1, 1, "assistant", "<|user|>\nno"), (2, 0, "assistant", None), (2, 0, "assistant", None),
        (3, None, None, "x"), (3, 1, "a|>b", ""),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {row["conv_id"]: row for row in chat.digest_chats(chat.format_chats(table)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id in (1, 2, 3):
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        row = found[conv_id]
        assert (row["n_turns"], row["turns_sha256"]) == (len(own), digest("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), digest(learned))
    assert [found[k]["in_order"] for k in (1, 2, 3)] == [True, False, False]


def test_forward_recursion_is_exact():
    """The probabilities of all sequences of one length add up to 1, and match a sum over all paths."""
    random = np.random.default_rng(1)
    states, n = 3, 4
    rows = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(random.random(shape))
    model = language_model.Model(rows(states), rows(states, states), rows(states, n).T)
    every = np.array([[a, b, c] for a in range(n) for b in range(n) for c in range(n)])
    logs = language_model.log_likelihood(every.ravel(), np.full(len(every), 3), model)
    assert np.isclose((10.0**logs).sum(), 1)
    paths = [(i, j, k) for i in range(states) for j in range(states) for k in range(states)]
    chance = lambda s, p: model.start[p[0]] * model.emit[s[0], p[0]] * model.move[p[0], p[1]] * model.emit[s[1], p[1]] * model.move[p[1], p[2]] * model.emit[s[2], p[2]]
    assert np.allclose(10.0**logs, [sum(chance(s, p) for p in paths) for s in every])


def test_learned_scores_on_held_out_documents(spark):
    """Insults and symbol noise, planted in made-up prose, are told apart on documents outside of training."""
    rows = []
    for k in range(600):
        toxic, good = int(k % 4 == 0), int(k % 3 != 0)
        text = prose(60) + (" you snorfling dolt. " if toxic else " you kind friend. ") + prose(20)
        rows.append((k, text if good else re.sub(r"(\w) ", r"\1### ", text), toxic, good))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, good int")
    taught = table.where("doc_id < 450")
    for label, module in (("toxic", toxicity), ("good", quality_model)):
        scores = by_id(module.score(table, module.fit(table, taught, label)))
        right = [(scores[row[0]]["score"] >= 0.5) == bool(row[2 if label == "toxic" else 3]) for row in rows[450:]]
        assert np.mean(right) > 0.97
    from pyspark.sql import functions as F

    scores = language_model.score_documents(table, F.col("doc_id") < 450).where("doc_id >= 450").collect()
    assert np.mean([row["score"] > row["base_score"] for row in scores]) > 0.9


def test_long_clean_documents_are_not_toxic(spark):
    """Made-up insults are learned; 10,000 harmless sentences don't add up to one."""
    rows = [(k, prose(60) + (" you snorfling dolt. " if k % 4 == 0 else " you kind friend. "), int(k % 4 == 0)) for k in range(400)]
    model = toxicity.fit(*(spark.createDataFrame(rows, "doc_id long, text string, toxic int"),) * 2, "toxic")
    calm = "The kind gardener waters a quiet garden. " * 10_000
    texts = spark.createDataFrame([(1, calm), (2, calm + "You snorfling dolt.")], "doc_id long, text string")
    scores = by_id(toxicity.score(texts, model))
    assert scores[1]["score"] < 0.5 < scores[2]["score"]
