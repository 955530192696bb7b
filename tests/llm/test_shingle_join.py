"""The shingle join against a comparison of all pairs. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tickstream.llm import shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()


def texts():
    chance = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    base = [chance.choice(words) for _ in range(200)]

    def edited(text, n):
        text = list(text)
        for _ in range(n):
            text[chance.randrange(len(text))] = f"new{chance.randrange(10**6)}"
        return " ".join(text)

    # A large group of near copies around the limit, chains of edits, and pages that share half of their text.
    out = [edited(base, chance.randrange(8)) for _ in range(150)]
    chain = " ".join(chance.choice(words) for _ in range(150))
    for _ in range(12):
        out.append(chain)
        chain = edited(chain.split(), 2)
    out += [" ".join(base[:100] + [chance.choice(words) for _ in range(100)]) for _ in range(40)]
    # Equal shingles in another number or order, short texts, upper case, and texts without words.
    out += ["a b c", "A b C", "a b", "a b a b a b a b", "b a b a b a b a", "a", "É a", "é a", None, "", " \n\t", "x" * 50_000]
    return out + out[:5] + [" ".join(base) + "\n"] * 30


@pytest.fixture(scope="module")
def held(spark):
    rows = [(3 * k + 1, text, "clash", None) for k, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, place string, group int").repartition(7)


@pytest.mark.parametrize("frequent", [shingle_join.FREQUENT, 2])
def test_components_of_all_pairs(held, monkeypatch, frequent):
    monkeypatch.setattr(shingle_join, "FREQUENT", frequent)
    sets = {3 * k + 1: shingles(text) for k, text in enumerate(texts())}
    component = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 90 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {k: low if x == high else x for k, x in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.link_documents(held).collect()}
    assert got == {k: (len(sets[k]), component[k]) for k in sets}


def test_empty_table(held):
    assert shingle_join.link_documents(held.limit(0)).count() == 0
