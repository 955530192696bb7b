"""Rules that reject documents unlike running text.

Two kinds of rule apply. Fixed limits reject very short documents and documents that repeat
themselves. For the rest, the shares of character classes, of common words and of kinds of words (with a letter, with digits only,
bare marks) are compared with those of each language, and a document far from all of them goes. Distances are Jensen-Shannon
distances (square root of the divergence in bits, 0 to 1).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.words import covered, hash_spans, mix, spans, steps, text_of, utf8, windows, words_of

#: The most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was on are as with be by this from at an or not he",
    "de": "der die und in das den von zu ist mit sich des auf für im ein nicht eine als auch es dem an er",
    "fr": "de la le et les des en un une est que dans pour qui du sur au il par ne pas plus se ce",
    "es": "de la que el en y a los del se las por un para con no una su al lo es como más o",
}
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
#: Distances are judged only in documents of this many words; shorter ones vary too much.
MIN_JUDGED_WORDS = 50
MAX_CHAR_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.42
MAX_KIND_DISTANCE = 0.2

SYMBOLS = b"#*$%&|<>"
#: Small letters, capitals, digits, sentence marks, white space, other ASCII, bytes of other characters.
CHAR_CLASSES = 7
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Words with a letter, those with digits but no letter, and all others.
WORD_KINDS = 3
HISTOGRAMS = "char_counts array<long>, word_counts array<long>, kind_counts array<long>"


def _classes() -> np.ndarray:
    out = np.full(256, 5)
    out[ord("a") : ord("z") + 1] = 0
    out[ord("A") : ord("Z") + 1] = 1
    out[ord("0") : ord("9") + 1] = 2
    out[list(b".,;:!?'\"()-")] = 3
    out[list(b" \t\n\v\f\r")] = 4
    out[128:] = 6
    return out


def _flags(held: bytes | range) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(held)] = True
    return out


def _common() -> np.ndarray:
    """Sorted hashes of all common words; the position is a word's place in the histogram."""
    held = sorted({word for words in COMMON_WORDS.values() for word in words.split()})
    return np.sort(words_of(pa.array(held)).hashes)


def _per_text(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of these ascending positions lie in each text."""
    return np.diff(np.searchsorted(starts, bounds))


def repeats(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of values that their text holds twice or more, and of those that it held before."""
    order = np.argsort(mix(values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
    value, owner = values[order], text[order]
    same = (value[1:] == value[:-1]) & (owner[1:] == owner[:-1])
    before, twice = np.zeros(len(values), bool), np.zeros(len(values), bool)
    before[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, before


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text: words, their characters, symbols, repeated lines and repeated words."""
    data, bounds = utf8(texts)
    words = words_of(texts)
    n = len(texts)
    chars = np.concatenate(([0], np.cumsum(_flags(range(0x80, 0xC0))[data] ^ True)))
    in_words = chars[words.ends] - chars[words.starts]
    sums = np.concatenate(([0], np.cumsum(in_words)))
    lines, ends = spans(data, bounds, ~_flags(b"\n"))
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, lines)
    lines, ends = lines[with_word], ends[with_word]
    line_text = text_of(lines, bounds)
    _, line_before = repeats(hash_spans(data, lines, ends), line_text)
    hashes, at = windows(words.hashes, words.bounds, REPEAT_WINDOW)
    twice, _ = repeats(hashes, text_of(at, words.bounds))
    repeated = np.concatenate(([0], np.cumsum(covered(len(words.hashes), at[twice], REPEAT_WINDOW))))
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(sums[words.bounds]),
        "n_symbols": _per_text(np.flatnonzero(_flags(SYMBOLS)[data]), bounds),
        "n_dup_lines": np.bincount(line_text[line_before], minlength=n),
        "n_repeat_words": np.diff(repeated[words.bounds]),
    }


def histograms(texts: pa.Array, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of character-class counts and of common-word counts (last: all other words)."""
    data, bounds = utf8(texts)
    n = len(texts)
    kind = _classes()[data]
    chars = np.stack([_per_text(np.flatnonzero(kind == k), bounds) for k in range(CHAR_CLASSES)], 1)
    marks = bytes(x for x in range(128) if not chr(x).isalnum())
    words = words_of(texts, separators=marks, fold_case=True)
    place = np.searchsorted(common, words.hashes)
    place[common[np.minimum(place, len(common) - 1)] != words.hashes] = len(common)
    owner = np.repeat(np.arange(n), np.diff(words.bounds))
    size = len(common) + 1
    return chars, np.bincount(owner * size + place, minlength=n * size).reshape(n, size)


def word_kinds(texts: pa.Array) -> np.ndarray:
    """Rows of counts by kind of word."""
    data, _ = utf8(texts)
    words = words_of(texts)

    def hold(kinds: list[int]) -> np.ndarray:
        seen = np.concatenate(([0], np.cumsum(np.isin(_classes(), kinds)[data])))
        return seen[words.ends] > seen[words.starts]

    kind = np.where(hold([0, 1, 6]), 0, np.where(hold([2]), 1, 2))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    return np.bincount(owner * WORD_KINDS + kind, minlength=len(texts) * WORD_KINDS).reshape(len(texts), WORD_KINDS)


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts from a reference; 0 where a row is empty."""
    total = counts.sum(1, keepdims=True)
    p = counts / np.maximum(total, 1)
    q = reference / max(reference.sum(), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(1)
    return np.where(total[:, 0] > 0, np.sqrt(np.maximum(left + right, 0) / 2), 0.0)


def _base_failed(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    common, sums = _common(), {}
    for batch in steps(batches):
        chars, words = histograms(batch.column("text"), common)
        counts = (chars, words, word_kinds(batch.column("text")))
        langs = np.asarray(batch.column("lang").to_pylist(), object)
        judged = words.sum(1) >= MIN_JUDGED_WORDS
        for lang in COMMON_WORDS:
            held = judged & (langs == lang)
            old = sums.get(lang, (0, 0, 0))
            sums[lang] = tuple(a + b[held].sum(0) for a, b in zip(old, counts, strict=True))
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums)), *(pa.array([x[k].tolist() for x in sums.values()]) for k in range(3))],
            ["lang", "char_counts", "word_counts", "kind_counts"],
        )


def learn_references(documents: DataFrame) -> list[tuple[list[int], list[int], list[int]]]:
    """Histograms of each language of COMMON_WORDS, summed over all documents that carry its code.

    One row per language reaches the driver. Languages without a document of
    MIN_JUDGED_WORDS words have no reference.
    """
    held = documents.select("text", F.col("lang").cast("string").alias("lang"))
    parts = held.mapInArrow(_add_up, f"lang string, {HISTOGRAMS}")
    sums = (
        parts.select("lang", F.posexplode(F.concat("char_counts", "word_counts", "kind_counts")).alias("place", "n"))
        .groupBy("lang", "place")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("counts"))
    )
    rows = [[x["n"] for x in row["counts"]] for row in sums.orderBy("lang").collect()]
    return [(row[:CHAR_CLASSES], row[CHAR_CLASSES:-WORD_KINDS], row[-WORD_KINDS:]) for row in rows if sum(row)]


def _judge(batches: Iterator[pa.RecordBatch], references: list) -> Iterator[pa.RecordBatch]:
    common = _common()
    for batch in steps(batches):
        texts = batch.column("text")
        out = measure(texts)
        chars, words = histograms(texts, common)
        far = [np.zeros(len(texts))] * 3
        if references:
            far = [
                np.min([distance(counts, np.asarray(reference[k])) for reference in references], 0)
                for k, counts in enumerate((chars, words, word_kinds(texts)))
            ]
        out["base_failed"] = _base_failed(out["n_words"], out["n_repeat_words"])
        limits = (MAX_CHAR_DISTANCE, MAX_WORD_DISTANCE, MAX_KIND_DISTANCE)
        unlike = (out["n_words"] >= MIN_JUDGED_WORDS) & np.any([x > limit for x, limit in zip(far, limits, strict=True)], 0)
        out |= {"kept": ~out["base_failed"] & ~unlike, "char_distance": far[0], "word_distance": far[1], "kind_distance": far[2]}
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, out.values())], ["doc_id", *out])


def judge_documents(documents: DataFrame, references: list | None = None) -> DataFrame:
    """Measure every document and say whether it is kept.

    documents: doc_id, text and, to learn references, lang; other columns are ignored.
    references: from learn_references; learned from these documents when not given.
    Returns doc_id, the counts of MEASURES, base_failed, kept, char_distance, word_distance, kind_distance.
    A null text counts as empty; it has no words and fails. Repeated rows are judged each. With no
    reference only the fixed limits apply.
    """
    if references is None:
        references = learn_references(documents)
    return documents.select("doc_id", "text").mapInArrow(
        partial(_judge, references=references),
        f"doc_id long, {MEASURES}, base_failed boolean, kept boolean, char_distance double, word_distance double, kind_distance double",
    )
