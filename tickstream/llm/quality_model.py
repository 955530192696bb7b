"""A quality classifier over document statistics.

Each class of documents is a normal distribution over transformed statistics of a text, with a
covariance of its own that is shrunk towards its diagonal. Spark sums up means and covariances over
all labelled documents; a score compares the two log densities, from Cholesky factors that are
computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.quality_rules import _common, histograms, measure
from tickstream.llm.words import steps

STATISTICS = [
    "words", "word_length", "capitals", "digits", "marks", "spaces", "other_ascii", "non_ascii",
    "symbols", "common_words", "repeated_lines", "repeated_words",
]
#: Share of the diagonal in each class covariance.
SHRINKAGE = 0.1
#: Added to each variance, so that a statistic that never varies in a class stays usable.
LEAST_VARIANCE = 0.05


class NormalClass(NamedTuple):
    """One class: its share of the labelled documents, its mean and the factor of its covariance."""

    log_share: float
    mean: np.ndarray
    inverse_factor: np.ndarray
    """Inverse of the covariance's lower Cholesky factor."""
    half_log_det: float


def statistics(texts: pa.Array, common: np.ndarray) -> np.ndarray:
    """A row of STATISTICS for each text: logarithms of sizes and of smoothed shares."""
    counts = measure(texts)
    chars, words = histograms(texts, common)
    size = chars.sum(1)
    share = lambda part, whole: np.log((part + 0.5) / (whole + 10.0))
    n = counts["n_words"]
    return np.stack(
        [
            np.log1p(n),
            np.log1p(counts["word_chars"] / np.maximum(n, 1)),
            *(share(chars[:, k], size) for k in range(1, 7)),
            share(counts["n_symbols"], size),
            share(words[:, :-1].sum(1), words.sum(1)),
            share(counts["n_dup_lines"], n),
            share(counts["n_repeat_words"], n),
        ],
        1,
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    common = _common()
    for batch in steps(batches):
        rows = statistics(batch.column("text"), common)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", *STATISTICS])


def fit(documents: DataFrame, labels: DataFrame, label: str) -> dict[int, NormalClass]:
    """Learn the classes 0 and 1 from every labelled document.

    documents: doc_id, text. labels: doc_id and the 0/1 column label; null labels are left out.
    Two rows reach the driver. A class without documents is missing from the result.
    """
    held = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    found = documents.select("doc_id", "text").mapInArrow(_measure, _SCHEMA).join(held, "doc_id")
    pairs = [(a, b) for a in range(len(STATISTICS)) for b in range(a + 1)]
    sums = found.groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*(F.avg(x) for x in STATISTICS)).alias("mean"),
        F.array(*(F.covar_pop(STATISTICS[a], STATISTICS[b]) for a, b in pairs)).alias("spread"),
    )
    rows = sums.collect()
    total = sum(row["n"] for row in rows)
    out = {}
    for row in rows:
        spread = np.zeros((len(STATISTICS),) * 2)
        for (a, b), value in zip(pairs, row["spread"], strict=True):
            spread[a, b] = spread[b, a] = value
        diagonal = np.diag(np.diag(spread))
        spread = (1 - SHRINKAGE) * spread + SHRINKAGE * diagonal + LEAST_VARIANCE * np.eye(len(spread))
        factor = np.linalg.cholesky(spread)
        out[int(row["label"])] = NormalClass(
            float(np.log(row["n"] / total)), np.asarray(row["mean"]), np.linalg.inv(factor), float(np.log(np.diag(factor)).sum())
        )
    return out


_SCHEMA = "doc_id long, " + ", ".join(f"{x} double" for x in STATISTICS)


def probability(rows: np.ndarray, classes: dict[int, NormalClass]) -> np.ndarray:
    """Probability of class 1 for each row of statistics; the only class learned has all of it."""
    if len(classes) < 2:
        return np.full(len(rows), 1.0 if 1 in classes else 0.0 if classes else 0.5)
    density = {}
    for label, x in classes.items():
        away = (rows - x.mean) @ x.inverse_factor.T
        density[label] = x.log_share - x.half_log_det - 0.5 * (away**2).sum(1)
    return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _score(batches: Iterator[pa.RecordBatch], classes: dict[int, NormalClass]) -> Iterator[pa.RecordBatch]:
    common = _common()
    for batch in steps(batches):
        scores = probability(statistics(batch.column("text"), common), classes)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])


def score(documents: DataFrame, classes: dict[int, NormalClass]) -> DataFrame:
    """doc_id and score (0 to 1) of every document; only its text counts, null as an empty one."""
    return documents.select("doc_id", "text").mapInArrow(partial(_score, classes=classes), "doc_id long, score double")
