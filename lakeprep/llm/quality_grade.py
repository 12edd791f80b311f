"""Grade documents by ordinal regression on graded ratings.

A cumulative-link model: one weight for each hashed word gives a document's score, and
ordered thresholds cut the score's logistic curve into grades. The expected grade ranks
documents; the probability of the top grades selects them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeprep.llm.line_quality import Lines
from lakeprep.llm.ratings import rated_sample
from lakeprep.llm.texts import PLAIN, Words, add_columns, mix, steps

BUCKETS = 1 << 22


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) for each distinct word of each text, in lower case and without ASCII
    punctuation, and for five levels of its shares of symbols, boilerplate-like and echoing lines."""
    import pandas as pd

    words = Words(texts, PLAIN)
    key = mix(words.hash ^ mix(words.doc.astype(np.uint64)))
    once = ~pd.Series(key).duplicated().to_numpy()
    lines = Lines(texts)
    weight = np.maximum(np.bincount(lines.doc, lines.words, minlength=len(texts)), 1)
    doc, code = [words.doc[once]], [words.hash[once]]
    for k in range(lines.features.shape[1]):
        share = np.bincount(lines.doc, lines.words * lines.features[:, k], minlength=len(texts)) / weight
        doc.append(np.arange(len(texts)))
        code.append(mix(np.ceil(4 * share).astype(np.uint64) + np.uint64(1000 * (k + 1))))
    return np.concatenate(doc), (np.concatenate(code) % np.uint64(BUCKETS)).astype(np.int64)


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    """``weights`` by bucket; ``cuts``: rising thresholds between neighbouring grades."""

    weights: np.ndarray
    cuts: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability of a grade over 0, over 1, ..."""
        doc, bucket = hashed_features(texts)
        score = np.bincount(doc, self.weights[bucket], minlength=len(texts))
        return _curve(score[:, None] - self.cuts)


def fit_grades(texts: pa.Array, grade: np.ndarray, grades: int, rounds: int = 250, seen_in: int = 4, penalty: float = 1e-4) -> GradeModel:
    """Maximum likelihood with a small penalty on the weights, each grade counting alike.

    Buckets seen in fewer than ``seen_in`` texts keep no weight. Without texts, every grade
    is as likely as any other."""
    weights = np.zeros(BUCKETS, np.float32)
    cuts = np.log(np.arange(1, grades) / np.arange(grades - 1, 0, -1))
    if not len(texts):
        return GradeModel(weights, cuts)
    found, before = [], 0
    for part in steps(pa.record_batch([texts], ["text"])):
        doc, bucket = hashed_features(part.column("text"))
        found.append((doc + before, bucket))
        before += part.num_rows
    doc, bucket = (np.concatenate(x) for x in zip(*found))
    used = np.bincount(bucket, minlength=BUCKETS) >= seen_in
    doc, bucket = doc[used[bucket]], bucket[used[bucket]]
    kinds, feature = np.unique(bucket, return_inverse=True)
    balance = 1 / np.bincount(grade, minlength=grades)[grade] / len(set(grade.tolist()))
    w, params = np.zeros(len(kinds)), np.append(cuts[:1], np.log(np.maximum(np.diff(cuts), 0.1)))
    mean, square = np.zeros(len(w) + len(params)), np.zeros(len(w) + len(params))
    for t in range(1, rounds + 1):
        cuts = np.cumsum(np.append(params[0], np.exp(params[1:])))
        score = np.bincount(doc, w[feature], minlength=len(texts))
        edge = np.concatenate([[-np.inf], cuts, [np.inf]])
        low, high = _curve(edge[grade] - score), _curve(edge[grade + 1] - score)
        low[grade == 0], high[grade == grades - 1] = 0, 1
        chance = np.maximum(high - low, 1e-9)
        slope = balance * (high + low - 1)
        by_cut = np.bincount(grade, balance * high * (1 - high) / chance, minlength=grades)[:-1]
        by_cut -= np.bincount(grade, balance * low * (1 - low) / chance, minlength=grades)[1:]
        later = np.cumsum(by_cut[::-1])[::-1]
        by_param = np.append(later[0], later[1:] * np.exp(params[1:]))
        g = np.append(np.bincount(feature, slope[doc], minlength=len(w)) - penalty * w, by_param)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        step = 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-6)
        w, params = w + step[: len(w)], params + step[len(w) :]
    weights[kinds] = w
    return GradeModel(weights, np.cumsum(np.append(params[0], np.exp(params[1:]))))


def learn_grades(docs: DataFrame, ratings: DataFrame, grades: int, per_grade: int = 3000) -> GradeModel:
    """Fit on at most ``per_grade`` rated documents of each grade (``doc_id``, ``grade``)."""
    sample = rated_sample(docs, ratings, grades, per_grade)
    return fit_grades(sample["text"].combine_chunks(), sample["grade"].to_numpy().astype(np.int64), grades)


def grade_documents(docs: DataFrame, model: GradeModel, least_chance: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``top_chance`` (probability of the highest grade) and ``kept``
    (``top_chance`` is at least ``least_chance``) to every document.

    A null or blank text is graded by its lack of words, like any other. Repeated rows get
    equal grades; an input column named like one of these is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 16 MB, whatever the input

    def compute(texts: pa.Array) -> list:
        above = shared.value.above(texts)
        return [above.sum(axis=1), above[:, -1], above[:, -1] >= least_chance]

    return add_columns(docs, "expected_grade double, top_chance double, kept boolean", compute)
