"""Keep documents that are mostly content, line by line.

A linear-chain conditional random field labels each line with words as content or
boilerplate: features of the line vote, and neighbouring lines tend to share a label. The
best label sequence of a document comes from Viterbi decoding. A document stays when enough
of its words lie in content lines and it passes two plain rules on length and repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeprep.llm.ratings import rated_sample
from lakeprep.llm.texts import Words, add_columns, hash_spans, mix

SYMBOLS = b"#*$%&|<>"
COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


def _one_of(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL = _one_of(SYMBOLS)
_UPPER, _LETTER = _one_of(bytes(range(65, 91))), _one_of(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
_DIGIT, _STOP, _EXTENDS = _one_of(b"0123456789"), _one_of(b".!?:;\"')"), _one_of(bytes(range(128, 192)))


class Lines:
    """The lines with a word of a batch of texts, their features, and counts of each text."""

    def __init__(self, texts: pa.Array):
        import pandas as pd

        words = Words(texts)
        data, bounds = words.data, words.bounds
        total = lambda flags, at: np.diff(np.append(0, np.cumsum(flags))[at])
        self.n_words = words.per_text().astype(np.int64)
        self.word_chars = total(~words.space & ~_EXTENDS[data], bounds)
        self.n_symbols = total(_SYMBOL[data], bounds)
        code, at = words.windows(5)
        twice = pd.Series(mix(code ^ mix(words.doc[at].astype(np.uint64)))).duplicated(keep=False).to_numpy()
        cover = np.bincount(at[twice], minlength=len(words) + 5) - np.bincount(at[twice] + 5, minlength=len(words) + 5)[: len(words) + 5]
        self.n_repeat_words = words.per_text(np.cumsum(cover)[: len(words)] > 0).astype(np.int64)

        start = np.union1d(bounds[:-1][bounds[:-1] < len(data)], np.flatnonzero(data == 10) + 1)
        start = start[start < len(data)]
        line_of_word = np.searchsorted(start, words.start, side="right") - 1
        count = np.bincount(line_of_word, minlength=len(start))
        with_word = count > 0
        self.words = count[with_word]
        self.doc = np.searchsorted(bounds, start[with_word], side="right") - 1
        key = hash_spans(data, start, data == 10)[with_word]
        repeated = pd.Series(mix(key ^ mix(self.doc.astype(np.uint64)))).duplicated().to_numpy()
        self.n_dup_lines = np.bincount(self.doc, repeated, minlength=len(bounds) - 1).astype(np.int64)

        share = lambda flags, of: total(flags, np.append(start, len(data)))[with_word] / np.maximum(of, 1)
        size = share(~words.space, 1)
        letters = share(_LETTER[data], 1)
        echo = np.append(False, (words.hash[1:] == words.hash[:-1]) & (line_of_word[1:] == line_of_word[:-1]))[: len(words)]
        echo = np.bincount(line_of_word, echo, minlength=len(start))[with_word] / self.words
        last = np.zeros(len(start), np.int64)
        last[line_of_word] = words.end - 1
        symbol, upper = share(_SYMBOL[data], size), share(_UPPER[data], letters)
        self.features = np.stack(
            [
                np.ones(len(self.words)),
                self.words < 3,
                self.words > 5,
                symbol > 0.02,
                symbol > 0.1,
                upper > 0.3,
                upper > 0.7,
                share(_DIGIT[data], size) > 0.3,
                letters / np.maximum(size, 1) < 0.7,
                echo > 0.1,
                echo > 0.5,
                _STOP[data[last[with_word]]] if len(self.words) else np.zeros(0),
                repeated,
            ],
            axis=1,
        ).astype(float)

    def by_step(self) -> list[np.ndarray]:
        """For k = 0, 1, ...: the k-th line of each text that has one, the longest text first."""
        count = np.bincount(self.doc, minlength=1)
        order = np.argsort(-count, kind="stable")
        first, sizes = (np.cumsum(count) - count)[order], count[order]
        longer = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        return [first[:n] + k for k, n in enumerate(longer)]


@dataclass
class LineModel:
    """Log-odds weights of the features for content, and what a label gains after another:
    ``follow[a, b]`` for b after a (0: boilerplate, 1: content)."""

    weights: np.ndarray
    follow: np.ndarray

    def emissions(self, lines: Lines) -> np.ndarray:
        score = lines.features @ self.weights
        return np.stack([-score / 2, score / 2], axis=1)

    def decode(self, lines: Lines) -> np.ndarray:
        """The most likely labels of each text's lines (Viterbi), all texts side by side."""
        score, steps = self.emissions(lines), lines.by_step()
        came = np.zeros(score.shape, np.int8)
        for before, here in zip(steps, steps[1:]):
            path = score[before[: len(here)], :, None] + self.follow
            came[here] = path.argmax(axis=1)
            score[here] += path.max(axis=1)
        label = score.argmax(axis=1)
        for before, here in reversed(list(zip(steps, steps[1:]))):
            label[before[: len(here)]] = came[here, label[here]]
        return label


def fit_line_model(texts: pa.Array, is_content: np.ndarray, rounds: int = 60, content_weight: float = 0.8) -> LineModel:
    """Fit by gradient ascent on the likelihood, taking a text's rating for each of its lines.

    Poor texts hold plain lines too, so lines of good texts get ``content_weight`` of the
    total weight: a line without a mark against it is then content.
    Without both kinds of texts there is nothing to tell apart: then every line is content."""
    lines = Lines(texts)
    model = LineModel(np.zeros(lines.features.shape[1]), np.zeros((2, 2)))
    if len(set(is_content[lines.doc].tolist())) < 2:
        model.weights[0] = 1.0
        return model
    gold, steps = is_content[lines.doc].astype(int), lines.by_step()
    pairs = [(a[: len(b)], b) for a, b in zip(steps, steps[1:])]
    seen = np.zeros((2, 2))
    for a, b in pairs:
        np.add.at(seen, (gold[a], gold[b]), 1)
    balance = np.where(gold == 1, content_weight / gold.mean(), (1 - content_weight) / (1 - gold.mean()))
    speed = [np.zeros_like(model.weights), np.zeros((2, 2))]
    for _ in range(rounds):
        ahead = model.emissions(lines)
        back = np.zeros_like(ahead)
        own = ahead.copy()
        for a, b in pairs:
            path = ahead[a, :, None] + model.follow
            ahead[b] += np.logaddexp(path[:, 0], path[:, 1])
        expected = np.zeros((2, 2))
        for a, b in reversed(pairs):
            path = model.follow + (own[b] + back[b])[:, None, :]
            back[a] = np.logaddexp(path[:, :, 0], path[:, :, 1])
            both = ahead[a, :, None] + path
            both -= both.max(axis=(1, 2), keepdims=True)
            chance = np.exp(both)
            expected += (chance / chance.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        content = 1 / (1 + np.exp(np.clip((ahead + back) @ [1, -1], -50, 50)))
        step = [
            lines.features.T @ (balance * (gold - content)) / len(gold) - 0.001 * model.weights,
            (seen - expected) / len(gold) - 0.01 * model.follow,
        ]
        speed = [0.9 * v + g for v, g in zip(speed, step)]
        model.weights, model.follow = model.weights + speed[0], model.follow + speed[1]
    return model


def learn_line_model(docs: DataFrame, ratings: DataFrame, per_grade: int = 1000) -> LineModel:
    """Fit on at most ``per_grade`` documents rated 0 (poor) and as many rated 1 (good)."""
    sample = rated_sample(docs, ratings, 2, per_grade)
    return fit_line_model(sample["text"].combine_chunks(), sample["grade"].to_numpy() == 1)


def judge_lines(docs: DataFrame, model: LineModel, least_share: float = 0.5) -> DataFrame:
    """Add counts and the verdict ``kept`` to every document.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that repeat an earlier one), ``n_repeat_words`` (words
    in runs of five that occur twice or more), ``base_failed`` (under 10 words, or over 20 %
    repeated words), ``content_share`` (words in content lines; 0 without words), ``kept``.
    A null or blank text has no words and isn't kept. Repeated rows get equal verdicts; an
    input column named like one of these is replaced.
    """

    def compute(texts: pa.Array) -> list:
        lines = Lines(texts)
        n = lines.n_words
        content = np.bincount(lines.doc, lines.words * model.decode(lines), minlength=len(n))
        share = content / np.maximum(n, 1)
        failed = (n < 10) | (100 * lines.n_repeat_words > 20 * n)
        return [n, lines.word_chars, lines.n_symbols, lines.n_dup_lines, lines.n_repeat_words, failed, share, ~failed & (share >= least_share)]

    return add_columns(docs, COLUMNS, compute)
