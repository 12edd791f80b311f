"""Toxic documents by the terms they use, misspelled ones included, and how they use them.

The terms are learned from rated documents: words and stems that toxic texts hold far more often
than others. They form a trie, and its product with the Levenshtein automata of all terms is one
deterministic automaton. It reads a word once, letter by letter, and tells the nearest term
within a few edits, so all words of a batch are looked up together. What stands around a term
tells quotation from abuse, and a small logistic model turns the sum into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.texts import PLAIN, Words, add_columns

#: Rated documents to learn from, at most; chosen by a hash of their id.
SAMPLE = 6000
#: Terms, at most, and the letters of a stem. An end mark makes a term a whole word.
TERMS, STEM, END = 256, (4, 10), "$"
#: How far the log-likelihood must rise by giving a term a rate of its own in toxic texts. Chance
#: reaches 16 about once in ten million terms.
EVIDENCE = 16
#: Characters that can stand for a letter inside a word, as in sc*m.
MASKS = "*@$!#"
#: Characters on each side of a term that are searched for signs of quotation or abuse.
WINDOW = 60
QUOTES = re.compile("[\"“”„«»‘’]|(?<!\\w)'|'(?!\\w)")
#: Words that speak about a term, and words that address someone, in four languages.
MENTION = re.compile(r"\b(said|says|called|calls|quot\w+|word|term|wrote|insult\w*|slur\w*|sagte?|nannte|wort|zitat|dit|mot|appel\w+|dijo|palabra|llam\w+)\b", re.I)
ADDRESS = re.compile(r"\b(you|your|you're|du|dich|dein\w*|tu|toi|vous|tú|eres|usted\w*)\b|!", re.I)


def allowed_edits(term: str) -> int:
    """Wrong, missing or extra letters that a term may have after its first: one from five letters on."""
    return int(len(term.rstrip(END)) >= 5)


class TermAutomaton:
    """All ``terms`` within their allowed edits as one deterministic automaton.

    A state is the set of trie nodes that the letters so far can have led to, each with the
    fewest edits. ``found`` has a state's nearest term as edits * TERMS + its index."""

    NONE = 2 * TERMS

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        ends = {}
        for index, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            ends[node] = (index, allowed_edits(term))
        self.most = max(map(allowed_edits, terms), default=0)
        letters = sorted({x for term in terms for x in term} - {END})
        self.classes = np.zeros(1 << 16, np.int16)
        self.classes[[ord(x) for x in letters]] = np.arange(1, len(letters) + 1)
        self.end = len(letters) + 1
        number = {x: i for i, x in enumerate(letters, 1)} | {END: self.end}

        states, rows = {frozenset(): 0, frozenset({(0, 0)}): 1}, []
        queue = list(states)
        for state in queue:  # grows while new states are found
            here = dict(state)
            row = {}
            for letter in {"", END}.union(*(self.children[node] for node in here)):
                to = self._step(here, letter)
                if to not in states:
                    states[to] = len(states)
                    queue.append(to)
                row[letter] = states[to]
            rows.append(row)
        self.next = np.zeros((len(states), self.end + 1), np.int32)
        self.found = np.full(len(states), self.NONE, np.int32)
        for at, (state, row) in enumerate(zip(states, rows)):
            self.next[at] = row.pop("")
            self.next[at, self.end] = 0
            for letter, to in row.items():
                self.next[at, number[letter]] = to
            self.found[at] = min((e * TERMS + ends[n][0] for n, e in state if n in ends and e <= ends[n][1]), default=self.NONE)

    def _closed(self, nodes: dict[int, int]) -> frozenset:
        """Add what is reached by leaving out letters of a term."""
        queue = list(nodes.items())
        for node, edits in queue:
            for letter, child in self.children[node].items():
                if letter != END and edits < self.most and edits + 1 < nodes.get(child, self.most + 1):
                    nodes[child] = edits + 1
                    queue.append((child, edits + 1))
        return frozenset(nodes.items())

    def _step(self, nodes: dict[int, int], letter: str) -> frozenset:
        to: dict[int, int] = {}
        for node, edits in nodes.items():
            moves = [(node, edits + 1)] if node and letter != END else []  # an extra letter
            for own, child in self.children[node].items():
                if own == letter:
                    moves.append((child, edits))
                elif node and END not in (own, letter):
                    moves.append((child, edits + 1))
            for child, cost in moves:
                if cost <= self.most:
                    to[child] = min(cost, to.get(child, cost))
        return self._closed(to)

    def search(self, letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """``found`` for each word, given where it starts and ends in ``letters``."""
        best = np.full(len(start), self.NONE, np.int32)
        word, state, at = np.arange(len(start)), np.ones(len(start), np.int32), start.copy()
        while len(word):
            over = at >= end[word]
            letter = np.where(over, self.end, self.classes[letters[np.minimum(at, len(letters) - 1)]])
            state = self.next[state, letter]
            best[word] = np.minimum(best[word], self.found[state])
            on = (state > 0) & ~over
            word, state, at = word[on], state[on], at[on] + 1
        return best


@cache
def _folded() -> np.ndarray:
    """Each character's lower-case letter or digit, 0 for all others."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalnum() else 0 for i in range(1 << 16)], np.uint16)


def severity(before: str, after: str) -> float:
    """From 1 for a term used in abuse down to 0.2 for one quoted or spoken about."""
    around = before + " " + after
    quoting = 2 * bool(QUOTES.search(before) and QUOTES.search(after)) + bool(MENTION.search(around))
    return 1 - quoting / (quoting + bool(ADDRESS.search(around)) + 1) if quoting else 1.0


def find_terms(texts: pa.Array, automaton: TermAutomaton) -> tuple[np.ndarray, list[dict[int, list[float]]]]:
    """For each text its number of words, and how often each ``found`` value occurs, with the summed severity."""
    texts = [t or "" for t in texts.to_pylist()]
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    letters = np.where(codes < 1 << 16, _folded()[np.minimum(codes, (1 << 16) - 1)], 0)
    mask = np.flatnonzero(np.isin(codes, [ord(x) for x in MASKS]))
    mask = mask[(mask > 0) & (mask < len(codes) - 1)]
    mask = mask[(letters[mask - 1] > 0) & (letters[mask + 1] > 0)]
    letters[mask] = codes[mask]
    edge = np.diff((letters > 0).astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    doc = np.searchsorted(bounds, start, side="right") - 1
    found = automaton.search(letters, start, end)
    held: list[dict[int, list[float]]] = [{} for _ in texts]
    for word in np.flatnonzero(found < automaton.NONE):
        at = doc[word]
        text, first, last = texts[at], int(start[word] - bounds[at]), int(end[word] - bounds[at])
        entry = held[at].setdefault(int(found[word]), [0, 0.0])
        entry[0] += 1
        entry[1] += severity(text[max(first - WINDOW, 0) : first], text[last : last + WINDOW])
    return np.bincount(doc, minlength=len(texts)), held


def learn_terms(sample: DataFrame) -> list[str]:
    """Words and stems that set the toxic texts of ``sample`` (``text``, ``toxic``) apart."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    counted = sample.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    counted = counted.filter(F.length("word") >= STEM[0])
    totals = counted.agg(F.sum("bad"), F.sum("n")).first()
    if not totals[0]:
        return []
    bad_share = (totals[0] + 1) / (totals[1] - totals[0] + 1)
    stems = F.transform(F.sequence(F.lit(STEM[0]), F.least(F.length("word"), F.lit(STEM[1]))), lambda k: F.substring("word", 1, k))
    terms = counted.select(F.explode(F.array_append(stems, F.concat("word", F.lit(END)))).alias("term"), "bad", "n")
    terms = terms.groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).filter("bad > 1")
    factor = (F.col("bad") + 0.5) / (F.col("n") - F.col("bad") + 0.5) / bad_share
    terms = terms.withColumn("gain", F.round(F.col("bad") * (F.ln(factor) - 1 + 1 / factor), 6)).filter((factor > 1) & (F.col("gain") >= EVIDENCE))
    best = terms.orderBy(F.desc("gain"), F.desc(F.length("term")), "term").limit(16 * TERMS)
    chosen: list[str] = []
    for (term,) in best.select("term").collect():
        if len(chosen) < TERMS and not any(term.startswith(t.rstrip(END)) or t.startswith(term.rstrip(END)) for t in chosen):
            chosen.append(term)
    return chosen


@dataclass
class ToxicityModel:
    automaton: TermAutomaton
    weight: np.ndarray  # of each value of ``found``
    factors: np.ndarray  # of the features

    def features(self, n_words: np.ndarray, held: list[dict[int, list[float]]]) -> np.ndarray:
        """A constant, the weight of the terms found, and that weight in relation to the words."""
        total = np.array([sum(self.weight[code] * amount for code, (_, amount) in terms.items()) for terms in held])
        return np.stack([np.ones(len(held)), np.log1p(total), np.log1p(100 * total / (n_words + 20))], axis=1)

    def score(self, n_words: np.ndarray, held: list[dict[int, list[float]]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(n_words, held) @ self.factors, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps, the first feature (a constant) unpenalised but for a trace."""
    ridge = np.diag([1e-3, *[penalty] * (x.shape[1] - 1)])
    factors = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ factors)
        factors += step
        if np.abs(step).max() < 1e-6:
            break
    return factors


def learn_toxicity(docs: DataFrame, ratings: DataFrame) -> ToxicityModel:
    """Fit a model to documents (``doc_id``, ``text``) that ``ratings`` (``doc_id``, ``toxic`` 0 or 1) cover.

    At most ``SAMPLE`` ratings are used, their texts whole. Copies and near copies count once: a text
    is left out if its smallest hash of five words in a row is another's too. Null ids, ratings and texts don't
    count. Without toxic or without clean examples all documents get their share as score."""
    chosen = ratings.select("doc_id", F.col("toxic").cast("int")).filter("doc_id is not null and toxic in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", F.col("text").cast("string")).filter("text is not null").join(chosen, "doc_id")

    def smallest(texts: pa.Array) -> list:
        code, at = (words := Words(texts, PLAIN)).windows(5)
        least = np.full(len(texts), np.iinfo(np.uint64).max)
        np.minimum.at(least, words.doc[at], code)
        return [least.view(np.int64)]

    sample = add_columns(texts, "print_ long", smallest).dropDuplicates(["print_"]).select("text", "toxic").checkpoint()
    terms = learn_terms(sample)
    automaton = TermAutomaton(terms)

    def look(texts: pa.Array) -> list:
        n_words, held = find_terms(texts, automaton)
        rows = [[{"code": c, "n": int(n), "amount": a} for c, (n, a) in terms.items()] for terms in held]
        return [n_words, pa.array(rows, pa.list_(pa.struct([("code", pa.int32()), ("n", pa.int32()), ("amount", pa.float64())])))]

    seen = add_columns(sample, "n_words long, held array<struct<code:int,n:int,amount:double>>", look).drop("text").toArrow()
    toxic, n_words = (seen[c].to_numpy().astype(np.int64) for c in ("toxic", "n_words"))
    held = [{e["code"]: [e["n"], e["amount"]] for e in row} for row in seen["held"].to_pylist()]
    times = np.zeros((2, automaton.NONE))
    for label, row in zip(toxic, held):
        for code, (n, _) in row.items():
            times[label, code] += n
    size = np.array([n_words[toxic == label].sum() + 1 for label in (0, 1)])
    # a misspelled term counts half as much (in logarithms) as the term, until the sample tells more
    weight, prior = np.zeros((2, TERMS)), np.ones(TERMS)
    for edits, (clean, bad) in enumerate(times.reshape(2, 2, TERMS).transpose(1, 0, 2)):
        ratio = (bad + prior) / size[1] / ((clean + 1) / size[0]) if edits == 0 else (bad / size[1] * size[0] + prior) / (clean + 1)
        weight[edits] = np.clip(np.log(ratio), 0, 8)
        prior = np.exp(weight[edits] / 2)
    model = ToxicityModel(automaton, weight.ravel(), np.zeros(3))
    if len(toxic):
        model.factors = fit_logistic(model.features(n_words, held), toxic)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, and ``predicted``, 1 from ``limit`` on.

    Whole texts count. A null text is empty; an empty one has the score of a text without any term.
    Letters beyond the basic plane of Unicode separate words. Rows are judged one by one, so
    repeated ones get the same score. Input columns named like the new ones are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most TERMS terms, whatever the input

    def judge(texts: pa.Array) -> list:
        score = shared.value.score(*find_terms(texts, shared.value.automaton))
        return [score, (score >= limit).astype(np.int32)]

    return add_columns(docs, "score double, predicted int", judge)
