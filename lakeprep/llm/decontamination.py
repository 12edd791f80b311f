"""Find benchmark items inside training documents.

The items form an inverted index with BM25 weights. Every passage of every document is a
query against it, and block-max WAND retrieves all items that score above a threshold: it
skips items, and blocks of them, whose upper bounds can't reach it. A hit counts as a leak
when the passage also holds most of the item's question and of its answer, word for word.

A passage is two neighbouring stretches of a document, each as long as the longest item, so
an item that a document quotes lies whole in one passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.texts import PLAIN, Words, add_columns

K1, B = 1.2, 0.75
BLOCK = 16
#: Stretches of the index with one upper bound per term each, checked for all passages at once.
RANGES = 128
#: Bytes of items in one index; more items make several, used one after the other.
INDEX_BYTES = 16 << 20


def plain_words(texts: pa.Array) -> Words:
    """Words in lower case, without ASCII punctuation."""
    return Words(pc.utf8_lower(pc.fill_null(texts, "")), PLAIN)


def grams(words: np.ndarray, n: int = 3) -> set[tuple[int, ...]]:
    """Runs of n words (of all words if there are fewer)."""
    own = words.tolist()
    return {tuple(own[i : i + n]) for i in range(max(1, len(own) - n + 1))} if own else set()


def overlap(part: set, words: set) -> float:
    """The share of ``part`` that lies in ``words``; 1 if there is nothing to find."""
    return len(part & words) / len(part) if part else 1.0


class ItemIndex:
    """An inverted index of items (``item_id``, ``question``, ``answer``).

    A posting's weight is the term's BM25 contribution divided by what the item gets from
    all its own terms: a passage that holds the whole item scores 1."""

    def __init__(self, items: pa.Table):
        question, answer = (plain_words(items[c].combine_chunks()) for c in ("question", "answer"))
        split = lambda w: np.split(w.hash, np.cumsum(w.per_text())[:-1]) if len(items) else []
        both = [x for x in zip(items["item_id"].to_pylist(), split(question), split(answer)) if len(x[1]) + len(x[2])]
        # items that share their commonest word (mostly a language) and are about as long lie together: bounds are tight
        known, uses = np.unique(np.concatenate([question.hash, answer.hash]), return_counts=True)
        usual = lambda w: max(zip(uses[np.searchsorted(known, w)].tolist(), w.tolist()))
        both.sort(key=lambda x: (usual(np.concatenate(x[1:])), len(x[1]) + len(x[2])))
        self.ids = [x[0] for x in both]
        self.parts = [(grams(q), grams(a)) for _, q, a in both]
        size = np.array([len(q) + len(a) for _, q, a in both], np.int64)
        self.longest = int(size.max(initial=1))
        word = np.concatenate([np.concatenate(x[1:]) for x in both]) if both else np.zeros(0, np.uint64)
        self.terms, term = np.unique(word, return_inverse=True)
        pair, times = np.unique(term * max(len(both), 1) + np.repeat(np.arange(len(both)), size), return_counts=True)
        term, item = np.divmod(pair, max(len(both), 1))
        held_by = np.bincount(term, minlength=len(self.terms))
        rare = np.log1p((len(both) - held_by + 0.5) / (held_by + 0.5))
        weight = rare[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * size[item] / max(size.mean(), 1) if len(size) else 1))
        weight /= np.bincount(item, weight, minlength=len(both))[item]
        # each term's greatest weight in each range that has it: ranges and weights of all terms in a row
        place = term * RANGES + item * RANGES // max(len(both), 1)
        self.range_of = np.unique(place)
        self.most = np.zeros(len(self.range_of))
        np.maximum.at(self.most, np.searchsorted(self.range_of, place), weight)
        term_of, self.range_of = np.divmod(self.range_of, RANGES)
        self.ranges = np.bincount(term_of, minlength=len(self.terms))
        at = np.append(0, np.cumsum(held_by))
        self.postings = []
        for i in range(len(self.terms)):
            items_, weights = item[at[i] : at[i + 1]].tolist(), weight[at[i] : at[i + 1]].tolist()
            blocks = [(items_[min(k + BLOCK, len(items_)) - 1], max(weights[k : k + BLOCK])) for k in range(0, len(items_), BLOCK)]
            self.postings.append((items_, weights, blocks, max(weights)))

    def search(self, terms: list[int], least: float) -> Iterator[tuple[int, float]]:
        """All items whose weights for ``terms`` add up to ``least`` or more (block-max WAND)."""
        lists = [[self.postings[t], 0] for t in terms]
        current = lambda x: x[0][0][x[1]]
        while lists:
            lists.sort(key=current)
            bound, pivot = 0.0, None
            for k, x in enumerate(lists):
                bound += x[0][3]
                if bound >= least:
                    pivot = k
                    break
            if pivot is None:
                return
            item = current(lists[pivot])
            while pivot + 1 < len(lists) and current(lists[pivot + 1]) == item:
                pivot += 1
            bound, block_end = 0.0, None
            for postings, at in lists[: pivot + 1]:
                block = at // BLOCK
                while block < len(postings[2]) and postings[2][block][0] < item:
                    block += 1
                if block < len(postings[2]):
                    bound += postings[2][block][1]
                    block_end = postings[2][block][0] if block_end is None else min(block_end, postings[2][block][0])
            if bound >= least:
                to = item
                if current(lists[0]) == item:
                    score = sum(x[0][1][x[1]] for x in lists[: pivot + 1])
                    if score >= least:
                        yield item, score
                    to = item + 1
            else:  # nothing up to the end of the nearest block, or to the next list, can reach it
                to = max(item, block_end if block_end is not None else item) + 1
                if pivot + 1 < len(lists):
                    to = min(to, max(current(lists[pivot + 1]), item + 1))
            for x in lists[: pivot + 1]:
                while x[1] < len(x[0][0]) and x[0][0][x[1]] < to:
                    x[1] += 1
            lists = [x for x in lists if x[1] < len(x[0][0])]

    def leaks(self, texts: pa.Array, least_score: float, least_overlap: float) -> list[dict[int, tuple[float, float, float]]]:
        """For each text, the items it leaks: item -> (score, question overlap, answer overlap)."""
        found: list[dict] = [{} for _ in range(len(texts))]
        words = plain_words(texts)
        if not len(self.terms) or not len(words):
            return found
        count = words.per_text()
        first = np.cumsum(count) - count
        cells = -(-count // self.longest)
        cell_of_text = np.cumsum(cells) - cells
        term = np.minimum(np.searchsorted(self.terms, words.hash), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[term] == words.hash)
        doc = words.doc[known]
        cell = cell_of_text[doc] + (known - first[doc]) // self.longest
        cell, term = np.divmod(np.unique(cell * len(self.terms) + term[known]), len(self.terms))
        each = self.ranges[term]
        place = np.repeat((np.cumsum(self.ranges) - self.ranges)[term] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        bound = np.bincount(np.repeat(cell, each) * RANGES + self.range_of[place], self.most[place], minlength=(int(cells.sum()) + 1) * RANGES).reshape(-1, RANGES)
        text_of_cell = np.append(np.repeat(np.arange(len(texts)), cells), -1)
        follows = text_of_cell[1:] == text_of_cell[:-1]
        for c in np.flatnonzero((bound[:-1] + bound[1:] * follows[:, None]).max(axis=1) >= least_score).tolist():
            last = c + 1 + bool(follows[c])
            here = sorted(set(term[np.searchsorted(cell, c) : np.searchsorted(cell, last)].tolist()))
            text, runs = int(text_of_cell[c]), None
            for item, score in self.search(here, least_score):
                if runs is None:
                    at = first[text] + (c - cell_of_text[text]) * self.longest
                    own = words.hash[at : min(at + (last - c) * self.longest, first[text] + count[text])].tolist()
                    runs = {tuple(own[i : i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1)}
                question, answer = (overlap(p, runs) for p in self.parts[item])
                if min(question, answer) >= least_overlap and score > found[text].get(item, (0,))[0]:
                    found[text][item] = (score, question, answer)
        return found


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of bounded size that hold all ``items`` with a word between them."""
    items = items.select("item_id", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("question", "answer")))
    size = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    for k in range(parts):
        yield ItemIndex(items.filter(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == k).toArrow())


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = 0.6, least_overlap: float = 0.7) -> DataFrame:
    """One row for each document and benchmark item that it leaks.

    ``items`` has ``item_id``, ``question`` and ``answer`` (null or empty: none). Returns the
    columns of ``docs`` but for ``text``, then ``item_id``, ``score`` (0 to 1: the part of the
    item's BM25 weight that the best passage holds), ``question_overlap`` and
    ``answer_overlap`` (shares of their three-word runs). Letter case and punctuation don't
    matter. A null or blank text leaks nothing, an item without a word can't be leaked,
    repeated rows are reported alike, and input columns named like the new ones are replaced."""
    item_type = items.schema["item_id"].dataType.simpleString()
    hit = f"item_id {item_type}, score double, question_overlap double, answer_overlap double"

    def leaks_in(index: ItemIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)  # INDEX_BYTES of items at most

        def compute(texts: pa.Array) -> list:
            own = shared.value
            rows = own.leaks(texts, least_score, least_overlap)
            flat = [(own.ids[i], *x) for found in rows for i, x in found.items()]
            kinds = [pa.int32() if item_type == "int" else pa.int64() if item_type == "bigint" else pa.string(), *[pa.float64()] * 3]
            names = ["item_id", "score", "question_overlap", "answer_overlap"]
            values = pa.StructArray.from_arrays([pa.array([x[k] for x in flat], kinds[k]) for k in range(4)], names)
            return [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(x) for x in rows])), pa.int32()), values)]

        return add_columns(docs, f"leaks_ array<struct<{hit.replace(' ', ':').replace(',:', ',')}>>", compute)

    new = {"text", "leaks_", "item_id", "score", "question_overlap", "answer_overlap"}
    others = [c for c in docs.columns if c.lower() not in new]
    return reduce(DataFrame.union, (leaks_in(x).select(*others, F.inline("leaks_")) for x in item_indexes(items)))


def drop_leaking(docs: DataFrame, items: DataFrame, least_score: float = 0.6, least_overlap: float = 0.7) -> DataFrame:
    """``docs`` without the documents that leak an item; see ``find_leaks``."""
    columns = docs.columns
    for index in item_indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def compute(texts: pa.Array, shared=shared) -> list:
            return [np.array([len(x) for x in shared.value.leaks(texts, least_score, least_overlap)], np.int64)]

        docs = add_columns(docs, "leaks_ long", compute).filter("leaks_ = 0").select(*columns)
    return docs
