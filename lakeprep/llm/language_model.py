"""Score documents with a bigram model whose counts live in Bloom filters.

Counts of words and word pairs are gathered over all training documents. Each count is
rounded to a level on a scale that grows by a quarter a step, and an n-gram of level q is
entered q times in a Bloom filter, once with each level up to q. A reader finds the count
again by probing for level 1, 2, ... until one is missing.

One filter goes to every worker: it has all words and, as far as they fit, the frequent
pairs. All pairs, however rare, are in filters of their own, one for each range of pairs.
There are as many ranges as the texts need, and what the first filter lacks is sent to them.

Next to the model's score each document gets an exact add-one unigram score, as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.texts import LOWER, Words, add_columns, mix, steps

#: Pairs may fill the workers' filter up to so many bits (32 MB), with about BITS_EACH for each entry.
MOST_BITS, BITS_EACH, PROBES = 1 << 28, 12, 5
BLOCK_CELLS = 64
#: Words whose exact counts go to every worker; rarer ones are looked up with a join.
COMMON_WORDS = 1 << 20
#: While counting: tokens that a task gathers before it sends them on, and bytes of text whose
#: n-grams of one size make up a range.
HELD_TOKENS, RANGE_BYTES = 1 << 22, 1 << 24
#: The end of a text, as a word.
END = mix(np.array([0x656E64], np.uint64))

#: The least count of each level: 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, ...
LEAST = [1]
while LEAST[-1] < 1 << 62:
    LEAST.append(max(LEAST[-1] + 1, LEAST[-1] * 5 // 4))
LEAST = np.array(LEAST, np.int64)
#: The count that stands for each level; 0 for level 0.
MIDDLE = np.append(0, np.sqrt(LEAST[:-1].astype(float) * (LEAST[1:] - 1)))


def level_of(count: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEAST, count, side="right")


def word_key(word: np.ndarray) -> np.ndarray:
    return mix(word ^ np.uint64(0x77))


def pair_code(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Half of the first word's hash, then half of the second's."""
    return (before >> np.uint64(32) << np.uint64(32)) | (word >> np.uint64(32))


def pair_key(code: np.ndarray) -> np.ndarray:
    return mix(code ^ np.uint64(0x7070))


def cell_and_bits(key: np.ndarray, level: int, blocks: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The 64-bit cell of each (key, level) and the places of its bits in there. The key alone
    decides the block of cells. With all bits in one cell, a probe reads memory once."""
    code = mix(key + np.uint64(0x9E37 * level))
    places = [(code >> np.uint64(6 * k)) & np.uint64(63) for k in range(PROBES + 1)]
    return ((key & np.uint64(blocks - 1)) * np.uint64(BLOCK_CELLS) + places[-1]).view(np.int64), places[:-1]


def blocks_for(bits: float) -> int:
    """The number of blocks, a power of two, of a filter of about so many bits."""
    return 1 << max(4, int(bits / (64 * BLOCK_CELLS)).bit_length() - 1)


def fill(key: np.ndarray, n: np.ndarray, blocks: int, shard: int = 0, shards: int = 1) -> bytes:
    """The cells of a filter, or of one of its ``shards``, with the counts ``n`` of its keys."""
    level = level_of(n)
    size = blocks * BLOCK_CELLS // shards
    bits = np.zeros(size * 64, bool)
    for q in range(1, level.max() + 1):
        cell, places = cell_and_bits(key[level >= q], q, blocks)
        for place in places:
            bits[(cell - shard * size) * 64 + place.view(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass
class CountFilter:
    """``cells`` of 64 bits; ``tokens`` and ``words``: all and distinct ones in training;
    ``least``: pairs with this count or more are all there."""

    cells: np.ndarray
    blocks: int
    tokens: int = 0
    words: int = 0
    least: int = 1

    def counts(self, key: np.ndarray) -> np.ndarray:
        """The count of each key, to within its level; 0 if it isn't there."""
        level, left, q = np.zeros(len(key), np.int64), np.arange(len(key)), 1
        while len(left):
            cell, places = cell_and_bits(key, q, self.blocks)
            bits = np.bitwise_or.reduce([np.uint64(1) << place for place in places])
            there = np.flatnonzero(self.cells[cell] & bits == bits)
            left, key = left[there], key[there]
            level[left] = q
            q += 1
        return MIDDLE[level]


def token_stream(words: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and one end after them: (text, hash)."""
    doc = np.concatenate([words.doc, np.arange(texts)])
    order = np.argsort(doc, kind="stable")
    return doc[order], np.concatenate([words.hash, np.repeat(END, texts)])[order]


def add_up(code: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each code once with the sum of its ``n`` (null: 1 each), in the order of its spread
    bits, and those bits."""
    spread = mix(code)
    order = np.argsort(spread)
    spread = spread[order]
    first = np.flatnonzero(np.append(True, spread[1:] != spread[:-1])[: len(code)])
    total = np.diff(np.append(first, len(code))) if n is None else np.add.reduceat(n[order], first, dtype=np.int64)
    return code[order[first]], total, spread[first]


def cut(x: np.ndarray, first: np.ndarray) -> pa.Array:
    """The bytes of ``x`` in pieces, each from one index in ``first`` to the next."""
    offsets = np.append(first, len(x)) * x.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(x)]).cast(pa.binary())


def range_of(spread: np.ndarray, bits: int) -> np.ndarray:
    return (spread >> np.uint64(64 - bits)).astype(np.int64)


def first_of_each(x: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, x[1:] != x[:-1])[: len(x)])


def count_ngrams(texts: DataFrame) -> tuple[DataFrame, int]:
    """(``size``, ``code``, ``n``, ``cells``): how often each word (size 1) occurs, and each pair
    of words (size 2) that occurs twice or more. A row of size 0 has the filter of all pairs in
    the range ``code``. Also returns how many bits of a spread code tell its range.

    Most pairs occur once, so a shuffled row for each would be the bulk of the work. Tasks
    send arrays instead, one for each range of spread codes. The number of ranges grows with
    the texts, so a range stays small, and a frequent n-gram is one entry of each array."""
    size_of_texts = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(8, (size_of_texts // RANGE_BYTES).bit_length())

    def send(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for size, codes in enumerate(zip(*held), 1):
            code, n, spread = add_up(np.concatenate(codes))
            part = range_of(spread, bits)
            first = first_of_each(part)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), size, np.int8)), pa.array(part[first]), cut(code, first), cut(n.astype(np.int32), first)], names=["size", "part", "codes", "counts"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0
        for part in (part for batch in batches for part in steps(batch)):
            _, token = token_stream(Words(part.column("text"), LOWER), part.num_rows)
            held.append((token, pair_code(np.append(END, token[:-1]), token)))
            tokens += len(token)
            if tokens >= HELD_TOKENS:
                yield from send(held)
                held, tokens = [], 0
        if held:
            yield from send(held)

    def merge(group: pa.Table) -> pa.Table:
        size = group["size"][0].as_py()
        joined = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind)
        code, n, _ = add_up(joined("codes", np.uint64), joined("counts", np.int32))
        often = n >= size
        rows = pa.table({"size": np.full(often.sum(), size, np.int8), "code": code[often].view(np.int64), "n": n[often], "cells": pa.nulls(often.sum(), pa.binary())})
        if size == 1:
            return rows
        cells = fill(pair_key(code), n, blocks_for(1.5 * BITS_EACH * level_of(n).sum()))
        return pa.concat_tables([rows, pa.table({"size": np.zeros(1, np.int8), "code": group["part"][:1].combine_chunks(), "n": np.zeros(1, np.int64), "cells": pa.array([cells], pa.binary())})])

    sent = texts.mapInArrow(count, "size tinyint, part long, codes binary, counts binary")
    return sent.groupBy("size", "part").applyInArrow(merge, "size tinyint, code long, n long, cells binary"), bits


def least_count(histogram: list[tuple[int, int]], entries: int, least: int) -> int:
    """The smallest count from ``least`` on for which all n-grams that have it or more fit
    into so many entries; ``histogram``: (count, number of n-grams)."""
    for n, number in sorted(histogram, reverse=True):
        entries -= int(level_of(np.array([n]))[0]) * number
        if entries < 0:
            return n + 1
    return least


def build_filter(words: DataFrame, pairs: DataFrame) -> CountFilter:
    """Enter the counts of all ``words``, and of as many of the ``pairs`` (seen twice or more)
    as fit, the most frequent first."""
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    seen = lambda counts: [(r[0], r[1]) for r in counts.groupBy(F.least("n", F.lit(10_000))).count().collect()]  # 10,000 rows at most
    entries = lambda histogram, least: sum(int(level_of(np.array([n]))[0]) * k for n, k in histogram if n >= least)
    of_words, histogram = entries(seen(words), 1), seen(pairs)
    least = least_count(histogram, max(0, MOST_BITS // BITS_EACH - of_words), 2)
    need = 1.5 * BITS_EACH * np.array([of_words, of_words + entries(histogram, least)])
    blocks = blocks_for(min(max(MOST_BITS, need[0]), need[1]))
    shards = min(64, blocks)

    def place(key_of):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                key = key_of(batch.column("code").to_numpy().view(np.uint64))
                shard = (key & np.uint64(blocks - 1)).astype(np.int64) * shards // blocks
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(key.view(np.int64)), batch.column("n")], names=["shard", "key", "n"])

        return run

    def fill_shard(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        cells = fill(group["key"].to_numpy().view(np.uint64), group["n"].to_numpy(), blocks, shard, shards)
        return pa.table({"shard": [shard], "bits": pa.array([cells], pa.binary())})

    kinds = ((words, word_key), (pairs.filter(F.col("n") >= least), pair_key))
    keyed = reduce(DataFrame.union, (rows.select("code", "n").mapInArrow(place(key_of), "shard long, key long, n long") for rows, key_of in kinds))
    cells = np.zeros(blocks * BLOCK_CELLS, "<u8")
    for r in keyed.groupBy("shard").applyInArrow(fill_shard, "shard long, bits binary").toLocalIterator():
        cells[r["shard"] * len(cells) // shards :][: len(cells) // shards] = np.frombuffer(r["bits"], "<u8")
    return CountFilter(cells, blocks, int(tokens), int(distinct), least)


def log_chances(model: CountFilter, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """log10 of each token's probability after the one before it; each text ends with ``END``,
    which also stands before the first word of a text.

    With c counts, N tokens and V words: p(w) = (c(w) + 1) / (N + V + 1), and
    p(w | h) = p(w) / 2 + c(h w) / (2 c(h)), or p(w) if h is unknown. Over all words this adds
    up to 1, but for the rounding of counts.

    Pairs of known words that the filter lacks count as unseen here. Also returns where they
    are, their codes and each one's gain g: if it was seen n times, log10(1 + n g) is missing."""
    import pandas as pd

    place, distinct = pd.factorize(token)
    count = model.counts(word_key(distinct))[place]
    before = np.roll(count, 1)
    chance = (count + 1) / (model.tokens + model.words + 1)
    code = pair_code(np.roll(token, 1), token)
    # a pair is seen no more often than its words
    likely = np.flatnonzero(np.minimum(count, before) > 1)
    of_pair, pairs = pd.factorize(code[likely])
    pair = np.zeros(len(token))
    pair[likely] = model.counts(pair_key(pairs))[of_pair]
    lacking = np.flatnonzero((count > 0) & (before > 0) & (pair == 0))
    share = np.minimum(pair, before) / np.maximum(before, 1)
    return np.log10(np.where(before > 0, (chance + share) / 2, chance)), lacking, code[lacking], 1 / (before * chance)[lacking]


def rare_pair_scores(scored: DataFrame, filters: DataFrame, bits: int) -> DataFrame:
    """(``row_number_``, ``pair_score``): what the pairs in ``pairs`` and ``gains`` add to the
    score of each row, by the filter of their range."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pairs")
            row = np.repeat(batch.column("row_number_").to_numpy(), pc.list_value_length(lists).to_numpy())
            code, gain = lists.flatten().to_numpy().view(np.uint64), batch.column("gains").flatten().to_numpy()
            part = range_of(mix(code), bits)
            order = np.argsort(part, kind="stable")
            first = first_of_each(part[order])
            yield pa.RecordBatch.from_arrays([pa.array(part[order][first]), *(cut(x[order], first) for x in (row, code, gain))], names=["part", "rows", "codes", "gains"])

    def look_up(sent: pa.Table, found: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(sent[name].to_pylist()), kind)
        row, place = np.unique(joined("rows", np.int64), return_inverse=True)
        gain = np.zeros(len(row))
        if len(row) and found.num_rows:
            cells = np.frombuffer(found["cells"][0].as_py(), "<u8")
            n = CountFilter(cells, len(cells) // BLOCK_CELLS).counts(pair_key(joined("codes", np.uint64)))
            gain = np.bincount(place, np.log10(1 + n * joined("gains", np.float32)), minlength=len(row))
        return pa.table({"row_number_": row, "pair_score": gain})

    sent = scored.filter(F.size("pairs") > 0).select("row_number_", "pairs", "gains")
    sent = sent.mapInArrow(send, "part long, rows binary, codes binary, gains binary").groupBy("part")
    sums = sent.cogroup(filters.groupBy("part")).applyInArrow(look_up, "row_number_ long, pair_score double")
    return sums.groupBy("row_number_").agg(F.sum("pair_score").alias("pair_score"))


def score_documents(docs: DataFrame, in_training: str) -> DataFrame:
    """Learn from the rows of ``docs`` where the boolean column ``in_training`` is true, and
    score all rows.

    Returns the columns of ``docs`` but for ``text``, then ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    with exact add-one word counts) and ``score`` (that of the bigram model). Only A-Z fall
    together with a-z. A null or blank text is its end alone; repeated rows are scored alike;
    without training rows every token is unknown. Input columns named like the new ones are
    replaced."""
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "rare", "common_score", "row_number_", "trained_", "pairs", "gains", "pair_score"]
    docs = docs.select(*(c for c in docs.columns if c.lower() not in {"text", *new}), F.col("text").cast("string"))
    ngrams, bits = count_ngrams(docs.filter(in_training).select("text"))
    ngrams = ngrams.checkpoint()
    words, pairs = (ngrams.filter(F.col("size") == size).select("code", "n") for size in (1, 2))
    model = build_filter(words, pairs)
    histogram = words.groupBy(F.least("n", F.lit(10_000))).count().collect()
    left, common = COMMON_WORDS, 10_001
    for n, number in sorted(((r[0], r[1]) for r in histogram), reverse=True):
        if (left := left - number) < 0:
            break
        common = n
    table = words.filter(F.col("n") >= common).toArrow().sort_by("code")
    shared = docs.sparkSession.sparkContext.broadcast((model, table["code"].to_numpy(), table["n"].to_numpy()))
    below = float(np.log10(model.tokens + model.words + 1))

    def compute(texts: pa.Array, trained: pa.Array) -> list:
        import pandas as pd

        model, code, n = shared.value
        doc, token = token_stream(Words(texts, LOWER), len(texts))
        score, lacking, pairs, gain = log_chances(model, token)
        if model.least == 2:  # what the filter lacks of a training text was seen once, in that text
            once = trained.to_numpy(zero_copy_only=False)[doc[lacking]]
            score[lacking[once]] += np.log10(1 + gain[once])
            lacking, pairs, gain = lacking[~once], pairs[~once], gain[~once]
        place, distinct = pd.factorize(token.view(np.int64))
        at = np.minimum(np.searchsorted(code, distinct), max(len(code) - 1, 0))
        found = code[at] == distinct if len(code) else np.zeros(len(distinct), bool)
        exact = np.where(found, np.log10(n[at] + 1.0) if len(code) else 0, 0)
        sums = lambda x: np.bincount(doc, x, minlength=len(texts))
        rare = ~found[place]
        lists = lambda of, x: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(of, minlength=len(texts)))).astype(np.int32)), pa.array(x))
        return [
            sums(None).astype(np.int64),
            sums(found[place]).astype(np.int64),
            sums(exact[place]),
            sums(score),
            lists(doc[rare], token[rare].view(np.int64)),
            lists(doc[lacking], pairs.view(np.int64)),
            lists(doc[lacking], gain.astype(np.float32)),
        ]

    columns = "n_tokens long, n_known long, common_score double, score double, rare array<long>, pairs array<long>, gains array<float>"
    scored = add_columns(docs.withColumn("trained_", F.coalesce(F.expr(in_training), F.lit(False))), columns, compute, "trained_")
    scored = scored.drop("text", "trained_").checkpoint().withColumn("row_number_", F.monotonically_increasing_id())
    rare = scored.select("row_number_", F.explode("rare").alias("code")).groupBy("row_number_", "code").agg(F.count("*").alias("times"))
    rare = rare.join(words, "code").groupBy("row_number_").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_score"))
    filters = ngrams.filter("size = 0").select(F.col("code").alias("part"), "cells")
    scored = scored.join(rare, "row_number_", "left").join(rare_pair_scores(scored, filters, bits), "row_number_", "left")
    return scored.select(
        *(c for c in docs.columns if c != "text"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - below * F.col("n_tokens")).alias("base_score"),
        (F.col("score") + F.coalesce("pair_score", F.lit(0.0))).alias("score"),
    )
