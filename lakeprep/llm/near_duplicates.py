"""Near-duplicate documents by weighted similarity of their word shingles.

Each text is the set of its runs of five words, weighted by how often a run occurs in it and,
mildly, by how few documents have it. Improved consistent weighted sampling draws the same
run from two texts with a probability equal to their weighted Jaccard similarity. Texts that
agree on all draws of a band are candidates; the exact similarity decides. Classes are the
connected components of the similar pairs.

No bucket is ever gathered in one place. First each of its texts is compared with one text,
the bucket's centre. That is the text which meets the most others over all bands, so of an
original and its edited copies it is the original, to which each copy is closest. In buckets that
still hold several classes, each text outside the largest class then meets all others, in blocks
of bounded size. So no link between two texts of a bucket is lost. If very many texts are outside
the largest class, they are first compared in random blocks, which join most of a large group.
The number of compared texts grows with the square of a group only if its texts stay apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.components import connected_components, in_few_tasks
from lakeprep.llm.texts import PLAIN, Words, add_columns, mix, steps

SHINGLE = 5
BANDS, ROWS = 14, 4
#: Counters of shingles by hash. A counter holds about (shingles per text / counters) of all
#: texts besides its own, whatever the size of the corpus.
COUNTERS = 1 << 17
#: A block has about so many texts, or so many bytes of text, at most.
BLOCK, BLOCK_BYTES = 256, 1 << 23
#: With more half blocks than this outside a bucket's largest class, random blocks come first,
#: in so many turns at most.
FEW_HALVES, RANDOM_TURNS = 4, 2


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text's distinct shingles: the text (rising), the hash, the number of times."""
    import pandas as pd

    words = Words(texts, PLAIN)
    code, at = words.windows(SHINGLE)
    doc = words.doc[at]
    group, _ = pd.factorize(mix(code ^ mix(doc.astype(np.uint64))))
    times = np.bincount(group)
    first = np.flatnonzero(~pd.Series(group).duplicated().to_numpy())
    return doc[first], code[first], times


def count_shingles(texts: DataFrame) -> np.ndarray:
    """In how many texts the shingles of each counter occur, over all of ``texts``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for part in (part for batch in batches for part in steps(batch)):
            total += np.bincount((shingles(part.column("text"))[1] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    found = texts.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COUNTERS, np.int64)
    total[found["counter"].to_numpy()] = found["n"].to_numpy()
    return total


def rarity(counts: np.ndarray, n_texts: int) -> np.ndarray:
    """A weight from 1 (in every text) upwards. It grows slowly, so that the runs shared by a
    large group of near copies don't count for much less than the few where they differ."""
    return (1 + np.log(max(n_texts, 1) / np.clip(counts, 1, max(n_texts, 1))) / 16).astype(np.float32)


@cache
def _draws(k: int) -> tuple[np.ndarray, ...]:
    """Random numbers of the k-th draw, by 16 bits of a shingle's hash: an odd factor, then
    r and c ~ Gamma(2, 1) and b ~ U(0, 1) as r, 1 / r, b and ln(c) - r (1 - b)."""
    rng = np.random.Generator(np.random.PCG64(k))
    r, c = rng.gamma(2, 1, 65536), rng.gamma(2, 1, 65536)
    b = rng.random(65536)
    factor = mix(np.array([k + 1], np.uint64))[0] | np.uint64(1)
    return factor, *(x.astype(np.float32) for x in (r, 1 / r, b, np.log(c) - r * (1 - b)))


def weighted_samples(code: np.ndarray, weight: np.ndarray, first: np.ndarray, draws: int) -> np.ndarray:
    """For each set (elements from one ``first`` to the next), one sample a draw: the element
    that minimises ln(a) = ln(c) - r (t + 1 - b) with t = floor(ln(weight) / r + b), together
    with its t, as 32 bits."""
    size = np.log(weight).astype(np.float32)
    out = np.empty((len(first), draws), np.uint32)
    for k in range(draws):
        factor, r, inverse, b, start = _draws(k)
        own = code * factor
        at = (own >> np.uint64(48)).astype(np.int64)
        t = np.floor(size * inverse[at] + b[at])
        rank = (start[at] - r[at] * t) * np.float32(1 << 20)
        tag = (own.astype(np.uint32) ^ (t.astype(np.int32).astype(np.uint32) * np.uint32(0x9E3779B1))).astype(np.int64)
        out[:, k] = np.minimum.reduceat((rank.astype(np.int64) << 32) | tag, first).astype(np.uint32)
    return out


def weighted_similarity(left: pa.Array, right: pa.Array, weight: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts: sum of smaller over sum of larger weights."""
    import pandas as pd

    sides = [shingles(x) for x in (left, right)]
    doc, code = (np.concatenate([s[i] for s in sides]) for i in (0, 1))
    group, _ = pd.factorize(mix(code ^ mix(doc.astype(np.uint64))))
    size = [term_weight(code, times, weight) for _, code, times in sides]
    n = len(sides[0][0])
    a = np.bincount(group[:n], size[0], minlength=group.max(initial=-1) + 1)
    b = np.bincount(group[n:], size[1], minlength=len(a))
    of = np.zeros(len(a), np.int64)
    of[group] = doc
    least, most = (np.bincount(of, f(a, b), minlength=len(left)) for f in (np.minimum, np.maximum))
    return least / np.maximum(most, 1e-9)


def term_weight(code: np.ndarray, times: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return (1 + np.log(times)) * weight[(code % np.uint64(COUNTERS)).astype(np.int64)]


def links_between(root: np.ndarray, doc: np.ndarray, code: np.ndarray, size: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that join the classes ``root`` of a block's texts as far as any
    similar pair does. ``doc`` (rising), ``code`` and ``size``: the texts' weighted shingles."""
    import pandas as pd

    (part, _), (place, distinct) = pd.factorize(root), pd.factorize(code)
    total, first = np.bincount(doc, size, minlength=len(root)), np.searchsorted(doc, np.arange(len(root) + 1))
    own, links = np.zeros(len(distinct)), []
    # of two classes one isn't the largest, so its texts meet all others
    for i in np.flatnonzero(part != np.bincount(part).argmax()):
        mine = slice(first[i], first[i + 1])
        own[place[mine]] = size[mine]
        common = np.bincount(doc, np.minimum(own[place], size), minlength=len(root))
        own[place[mine]] = 0
        near = np.flatnonzero((common >= similarity * (total[i] + total - common)) & (part != part[i]))
        joined, at = np.unique(part[near], return_index=True)
        links += [(i, j) for j in near[at]]
        part[np.isin(part, joined)] = part[i]
    return links


def open_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``members`` (``bucket``, ``text_key``) of buckets that hold several classes, with
    their ``root``."""
    rooted = members.join(roots.toDF("text_key", "root"), "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    several = rooted.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least < most")
    return in_few_tasks(rooted.join(several.select("bucket"), "bucket", "left_semi").checkpoint())


def deal_blocks(members: DataFrame, turn: int) -> DataFrame:
    """The ``members`` (``bucket``, ``text_key``, ``root``, ``bytes``) of open buckets with the
    ``block`` they are compared in, a row for each, and whether the bucket is ``settled`` by that.

    A bucket's texts lie in half blocks: first those outside its largest class, then that class.
    Each half block of the first kind makes a block with every other half block."""
    halves = lambda n, size: F.ceil(F.greatest(n * 2 / BLOCK, size * 2 / BLOCK_BYTES)).cast("long")
    classes = members.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("bytes").alias("size"))
    buckets = classes.groupBy("bucket").agg(F.max(F.struct("n", "root", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    others = halves(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size"))
    buckets = buckets.select("bucket", F.col("main.root").alias("main"), others.alias("others"), halves(F.col("main.n"), F.col("main.size")).alias("own"))
    draw = lambda n: F.pmod(F.xxhash64("text_key", F.lit(turn)), n)
    half = F.when(F.col("root") == F.col("main"), F.col("others") + draw(F.col("own"))).otherwise(draw(F.col("others")))
    count = F.col("others") + F.col("own")
    dealt = members.join(buckets, "bucket").withColumn("half", half).withColumn("settled", (F.col("others") <= FEW_HALVES) | F.lit(turn >= RANDOM_TURNS))
    partners = F.filter(F.sequence(F.lit(0).cast("long"), count - 1), lambda x: (x != F.col("half")) & (F.least(x, "half") < F.col("others")))
    blocks = F.transform(partners, lambda x: F.least(x, "half") * count + F.greatest(x, "half"))
    at_random = F.array(draw(F.ceil(count / 2).cast("long")))
    return dealt.select("bucket", "text_key", "root", "settled", F.explode(F.when(F.col("settled"), blocks).otherwise(at_random)).alias("block"))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every document with its class of near duplicates.

    Returns the columns of ``docs`` but for ``text``, then ``text_key`` (a hash of the text),
    ``class_id`` (the smallest ``doc_id`` in the class), ``class_size`` (rows) and ``kept``
    (true for one row of each class, one with that smallest id). Exact copies and repeated rows share a
    class; a text of under five words is one shingle. A null or blank text is like no other:
    its row is a class of its own. Input columns named like the new ones are replaced."""
    made = {"text_key", "class_id", "class_size", "kept"}
    own = docs.select(*(c for c in docs.columns if c.lower() not in made | {"text"}))
    # the input's columns travel inside one, so that no name can clash with an inner one
    docs = docs.select(F.col("doc_id"), F.struct(*own.columns).alias("own_"), F.col("text").cast("string"))
    weight = rarity(count_shingles(docs.select("text")), docs.count())
    shared = docs.sparkSession.sparkContext.broadcast(weight)  # COUNTERS numbers, whatever the input

    def sample(texts: pa.Array) -> list:
        doc, code, times = shingles(texts)
        first = np.flatnonzero(np.diff(doc, prepend=-1))
        found = weighted_samples(code, term_weight(code, times, shared.value), first, BANDS * ROWS)
        size = np.zeros(len(texts), np.int64)
        size[doc[first]] = found.shape[1]
        offsets = np.append(0, np.cumsum(size)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel().view(np.int32)))]

    keyed = add_columns(docs.withColumn("text_key", F.xxhash64("text")), "samples array<int>", sample)
    blank = ~F.coalesce(F.col("text").rlike("[^ \\t-\\r]"), F.lit(False))
    rows = keyed.withColumn("blank_", blank).drop("text").checkpoint().withColumn("row_number_", F.monotonically_increasing_id())

    distinct = rows.filter(F.size("samples") > 0).select("text_key", "samples").dropDuplicates(["text_key"])
    bands = [F.xxhash64(F.lit(k), F.slice("samples", k * ROWS + 1, ROWS)) for k in range(BANDS)]
    members = distinct.select("text_key", F.explode(F.array(*bands)).alias("bucket"))
    members = members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "bucket")
    company = members.groupBy("text_key").agg(F.sum("n").alias("company"))
    centres = members.join(company, "text_key").groupBy("bucket").agg(F.max(F.struct("company", "text_key")).alias("centre"))
    members = members.join(centres, "bucket").select("bucket", "text_key", F.col("centre.text_key").alias("centre")).filter("text_key != centre").checkpoint()
    draws = distinct.select("text_key", "samples")
    # the share of equal samples estimates the similarity: texts are read only for pairs that can be similar
    equal = sum((F.col("high_samples")[k] == F.col("low_samples")[k]).cast("int") for k in range(BANDS * ROWS))
    can_be_similar = equal >= (similarity - 0.2) * BANDS * ROWS

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in steps(batch)):
            same = weighted_similarity(part.column("text"), part.column("other"), shared.value) >= similarity
            yield part.select(["high", "low"]).filter(pa.array(same))

    def similar(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.explode(F.array("high", "low")).alias("text_key")).distinct()
        texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(ends, "text_key", "left_semi").dropDuplicates(["text_key"])
        both = pairs.join(texts.toDF("high", "text"), "high").join(texts.toDF("low", "other"), "low")
        return both.select("high", "low", "text", "other").mapInArrow(compare, "high long, low long")

    ordered = F.greatest("text_key", "centre").alias("high"), F.least("text_key", "centre").alias("low")
    pairs = members.select(*ordered).distinct()
    pairs = pairs.join(draws.toDF("high", "high_samples"), "high").join(draws.toDF("low", "low_samples"), "low").filter(can_be_similar)
    roots = connected_components(similar(pairs.select("high", "low").checkpoint()))

    def join_classes(block: pa.Table) -> pa.Table:
        found, before = [], 0
        for part in (part for batch in block.to_batches() for part in steps(batch)):
            doc, code, times = shingles(part.column("text"))
            found.append((doc + before, code, term_weight(code, times, shared.value)))
            before += part.num_rows
        links = links_between(block["root"].to_numpy(), *map(np.concatenate, zip(*found)), similarity)
        ends = np.sort(block["text_key"].to_numpy()[np.array(links, np.int64).reshape(-1, 2)], axis=1)
        return pa.table({"high": ends[:, 1], "low": ends[:, 0]})

    # a text that was a centre is settled in its bucket, so it isn't among the members
    members, turn = open_buckets(members.select("bucket", "text_key"), roots), 0
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(members.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
    texts = texts.withColumn("bytes", F.octet_length("text")).checkpoint()
    while not members.isEmpty():
        dealt = deal_blocks(members.join(texts.drop("text"), "text_key"), turn)
        placed = dealt.join(texts.select("text_key", "text"), "text_key").select("bucket", "block", "text_key", "root", "text")
        links = in_few_tasks(placed.groupBy("bucket", "block").applyInArrow(join_classes, "high long, low long").checkpoint())
        if not links.isEmpty():
            roots = connected_components(links.union(roots.toDF("high", "low")))
        if turn == RANDOM_TURNS:
            break
        members, turn = open_buckets(dealt.filter("not settled").select("bucket", "text_key"), roots), turn + 1

    rows = rows.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
    # a blank text's own row number keeps it apart from all others
    rows = rows.withColumn("root", F.when(F.col("blank_"), F.col("row_number_")).otherwise(F.coalesce("root", "text_key")))
    classes = rows.groupBy("blank_", "root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    keep = rows.join(classes, ["blank_", "root"]).filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("blank_", "root").agg(F.min("row_number_").alias("kept_row"))
    found = rows.join(classes.join(keep, ["blank_", "root"]), ["blank_", "root"]).withColumn("kept", F.col("row_number_") == F.col("kept_row"))
    return found.select("own_.*", "text_key", "class_id", "class_size", "kept")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, all columns as they are."""
    # nulls are equal inside a struct; with one key for both steps, texts are shuffled once
    key = lambda text_key: F.struct(F.col("doc_id"), text_key.alias("text_key")).alias("key_")
    kept = near_duplicate_classes(docs.select("doc_id", "text"), similarity).filter("kept").select(key(F.col("text_key")))
    keyed = docs.select(key(F.xxhash64(F.col("text").cast("string"))), F.struct(*docs.columns).alias("own_"))
    return keyed.join(kept, "key_", "left_semi").dropDuplicates(["key_"]).select("own_.*")
