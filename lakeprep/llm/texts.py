"""Texts as numpy arrays: the shared ground of the operators that read every word.

A batch of texts is one array of UTF-8 bytes. Word borders and 64-bit word hashes come
from whole-array arithmetic on those bytes, so no Python object is made per word. ASCII
white space bytes never occur inside a multi-byte character, so borders are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that one step works on; a longer text comes alone.
STEP_BYTES = 1 << 20

#: 0x20 and 0x09-0x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

AS_IS = np.arange(256, dtype=np.uint8)
#: A-Z in lower case, everything else as it is.
LOWER = AS_IS.copy()
LOWER[65:91] += 32
#: Lower case, with ASCII punctuation and control characters as spaces.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a finaliser as in common hash functions)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_powers = np.ones(1, np.uint64)


def _power(n: int) -> np.ndarray:
    """The first n powers of an odd number, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, 4096), _ODD)]), dtype=np.uint64)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another (null: none), and where each begins and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def hash_spans(data: np.ndarray, start: np.ndarray, skip: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each span of bytes from one start to the next; bytes in ``skip`` count as none."""
    if not len(start):
        return np.zeros(0, np.uint64)
    data, first = data[start[0] :], start[0]
    start = start - first
    length = np.diff(np.append(start, len(data)))
    place = np.arange(len(data)) - np.repeat(start, length)
    value = _BYTE_CODE[data] * _power(int(length.max()))[place]
    if skip is not None:
        value[skip[first:]] = 0
    return mix(np.add.reduceat(value, start))


class Words:
    """The words (runs of bytes that aren't ASCII white space) of a batch of texts.

    ``data``: all bytes, ``bounds``: where each text begins, ``start`` and ``end``: each
    word's bytes, ``doc``: the text it is in, ``hash``: the same for equal words.
    ``table`` maps bytes first, as ``LOWER`` does.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray = AS_IS):
        raw, self.bounds = text_bytes(texts)
        self.data = table[raw] if table is not AS_IS else raw
        space = IS_SPACE[self.data]
        inside = ~space
        before = np.empty_like(space)
        before[1:], after = space[:-1], np.empty_like(space)
        after[:-1] = space[1:]
        begins = self.bounds[:-1][self.bounds[:-1] < len(raw)]
        if len(raw):
            before[begins], after[-1] = True, True
            after[begins[begins > 0] - 1] = True
        self.start = np.flatnonzero(inside & before)
        self.end = np.flatnonzero(inside & after) + 1
        self.doc = np.searchsorted(self.bounds, self.start, side="right") - 1
        self.hash = hash_spans(self.data, self.start, space)
        self.space = space

    def __len__(self) -> int:
        return len(self.start)

    def per_text(self, of: np.ndarray | None = None) -> np.ndarray:
        """For each text, the number of its words, or the sum of what ``of`` has for them."""
        return np.bincount(self.doc, of, minlength=len(self.bounds) - 1)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each run of n words inside one text, and the index of its first word.
        A text of fewer words has one, of all its words."""
        if not len(self):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        count = self.per_text()
        text_end = np.cumsum(count)[self.doc]
        here = np.arange(len(self))
        whole = here + n <= text_end
        short = (here == text_end - count[self.doc]) & (count[self.doc] < n)
        at = np.flatnonzero(whole | short)
        code = np.zeros(len(at), np.uint64)
        for k in range(n):
            there = np.minimum(at + k, len(self) - 1)
            code = np.where(at + k < text_end[at], code * _ODD + self.hash[there], code)
        return mix(code), at


def steps(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has at most ``STEP_BYTES`` of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + STEP_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to


def add_columns(docs: DataFrame, columns: str, compute: Callable[..., list], *more: str) -> DataFrame:
    """``docs`` with columns computed from its ``text``; ``compute`` gets an array of texts,
    and one for each column named in ``more``, and returns an array (Arrow or numpy) for each
    new column. Rows stay where they are: there
    is no shuffle. An input column that has the name of a new one is replaced."""
    new = StructType.fromDDL(columns)
    docs = docs.withColumn("text", F.col("text").cast("string")).drop(*new.fieldNames())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                made = [pa.array(x) if isinstance(x, np.ndarray) else x for x in compute(*(part.column(c) for c in ("text", *more)))]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, *new.fieldNames()])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *new.fields]))
