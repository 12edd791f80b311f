"""Packing of documents into training sequences of one length.

Every document is tokenized, closed with an end id and cut into pieces of at most one
sequence. Pieces are dealt to random groups of bounded size, and each group is packed on
its own by first-fit decreasing: the largest piece first, each into the first sequence with
room. A tournament tree over the room left in the sequences finds that sequence in
logarithmic time. Last, pieces of the emptiest sequences are cut to fill the gaps in others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeprep.llm.pieces import piece_table
from lakeprep.llm.texts import mix, steps

PIECES = "start long, ids binary, doc_tokens long, sequence_id long, offset long"


class RoomTree:
    """The room left in sequences, as a tournament: each node has the most room below it."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, (sequences - 1).bit_length())
        self.most = [length] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first sequence that has as much room; return which."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            if most[at] < size:
                at += 1
        found = at - self.leaves
        most[at] -= size
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return found


def first_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """The sequence of each piece; no sequence gets more than ``length``."""
    tree, put = RoomTree(len(sizes), length), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        put[i] = tree.place(int(sizes[i]))
    return put


def fill_gaps(sizes: np.ndarray, put: np.ndarray, length: int, least: int) -> list[tuple[int, int, int, int]]:
    """Cut pieces of the emptiest sequences into the gaps of others.

    Returns (piece, first id of the cut, size, sequence) for all cuts; gaps under ``least``
    ids stay, so that no document is left with crumbs."""
    held: list[list[int]] = [[] for _ in range(int(put.max(initial=-1)) + 1)]
    for i, k in enumerate(put.tolist()):
        held[k].append(i)
    room = (length - np.bincount(put, sizes, minlength=len(held)).astype(int)).tolist()
    order = sorted(range(len(held)), key=room.__getitem__, reverse=True)
    cuts = []
    gaps = [k for k in reversed(order) if room[k] >= least]  # the fullest first
    moved: set[int] = set()
    for giver in order:
        if giver in moved or not gaps:
            break
        free = sum(room[k] for k in gaps if k != giver)
        if free < length - room[giver]:
            break
        gaps = [k for k in gaps if k != giver]
        moved.add(giver)
        for i in held[giver]:
            at = 0
            while at < sizes[i] and gaps:
                taker = gaps[0]
                size = min(int(sizes[i]) - at, room[taker])
                cuts.append((i, at, size, taker))
                room[taker] -= size
                at += size
                if room[taker] < least:
                    gaps.pop(0)
            if at < sizes[i]:  # what no gap can take stays
                cuts.append((i, at, int(sizes[i]) - at, giver))
        held[giver] = []
    whole = {c[0] for c in cuts}
    return cuts + [(i, 0, int(sizes[i]), int(put[i])) for i in range(len(sizes)) if i not in whole]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048, least: int = 32, group_bytes: int = 8 << 20) -> DataFrame:
    """Pack all documents; returns one row per piece: the other columns of ``docs``, then

    ``start`` (the document's ids before it), ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` (its place there; a
    sequence's pieces follow each other from 0 without a gap).

    A null or empty text is its end id alone. Repeated rows are packed like any others. An
    input column named like one of these is replaced. ``group_bytes`` of text make a group,
    so a task's memory doesn't grow with the input, and one long document is dealt to many
    groups. An empty table gives no rows.
    """
    new = StructType.fromDDL(PIECES)
    others = [c for c in docs.columns if c.lower() not in {"text", "packing_group", *new.fieldNames()}]
    docs = docs.select(*others, F.col("text").cast("string"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // group_bytes + 1
    kept = StructType(docs.schema.fields[:-1])
    pieces = StructType([*kept.fields, *new.fields[:3], StructField("packing_group", LongType())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = piece_table(tokenizer_path, ids=True), 0
        for part in (part for batch in batches for part in steps(batch)):
            count, ids = table.tokens(part.column("text"))
            count += 1
            ids = np.insert(ids, np.cumsum(count - 1), end_id).astype("<u4")
            number = -(-count // length)
            row = np.repeat(np.arange(len(count)), number)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)) * length
            size = np.minimum(count[row] - start, length)
            offsets = np.append(0, np.cumsum(size) * 4)
            blob = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())
            # by what a piece holds and its turn in the task: copies are dealt apart, and a task that runs again deals alike
            first = ids[(offsets[:-1] // 4)].astype(np.uint64)
            turn = np.arange(seen, seen + len(row), dtype=np.uint64)
            seen += len(row)
            group = (mix(mix(turn + np.uint64(1)) ^ first) % np.uint64(groups)).astype(np.int64)
            columns = [part.column(i).take(pa.array(row)) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(start), blob, pa.array(count[row]), pa.array(group)], names=pieces.fieldNames())

    def pack(group: pa.Table) -> pa.Table:
        sizes = pc.divide(pc.binary_length(group["ids"]), 4).to_numpy().astype(np.int64)
        order = np.lexsort([group["start"].to_numpy(), -sizes])
        group, sizes = group.take(pa.array(order)), sizes[order]
        cuts = np.array(fill_gaps(sizes, first_fit_decreasing(sizes, length), length, least), np.int64)
        cuts = cuts[np.lexsort([cuts[:, 1], cuts[:, 0], cuts[:, 3]])]
        piece, at, size, sequence = cuts.T
        begins = np.append(True, sequence[1:] != sequence[:-1])
        before = np.cumsum(size) - size
        offset = before - before[begins][np.cumsum(begins) - 1]
        ids = group["ids"].to_pylist()
        ids = [ids[i] if n == sizes[i] else ids[i][4 * a : 4 * (a + n)] for i, a, n in zip(piece.tolist(), at.tolist(), size.tolist())]
        out = group.take(pa.array(piece))
        number = out["packing_group"].to_numpy() * (1 << 32) + np.cumsum(begins) - 1
        made = [pa.array(out["start"].to_numpy() + at), pa.array(ids, pa.binary()), out["doc_tokens"], pa.array(number), pa.array(offset)]
        return pa.Table.from_arrays([*(out[c] for c in kept.fieldNames()), *made], names=[*kept.fieldNames(), *new.fieldNames()])

    return docs.mapInArrow(cut, pieces).groupBy("packing_group").applyInArrow(pack, StructType([*kept.fields, *new.fields]))
