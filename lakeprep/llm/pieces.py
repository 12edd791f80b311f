"""Token ids of whole texts from the ids of their distinct pre-tokens.

A pre-token here is a run of letters or of punctuation with the one blank before it, or a
stretch of white space; tokenizers that split texts at these borders treat each on its own,
so the ids of a text are those of its pre-tokens in order. The tokenizer runs once for each
distinct pre-token that a worker meets.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeprep.llm.texts import IS_SPACE, hash_spans, text_bytes

#: Pre-tokens that a worker remembers; beyond that it starts over.
REMEMBERED = 3_000_000

#: White space beyond ASCII next to other white space: there a tokenizer can join what
#: lies on both sides of a pre-token's border.
_MIXED_SPACE = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_MIXED_SPACE = f"{_MIXED_SPACE}[\\s]|[\\s]{_MIXED_SPACE}|{_MIXED_SPACE}{{2}}"


#: ASCII letters as 1, ASCII punctuation as 2: between the two lies a border. Other characters
#: stay with their neighbours, and so does the apostrophe, which can begin a token like 's.
_KIND = np.zeros(256, np.uint8)
_KIND[[b for b in range(128) if chr(b).isalpha()]] = 1
_KIND[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) != "'"]] = 2

#: Pre-tokens that are encoded at once.
_AT_ONCE = 4096


def pretoken_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each pre-token begins; every byte lies in exactly one."""
    if not len(data):
        return np.zeros(0, np.int64)
    space = IS_SPACE[data]
    begins = np.zeros(len(data), bool)
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    change = np.append(True, space[1:] != space[:-1])
    word = np.flatnonzero(~space & change)
    inner = word[~begins[word]]
    begins[space & change] = True  # a stretch of white space
    begins[inner - 1] = True  # of which the last character stands by the next word
    begins[inner[data[inner - 1] != 0x20]] = True
    kind = _KIND[data]
    begins[1:] |= (kind[1:] ^ kind[:-1]) == 3
    return np.flatnonzero(begins)


class PieceTable:
    """The tokens of each pre-token met so far: how many, and the ids if ``ids`` is set."""

    def __init__(self, path: str, ids: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ids = ids
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.entry = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and (if kept) all ids."""
        count, every = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint32)]
        for at in range(0, len(texts), _AT_ONCE):
            found = self.tokenizer.encode_batch_fast(texts[at : at + _AT_ONCE], add_special_tokens=False)
            count[at : at + len(found)] = [len(x) for x in found]
            if self.ids:
                every.append(np.fromiter((i for x in found for i in x.ids), np.uint32))
        return count, np.concatenate(every)

    def entries(self, data: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The entry of each pre-token; new ones are encoded once."""
        import pandas as pd

        code, distinct = pd.factorize(hash_spans(data, start))
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct
        new |= at == len(self.known)
        if new.any():
            first = np.empty(len(distinct), np.int64)
            first[code[::-1]] = np.arange(len(code))[::-1]
            raw, stop = data.tobytes(), np.append(start[1:], len(data))
            count, ids = self.encode([raw[start[i] : stop[i]].decode() for i in first[new]])
            order = np.argsort(distinct[new])
            place = at[new][order]
            self.known = np.insert(self.known, place, distinct[new][order])
            self.entry = np.insert(self.entry, place, len(self.count) + order)
            self.count = np.concatenate([self.count, count])
            self.pool = np.concatenate([self.pool, ids])
            at = np.searchsorted(self.known, distinct)
        return self.entry[at][code]

    def crossing(self, texts: pa.Array) -> np.ndarray:
        """Texts in which a token can reach over the border of a pre-token, or whose added
        tokens' strings change the white space beside them; they are encoded as a whole."""
        found = pc.match_substring_regex(texts, _MIXED_SPACE)
        for special in self.added:
            found = pc.or_(found, pc.match_substring(texts, special))
        return found.to_numpy(zero_copy_only=False)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text (null: empty), and (if kept) all ids in order."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        whole = np.flatnonzero(self.crossing(texts))
        if len(whole):
            rest = np.ones(len(texts), bool)
            rest[whole] = False
            count, ids = np.zeros(len(texts), np.int64), np.zeros(0, np.uint32)
            count[rest], most = self.tokens(texts.filter(pa.array(rest)))
            count[whole], others = self.encode(texts.take(pa.array(whole)).to_pylist())
            if self.ids:
                ids = np.empty(count.sum(), np.uint32)
                here = np.repeat(rest, count)
                ids[here], ids[~here] = most, others
            return count, ids
        data, bounds = text_bytes(texts)
        start = pretoken_starts(data, bounds)
        entry = self.entries(data, start)
        each = self.count[entry]
        total = np.bincount(np.searchsorted(bounds, start, side="right") - 1, each, minlength=len(texts)).astype(np.int64)
        if not self.ids:
            return total, self.pool
        begin = (np.cumsum(self.count) - self.count)[entry]
        place = np.repeat(begin - (np.cumsum(each) - each), each) + np.arange(each.sum())
        return total, self.pool[place]


_tables: dict[tuple[str, bool], PieceTable] = {}


def piece_table(path: str, ids: bool = False) -> PieceTable:
    """This worker's table for a tokenizer file; it lasts from task to task."""
    if (path, ids) not in _tables:
        _tables[path, ids] = PieceTable(path, ids)
    return _tables[path, ids]
