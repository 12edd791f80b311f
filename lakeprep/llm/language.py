"""Identify languages by compression.

For each language, a bounded sample of its texts is a raw-content dictionary for Zstandard.
A text is in the language whose dictionary makes it smallest. Long texts are compressed in
pieces, so that the dictionary counts as much at their end as at their start. Where the two
smallest sizes lie close together, the language is named but not accepted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.texts import add_columns

#: Bytes of sample texts in each language's dictionary, and characters taken from one text.
DICTIONARY_BYTES, EXCERPT = 96 << 10, 2000
PIECE_BYTES = 2048
UNKNOWN = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> bytes:
    """Words of letters in lower case with one blank between them; nothing if the text has only
    other characters, such as fractions or Roman numeral signs."""
    words = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return words.encode() if any(map(str.isalpha, words)) else b""


@dataclass
class LanguageModel:
    """``samples``: language -> dictionary bytes, the most frequent language first."""

    samples: dict[str, bytes]

    def __getstate__(self) -> dict:
        return {"samples": self.samples}

    @cached_property
    def compressors(self) -> list:
        import zstandard as zstd

        params = zstd.ZstdCompressionParameters.from_level(3, format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0, min_match=3)
        made = []
        for sample in self.samples.values():
            content = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=params)
            made.append(zstd.ZstdCompressor(dict_data=content, compression_params=params))
        return made

    def sizes(self, text: bytes) -> list[int]:
        """The compressed size of a text with each language's dictionary."""
        pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
        return [sum(len(c.compress(p)) for p in pieces) for c in self.compressors]


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Dictionaries for all languages in ``lang`` of ``docs`` (``text``, ``lang``), null aside.

    They come from excerpts of texts chosen by a hash of the text, about ``DICTIONARY_BYTES``
    for each language, however many texts it has."""
    texts = docs.filter("lang is not null").select("lang", F.col("text").cast("string")).filter("octet_length(text) > 0")
    counts = texts.groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.least(F.length("text"), F.lit(EXCERPT))).alias("size")).orderBy(F.desc("n"), "lang").collect()
    if not counts:
        return LanguageModel({})
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, 2 * DICTIONARY_BYTES / max(r["size"], 1)))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    # from anywhere in the text, not its start
    begin = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    chosen = texts.filter(draw < share[F.col("lang")]).select("lang", F.substring("text", begin, F.lit(EXCERPT)).alias("text"), draw.alias("draw"))
    samples: dict[str, list[bytes]] = {r["lang"]: [] for r in counts}
    for r in chosen.dropDuplicates(["lang", "text"]).orderBy("lang", "draw").toLocalIterator():
        samples[r["lang"]].append(letters_only(r["text"]))
    return LanguageModel({k: b" ".join(v)[:DICTIONARY_BYTES] for k, v in samples.items()})


def identify_languages(docs: DataFrame, model: LanguageModel, least_margin: float = 0.01) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every document.

    ``lang_pred`` is the language with the smallest size; of equal ones, the most frequent in
    training. ``score`` is its probability if a text's chance halves with every 4 bits it
    takes more. ``accepted``: the next language needs at least ``least_margin`` more.
    A null text or one without a letter is ``und`` with score 0, as is any text if no
    language was learned. Only ``text`` is read; repeated rows get equal answers, and an input
    column named like a new one is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # DICTIONARY_BYTES a language

    def compute(texts: pa.Array) -> list:
        names = [*shared.value.samples]
        found: list[tuple[str, float, bool]] = []
        for text in map(letters_only, texts.to_pylist()):
            if not text or not names:
                found.append((UNKNOWN, 0.0, False))
                continue
            sizes = np.array(shared.value.sizes(text))
            best = int(sizes.argmin())
            others = np.delete(sizes, best)
            near = not len(others) or others.min() - sizes[best] >= least_margin * sizes[best]
            found.append((names[best], float(1 / np.exp2(-2.0 * np.minimum(sizes - sizes[best], 200)).sum()), bool(near)))
        lang, score, accepted = zip(*found)
        return [pa.array(lang, pa.string()), np.array(score), np.array(accepted)]

    return add_columns(docs, "lang_pred string, score double, accepted boolean", compute)
