"""Token counts of documents without their ids.

Each distinct pre-token is tokenized once and only its number of pieces is kept; a
document's count is the sum of those numbers over its pre-tokens.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeprep.llm.pieces import piece_table
from lakeprep.llm.texts import add_columns


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts are those of the whole text, without tokens that a model adds at its ends; a
    special token's string inside a text counts as the tokenizer takes it by default. A
    null text counts as empty: 0 and 0. Repeated rows stay, no row is added or lost.
    ``tokenizer_path`` names a ``tokenizers`` JSON file that every worker can read.
    """

    def compute(texts: pa.Array) -> list:
        count, _ = piece_table(tokenizer_path).tokens(texts)
        return [pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), count, count > limit]

    return add_columns(docs, "n_bytes long, n_tokens long, over_limit boolean", compute)
