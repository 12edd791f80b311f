"""A bounded, repeatable sample of rated documents, to fit small models on."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer texts aren't taken into a sample, which bounds its bytes.
SAMPLE_TEXT_BYTES = 64 << 10


def rated_sample(docs: DataFrame, ratings: DataFrame, grades: int, per_grade: int) -> pa.Table:
    """At most ``per_grade`` documents of each grade (0 to ``grades`` - 1) as ``text`` and
    ``grade``, chosen by a hash of ``doc_id``. Rows with a null id, grade or text don't count."""
    chosen = reduce(
        DataFrame.unionByName,
        (ratings.filter(F.col("grade") == g).select("doc_id", "grade").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_grade) for g in range(grades)),
    ).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", F.col("text").cast("string")).filter(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    found = texts.join(chosen, "doc_id").dropDuplicates(["doc_id"])
    return found.orderBy("doc_id").select("text", F.col("grade").cast("int")).toArrow()
