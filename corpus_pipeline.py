"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the supporting tables
``labels`` and ``benchmark``, and returns what it keeps. All but the last keep the columns of
``docs``. ``run`` writes each stage's result under ``spark.checkpoint.dir`` and reads it back,
so a stage that fails can be run again from the one before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm import queries
from lakeprep.llm.decontamination import drop_leaking
from lakeprep.llm.line_quality import judge_lines, learn_line_model
from lakeprep.llm.near_duplicates import drop_near_duplicates
from lakeprep.llm.packing import pack_documents
from lakeprep.llm.surrogates import replace_entities
from lakeprep.session import read_table, work_path


def keep_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    ratings = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("grade"))
    return judge_lines(docs, learn_line_model(docs, ratings)).filter("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaking(docs, queries.benchmark_items(spark, folder))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return replace_entities(docs, os.environ.get("SURROGATE_KEY", queries.DEFAULT_KEY)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2048."""
    return pack_documents(docs.select("doc_id", "text"), queries.tokenizer_file("byte_bpe_50k.json"), queries.END_ID)


STAGES = [
    ("quality rules", keep_content),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unleaked),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
