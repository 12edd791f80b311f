"""The corpus operators over a folder of tables, with production settings.

Each function takes (spark, folder) and returns the full result for the whole table. The
folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ...), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``). Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.decontamination import find_leaks
from lakeprep.llm.language import identify_languages, learn_languages
from lakeprep.llm.language_model import score_documents
from lakeprep.llm.line_quality import judge_lines, learn_line_model
from lakeprep.llm.near_duplicates import near_duplicate_classes
from lakeprep.llm.packing import pack_documents
from lakeprep.llm.quality_grade import grade_documents, learn_grades
from lakeprep.llm.surrogates import replace_entities
from lakeprep.llm.token_counts import count_tokens
from lakeprep.llm.toxicity import learn_toxicity, score_toxicity
from lakeprep.session import read_table

#: Key of the surrogates; set SURROGATE_KEY to one of your own.
DEFAULT_KEY = "lakeprep"
#: The id that ends each packed document.
END_ID = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """The part of the data that a document belongs to, by its id; null ids are in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def documents_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them by id."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.filter(fold(5) != 0).select("text", "lang"))
    found = identify_languages(docs.select("doc_id", (fold(5) == 0).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a bigram model of six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", (fold(7) == 2).alias("held_out"), "text")
    return score_documents(docs, "not held_out")


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items with their last sentence as the answer, the rest as the question; an
    item of one sentence is all question."""
    text = F.trim("text")
    answer = F.regexp_extract(text, r"(?s)^.*[.!?\n]\s*(\S.*)$", 1)
    question = F.when(answer == "", text).otherwise(F.expr("substring(trim(text), 1, length(trim(text)) - length(answer))"))
    return read_table(spark, folder, "benchmark").withColumn("answer", answer).select("item_id", question.alias("question"), "answer")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"), benchmark_items(spark, folder))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for its personal data."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_entities(docs, os.environ.get("SURROGATE_KEY", DEFAULT_KEY))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    docs = count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))
    return docs.drop("text")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade: 0 toxic, 1 poor, 2 good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = learn_grades(docs, read_table(spark, folder, "labels").select("doc_id", grade.alias("grade")), grades=3)
    return grade_documents(docs, model).drop("text")


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line and repetition counts of every document, and whether it is mostly content."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ratings = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("grade"))
    return judge_lines(docs, learn_line_model(docs, ratings)).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the rated ones by id."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ratings = read_table(spark, folder, "labels").filter(fold(3) != 1)
    return score_toxicity(docs.withColumn("held_out", fold(3) == 1), learn_toxicity(docs, ratings)).drop("text")
