"""Cleaning a document corpus for language-model training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the folder of tables,
and returns documents with the same columns; the last returns packed training sequences. Stages
are written as Parquet, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import fit_language_model, predict_language
from quarry.llm.packing import pack_texts
from quarry.llm.personal_data import mask_personal_data
from quarry.llm.repeats import remove_repeats
from quarry.llm.shingle_join import similar_documents
from quarry.session import cut_lineage
from quarry.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language, and name the language where it is missing."""
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    known = predict_language(rows, fit_language_model(docs), id_col="row").where("lang_pred != 'und'")
    return known.select("row.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by a similarity of 80 % or
    more of their five-word shingles. Documents without an id stay."""
    # An id can stand on several texts, so rows are known by both.
    known = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("digest")))
    grouped = cut_lineage(similar_documents(docs.select(known.alias("known"), "text"), percent=80, words=5, id_col="known"), "similar")
    dropped = grouped.where("component_id != known").select("known").distinct()
    return docs.join(dropped, known == dropped["known"], "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur again; documents with nothing left go."""
    left = remove_repeats(docs, length=200, keep_columns=True)
    left = left.select("row.*", "n_removed", F.col("kept").cast("string").alias("text")).where("n_removed = 0 or text rlike '[^\\\\s]'")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mask_identifiers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace e-mail addresses, IP addresses, card and phone numbers by their kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 1024 tokens for training, a row per piece with its token ids."""
    return pack_texts(docs, os.environ["TOKENIZER_DIR"], keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
