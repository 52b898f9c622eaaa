"""One function per job over a folder of tables: each takes the session and the folder, reads the
Parquet tables it needs and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.alignment import align_tokens
from quarry.llm.cover_tree import near_vectors
from quarry.llm.language import fit_language_model, predict_language
from quarry.llm.packing import pack_texts
from quarry.llm.page_text import extract_text
from quarry.llm.personal_data import KINDS, personal_data
from quarry.llm.repeats import remove_repeats
from quarry.llm.shingle_join import similar_documents
from quarry.llm.small_world import nearest_vectors
from quarry.llm.tokens import token_digests
from quarry.llm.toxicity import fit_severity_model, predict_severity
from quarry.llm.url_filter import Rule, filter_urls
from quarry.llm.whitening import whiten
from quarry.sources.tables import read_table

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers in every document: plain ones counted by kind and digested, and all spans,
    disguised ones included, written as ``kind:start:end`` joined by commas."""
    found = personal_data(read_table(spark, data_dir, "documents"))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(joined("plain"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    return token_digests(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences of 1024 tokens, a row per piece."""
    return pack_texts(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_language_model(documents.where(~held_out))
    return predict_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document.

    Labelled documents give the grades: 0 not toxic, 1 toxic, 2 toxic and of low quality. At
    most about 20,000 of them, chosen by a hash of their id, are learned from.
    """
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    known = labels.where("toxic is not null").select(
        "doc_id", F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1).alias("grade"))
    share = 20_000 / max(known.count(), 1)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    model = fit_severity_model(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    return predict_severity(documents, model)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of at least 0.98, grouped by their links."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 100 == 0))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of at least 90 % similarity of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur again.

    The digest is of the remaining bytes; in ``text``, U+FFFD stands for characters cut in part.
    """
    kept = remove_repeats(read_table(spark, data_dir, "documents"), 400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by a rule or else by the models learned from them."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates along the 32 strongest components."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level tokens of every document aligned with the pieces of another tokenizer."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
