"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm import (
    byte_pairs,
    conversations,
    language,
    packing,
    personal,
    quality,
    repeats,
    simhash,
    urls,
    vectors,
)
from cauce.sources.tables import load

#: Hosts and paths that are always allowed or blocked.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as chat text."""
    return conversations.render_chats(load(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of 200 bytes that occur twice leaves of each document."""
    return repeats.repeated_passages(load(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. A third of the documents is held out from the
    statistics, so that their labels can measure the accuracy."""
    docs = load(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    trees = language.fit_language_trees(docs.where(~held_out))
    return language.predict_language(docs.withColumn("held_out", held_out), trees, ("doc_id", "held_out"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints within two bits."""
    return simhash.near_duplicates(load(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return packing.pack_sequences(load(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")).drop("ids")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url, allowed or blocked."""
    return urls.judge_urls(load(spark, folder, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label linked at a cosine of 0.98 or more."""
    return vectors.near_vectors(load(spark, folder, "embeddings"))


def judged_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, and whether it and its source pass the quality rules."""
    return quality.judge_quality(load(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with counts of the fixed patterns' finds."""
    docs = load(spark, folder, "documents")
    found = personal.personal_spans(docs, personal.fit_field(docs))
    count = lambda kind: F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text that they decode to."""
    return byte_pairs.encoding_digests(load(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
