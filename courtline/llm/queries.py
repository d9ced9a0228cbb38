"""The corpus operators over a folder of tables: each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import language, licenses, mixing, near_duplicates, neighbours, packing, quality, sharding, token_counts, toxicity
from courtline.llm.common import staged


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's fold for held-out measurement, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, packed into as few sequences of 1024 tokens as possible."""
    pieces = packing.cut_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of documents, each with the source mixture of the whole and equal row counts."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.stratified_shards(rows, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word-piece tokens of every document, to budget training without tokenising."""
    pieces = token_counts.word_pieces(_tokenizer("word_bpe_49k.json"))
    return token_counts.token_counts(_table(spark, folder, "documents"), pieces, end=token_counts.WORD_END)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three of four folds."""
    docs = _table(spark, folder, "documents")
    network = language.train_language_model(docs.where(fold(4) != 2))
    return language.identify_language(docs, network).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the certified quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = staged(quality.with_statistics(docs, "measured").drop("text"), "statistics")
    judged = quality.judge_quality(measured, _table(spark, folder, "labels"), "measured")
    return judged.select("doc_id", *[f"measured.{name}" for name in quality.STATISTICS[:5]], "base_failed", "kept", "measured.n_shouted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four of five folds."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    learnt = docs.select("doc_id", "text").where(fold(5) != 0).join(labels.select("doc_id", "toxic"), "doc_id")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(learnt))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on so that sources, languages and topics meet their target shares."""
    mixed = mixing.sample_mixture(_table(spark, folder, "documents"), share=0.8)
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "kept")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))
