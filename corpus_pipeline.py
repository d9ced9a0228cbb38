"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept.  Documents of bad quality or in no known
language go, one document of each group of near duplicates stays, sources are mixed to
their target weights, and the rest is packed into token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtline.llm import language, mixing, near_duplicates, packing, quality
from courtline.llm.common import fresh, staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the certified quality rules keep."""
    name = fresh(docs.columns, "measured")
    measured = staged(quality.with_statistics(docs, name), "measured")
    judged = quality.judge_quality(measured, spark.read.parquet(f"{sf_dir}/labels.parquet"), name)
    return judged.where("kept").select(*docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is recognised as one of the corpus's languages."""
    return language.keep_identified(docs, language.train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Four fifths of all tokens, with sources, languages and topics at their target weights."""
    return mixing.sample_mixture(docs, share=0.8).where("kept").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut_documents(docs, vocabulary))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_language),
    ("near duplicates", keep_one_of_each),
    ("source mixture", keep_mixture),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing the result of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
