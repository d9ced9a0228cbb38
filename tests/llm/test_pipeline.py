"""The five pipeline stages on the odd tables: columns stay, rows only go, the last packs all that is left."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_every_document(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.staged(stage(spark, docs, folder), "test")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    empty = docs.limit(0)
    assert all(stage(spark, empty, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
