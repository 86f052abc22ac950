"""The cleaning pipeline on the small stored tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, odd_dir)
    assert result.columns == [*docs.columns, "token_ids"]
    ids = [r.doc_id for r in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids))
    assert 0.7 * docs.count() < len(ids) < docs.count()
