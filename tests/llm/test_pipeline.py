"""The pipeline over the small tables with odd rows."""

from __future__ import annotations

import corpus_pipeline
from thermoflow.llm import reports


def test_pipeline_keeps_clean_documents(spark, odd_dir):
    documents = reports.table(spark, odd_dir, "documents")
    rows = corpus_pipeline.run(spark, odd_dir)
    assert rows.count() == rows.select("doc_id").distinct().count()
    assert 0.7 * documents.count() < rows.count() < documents.count()
    assert rows.filter("n_tokens <> size(ids)").isEmpty()
    assert rows.columns == ["doc_id", "ids", "n_tokens", "text"]
