"""The pipeline's stages keep clean documents and their columns."""

import corpus_pipeline
from faultlens.llm.batches import read_table


def test_stages_on_odd_tables(spark, odd):
    docs = read_table(spark, odd, "documents")
    rows, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, odd), "stage-test")
        assert 0.8 * rows < docs.count() <= rows, name
        rows = docs.count()
        assert docs.columns == columns or name == "encoding"
    assert docs.filter("n_tokens <= 1 OR ids IS NULL").count() == 0
