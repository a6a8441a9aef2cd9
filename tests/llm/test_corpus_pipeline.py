"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from runnel.sources.tables import read_table


def test_stages_keep_the_columns_and_pack_what_is_left(spark, odd):
    docs = read_table(spark, odd, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns, name
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, odd).select("doc_id").distinct().collect()}
    assert packed == ids and 0 < len(ids) < sizes[0]
