"""The whole corpus pipeline and the table queries over the smallest generated tables."""

from __future__ import annotations

import corpus_pipeline
from pairpath.llm import queries, tables


def test_pipeline_keeps_columns_and_drops_what_it_should(spark, sf0001):
    docs = tables.documents(spark, sf0001)
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == [*docs.columns, "shard", "slot"]
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, sf0001).collect()}
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    assert kept and not kept & leaks and kept <= {r.doc_id for r in docs.select("doc_id").collect()}
