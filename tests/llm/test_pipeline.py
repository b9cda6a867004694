"""The corpus pipeline: every stage works on what the one before kept, also on odd tables."""

from __future__ import annotations

import corpus_pipeline
from tracelens.functions.materialize import materialize
from tracelens.sources.tables import read_table


def test_stages_keep_the_columns_and_drop_rows(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, ids = docs.count(), {r.doc_id for r in docs.select("doc_id").collect()}
        docs = materialize(stage(spark, docs, odd_dir))
        assert {r.doc_id for r in docs.select("doc_id").collect()} <= ids
        assert docs.count() > 0 and docs.columns[: len(columns)] == columns
        if name != "shards":
            assert docs.columns == columns
        if name in ("quality rules", "near-duplicates", "benchmark decontamination"):
            assert docs.count() < before
