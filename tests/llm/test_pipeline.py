"""The corpus pipeline over a small folder of tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tidecast.llm.common import written
from tidecast.sources.io import table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages_keep_the_columns_and_hand_on_what_they_keep(spark, request, tokenizer, folder):
    tables_dir = request.getfixturevalue(folder)
    docs = table(spark, tables_dir, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = written(stage(spark, docs, tables_dir), "test")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns and 0 < docs.count() <= before
            ids = docs.select("doc_id").distinct()
    assert docs.select("doc_id").distinct().exceptAll(ids).count() == 0
    assert docs.agg({"length": "max"}).first()[0] <= 1024
