"""The stages of the corpus pipeline on rows with repeated and null ids."""

from __future__ import annotations

import corpus_pipeline


def test_near_duplicates_go_by_row(spark):
    copy, other = "one two three four five six seven", "nothing like the text before it at all"
    rows = [(1, copy), (1, copy), (None, copy), (2, copy), (2, other), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, copy), (2, other), (3, ""), (3, "")]
