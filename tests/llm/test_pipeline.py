"""The corpus pipeline from end to end."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "test")
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_stays_of_rows_that_share_an_id_or_have_none(spark, stage):
    a, b, c, d = (" ".join(f"{letter}{k}" for k in range(40)) for letter in "abcd")
    rows = [(7, a)] * 3 + [(None, a), (9, a)] + [(None, b)] * 2 + [(9, c), (3, c), (9, d)]
    got = stage(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    assert sorted(got, key=lambda r: r["text"]) == [(7, a), (None, b), (3, c), (9, d)]
