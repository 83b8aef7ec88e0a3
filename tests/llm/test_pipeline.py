"""The stages run one after the other, each keeping the columns of documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_stages(spark, sf01):
    docs = first = spark.read.parquet(f"{sf01}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01).cache()
        assert docs.schema.simpleString() == first.schema.simpleString()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] > 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert encoded.count() == sizes[4] and encoded.where("n_tokens = 0").count() == 0
