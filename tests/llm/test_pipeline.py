"""The corpus pipeline and each of its stages on odd, copied and empty tables. All texts are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline
from llm.conftest import prose, table


def test_whole_pipeline(spark, odd_texts, scratch):
    good = {100 + i: " ".join(f"word{(i * 7919 + k * k) % 5000} of" if k % 3 else "plain text." for k in range(120)) for i in range(40)}
    texts = odd_texts | good | {200: good[100], 201: good[101] + ' password = "h7Gk29dkQpz81Ls0"'}
    sources = {i: "ab"[i % 2] for i in texts}
    table(spark, texts, sources).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    found = {r.doc_id for r in rows}
    assert found and found <= set(texts) - {0, 1, 2, 3, 4, 200, 201}
    assert all(r.offset + r.length <= 2048 for r in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_every_stage_takes_odd_and_empty_tables(spark, odd_docs, no_docs, stage):
    assert stage(spark, no_docs, "").count() == 0
    out = stage(spark, odd_docs, "")
    out.collect()
    if stage is not corpus_pipeline.packing:
        assert out.columns == odd_docs.columns


def test_masked_texts_have_their_own_length(spark):
    docs = table(spark, {1: prose(30, 1) + ' token = "Zk39fjQ0x7LmPq21"', 2: prose(30, 2)})
    rows = {r.doc_id: r for r in corpus_pipeline.secrets(spark, docs, "").collect()}
    assert "[secret]" in rows[1].text and rows[1].n_chars == len(rows[1].text)
