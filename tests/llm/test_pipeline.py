"""The corpus pipeline: every stage takes effect and keeps the rest."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_on_documents(spark, small, scratch):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    kept = [docs]
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept[-1], small).write.parquet(f"{scratch}/{k}")
        kept.append(spark.read.parquet(f"{scratch}/{k}"))
        if name != "encoding":
            assert kept[-1].schema == docs.schema
            assert kept[-1].exceptAll(docs).isEmpty()
    sizes = [d.count() for d in kept]
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[-1] > sizes[0] // 2
    toxic = spark.read.parquet(os.path.join(small, "labels.parquet")).filter("toxic = 1")
    assert kept[1].join(toxic, "doc_id").count() <= toxic.count() // 4
    texts = kept[2].select("text").distinct().count()
    assert texts == sizes[2]
    whole = corpus_pipeline.run(spark, small)
    assert sorted(map(str, whole.collect())) == sorted(map(str, kept[-1].collect()))


def test_stages_on_an_empty_table(spark, small):
    empty = spark.read.parquet(os.path.join(small, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small).count() == 0


def test_repeated_rows_and_missing_ids(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    text = " ".join(f"word{k}" for k in range(60))
    benchmark = spark.read.parquet(os.path.join(small, "benchmark.parquet")).filter("length(text) > 100").first().text
    # Made-up rows: copies with one id and without any, a near copy, and a leak without an id.
    rows = [(7, text), (7, text), (None, text), (None, text + " end"), (None, benchmark), (7, None), (None, "another text")]
    odd = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], docs.schema)
    left = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, small).checkpoint()
    assert left.schema == odd.schema
    assert sorted(map(str, ((r.doc_id, r.text) for r in left.collect()))) == sorted(
        map(str, [(7, text), (7, None), (None, "another text")]))
