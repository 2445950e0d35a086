"""Toxicity and language models: held-out accuracy, slopes, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from statlake.llm.language_id import ByteNetwork, document_languages, identify, pieces_of
from statlake.llm.toxicity import toxicity

# Made-up documents: no text, no letters, a repeated row, and columns named like those of the results.
ODD = [(1, None, "a"), (2, "", "a"), (3, "12 !?", None), (4, "one two three", "b"), (4, "one two three", "b"),
       (5, "x" * 300_000, None)]
ODD_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def larger(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def test_toxicity_of_documents_not_learnt_from(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").withColumn("junk", 1 - F.col("quality"))
    held_out = F.col("doc_id") % 4 == 0
    found = toxicity(docs, labels.filter(~held_out), ["junk", "toxic"])
    rows = found.join(labels.filter(held_out), "doc_id").select("toxic", "rejected").collect()
    caught = [r.rejected for r in rows if r.toxic == 1]
    clean = [r.rejected for r in rows if r.toxic == 0]
    print(sum(caught), len(caught), sum(clean), len(clean))
    assert np.mean(caught) >= 0.75 and np.mean(clean) <= 0.02


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, ODD_SCHEMA).withColumns(
        {c: F.lit("x") for c in ("toxic", "rejected", "found", "p_toxic", "n", "feature")})
    labels = spark.createDataFrame([(1, 0), (4, 1), (4, 0), (4, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    found = toxicity(docs, labels, ["toxic"])
    assert found.columns == ["doc_id", "p_toxic", "rejected"]
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 4, 4, 5]
    assert all(r.p_toxic == 0 and not r.rejected for r in rows if r.doc_id in (1, 2))
    assert not any(r.rejected for r in toxicity(docs, labels.limit(0), ["toxic"]).collect())
    assert toxicity(docs.limit(0), labels, ["toxic"]).count() == 0


def test_slopes_match_finite_differences():
    network = ByteNetwork(3)
    rows, lengths, _ = pieces_of([b"abcab", b"ca", b"b"])
    labels = np.array([0, 1, 2])

    def loss() -> float:
        logs = network.log_chances(rows, lengths)[0]
        real = np.arange(rows.shape[1]) < lengths[:, None]
        return -float(logs[np.arange(3), :, labels][real].astype(np.float64).sum()) / lengths.sum()

    slopes = network.gradients(rows, lengths, labels)
    for name, weights in network.p.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        before = weights[at]
        weights[at] = before + 0.02
        above = loss()
        weights[at] = before - 0.02
        below = loss()
        weights[at] = before
        assert (above - below) / 0.04 == pytest.approx(slopes[name][at], rel=0.02), name


def test_languages_of_held_out_documents(spark, larger):
    truth = spark.read.parquet(f"{larger}/documents.parquet").select("doc_id", "lang").dropna()
    found = document_languages(spark, larger).filter("held_out").join(truth, "doc_id").collect()
    assert len(found) > 100 and np.mean([r.lang == r.lang_pred for r in found]) >= 0.95


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, ODD_SCHEMA).withColumns({c: F.lit("x") for c in ("label", "words", "score")})
    rows = identify(docs, docs).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 4, 4, 5]
    assert all((r.lang_pred == "und") == (r.doc_id < 4) and 0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in identify(docs, docs.limit(0)).collect()} == {"und"}
    assert identify(docs.limit(0), docs).count() == 0
