"""Toxicity by a classifier chain of linear models over words and word beginnings.

Categories are predicted in a fixed order.  Each later model also reads the
probabilities of the categories before it; in training these are out-of-fold
predictions, so a later model sees them as unsure as they will be on new texts.

A text's features are the distinct words and runs of symbols in it and the first
four to six letters of each word, which catch inflected forms.  Models are fitted
on at most ``SAMPLE_ROWS`` labelled documents for each value of the last category
and on the ``FEATURES`` most telling features of each category; every text is then
judged as a whole.
"""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.batches import Remembered, slices, texts_of, worker_cache
from statlake.session import checkpoint_root
from statlake.sources.tables import read_table

SAMPLE_ROWS = 3_000
FEATURES = 600
# A document is rejected from this chance of the last category on.
REJECT_FROM = 0.7
LEAST_DOCUMENTS = 4
FOLDS = 3

_PARTS = re.compile(r"[^\W\d_]+|[^\w\s]{2,}")


def word_features(word: str) -> list[str]:
    """The parts of a word between white space, and the beginnings (``abcd*``) of long parts."""
    found = []
    for part in _PARTS.findall(word.lower()):
        found.append(part[:64])
        found.extend(part[:n] + "*" for n in (4, 5, 6) if len(part) >= n)
    return found


class WordFeatures(Remembered):
    """Word -> numbers of the chosen features in it, remembered for repeated words."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(n for f in word_features(word) if (n := self.numbers.get(f)) is not None)
        return self.remember(word, found, 8 * len(found))

    def of(self, text: str) -> list[int]:
        """The distinct features of a whole text."""
        return sorted({n for found in set(map(self.__getitem__, set(text.split()))) for n in found})


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 200, decay: float = 3e-4) -> np.ndarray:
    """Logistic regression with L2 decay by accelerated gradient steps; the last weight is the bias.

    Both values of the label weigh the same, so a rare category is found as well with few labels.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = y.mean()
    weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share)) if 0 < share < 1 else np.ones(len(y))
    weight = weight.astype(np.float32)
    rate = 4.0 / (np.mean(weight * np.sum(x * x, axis=1)) + 1e-9)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slope = x.T @ (weight * (_chance(x @ ahead) - y)) / len(y) + decay * np.append(ahead[:-1], 0)
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_chain(x: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """One weight vector for each category: features, chances of earlier categories, bias."""
    fold = np.arange(len(x)) % FOLDS
    chain = []
    for k in range(labels.shape[1]):
        chain.append(fit_linear(x, labels[:, k]))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros((len(x), 1), np.float32)
            for f in range(FOLDS):
                if (fold != f).any():
                    weights = fit_linear(x[fold != f], labels[fold != f, k])
                    unseen[fold == f, 0] = _chance(x[fold == f] @ weights[:-1] + weights[-1])
            x = np.hstack([x, unseen])
    return chain


def judge(found: list[int], chain: list[np.ndarray], n_features: int) -> list[float]:
    """The chance of each category, in order, for the features of one text."""
    chances: list[float] = []
    for weights in chain:
        score = weights[found].sum() + weights[-1]
        score += sum(w * c for w, c in zip(weights[n_features:-1], chances, strict=True))
        chances.append(float(_chance(score)))
    return chances


def _labelled_sample(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """Texts and categories of up to SAMPLE_ROWS documents for each value of the last category.

    A document labelled more than once counts with its highest labels.  Each value is sorted
    and limited on its own, so every task passes on SAMPLE_ROWS rows at most.
    """
    labelled = labels.dropna().groupBy("doc_id").agg(*(F.max(c).alias(c) for c in categories))
    zeros, ones = (labelled.filter(F.col(categories[-1]) == value).orderBy(F.xxhash64("doc_id"), "doc_id")
                   .limit(SAMPLE_ROWS) for value in (0, 1))
    chosen = zeros.union(ones)
    return texts_of(docs).join(F.broadcast(chosen), "doc_id").checkpoint()  # at most 2 * SAMPLE_ROWS rows


def _telling_features(sample: DataFrame, categories: list[str]) -> list[str]:
    """The features whose documents differ most from the others, for each category."""
    def run(batches):
        for batch in slices(batches):
            found = [sorted({f for w in set(t.split()) for f in word_features(w)})
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.string())), *(batch[c] for c in categories)],
                ["found", *categories])

    schema = "found array<string>, " + ", ".join(f"{c} double" for c in categories)
    counts = (sample.mapInArrow(run, schema).select(F.explode("found").alias("feature"), *categories)
              .groupBy("feature").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories))
              .filter(F.col("n") >= LEAST_DOCUMENTS))
    total = sample.agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    chosen: dict[str, None] = {}
    for c in categories:
        share = (total[c] or 0) / max(1, total["n"])
        surprise = (F.col(c) - F.col("n") * share) / F.sqrt(F.col("n") * F.lit(share * (1 - share) + 1e-9))
        top = counts.select("feature", F.abs(surprise).alias("s")).orderBy(F.desc("s"), "feature").limit(FEATURES)
        chosen |= dict.fromkeys(r.feature for r in top.collect())
    return list(chosen)


def toxicity(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """One row per document: doc_id, p_<category> for each category, and rejected.

    ``labels`` holds doc_id and a 0/1 column for each category; rows with a null
    label are not learnt from.  A document is rejected if the last category has a
    chance of at least REJECT_FROM.  Null and empty texts have chances 0 and stay, and so
    does every text if there are no labels.  Rows that repeat a doc_id are judged each
    on its own; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    labels = labels.select("doc_id", *(F.col(c).cast("double") for c in categories))
    sample = _labelled_sample(docs, labels, categories)
    features = _telling_features(sample, categories)
    numbers = {f: k for k, f in enumerate(features)}
    model = uuid.uuid4().hex

    def found_in(batches):
        words = worker_cache(("toxicity", model), lambda: WordFeatures(numbers))
        for batch in slices(batches):
            found = pa.array([words.of(t) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found, *(batch[c] for c in categories)],
                                             ["doc_id", "found", *categories])

    schema = "doc_id long, found array<int>, " + ", ".join(f"{c} double" for c in categories)
    rows = sorted(sample.mapInArrow(found_in, schema).collect(), key=lambda r: r.doc_id)
    x = np.zeros((len(rows), len(features)), np.float32)
    for k, row in enumerate(rows):
        x[k, row.found] = 1
    y = np.array([[r[c] for c in categories] for r in rows], np.float32).reshape(-1, len(categories))
    chain = fit_chain(x, y) if rows else []

    def run(batches):
        words = worker_cache(("toxicity", model), lambda: WordFeatures(numbers))
        for batch in slices(batches):
            chances = [judge(words.of(t), chain, len(features)) if t and chain else [0.0] * len(categories)
                       for t in batch["text"].to_pylist()]
            columns = [pa.array(c, pa.float64()) for c in zip(*chances, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns, pa.array([c[-1] >= REJECT_FROM for c in chances])],
                ["doc_id", *(f"p_{c}" for c in categories), "rejected"])

    schema = "doc_id long, " + ", ".join(f"p_{c} double" for c in categories) + ", rejected boolean"
    return texts_of(docs).mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances that each document is junk and toxic, learnt from the labelled documents."""
    labels = read_table(spark, tables_dir, "labels").withColumn("junk", 1 - F.col("quality"))
    return toxicity(read_table(spark, tables_dir, "documents"), labels, ["junk", "toxic"])
