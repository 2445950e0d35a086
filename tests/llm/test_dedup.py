"""Exact and near duplicates against plain computations over all pairs."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import duckdb
import pytest

from statlake.llm import exact_dedup, near_dedup

SCHEMA = "doc_id long, text string, keep_id string"


def exact_expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


def test_exact_duplicates_of_odd_texts(spark):
    texts = ["a b", "a\t\n b", None, "", " ", "  ", "a b ", "A b", "x" * 100_000, "x" * 100_000,
             "a b", "é", "é"]
    rows = [(i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA).repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_duplicates(frame).collect()}
    assert got == exact_expected(rows)
    assert exact_dedup.exact_duplicates(frame.limit(0)).count() == 0


def test_exact_duplicates_match_sql(spark, small):
    path = os.path.join(small, "documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    want = con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    got = exact_dedup.exact_document_duplicates(spark, small).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def near_expected(rows, words):
    sets, links = {}, {}
    for i, text in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        links[i] = i

    def root(i):
        while links[i] != i:
            i = links[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                high, low = sorted((root(a), root(b)), reverse=True)
                links[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def made_up(seed):
    """Invented texts: chains of edits, short texts, a shared passage, one large group."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one  Two", "the the the the", "the the"]
    for _ in range(40):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 12, 30, 45, 200]))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            texts.append(" ".join(text))
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
    texts += [" ".join(passage + [rng.choice(vocabulary) for _ in range(rng.randrange(4, 40))]) for _ in range(60)]
    hub = [rng.choice(vocabulary) for _ in range(150)]
    for _ in range(80):
        text = hub.copy()
        for _ in range(4):
            text[rng.randrange(150)] = rng.choice(vocabulary)
        texts.append(" ".join(text))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(spark, words):
    rows = made_up(words)
    frame = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in near_dedup.near_duplicates(frame, words).collect()}
    assert got == near_expected(rows, words)


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    rng = random.Random(4)
    texts = [text for _, text in made_up(4)]
    ids = sorted((rng.choice([None, *range(60)]) for _ in texts), key=lambda i: (i is None, i))
    expected = near_expected(list(enumerate(texts)), 5)
    want = [(i, n, ids[root], i == ids[root]) for i, (n, root, _) in zip(ids, expected.values(), strict=True)]
    rows = [(i, text, "other") for i, text in zip(ids, texts, strict=True)]
    rng.shuffle(rows)
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_near_duplicates_of_documents_and_of_none(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in near_dedup.near_document_duplicates(spark, small).collect()}
    assert got == near_expected([(r.doc_id, r.text) for r in docs.collect()], 2)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
