"""Encoding and counting against the library that the vocabulary file is made for."""

from __future__ import annotations

import hashlib
import os
import struct
from functools import lru_cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statlake.llm import bpe, token_counts

# Made up for the test: special tokens inside texts, combining marks, odd separators, digits, long runs.
ODD = ["", " ", "Hello World's  <|endoftext|>it DON'T 12 :)", "été ΣΟΣ İ",
       "a\x1cb\x85c d e", "<|startoftext|><|endoftext|>x<|end", "x" * 5000,
       "中文 \U0001f600!?", "the the the", "don't we'll I'd 'tis", "́a ́", "a\x00b"]


@lru_cache
def library_of(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return library_of(bpe.vocabulary_path())


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    decoded = library.decode(ids, skip_special_tokens=False)
    return (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest())


def test_documents_match_the_library(spark, small, library):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text")
    extra = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate([*ODD, None])], docs.schema)
    texts = {r.doc_id: r.text for r in docs.union(extra).collect()}
    got = {r.doc_id: r for r in bpe.encode(docs.union(extra)).collect()}
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs.union(extra), limit=100).collect()}
    assert got.keys() == texts.keys() == counts.keys()
    for i, text in texts.items():
        want = expected(library, text)
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == want, text
        assert counts[i][1:] == (len((text or "").encode()), want[0], want[0] > 100)


@settings(max_examples=400, deadline=None)
@given(st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=["Cn", "Cs"]) |
               st.sampled_from("abcdes' \ń '<|>1"), max_size=30))
def test_any_text_matches_the_library(text):
    words, library = bpe.load(bpe.vocabulary_path()), library_of(bpe.vocabulary_path())
    ids = library.encode(text, add_special_tokens=False).ids
    assert words.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
    assert words.bpe.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_empty_table_repeats_and_other_columns(spark):
    rows = spark.createDataFrame([(1, "a b", 5, "x"), (1, "a b", 6, None)],
                                 "doc_id long, text string, n_tokens int, ids string")
    encoded = bpe.encode(rows, keep_ids=True)
    assert [(r.n_tokens, len(r.ids)) for r in encoded.collect()] == [(2, 2)] * 2
    assert [r.text for r in bpe.decode(encoded).collect()] == ["a</w> b</w>"] * 2
    assert bpe.encode(rows.limit(0)).count() == 0
    assert token_counts.count_tokens(rows.limit(0)).count() == 0
