"""Packing against the library's ids: every token in one place, full sequences, a steady mixture."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statlake.llm import packing
from statlake.llm.bpe import vocabulary_path

fast_encoder = lru_cache(lambda: packing.FastEncoder(vocabulary_path()))
SCHEMA = "doc_id long, text string, source string, offset int"


def check_sequences(pieces, size):
    """Sequences are gapless from 0 and full, or as long as a power of two."""
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= size and at & (at - 1) == 0
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def check_pieces(pieces, texts):
    """The pieces of each document are its ids, in order, each id in one piece."""
    library = Tokenizer.from_file(vocabulary_path())
    found = defaultdict(list)
    for p in pieces:
        found[p.doc_id].append(p)
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN], "<u4")
        at = 0
        for p in sorted(found[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)


def test_all_documents_are_packed(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    pieces = packing.pack(docs).collect()
    check_pieces(pieces, {r.doc_id: r.text for r in docs.collect()})
    sequences = check_sequences(pieces, 4096)
    tokens = sum(p.length for p in pieces)
    assert len(sequences) == tokens // 4096 + (tokens % 4096).bit_count()


@settings(max_examples=500, deadline=None)
@given(st.text(st.characters(max_codepoint=0x24F) | st.characters(exclude_categories=["Cn", "Cs"], max_codepoint=0x2FFF)
               | st.sampled_from("abcdes' \n<|1\x1c\x85\ue000\u0301"), max_size=40))
def test_fast_encoding_equals_the_library(text):
    encoder = fast_encoder()
    assert encoder.encode(text).tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_odd_rows(spark):
    rows = [(1, None, None, 1), (2, "", "a", 2), (3, "word <|endoftext|> " * 3000, "a", None), (4, "\n", "", 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    pieces = packing.pack(docs, sequence=64).collect()
    check_pieces(pieces, {r[0]: r[1] for r in rows})
    check_sequences(pieces, 64)
    assert packing.pack(docs.limit(0)).count() == 0
    twice = packing.pack(spark.createDataFrame([(1, "a b", "x", 0)] * 2, SCHEMA)).collect()
    assert sum(p.length for p in twice) == 6
    check_sequences(twice, 4096)


@pytest.mark.parametrize("shares", [None, {"a": 1.0, "b": 3.0}])
def test_sequences_keep_the_mixture(spark, shares):
    """Sources come one after another in the table and mixed in every sequence."""
    sizes = {"a": 300, "b": 900, "c": 600}
    rows = [(k, "word " * (k % 13 + 1), s, 0) for s, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(rows)], SCHEMA).repartition(5)
    pieces = packing.pack(docs, shares=shares, sequence=512).collect()
    check_sequences(pieces, 512)
    total = Counter()
    mixture = defaultdict(Counter)
    for p in pieces:
        total[p.source] += p.length
        mixture[p.sequence_id][p.source] += p.length
    full = [c for k, c in sorted(mixture.items()) if c.total() == 512]
    weights = shares or total
    if shares:  # the source without a share fills the sequences after all others
        full = full[:(total["a"] + total["b"]) // 512 - 1]
        assert not any(c["c"] for c in full)
    for c in full:
        for source, weight in weights.items():
            assert abs(c[source] - 512 * weight / sum(weights.values())) <= 3 * 14


def test_cutting_at_sequence_ends():
    tail = packing.sequence_bounds(8 * 3 + 5, 8)
    assert tail == [24, 28, 29]
    assert list(packing.cut(6, 23, 8, tail)) == [(0, 2, 0, 6), (2, 8, 1, 0), (10, 8, 2, 0), (18, 4, 3, 0), (22, 1, 4, 0)]
