"""Token alignment against the libraries and a comparison of all tokens of a text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st

from statlake.llm import alignment

# Made up for the test: special tokens as plain text, marks that one vocabulary changes, long runs.
ODD = ["", " ", "<|endoftext|> <s> </s>", "a▁b", "x" * 3000, "\U0001f600 中文\x00\n\n  é", "tab\tand  spaces ", "don't"]


@lru_cache(maxsize=1)
def aligner() -> alignment.Aligner:
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.Aligner(os.path.join(folder, alignment.BYTE_VOCABULARY), os.path.join(folder, alignment.PIECE_VOCABULARY))


def expected(texts: dict) -> dict:
    """All quantities by comparing the byte ranges of all tokens."""
    tools, links, rows = aligner(), {}, {}
    for i, text in texts.items():
        text = text or ""
        a = tools.first.library.encode(" " + text, add_special_tokens=False).ids
        b = tools.second.model.encode(text)
        whole = (" " + text).encode()
        if not text or b"".join(tools.first.strings[k] for k in a) != whole or \
                b"".join(tools.second.strings[k] for k in b) != whole:
            links[i], rows[i] = [], (0, 0, 0, "")
            continue
        spans = []
        for ids, strings in ((a, tools.first.strings), (b, tools.second.strings)):
            at, found = 0, []
            for k in ids:
                found.append((at, at + len(strings[k]), k))
                at = found[-1][1]
            spans.append(found)
        links[i] = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(t[2]) for t in side if start < t[1] <= cut) for side in spans))
            start = cut
        rows[i] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(pair for found in links.values() for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return {i: (*rows[i][:3], len(links[i]), sum(counts[p] == most[p[0]] for p in links[i]),
                sum(counts[p] for p in links[i]), rows[i][3]) for i in texts}


def test_documents_against_all_tokens(spark, small, monkeypatch):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text").filter("length(text) < 2500")
    docs = docs.union(spark.createDataFrame([(9000 + i, t) for i, t in enumerate([*ODD, None])], docs.schema)).cache()
    want = expected({r.doc_id: r.text for r in docs.collect()})
    for frequent in (alignment.FREQUENT_PAIRS, 300, 0):  # all, some and no pairs looked up by the tasks
        monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
        got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(docs).collect()}
        assert got == want
    assert alignment.align_tokens(docs.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x24F) | st.sampled_from("ab 's\n<|1\x1c\x85"), max_size=40))
def test_fast_encoding_equals_the_library(text):
    first = aligner().first
    assert first.encode([text]) == [first.library.encode(" " + text, add_special_tokens=False).ids]


ends = st.lists(st.integers(1, 60), unique=True, max_size=40).map(sorted)


@settings(max_examples=300, deadline=None)
@given(ends, ends)
def test_groups_end_where_both_end(a, b):
    a, b = [*a, 61], [*b, 61]
    inner_a, inner_b = alignment.align(a, b)
    assert [a[i] for i in inner_a] == sorted(set(a) - set(b))
    assert [b[j] for j in inner_b] == sorted(set(b) - set(a))
