"""Benchmark leaks: planted passages are found, with replaced words too, and clean texts are left alone."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from statlake.llm import decontaminate

ITEMS = "item_id long, text string, doc_id string"
DOCS = "doc_id long, text string, item_id string"


def test_planted_leaks_and_clean_texts(spark):
    rng = random.Random(3)
    draw = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [draw(n) for n in (15, 20, 40, 60, 13, 11, 6, 3, 300)]
    docs, leaks = [(0, None), (1, ""), (2, "w1")], set()
    for i in range(3, 400):
        text = draw(rng.choice([5, 30, 400]))
        if i % 4 == 0:
            k = rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 8])
            part = items[k].copy()
            if i % 8 == 0 and len(part) >= 15:  # one word in seven replaced
                for at in range(3, len(part), 7):
                    part[at] = "other"
            at = rng.randrange(len(text) + 1)
            text[at:at] = part
            leaks.add((i, k))
        docs.append((i, " ".join(text).capitalize().replace(" w1", ", W1")))
    benchmark = spark.createDataFrame([*((k, " ".join(t), "x") for k, t in enumerate(items)), (None, "a b", "x"), (99, None, "x")], ITEMS)
    frame = spark.createDataFrame([(*d, "x") for d in [*docs, docs[8]]], DOCS)
    found = decontaminate.contaminated(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks
    assert len(found) == len(leaks)
    assert all(r.n_equal >= 0.8 * r.n_words for r in found)
    assert decontaminate.contaminated(frame, benchmark.limit(0)).count() == 0
    assert decontaminate.contaminated(frame.limit(0), benchmark).count() == 0


def test_a_mask_fits_wherever_a_fifth_of_the_words_is_replaced():
    for n in range(1, 26):
        windows = [int(mask, 2) << at for mask in decontaminate.masks_for(n) for at in range(n - len(mask) + 1)]
        for replaced in combinations([1 << at for at in range(n)], n // 5):
            gaps = sum(replaced)
            assert any(not window & gaps for window in windows), (n, bin(gaps))


def test_replaced_words_anywhere(spark):
    docs, items = [], []
    for k, n in enumerate((5, 6, 11, 13, 15)):
        item = [f"i{k}w{at}" for at in range(n)]
        items.append((k, " ".join(item), "x"))
        for replaced in random.Random(n).sample(list(combinations(range(n), n // 5)), 5):
            part = ["other" if at in replaced else word for at, word in enumerate(item)]
            docs.append((len(docs), " ".join(["before", *part, "after"]), str(k)))
    found = decontaminate.contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((r.doc_id, str(r.item_id)) for r in found) == [(i, k) for i, _, k in docs]


def leaks_by_search(text: str, item: str) -> bool:
    """Every run at every shift, one by one."""
    text, item = text.split(), item.split()
    needed = min(13, len(item))
    for shift in range(-len(item) + needed, len(text) - needed + 1):
        equal = [0 <= shift + k < len(text) and text[shift + k] == word for k, word in enumerate(item)]
        first, last = max(0, -shift), min(len(item), len(text) - shift)
        for i in range(first, last - needed + 1):
            if any(100 * sum(equal[i:j]) >= 80 * (j - i) for j in range(i + needed, last + 1)):
                return True
    return False


def test_leaks_match_a_search_at_every_shift(spark):
    rng = random.Random(8)
    items, docs = [], []
    for k in range(25):
        items.append((k, " ".join(rng.choice("abcdefghijklmnopqrst") + str(rng.randrange(9)) for _ in range(rng.choice([1, 2, 3, 4, 5, 9, 12, 13, 18, 40]))), "x"))
    for i in range(250):
        words = [f"z{rng.randrange(50)}" for _ in range(rng.randrange(30))]
        for _ in range(rng.choice([1, 2])):
            part = items[rng.randrange(25)][1].split()
            part = part[rng.choice([0, 0, rng.randrange(len(part))]):][:rng.choice([12, 13, 14, 100])]
            for _ in range(rng.randrange(1 + len(part) // 4)):
                part[rng.randrange(len(part))] = "other"
            at = rng.randrange(len(words) + 1)
            words[at:at] = part
        docs.append((i, " ".join(words), "x"))
    docs.append((250, " ".join(["y"] * 60_000 + items[-1][1].split()), "x"))  # a very long text
    found = decontaminate.contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    want = {(i, k) for i, text, _ in docs[:-1] for k, item, _ in items if leaks_by_search(text, item)}
    assert 50 < len(want) and {(r.doc_id, r.item_id) for r in found if r.doc_id < 250} == want
    assert (250, 24) in {(r.doc_id, r.item_id) for r in found}


def test_a_common_phrase_makes_no_pairs(spark):
    phrase = "which of the following statements is not true"
    texts = lambda kind: [(i, f"{' '.join(f'{kind}{i}w{k}' for k in range(20))} {phrase} {kind}{i}", "x") for i in range(300)]
    docs, items = spark.createDataFrame(texts("d"), DOCS), spark.createDataFrame(texts("i"), ITEMS)
    seeds = decontaminate._seed_rows(items.select("text", items.item_id.alias("doc_id")), None)
    everything = np.ones(1 << decontaminate.SLOT_BITS, bool)
    maps = spark.sparkContext.broadcast((everything, everything, decontaminate.MASKS))
    assert decontaminate._hits(decontaminate._seed_rows(docs, maps), seeds).count() == 0
    assert decontaminate.contaminated(docs, items).count() == 0
