"""License phrases and notices against a word-by-word search."""

from __future__ import annotations

import os
import random
import re

from statlake.llm import license_scan

# Made up for the test: broken, repeated and overlapping statements.
ODD = [None, "", "...", "CC BY", "cc-by cc by  CC\nBY", "occ by", "cc byé", "All rights reserved.",
       "GNU General Public License; all rights reserved", "all rights reserved all rights reserved",
       "Released under the MIT License.", "released under mit license", "mit", "x " * 20_000 + "cc by",
       "Licensed under CC BY-NC 4.0.", "under the license version 2 apache\nlicensed 0", "\n\n", "K cc by İ",
       "you can redistribute it or modify it under terms of the general public license"]


OTHER_LICENSE = "nc sa nd non noncommercial share sharealike no noderivatives noderivs".split()

# Statements as they stand in texts, and their labels.
LABELS = {
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Released under the MIT License.": "mit",
    "Licensed under the terms of the MIT license": "mit",
    "Released under the BSD License": "bsd",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "This work is licensed under the GNU General Public License, version 2.": "gpl",
    "This work is licensed under the GNU Lesser General Public License, version 3.": "gpl",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "Licensed under CC BY-SA 4.0.": "cc-by,cc-by-sa-4.0",
    "Licensed under CC BY 4.0.": "cc-by,cc-by-4.0",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by",
    "Licensed under CC BY-NC 3.0.": "cc-by",
    "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "",
    "All rights reserved.": "reserved",
    "You may not use this file except in compliance with the License.": "",
    "Licensed under the license of the town": "",
    # Notices wrapped at the usual width, also in comments.
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
    "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy": "mpl-2.0",
    "Licensed under the\nApache License,\nVersion 2.0": "apache-2.0",
    # Words of a notice far from each other.
    "licensed " + "x " * 50 + "under the " + "x " * 50 + "mit license": "",
    "x " * 5_000 + "released under the MIT license" + " x" * 5_000: "mit",
}


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def named(words, name, number):
    """Whether a name occurs, and the next number after it is the license's, without words of a variant before it."""
    text = f" {' '.join(words)} "
    for start in range(len(text)):
        if found := re.compile(f" (?:{name})(?= )").match(text, start):
            for word in text[found.end():].split() if number else [""]:
                if word == number:
                    return True
                if word[0].isdigit() or word in OTHER_LICENSE:
                    break
    return False


def expected(text):
    words, places, base = words_of(text), [], set()
    for phrase, label in license_scan.PHRASES.items():
        parts = phrase.split()
        found = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
        places += found
        base |= {label} if found else set()
    more, best = set(base), 0.0
    for label, notice, name, number in license_scan.TEMPLATES:
        notice = notice.split()
        length = len(notice) + license_scan.MORE_WORDS
        for start in range(max(len(words) - length, 0) + 1):
            run = words[start:start + length]
            share = len(set(run) & set(notice)) / len(set(notice))
            if share >= license_scan.CONTAINED and named(run, name, number):
                more.add(label)
                best = max(best, share)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(more)), 1.0 if places else best)


def test_scan_matches_a_plain_search(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text", "lang")
    rng = random.Random(5)
    known = [w for _, t, *_ in license_scan.TEMPLATES for w in t.split()]
    odd = ODD + ["x " * n + "released under the\nmit license " + "y " * 40 for n in range(0, 90, 7)] + [" ".join(rng.sample(t.split(), k=len(t.split()) - rng.randrange(4)) + rng.sample(known, 3))
                 for _, t, *_ in license_scan.TEMPLATES * 8]
    frame = docs.union(spark.createDataFrame([(10_000 + i, t, "x") for i, t in enumerate(odd)], docs.schema))
    texts = {r.doc_id: r.text for r in frame.collect()}
    rows = license_scan.scan_licenses(frame.withColumnRenamed("lang", "label")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:] == expected(texts[r.doc_id]), texts[r.doc_id]
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_labels_of_common_statements(spark):
    texts = list(LABELS)
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {texts[r.doc_id]: r.labels for r in rows} == LABELS
