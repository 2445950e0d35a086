"""License statements in texts: fixed phrases, and an exact join with notice templates.

The join finds every run of words, across line breaks, that is at most ``MORE_WORDS``
longer than a template, names its license and contains at least ``CONTAINED`` of its
distinct words.  Texts are cut into windows that overlap so far that each such run lies
whole in one.  Template words are ordered by how many windows hold them, rarest
first.  A window that reaches the threshold must share one of the first
few words of the template in this order (prefix filter), have enough template words
(length filter), and have enough of them left from the shared word on (positional
filter); the overlap of the remaining pairs is then counted in full.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.sources.tables import read_table

#: Phrases whose places are counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# "mit" alone is also a German word.
_MIT = "(?:the|under|or|and) mit|mit license"

#: Notices as licensors word them: label, words, the words that name the license, and the number that follows the name.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache", "2"),
    # Other licenses share the first sentence, so the address has to name this one.
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the "
                   "license at http www apache org licenses license 2 0", "apache", "2"),
    ("mit", "released under the mit license", _MIT, ""),
    ("mit", "licensed under the mit license", _MIT, ""),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "person obtaining a copy of this", ""),
    ("bsd", "released under the bsd license", "bsd", ""),
    ("bsd", "licensed under the bsd license", "bsd", ""),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution", ""),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3",
     "(?:gnu|the) general public license", "3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
     "general public license", ""),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla", "2"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "by nc", "4"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "by sa", "4"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by", "4"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license", "attribution", "4"),
]
CONTAINED = 0.8
# Comment marks, names and dates may stand between the words of a notice.
MORE_WORDS = 8

# A-Z, a-z, digits and everything beyond ASCII make up words.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


# Between a license's name and its number; these words would make it another license.
_BETWEEN = r"(?: (?!(?:nc|sa|nd|non|noncommercial|share|sharealike|no|noderivatives|noderivs) )[^\d ][^ ]*)*"


def _naming(name: str, number: str) -> str:
    """The pattern of a license's name in words that each stand between spaces."""
    return f" (?:{name}){_BETWEEN} {number} " if number else f" (?:{name}) "


def _needed(words: int) -> int:
    return math.ceil(CONTAINED * words)


def _spaced(text: Column) -> Column:
    """Lower-cased words, each after one space, and a last space: `` a b ``."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), _GAP, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def phrase_places(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word and base_labels of every text."""
    rows = docs.select("doc_id", _spaced(F.coalesce("text", F.lit(""))).alias("t"))
    n_words = F.when(F.col("t") == "  ", 0).otherwise(_spaces(F.col("t")) - 1).cast("long")
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        has = F.col("t").contains(f" {phrase} ")
        parts = F.split("t", f" {phrase}(?= )")
        counts.append(F.when(has, F.size(parts) - 1).otherwise(0))
        firsts.append(F.when(has, _spaces(parts[0])))
        length = len(phrase.split())
        lasts.append(F.when(has, F.col("n_words") - (_spaces(F.element_at(parts, -1)) - 1) - length))
        labels.append(F.when(has, F.lit(label)))
    return rows.withColumn("n_words", n_words).select(
        "doc_id", "n_words", sum(counts, F.lit(0)).cast("long").alias("n_base"),
        F.least(*firsts).cast("long").alias("first_word"), F.greatest(*lasts).cast("long").alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base_labels"))


def _windows(docs: DataFrame) -> DataFrame:
    """(doc_id, window): words that overlap by the longest run, where they name a license."""
    run = max(len(notice.split()) for _, notice, *_ in TEMPLATES) + MORE_WORDS
    names = f" (?:{'|'.join(sorted({name for *_, name, _ in TEMPLATES}))}) "
    # Most texts name no license and need no list of words.
    texts = docs.select("doc_id", _spaced(F.col("text")).alias("t")).filter(F.col("t").rlike(names))
    words = texts.select("doc_id", F.split(F.trim("t"), " ").alias("words"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - run, F.lit(1)), F.lit(run))).alias("start")
    return (words.select("doc_id", "words", starts)
            .select("doc_id", F.slice("words", F.col("start"), 2 * run).alias("window"))
            .filter(_joined(F.col("window")).rlike(names)))


def _joined(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _contained() -> Column:
    """The largest share of the template's words in a run of the window that names the license, or null."""
    def share(start: Column) -> Column:
        run = F.slice("window", start, F.col("length"))
        common = F.size(F.array_intersect("words", run))
        return F.when((common >= F.col("needed")) & F.regexp_like(_joined(run), F.col("naming")),
                      common / F.size("words"))

    starts = F.sequence(F.lit(1), F.greatest(F.size("window") - F.col("length") + 1, F.lit(1)))
    return F.array_max(F.transform(starts, share))


def template_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, label, contained): every window with a run that names a license and has enough of its notice."""
    spark = docs.sparkSession
    known = sorted({w for _, notice, *_ in TEMPLATES for w in notice.split()})
    windows = _windows(docs)

    def found(order: list[str]) -> DataFrame:
        return windows.withColumn("found", F.array_intersect(F.array(*map(F.lit, order)), "window"))

    # One count for each template word: a table as long as the templates.
    counts = {r.word: r.n for r in found(known).select(F.explode("found").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = sorted(known, key=lambda w: (counts.get(w, 0), w))
    prefixes = []
    for label, notice, name, number in TEMPLATES:
        words = sorted(set(notice.split()), key=order.index)
        for place, word in enumerate(words[:len(words) - _needed(len(words)) + 1]):
            prefixes.append((word, place, label, words, _needed(len(words)), _naming(name, number),
                             len(notice.split()) + MORE_WORDS))
    templates = spark.createDataFrame(
        prefixes, "word string, place int, label string, words array<string>, needed int, naming string, length int")
    return (found(order).select("doc_id", "window", "found", F.posexplode("found").alias("at", "word"))
            .join(F.broadcast(templates), "word")
            .filter((F.size("found") >= F.col("needed"))
                    & (F.least(F.size("found") - F.col("at"), F.size("words") - F.col("place")) + F.least("at", "place")
                       >= F.col("needed")))
            .filter(F.size(F.array_intersect("found", "words")) >= F.col("needed"))
            .select("doc_id", "label", _contained().alias("contained"))
            .filter("contained IS NOT NULL"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of all fixed phrases, and first_word and last_word are
    the smallest and largest word numbers at which one starts.  ``labels`` adds those
    of templates found in the text.  The score is the largest share of a template's words
    found in one place, 1 if a phrase occurs, and 0 without any label.  Null and empty texts
    have no words and no labels.  Rows that repeat a doc_id share the labels found
    in any of them; other columns are ignored.
    """
    found = template_notices(docs).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("contained").alias("contained"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    both = F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>")))
    return phrase_places(docs).join(found, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined("base_labels").alias("base_labels"),
        joined(both).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"))


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license statements in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
