"""URL rules against a direct reading of the rules, and globs against regular expressions."""

from __future__ import annotations

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from statlake.llm import url_filter

# Invented URLs with odd forms.
ODD = [None, "", "example.com/en/", "http://com/", "http://com", "HTTP://WWW.Example.COM/en/x?y#z",
       "http://a.example.com/en/", "http://notexample.com/en/", "x://net/es/", "http://a.net/ES/",
       "http://a.org/x.com/", "http://www.example.com/en", "http://a.net?/fr/", "http://b.org/é/login",
       "http://a.net:80/fr/", "a://b://c.com/", "http://x.net/fr/" + "y" * 5000, "http://casino.org", "://"]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for rule in url_filter.SITE_RULES:
        site, _, start = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_page_urls(spark, small):
    pages = spark.read.parquet(os.path.join(small, "pages.parquet")).select("page_id", "url", "html")
    odd = spark.createDataFrame([(10_000 + i, u, "x") for i, u in enumerate(ODD)], pages.schema)
    rows = url_filter.judge_urls(pages.union(odd)).collect()
    urls = {r.page_id: r.url for r in pages.union(odd).collect()}
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule) == expected(urls[r.page_id]), urls[r.page_id]
        assert r.verdict == (url_filter.SITE_RULES[r.rule] if r.rule else "block" if r.pattern else "allow")
    verdicts = {urls[r.page_id]: r.verdict for r in rows}
    assert verdicts["http://casino.org"] == verdicts["http://b.org/é/login"] == "block"
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_unwanted_pages_in_any_spelling(spark):
    urls = {"http://a.org/ads/x": "block", "http://a.org/ADS/x": "block", "http://a.org/%61ds/x": "block",
            "http://a.org//ads/./x": "block", "http://a.org/x/.//ads//y": "block", "http://b.xxx:80/": "block",
            "http://b.xxx.": "block", "http://spam.org/": "block", "http://antispam.org/": "allow",
            "http://a.org/heads/x": "allow", "http://a.org/%": "allow", "http://a.org/%FF/login": "block"}
    rows = [(i, url) for i, url in enumerate(urls)] * 2  # repeated rows
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert sorted((r.page_id, r.verdict) for r in got) == sorted(2 * list(enumerate(urls.values())))
    assert {r.path for r in got if r.page_id == 2} == {"/%61ds/x"}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab/*", max_size=30), min_size=1, max_size=6), st.lists(st.text("ab/é", max_size=12), min_size=1))
def test_globs_match_like_regular_expressions(globs, texts):
    found = url_filter.GlobAutomaton(globs).match([t.encode() for t in texts])
    for k, glob in enumerate(globs):
        parts = re.findall(r"\*\*|\*|[^*]", glob)
        pattern = "".join({"**": "(?s:.*)", "*": "[^/]*"}.get(p, re.escape(p)) for p in parts)
        assert [bool(re.fullmatch(pattern, t)) for t in texts] == found[:, k].tolist(), glob
