"""Main texts of made-up and of real-looking pages."""

from __future__ import annotations

import html
import os
import re

from statlake.llm import html_extract

SCHEMA = "page_id long, url string, html string, text string"


def test_articles_of_stored_pages(spark, small):
    pages = {r.page_id: r for r in spark.read.parquet(os.path.join(small, "pages.parquet")).collect()}
    rows = html_extract.extract_page_texts(spark, small).collect()
    assert len(rows) == len(pages)
    for r in rows:
        # These pages have one article whose blocks are headings and paragraphs.
        article = re.search(r"<article>(.*)</article>", pages[r.page_id].html, re.S)[1]
        blocks = [html.unescape(re.sub(r"<[^>]*>", " " if "<br>" in b else "", b))
                  for b in re.split(r"</?(?:p|h1|article)>", article)]
        want = "\n".join(" ".join(b.split()) for b in blocks if b.strip() and re.sub(r"<[^>]*>|\s", "", b))
        assert (r.url, r.text, r.n_chars) == (pages[r.page_id].url, want, len(want))


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_made_up_pages(spark):
    shop = "<div class=top>Home Shop</div><div><p>Text {0}<p>more &amp; <i>mo</i>re\n {0}</div><div class=low>Call us</div>"
    cases = [
        (page("<header>Site</header><article><header><h1>A</h1></header><p>b<br>c</p><ul><li>d<li>e</ul>"
              "<div class='comments'>nice</div><aside>x</aside></article><footer>f</footer>"), "A\nb c\nd\ne"),
        (page("<script>var a='<p>no</p>';</script><form>q<input></form><div id=cookie-notice>ok?</div><main>&lt;b&gt; é</main>"), "<b> é"),
        (None, ""), ("", ""), ("plain  text", "plain text"), ("<p>a<p>b", "a\nb"), (page("<nav>only</nav>"), ""),
        (page("<article><p>" + "long " * 50_000 + "</p></article>"), " ".join(["long"] * 50_000)),
    ]
    rows = [(i, f"http://h{i}.org/x", h, "other") for i, (h, _) in enumerate(cases)]
    want = {i: t for i, (_, t) in enumerate(cases)}
    for i in range(100, 104):  # no element says where the article is, but other pages show the template
        rows.append((i, f"http://Shop.org/{i}", page(shop.format(i)), "other"))
        want[i] = f"Text {i}\nmore & more {i}"
    rows += [(200, None, page("<article>n</article>"), None)] * 2
    got = html_extract.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.text for r in got} == want | {200: "n"}
    assert html_extract.extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_hosts_are_compared_in_groups(spark):
    rows = [(i, "http://big.org/", page(f"<article><p>{i}</p></article>"), "") for i in range(400)]
    got = html_extract.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(i, str(i)) for i in range(400)]


def test_marked_containers_and_several_slots(spark):
    side = "<div class=sidebar><p>Side</p></div>"
    cases = [
        (f'<main class="content has-sidebar"><p>a text</p>{side}</main>', "a text"),
        (f'<div class="content-sidebar-wrap"><p>a text</p>{side}</div>', "a text"),
        (f'<div class="sidebar-layout"><article><p>a text</p></article>{side}</div>', "a text"),
        ('<article class="post category-social"><p>a text</p><div class="post-share">x</div></article>', "a text"),
        (f"<form><nav>n</nav><div><h1>T</h1><p>a text</p></div>{side}</form>", "T\na text"),
        (f"<form><article><p>a text</p></article>{side}</form>", "a text"),
        ('<article><p>a long text</p></article><div class="related-posts"><article>more</article></div>', "a long text"),
        ('<h1 class="entry-title">T</h1><div class="entry-content"><p>a text</p></div>', "T\na text"),
        ('<div class="main-header">Site</div><div class="content"><p>a text</p></div>', "a text"),
        ('<article class="a"><p>one</p></article><article class="b"><p>two</p></article>', "one\ntwo"),
    ]
    rows = [(i, f"http://h{i}.org/x", page(body), "") for i, (body, _) in enumerate(cases)]
    want = {i: text for i, (_, text) in enumerate(cases)}
    for i in range(100, 105):  # the template shows two slots between its own texts
        rows.append((i, "http://two.org/", page(f"<div class=top>Shop</div><div class=a>first {i}</div><div class=mid>Call</div>"
                                                f"<div class=b><p>second {i}<p>shared</div>"), ""))
        want[i] = f"first {i}\nsecond {i}\nshared"
    got = html_extract.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.page_id: r.text for r in got} == want


def test_parts_inside_and_beside_an_article(spark):
    bodies = [
        ("<article><p>text {0}</p></article><section id=responses><p>nice {0}</p></section>", "text {0}"),
        ("<article><p>text {0}</p><div class=replies><p>nice {0}</p></div></article>", "text {0}"),
        ("<article><p>text {0}</p><div class='adsbygoogle'>buy {0}</div><div class='ad-slot-2'>x</div></article>", "text {0}"),
        ("<article><p class='social-history'>text {0}</p><ul class='menu-items'><li>soup {0}</ul></article>", "text {0}\nsoup {0}"),
        ("<article><h2 id=search>Search {0}</h2><table class='share-price'><tr><td>{0}</table></article>", "Search {0}\n{0}"),
        ("<nav><ul><li>Home</ul><article><p>text {0}</p></article>", "text {0}"),
        ("<nav>Home</nav><article><p>text {0}</p></article><aside><article>more {0}</article></aside>", "text {0}"),
        ("<div>" * 300 + "<p>text {0}</p>" + "</div>" * 300 + "<div><p>Call us</div>", None),
    ]
    rows, want = [], {}
    for k, (body, text) in enumerate(bodies):
        for n in range(7):  # six pages of one host, and a page that is alone
            host = f"http://h{k}.org/" if n else f"http://single{k}.org/"
            rows.append((10 * k + n, host, page(body.format(n)), ""))
            want[10 * k + n] = text.format(n) if text else f"text {n}" if n else "text 0\nCall us"
    got = html_extract.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.page_id: r.text for r in got} == want
