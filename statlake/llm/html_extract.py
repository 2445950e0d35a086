"""Main text of web pages, found through the template that pages of a host share.

Pages of one host are compared in groups of about ``GROUP_PAGES``.  Their tokens are
elements, named by their path and classes, and blocks of text.  Tokens that occur
equally often on every page form an equivalence class; a class is valid if its
elements come in the same order, round after round, on every page.  Valid classes
that occur once per page nest into the host's template, and what lies between their
elements are its slots.  Slots whose text differs between pages are read in full, and
so are elements made for articles; tags and classes serve to leave out menus, adverts
and other marked parts inside or beside the article, never what holds the article.
Inside an article a class must name such a part itself: ``ad-slot`` does, but
``social-history`` names a kind of history.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators.joins import join_checked
from statlake.session import checkpoint_root, ensure_python_tasks
from statlake.sources.tables import read_table

GROUP_PAGES = 48
# Fewer different pages do not show which texts belong to the template.
TEMPLATE_PAGES = 3

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KEEPS_OPEN = set("ul ol dl table article section div main body td th".split())

#: Elements, and words in classes, ids and roles, that mark everything but the article.
OTHER_TAGS = set("head title nav footer aside script style noscript template button select textarea "
                 "iframe svg dialog menu object".split())
OTHER_WORDS = set("ad ads advert adverts advertisement adsbygoogle adslot sponsored promo banner sidebar menu nav "
                  "navbar navigation breadcrumb breadcrumbs footer contentinfo complementary notice notices cookie "
                  "cookies consent popup modal newsletter subscribe share sharing social related comment comments "
                  "commentlist responses replies respond disqus search".split())
#: Words after which a class still names what stands before them, as in comment-list or ad-slot-2.
PART_WORDS = set("area articles bar block bottom box buttons container form icons inline links list posts section "
                 "signup slot stories thread top unit widget wrap wrapper".split())
#: Their ids are made from their own text.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE_TAGS = {"article", "main"}
OWN_WORDS = {"article", "post", "entry", "story"}
ARTICLE_WORDS = OWN_WORDS | {"main", "content"}
#: First words of classes that tell of the page's layout or the article's subject, as in has-sidebar.
STATE_WORDS = {"has", "with", "no", "category", "tag"}


def names_other_part(words: list[str]) -> bool:
    """Whether a class inside an article names a part that does not belong to it."""
    end = len(words)
    while end > 1 and (words[end - 1] in PART_WORDS or words[end - 1].isdigit()):
        end -= 1
    return words[end - 1] in OTHER_WORDS


def marks_of(tag: str, attrs: dict[str, str], inside: bool = False) -> tuple[bool, bool]:
    """Whether an element's tag, classes, id and role speak of an article, and of something else.

    ``inside`` tells that an article holds the element.
    """
    likely, other = tag in ARTICLE_TAGS, tag == "form"
    if tag in ("html", "body") or inside and tag in HEADINGS:
        return likely, other
    for name in " ".join(attrs.values()).lower().split():
        words = name.replace("_", "-").split("-")
        marks = OTHER_WORDS.intersection(words)
        if words[0] in STATE_WORDS or inside and marks and not names_other_part(words):
            continue
        if words[0] in ARTICLE_WORDS and marks == {"sidebar"} and words[-1] != "sidebar":
            marks = set()  # a frame around both
        if words[-1] in ("header", "masthead") and not OWN_WORDS.intersection(words):
            marks = {"header"}
        other = other or bool(marks)
        likely = likely or not marks and bool(ARTICLE_WORDS.intersection(words))
    return likely, other and tag != "main"


class PageReader(HTMLParser):
    """Reads a page into its elements and its blocks of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.names: list[str] = [""]  # of each element: its path and classes
        self.parents: list[int] = [0]
        self.tags: list[str] = [""]
        self.likely: list[bool] = [False]  # may hold the article
        self.marked: list[bool] = [False]  # holds something else, unless the article is inside
        self.never: list[bool] = [False]  # holds something else in any case
        self.inside: list[bool] = [False]  # is an article or lies in one
        self.ended: list[bool] = [True]  # has an end tag of its own
        self.root: list[int] = [0]  # the nearest marked element around
        self.stack: list[tuple[str, int]] = []
        self.blocks: list[tuple[int, int, list[str]]] = []  # the element that holds a block, the last one begun, its text
        self.fresh = True
        self.feed(html)
        self.close()
        self._free_article()
        self.other, self.article = self._hidden(self.marked), [False]
        for k, parent in enumerate(self.parents[1:], 1):
            self.article.append(self.article[parent] or self.likely[k])
        joined = ((k, last, " ".join("".join(parts).split())) for k, last, parts in self.blocks if not self.other[k])
        #: The blocks outside menus, adverts and the like, white space made single.
        self.texts = [block for block in joined if block[2]]

    def _hidden(self, marked: list[bool] | None = None) -> list[bool]:
        """Whether each element lies in one that holds something else.

        A menu or the like without an end tag ends where an article begins.
        """
        hidden, open_end = [False], [False]
        for k, parent in enumerate(self.parents[1:], 1):
            around = hidden[parent] and not (open_end[parent] and self.likely[k])
            own = self.never[k] or bool(marked and marked[k])
            hidden.append(around or own)
            open_end.append((open_end[parent] if around else True) and (not own or not self.ended[k]))
        return hidden

    def _free_article(self):
        """Unmark the element with the most text of those that may hold the article, and all around it."""
        size = [0] * len(self.names)
        for k, _, parts in self.blocks:
            size[k] += sum(map(len, parts))
        for k in range(len(size) - 1, 0, -1):
            if not (self.marked[k] or self.never[k]):
                size[self.parents[k]] += size[k]
        hidden = self._hidden()
        found = [k for k, likely in enumerate(self.likely) if likely and size[k] and not hidden[k]]
        if not found:  # a form around the whole page
            prose = [tag in ("p", "h1", "h2") for tag in self.tags]
            for k in range(len(prose) - 1, 0, -1):
                prose[self.parents[k]] |= prose[k]
            found = [k for k, tag in enumerate(self.tags)
                     if tag == "form" and prose[k] and size[k] > size[0] and not hidden[k]]
        k = max(found, key=size.__getitem__, default=0)
        while k:
            self.marked[k] = False
            k = self.parents[k]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.fresh = True
            self._close_implied(tag)
        elif tag in VOID:
            self.handle_data(" ")
        if tag in VOID:
            return
        marks = {k: v for k, v in attrs if v and k in ("class", "id", "role")}
        parent = self.stack[-1][1] if self.stack else 0
        self.names.append(xxhash.xxh3_128_hexdigest(f"{self.names[parent]}/{tag}.{marks.get('class', '')}"))
        self.parents.append(parent)
        self.tags.append(tag)
        likely, marked = marks_of(tag, marks, self.inside[parent])
        within = any(self.likely[k] for _, k in self.stack)
        self.likely.append(likely)
        self.marked.append(marked)
        own = OWN_WORDS.intersection(marks.get("class", "").lower().replace("_", "-").replace("-", " ").split())
        self.inside.append(self.inside[parent] or tag == "article" or likely and bool(own))
        self.ended.append(False)
        self.never.append(tag in OTHER_TAGS or tag == "header" and not within)
        self.root.append(len(self.names) - 1 if marked or self.never[-1] else self.root[parent])
        self.stack.append((tag, len(self.names) - 1))

    def _close_implied(self, tag):
        closes = CLOSED_BY_NEXT.get(tag, {"p"})
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] in closes:
                del self.stack[k:]
                return
            if self.stack[k][0] in KEEPS_OPEN:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.fresh = True
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == tag:
                self.ended[self.stack[k][1]] = True
                del self.stack[k:]
                return
            if tag in INLINE and self.stack[k][0] not in INLINE:
                return

    def handle_data(self, data):
        holder = self.stack[-1][1] if self.stack else 0
        if self.fresh or self.root[holder] != self.root[self.blocks[-1][0]]:
            if not data.strip():
                return
            self.blocks.append((holder, len(self.names) - 1, []))
            self.fresh = False
        self.blocks[-1][2].append(data)


def valid_classes(pages: list[PageReader]) -> list[set[str]]:
    """Sets of elements with one occurrence vector and one order on all pages."""
    vectors = defaultdict(lambda: [0] * len(pages))
    for k, page in enumerate(pages):
        for name in page.names[1:]:
            vectors[name][k] += 1
    classes = defaultdict(set)
    for name, vector in vectors.items():
        classes[tuple(vector)].add(name)
    valid = []
    for names in classes.values():
        order = None
        for page in pages:
            seen = [n for n in page.names if n in names]
            order = order or seen[:len(names)]
            if seen != order * (len(seen) // len(names)):
                break
        else:
            valid.append(names)
    return valid


def slots_of(page: PageReader, template: set[str]) -> dict[tuple[str, str], list[tuple[int, str]]]:
    """The page's blocks by the gap between template elements in which they lie."""
    around, before = [0], [0]
    for k, parent in enumerate(page.parents[1:], 1):
        held = page.names[k] in template
        around.append(k if held else around[parent])
        before.append(k if held else before[-1])
    slots = defaultdict(list)
    for k, last, text in page.texts:
        slots[page.names[around[k]], page.names[before[last]]].append((k, text))
    return slots


def main_texts(pages: list[PageReader]) -> list[str]:
    """The article of each page of one group."""
    most = Counter()
    for page in pages:
        most |= Counter(page.names)
    template = {name for names in valid_classes(pages) for name in names if most[name] == 1}
    slots = [slots_of(page, template) for page in pages]
    different = {tuple(text for *_, text in page.texts): found for page, found in zip(pages, slots, strict=True)}
    fillings = defaultdict(Counter)
    for found in different.values():
        for slot, blocks in found.items():
            fillings[slot][tuple(text for _, text in blocks)] += 1
    # What stands the same on the pages belongs to the template.
    constant = {slot for slot, texts in fillings.items()
                if len(texts) == 1 and texts.total() >= max(TEMPLATE_PAGES, len(different) / 2)}
    results = []
    for page, found in zip(pages, slots, strict=True):
        blocks = [(page.article[k], text) for slot, some in found.items() for k, text in some
                  if slot not in constant or page.article[k]]
        if len(different) < TEMPLATE_PAGES:
            # Too few pages show no template; then the elements made for articles count, if they hold most of the text.
            inside = [block for block in blocks if block[0]]
            if 2 * sum(len(text) for _, text in inside) >= sum(len(text) for _, text in blocks):
                blocks = inside or blocks
        results.append("\n".join(text for _, text in blocks))
    return results


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    The text holds the article's blocks in page order, one line each, with white space
    inside a block made single.  Null or empty html and pages without text outside menus,
    adverts, forms and the like have an empty text.  Pages with a null url are compared
    with each other.  Repeated rows are extracted each on its own; other columns are
    ignored.
    """
    checkpoint_root(pages.sparkSession)
    ensure_python_tasks(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("_host"))
    large = rows.groupBy("_host").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > GROUP_PAGES)
    groups = F.ceil(F.coalesce("_n", F.lit(1)) / GROUP_PAGES)
    rows = join_checked(rows, large, ["_host"], "left").withColumn(
        "_group", F.pmod(F.xxhash64("page_id", "url"), groups)).drop("_n")

    def extract(table: pa.Table) -> pa.Table:
        texts = main_texts([PageReader(html) for html in table["html"].to_pylist()])
        return pa.table({"page_id": table["page_id"], "url": table["url"], "text": pa.array(texts, pa.string()),
                         "n_chars": pa.array(map(len, texts), pa.int64())})

    return rows.groupBy("_host", "_group").applyInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
