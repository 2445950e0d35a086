"""Link extraction from directory listing pages.

Spark has no HTML parser, so this small helper runs inside Arrow batches on the
executors (see :mod:`statlake.sources.listing`).  It builds just enough of a
document tree with the standard library's ``html.parser`` to answer three
questions about every ``a`` element: its ``href``, its text, and the text of the
node just before it among its siblings.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

# Elements that never have content, so a start tag closes them at once.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr", "basefont", "bgsound",
    "command", "frame", "image", "isindex", "nextid", "spacer",
})


class _Node:
    __slots__ = ("tag", "attrs", "children", "text")

    def __init__(self, tag=None, attrs=None, text=None):
        self.tag = tag
        self.attrs = attrs
        self.children = [] if tag is not None else None
        self.text = text

    def all_text(self) -> str:
        if self.tag is None:
            return self.text
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if node.tag is None:
                parts.append(node.text)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {})
        self.stack = [self.root]
        self.anchors: list[tuple[_Node, _Node, int]] = []

    def _append(self, node: _Node) -> int:
        children = self.stack[-1].children
        children.append(node)
        return len(children) - 1

    def handle_starttag(self, tag, attrs):
        values = {}
        for key, value in attrs:
            values[key] = "" if value is None else value
        node = _Node(tag, values)
        index = self._append(node)
        if tag == "a":
            self.anchors.append((node, self.stack[-1], index))
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and children[-1].tag is None:
            children[-1].text += data
        else:
            children.append(_Node(text=data))

    def handle_comment(self, data):
        self._append(_Node("#comment", {}))


def extract_links(html: str | None, base_url: str | None) -> list[tuple]:
    """Every ``a`` element of a page, in document order.

    Returns tuples ``(link_pos, href, url, name, info)``: ``href`` is None for a
    link without one, ``url`` is ``href`` resolved against ``base_url``, ``name``
    the link's text, and ``info`` the text of the previous sibling node (all of
    its text when it is an element), None when the link is its parent's first
    child.
    """
    if html is None:
        return []
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    links = []
    for pos, (node, parent, index) in enumerate(builder.anchors):
        href = node.attrs.get("href")
        url = None
        if href is not None and base_url is not None:
            try:
                url = urljoin(base_url, href)
            except ValueError:  # such as an unclosed bracket in the host: this link leads nowhere
                url = None
        elif href is not None:
            url = href
        info = parent.children[index - 1].all_text() if index > 0 else None
        links.append((pos, href, url, node.all_text(), info))
    return links


def listing_entries(html: str | None, base_url: str | None, skip: int = 1) -> list[tuple]:
    """The file entries of a listing page: ``(link_pos, name, url, info)``.

    The first ``skip`` links are dropped whatever they point to, then links
    without an ``href``; when a name occurs twice the later link wins.
    """
    entries: dict[str, tuple] = {}
    for pos, href, url, name, info in extract_links(html, base_url)[skip:]:
        if href is None:
            continue
        entries.pop(name, None)
        entries[name] = (pos, name, url, info)
    return sorted(entries.values())
