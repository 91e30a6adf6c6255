"""Small HTML tokenizer used inside Spark tasks, one page at a time.

It builds a light element tree with the standard library's ``html.parser`` and
returns raw strings only: all interpretation (prices, labels, JSON) happens later in
Spark column expressions. Rules that decide results:

* Element text is each descendant text node stripped of white space (Unicode
  included) and joined with no separator; entities are decoded; text inside comments,
  ``script`` and ``style`` is skipped.
* Markup inside comments or scripts is not an element.
* Void elements (``img``, ``br`` ...) never hold children; an end tag closes the
  nearest open element of that name and anything opened inside it; a stray end tag
  is ignored; an ``<a>`` opened inside an open ``<a>`` closes the first one.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr", "keygen",
})
TEXTLESS_TAGS = frozenset({"script", "style"})

# Most tags are written alike: small letters, and double quotes around values without entities.
# Each is read with one pattern; the standard parser takes several, and is left those that differ.
_PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z][a-z-]*="[^"&]*")*)>')
_PLAIN_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')
_PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")
#: Tags after which the parser may read text by other rules.
_RAW_TEXT_TAGS = TEXTLESS_TAGS | {"iframe", "noembed", "noframes", "noscript", "plaintext", "textarea", "title", "xmp"}

#: Pages whose results a task holds at once.
PAGES = 64


class Element:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset((attrs.get("class") or "").split())
        self.children: list = []
        self.parent = parent

    def iter_elements(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def text(self) -> str:
        """Stripped descendant text nodes joined with no separator."""
        parts = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                if node.tag not in TEXTLESS_TAGS:
                    stack.extend(reversed(node.children))
            else:
                piece = node.strip()
                if piece:
                    parts.append(piece)
        return "".join(parts)

    def raw_string(self):
        """The element's only text child, unparsed (used for script bodies)."""
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0]
        return None

    def has_ancestor_class(self, name: str) -> bool:
        node = self.parent
        while node is not None:
            if name in node.classes:
                return True
            node = node.parent
        return False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.stack = [Element("#document", {}, None)]
        self.text_ended = False

    def handle_starttag(self, tag, attrs):
        first = {name: value or "" for name, value in reversed(attrs)}
        if tag == "a":
            self._close("a")
        parent = self.stack[-1]
        node = Element(tag, first, parent)
        parent.children.append(node)
        self.elements.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._close(tag)

    def handle_endtag(self, tag):
        self._close(tag)

    def _close(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str) and not self.text_ended:
            children[-1] += data
        else:
            children.append(data)
        self.text_ended = False

    def handle_comment(self, data):
        self.text_ended = True

    def parse_starttag(self, i):
        plain = _PLAIN_START.match(self.rawdata, i)
        if plain is None or plain[1] in _RAW_TEXT_TAGS:
            return super().parse_starttag(i)
        self.handle_starttag(plain[1], _PLAIN_ATTRIBUTE.findall(plain[2]))
        return plain.end()

    def parse_endtag(self, i):
        plain = _PLAIN_END.match(self.rawdata, i)
        if plain is None or self.cdata_elem is not None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def updatepos(self, i, j):
        """Only move on: counting lines reads every page once more, and nothing asks for them."""
        return j

    def parse_marked_section(self, i, report=1):
        """``<![...>`` of any kind is a comment up to the next ``>``, as in browsers."""
        return self.parse_bogus_comment(i)


def page_slices(batches, pages: int = PAGES):
    """The Arrow batches in runs of at most ``pages`` rows, so that results never pile up in a task."""
    for batch in batches:
        for start in range(0, batch.num_rows, pages):
            yield batch.slice(start, pages)


def parse_elements(html: str | None) -> list[Element]:
    """All elements of the page's tree in document order."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.elements


def let_go(elements: list[Element]) -> None:
    """Cut the links to parents: without these cycles a tree is freed as soon as it is dropped."""
    for node in elements:
        node.parent = None


def category_cards(html: str | None, link_marker: str = "/item/") -> list[tuple]:
    """Cards of a category page: one tuple per ``<a>`` whose href contains the marker.

    Each tuple is (href, title, price_text, summary_text, is_dealer, images) where
    images is a list of (src, data_original) for the card's ``img`` elements.
    """
    elements = parse_elements(html)
    cards = []
    for el in elements:
        if el.tag != "a":
            continue
        href = el.attrs.get("href")
        if href is None or link_marker not in href:
            continue
        title = price = summary = None
        dealer = False
        images = []
        for inner in el.iter_elements():
            tag, cls = inner.tag, inner.classes
            if tag == "div":
                if title is None and "l" in cls:
                    title = inner.text()
                if price is None and "p" in cls:
                    price = inner.text()
                if summary is None and "at" in cls:
                    summary = inner.text()
            elif tag == "span" and "ge5" in cls:
                dealer = True
            elif tag == "img":
                images.append((inner.attrs.get("src"), inner.attrs.get("data-original")))
        cards.append((href, title, price, summary, dealer, images))
    let_go(elements)
    return cards


def detail_fragments(html: str | None) -> dict:
    """Raw pieces of a detail page.

    ``attrs``: (text, disabled) of every ``div.at2`` inside an element of class
    ``attr``, in document order; ``address``: text of the first ``.loc``;
    ``description``: text of the first ``div.body``; ``history``: non-empty texts of
    elements of class ``down`` or ``up``; ``ld_blocks``: bodies of
    ``script[type=application/ld+json]`` elements.
    """
    elements = parse_elements(html)
    attrs, history, blocks = [], [], []
    address = description = None
    seen_loc = seen_body = False
    for el in elements:
        cls = el.classes
        if el.tag == "div" and "at2" in cls and el.has_ancestor_class("attr"):
            attrs.append((el.text(), "disabled" in cls))
        if not seen_loc and "loc" in cls:
            seen_loc, address = True, el.text()
        if not seen_body and el.tag == "div" and "body" in cls:
            seen_body, description = True, el.text()
        if "down" in cls or "up" in cls:
            t = el.text()
            if t:
                history.append(t)
        if el.tag == "script" and el.attrs.get("type") == "application/ld+json":
            body = el.raw_string()
            if body is not None:
                blocks.append(body)
    let_go(elements)
    return {"attrs": attrs, "address": address, "description": description,
            "history": history, "ld_blocks": blocks}


def ship_by_value() -> None:
    """Pickle this package's functions by value so executors need no installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["rentscope"])
