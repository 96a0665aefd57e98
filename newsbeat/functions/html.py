"""Records from HTML pages: the listed elements of a kind and the text of elements inside them.

Crawled pages leave tags open, nest lists in entries and hold markup in scripts, so
elements are followed tag by tag. Pages are parsed in Arrow batches by Python workers,
one page at a time.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Elements whose start ends an open paragraph.
BLOCKS = {"p", "div", "ul", "ol", "li", "table", "h1", "h2", "h3", "h4", "h5", "h6", "section", "article", "footer", "form"}

#: Elements whose text is not part of the page.
UNSEEN = {"script", "style"}


class Element(NamedTuple):
    """A kind of element: its tag and the classes it must have; ``attribute`` asks for that value in place of the text."""

    tag: str
    classes: tuple[str, ...] = ()
    attribute: str | None = None

    def matches(self, tag: str, attributes: dict[str, str | None]) -> bool:
        return (tag == self.tag and set(self.classes) <= set((attributes.get("class") or "").split())
                and (self.attribute is None or attributes.get(self.attribute) is not None))


class _Open(NamedTuple):
    tag: str
    record: dict | None
    texts: list[list[str]]


class ItemParser(HTMLParser):
    """Collects ``records``, one for each ``item`` element, with the first match of each of ``fields`` inside it.

    An item ends at its own end tag. One without ends at the next item in its list, or
    at the end of the list. ``lists`` names the tags that hold items.
    """

    def __init__(self, item: Element, lists: tuple[str, ...], fields: dict[str, Element]):
        super().__init__(convert_charrefs=True)
        self.item, self.lists, self.fields = item, lists, fields
        self.records: list[dict] = []
        self.open: list[_Open] = []
        # Of the open elements, how many there are of each tag, and the places of items and of texts to gather.
        self.tags: Counter[str] = Counter()
        self.items: list[int] = []
        self.heard: list[int] = []

    def _close(self, at: int | None) -> None:
        if at is not None:
            self.tags.subtract(element.tag for element in self.open[at:])
            del self.open[at:]
            for places in (self.items, self.heard):
                while places and places[-1] >= at:
                    places.pop()

    def _last(self, tag: str, stop=lambda element: False) -> int | None:
        """The innermost open ``tag``, unless an element to ``stop`` at comes first."""
        if not self.tags[tag]:
            return None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                return at
            if stop(self.open[at]):
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(reversed(attrs))
        if tag in BLOCKS:
            self._close(self._last("p", lambda e: e.tag in BLOCKS))
        if tag == "tr":
            self._close(self._last("tr", lambda e: e.tag == "table"))
        record = None
        if self.item.matches(tag, attributes):
            if self.items and not any(e.tag in self.lists for e in self.open[self.items[-1]:]):
                self._close(self.items[-1])
            record = dict.fromkeys(self.fields)
            self.records.append(record)
        texts = []
        for at in self.items:
            around = self.open[at].record
            for name, field in self.fields.items():
                if around[name] is None and field.matches(tag, attributes):
                    around[name] = [attributes[field.attribute]] if field.attribute else []
                    if not field.attribute:
                        texts.append(around[name])
        if tag not in VOID:
            if record is not None:
                self.items.append(len(self.open))
            if texts:
                self.heard.append(len(self.open))
            self.tags[tag] += 1
            self.open.append(_Open(tag, record, texts))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.lists:
            at = self._last(tag)
            # The end of a list whose start is missing ends the items before it.
            self._close(at if at is not None else self.items[0] if self.items else None)
        elif tag == self.item.tag:
            self._close(self._last(tag, lambda e: e.tag in self.lists))
        else:
            self._close(self._last(tag, lambda e: e.record is not None))

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1].tag not in UNSEEN:
            for at in self.heard:
                for text in self.open[at].texts:
                    text.append(data)


def page_items(html: Column, item: Element, lists: tuple[str, ...], fields: dict[str, Element]) -> Column:
    """Array of the page's items in order, each a struct of its fields' texts.

    Text is what stands between tags, with entities decoded and nothing trimmed, and
    null where the element is missing. A null page has no items.
    """

    def parse(pages: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([(name, pa.string()) for name in fields]))
        out = []
        for page in pages:
            parser = ItemParser(item, lists, fields)
            parser.feed(page.as_py() or "")
            parser.close()
            out.append([{name: None if text is None else "".join(text) for name, text in record.items()}
                        for record in parser.records])
        return pa.array(out, kind)

    return F.arrow_udf(parse, f"array<struct<{', '.join(f'{name}:string' for name in fields)}>>")(html)
