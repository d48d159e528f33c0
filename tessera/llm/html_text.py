"""The main text of web pages, found by block rules in two passes.

A page is cut into blocks of text. What lies in menus, page headers, footers,
sidebars, notices, adverts, forms or reader comments goes by its element, and where
a page marks its article only that counts. Of the blocks left, the first pass
decides by length, stop-word density and link density: prose stays, lists of links
go. Short blocks that are neither then take the label of the nearest decided block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import carried, with_row

PROSE_WORDS, PROSE_STOP_WORDS, MOSTLY_LINKS = 8, 0.12, 0.5

# Frequent function words of seven languages.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has in is it of on or that the this to was with "
    "als auch auf das dem den der des die ein eine ist mit nicht sich und von zu "
    "au avec dans du en est et il la le les par pas pour que qui sur un une "
    "como con de del el los las más no para por se su una y "
    "che di il non per sono alla della gli dal nel "
    "ao com da do dos em não os uma na "
    "aan dat een het niet op te van voor zijn".split()
)
WORD = re.compile(r"[^\W\d_]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
# Elements that never hold main text, by tag, role or a word of the class or id.
BOILERPLATE = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comment\w*|consent|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|notification|pagination|popup|promo\w*|recommended|related|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
HEADER = re.compile(r"(?:^|[\s_-])header(?=$|[\s_-])", re.IGNORECASE)
PAGE, MAIN, ARTICLE = range(3)


class _Element:
    """An open element: whether its text is boilerplate, and where it lies."""

    __slots__ = ("drop", "scope", "tag")

    def __init__(self, tag: str, drop: bool, scope: int):
        self.tag, self.drop, self.scope = tag, drop, scope


class _Blocks(HTMLParser):
    """Collects (text, characters in links, scope, tag) per block outside boilerplate."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, str]] = []
        self.open = [_Element("", False, PAGE)]
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.seen_article = False

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.linked, self.open[-1].scope, self.open[-1].tag))
        self.parts, self.linked = [], 0

    def _drops(self, tag: str, attrs: dict[str, str], inside: _Element) -> bool:
        if tag in BOILERPLATE or attrs.get("role", "").lower() in ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        if re.search(r"display\s*:\s*none", attrs.get("style", "")):
            return True
        if tag in ("html", "body", "main"):
            return False
        names = f"{attrs.get('class', '')} {attrs.get('id', '')}"
        page_header = inside.scope != ARTICLE and (tag == "header" or HEADER.search(names))
        return bool(page_header or NAMES.search(names))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append("\n")
        if tag not in INLINE and tag != "br":
            self._end_block()
            self._close("p")  # a paragraph ends where the next block begins
            if tag == "li":
                self._close("li")
        if tag in VOID:
            return
        inside = self.open[-1]
        drop = self._drops(tag, {k: v or "" for k, v in attrs}, inside)
        scope = {"main": MAIN, "article": ARTICLE}.get(tag, PAGE)
        # A page's first article counts even if the name of a wrapper misleads.
        if scope != ARTICLE or self.seen_article or any(e.tag in BOILERPLATE for e in self.open):
            drop = drop or inside.drop
        self.seen_article |= scope == ARTICLE and not drop
        self.links += tag == "a"
        self.open.append(_Element(tag, drop, max(scope, inside.scope)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("script", "style"):
            self.handle_endtag(tag)

    def _close(self, tag: str) -> None:
        """Close ``tag`` unless another container was opened since."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.links -= sum(e.tag == "a" for e in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID:
            return
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.links -= sum(e.tag == "a" for e in self.open[i:])
                del self.open[i:]
                return
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].drop:
            self.parts.append(data)
            if self.links:
                self.linked += len("".join(data.split()))

    def close(self) -> None:
        super().close()
        self._end_block()


def _labels(blocks: list[tuple[str, int, int, str]]) -> list[bool | None]:
    """First pass: True for prose, False for lists of links, None if unclear."""
    linked = [links > MOSTLY_LINKS * len("".join(text.split())) for text, links, _, _ in blocks]
    labels: list[bool | None] = []
    for i, (text, _, _, tag) in enumerate(blocks):
        if linked[i]:
            listed = tag == "li" or any(linked[max(i - 1, 0) : i]) or any(linked[i + 1 : i + 2])
            labels.append(False if listed else None)
            continue
        words = WORD.findall(text.lower())
        stops = sum(w in STOP_WORDS for w in words)
        labels.append(True if len(words) >= PROSE_WORDS and stops >= PROSE_STOP_WORDS * len(words) else None)
    return labels


def _inherit(labels: list[bool | None]) -> list[bool]:
    """Second pass: unclear blocks take the label of the nearest decided one, prose
    if two are as near. Without any decided block all stay."""
    far = len(labels) + 1

    def nearest(order: range) -> dict[int, tuple[int, bool]]:
        found, last = {}, None
        for i in order:
            if labels[i] is not None:
                last = i
            found[i] = (far, False) if last is None else (abs(i - last), not labels[last])
        return found

    before, after = nearest(range(len(labels))), nearest(range(len(labels) - 1, -1, -1))
    best = [min(before[i], after[i]) for i in range(len(labels))]
    return [distance == far or not boilerplate for distance, boilerplate in best]


def main_text(html: str | None) -> str:
    """The main text of one page, a line per block; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    scope = max((b[2] for b in parser.blocks), default=PAGE)
    blocks = [b for b in parser.blocks if b[2] == scope]
    return "\n".join(b[0] for b, keep in zip(blocks, _inherit(_labels(blocks)), strict=True) if keep)


def extract(pages: DataFrame, html: str = "html", carry: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """(row, text, n_chars) per page, where ``row`` holds the columns ``carry``.

    White space inside a block becomes one space, character references are decoded,
    and blocks stand in page order with a line end between them. ``n_chars`` counts
    code points. A null, empty or textless page gives an empty text. Broken markup
    is read as far as it goes. Repeated rows and nulls in ``carry`` stay as they
    are; an empty table gives no row.
    """
    source = pages.select(carried(carry), F.col(html).cast("string").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(h.as_py()) for h in b.column("html")]
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.record_batch([b.column("row"), pa.array(texts, pa.string()), sizes], names=["row", "text", "n_chars"])

    return source.mapInArrow(run, with_row(source, "text string, n_chars long"))
