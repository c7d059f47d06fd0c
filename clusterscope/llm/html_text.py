"""The visible text of web pages, laid out as a browser would show it.

A page is read tag by tag into a stack of open elements. Elements that a new tag closes by
implication (list items, table cells, paragraphs before blocks and so on) are closed, and end
tags without a start are ignored. Text counts unless an element around it is hidden: scripts, styles
and the like, ``hidden`` attributes, ``display:none`` and ``visibility:hidden``. Formulas and the labels
of drawings are text; of a selection, the chosen option is, or all if it shows as a list.

Blocks start new lines, and paragraphs, headings, lists and tables stand between blank lines.
List items carry a dash or their number, with later lines indented. Table cells are aligned in
columns; a column is padded to ``MAX_WIDTH`` characters at most, and what
is nested more than ``MAX_PAGES`` deep is neither indented nor aligned, so no page outgrows its source. White space is joined as in a browser, except in ``pre`` and ``textarea``.

Defined cases: a NULL or empty page has an empty text; unclosed tags, comments and quotes end with
the page at the latest; every row gives one row, repeated ones too; other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>?")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?""")
SPACE = re.compile(r"[ \t\n\r\f]+")
MAX_WIDTH = 40
#: Items and cells nested deeper than this are written without indent or alignment.
MAX_PAGES = 20

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe noframes xmp".split())
UNSEEN = frozenset("script style title noscript iframe noframes template head datalist object "
                   "audio video canvas".split())
#: Parts of drawings and formulas that aren't shown where they stand.
UNSEEN_PARTS = frozenset("desc defs metadata symbol marker pattern mask clippath annotation annotation-xml".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside center details dialog dd div dt figcaption footer form header "
    "hgroup legend li main menu nav option section summary caption thead tbody tfoot tr td th".split())
#: What a start tag closes, and the elements beyond which it doesn't look.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, {"html"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
}
SCOPES = frozenset({"table", "td", "th", "caption"})
IN_HEAD = frozenset("title meta link script style base noscript template".split())


class Page:
    """Lines of text under construction; list items and table cells have a page of their own."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space = 0, False

    def write(self, text: str, exact: bool) -> None:
        if not exact:
            joined = SPACE.sub(" ", text)
            if joined == " " or not joined:
                self.space = self.space or bool(joined)
                return
            gap = self.space or joined[0] == " "
            self.space, text = joined[-1] == " ", joined.strip(" ")
        else:
            gap, self.space = self.space, False
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " if gap else "")
        self.breaks = 0
        self.parts.append(text)

    def end_line(self, breaks: int) -> None:
        """At least so many line breaks stand before what follows; breaks don't add up."""
        self.breaks, self.space = max(self.breaks, breaks), False

    def text(self) -> str:
        return "".join(self.parts)


class Element:
    __slots__ = ("tag", "gone", "veiled", "exact", "page", "count", "rows", "options", "chosen")

    def __init__(self, tag: str, above: Element | None):
        self.tag = tag
        self.gone, self.veiled, self.exact = (above.gone, above.veiled, above.exact) if above else (False,) * 3
        self.page: Page | None = None
        self.count: int | None = None
        self.rows: list[list[str]] | None = None
        #: Of a selection: each option's text and whether it is chosen (None if it can't be).
        self.options: list[tuple[str, bool | None]] | None = None
        self.chosen: bool | None = False


def _width(text: str) -> int:
    return len(text) if text.isascii() else sum(1 + (east_asian_width(c) in "WF") for c in text)


def align_rows(rows: list[list[str]]) -> str:
    """Rows of cells as lines with aligned columns, two spaces apart."""
    rows = [[cell.split("\n") for cell in row] for row in rows]
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for at, cell in enumerate(row):
            widths[at] = max(widths[at], min(MAX_WIDTH, max(map(_width, cell))))
    lines = []
    for row in rows:
        for line in range(max(map(len, row), default=0)):
            cells = [cell[line] if line < len(cell) else "" for cell in row]
            lines.append("  ".join(c + " " * (w - _width(c)) for c, w in zip(cells, widths)).rstrip())
    return "\n".join(lines)


class Layout:
    def __init__(self) -> None:
        self.stack = [Element("", None)]
        self.stack[0].page = Page()
        self.pages = [self.stack[0].page]
        self.within: Counter[str] = Counter()

    def text(self, text: str) -> None:
        top = self.stack[-1]
        if not (top.gone or top.veiled):
            if top.tag in ("table", "tr", "thead", "tbody", "tfoot") and not text.strip():
                return
            if top.tag in ("select", "optgroup") and self.within["select"]:
                return
            self.pages[-1].write(unescape(text) if "&" in text else text, top.exact)

    def open(self, tag: str, attributes: str) -> None:
        if self.stack[-1].tag == "head" and tag not in IN_HEAD:
            self.close_top()
        closed, ends = CLOSES.get(tag, ((), ()))
        if tag in BLOCKS and tag not in CLOSES:
            closed, ends = {"p"}, SCOPES
        if closed:
            self._close_until(closed, ends)
        if tag in ("td", "th") and self.stack[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self.open("tr", "")
        if tag == "br":
            if not (self.stack[-1].gone or self.stack[-1].veiled):
                page = self.pages[-1]
                page.breaks, page.space = page.breaks + 1, False
            return
        if tag in VOID:
            if tag == "hr":
                self.pages[-1].end_line(2)
            return
        if tag == "select" and self.within["select"]:
            return self.close("select")
        element = Element(tag, self.stack[-1])
        element.gone = element.gone or tag in UNSEEN or tag in UNSEEN_PARTS and self.drawing()
        if attributes and ("hidden" in (low := attributes.lower()) or "style" in low):
            for name, value in ATTRIBUTE.findall(low):
                style = re.sub(r"\s+", "", value)
                element.gone = element.gone or name == "hidden" or name == "style" and "display:none" in style
                if name == "style" and "visibility:" in style:
                    element.veiled = "visibility:visible" not in style
        element.exact = element.exact or tag in ("pre", "textarea")
        if not element.gone:
            if tag in BLOCKS and not (tag == "option" and self.within["select"]):
                nested = tag in ("ul", "ol") and any(e.tag == "li" for e in self.stack[-2:])
                self.pages[-1].end_line(2 if tag in SPACED and not nested else 1)
            if tag == "text" and self.within["svg"]:
                self.pages[-1].end_line(1)
            if tag == "select":
                names = dict(ATTRIBUTE.findall(attributes.lower()))
                element.options = []
                element.chosen = "multiple" in names or names.get("size", "1").strip("\"' ") not in ("", "0", "1")
            elif tag == "option" and self._around("select"):
                names = dict(ATTRIBUTE.findall(attributes.lower()))
                element.chosen = True if "selected" in names else None if "disabled" in names else False
                element.page = Page()
                self.pages.append(element.page)
            if tag == "ol":
                start = re.search(r"""\bstart\s*=\s*["']?(-?\d{1,9})""", attributes)
                element.count = int(start[1]) if start else 1
            elif tag == "table":
                element.rows = []
            elif tag == "tr" and (table := self._around("table")):
                table.rows.append([])
            if (tag == "li" or tag in ("td", "th") and self._around("table")) and len(self.pages) < MAX_PAGES:
                element.page = Page()
                self.pages.append(element.page)
            elif tag == "li":
                self.pages[-1].write("- ", False)
        self.stack.append(element)
        self.within[tag] += 1

    def drawing(self) -> bool:
        return self.within["svg"] + self.within["math"] > 0

    def _around(self, tag: str) -> Element | None:
        return next((e for e in reversed(self.stack) if e.tag == tag and not e.gone),
                    None) if self.within[tag] else None

    def _close_until(self, closed, ends) -> None:
        """Close the outermost element of ``closed`` that is open within ``ends``."""
        last = None
        if not any(self.within[tag] for tag in closed):
            return
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].tag in ends:
                break
            if self.stack[at].tag in closed:
                last = at
        while last is not None and len(self.stack) > last:
            self.close_top()

    def close(self, tag: str) -> None:
        if tag == "br":
            return self.open("br", "")
        if not self.within[tag]:
            return None
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].tag == tag:
                while len(self.stack) > at:
                    self.close_top()
                return None
            if self.stack[at].tag in SCOPES and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return None
        return None

    def close_top(self) -> None:
        element = self.stack.pop()
        self.within[element.tag] -= 1
        if element.gone:
            return
        tag = element.tag
        if element.page:
            self.pages.pop()
            text = element.page.text()
            if tag == "option":
                self._around("select").options.append((text, element.chosen))
            elif tag == "li":
                owner = next((e for e in reversed(self.stack) if e.tag in ("ul", "ol", "menu")),
                             None) if self.within["ul"] + self.within["ol"] else None
                mark = "- "
                if owner and owner.count is not None:
                    mark, owner.count = f"{owner.count}. ", owner.count + 1
                if text:
                    self.pages[-1].write(mark + text.replace("\n", "\n" + " " * len(mark)), True)
            elif table := self._around("table"):
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(text)
        if element.options:
            self._write_options(element)
        if tag == "text" and self.within["svg"]:
            self.pages[-1].end_line(1)
        if element.rows and any(any(row) for row in element.rows):
            self.pages[-1].end_line(2)
            self.pages[-1].write(align_rows([row for row in element.rows if any(row)]), True)
        if tag in BLOCKS and not (tag == "option" and self.within["select"]):
            nested = tag in ("ul", "ol") and any(e.tag == "li" for e in self.stack[-2:])
            self.pages[-1].end_line(2 if tag in SPACED and not nested else 1)


    def _write_options(self, element: Element) -> None:
        """All options of a list that is open; else the last chosen one, or the first that can be."""
        if element.chosen:
            for text, _ in element.options:
                self.pages[-1].end_line(1)
                self.pages[-1].write(text, False)
            self.pages[-1].end_line(1)
            return
        chosen = [text for text, chosen in element.options if chosen][-1:]
        for text in chosen or [text for text, chosen in element.options if chosen is False][:1]:
            self.pages[-1].write(text, False)


def visible_text(html: str | None) -> str:
    html, layout, at = html or "", Layout(), 0
    ends: dict[str, int] = {}
    last = html.rfind(">")
    while (start := html.find("<", at)) >= 0:
        follows = html[start + 1:start + 2]
        if follows in ("!", "?"):
            if start > at:
                layout.text(html[at:start])
            comment = html.startswith("<!--", start)
            end = html.find("-->" if comment else ">", start + 2)
            at = len(html) if end < 0 else end + (3 if comment else 1)
            continue
        if start > last and (follows == "/" or follows.isalpha()):
            html = html[:start]  # a tag that never ends
            break
        found = (TAG.match(html, start) or LOOSE_TAG.match(html, start)) if follows else None
        if not found:
            layout.text(html[at:start + 1])
            at = start + 1
            continue
        if start > at:
            layout.text(html[at:start])
        at, tag = found.end(), found[2].lower()
        if found[1]:
            layout.close(tag)
            continue
        layout.open(tag, found[3])
        if found[3].endswith("/") and tag not in VOID and (tag in ("svg", "math") or layout.drawing()):
            layout.close(tag)
            continue
        if tag in RAW:
            if ends.get(tag, 0) >= 0 and ends.get(tag, -1) < at:
                closing = re.compile(f"</{tag}", re.I).search(html, at)
                ends[tag] = closing.start() if closing else -1
            end = ends[tag] if ends[tag] >= 0 else len(html)
            layout.text(html[at:end])
            at = end
    layout.text(html[at:])
    while len(layout.stack) > 1:
        layout.close_top()
    return layout.pages[0].text()


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, text) of every row of ``pages`` (page_id, html)."""
    kept = pages.select("page_id", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())],
                                             ["page_id", "text"])

    return kept.mapInArrow(run, f"page_id {kept.schema['page_id'].dataType.simpleString()}, text string")
