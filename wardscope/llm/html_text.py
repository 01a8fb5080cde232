"""Visible text of web pages, laid out as a reader sees it.

A page's tags build a stack of open elements, with the end tags that HTML lets authors leave
out. Elements that are never shown (scripts, styles, hidden parts) are passed over. All other
text is kept: blocks start new lines, paragraphs stand apart, list items get their mark and
indent, preformatted text keeps its spacing, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object datalist audio video canvas".split())
#: What drawings and formulas hold besides the text they show.
UNDRAWN = frozenset("desc metadata defs annotation annotation-xml".split())
#: Start tags that can stand in the head; any other one, or text, ends it.
HEAD_TAGS = frozenset("title meta link base style script noscript template".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote hr figure".split())
BLOCKS = SPACED | frozenset(
    "address article aside body details dialog dd div dt fieldset figcaption footer form header html legend li main nav "
    "option section summary tr caption tbody thead tfoot td th".split())
#: Open elements that a start tag ends, and the elements beyond which it doesn't look for them.
IMPLIED = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "tbody": ({"thead", "tbody", "tr", "td", "th", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"}),
           "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f\v]+")


class _Box:
    """Lines of text under construction: the page, or one cell of a table."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.gap = False

    def end_line(self, gap: bool = False) -> None:
        if self.line.strip():
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append(self.line.rstrip())
            self.gap = False
        self.line = ""
        self.gap |= gap

    def add(self, text: str, indent: str) -> None:
        if not self.line:
            text, self.line = text.lstrip(" "), indent if text.strip() else ""
        elif self.line.endswith(" "):
            text = text.lstrip(" ")
        self.line += text


class PageText(HTMLParser):
    """Turns the tags and text of one page into laid-out text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.unseen = 0  # depth of the outermost hidden element, 0 if all is seen
        self.boxes = [_Box()]
        self.tables: list[list[list[_Box]]] = []
        self.lists: list[int | None] = []
        self.mark = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1:] == ["head"] and tag not in HEAD_TAGS:
            self._close({"head"}, set())
        if tag in IMPLIED:
            ended, limits = IMPLIED[tag]
            self._close(ended, limits, all_of_them=True)
        elif tag in BLOCKS and "p" in self.open[-8:]:
            self._close({"p"}, {"table", "td", "th", "li", "button"})
        if tag not in VOID:
            self.open.append(tag)
        if self.unseen:
            return
        named = dict(attrs)
        undrawn = tag in UNDRAWN and ("svg" in self.open or "math" in self.open)
        if tag in UNSEEN or undrawn or "hidden" in named or _HIDDEN.search(named.get("style") or ""):
            self.unseen = len(self.open) if tag not in VOID else 0
            return
        if tag == "text" and "svg" in self.open:
            self.handle_data(" ")  # each stands at a place of its own
        elif tag == "br":
            self.boxes[-1].end_line()
        elif tag == "img" and named.get("alt"):
            self.handle_data(f" {named['alt']} ")
        elif tag in BLOCKS:
            self.boxes[-1].end_line(tag in SPACED and not self.lists)
        if tag in ("ul", "ol"):
            self.lists.append(1 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            self.mark = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1] = number + 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(_Box())
            self.boxes.append(self.tables[-1][-1][-1])

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def _close(self, tags: set[str], limits: set[str], all_of_them: bool = False) -> None:
        """End the nearest open element among ``tags``, or the outermost, with all inside it."""
        found = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] in tags:
                found = at
                if not all_of_them:
                    break
            elif self.open[at] in limits:
                break
        while found is not None and len(self.open) > found:
            self._leave(self.open.pop())

    def _leave(self, tag: str) -> None:
        if self.unseen:
            if len(self.open) < self.unseen:
                self.unseen = 0
            return
        if tag in ("td", "th") and self.tables and len(self.boxes) > 1:
            self.boxes.pop().end_line()
        elif tag in BLOCKS:
            if tag in ("ul", "ol") and self.lists:
                self.lists.pop()
            self.boxes[-1].end_line(tag in SPACED and not self.lists)
        if tag == "table" and self.tables:
            self._lay_out(self.tables.pop())

    def _lay_out(self, rows: list[list[_Box]]) -> None:
        """Put a table's cells in columns as wide as their widest line."""
        grid = [[cell.lines for cell in row] for row in rows if row]
        widths = [max(map(len, (line for lines in column for line in lines)), default=0)
                  for column in zip_longest(*grid, fillvalue=[])]
        box = self.boxes[-1]
        for row in grid:
            for parts in zip_longest(*row, fillvalue=""):
                box.line = "  ".join(part.ljust(width) for part, width in zip(parts, widths))
                box.end_line()
        box.gap = True

    def handle_data(self, data: str) -> None:
        if self.open[-1:] == ["head"] and data.strip():
            self._close({"head"}, set())
        if self.unseen:
            return
        if "pre" in self.open:
            for number, line in enumerate(data.split("\n")):
                if number:
                    self.boxes[-1].end_line()
                self.boxes[-1].line += line
            return
        text = _SPACES.sub(" ", data)
        indent = "  " * max(len(self.lists) - 1, 0)
        if text.strip():
            indent, self.mark = indent + (self.mark or ("  " if self.lists else "")), ""
        self.boxes[-1].add(text, indent)

    def text(self) -> str:
        self.close()
        while self.open:
            self._leave(self.open.pop())
        self.boxes[0].end_line()
        return "\n".join(self.boxes[0].lines)


def page_text(html: str | None) -> str | None:
    """Visible text of one page; null for null, empty where nothing is shown."""
    if html is None:
        return None
    page = PageText()
    page.feed(html)
    return page.text()


def visible_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """Add the visible text of every whole page, as columns id and text."""
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                texts = [page_text(page.as_py()) for page in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return pages.select(F.col(key).cast("long").alias("id"), F.col(html).alias("html")).mapInArrow(render, "id long, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page: page_id and text."""
    return visible_text(read_table(spark, folder, "pages")).withColumnRenamed("id", "page_id")
