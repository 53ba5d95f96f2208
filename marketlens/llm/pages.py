"""Text of web pages as a reader sees it: blocks, lists, aligned tables, nothing hidden.

Tags are read into a stack of open elements, with the end tags that HTML lets authors leave
out. Each element on the stack decides whether its text shows and how it is laid out.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import slices, with_columns, without

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object canvas audio video "
                   "datalist annotation annotation-xml".split())
UNDRAWN = frozenset("defs desc metadata symbol clippath mask marker pattern".split())  # in drawings
QUIET = frozenset(("svg", "select"))  # show no text of their own, but that of these elements:
SPOKEN = frozenset(("text", "foreignobject", "option"))
RAW = frozenset("script style textarea title iframe noscript".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside details dialog dd div dt fieldset figcaption footer form "
    "header li main nav section summary caption tr thead tbody tfoot".split())
# Which open elements a start tag ends, and the elements that keep them from being reached.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "caption"}, {"table"}), "thead": ({"caption"}, {"table"}),
    "body": ({"head"}, set()), "option": ({"option"}, {"select", "datalist"}),
}
_PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "object"})
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)"""
                  # A quote opens a value only straight after "="; elsewhere it is a plain character.
                  r"""((?:[^>=]|=[ \t\n\r\f]*+(?:"[^"]*"|'[^']*'|(?![ \t\n\r\f"'])|(?=["'])))*+)>?""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/=][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")


def attribute_values(attributes: str) -> dict[str, str]:
    """Values by lower-case name; of equal names the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


@dataclass
class Element:
    name: str
    seen: bool
    quiet: bool = False
    values: dict[str, str] = field(default_factory=dict)
    options: list[tuple[dict[str, str], str]] = field(default_factory=list)
    number: int = 0
    rows: list[list[str | None]] | None = None
    outer: Layout | None = None


@dataclass
class Layout:
    """Text laid out so far: whole lines, the line being written, and blank lines owed."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    owed: int = 0
    mark: str = ""

    def write(self, text: str, kept: bool = False) -> None:
        if kept:
            first, *rest = text.split("\n")
            self._put(first)
            for more in rest:
                self.end(0, True)
                self._put(more)
            return
        text = _SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.removeprefix(" ")
        self._put(text)

    def _put(self, text: str) -> None:
        if not text:
            return
        if not self.line:
            if self.lines and self.owed:
                self.lines.extend([""] * self.owed)
            self.owed = 0
            self.line.append(self.mark)
            self.mark = ""
        self.line.append(text)

    def end(self, blank: int, forced: bool = False) -> None:
        """End the line; ``blank`` lines are owed before the next text."""
        if self.line or forced:
            self.lines.append("".join(self.line).rstrip())
            self.line, self.owed = [], 0
        self.owed = max(self.owed, blank)

    def text(self) -> str:
        self.end(0)
        return "\n".join(self.lines).strip("\n")


def width(text: str) -> int:
    """Columns that text takes in a fixed-width font."""
    return len(text) if text.isascii() else sum(
        0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1
        for c in text)


def table_lines(rows: list[list[str | None]]) -> list[str]:
    """Rows of cells as lines, every column as wide as its widest cell.

    None stands for a column that the cell before it covers too.
    """
    spans = [[(i, sum(1 for _ in takewhile(lambda c: c is None, row[i + 1:])), _SPACE.sub(" ", cell).strip())
              for i, cell in enumerate(row) if cell is not None] for row in rows]
    widths = [0] * max(map(len, rows), default=0)
    for row in spans:
        for i, more, cell in row[:-1]:
            if not more:
                widths[i] = max(widths[i], width(cell))
    return [" | ".join([cell + " " * (sum(widths[i:i + more + 1]) + 3 * more - width(cell))
                        for i, more, cell in row[:-1]] + [row[-1][2]]).rstrip()
            for row in spans if any(cell for _, _, cell in row)]


def shown_options(select: Element) -> list[str]:
    """What a list of choices shows: the selected one, or all if several can be selected."""
    if "multiple" in select.values:
        return [text for _, text in select.options]
    chosen = [text for values, text in select.options if "selected" in values]
    return chosen[-1:] or [text for values, text in select.options if "disabled" not in values][:1]


class Page:
    """Renders one page while reading it once."""

    def __init__(self) -> None:
        self.open: list[Element] = [Element("", True)]
        self.count: Counter[str] = Counter()  # open elements by name
        self.out = Layout()

    def start(self, name: str, attributes: str) -> None:
        for ends, fence in [ENDED_BY.get(name, ((), ())), _PARAGRAPH if name in BLOCKS else ((), ())]:
            self._end_implied(ends, fence)
        values = attribute_values(attributes) if attributes else {}
        above = self.open[-1]
        seen = (above.seen and name not in UNSEEN and not (above.quiet and name in UNDRAWN)
                and "hidden" not in values and not (name == "dialog" and "open" not in values)
                and not _HIDDEN.search(values.get("style", "")))
        if name in VOID:
            if seen and name == "br":
                self.out.end(0, True)
            elif seen and name == "hr":
                self.out.end(1)
            return
        if attributes.endswith("/") and (name in ("svg", "math") or self._inside("svg")
                                         or self._inside("math")):
            return  # drawings and formulas have elements that end themselves
        element = Element(name, seen, name in QUIET or above.quiet and name not in SPOKEN, values)
        self.open.append(element)
        self.count[name] += 1
        if not seen:
            return
        if name in BLOCKS:
            self.out.end(int(name in SPACED and not self._inside("li")))
        if name == "li":
            parent = next((e for e in reversed(self.open[:-1]) if e.name in ("ul", "ol")), None)
            depth = self.count["ul"] + self.count["ol"]
            if parent:
                parent.number += 1
            self.out.mark = "  " * max(0, depth - 1) + (
                f"{parent.number}. " if parent and parent.name == "ol" else "- ")
        elif name == "table":
            element.rows = []
        elif name == "text" and above.quiet:
            self.out.write(" ")
        elif name == "option" and self._inside("select"):
            element.outer, self.out = self.out, Layout()
        elif name in ("tr", "td", "th"):
            table = self._table()
            if table and (name == "tr" or not table.rows):
                table.rows.append([])
            if table and name != "tr":
                element.outer, self.out = self.out, Layout()

    def end(self, name: str) -> None:
        if name in ("br", "p") and not self._inside(name):
            self.start(name, "")
            if name == "br":
                return
        if not self._inside(name):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name == name:
                while len(self.open) > i:
                    self._close()
                return
            if self.open[i].name in ("td", "th", "table") and name not in (
                    "tr", "thead", "tbody", "tfoot", "table", "body", "html"):
                return  # a stray end tag does not reach out of its cell

    def write(self, text: str) -> None:
        if self.open[-1].seen and not self.open[-1].quiet and text:
            self.out.write(unescape(text), self._inside("pre") or self.open[-1].name == "textarea")

    def text(self) -> str:
        while len(self.open) > 1:
            self._close()
        return self.out.text()

    def _inside(self, name: str) -> bool:
        return self.count[name] > 0

    def _table(self) -> Element | None:
        return next((e for e in reversed(self.open) if e.rows is not None), None)

    def _end_implied(self, ends, fence) -> None:
        if not any(map(self._inside, ends)):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name in ends:
                while len(self.open) > i:
                    self._close()
                return
            if self.open[i].name in fence:
                return

    def _close(self) -> None:
        element = self.open.pop()
        self.count[element.name] -= 1
        if not element.seen:
            return
        if element.outer is not None:
            inner, self.out = self.out.text(), element.outer
            if element.name == "option":
                select = next(e for e in reversed(self.open) if e.name == "select")
                select.options.append((element.values, inner))
            else:
                span = element.values.get("colspan", "").strip()
                more = min(int(span), 1000) - 1 if span.isascii() and span.isdigit() else 0  # HTML's limit
                self._table().rows[-1].extend([inner] + [None] * more)
        elif element.name == "select":
            self.out.write(" ".join(shown_options(element)))
        elif element.name == "text" and self.open[-1].quiet:
            self.out.write(" ")
        elif element.rows is not None:
            for line in table_lines(element.rows):
                self.out.write(line, True)
                self.out.end(0)
            self.out.end(1)
        elif element.name in BLOCKS:
            self.out.end(int(element.name in SPACED and not self._inside("li")))


def page_text(html: str | None) -> str:
    """All visible text of a page."""
    html, page, at = (html or "").replace("\r\n", "\n"), Page(), 0
    while at < len(html):
        tag = _TAG.search(html, at)
        if not tag:
            page.write(html[at:])
            break
        page.write(html[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            page.end(name)
            continue
        page.start(name, tag[3])
        if name in RAW and page.open[-1].name == name:  # holds no tags but its own end
            close = re.compile(rf"</{name}[\s>/]", re.IGNORECASE).search(html, at)
            end = close.start() if close else len(html)
            page.write(html[at:end].removeprefix("\n"))
            at = end
    return page.text()


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with their visible ``text`` in place of the HTML.

    Null and empty pages give an empty text; broken markup is read as browsers do, as far as the
    text goes; repeated rows are kept; an input column ``text`` is replaced.
    """
    pages = pages if html == "text" else without(pages, "text")
    kept = [c for c in pages.columns if c != html]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html):
            yield with_columns(batch.select(kept), text=pa.array(
                [page_text(page) for page in batch.column(html).to_pylist()], pa.string()))

    schema = pages.select(*(f"`{c}`" for c in kept), F.lit("").alias("text")).schema
    return pages.mapInArrow(extract, schema)
