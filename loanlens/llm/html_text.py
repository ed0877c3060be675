"""Visible text of web pages, laid out as a reader would see it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import zip_longest
from textwrap import wrap

import pyarrow as pa
from pyspark.sql import DataFrame

from .texts import map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object svg canvas datalist".split())
# What may stand in a head; anything else ends it, as pages may leave out its end and the body's start.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCK = SPACED | frozenset(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header html legend li "
    "main menu nav option optgroup section select summary tbody tfoot thead tr caption".split()
)
# An opening tag that ends an open element of one of these kinds, unless one of the bounds lies between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
CELLS = {"td", "th"}
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
# Longer lines of a cell go on below, inside its column; the last column has room for any line.
WIDEST_CELL = 80
# HTML's own limit on the columns that a cell can take.
MOST_COLUMNS = 1000


@dataclass
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def visible(self) -> bool:
        return not (
            self.tag in HIDDEN
            or "hidden" in self.attributes
            or UNSEEN.search(self.attributes.get("style") or "")
            or self.tag == "dialog" and "open" not in self.attributes
        )


class TreeBuilder(HTMLParser):
    """Elements of a page; ends those that a following tag ends without saying so."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def _end(self, tags: set[str], bounds: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in bounds:
                return

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "body":  # a title left open must not hide the page
            self._end({"title"}, set())
        if tag in BLOCK:
            self._end({"p"}, CELLS | {"table", "button", "caption"})
        if tag in IMPLIED_END:
            self._end(*IMPLIED_END[tag])
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # a slash closes no element of HTML itself
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.open[-1].children.append(Element("br"))
        else:
            self._end({tag}, set() if tag == "table" or tag in CELLS else CELLS | {"table"})

    def handle_data(self, data: str) -> None:
        if SPACE.sub("", data):
            self._end_head()
        self.open[-1].children.append(data)


class Canvas:
    """Lines of text with at most one empty line between blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = self.space = False

    def write(self, text: str) -> None:
        """Running text: white space counts as one blank, none at a line's start or end."""
        words = SPACE.sub(" ", text)
        if words.strip(" "):
            self._begin(" " if (self.space or words[0] == " ") and self.parts else "")
            self.parts.append(words.strip(" "))
            self.space = words[-1] == " "
        elif words:
            self.space = True

    def _begin(self, before: str) -> None:
        if self.gap and self.lines and not self.parts:
            self.lines.append("")
        self.gap = False
        self.parts.append(before)

    def write_lines(self, text: str) -> None:
        """Text whose lines and blanks stay as they are."""
        first, *rest = text.split("\n")
        if first:
            self._begin(" " if self.space and self.parts else "")
            self.parts.append(first)
        self.space = False
        for line in rest:
            self.end_line(always=True)
            self.parts += [line] if line else []

    def end_line(self, always: bool = False) -> None:
        if self.parts or always:
            self.lines.append("".join(self.parts))
        self.parts, self.space = [], False

    def end_block(self, spaced: bool) -> None:
        self.end_line()
        self.gap |= spaced

    def text(self) -> str:
        self.end_line()
        return "\n".join(line.rstrip() for line in self.lines).strip("\n")


def _number(item: Element, name: str, otherwise: int) -> int:
    """A whole number given as an attribute."""
    given = (item.attributes.get(name) or "").strip()
    return int(given) if re.fullmatch(r"-?[0-9]{1,9}", given) else otherwise


class Table:
    """Cells in a grid, with room left where a cell takes several rows or columns."""

    def __init__(self) -> None:
        self.rows: list[list[str]] = [[]]
        self.taken: dict[int, int] = {}  # per column the last row that a cell from above reaches into
        self.holds_table = False

    def add(self, text: str, item: Element) -> None:
        row, now = self.rows[-1], len(self.rows) - 1
        while self.taken.get(len(row), -1) >= now:
            row.append("")
        columns = min(max(1, _number(item, "colspan", 1)), MOST_COLUMNS)
        tall = _number(item, "rowspan", 1)
        if tall != 1:
            last = now + tall - 1 if tall > 0 else 1 << 40  # zero reaches down to the end
            self.taken |= dict.fromkeys(range(len(row), len(row) + columns), last)
        row.extend([text, *[""] * (columns - 1)])

    def text(self) -> str:
        """Columns two blanks apart; a table around other tables only arranges them, one cell below the other."""
        if self.holds_table:
            return "\n".join(cell for row in self.rows for cell in row if cell)
        rows, last = [row for row in self.rows if any(row)], max(map(len, self.rows)) - 1
        cells = [[_lines(cell, wrapped=column < last) for column, cell in enumerate(row)] for row in rows]
        widths = [max(len(line) for cell in column for line in cell) for column in zip_longest(*cells, fillvalue=[""])]
        lines = (line for row in cells for line in zip_longest(*row, fillvalue=""))
        widths[last:] = [0]  # nothing follows the last column
        return "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)


def _lines(cell: str, wrapped: bool) -> list[str]:
    lines = cell.split("\n")
    if not wrapped or all(len(line) <= WIDEST_CELL for line in lines):
        return lines
    return [part for line in lines for part in wrap(line, WIDEST_CELL, break_long_words=False, break_on_hyphens=False) or [""]]


def _steps(root: Element) -> Iterator[tuple[str, Element | str]]:
    """Start, text and end of everything visible, in order, whatever the depth."""
    todo: list[tuple[str, Element | str]] = [("start", root)]
    while todo:
        step, item = todo.pop()
        if isinstance(item, str):
            yield "text", item
        elif step == "end" or item.visible():
            yield step, item
            if step == "start":
                todo.append(("end", item))
                todo += [("start", child) for child in reversed(item.children)]


def render(html: str) -> str:
    """The visible text of a page.

    Blocks begin on new lines and paragraphs, lists and tables stand apart by
    an empty line; list items have bullets or numbers and are indented by
    depth; table cells are aligned, whatever their length and the rows and
    columns they take.  Text in ``pre`` keeps its white space.
    """
    builder = TreeBuilder()
    # A marked section is no HTML; browsers take it for a comment.
    builder.feed(html.replace("<![", "<!- ["))
    builder.close()
    canvases, tables, lists, kept = [Canvas()], [], [], 0
    for step, item in _steps(builder.root):
        canvas = canvases[-1]
        if step == "text":
            canvas.write_lines(item) if kept else canvas.write(item)
            continue
        tag, start = item.tag, step == "start"
        if tag in CELLS and tables:
            if start:
                canvases.append(Canvas())
            else:
                tables[-1].add(canvases.pop().text(), item)
            continue
        if tag == "br":
            if start:
                canvas.end_line(always=True)
            continue
        if tag in BLOCK and not (tag == "tr" and tables):
            canvas.end_block(tag in SPACED and not (tag in ("ul", "ol") and len(lists) > (not start)))
        if tag == "table":
            if start:
                tables.append(Table())
            else:
                canvas.write_lines(tables.pop().text())
                canvas.end_block(True)
                if tables:
                    tables[-1].holds_table = True
        elif tag == "tr" and tables and start:
            tables[-1].rows.append([])
        elif tag in ("ul", "ol"):
            if start:
                lists.append(_number(item, "start", 1) if tag == "ol" else None)
            else:
                lists.pop()
        elif tag == "li" and start:
            mark = "-"
            if lists and lists[-1] is not None:
                number = _number(item, "value", lists[-1])
                lists[-1], mark = number + 1, f"{number}."
            canvas.write_lines("  " * max(0, len(lists) - 1) + f"{mark} ")
        elif tag == "pre":
            kept += 1 if start else -1
    return canvases[0].text()


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The pages with their visible ``text`` in place of the HTML.

    Null and empty pages, and pages without visible text, give an empty text.
    Repeated rows get equal results; an empty table gives no rows.
    """

    def start():
        return lambda found: ([render(page) for page in found],)

    return map_texts(pages, html, {"text": pa.string()}, start)
